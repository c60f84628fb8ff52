"""License notice detection using an exact set-containment join in pure Spark SQL.

Tokens are word bigrams, so word order matters as well as vocabulary. Texts are split into
overlapping blocks sized to each template, so every notice is fully contained in some block
regardless of line wrapping. Tokens are ordered by document frequency. The join then applies the
prefix, length and positional filters from Xiao, Wang, Lin and Yu, "Efficient Similarity
Joins for Near Duplicate Detection" (2008), none of which causes false negatives.
"""

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import array_of, comma_join, literal, evaluate_once, is_in
from marketlake.llm.spans import let_expr, array_range_expr
from marketlake.operators.grouping import aggregate
from marketlake.session import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Capped because the templates are broadcast and their token counts are collected to the driver.
MAX_TEMPLATE_WORDS = 20_000
MIN_STRIDE = 8

# Phrases and their labels. A phrase matches wherever its words appear consecutively.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@dataclass(frozen=True)
class LicenseTemplate:
    """The reference text of a license notice. Must contain at least two words."""

    label: str
    text: str

    @property
    def tokens(self) -> set[str]:
        return set(map(" ".join, pairwise(_tokenize(self.text))))

    @property
    def stride(self) -> int:
        """Words between block starts: a power of two no smaller than the template. Blocks span two strides."""
        return max(1 << (len(_tokenize(self.text)) - 1).bit_length(), MIN_STRIDE)

    def needed(self, threshold: float) -> int:
        return ceil(round(threshold * len(self.tokens), 9))


# Creative Commons license conditions, keyed by abbreviation.
_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")

# Standard notices for common licenses, plus the opening words of licenses that are usually included in full.
TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("mit", "under the terms of the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("apache", "under the Apache License"),
    LicenseTemplate("bsd", "under the BSD License"),
    LicenseTemplate("bsd", "Redistribution and use in source and binary forms"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    LicenseTemplate("mpl", "subject to the terms of the Mozilla Public License"),
    LicenseTemplate("epl", "under the terms of the Eclipse Public License"),
    LicenseTemplate("gpl", "under the terms of the GNU General Public License"),
    LicenseTemplate("gpl", "under the GNU General Public License"),
    LicenseTemplate("gpl", "under the GNU GPL"),
    LicenseTemplate("lgpl", "under the terms of the GNU Lesser General Public License"),
    LicenseTemplate("lgpl", "under the GNU Lesser General Public License"),
    LicenseTemplate("agpl", "under the terms of the GNU Affero General Public License"),
    LicenseTemplate("agpl", "under the GNU Affero General Public License"),
    LicenseTemplate("gfdl", "under the terms of the GNU Free Documentation License"),
    *(LicenseTemplate(f"cc-{name}", f"under CC {name}") for name in _CC_LICENSES),
    *(
        LicenseTemplate(
            f"cc-{x}", " ".join(["Creative Commons", *map(_CC_TERMS.get, x.split("-"))])
        )
        for x in _CC_LICENSES
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the ``keys`` and the detected license phrases and notices for each row of ``docs`` (text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``phrases`` lists every occurrence (start, label) of ``LICENSE_PHRASES``. ``notices`` lists every
    block (start, label, containment, is_best) containing at least a ``threshold`` fraction of a
    template's tokens. ``is_best`` is false if a notice in an overlapping block matches all the same
    tokens and has either more matched tokens or higher containment. For example,
    Attribution-NonCommercial supersedes plain Attribution.

    Null text gives zero words and two empty lists. Texts are not truncated, and run time is linear in
    their length. Duplicate rows get identical results, other columns are ignored, and empty input
    gives empty output.
    """
    word_counts = [len(_tokenize(template.text)) for template in templates]
    if (
        min(word_counts, default=0) < 2
        or sum(word_counts) > MAX_TEMPLATE_WORDS
        or not 0 < threshold <= 1
    ):
        raise ConfigurationError(
            f"templates need 2 to {MAX_TEMPLATE_WORDS} words, and a threshold up to 1"
        )
    vocabulary = sorted({token for template in templates for token in template.tokens})
    min_overlap_by_stride = {
        x.stride: x.needed(threshold)
        for x in sorted(templates, key=lambda x: -x.needed(threshold))
    }
    profiles = materialize(
        _build_token_profiles(docs, keys, vocabulary, min_overlap_by_stride),
        "license-blocks",
    )
    token_order = _sort_by_document_frequency(profiles, vocabulary)
    index = _build_prefix_index(docs.sparkSession, templates, token_order, threshold)
    matches = materialize(
        _containment_join(
            profiles.selectExpr("row_no", "inline(blocks)"), index, token_order
        ),
        "notices",
    )
    notices_expr = "sort_array(collect_set(struct(start, label, containment, is_best)))"
    notices = aggregate(
        _flag_best_matches(matches, 2 * max(min_overlap_by_stride)),
        ["row_no"],
        notices=notices_expr,
    )
    return profiles.join(notices, "row_no", "left").selectExpr(
        "keys.*", "n_words", "phrases", "coalesce(notices, array()) AS notices"
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _build_token_profiles(
    docs: DataFrame,
    keys: Sequence[str],
    vocabulary: list[str],
    min_overlap_by_stride: Mapping[int, int],
) -> DataFrame:
    """Return each row's phrase matches, template tokens, and the blocks that meet their stride's minimum overlap."""

    def phrase_matches_expr(phrase: str, label: str) -> str:
        tokens = phrase.split()
        is_match = " AND ".join(
            f"get(words, n + {offset}) = {literal(token)}"
            for offset, token in enumerate(tokens)
        )
        starts = f"filter(sequence(0, size(words)), n -> {is_match})"
        matches = f"transform({starts}, n -> struct(bigint(n) AS start, {literal(label)} AS label))"
        return f"IF(array_contains(words, {literal(max(tokens, key=len))}), {matches}, array())"

    def blocks_expr(stride: int, min_overlap: int) -> str:
        candidate_starts = f"transform(hits, n -> array(n - n % {stride} - {stride}, n - n % {stride}))"
        starts = f"filter(array_distinct(flatten({candidate_starts})), n -> n = 0 OR n > 0 AND n + {stride} < size(words))"
        block_tokens = f"array_compact(array_distinct({array_range_expr('known', 'n', f'n + {2 * stride - 2}')}))"
        blocks = f"transform({starts}, n -> struct(bigint(n) AS start, {stride} AS stride, {block_tokens} AS tokens))"
        return f"IF(size(found) >= {min_overlap}, filter({blocks}, block -> size(block.tokens) >= {min_overlap}), array())"

    lowercased = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    bigram = "concat(word, ' ', get(words, n + 1))"
    first_words = sorted({token.split(" ")[0] for token in vocabulary})
    in_vocabulary = f"{is_in('word', first_words)} AND {is_in(bigram, vocabulary)}"
    profile = f"""struct(
        bigint(size(words)) AS n_words,
        sort_array(concat({comma_join(map(phrase_matches_expr, LICENSE_PHRASES, LICENSE_PHRASES.values()))})) AS phrases,
        found AS tokens,
        concat({comma_join(map(blocks_expr, min_overlap_by_stride, min_overlap_by_stride.values()))}) AS blocks)"""
    profile = let_expr(
        "found", "array_distinct(transform(hits, n -> known[n]))", profile
    )
    profile = let_expr(
        "hits",
        "filter(sequence(0, size(known)), n -> get(known, n) IS NOT NULL)",
        profile,
    )
    profile = let_expr(
        "known",
        f"transform(words, (word, n) -> IF({in_vocabulary}, {bigram}, NULL))",
        profile,
    )
    profile_expr = evaluate_once(
        let_expr(
            "words",
            f"regexp_extract_all({lowercased}, {literal(WORD_PATTERN)}, 0)",
            profile,
        )
    )
    return docs.selectExpr(
        f"struct({comma_join(keys)}) AS keys", f"{profile_expr} AS profile"
    ).selectExpr("keys", "profile.*", "monotonically_increasing_id() AS row_no")


def _sort_by_document_frequency(
    profiles: DataFrame, vocabulary: list[str]
) -> list[str]:
    """Return the vocabulary sorted by ascending document frequency."""
    doc_frequencies = dict(
        profiles.selectExpr("explode(tokens) AS token")
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda token: doc_frequencies.get(token, 0))


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    token_order: list[str],
    threshold: float,
) -> DataFrame:
    """Return one row per prefix token of each template. A block with none of them cannot reach the threshold."""
    rank_by_token = {token: rank for rank, token in enumerate(token_order)}
    rows = []
    for template in templates:
        token_ranks = array_of(
            sorted(rank_by_token[token] for token in template.tokens)
        )
        rows.append(
            f"({literal(template.label)}, {template.stride}, {token_ranks}, {template.needed(threshold)})"
        )
    templates_df = spark.sql(
        f"VALUES {comma_join(rows)} AS templates(label, stride, wording, needed)"
    )
    return templates_df.selectExpr(
        "*",
        "posexplode(slice(wording, 1, size(wording) - needed + 1)) AS (wording_place, rank)",
    )


def _containment_join(
    blocks: DataFrame, index: DataFrame, token_order: list[str]
) -> DataFrame:
    """Join blocks to the templates they contain, emitting each pair once, on its rarest common token."""
    # Scan from the most frequent token, so the linear search usually ends early.
    rank_expr = f"int({len(token_order)} - array_position({array_of(token_order[::-1])}, token))"
    ranks_expr = f"sort_array(transform(tokens, token -> {rank_expr}))"
    probes = blocks.selectExpr(
        "row_no", "start", "stride", f"{evaluate_once(ranks_expr)} AS ranks"
    ).selectExpr("*", "posexplode(ranks) AS (place, rank)")
    length_filter = "size(ranks) >= needed"
    positional_filter = (
        "least(size(ranks) - place, size(wording) - wording_place) >= needed"
    )
    return (
        probes.join(broadcast(index), ["rank", "stride"])
        .filter(f"{length_filter} AND {positional_filter}")
        .selectExpr(
            "*", f"{evaluate_once('array_intersect(wording, ranks)')} AS common"
        )
        .filter("common[0] = rank AND size(common) >= needed")
        .selectExpr(
            "row_no",
            "start",
            "stride",
            "label",
            "common",
            "size(common) / size(wording) AS containment",
        )
    )


def _flag_best_matches(matches: DataFrame, max_block_size: int) -> DataFrame:
    """Add ``is_best`` with a self-join. Overlapping blocks start in the same or adjacent bins of ``max_block_size`` words."""
    bin_expr = f"start DIV {max_block_size}"
    candidates = matches.selectExpr(
        "row_no",
        "struct(*) AS rival",
        f"explode(sequence({bin_expr} - 1, {bin_expr} + 1)) AS cell",
    )
    is_superseded = """rival.start < start + 2 * stride AND start < rival.start + 2 * rival.stride
        AND size(array_except(common, rival.common)) = 0
        AND (size(rival.common) > size(common) OR rival.containment > containment)"""
    pairs = matches.selectExpr("*", f"{bin_expr} AS cell").join(
        candidates.hint("merge"), ["row_no", "cell"]
    )
    return aggregate(pairs, matches.columns, is_best=f"NOT any({is_superseded})")
