"""Group spelling variants of a word under its most frequent form.

Pairs at edit distance 1 are found by asymmetric chunk and q-gram matching. The shorter word of a
pair is split into two disjoint chunks, and a single edit leaves one of them intact. The other word
emits its positional grams at the chunk positions, shifted by at most one. Equal grams and chunks
are joined, and the candidate pairs are then verified.

A chunk shared by many words is a skewed key and is not joined directly. Its words can only differ in
their remaining characters, so those are chunked recursively until each gram matches only a few
words. No pairs are missed.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import identifier, literal
from marketlake.llm.corpus import (
    TEXT_KEY,
    ascii_lower,
    left_join_findings,
    pack_rows,
    unpack_rows,
)
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import join_summary, union_all
from marketlake.session import materialize

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Chunks shared by more words than this are split again instead of joined. Affects performance, not results.
WORDS_PER_CHUNK = 128


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return one row per maximal run of letters in ``text``, as ``word`` with A-Z lowercased.

    Null and empty texts produce no rows, and cost is linear in text length. Other columns are passed
    through, except for ``text`` and any existing ``word`` column.
    """
    passthrough_cols = [
        identifier(name)
        for name in docs.columns
        if name.lower() not in ("text", "word")
    ]
    words_expr = (
        f"regexp_extract_all(text, {literal(f'{letter_pattern}{{{min_length},}}+')}, 0)"
    )
    return docs.selectExpr(
        *passthrough_cols, f"explode({words_expr}) AS word"
    ).withColumn("word", expr(ascii_lower("word")))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Return each distinct ``word`` meeting ``min_length`` and ``min_count``, with its count ``n`` and variant group.

    ``n_near`` counts the word's neighbours: words one code point insertion, deletion or substitution
    away. ``form`` is the most frequent neighbour (lexicographically smallest on ties), provided its
    count ``form_n`` is at least ``dominance`` times the word's; otherwise both are null. ``root`` is
    the word reached by following ``form`` transitively.

    Each row is one occurrence, so duplicate rows are counted. Null words and other columns are
    ignored, words are never truncated, and empty input gives empty output.
    """
    if dominance <= 1:
        raise ConfigurationError(
            "dominance must be above 1, or two words could be each other's form"
        )
    word_counts = aggregate(
        occurrences.filter(f"length(word) >= {min_length}"), ["word"], n="count(*)"
    )
    vocabulary = materialize(word_counts.filter(f"n >= {min_count}"), "vocabulary")
    symmetric_pairs = "stack(2, short, long, long, short) AS (own, other)"
    neighbours = aggregate(
        find_one_edit_pairs(vocabulary).selectExpr(symmetric_pairs),
        ["own.word AS word"],
        n_near="count(*)",
        best="min(struct(-other.n AS rarity, other.word))",
    )
    is_dominant = f"-best.rarity >= {dominance} * n"
    forms = vocabulary.join(_force_shuffle_join(neighbours), "word", "left").selectExpr(
        "word",
        f"IF({is_dominant}, best.word, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF({is_dominant}, -best.rarity, NULL) AS form_n",
    )
    forms = materialize(forms, "forms")
    with_roots = forms.join(_force_shuffle_join(_resolve_roots(forms)), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def normalize_spelling(
    docs: DataFrame, groups: DataFrame, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Replace each word in ``text`` that has a form in ``groups`` with its root.

    Uppercase and capitalised words keep their casing (A-Z only). Text between words is unchanged.
    Build the groups with a high ``dominance``, or rare words get replaced by similar common ones.

    Null and empty texts are unchanged, and cost is linear in text length. Duplicate rows are
    preserved, other columns pass through regardless of name, and empty input gives empty output.
    """
    word_regex = literal(f"{letter_pattern}++")
    words = f"regexp_extract_all(text, {word_regex}, 0)"
    separators = f"split(text, {word_regex}, -1)"
    word_positions = (
        docs.selectExpr(f"{TEXT_KEY} AS text_key", "text")
        .selectExpr("text_key", f"posexplode({words}) AS (place, written)")
        .selectExpr("*", f"{ascii_lower('written')} AS word")
    )
    variants = join_summary(
        word_positions,
        groups.filter("form IS NOT NULL").select("word", "root"),
        ["word"],
    )
    edit_struct = f"struct(place, {_match_case_expr('written', 'root')} AS word)"
    edits = aggregate(
        variants, ["text_key"], edits=f"sort_array(collect_set({edit_struct}))"
    )

    n_unchanged = "edit.place - coalesce(get(edits, n - 1).place, -1) - 1"
    replacements = f"flatten(transform(edits, (edit, n) -> array_append(array_repeat('', {n_unchanged}), edit.word)))"
    normalized_words = (
        f"zip_with({words}, {replacements}, (old, new) -> IF(new <> '', new, old))"
    )
    new_text = f"array_join(zip_with({separators}, {normalized_words}, (gap, word) -> concat_ws('', gap, word)), '')"
    return unpack_rows(
        left_join_findings(pack_rows(docs, "text"), TEXT_KEY, edits),
        f"IF(edits IS NULL, text, {new_text})",
    )


def find_one_edit_pairs(
    words: DataFrame, words_per_chunk: int = WORDS_PER_CHUNK
) -> DataFrame:
    """Return each pair of rows whose distinct ``word`` values are one edit apart, once, as structs ``short`` and ``long``."""
    initial_cols = ("0L AS bucket", "word AS rest")
    chunks = words.selectExpr("struct(*) AS short", *initial_cols, "0 AS longer_by")
    grams = words.selectExpr(
        "struct(*) AS long", *initial_cols, "explode(array(0, 1)) AS longer_by"
    )
    is_match = f"(longer_by = 1 OR short.word < long.word) AND {_is_one_edit_apart('short.word', 'long.word')}"
    pair_dfs = []
    while True:
        chunks, grams = _split_into_buckets(chunks, "short"), _split_into_buckets(
            grams, "long"
        )
        bucket_stats = aggregate(
            chunks, ["bucket"], words="count(*)", letters="max(length(rest))"
        )
        hot_buckets = materialize(
            bucket_stats.filter(f"words > {words_per_chunk} AND letters > 1").select(
                "bucket"
            ),
            "crowded",
        )
        joinable_chunks = _force_shuffle_join(
            chunks.join(hot_buckets, "bucket", "anti").select("bucket", "short")
        )
        pair_dfs.append(
            materialize(
                grams.join(joinable_chunks, "bucket")
                .filter(is_match)
                .select("short", "long"),
                "near-words",
            )
        )
        if hot_buckets.isEmpty():
            return union_all(pair_dfs).distinct()
        chunks, grams = (
            materialize(side.join(hot_buckets, "bucket", "semi"), "rests")
            for side in (chunks, grams)
        )


def _force_shuffle_join(words: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is collected to the driver for a broadcast.

    Spark would choose a broadcast based on compressed file size, but words take dozens of times more
    memory once they are split into chunks and loaded into a hash table.
    """
    return words.hint("merge")


def _match_case_expr(model: str, word: str) -> str:
    uppercased = (
        f"translate({word}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )
    return f"""CASE
        WHEN {model} RLIKE '[A-Z]' AND {model} NOT RLIKE '[a-z]' THEN {uppercased}
        WHEN {model} RLIKE '^[A-Z]' THEN concat(left({uppercased}, 1), substring({word}, 2))
        ELSE {word}
    END"""


def _is_one_edit_apart(short: str, long: str) -> str:
    """Build a SQL predicate for an edit distance of 1.

    ``levenshtein`` is quadratic even with a threshold, so long words are checked by comparing their
    suffixes after the first mismatch.
    """
    first_mismatch = f"int(array_position(zip_with(split({short}, ''), split({long}, ''), (a, b) -> a <=> b), FALSE))"
    suffixes_match = f"substring({short}, {first_mismatch} + 1 - longer_by) = substring({long}, {first_mismatch} + 1)"
    return f"IF(octet_length({long}) < 256, levenshtein({short}, {long}, 1) = 1, {suffixes_match})"


def _split_into_buckets(rows: DataFrame, word: str) -> DataFrame:
    """Emit a new ``bucket`` and remainder for each gram of ``rest`` that could match half of the shorter word's.

    When ``longer_by`` is 1, the matching half may be shifted right by one position. For the shorter
    word itself, the grams are just its two chunks.
    """
    short_length = "(length(rest) - longer_by)"
    midpoint = f"int({short_length} DIV 2)"
    halves = f"array((0 AS start, {midpoint} AS width), ({midpoint} AS start, {short_length} - {midpoint} AS width))"
    return (
        rows.selectExpr("*", f"inline({halves})")
        .selectExpr("*", "explode(sequence(start, start + longer_by)) AS place")
        .selectExpr(
            word,
            f"xxhash64(bucket, {short_length}, start, substring(rest, place + 1, width)) AS bucket",
            "concat(left(rest, place), substring(rest, place + width + 1)) AS rest",
            "longer_by",
        )
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of every word that has a form by pointer jumping. Each pass doubles the distance covered."""
    pointers = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        with_next = pointers.join(
            _force_shuffle_join(pointers.toDF("root", "next")), "root", "left"
        )
        jumped = materialize(
            with_next.selectExpr("word", "coalesce(next, root) AS root", "next"),
            "roots",
        )
        pointers = jumped.drop("next")
        if jumped.filter("next IS NOT NULL").isEmpty():
            return pointers
