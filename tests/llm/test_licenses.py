import random
from collections import Counter
from itertools import pairwise

import pytest

from marketlake.errors import ConfigurationError
from marketlake.llm import queries
from marketlake.llm.licenses import (
    LICENSE_PHRASES,
    TEMPLATES,
    LicenseTemplate,
    scan_licenses,
)
from tests.llm.texts import split_alphanumeric_words, collect_multiset


def brute_force_matches(text: str | None, templates, threshold: float) -> list[tuple]:
    words = split_alphanumeric_words(text)
    matches = []
    text_bigrams = set(pairwise(words))
    for template in templates:
        template_bigrams = set(pairwise(split_alphanumeric_words(template.text)))
        stride = template.stride
        for start in (
            range(0, max(len(words) - stride, 1), stride)
            if text_bigrams & template_bigrams
            else ()
        ):
            common = set(pairwise(words[start : start + 2 * stride])) & template_bigrams
            if (score := len(common) / len(template_bigrams)) >= threshold:
                matches.append(
                    (start, start + 2 * stride, common, score, template.label)
                )

    def is_best(start: int, end: int, common: set, score: float, _) -> bool:
        overlaps = (
            (other, other_score)
            for low, high, other, other_score, _ in matches
            if low < end and start < high
        )
        return not any(
            common < other or (common == other and score < other_score)
            for other, other_score in overlaps
        )

    return sorted(
        {(match[0], match[4], match[3], is_best(*match)) for match in matches}
    )


def test_query_matches_brute_force_search(spark, corpus_dir, corpus):
    expected = Counter()
    for doc in corpus("documents"):
        words = split_alphanumeric_words(doc["text"])
        hits = [
            (start, label)
            for phrase, label in LICENSE_PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in hits]
        base = {label for _, label in hits}
        labels = base | {
            label
            for _, label, _, is_best in brute_force_matches(doc["text"], TEMPLATES, 0.8)
            if is_best
        }
        span = min(starts, default=None), max(starts, default=None)
        expected[
            doc["doc_id"],
            len(words),
            len(hits),
            *span,
            ",".join(sorted(base)),
            ",".join(sorted(labels)),
        ] += 1
    result = queries.license_labels(spark, corpus_dir)
    assert collect_multiset(result, *result.columns[:7]) == expected
    assert {"mit", "apache", "gpl"} <= {row[-1] for row in expected}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_drop_no_matching_blocks(frame, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(4)]
    template_words = [
        rng.choices(vocabulary, k=size) for size in (2, 3, 5, 5, 8, 10, 10, 17)
    ]
    templates = [
        LicenseTemplate(f"t{i}", " ".join(words))
        for i, words in enumerate(template_words)
    ]
    texts = [
        " ".join(rng.choices(vocabulary, range(1, 5), k=rng.randrange(120)))
        for _ in range(300)
    ]
    rows = scan_licenses(
        frame(enumerate(texts)), ["text"], templates, threshold
    ).collect()
    for row in rows:
        assert list(map(tuple, row.notices)) == brute_force_matches(
            row.text, templates, threshold
        )
    assert len({notice.label for row in rows for notice in row.notices}) == len(
        templates
    )


# Hand-written sentences mapped to their manually assigned license labels.
LABELLED_TEXTS = {
    "MIT researchers released the results under embargo on Monday.": "",
    "The Apache were living under the laws of the territory, and had no license.": "",
    "Under the terms of the deal, the general public may apply for a license.": "",
    "She made the eclipse available to the public under the terms of her grant.": "",
    "The House of Commons praised the creative attribution of the painting.": "",
    "BSD sockets are distributed with the system, under the hood.": "",
    "Permission is granted to any person to park here free of charge.": "",
    "He was driving under the influence, without a license.": "",
    "Use of this site is subject to the terms of the agreement.": "",
    "Released under the terms of the Acme Public License.": "",
    "The gnu rested under the tree.": "",
    "This is free software and it is released into the wild.": "",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "cc-by-sa",
    "Shared under a Creative Commons Attribution-NonCommercial-NoDerivatives licence": "cc-by-nc-nd",
    "Distributed under the terms of the Creative Commons Attribution License.": "cc-by",
    "Photo used under CC BY-NC-SA 2.0": "cc-by-nc-sa",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Permission is granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files, to deal in the Software without restriction": "mit",
    "This project is licensed under the MIT license.": "mit",
    'Licensed under the Apache License, Version 2.0 (the "License");': "apache",
    "You can redistribute it under the terms of the GNU Lesser General Public License.": "lgpl",
    "This program is licensed under the GNU Affero General Public License, version 3.": "agpl",
    "You may modify it under the terms of the GNU General Public License as published.": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Use it under the MIT license or, if you prefer, under the Apache License.": "apache mit",
}


def test_hand_labelled_sentences_get_expected_labels(frame):
    rows = scan_licenses(frame(enumerate(LABELLED_TEXTS)), ["text"]).collect()
    assert {
        row.text: " ".join(sorted({x.label for x in row.notices if x.is_best}))
        for row in rows
    } == LABELLED_TEXTS


def test_handles_wrapped_reworded_and_misleading_notices(frame):
    cases = {
        "x " * 20_000
        + " * Redistribution and use in source and\n * binary forms, with or without changes, are\n"
        " * permitted provided that these conditions are met:": {"bsd"},
        "Released under the house license.": set(),
        "Released under the MİT License": set(),
        None: set(),
    }
    docs = frame([(text, "x") for text in cases] * 2, "text STRING, words STRING")
    rows = scan_licenses(docs, ["text"]).collect()
    assert len(rows) == 2 * len(cases)
    assert all(
        {notice.label for notice in row.notices} == cases[row.text] for row in rows
    )


def test_empty_input_returns_no_rows(frame):
    assert scan_licenses(frame([])).collect() == []


def test_rejects_templates_too_large_to_broadcast(frame):
    with pytest.raises(ConfigurationError):
        scan_licenses(frame([]), templates=[LicenseTemplate("huge", "word " * 30_000)])
