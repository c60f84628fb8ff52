"""Tests for personal data (PII) detection. All numbers and addresses in this file are fictitious."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import regex

from marketlake.llm import queries
from marketlake.llm.boosting import fit_boosted_trees, find_threshold_for_precision
from marketlake.llm.personal_data import (
    FEATURE_VECTOR,
    CANDIDATE_GENERATORS,
    find_personal_data,
    train_detector,
    redact_personal_data,
)
from marketlake.llm.personal_examples import (
    build_corpus_examples,
    generate_example_sentences,
    build_synthetic_examples,
)
from marketlake.llm.spans import SpanPattern, find_pattern_matches
from tests.llm.texts import collect_multiset, sha256


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    return (
        14 <= len(reversed_digits) <= 19
        and sum(
            reversed_digits[::2] + [2 * d - 9 * (d > 4) for d in reversed_digits[1::2]]
        )
        % 10
        == 0
    )


BASE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    # Skip the email and IP patterns when the text has no dot, as they take quadratic time on long words.
    kinds = BASE_PATTERNS if "." in (text or "") else ("card", "phone")
    matches = (
        (kind, match)
        for kind in kinds
        for match in re.finditer(BASE_PATTERNS[kind][0], text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if BASE_PATTERNS[kind][1](match[0])
        ),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def excerpts(spark, corpus_dir):
    return build_corpus_examples(spark.read.parquet(f"{corpus_dir}/documents.parquet"))


@pytest.fixture(scope="module")
def detector(spark, excerpts):
    return train_detector(excerpts.union(build_synthetic_examples(spark)))


def test_query_reports_base_spans_and_ignores_plain_prose(spark, corpus_dir, corpus):
    texts = {doc["doc_id"]: doc["text"] or "" for doc in corpus("documents")}
    rows = queries.personal_data_spans(spark, corpus_dir).collect()
    assert len(rows) == len(corpus("documents"))
    for row in rows:
        spans = reference_base_spans(texts[row.doc_id])
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:6] == (
            *(sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS),
            sha256(",".join(serialized)),
        )
        assert set(serialized) <= set(row.spans.split(","))
        assert row.spans == "" or re.search("[0-9@]", texts[row.doc_id])


def test_base_spans_match_reference_on_random_fragments(frame, detector):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "1.",
        "255",
        "0256",
        "00.7",
        "4111 1111 1111 1111",
        "+49 (0)",
        "12345",
        *"_@. -😀",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)] + [
        "1.2.3.4 é " * 5000
    ]
    for row in find_personal_data(frame(enumerate(texts)), detector).collect():
        assert [span[:3] for span in row.spans if span.is_base] == reference_base_spans(
            row.text
        )


def test_detector_is_accurate_on_held_out_sentences(spark, detector):
    holdout_df = build_synthetic_examples(spark, 1200, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    outcomes = Counter()
    for row in find_personal_data(holdout_df, detector).collect():
        expected = set(map(tuple, row.truth))
        outcomes["found"] += len(expected & {span[:3] for span in row.spans})
        outcomes["false"] += len(
            {span[:3] for span in row.spans if not span.is_base} - expected
        )
        outcomes["true"] += len(expected)
    assert (
        outcomes["found"] > 0.95 * outcomes["true"]
        and outcomes["false"] < 0.03 * outcomes["true"]
    )


def test_corpus_examples_preserve_context_and_reformat_values(excerpts, corpus):
    corpus_text = "\0".join(doc["text"] or "" for doc in corpus("documents"))
    rows = excerpts.collect()
    assert {span.kind for row in rows for span in row.spans} == set(BASE_PATTERNS)
    for text, spans in rows:
        _, start, end = spans[0] if spans else (None, 0, 0)
        assert text[:start] in corpus_text and text[end:] in corpus_text
        assert set(map(tuple, spans)).isdisjoint(reference_base_spans(text))


# Hand-written sentences, independent of all training examples. Guillemets delimit the personal data spans.
ANNOTATED_TEXT = """
    Questions go to «email:m.okafor (at) riverside-clinic.org», who replies within a day.
    My inbox is «email:lena99 at postbox dot net» these days.
    Press enquiries: «email:office [at] tinyband [dot] fm»
    Stare at the dot until it fades.
    The intruder connected from «ip:2a02:8108:1140:945:2c1a:77ff:fe01:9b3e» at night.
    Logs show «ip:2607:f8b0:4005::200e» twice.
    The split was 1:02:33 and the ratio 3:2:1.
    She read out her Visa, «card:4111.1111.1111.1111», over the counter.
    Parcel 7712 4450 9981 2034 left the depot.
    Ring the surgery on «phone:020 7946 0958» before noon.
    You can text Maria at «phone:(312) 555-0187» if you are late.
    Erreichbar unter «phone:030 901820» oder per Post.
    His cell is «phone:6465550123».
    The city had 1 204 331 people in 1990-2000.
    See invoice 2024-118-7731 for the rest.
    The form lists his social security no. as «national_id:219-09-9999».
    Applicant «national_id:457-55-5462» was approved.
    Replacement part 310-22-8841 fits both models.
    Rent is paid into «iban:GB82 WEST 1234 5698 7654 32» monthly.
    Virement sur «iban:FR1420041010050500013M02606», merci.
    Voucher XM24 AB12 CD34 EF56 expires soon.
    Patient: J. Doe, DOB «birth_date:07/14/1962», no allergies.
    Her birthday, «birth_date:1991-11-02», fell on a Saturday.
    The treaty was signed on 28.06.1919 in a hall of mirrors.
    They moved to «address:48 Alder Grove Road» last spring.
    Leave it with the porter at «address:221 Baker Street».
    In 2019 Manchester United finished sixth.
""".split("\n")


def test_precision_and_recall_on_hand_written_sentences(frame, detector):
    annotated, expected = {
        re.sub(r"«\w+:|»", "", line): line for line in ANNOTATED_TEXT
    }, set()
    for text, line in annotated.items():
        expected |= {
            (kind, text, value) for kind, value in re.findall(r"«(\w+):(.*?)»", line)
        }
    rows = find_personal_data(frame(enumerate(annotated)), detector).collect()
    detected = {
        (span.kind, row.text, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
    }

    assert len(detected & expected) >= 0.9 * max(len(detected), len(expected)), (
        detected ^ expected
    )
    assert {kind for kind, *_ in detected & expected} == {kind for kind, *_ in expected}


def test_span_selection_matches_exhaustive_scoring_in_python(frame, detector):
    sentences = [example["text"] for example in generate_example_sentences(600, seed=3)]
    texts = [" ".join(sentences[start::100]) for start in range(100)]
    candidates = [
        (
            text,
            name,
            *match.span(),
            match[0],
            text[: match.start()][-40:],
            text[match.end() :][:40],
        )
        for text in texts
        for name, generator in CANDIDATE_GENERATORS.items()
        for match in regex.finditer(generator.pattern.regex, text)
        if name != "local_phone" or 7 <= len(extract_digits(match[0])) <= 15
    ]
    schema = "text STRING, pattern STRING, start INT, end INT, value STRING, before STRING, after STRING"
    rows = (
        frame(candidates, schema)
        .selectExpr("*", f"{FEATURE_VECTOR} AS features")
        .collect()
    )
    ranked = {
        text: [
            (start, -end, -2, kind, kind)
            for kind, start, end in reference_base_spans(text)
        ]
        for text in texts
    }
    for row, probability in zip(
        rows,
        detector.model.probability(np.array([row.features for row in rows])),
        strict=True,
    ):
        assert row.features[9:12] == [
            len(row.value),
            len(extract_digits(row.value)),
            len(set(extract_digits(row.value))) or 1,
        ]
        if probability > detector.thresholds[row.pattern] + 1e-12:
            ranked[row.text].append(
                (
                    row.start,
                    -row.end,
                    -probability,
                    row.pattern,
                    CANDIDATE_GENERATORS[row.pattern].kind,
                )
            )

    for row in find_personal_data(frame(enumerate(texts)), detector).collect():
        spans = sorted(ranked[row.text])
        selected = [
            x
            for n, x in enumerate(spans)
            if x[3] in BASE_PATTERNS or not any(other[1] <= x[1] for other in spans[:n])
        ]
        assert {span[:3] for span in row.spans} == {
            (kind, start, -end) for start, end, _, _, kind in selected
        }


def test_context_disambiguates_values_with_same_format(frame, detector):
    cases = {
        "Please call 415-555-0134 after six.": "Please call # after six.",
        "Your order 415-555-0134 has shipped.": None,
        "She was born on 12.03.1984 in a small town.": "She was born on # in a small town.",
        "The paper was published 12.03.1984 in a journal.": None,
        "Write to jo.doe [at] example [dot] org today": "Write to # today",
        "Pay to DE89 3704 0044 0532 0130 00, please": "Pay to #, please",
        "SSN 123-45-6789 and jo@example.org": "SSN # and #",
        "The train leaves at 12:30:45 with 1234567 people": None,
        "@" + "a" * 200_000 + " " + "1" * 200_000: None,
        "": None,
        None: None,
    }
    docs = frame([(text, "x") for text in cases] * 2, "text STRING, spans STRING")
    expected = {(redacted or text, "x"): 2 for text, redacted in cases.items()}
    assert (
        collect_multiset(redact_personal_data(docs, detector, "#"), "text", "spans")
        == expected
    )


def test_context_window_extends_past_adjacent_matches(frame):
    texts = [
        "SSN: 234567234, 345672345",
        "phone (room 214): 4155550134",
        "7" * 100,
        "é😀 1\n" * 30 + "x" * 50 + "2",
    ]
    matches_df = find_pattern_matches(
        frame(enumerate(texts)),
        {"digit": SpanPattern("[0-9]", check="value <> '4'")},
        context=40,
    )
    spans = [
        (text, *match.span())
        for text in texts
        for match in re.finditer("[0-35-9]", text)
    ]
    expected = Counter(
        (start, text[:start][-40:], text[end : end + 40]) for text, start, end in spans
    )
    assert collect_multiset(matches_df, "start", "before", "after") == expected


def test_handles_empty_training_set_and_empty_input(spark, frame):
    untrained = train_detector(build_synthetic_examples(spark, 0))
    spans = (
        find_personal_data(frame([(1, "call 415-555-0134 or a@b.example")]), untrained)
        .first()
        .spans
    )
    assert [span.kind for span in spans] == ["email"]
    assert find_personal_data(frame([]), untrained).collect() == []


def test_boosted_trees_are_calibrated_and_sql_scores_match(frame):
    rng = np.random.default_rng(2)
    features = rng.integers(0, 10, (9000, 2)).astype(float)
    true_probabilities = np.where((features[:, 0] > 6) ^ (features[:, 1] > 2), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probabilities
    model = fit_boosted_trees(
        features[:6000], labels[:6000], rounds=4, depth=2
    ).calibrated(features[6000:], labels[6000:])
    assert np.abs(model.probability(features) - true_probabilities).mean() < 0.03
    scored = np.array(
        frame(features[:50].tolist(), "a DOUBLE, b DOUBLE")
        .selectExpr("*", model.sql("ab"))
        .collect()
    )
    assert scored[:, 2] == pytest.approx(model.probability(scored[:, :2]))


def test_threshold_increases_to_meet_target_precision():
    probabilities = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([True, True, False, True, True])
    assert [
        find_threshold_for_precision(probabilities, labels, precision)
        for precision in (0.7, 0.9)
    ] == [0.5, 0.7]
