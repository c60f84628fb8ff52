import random
import re
from collections import Counter

import numpy as np

from marketlake.llm import queries
from marketlake.llm.decision_list import Condition, DecisionList, fit_decision_list
from marketlake.llm.quality import (
    apply_quality_rules,
    train_quality_rules,
    compute_text_statistics,
)
from tests.llm.texts import collect_multiset, generate_unique_words, windows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngram_counts = Counter(windows(words, 8))
    repeated = {
        start + offset
        for start, ngram in enumerate(windows(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_query_matches_reference_counts(spark, corpus_dir, corpus):
    rows = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = Counter(
        (doc["doc_id"], *reference_counts(doc["text"])) for doc in corpus("documents")
    )
    assert Counter(row[:7] for row in rows) == expected
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in rows
    )


def test_learned_rules_generalize_to_held_out_labels(spark, corpus_dir):
    statistics = compute_text_statistics(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    rules = train_quality_rules(statistics, labels.filter("doc_id % 2 = 0"))
    holdout_df = (
        apply_quality_rules(statistics, rules)
        .join(labels, "doc_id")
        .filter("doc_id % 2 = 1 AND n_words >= 20")
    )
    confusion = collect_multiset(holdout_df, "quality", "kept")
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 5 * confusion[0, True]
    )


def test_base_rules_at_boundary_values(frame):
    words = generate_unique_words(random.Random(1), 100)
    texts = [
        words[:19],
        words[:20],
        words[:85] + words[:15],
        words[:84] + words[:15],
        ["a"] * 8,
        ["a"] * 9,
    ]
    docs = frame(
        [(n, " ".join(text), "x") for n, text in enumerate(texts)],
        "doc_id BIGINT, text STRING, words STRING",
    )
    result = (
        apply_quality_rules(compute_text_statistics(docs), DecisionList(()))
        .orderBy("doc_id")
        .select("n_repeat_words", "kept")
    )
    assert result.collect() == [
        (0, False),
        (0, True),
        (30, True),
        (30, False),
        (0, False),
        (9, False),
    ]


def test_null_tied_and_missing_labels_produce_no_rules(frame):
    rng = random.Random(2)
    statistics = compute_text_statistics(
        frame([(n, " ".join(generate_unique_words(rng, 30 + n))) for n in range(12)])
    )
    tied_labels = [(n, quality) for n in range(6) for quality in (0, 1, None)]
    assert (
        train_quality_rules(
            statistics, frame([*tied_labels, (7, 1), (8, 1), (None, 0)], LABELS_SCHEMA)
        ).rules
        == ()
    )
    empty_df = compute_text_statistics(frame([]))
    assert (
        apply_quality_rules(
            empty_df, train_quality_rules(empty_df, frame([], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(3)
    columns = dict(zip("abcd", rng.random((4, 6000)), strict=True))
    true_labels = (columns["a"] > 0.7) & (columns["b"] <= 0.4) | (columns["c"] > 0.9)
    model = fit_decision_list(columns, true_labels ^ (rng.random(6000) < 0.03))
    rejected = np.any(
        [
            np.all([condition.holds(columns) for condition in rule], axis=0)
            for rule in model.rules
        ],
        axis=0,
    )
    assert (rejected == true_labels).mean() > 0.99 and len(model.rules) <= 8


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("id", True, 1.5), Condition("id", False, 2.5)),
            (Condition("id", True, 0.5),),
        )
    )
    matched_rules = [
        row[0] for row in spark.range(4).selectExpr(rules.rejecting_rule()).collect()
    ]
    assert matched_rules == [None, "id > 0.5", "id > 1.5 AND id <= 2.5", "id > 0.5"]
