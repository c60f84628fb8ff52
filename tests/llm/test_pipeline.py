import re
from collections import Counter

import pytest

import corpus_pipeline
from marketlake.llm import pieces, queries
from marketlake.session import materialize
from tests.llm import test_decontamination, test_jaccard
from tests.llm.test_credentials import reference_base_spans
from tests.llm.texts import split_alphanumeric_words, collect_multiset

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "spans",
    "score",
    "n_words",
    "text_key",
    "component_id",
    "a.b",
)


@pytest.fixture(scope="module")
def steps(spark, corpus_dir) -> dict[str, tuple[list, list]]:
    """Return the input and output rows of every stage except the last, keyed by stage name."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs = docs.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, corpus_dir), name)
        assert result.dtypes == docs.dtypes
        rows_by_stage[name], docs = (docs.collect(), result.collect()), result
    return rows_by_stage


def test_extra_columns_pass_through(steps):
    assert {
        row[name] for row in steps["secret_scan"][1] for name in CONFLICTING_COLUMNS
    } == {"own"}


def test_language_id_keeps_labelled_documents_and_drops_those_without_letters(steps):
    input_rows, output_rows = steps["language_id"]
    assert set(output_rows) <= set(input_rows) and all(
        re.search(r"[^\W\d]", row.text) for row in output_rows
    )
    assert sum(row.lang is not None for row in output_rows) >= 0.99 * sum(
        row.lang is not None for row in input_rows
    )


def test_deduplication_keeps_first_document_per_cluster(steps):
    input_rows, output_rows = steps["near_duplicates"]
    components = test_jaccard.brute_force_components(
        [(row.doc_id, row.text) for row in input_rows], 5, 80
    )
    assert sorted(row.doc_id for row in output_rows) == sorted(
        {component for _, _, component, _ in components}
    )
    assert set(output_rows) < set(input_rows)


def test_decontamination_removes_all_benchmark_ngrams(steps, corpus):
    items = (
        (item["item_id"], split_alphanumeric_words(item["text"]))
        for item in corpus("benchmark")
    )
    index = test_decontamination.build_ngram_index(items, 10)
    input_rows, output_rows = steps["decontamination"]

    def filter_uncontaminated(rows) -> set:
        return {
            row
            for row in rows
            if not test_decontamination.brute_force_matches(
                split_alphanumeric_words(row.text), index
            )[0]
        }

    assert (
        filter_uncontaminated(input_rows)
        < filter_uncontaminated(output_rows)
        == set(output_rows)
    )


def test_secret_scan_redacts_all_secrets(steps):
    input_rows, output_rows = steps["secret_scan"]
    assert len(output_rows) == len(input_rows) and {
        row for row in input_rows if not reference_base_spans(row.text)
    } < set(output_rows)
    assert not any(
        reference_base_spans(row.text) or row.n_chars != len(row.text)
        for row in output_rows
    )


def test_full_pipeline_tokenizes_cleaned_texts(spark, corpus_dir, steps):
    result = pieces.decode(
        corpus_pipeline.run(spark, corpus_dir), queries.load_piece_model()
    )
    cleaned = {
        row.doc_id: row.text.replace("▁", " ") for row in steps["secret_scan"][1]
    }
    assert dict(result.select("doc_id", "decoded").collect()) == cleaned


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stage_preserves_edge_case_rows(
    spark, frame, corpus_dir, name, stage
):
    rows = [
        (1, None, "own"),
        (2, "", "own"),
        (None, " ", None),
        (3, "some words", "own"),
    ]
    docs = frame(rows, "doc_id BIGINT, text STRING, n_tokens STRING")
    if name == "tokenization":
        rows = [
            (*row[:2], count) for row, count in zip(rows, (0, 0, 1, 2), strict=True)
        ]
    assert collect_multiset(stage(spark, docs, corpus_dir), *docs.columns) == Counter(
        rows
    )


def test_empty_input_returns_no_rows(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir), name)
    assert docs.collect() == []
