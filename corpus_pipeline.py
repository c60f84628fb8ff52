"""Preprocessing pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns, including extra ones. The first stage drops
null and empty texts and the second drops duplicate rows; later stages pass such rows through. Empty
input produces empty output. Every stage processes a text in a single task, regardless of its length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketlake.llm import pieces
from marketlake.llm.corpus import read_corpus_table, configure_session
from marketlake.llm.credentials import redact_secrets
from marketlake.llm.decontamination import decontaminate
from marketlake.llm.jaccard import drop_near_duplicates
from marketlake.llm.language import filter_by_language_score, train_language_model
from marketlake.llm.queries import load_piece_model
from marketlake.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the labelled documents and drop documents that match none of its languages."""
    configure_session(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    configure_session(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return _refresh_char_count(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret and associated credential part with a placeholder."""
    configure_session(spark)
    return _refresh_char_count(redact_secrets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, overwriting existing columns. Null text yields no tokens."""
    configure_session(spark)
    return pieces.encode(docs, load_piece_model()).withColumn(
        "n_tokens", expr("bigint(size(token_ids))")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", remove_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", expr("bigint(length(text))"))
        if "n_chars" in docs.columns
        else docs
    )
