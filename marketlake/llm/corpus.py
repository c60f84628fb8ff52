"""Corpus table loading and helpers shared by all operators."""

import string

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, pmod, struct, xxhash64

from marketlake.session import configure

SPARK_CONF = {
    # Once a step is materialised to shared storage, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Identical texts have identical findings, so findings are computed once per content hash.
TEXT_KEY = "unhex(sha2(coalesce(text, ''), 256))"

_HASH_RANGE = 1 << 52


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for text processing and read ``<name>.parquet`` from a corpus directory."""
    return configure_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and ``SPARK_CONF`` to a running session and return it."""
    for key, value in SPARK_CONF.items():
        spark.conf.set(key, value)
    return configure(spark)


def ascii_lower(text_expr: str) -> str:
    """Return a SQL expression that lowercases only A-Z, using ``lower`` as a fast path for all-ASCII text."""
    translate_expr = f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"IF(octet_length({text_expr}) = length({text_expr}), lower({text_expr}), {translate_expr})"


def left_join_findings(
    df: DataFrame, key_expr: str, findings_df: DataFrame
) -> DataFrame:
    """Left join ``findings_df``, whose first column is a unique join key matching ``key_expr``.

    Unmatched rows get nulls, and columns of the same name are replaced. The findings are
    rebalanced first, which lets Spark split the partition of a heavily skewed key.
    """
    join_key = _unused_column_name(df)
    keyed_df = df.withColumn(join_key, expr(key_expr)).drop(*findings_df.columns[1:])
    rebalanced_df = findings_df.withColumnRenamed(
        findings_df.columns[0], join_key
    ).hint("rebalance")
    return keyed_df.join(rebalanced_df, join_key, "left").drop(join_key)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> list[Row]:
    """Collect up to ``max_rows`` rows with the lowest ``key`` hashes, in hash order, for model training.

    A top-k alone would fetch ``max_rows`` rows from every task, so the input is first filtered to
    slightly more than that number in total.
    """
    key_hash = pmod(xxhash64(key), _HASH_RANGE)
    sampled_df = df.filter(
        key_hash
        < (max_rows + 6 * max_rows**0.5 + 20) / max(df.count(), 1) * _HASH_RANGE
    )
    return sampled_df.orderBy(key_hash, *df.columns).limit(max_rows).collect()


def pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all columns, avoiding name collisions with temporary columns."""
    return docs.select(*columns, struct("*").alias("row"))


def unpack_rows(df: DataFrame, text_expr: str | None = None) -> DataFrame:
    """Expand the ``row`` struct created by ``pack_rows``, replacing its text with ``text_expr`` if given."""
    if text_expr is not None:
        df = df.select(col("row").withField("text", expr(text_expr)).alias("row"))
    return df.select("row.*")


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns))) + "key"
