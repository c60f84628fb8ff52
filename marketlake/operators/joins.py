"""Null-safe and skew-aware join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal like ``groupBy`` does. Key columns come from the left side."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key back to a DataFrame whose keys may be skewed.

    A summary that is small at runtime is broadcast. For a larger one, Spark splits the join's skewed
    partitions, but only if both sides come directly from a shuffle. The join would otherwise reuse
    the aggregate's output partitioning, so the summary is rebalanced first.
    """
    return null_safe_join(df, summary.hint("rebalance"), keys, how)
