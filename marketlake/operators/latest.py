"""Deduplication to one row per key.

Spark plans ``row_number() = 1`` with a window group limit before the shuffle, so each map task emits
at most one row per key and hot keys do not cause skew. Null keys are grouped together, and null
sorts as the greatest value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.functions.sql import comma_join


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the largest ``order_by`` value for each key."""
    return _top_row_per_key(df, keys, [f"{expr} DESC NULLS FIRST" for expr in order_by])


def earliest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` value for each key."""
    return _top_row_per_key(df, keys, [f"{expr} ASC NULLS LAST" for expr in order_by])


def _top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    row_number = f"row_number() OVER (PARTITION BY {comma_join(keys)} ORDER BY {comma_join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
