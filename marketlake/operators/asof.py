"""As-of, band and effective-dated joins.

As plain inequality joins, these would compare all rows of a key with each other in a single task.
Including time in the partitioning spreads a hot key across the cluster. Null keys and null
timestamps never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from marketlake.functions.times import period_number
from marketlake.operators.history import forward_fill
from marketlake.operators.joins import union_all
from marketlake.session import materialize


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Add ``match``: the latest right row at or before each left row, within ``tolerance_seconds``.

    Both sides are unioned and range-partitioned, so no rows are duplicated and even a burst at one
    timestamp is spread across tasks. ``right`` must have one row per key and timestamp.
    """
    candidates = right.dropna(subset=[*keys, time_col]).selectExpr(
        *keys, time_col, "struct(*) AS _candidate", "-1L AS _row"
    )
    probes = left.selectExpr("*", "monotonically_increasing_id() AS _row")
    within_tolerance = (
        f"_candidate.{time_col} + INTERVAL {tolerance_seconds} SECONDS >= {time_col}"
    )
    return (
        forward_fill(
            union_all([probes, candidates]), keys, [time_col, "_row"], "_candidate"
        )
        .filter("_row >= 0")
        .selectExpr(
            "* EXCEPT (_row, _candidate)",
            f"IF({within_tolerance}, _candidate, NULL) AS match",
        )
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join rows with equal keys whose timestamps are at most ``tolerance_seconds`` apart, in either direction.

    Time buckets are as wide as the band, so each left row probes at most two buckets.
    """
    bucket_seconds = 2 * max(tolerance_seconds, 1)
    tolerance = f"INTERVAL {tolerance_seconds} SECONDS"
    earliest = f"{left_time_col} - {tolerance}"
    latest = f"{left_time_col} + {tolerance}"
    buckets = f"sequence({period_number(earliest, bucket_seconds)}, {period_number(latest, bucket_seconds)})"
    probes = left.selectExpr("*", f"explode({buckets}) AS _slice")
    candidates = right.selectExpr(
        "*", f"{period_number(right_time_col, bucket_seconds)} AS _slice"
    )
    pairs = probes.join(candidates, [*keys, "_slice"])
    return pairs.filter(f"{right_time_col} BETWEEN {earliest} AND {latest}").drop(
        "_slice"
    )


def join_effective_dated(
    df: DataFrame, date_col: str, series: DataFrame, effective_date_col: str
) -> DataFrame:
    """Left-join each row to the latest ``series`` entry effective on or before its date.

    ``series`` must have a single ``series_id`` and one row per date. It is forward-filled to every
    calendar day in its range, which bounds its size and turns the lookup into an equi-join. Dates
    after that range use the last entry.
    """
    series = materialize(series, "dated-series")
    max_date = series.selectExpr(f"max({effective_date_col})").scalar()
    valid_to = f"coalesce(lead({effective_date_col}) OVER (PARTITION BY series_id ORDER BY {effective_date_col}) - 1, {effective_date_col})"
    daily_series = series.selectExpr("*", f"{valid_to} AS _until").selectExpr(
        "* EXCEPT (_until)", f"explode(sequence({effective_date_col}, _until)) AS _day"
    )
    lookup_date = when(col(date_col) > max_date, max_date).otherwise(col(date_col))
    return (
        df.withColumn("_day", lookup_date)
        .join(daily_series, "_day", "left")
        .drop("_day")
    )
