"""Maximum drawdown of a price series, computed with a mergeable aggregate.

Four points summarize a segment of a series: its maximum, its minimum, and the peak and trough of its
maximum drawdown. The maximum drawdown across segments either lies within one segment, or runs from
the maximum of one to the minimum of a later one. Summarizing the segments' points therefore gives
the summary of the whole series, so one aggregate function serves both the partial and merge steps.
"""

import sys
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id

from marketlake.functions.numbers import difference, safe_divide
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import join_summary
from marketlake.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_SLICE = 2_000_000


def compute_max_drawdown(
    df: DataFrame, keys: Sequence[str], time_col: str, price_col: str
) -> DataFrame:
    """Return each key's ``point_count`` and ``max_drawdown``, the largest relative decline from a running peak.

    ``peak`` and ``trough`` are structs of ``at`` and ``price``. Ties are detected with exact
    arithmetic, and the earliest point is chosen. ``recovered_at`` is when the price next reached the
    peak price. If the price never falls, the drawdown is 0 and those three columns are null. The
    input must have one row per key and timestamp, with positive prices.
    """
    points = materialize(
        df.selectExpr(*keys, f"unix_micros({time_col}) AS at", f"{price_col} AS price"),
        "series",
    )
    num_partitions = max(
        points.count() // POINTS_PER_SLICE + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = points.repartitionByRange(num_partitions, *keys, "at").withColumn(
        "_slice", spark_partition_id()
    )
    return_type = f"ARRAY<STRUCT<at: BIGINT, price: {points.schema['price'].dataType.simpleString()}>>"
    points_agg = arrow_udf(_find_drawdown_points, return_type)("at", "price").alias(
        "marks"
    )
    partial = (
        partitioned.groupBy(*keys, "_slice")
        .agg(points_agg)
        .selectExpr(*keys, "inline(marks)")
    )
    drawdowns = (
        partial.groupBy(*keys)
        .agg(points_agg)
        .selectExpr(*keys, "marks[2] AS peak", "marks[3] AS trough")
    )
    summary = aggregate(
        join_summary(
            points, drawdowns.filter("trough.price < peak.price"), keys, "left"
        ),
        [*keys, "peak", "trough"],
        point_count="count(*)",
        recovered="min(IF(at > trough.at AND price >= peak.price, at, NULL))",
    )
    point_exprs = (
        f"IF({c} IS NULL, NULL, (timestamp_micros({c}.at) AS at, {c}.price)) AS {c}"
        for c in ("peak", "trough")
    )
    return summary.selectExpr(
        *keys,
        "point_count",
        f"coalesce({safe_divide(difference('peak.price', 'trough.price'), 'peak.price')}, 0D) AS max_drawdown",
        *point_exprs,
        "timestamp_micros(recovered) AS recovered_at",
    )


def _find_drawdown_points(times: pa.Array, prices: pa.Array) -> list:
    """Return the maximum, minimum, drawdown peak and drawdown trough. The input need not be sorted."""
    sort_indices = pc.sort_indices(times)
    times, prices = times.take(sort_indices), prices.take(sort_indices)
    ranks = pc.rank(prices, tiebreaker="dense").to_numpy()
    running_max = np.maximum.accumulate(ranks)
    peak_indices = running_max.searchsorted(running_max)
    float_prices = prices.cast(pa.float64()).to_numpy()
    ratios = float_prices / float_prices[peak_indices]
    # Doubles are inexact, so use them only to select candidates. Keep the first occurrence of each
    # (price, peak price) pair, then compare exactly with fractions.
    candidates = np.flatnonzero(ratios <= ratios.min() * (1 + 1e-9))
    candidates = candidates[
        np.unique(
            np.stack([ranks[candidates], running_max[candidates]]),
            axis=1,
            return_index=True,
        )[1]
    ]
    trough = min(
        candidates,
        key=lambda i: (
            Fraction(prices[i].as_py()) / Fraction(prices[peak_indices[i]].as_py()),
            i,
        ),
    )
    point_indices = (ranks.argmax(), ranks.argmin(), peak_indices[trough], trough)
    return [{"at": times[i].as_py(), "price": prices[i].as_py()} for i in point_indices]
