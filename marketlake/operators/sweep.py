"""Sweep-line interval aggregations that avoid generating overlapping pairs.

When many intervals overlap, the number of pairs grows quadratically, while the number of endpoints
grows linearly. Endpoints with the same timestamp are pre-aggregated before the shuffle, and running
totals are computed in slices, so no single task has to process all intervals of a key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.functions.sql import identifier
from marketlake.operators.grouping import aggregate
from marketlake.operators.history import running_totals
from marketlake.operators.intervals import IntervalColumns
from marketlake.operators.joins import join_summary
from marketlake.session import materialize

# Use DECIMAL because summing timestamps over all rows would overflow a 64-bit integer.
_MICROS_EXPR = "CAST(unix_micros(_at) AS DECIMAL(19, 0))"


def merge_intervals(
    df: DataFrame, interval: IntervalColumns, keys: Sequence[str]
) -> DataFrame:
    """Merge overlapping intervals per key, with their ``interval_count`` and ``peak`` concurrency.

    Adjacent intervals are merged but do not count as concurrent. Intervals with a null endpoint or a
    non-positive duration are dropped. Duplicate rows are each counted, and null keys are treated as equal.
    """
    start, end = interval
    endpoints = _explode_endpoints(df.filter(f"{start} < {end}"), interval, keys)
    endpoint_counts = aggregate(
        endpoints, [*keys, "_at"], _starts="sum(_starts)", _ends="sum(_ends)"
    )
    open_counts = running_totals(
        endpoint_counts, keys, ["_at"], _open="_starts - _ends"
    )
    numbered = running_totals(
        open_counts, keys, ["_at"], _number="int(_open = _starts - _ends)"
    )
    agg_exprs = {
        start: "min(_at)",
        end: "max(_at)",
        "interval_count": "sum(_starts)",
        "peak": "max(_open)",
    }
    return aggregate(numbered, [*keys, "_number"], **agg_exprs).drop("_number")


def with_overlap_totals(
    left: DataFrame,
    right: DataFrame,
    left_interval: IntervalColumns,
    right_interval: IntervalColumns,
    keys: Sequence[str],
) -> DataFrame:
    """Add ``overlap_count`` and ``overlap_seconds`` to each left row, totaled over its ``overlap_join`` matches.

    Unmatched rows get zeros, so filtering on the count is equivalent to a semi or anti join.
    """
    (start, end), (right_start, right_end) = left_interval, right_interval
    left = materialize(left, "intervals")
    right_endpoints = _explode_endpoints(
        right.filter(f"{right_start} <= {right_end}").dropna(subset=keys),
        right_interval,
        keys,
    )
    query_points = left.selectExpr(
        *keys, f"explode(array({start}, {end})) AS _at", "TRUE AS _is_asked"
    )
    endpoint_counts = aggregate(
        right_endpoints.unionByName(query_points, allowMissingColumns=True).filter(
            "_at IS NOT NULL"
        ),
        [*keys, "_at"],
        _is_asked="any(_is_asked)",
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in ("_starts", "_ends", "_points")
        },
    )
    cumulative = running_totals(
        endpoint_counts,
        keys,
        ["_at"],
        _started="_starts",
        _ended="_ends",
        _moment=f"(_starts - _ends) * {_MICROS_EXPR}",
    )
    # ``spent`` is the cumulative duration of all right intervals up to a timestamp.
    totals_expr = f"""struct(
        _started - _starts AS started_before, _ended AS ended, _points AS points,
        (_started - _ended) * {_MICROS_EXPR} - _moment AS spent)"""
    totals = materialize(
        cumulative.filter("_is_asked").selectExpr(
            *keys, "_at", f"{totals_expr} AS _reading"
        ),
        "readings",
    )

    joined = left
    for endpoint, alias in ((start, "_first"), (end, "_last")):
        joined = join_summary(
            joined,
            totals.withColumnsRenamed({"_at": endpoint, "_reading": alias}),
            [*keys, endpoint],
            "left",
        )
    # If both intervals are zero-length at the same timestamp, the right one is in ``ended`` but not ``started_before``.
    count_expr = (
        f"_last.started_before - _first.ended + IF({start} = {end}, _first.points, 0)"
    )
    return joined.selectExpr(
        *map(identifier, left.columns),
        f"IF({start} <= {end}, {count_expr}, 0) AS overlap_count",
        f"IF({start} <= {end}, double(_last.spent - _first.spent) / 1e6, 0) AS overlap_seconds",
    )


def _explode_endpoints(
    df: DataFrame, interval: IntervalColumns, keys: Sequence[str]
) -> DataFrame:
    start, end = interval
    stack_expr = f"stack(2, {start}, 1, 0, int({start} = {end}), {end}, 0, 1, 0) AS (_at, _starts, _ends, _points)"
    return df.selectExpr(*keys, stack_expr)
