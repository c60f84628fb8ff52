"""Interval overlap join, implemented as an equi-join on a multi-level grid.

With a single cell width, either long intervals explode into many cells or short ones skew a few
cells. Instead, each interval is assigned a grid level whose cells are one to four times its length.
Two intervals are joined only at the level of the longer one, where each spans at most two cells, and
only in the cell where their overlap starts. Each pair is therefore emitted once, and an interval of
any length adds at most two rows per coarser level used by the other side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.functions.sql import array_of
from marketlake.session import materialize

# The finest level has cells of 2^20 microseconds, about a second. Each coarser level is four times as wide.
_MIN_CELL_BITS = 20

# Names of an interval's start and end columns.
IntervalColumns = tuple[str, str]


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_span: IntervalColumns,
    right_span: IntervalColumns,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join rows with equal keys where each interval starts before the other ends, and add ``overlap_micros``.

    Adjacent intervals do not overlap, but a zero-length interval strictly inside another does. An
    interval with a null key, start or end, or that ends before it starts, never matches. Duplicate
    rows are preserved. Apart from the keys, the two sides must not share column names.
    """
    left = _with_grid_level(left, left_span, side=1)
    right = _with_grid_level(right, right_span, side=0)
    (left_start, left_end), (right_start, right_end) = left_span, right_span
    overlap_start = f"greatest({left_start}, {right_start})"
    overlap_end = f"least({left_end}, {right_end})"
    return (
        _placed(left, left_span, right)
        .join(_placed(right, right_span, left), [*keys, "_grid", "_cell"])
        .filter(
            f"{left_start} < {right_end} AND {right_start} < {left_end} AND _cell = {_cell(overlap_start)}"
        )
        .selectExpr(
            "* EXCEPT (_grid, _cell)",
            f"unix_micros({overlap_end}) - unix_micros({overlap_start}) AS overlap_micros",
        )
    )


def _with_grid_level(rows: DataFrame, span: IntervalColumns, side: int) -> DataFrame:
    """Add each interval's grid level as ``_own``: log2 of its cell width (always even), plus ``side``.

    The two sides never share a level, so short intervals cannot join each other at a longer interval's level.
    """
    start, end = span
    length_micros = (
        f"greatest(unix_micros({end}) - unix_micros({start}), {2**_MIN_CELL_BITS})"
    )
    with_level = rows.filter(f"{start} <= {end}").selectExpr(
        "*", f"int(2 * ceil(log2({length_micros}) / 2)) + {side} AS _own"
    )
    return materialize(with_level, "intervals")


def _placed(rows: DataFrame, span: IntervalColumns, others: DataFrame) -> DataFrame:
    """Explode each interval into the cells it spans, at its own level and the other side's coarser levels."""
    # Safe to collect: at most 22 cell widths fit in 64 bits.
    levels = sorted(level for (level,) in others.select("_own").distinct().collect())
    start, end = span
    return (
        rows.selectExpr(
            "*",
            f"explode(array_append(CAST({array_of(levels)} AS ARRAY<INT>), _own)) AS _grid",
        )
        .filter("_grid >= _own")
        .selectExpr(
            "* EXCEPT (_own)",
            f"explode(sequence({_cell(start)}, {_cell(end)})) AS _cell",
        )
    )


def _cell(timestamp: str) -> str:
    return f"shiftright(unix_micros({timestamp}), _grid & -2)"
