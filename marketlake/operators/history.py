"""Window operations over ordered series that are too large for one task.

A window partitioned by key alone would sort a key's entire history in one task. These operators
first process slices (range partitions of the ordered rows), then combine the slices using one summary
row each. Slices have similar row counts, so a one-second burst is spread as evenly as a long history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from marketlake.functions.sql import identifier, comma_join
from marketlake.functions.times import period_number
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import join_summary, null_safe_join
from marketlake.session import materialize


def gaps(
    rows: DataFrame, keys: Sequence[str], time: str, step_seconds: int
) -> DataFrame:
    """Find consecutive timestamps more than one step apart, with the number of ``missing`` steps between them.

    Such a gap cannot fit inside a time bucket one step wide, so only each bucket's first and last
    timestamps are compared.
    """
    step_micros = step_seconds * 1_000_000
    buckets = aggregate(
        rows,
        [*keys, f"{period_number(time, step_seconds)} AS _slice"],
        gap_before=f"min({time})",
        _last=f"max({time})",
    )
    gap_micros = "unix_micros(gap_before) - unix_micros(gap_after)"
    return (
        buckets.selectExpr(
            *keys,
            f"lag(_last) {_over_clause(keys, ['_slice'])} AS gap_after",
            "gap_before",
        )
        .filter(f"{gap_micros} > {step_micros}")
        .selectExpr("*", f"({gap_micros} - 1) DIV {step_micros} AS missing")
    )


def summarize_changes(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Return each key's version and change counts, and its first, last, minimum and maximum value.

    The first ``order`` column must be a timestamp; ``last_changed_at`` is its value at the last change.
    """
    slice_keys = [*keys, "_slice"]
    flagged = _range_partition(rows, keys, order).selectExpr(
        "*", f"{value} <> lag({value}) {_over_clause(slice_keys, order)} AS _changed"
    )
    slice_summaries = aggregate(
        flagged,
        slice_keys,
        _rows="count(*)",
        _changes="count_if(_changed)",
        _first=f"min_by({value}, struct({comma_join(order)}))",
        _last=f"max_by({value}, struct({comma_join(order)}))",
        _min=f"min({value})",
        _max=f"max({value})",
        _starts_at=f"min({order[0]})",
        _changed_at=f"max(IF(_changed, {order[0]}, NULL))",
    ).selectExpr(
        "*", f"_first <> lag(_last) {_over_clause(keys, ['_slice'])} AS _starts_changed"
    )
    return aggregate(
        slice_summaries,
        keys,
        version_count="sum(_rows)",
        change_count="sum(_changes) + count_if(_starts_changed)",
        first_value="min_by(_first, _slice)",
        last_value="max_by(_last, _slice)",
        min_value="min(_min)",
        max_value="max(_max)",
        last_changed_at="max(coalesce(_changed_at, IF(_starts_changed, _starts_at, NULL)))",
    )


def build_scd2_periods(
    rows: DataFrame, keys: Sequence[str], time: str, attributes: Sequence[str]
) -> DataFrame:
    """Build a type 2 slowly changing dimension with one row per consecutive run of equal attributes.

    ``rows`` must have one row per key and timestamp. Runs are numbered by ``version`` from 1, and
    each is valid from its first timestamp until the next run starts.
    """
    slice_keys = [*keys, "_slice"]
    row_window = _over_clause(slice_keys, ["valid_from"])
    slice_window = _over_clause(keys, ["_slice"])
    states = rows.selectExpr(
        *keys, f"{time} AS valid_from", f"struct({comma_join(attributes)}) AS _state"
    )
    run_starts = (
        _range_partition(states, keys, ["valid_from"])
        .selectExpr("*", f"_state <=> lag(_state) {row_window} AS _repeats")
        .filter("NOT _repeats")
        .selectExpr(
            "*",
            f"row_number() {row_window} AS _place",
            f"lead(valid_from) {row_window} AS _end",
        )
    )
    run_starts = materialize(run_starts, "run-starts")

    # A slice's first run is not a new version if it continues the previous slice's last run.
    first_new_start = "IF(_carries_on = 1, _second_at, _first_at)"
    slice_summaries = (
        aggregate(
            run_starts,
            slice_keys,
            _runs="count(*)",
            _first="min_by(_state, _place)",
            _last="max_by(_state, _place)",
            _first_at="min(valid_from)",
            _second_at="min(_end)",
        )
        .selectExpr(
            "*", f"CAST(_first <=> lag(_last) {slice_window} AS INT) AS _carries_on"
        )
        .selectExpr(
            *slice_keys,
            "_carries_on",
            f"sum(_runs - _carries_on) {slice_window} - _runs AS _offset",
            f"lead({first_new_start}) IGNORE NULLS {slice_window} AS _next_start",
        )
    )
    return (
        null_safe_join(run_starts, slice_summaries, slice_keys)
        .filter("_place > _carries_on")
        .selectExpr(
            *keys,
            "CAST(_offset + _place AS INT) AS version",
            "_state.*",
            "valid_from",
            "coalesce(_end, _next_start) AS valid_to",
            "coalesce(_end, _next_start) IS NULL AS is_current",
        )
    )


def with_sequence_context(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, state: str
) -> DataFrame:
    """Add ``neighbours`` (up to two values on each side) and ``place_in_run`` (position in a run of equal states).

    ``rows`` must have one row per key and timestamp, with non-null ``time`` and ``value``.
    """
    slice_keys = [*keys, "_slice"]
    row_window = _over_clause(slice_keys, [time])
    slice_window = _over_clause(keys, ["_slice"])

    def take_last_two(array_expr: str) -> str:
        return f"reverse(slice(reverse({array_expr}), 1, 2))"

    def collect_over(expr: str, window: str, frame: str) -> str:
        return f"collect_list({expr}) {window[:-1]} ROWS BETWEEN {frame})"

    preceding = "2 PRECEDING AND 1 PRECEDING"
    following = "1 FOLLOWING AND 2 FOLLOWING"
    partial = (
        _range_partition(rows, keys, [time])
        .selectExpr(
            "*",
            f"{value} AS _value",
            f"{state} AS _state",
            f"row_number() {row_window} AS _place",
            f"{collect_over(value, row_window, preceding)} AS _before",
            f"{collect_over(value, row_window, following)} AS _after",
            f"{state} <=> lag({state}) {row_window} AS _repeats",
        )
        .selectExpr("*", f"max(IF(_repeats, NULL, _place)) {row_window} AS _run_start")
    )
    partial = materialize(partial, "sequences")
    slice_summaries = (
        aggregate(
            partial,
            slice_keys,
            _rows="count(*)",
            _head="min_by(slice(array_prepend(_after, _value), 1, 2), _place)",
            _tail=f"max_by({take_last_two('array_append(_before, _value)')}, _place)",
            _first="min_by(_state, _place)",
            _last="max_by(_state, _place)",
            _last_start="max(_run_start)",
        )
        .selectExpr("*", f"sum(_rows) {slice_window} - _rows AS _offset")
        .selectExpr("*", f"_first <=> lag(_last) {slice_window} AS _carries_on")
        .selectExpr(
            "*",
            "IF(_carries_on AND _last_start = 1, NULL, _offset + _last_start) AS _own_run",
        )
        .selectExpr("*", f"max(_own_run) {slice_window} AS _open_run")
        .selectExpr(
            *slice_keys,
            f"flatten({collect_over('_tail', slice_window, preceding)}) AS _earlier",
            f"flatten({collect_over('_head', slice_window, following)}) AS _later",
            f"IF(_carries_on, _offset + 1 - lag(_open_run) {slice_window}, 0) AS _carried",
        )
    )
    return join_summary(partial, slice_summaries, slice_keys).selectExpr(
        *map(identifier, rows.columns),
        f"concat({take_last_two('concat(_earlier, _before)')}, slice(concat(_after, _later), 1, 2)) AS neighbours",
        "_place - _run_start + 1 + IF(_run_start = 1, coalesce(_carried, 0), 0) AS place_in_run",
    )


def forward_fill(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Replace nulls in ``column`` with the last preceding non-null value. ``order`` must be unique within a key."""
    slice_keys = [*keys, "_slice"]
    fill_expr = f"last({column}) IGNORE NULLS {_over_clause(slice_keys, order)}"
    partial = materialize(
        _range_partition(rows, keys, order).withColumn(column, F.expr(fill_expr)),
        "filled-slices",
    )
    last_values = aggregate(
        partial, slice_keys, _last=f"max_by({column}, struct({comma_join(order)}))"
    )
    carryover = last_values.selectExpr(
        *slice_keys,
        f"lag(_last) IGNORE NULLS {_over_clause(keys, ['_slice'])} AS _carried",
    )
    filled = join_summary(partial, carryover, slice_keys).withColumn(
        column, coalesce(column, "_carried")
    )
    return filled.drop("_slice", "_carried")


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **amounts: str
) -> DataFrame:
    """Add each amount's cumulative sum per key, including the current row. Amounts must not be null."""
    slice_keys = [*keys, "_slice"]
    row_window = _over_clause(slice_keys, order)
    slice_window = _over_clause(keys, ["_slice"])
    sum_exprs = (
        f"sum({amount}) {row_window} AS {name}" for name, amount in amounts.items()
    )
    partial = materialize(
        _range_partition(rows, keys, order).selectExpr("*", *sum_exprs),
        "running-totals",
    )
    slice_sums = aggregate(
        partial,
        slice_keys,
        **{name: f"sum({amount})" for name, amount in amounts.items()},
    )
    offsets = slice_sums.selectExpr(
        *slice_keys,
        *(f"sum({name}) {slice_window} - {name} AS _{name}" for name in amounts),
    )
    total_exprs = (f"{name} + _{name} AS {name}" for name in amounts)
    return join_summary(partial, offsets, slice_keys).selectExpr(
        *map(identifier, rows.columns), *total_exprs
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Materialize because repartitionByRange reads its input twice, first to sample the range boundaries.
    partitioned = materialize(rows, "series").repartitionByRange(*keys, *order)
    return partitioned.selectExpr("*", "spark_partition_id() AS _slice")


def _over_clause(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {comma_join(keys)} ORDER BY {comma_join(order)})"
