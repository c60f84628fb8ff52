"""Exponential moving averages (EMAs) computed with window functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import comma_join, literal

# Rows per block. Weights grow as decay^-n within a block, so this must be small enough to avoid overflow.
_BLOCK_SIZE = 128


def with_exponential_moving_averages(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_col: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Add one EMA column per span: ``e[0] = x[0]`` and ``e[n] = a * x[n] + (1 - a) * e[n - 1]``.

    Uses the full history, with ``a = 2 / (span + 1)``. The recurrence is computed as a running sum
    of rescaled values that restarts in each block of rows, plus the decayed totals of the earlier
    blocks. Each series is sorted in a single task, so this suits low-frequency data such as daily.
    """
    if any(span < 2 for span in spans.values()):
        raise ConfigurationError("a span must be at least 2")
    running_frame = f"ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    partition_by = f"PARTITION BY {comma_join(keys)}"
    block_window = f"OVER ({partition_by}, _n DIV {_BLOCK_SIZE} {running_frame})"
    preceding_window = f"OVER ({partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    block_offset = f"(_n % {_BLOCK_SIZE})"
    block_exprs, ema_exprs = [], []
    for name, span in spans.items():
        alpha = 2 / (span + 1)
        decay = literal(1 - alpha)
        weighted = f"IF(_n = 0, 1D, {literal(alpha)}) * CAST({value_col} AS DOUBLE)"
        scale = f"pow({decay}, {block_offset})"
        block_exprs.append(
            f"{scale} * sum({weighted} / {scale}) {block_window} AS _{name}"
        )
        block_totals = f"collect_list(IF({block_offset} = {_BLOCK_SIZE - 1}, _{name}, NULL)) {preceding_window}"
        carryover = f"aggregate({block_totals}, 0D, (old, new) -> old * pow({decay}, {_BLOCK_SIZE}) + new)"
        ema_exprs.append(f"_{name} + {carryover} * {scale} * {decay} AS {name}")
    return (
        df.selectExpr(
            "*", f"row_number() OVER ({partition_by} {running_frame}) - 1 AS _n"
        )
        .selectExpr("*", *block_exprs)
        .selectExpr("*", *ema_exprs)
        .drop("_n", *(f"_{name}" for name in spans))
    )
