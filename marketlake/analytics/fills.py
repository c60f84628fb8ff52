"""Simulated fills for market orders of several sizes against an order book.

A lateral join expands each book into its two sides, filtered and sorted in the JVM. A vectorised
Arrow UDTF then walks all sides in a batch at once, for every order size.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udtf, col
from pyspark.sql.types import StructType

from marketlake.errors import ConfigurationError
from marketlake.functions.numbers import safe_divide
from marketlake.sources.curated import MARKET_KEY

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILL_SCHEMA = "order_value INT, filled_value DOUBLE, filled_amount DOUBLE"


def simulate_order_fills(
    books: DataFrame, order_values: Sequence[int] = (100, 1_000, 10_000)
) -> DataFrame:
    """Return the fill, its average price and that price's ratio to the mid, per book, ``side`` and ``order_value``.

    Buys consume asks in ascending price order and sells consume bids in descending order, until the
    order's value in the quote asset is reached. The last level may be partially filled. Only levels
    with a positive price and amount are used. Each order is simulated against the original book.
    """
    if not order_values or min(order_values) <= 0:
        raise ConfigurationError(
            "give at least one order value, and only positive ones"
        )

    def side_expr(name: str, levels_col: str, ascending: bool) -> str:
        levels_expr = f"sort_array(filter({levels_col}, level -> level.price > 0 AND level.amount > 0), {ascending})"
        return f"struct('{name}' AS side, CAST({levels_expr} AS ARRAY<STRUCT<price: DOUBLE, amount: DOUBLE>>) AS levels)"

    sides_expr = f"array({side_expr('buy', 'asks', True)}, {side_expr('sell', 'bids', False)}) AS sides"
    sides = (
        books.selectExpr(*MARKET_KEY, "observed_at", "mid_price", sides_expr)
        .lateralJoin(books.sparkSession.tvf.inline(col("sides").outer()))
        .drop("sides")
    )

    @arrow_udtf(
        returnType=StructType(
            [
                *sides.drop("levels").schema.toNullable(),
                *StructType.fromDDL(_FILL_SCHEMA),
            ]
        )
    )
    class Fills:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            orders = pa.table(batch).drop_columns("levels")
            for order_value, fills in zip(
                order_values,
                _walk_order_book(batch["levels"], order_values),
                strict=True,
            ):
                fill_columns = {
                    "order_value": np.full(len(batch), order_value, np.int32),
                    **fills,
                }
                yield pa.table(
                    [*orders.columns, *fill_columns.values()],
                    [*orders.column_names, *fill_columns],
                )

    avg_price_expr = safe_divide("filled_value", "filled_amount")
    return Fills(sides.asTable()).selectExpr(
        "* EXCEPT (mid_price)",
        f"{avg_price_expr} AS average_price",
        f"IF(mid_price > 0, {safe_divide(avg_price_expr, 'mid_price')}, NULL) AS mid_ratio",
    )


def _walk_order_book(
    levels: pa.ListArray, order_values: Sequence[int]
) -> Iterator[dict]:
    """Yield the fills for each order value, advancing all sides one level at a time until filled or exhausted."""
    prices, amounts = (field.to_numpy() for field in levels.flatten().flatten())
    lengths = levels.value_lengths().fill_null(0).to_numpy()
    end_offsets = np.cumsum(lengths)
    for order_value in order_values:
        filled_value = np.zeros(len(levels))
        filled_amount = np.zeros(len(levels))
        offsets = end_offsets - lengths
        active = np.flatnonzero(lengths)
        while len(active):
            level_idx = offsets[active]
            remaining = order_value - filled_value[active]
            level_value = prices[level_idx] * amounts[level_idx]
            filled_amount[active] += np.where(
                level_value < remaining,
                amounts[level_idx],
                remaining / prices[level_idx],
            )
            filled_value[active] = np.where(
                level_value < remaining, filled_value[active] + level_value, order_value
            )
            offsets[active] += 1
            active = active[
                (level_value < remaining) & (offsets[active] < end_offsets[active])
            ]
        yield {"filled_value": filled_value, "filled_amount": filled_amount}
