"""Aggregation of prices into OHLC (open, high, low, close) candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.operators.grouping import aggregate

PRICE_COLUMNS = ("open", "high", "low", "close")


def aggregate_candles(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    price_cols: Sequence[str] = PRICE_COLUMNS,
    *,
    skip_nulls: bool = False,
    **measures: str,
) -> DataFrame:
    """Return one candle per key, using a single aggregation that combines map-side.

    ``price_cols`` names the input's open, high, low and close; for ticks, repeat the price column
    four times. ``open`` comes from the first row by ``order_by`` and ``close`` from the last, even
    if null, unless ``skip_nulls`` is set. ``high`` and ``low`` always ignore nulls. Additional
    ``measures`` are computed in the same pass.
    """
    open_col, high_col, low_col, close_col = price_cols

    def build_sort_key(price_col: str) -> str:
        return f"IF({price_col} IS NULL, NULL, {order_by})" if skip_nulls else order_by

    return aggregate(
        df,
        keys,
        open=f"min_by({open_col}, {build_sort_key(open_col)})",
        high=f"max({high_col})",
        low=f"min({low_col})",
        close=f"max_by({close_col}, {build_sort_key(close_col)})",
        **measures,
    )
