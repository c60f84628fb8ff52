"""Backtest of a cap-weighted coin index with weekly rebalancing.

The growth factor between two rebalances does not depend on the index level, so all weeks are
computed in parallel. Only the cumulative product, over one row per day, runs sequentially.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, last, lit, product

from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import join_summary
from marketlake.session import materialize
from marketlake.storage import local_frame


@dataclass(frozen=True)
class BacktestResult:
    """The result of an index backtest.

    Attributes:
        days: one row per ``day`` with its ``index_level``, ``is_rebalance`` flag and end-of-day
            ``coin_count``. Rebalances after the first also have ``kept_share`` (1 minus the turnover).
        holdings: one row per rebalance ``day`` and ``coin_id``, with its index weight (``share``) and ``units``.
    """

    days: DataFrame
    holdings: DataFrame


def backtest_index(
    metrics: DataFrame, currency: str = "usd", base_level: float = 100.0
) -> BacktestResult:
    """Backtest a cap-weighted index of all coins, rebalanced on each week's first day with prices.

    Only daily chart points at midnight with a positive price and market cap are used. Missing prices
    are forward-filled, and a coin is dropped from the index if it has no price on a rebalance day.
    """
    is_valid = "`interval` = 'daily' AND observed_at = date_trunc('DAY', observed_at) AND price > 0 AND market_cap > 0"
    prices = metrics.filter(col("vs_currency") == currency).filter(
        f"{is_valid} AND coin_id IS NOT NULL"
    )
    prices = prices.selectExpr(
        "date(observed_at) AS day",
        "coin_id",
        "double(price) price",
        "double(market_cap) cap",
    )
    prices = materialize(prices, "index-prices")
    calendar = _build_rebalance_calendar(prices)
    constituents = prices.join(calendar.filter("is_rebalance"), "day", "semi")
    total_caps = aggregate(constituents, ["day"], total_cap="sum(cap)")
    weights = join_summary(constituents, total_caps, ["day"]).selectExpr(
        "day", "coin_id", "price", "cap / total_cap AS share"
    )
    weights = materialize(weights, "index-shares")

    # Each holding is valued for at most thirteen days, up to the next rebalance.
    last_price_expr = (
        "last(price) IGNORE NULLS OVER (PARTITION BY coin_id, bought_on ORDER BY day)"
    )
    valuations = (
        weights.toDF("bought_on", "coin_id", "cost", "share")
        .join(calendar, "bought_on")
        .join(prices, ["day", "coin_id"], "left")
        .selectExpr(
            "day",
            "coin_id",
            f"share * coalesce({last_price_expr}, cost) / cost AS worth",
        )
    )
    valuations = materialize(valuations, "index-values")
    growth = aggregate(valuations, ["day"], growth="sum(worth)")
    old_weights = join_summary(valuations, growth, ["day"]).selectExpr(
        "day", "coin_id", "worth / growth AS old_share"
    )
    rebalances = aggregate(
        weights.join(old_weights, ["day", "coin_id"], "left"),
        ["day"],
        coins="count(*)",
        kept="sum(least(share, coalesce(old_share, 0D)))",
    )

    day_window = Window.partitionBy(lit(0)).orderBy("day")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_growth = product(expr("IF(is_rebalance, growth, NULL)")).over(
        preceding_window
    )
    daily_index = calendar.join(growth, "day", "left").join(rebalances, "day", "left")
    daily_index = daily_index.select(
        "day",
        (
            base_level
            * coalesce(cumulative_growth, lit(1.0))
            * expr("coalesce(growth, 1D)")
        ).alias("index_level"),
        "is_rebalance",
        last("coins", ignorenulls=True).over(day_window).alias("coin_count"),
        expr("IF(bought_on IS NULL, NULL, kept) AS kept_share"),
    )
    daily_index = materialize(daily_index, "index-days")
    units_expr = "index_level * share / price AS units"
    return BacktestResult(
        daily_index,
        weights.join(daily_index, "day").selectExpr(
            "day", "coin_id", "share", units_expr
        ),
    )


def _build_rebalance_calendar(prices: DataFrame) -> DataFrame:
    """Return each day with prices, whether it is the first in its ISO week, and the previous rebalance date."""
    rows, last_rebalance = [], None
    for day in sorted(day for (day,) in prices.select("day").distinct().collect()):
        is_rebalance = (
            last_rebalance is None
            or day.isocalendar()[:2] != last_rebalance.isocalendar()[:2]
        )
        rows.append((day, is_rebalance, last_rebalance))
        last_rebalance = day if is_rebalance else last_rebalance
    return local_frame(
        prices.sparkSession, rows, "day DATE, is_rebalance BOOLEAN, bought_on DATE"
    )
