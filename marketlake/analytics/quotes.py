"""Liquidity and price analytics over exchange tickers and order books."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.functions.numbers import (
    difference,
    safe_divide,
    relative_change,
    with_narrowed_precision,
)
from marketlake.functions.sql import array_of, identifier
from marketlake.models.staging import RECENCY_ORDER
from marketlake.operators.asof import asof_join
from marketlake.operators.drawdown import compute_max_drawdown
from marketlake.operators.graph import shortest_path_products
from marketlake.operators.grouping import aggregate
from marketlake.operators.latest import latest_by
from marketlake.operators.pivot import pivot_declared
from marketlake.session import materialize
from marketlake.sources.curated import MARKET_KEY

_HAS_VALID_QUOTE = "bid > 0 AND ask > 0"
_MID_PRICE = "(CAST(bid AS DOUBLE) + CAST(ask AS DOUBLE)) / 2"


def compute_depth_near_mid(books: DataFrame, band_percent: int = 1) -> DataFrame:
    """Compute notional depth within a band around each order book's mid price, and the bid side's share."""
    in_band_template = f"abs({{price}} - {{mid}}) * 100 <= {{mid}} * {band_percent}"
    is_in_band = with_narrowed_precision(
        in_band_template, 5, price="level.price", mid="mid_price"
    )

    def filter_levels(side: str) -> str:
        return f"filter({side}, level -> level.amount IS NOT NULL AND {is_in_band}) AS near_{side}"

    def sum_depth(side: str) -> str:
        notional = "CAST(level.price AS DOUBLE) * CAST(level.amount AS DOUBLE)"
        return f"aggregate(near_{side}, 0D, (total, level) -> total + {notional})"

    return (
        books.filter("mid_price IS NOT NULL")
        .selectExpr(
            *MARKET_KEY, "observed_at", filter_levels("bids"), filter_levels("asks")
        )
        .selectExpr(
            *MARKET_KEY,
            "observed_at",
            "coalesce(array_size(near_bids), 0) + coalesce(array_size(near_asks), 0) AS near_levels",
            f"coalesce({sum_depth('bids')}, 0D) AS bid_depth",
            f"coalesce({sum_depth('asks')}, 0D) AS ask_depth",
        )
        .selectExpr(
            "*", f"{safe_divide('bid_depth', 'bid_depth + ask_depth')} AS bid_share"
        )
    )


def join_tickers_to_books(
    tickers: DataFrame, books: DataFrame, max_age_seconds: int = 300
) -> DataFrame:
    """As-of join tickers to order books and compute the last price's deviation from the mid price."""
    joined = asof_join(
        tickers.selectExpr(*MARKET_KEY, "observed_at", "last_price"),
        books.selectExpr(*MARKET_KEY, "observed_at", "mid_price"),
        MARKET_KEY,
        "observed_at",
        max_age_seconds,
    )
    return joined.selectExpr(
        "* EXCEPT (match)",
        "match.observed_at AS book_observed_at",
        "match.mid_price",
        f"1e4 * {relative_change('last_price', 'match.mid_price')} AS deviation_bps",
    )


def get_best_quotes_by_minute(tickers: DataFrame) -> DataFrame:
    """Return the best bid and ask across exchanges for each symbol and minute with multiple exchanges quoting."""
    valid_quotes = tickers.filter(_HAS_VALID_QUOTE).dropna(
        subset=[*MARKET_KEY, "observed_at"]
    )
    closing_quotes = aggregate(
        valid_quotes,
        [*MARKET_KEY, "date_trunc('MINUTE', observed_at) AS minute_start"],
        bid="max_by(bid, observed_at)",
        ask="max_by(ask, observed_at)",
    )
    best_quotes = aggregate(
        closing_quotes,
        ["symbol", "minute_start"],
        exchange_count="count(*)",
        best_bid="max(bid)",
        bid_exchange="min(struct(-bid, exchange_id)).exchange_id",
        best_ask="min(ask)",
        ask_exchange="min(struct(ask, exchange_id)).exchange_id",
    )
    return best_quotes.filter("exchange_count > 1").selectExpr(
        "*",
        f"{difference('best_ask', 'best_bid')} AS spread",
        "best_ask < best_bid AS is_crossed",
    )


def compute_spread_quantiles(
    tickers: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate quantiles of each market's spread in basis points, with at most 0.1% rank error."""
    spread_bps = f"1e4 * {safe_divide(difference('ask', 'bid'), _MID_PRICE)}"
    probabilities = array_of(percentile / 100 for percentile in percentiles)
    market_stats = aggregate(
        tickers.filter(_HAS_VALID_QUOTE).selectExpr(
            *MARKET_KEY, f"{spread_bps} AS spread"
        ),
        MARKET_KEY,
        quote_count="count(*)",
        found=f"percentile_approx(spread, {probabilities}, 1000)",
    )
    quantile_exprs = (
        f"found[{index}] AS p{percentile}_bps"
        for index, percentile in enumerate(percentiles)
    )
    return market_stats.selectExpr(*MARKET_KEY, "quote_count", *quantile_exprs)


def compute_conversion_rates(
    tickers: DataFrame, target_asset: str = "USD"
) -> DataFrame:
    """Compute each traded asset's ``price`` in the target asset via the shortest path through the market graph.

    Each market is a directed edge from its base asset to its quote asset, weighted by the mid price
    of its latest quote on any exchange.
    """
    pair_key = ["base_asset", "quote_asset"]
    valid_quotes = tickers.filter(_HAS_VALID_QUOTE).dropna(
        subset=[*pair_key, "observed_at"]
    )
    rates = latest_by(
        valid_quotes, pair_key, ["observed_at", *RECENCY_ORDER]
    ).selectExpr("base_asset AS tail", "quote_asset AS head", f"{_MID_PRICE} AS weight")
    rates = materialize(rates, "rates")
    assets = rates.selectExpr("explode(array(tail, head)) AS node").distinct()
    return assets.join(
        shortest_path_products(rates, target_asset), "node", "left"
    ).selectExpr("node AS asset", "hops", "via AS via_asset", "product AS price")


def compute_max_drawdowns(tickers: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of each market's bid, with its peak, trough and recovery time."""
    bids = tickers.filter("bid > 0").dropna(subset=[*MARKET_KEY, "observed_at"])
    return compute_max_drawdown(bids, MARKET_KEY, "observed_at", "bid").selectExpr(
        *MARKET_KEY,
        "point_count AS quote_count",
        "max_drawdown",
        "peak.at AS peak_at",
        "peak.price AS peak_bid",
        "trough.at AS trough_at",
        "trough.price AS trough_bid",
        "recovered_at",
    )


def pivot_hourly_prices(tickers: DataFrame, exchanges: Sequence[str]) -> DataFrame:
    """Pivot each symbol's hourly closing price into one column per exchange.

    Prices from exchanges not listed in ``exchanges`` are concatenated into ``other_prices``.
    """
    group_keys = ("symbol", "hour_start")
    valid_tickers = tickers.dropna(subset=[*MARKET_KEY, "observed_at", "last_price"])
    closing_prices = aggregate(
        valid_tickers,
        [*MARKET_KEY, "date_trunc('HOUR', observed_at) AS hour_start"],
        price="max_by(last_price, observed_at)",
    )
    formatted_others = "transform(others, other -> concat(other.name, '=', try_cast(other.value AS STRING)))"
    return pivot_declared(
        closing_prices, group_keys, "exchange_id", "price", exchanges
    ).selectExpr(
        *group_keys,
        *map(identifier, exchanges),
        f"nullif(array_join({formatted_others}, '|'), '') AS other_prices",
        "value_count AS exchange_count",
    )
