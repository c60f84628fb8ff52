"""Time series analytics over ``mart_stock_daily_prices``, which holds every version of each stock bar."""

from datetime import datetime

from pyspark.sql import DataFrame

from marketlake.functions.sql import comma_join, literal
from marketlake.functions.times import parse_instant
from marketlake.models.staging import RECENCY_ORDER, STOCK_PRICES
from marketlake.operators.asof import join_effective_dated
from marketlake.operators.candles import PRICE_COLUMNS, aggregate_candles
from marketlake.operators.grouping import aggregate
from marketlake.operators.latest import latest_by

_HAS_BAR_KEY = "symbol IS NOT NULL AND trading_date IS NOT NULL"


def get_current_bars(bar_versions: DataFrame) -> DataFrame:
    """Return the latest version of each bar with a non-null symbol and trading date."""
    return STOCK_PRICES.newest(bar_versions.filter(_HAS_BAR_KEY))


def resample_monthly_bars(bar_versions: DataFrame) -> DataFrame:
    """Resample current bars to calendar months and compute the volume-weighted average close."""
    price_columns = [f"{name}_price" for name in PRICE_COLUMNS]
    weight = "IF(close_price IS NULL, NULL, CAST(volume AS DOUBLE))"
    monthly_bars = aggregate_candles(
        get_current_bars(bar_versions),
        ["symbol", "trunc(trading_date, 'MONTH') AS month"],
        "trading_date",
        price_columns,
        skip_nulls=True,
        trading_days="count(*)",
        volume="try_sum(volume)",
        weighted_close=f"try_divide(sum({weight} * close_price), sum({weight}))",
    )
    price_aliases = [f"{name} AS {name}_price" for name in PRICE_COLUMNS]
    return monthly_bars.selectExpr(
        "symbol", "month", "trading_days", *price_aliases, "volume", "weighted_close"
    )


def get_closes_as_of(bar_versions: DataFrame, as_of: str | datetime) -> DataFrame:
    """Return each bar's point-in-time close at ``as_of`` alongside its latest close, for backtesting."""
    recency = f"struct({comma_join(RECENCY_ORDER)})"
    as_of_filter = f"FILTER (WHERE loaded_at <= {literal(parse_instant(as_of))})"
    bars = aggregate(
        bar_versions.filter(_HAS_BAR_KEY),
        STOCK_PRICES.grain,
        known_close=f"max_by(close_price, {recency}) {as_of_filter}",
        latest_close=f"max_by(close_price, {recency})",
        known_record_id=f"(max({recency}) {as_of_filter}).raw_record_id",
    )
    return bars.filter("known_record_id IS NOT NULL").selectExpr(
        "*", "NOT known_close <=> latest_close AS was_revised"
    )


def join_series_as_of(
    bar_versions: DataFrame, observations: DataFrame, series_id: str
) -> DataFrame:
    """Join current closes to the latest value of an economic series on or before each trading day."""
    valid_observations = observations.filter(
        f"series_id = {literal(series_id)} AND observation_date IS NOT NULL AND value IS NOT NULL"
    )
    rates = latest_by(
        valid_observations, ["observation_date"], RECENCY_ORDER
    ).selectExpr("series_id", "value AS rate", "observation_date AS rate_date")
    return join_effective_dated(
        get_current_bars(bar_versions), "trading_date", rates, "rate_date"
    ).selectExpr(
        *STOCK_PRICES.grain,
        "close_price",
        "rate",
        "rate_date",
        "datediff(trading_date, rate_date) AS age_days",
    )
