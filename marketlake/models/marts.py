"""Transformations for marts that are not plain copies of a staging view."""

from pyspark.sql import DataFrame

from marketlake.functions.numbers import difference, midpoint
from marketlake.functions.sql import comma_join
from marketlake.models.staging import LINEAGE_COLUMNS
from marketlake.operators.candles import PRICE_COLUMNS, aggregate_candles

COIN_SERIES_KEYS = ("coin_id", "vs_currency")
COIN_DAY_KEYS = (*COIN_SERIES_KEYS, "observed_at")
AUDIT_COLUMNS = (*LINEAGE_COLUMNS, "raw_payload")

# The provider returns four-hour candles when 30 days of history are requested.
IS_FOUR_HOUR = "days = 30 AND `interval` = '4h'"

# Candles are timestamped at their close, so one that closes at midnight belongs to the new day.
CANDLE_DAY = "date_trunc('DAY', observed_at)"


def coins(staged: DataFrame) -> DataFrame:
    """Build the coin dimension."""
    return staged.selectExpr(
        "coin_id",
        "coin_symbol",
        "upper(coin_symbol) AS coin_symbol_upper",
        "coin_name",
        "extracted_at AS last_seen_at",
        "raw_record_id",
    )


def asset_platforms(staged: DataFrame) -> DataFrame:
    """Build the asset platform dimension."""
    return staged.selectExpr(
        "asset_platform_id",
        "asset_platform_name",
        "extracted_at AS last_seen_at",
        "raw_record_id",
    )


def filter_four_hour_candles(candles: DataFrame) -> DataFrame:
    """Return the four-hour candles with non-null keys, which feed the daily rollup.

    Apply this after deduplicating to the latest version: a newer record with a different ``days`` or
    ``interval`` supersedes the four-hour candle with the same timestamp.
    """
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in COIN_DAY_KEYS)
    return candles.filter(f"{IS_FOUR_HOUR} AND {keys_not_null}")


def daily_candles(candles: DataFrame) -> DataFrame:
    """Roll up current four-hour candles to UTC days, keeping the audit columns of each day's last candle."""
    audit_columns = [name for name in AUDIT_COLUMNS if name in candles.columns]
    daily_df = aggregate_candles(
        filter_four_hour_candles(candles),
        [*COIN_SERIES_KEYS, f"{CANDLE_DAY} AS day"],
        "observed_at",
        candle_count="count(*)",
        last_candle=f"max_by(struct({comma_join(audit_columns)}), observed_at)",
    )
    return daily_df.selectExpr(
        *COIN_SERIES_KEYS,
        "day AS observed_at",
        "candle_count",
        *PRICE_COLUMNS,
        "last_candle.*",
    )


def coin_ohlc_daily(days: DataFrame) -> DataFrame:
    """Project the daily rollup to the same schema as the provider's candles."""
    return days.selectExpr(
        *COIN_DAY_KEYS,
        "30 AS days",
        "'daily' AS `interval`",
        "unix_millis(observed_at) AS timestamp_ms",
        *PRICE_COLUMNS,
        *AUDIT_COLUMNS,
    )


def coin_ohlcv_daily(days: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join daily candles to the volume, market cap and price observed at the start of each UTC day."""
    midnight_metrics_df = metrics.filter(f"observed_at = {CANDLE_DAY}").selectExpr(
        *COIN_DAY_KEYS,
        "`interval` AS metrics_interval",
        "total_volume AS volume",
        "market_cap",
        "price",
    )
    return days.join(midnight_metrics_df, list(COIN_DAY_KEYS)).selectExpr(
        *COIN_DAY_KEYS,
        "metrics_interval",
        *PRICE_COLUMNS,
        "volume",
        "market_cap",
        "price",
        *AUDIT_COLUMNS,
    )


def with_spread(books: DataFrame) -> DataFrame:
    """Add ``spread`` and ``mid_price`` to staged order books."""
    return books.selectExpr(
        "*",
        f"{difference('best_ask', 'best_bid')} AS spread",
        f"{midpoint('best_ask', 'best_bid')} AS mid_price",
    )


def order_book_snapshots(books: DataFrame) -> DataFrame:
    """Add the spread, mid price and number of levels per side to staged order books."""
    trailing_columns = (*AUDIT_COLUMNS, "bids", "asks")
    return with_spread(books).selectExpr(
        f"* EXCEPT ({comma_join(trailing_columns)})",
        "array_size(bids) AS bid_levels",
        "array_size(asks) AS ask_levels",
        *trailing_columns,
    )
