"""Reports on missing and restated provider candles."""

from pyspark.sql import DataFrame

from marketlake.models.marts import (
    COIN_DAY_KEYS,
    COIN_SERIES_KEYS,
    IS_FOUR_HOUR,
    filter_four_hour_candles,
)
from marketlake.operators.history import gaps, summarize_changes
from marketlake.operators.periods import SECONDS_PER_HOUR


def find_candle_gaps(candles_df: DataFrame) -> DataFrame:
    """Find gaps in each series of current four-hour candles. Gaps leave daily rollups incomplete."""
    gaps_df = gaps(
        filter_four_hour_candles(candles_df),
        COIN_SERIES_KEYS,
        "observed_at",
        4 * SECONDS_PER_HOUR,
    )
    return gaps_df.withColumnRenamed("missing", "missing_candles")


def find_restated_candles(versions_df: DataFrame) -> DataFrame:
    """Find four-hour candles whose close changed between versions, with the change count and price range."""
    order_cols = ["extracted_at", "loaded_at", "raw_record_id"]
    closes_df = versions_df.filter(f"{IS_FOUR_HOUR} AND close IS NOT NULL")
    changes_df = summarize_changes(
        closes_df.selectExpr(*COIN_DAY_KEYS, *order_cols, "close").distinct(),
        COIN_DAY_KEYS,
        order_cols,
        "close",
    )
    return changes_df.filter("change_count > 0").withColumnsRenamed(
        {f"{stat}_value": f"{stat}_close" for stat in ("first", "last", "min", "max")}
    )
