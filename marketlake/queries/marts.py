"""Jobs that build marts. Each writes its tables, runs their data tests and reads them back."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.sql import first_matching_label, comma_join, literal
from marketlake.models.marts import COIN_DAY_KEYS
from marketlake.models.staging import COIN_CANDLES
from marketlake.operators.candles import PRICE_COLUMNS
from marketlake.operators.joins import union_all
from marketlake.plans.change_feed import (
    INITIAL_WATERMARK,
    list_changes,
    publish_changes,
)
from marketlake.plans.incremental import CANDLE_PARTITION, update_daily_candles
from marketlake.plans.refresh import rebuild_triggered_marts, refresh_sources
from marketlake.plans.repair import compact_key_registry
from marketlake.plans.replica import MartReplica
from marketlake.plans.update import update_marts
from marketlake.plans.warehouse import get_mart_sizes
from marketlake.quality.lineage import count_fresh_mart_rows
from marketlake.queries.workspace import (
    create_lake_with_history,
    model,
    create_warehouse,
    table,
    load_warehouse_inputs,
)
from marketlake.session import run_concurrently, new_work_folder
from marketlake.sources.curated import compute_provider_coverage
from marketlake.sources.dataset import Dataset
from marketlake.storage import PartitionedTable


def stage_coin_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each provider candle with typed columns. This view is not materialized."""
    return model(spark, data_dir, COIN_CANDLES.name).drop("raw_payload")


def mart_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid symbol and name for each coin."""
    return _build_mart(spark, data_dir, "mart_coins")


def mart_asset_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid name for each platform."""
    return _build_mart(spark, data_dir, "mart_asset_platforms")


def mart_coin_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, market cap, volume and supply per coin and observation time."""
    return _build_mart(spark, data_dir, "mart_coin_market_snapshots")


def mart_coin_ohlc_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current four-hour candles to daily OHLC, keeping the lineage of each day's last candle."""
    return _build_mart(spark, data_dir, "mart_coin_ohlc_daily")


def mart_coin_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, market cap and volume per coin, currency and chart point."""
    return _build_mart(spark, data_dir, "mart_coin_daily_metrics")


def mart_coin_ohlcv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OHLC with the volume, market cap and price at midnight of each day."""
    return _build_mart(spark, data_dir, "mart_coin_ohlcv_daily")


def mart_global_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical snapshots of market-wide totals."""
    return _build_mart(spark, data_dir, "mart_global_snapshots")


def mart_defi_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical snapshots of DeFi totals, exact to 18 decimal places."""
    return _build_mart(spark, data_dir, "mart_defi_snapshots")


def mart_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticker snapshots per market and observation time."""
    return _build_mart(spark, data_dir, "mart_tickers")


def mart_order_book_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order book's best prices, spread and mid price. The stored mart also has the price levels."""
    return _build_mart(spark, data_dir, "mart_order_book_snapshots").drop(
        "bids", "asks"
    )


def mart_stock_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid versions of each daily stock bar."""
    return _build_mart(spark, data_dir, "mart_stock_daily_prices")


def mart_series_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each economic series and date."""
    return _build_mart(spark, data_dir, "mart_series_observations")


def mart_file_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OHLCV history from imported files, deduplicated by keeping the latest export."""
    return _build_mart(spark, data_dir, "mart_file_ohlcv")


def mart_internal_asset_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated platform list without transformation."""
    return _build_mart(spark, data_dir, "mart_internal_asset_platforms")


def load_asset_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated assets and mappings, and return each asset's provider coverage."""
    mart_names = ["mart_internal_assets", "mart_asset_mappings"]
    marts = create_warehouse(spark).build(Dataset(spark, data_dir), mart_names).marts
    return compute_provider_coverage(*(marts[name] for name in mart_names))


def build_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and test the whole warehouse, and return each mart's size and freshness."""
    return get_mart_sizes(
        spark,
        create_warehouse(spark).build(load_warehouse_inputs(spark, data_dir)).marts,
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily incremental load and return before, after and fresh row counts per provider mart.

    The stored history is first indexed and its marts are materialized to simulate a production lake.
    The load itself then reads only the keys and periods affected by the incoming rows.
    """
    dataset = Dataset(spark, data_dir)
    lake = create_lake_with_history(dataset)
    compact_key_registry(lake.raw)
    marts_before = update_marts(
        lake.warehouse, lake.raw, ["raw_records+"], tested=False
    ).marts
    _, build = refresh_sources(lake, dataset)
    marts_after = {**marts_before, **build.marts}
    return (
        get_mart_sizes(spark, marts_before)
        .selectExpr("mart", "row_count AS rows_before")
        .join(get_mart_sizes(spark, marts_after), "mart")
        .join(count_fresh_mart_rows(marts_after, lake.raw.record_table.read()), "mart")
        .selectExpr(
            "mart",
            "rows_before",
            "row_count AS rows_after",
            "fresh_rows",
            "last_extracted_at",
        )
    )


def rebuild_on_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the marts downstream of completed entity runs and return each mart's triggers."""
    dataset = Dataset(spark, data_dir)
    triggers_df, build = rebuild_triggered_marts(
        create_warehouse(spark), dataset["entity_runs"], dataset
    )
    return triggers_df.join(get_mart_sizes(spark, build.marts), "mart").drop(
        "last_extracted_at"
    )


def merge_daily_ohlc(
    spark: SparkSession,
    data_dir: str,
    first_build_before: str | datetime = "2024-03-29T00:00:00Z",
) -> DataFrame:
    """Build daily OHLC from earlier loads, merge in later loads, and return each row's change type."""
    raw_df = table(spark, data_dir, "raw_records")
    daily_table = PartitionedTable(
        spark, new_work_folder(spark, "daily-ohlc"), CANDLE_PARTITION
    )
    value_columns = (*PRICE_COLUMNS, "raw_record_id")
    update_daily_candles(daily_table, raw_df, first_build_before)
    before_df = daily_table.read().selectExpr(
        *COIN_DAY_KEYS, f"struct({comma_join(value_columns)}) AS was"
    )
    update_daily_candles(daily_table, raw_df)
    conditions = {
        "inserted": "was IS NULL",
        "unchanged": f"was <=> struct({comma_join(value_columns)})",
    }
    merged_df = daily_table.read().join(before_df, list(COIN_DAY_KEYS), "left")
    return merged_df.selectExpr(
        *COIN_DAY_KEYS,
        *value_columns,
        f"{first_matching_label(conditions, 'updated')} AS change",
    )


def publish_mart_changes(
    spark: SparkSession,
    data_dir: str,
    old_mark: str | datetime = "2024-03-29T00:00:00Z",
    new_mark: str | datetime = "2024-04-02T00:00:00Z",
    marts: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the provider marts' change sets between two load watermarks.

    Returns one row per insert, update or delete.
    """
    raw_df = load_warehouse_inputs(spark, data_dir)["raw_records"]
    return list_changes(
        publish_changes(create_warehouse(spark), raw_df, old_mark, new_mark, marts)
    )


def follow_mart_changes(
    spark: SparkSession,
    data_dir: str,
    marts: Sequence[str] = ("mart_coin_ohlc_daily", "mart_stock_daily_prices"),
    behind: timedelta = timedelta(days=14),
) -> DataFrame:
    """Initialize mart replicas that lag the last load by ``behind``, then apply change sets to catch up.

    Returns every row of each replica with the ID of the raw record it derives from.
    """
    raw_df = load_warehouse_inputs(spark, data_dir, marts)["raw_records"]
    warehouse = create_warehouse(spark)
    replicas = {
        mart: MartReplica(warehouse, mart, new_work_folder(spark, "replica"))
        for mart in marts
    }
    (last_load_micros,) = raw_df.selectExpr(
        "greatest(unix_micros(max(loaded_at)), 0)"
    ).first()
    latest_watermark = INITIAL_WATERMARK + timedelta(microseconds=last_load_micros + 1)
    snapshot_watermark = max(latest_watermark - behind, INITIAL_WATERMARK)
    for watermarks in (
        (INITIAL_WATERMARK, snapshot_watermark),
        (snapshot_watermark, latest_watermark),
    ):
        publish_changes(warehouse, raw_df, *watermarks, marts)
        run_concurrently(spark, (replica.catch_up for replica in replicas.values()))
    return union_all(
        replica.table.read().selectExpr(
            f"{literal(mart)} AS mart", "raw_record_id", "extracted_at"
        )
        for mart, replica in replicas.items()
    )


def _build_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    build = create_warehouse(spark).build(Dataset(spark, data_dir), [name])
    return build.marts[name].drop("raw_payload")
