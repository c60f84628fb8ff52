"""Jobs that run data quality tests on the models and report on the raw store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.sql import literal
from marketlake.landing.rules import PROVIDER_SCHEMAS, SchemaRegistry
from marketlake.models.catalog import CATALOG
from marketlake.models.marts import COIN_DAY_KEYS, COIN_SERIES_KEYS
from marketlake.models.staging import COIN_CANDLES, build_projected_views
from marketlake.operators.candles import PRICE_COLUMNS
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.quality import store
from marketlake.quality.audit import FEED_KEY, draw_sample
from marketlake.quality.candles import find_candle_gaps, find_restated_candles
from marketlake.quality.checks import (
    AcceptedValues,
    Rule,
    find_failing_rows,
    grain,
    not_null,
    find_duplicate_keys,
)
from marketlake.quality.incidents import find_incidents
from marketlake.quality.lineage import compute_batch_lineage
from marketlake.quality.payloads import detect_schema_drift, find_unparseable_numbers
from marketlake.quality.runs import (
    AGGREGATOR_SCHEDULE,
    GAP_BOUNDS,
    check_schedule,
    match_runs_to_gaps,
    get_source_runs,
)
from marketlake.queries.workspace import (
    create_lake,
    create_warehouse,
    table,
    load_warehouse_inputs,
)
from marketlake.session import new_work_folder
from marketlake.sources.dataset import Dataset

logger = logging.getLogger(__name__)

# Maps the aliases that reports use for the candle view and seed tables to catalog model names.
_MODEL_NAMES = {
    "stage_coin_candles": COIN_CANDLES.name,
    "internal_assets": "mart_internal_assets",
    "asset_mappings": "mart_asset_mappings",
}

# Marts whose grain columns are used as join keys downstream.
CORE_MARTS = (
    "mart_coins",
    "mart_coin_market_snapshots",
    "mart_coin_ohlc_daily",
    "mart_coin_ohlcv_daily",
    "mart_tickers",
    "mart_order_book_snapshots",
    "mart_stock_daily_prices",
    "mart_file_ohlcv",
    "mart_series_observations",
)
# Fields needed to filter and test the core marts, in addition to their staging views' grain columns.
_CORE_FIELDS = (
    "days",
    "interval",
    "current_price_usd",
    "observed_at",
    "observation_date",
)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null value in a required column, such as a key or price."""
    dataset = Dataset(spark, data_dir)
    required_by_model = {
        "mart_coin_market_snapshots": ("raw_record_id", ("coin_id", "observed_at")),
        "stage_coin_candles": ("raw_record_id", (*COIN_DAY_KEYS, *PRICE_COLUMNS)),
        "mart_stock_daily_prices": ("raw_record_id", ("symbol", "trading_date")),
        "internal_assets": ("internal_asset_id", dataset["internal_assets"].columns),
        "asset_mappings": ("internal_asset_id", dataset["asset_mappings"].columns),
    }
    return union_all(
        find_failing_rows(
            _evaluate_model(name, dataset), not_null(*columns)
        ).selectExpr(_model_name_column(name), "column_name", f"{id_column} AS row_ref")
        for name, (id_column, columns) in required_by_model.items()
    )


def dq_unique_seed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate internal IDs and provider IDs in the seed tables."""
    dataset = Dataset(spark, data_dir)
    keys_by_model = {
        "internal_assets": ("CAST(NULL AS STRING)", "internal_asset_id"),
        "asset_mappings": ("provider_source", "provider_asset_id"),
    }
    return union_all(
        _find_model_duplicates(name, dataset).selectExpr(
            _model_name_column(name),
            f"{source_expr} AS provider_source",
            f"{key_column} AS key_value",
            "row_count",
        )
        for name, (source_expr, key_column) in keys_by_model.items()
    )


def dq_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate grain keys in the three marts whose build does not guarantee uniqueness."""
    dataset = Dataset(spark, data_dir)
    keys_by_model = {
        "mart_stock_daily_prices": (
            "symbol",
            "CAST(NULL AS STRING)",
            "CAST(trading_date AS TIMESTAMP)",
        ),
        "mart_file_ohlcv": ("asset_slug", "CAST(NULL AS STRING)", "observed_at"),
        "mart_coin_ohlcv_daily": COIN_DAY_KEYS,
    }
    return union_all(
        _find_model_duplicates(name, dataset)
        .selectExpr(_model_name_column(name), *key_exprs, "row_count")
        .toDF("model", "asset", "vs_currency", "observed_at", "row_count")
        for name, key_exprs in keys_by_model.items()
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value that fails an accepted-values check, with its row count."""
    dataset = Dataset(spark, data_dir)
    failures_df = union_all(
        _find_model_failures(name, AcceptedValues, dataset).selectExpr(
            _model_name_column(name), "column_name", "bad_value"
        )
        for name in ("stage_coin_candles", "mart_coin_daily_metrics", "internal_assets")
    )
    return aggregate(
        failures_df,
        ["model", "column_name", "bad_value AS value"],
        row_count="count(*)",
    )


def dq_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin rows that violate a rule: negative price, timestamp not at UTC midnight, or high below low."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        _find_model_failures(name, Rule, dataset).selectExpr(
            "test", "coin_id", "observed_at", "raw_record_id"
        )
        for name in (
            "mart_coin_market_snapshots",
            "mart_coin_daily_metrics",
            "stage_coin_candles",
        )
    )


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the core marts' grain and rule tests directly from the raw store and return one row per test."""
    suite = {
        name: (*grain(*CATALOG[name].grain.columns), *CATALOG[name].checks_of(Rule))
        for name in CORE_MARTS
    }
    views = [
        model.view
        for model in CATALOG.with_ancestors(CATALOG.select(CORE_MARTS))
        if model.view
    ]
    projected_views = build_projected_views(
        table(spark, data_dir, "raw_records"), views, _CORE_FIELDS
    )
    report = create_warehouse(spark).test(projected_views, suite)
    logger.info("the core data tests %s", "pass" if report.passed else "fail")
    return report.results


def dq_warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole warehouse and return the result of every declared test."""
    return (
        create_warehouse(spark)
        .build(load_warehouse_inputs(spark, data_dir))
        .tests.results
    )


def dq_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strings in valid records that staging cannot cast to numbers."""
    return find_unparseable_numbers(table(spark, data_dir, "raw_records"))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each four-hour candle series."""
    return find_candle_gaps(COIN_CANDLES.current(table(spark, data_dir, "raw_records")))


def runs_during_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each candle gap to overlapping provider runs, to distinguish outages from missing provider data."""
    gaps_df = candle_gaps(spark, data_dir).select(*COIN_SERIES_KEYS, *GAP_BOUNDS)
    return match_runs_to_gaps(
        gaps_df,
        get_source_runs(table(spark, data_dir, "entity_runs"), COIN_CANDLES.source),
    )


def check_run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scheduled hourly and daily aggregator run was missed, failed or late."""
    return check_schedule(
        get_source_runs(table(spark, data_dir, "entity_runs"), "aggregator"),
        AGGREGATOR_SCHEDULE,
    )


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles that the provider restated, with revision counts and close price ranges."""
    return find_restated_candles(
        COIN_CANDLES.versions(table(spark, data_dir, "raw_records"))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's payload fields and JSON types, with when they were first and last seen."""
    return detect_schema_drift(table(spark, data_dir, "raw_records"))


def reconcile_key_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs that are missing from either the key registry or the raw store, or are duplicated in the store."""
    dataset = Dataset(spark, data_dir)
    return store.find_registry_inconsistencies(
        dataset["raw_records"], dataset["raw_record_keys"]
    )


def recheck_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per entity, stored rows with an incorrect ID or a different validation result under current rules."""
    return store.revalidate_records(
        table(spark, data_dir, "raw_records"), SchemaRegistry(PROVIDER_SCHEMAS)
    )


def trace_batch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid, superseded, staged and mart row counts for each landed batch."""
    return compute_batch_lineage(table(spark, data_dir, "raw_records"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freshness, load delay and validity metrics for each entity."""
    return store.compute_freshness(table(spark, data_dir, "raw_records"))


def source_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period in which a source had a failing entity, with its duration, scope and overlapping runs."""
    return find_incidents(table(spark, data_dir, "entity_runs"))


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct provider key counts per month and overall from stored monthly sketches."""
    sketches_df = store.build_monthly_key_sketches(
        table(spark, data_dir, "raw_records")
    )
    return store.distinct_keys(create_lake(spark).report("key_sketches", sketches_df))


def landing_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw store row, byte, record and batch counts by source, entity and month, with all subtotals."""
    return store.compute_volume_stats(table(spark, data_dir, "raw_records"))


def draw_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: str = "audit"
) -> DataFrame:
    """Write a deterministic sample of each feed and its estimated totals; return one row per sampled record."""
    output_dir = new_work_folder(spark, "audit-sample")
    sample = draw_sample(table(spark, data_dir, "raw_records"), output_dir, size, seed)
    logger.info("the sampled records and each feed's estimates are in %s", output_dir)
    return sample.records.select(
        *FEED_KEY, "id", "sample_rank", "is_valid", "weight", "represents"
    )


def _model_name_column(name: str) -> str:
    return f"{literal(name)} AS model"


def _evaluate_model(name: str, dataset: Dataset) -> DataFrame:
    return CATALOG.evaluate(_MODEL_NAMES.get(name, name), dataset)


def _find_model_failures(name: str, check_type: type, dataset: Dataset) -> DataFrame:
    return find_failing_rows(
        _evaluate_model(name, dataset),
        CATALOG[_MODEL_NAMES.get(name, name)].checks_of(check_type),
    )


def _find_model_duplicates(name: str, dataset: Dataset) -> DataFrame:
    return find_duplicate_keys(
        _evaluate_model(name, dataset), CATALOG[_MODEL_NAMES.get(name, name)].grain
    )
