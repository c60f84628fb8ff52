"""Ingestion jobs for CSV files and an application's change data capture (CDC) table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.models.vendor import BARS_MART, EXPORTS, VENDOR_CATALOG
from marketlake.plans.incremental import (
    MIRROR_KEY,
    MIRROR_PARTITION,
    merge_changes,
    build_mirror_snapshot,
)
from marketlake.plans.ingest import import_changes, import_files
from marketlake.plans.refresh import refresh_files, refresh_files_with_contract
from marketlake.queries.workspace import create_lake_with_history, create_lake, table
from marketlake.session import new_work_folder
from marketlake.sources.dataset import Dataset
from marketlake.sources.files import (
    ECON_SERIES_CONTRACT,
    META_FIELD,
    OHLCV_CONTRACT,
    FileContract,
    validate_files,
)
from marketlake.storage import PartitionedTable

_ROW_KEY = ("file_id", "row_number")
_VALIDATION_COLUMNS = (
    "is_valid",
    "array_join(error_types, ',') AS error_types",
    "status",
)


def check_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file using only its location, name and header."""
    validated_df = validate_files(table(spark, data_dir, "csv_files"))
    return validated_df.selectExpr(
        "file_id", "contract_id", "verdict", "headers", "identity[0] AS identity"
    )


def import_ohlcv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import OHLCV exports and return each data row's status. The asset is parsed from the file name."""
    return _run_import(spark, data_dir, OHLCV_CONTRACT).selectExpr(
        *_ROW_KEY,
        "identity[0] AS asset_slug",
        "source_record_id",
        "observed_at",
        "cells['name'] AS name",
        "cells['close'] AS close",
        *_VALIDATION_COLUMNS,
    )


def import_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import economic series and return each data row's status. The value column's header is the series ID."""
    return _run_import(spark, data_dir, ECON_SERIES_CONTRACT).selectExpr(
        *_ROW_KEY,
        "identity[0] AS series_id",
        "source_record_id",
        "observed_at",
        f"IF(identity[0] = '{META_FIELD}', from_json(cells['{META_FIELD}'], 'cell STRING').cell, cells[identity[0]]) AS value_text",
        *_VALIDATION_COLUMNS,
    )


def backfill_file_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2024, 3, 1),
    end: date | None = date(2024, 3, 25),
) -> DataFrame:
    """Backfill a date range from the files of all contracts and return the selected data rows."""
    files_df = table(spark, data_dir, "csv_files")
    records_df = import_files(
        create_lake(spark), files_df, start=start, end=end
    ).landing.records
    return records_df.selectExpr(
        *_ROW_KEY,
        "entity AS contract_id",
        "source_record_id",
        "observed_at",
        "is_valid",
    )


def refresh_series_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load series files into the raw store, then build, test and return the observations mart."""
    lake = create_lake(spark)
    refresh_files(
        lake,
        _load_deliveries(spark, data_dir, ECON_SERIES_CONTRACT),
        [ECON_SERIES_CONTRACT],
    )
    return lake.read_mart("mart_series_observations").selectExpr(
        "series_id",
        "date_text",
        "observation_date",
        "value",
        "extracted_at",
        "get_json_object(raw_payload, '$._meta.input_uri') AS input_uri",
    )


def onboard_file_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the OHLCV files through a declaratively defined vendor source and return its mart."""
    lake = create_lake(spark, catalog=VENDOR_CATALOG)
    refresh_files_with_contract(
        lake, _load_deliveries(spark, data_dir, OHLCV_CONTRACT), EXPORTS
    )
    return lake.read_mart(BARS_MART.name).selectExpr(
        "source_record_id",
        "source",
        "entity",
        *EXPORTS.identity_fields,
        "observed_at",
        "close",
        "raw_record_id",
    )


def import_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the full CDC table and return the status of every row, including rejected rows."""
    ingestion = import_changes(
        create_lake(spark), table(spark, data_dir, "change_records")
    )
    return ingestion.inspected.selectExpr(
        "source_record_id AS id",
        "source AS raw_source",
        "entity",
        "coalesce(fault, 'landed') AS status",
        "is_deleted",
        "payload",
    )


def import_changes_since(
    spark: SparkSession, data_dir: str, mark: str | datetime = "2024-03-01T00:00:00Z"
) -> DataFrame:
    """Import CDC rows updated after the watermark ``mark`` into the existing raw store."""
    dataset = Dataset(spark, data_dir)
    ingestion = import_changes(
        create_lake_with_history(dataset), dataset["change_records"], since=mark
    )
    return ingestion.landing.outcomes().selectExpr(
        "source_record_id AS id",
        "source AS raw_source",
        "entity",
        "updated_at",
        "is_deleted",
        "id AS raw_record_id",
        "status",
    )


def merge_change_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CDC table into a mirror of earlier imports and return the merge action for each key."""
    dataset = Dataset(spark, data_dir)
    mirror = PartitionedTable(spark, new_work_folder(spark, "mirror"), MIRROR_PARTITION)
    mirror.replace(build_mirror_snapshot(dataset["raw_records"]))
    before_df = mirror.read().selectExpr(*MIRROR_KEY, "updated_at AS was")
    merge_changes(mirror, dataset["change_records"])
    action_expr = "CASE WHEN was IS NULL THEN 'inserted' WHEN was < updated_at THEN 'updated' ELSE 'kept' END"
    merged_df = mirror.read().join(before_df, list(MIRROR_KEY), "left")
    return merged_df.selectExpr(
        *MIRROR_KEY, "updated_at", "is_deleted", f"{action_expr} AS action"
    )


def _load_deliveries(
    spark: SparkSession, data_dir: str, contract: FileContract
) -> DataFrame:
    return table(spark, data_dir, "csv_files").filter(
        f"contract_id = '{contract.name}'"
    )


def _run_import(
    spark: SparkSession, data_dir: str, contract: FileContract
) -> DataFrame:
    ingestion = import_files(
        create_lake(spark), _load_deliveries(spark, data_dir, contract), [contract]
    )
    cells_expr = "from_json(payload, 'MAP<STRING, STRING>') AS cells"
    return ingestion.landing.outcomes().selectExpr("*", cells_expr)
