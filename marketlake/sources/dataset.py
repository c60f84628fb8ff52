"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import configure

SCHEMAS = {
    "raw_records": """
        id STRING, source STRING, entity STRING, source_record_id STRING, observed_at TIMESTAMP,
        extracted_at TIMESTAMP, loaded_at TIMESTAMP, batch_id STRING, schema_name STRING,
        schema_version STRING, is_valid BOOLEAN,
        validation_errors ARRAY<STRUCT<path: STRING, message: STRING, type: STRING>>,
        payload STRING""",
    "raw_record_keys": "id STRING, first_seen_at TIMESTAMP",
    "extracted_records": """
        record_no BIGINT, write_id BIGINT, source STRING, entity STRING, source_record_id STRING,
        observed_at TIMESTAMP, extracted_at TIMESTAMP, payload STRING, batch_id STRING""",
    "api_responses": """
        response_id BIGINT, run_id BIGINT, source STRING, entity STRING, coin_id STRING,
        symbol STRING, vs_currency STRING, days INT, page INT, per_page INT, max_pages INT,
        fetched_at TIMESTAMP, http_status INT, body STRING""",
    "exchange_responses": """
        response_id BIGINT, run_id BIGINT, entity STRING, exchange_id STRING, symbol STRING,
        fetched_at TIMESTAMP, body STRING""",
    "csv_files": """
        file_id BIGINT, contract_id STRING, input_uri STRING, received_at TIMESTAMP,
        content STRING""",
    "change_records": """
        id STRING, project_id STRING, entity STRING, local_id STRING, source STRING,
        captured_at STRING, payload_json STRING, metadata_json STRING, created_at STRING,
        updated_at STRING, deleted_at STRING""",
    "entity_runs": """
        batch_id STRING, run_id BIGINT, source STRING, entity STRING, started_at TIMESTAMP,
        ended_at TIMESTAMP, extracted_count BIGINT, inserted_count BIGINT,
        skipped_duplicate_count BIGINT, invalid_count BIGINT, failed_count BIGINT""",
    "audit_lines": "line_no BIGINT, line STRING",
    "internal_assets": """
        internal_asset_id STRING, asset_name STRING, asset_symbol STRING, asset_type STRING""",
    "internal_asset_platforms": "internal_asset_platform_id STRING, asset_platform_name STRING",
    "asset_mappings": "internal_asset_id STRING, provider_source STRING, provider_asset_id STRING",
    "market_universe": """
        exchange_id STRING, symbol STRING, base_asset STRING, quote_asset STRING,
        order_book_limit STRING, is_active STRING""",
}


class Dataset(dict):
    """Input tables stored as ``<name>.parquet`` in one directory, loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
        return self[name]
