"""Jobs that validate and land extracted records, maintain the raw store and summarize entity runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.sql import literal
from marketlake.functions.times import parse_instant
from marketlake.landing import writer
from marketlake.landing.batches import resolve_batches
from marketlake.landing.envelopes import (
    IS_WELL_FORMED,
    envelope_violations,
    validate_envelopes,
    well_formed,
)
from marketlake.landing.identity import PAYLOAD_HASH, canonicalize_payloads, record_id
from marketlake.landing.rules import PROVIDER_SCHEMAS, SchemaRegistry
from marketlake.landing.runs import build_completion_events, sum_run_counts
from marketlake.operators.grouping import aggregate
from marketlake.plans.ingest import land_records, preview_records
from marketlake.plans.lake import Lake
from marketlake.plans.repair import RECORD_KEY, repair_store
from marketlake.quality.store import get_partition_sizes
from marketlake.queries.workspace import create_lake_with_history, create_lake, table
from marketlake.sources.dataset import Dataset


def check_record_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every violation of the envelope constraints on names, lengths and payload format."""
    validated_df = validate_envelopes(table(spark, data_dir, "extracted_records"))
    return validated_df.selectExpr("record_no", "inline(breaches)")


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one error per payload field that fails validation against its entity's schema."""
    records_df = well_formed(table(spark, data_dir, "extracted_records"))
    validated_df = SchemaRegistry(PROVIDER_SCHEMAS).validate(records_df)
    return validated_df.selectExpr(
        "record_no", "schema_name", "inline(validation_errors)"
    ).selectExpr(
        "record_no",
        "path AS field",
        "schema_name",
        "type = 'missing' AS is_missing",
        "type AS error_type",
        "message",
    )


def raw_record_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical payload, payload hash and ID of each well-formed record."""
    records_df = canonicalize_payloads(table(spark, data_dir, "extracted_records"))
    return records_df.filter(f"size({envelope_violations('payload')}) = 0").selectExpr(
        "record_no",
        "payload AS canonical_payload",
        f"{PAYLOAD_HASH} AS payload_hash",
        f"{record_id()} AS raw_record_id",
    )


def resolve_batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the batch ID of each write and report records that conflict with it."""
    return resolve_batches(well_formed(table(spark, data_dir, "extracted_records")))


def land_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extracted records in the existing raw store and return each record's outcome."""
    dataset = Dataset(spark, data_dir)
    return land_records(
        create_lake_with_history(dataset), dataset["extracted_records"]
    ).drop("write_id")


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-write record counts from a dry run against the existing raw store."""
    dataset = Dataset(spark, data_dir)
    return writer.summarize_writes(
        preview_records(create_lake_with_history(dataset), dataset["extracted_records"])
    )


def resume_stopped_landing(
    spark: SparkSession,
    data_dir: str,
    second_batch_from: str | datetime = "2024-04-03T00:00:00Z",
) -> DataFrame:
    """Simulate a crash between writing rows and registering their keys, then retry the load.

    Returns the final raw store, in which every record must be stored and registered exactly once.
    """
    lake = create_lake(spark)
    validated_df = writer.validate_records(
        table(spark, data_dir, "extracted_records"), lake.registry
    )
    batch_id_expr = (
        f"IF(extracted_at < {literal(parse_instant(second_batch_from))}, '1', '2')"
    )
    records_df = validated_df.filter(IS_WELL_FORMED).selectExpr(
        "* EXCEPT (batch_id)", f"{batch_id_expr} AS batch_id"
    )
    first_batch_df = records_df.filter("batch_id = '1'")
    second_batch_df = records_df.filter("batch_id = '2'")

    lake.raw.land(first_batch_df, writer.ARRIVAL_ORDER)
    lake.raw.write_rows(lake.raw.plan(second_batch_df, writer.ARRIVAL_ORDER))
    # Simulate a crash here: the retry must recover its state from the lake directory alone.
    store = Lake(spark, lake.root).raw
    store.land(second_batch_df, writer.ARRIVAL_ORDER)

    key_counts_df = aggregate(store.keys(), ["id"], key_count="count(*)")
    return (
        store.records()
        .join(key_counts_df, "id", "left")
        .selectExpr(
            "id",
            "source",
            "entity",
            "source_record_id",
            "observed_at",
            "extracted_at",
            "CAST(batch_id AS INT) AS batch_no",
            "coalesce(key_count, 0) AS key_count",
        )
    )


def partition_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition raw records by source, entity and extraction date, and return the counts per partition."""
    store = create_lake(spark).raw
    store.adopt(table(spark, data_dir, "raw_records"))
    return get_partition_sizes(store.records())


def repair_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a working copy of the raw store.

    Returns each retained record with its quarantined row count and key registry entry.
    """
    dataset = Dataset(spark, data_dir)
    lake = create_lake_with_history(dataset)
    removed_counts_df = aggregate(
        repair_store(lake).quarantined, RECORD_KEY, removed="count(*)"
    )
    keys_df = lake.raw.keys().join(
        dataset["raw_record_keys"].selectExpr("id", "FALSE AS added"), "id", "left"
    )
    return (
        lake.raw.records()
        .join(keys_df, "id")
        .join(removed_counts_df, RECORD_KEY, "left")
        .selectExpr(
            *RECORD_KEY,
            "extracted_at",
            "loaded_at",
            "batch_id",
            "is_valid",
            "coalesce(removed, 0) AS removed_count",
            "first_seen_at",
            "added IS NULL AS key_added",
        )
    )


def source_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entity run counts by run and source."""
    return sum_run_counts(table(spark, data_dir, "entity_runs"), ["run_id", "source"])


def completion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one event for each entity run that meets its source's completion criteria."""
    events_df = build_completion_events(table(spark, data_dir, "entity_runs"))
    return create_lake(spark).report("completion_events", events_df)
