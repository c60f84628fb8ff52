"""Health reports for the raw store."""

from pyspark.sql import DataFrame

from marketlake.landing.identity import canonicalize_payloads, record_id
from marketlake.landing.rules import SchemaRegistry
from marketlake.landing.store import EXTRACTED_DATE_EXPR, RAW_TABLE_EXPR
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.operators.subtotals import cube_subtotals

# 2^14 registers: at most 8 KB per sketch, for a standard error below 1%.
SKETCH_PRECISION = 14


def get_partition_sizes(raw_df: DataFrame) -> DataFrame:
    """Count rows, distinct records, batches and invalid rows per raw table and extraction date."""
    return aggregate(
        raw_df,
        [f"{RAW_TABLE_EXPR} AS raw_table", f"{EXTRACTED_DATE_EXPR} AS extracted_date"],
        row_count="count(*)",
        record_count="count(DISTINCT id)",
        batch_count="count(DISTINCT batch_id)",
        invalid_count="count_if(NOT is_valid)",
    )


def find_registry_inconsistencies(raw_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Find ids that are registered but not stored, stored but not registered, or stored more than once."""
    id_stats_df = aggregate(
        union_all([raw_df.selectExpr("id", "loaded_at"), keys_df]),
        ["id"],
        row_count="count(loaded_at)",
        first_seen_at="min(first_seen_at)",
        first_loaded_at="min(loaded_at)",
    )
    problem_expr = """CASE
        WHEN row_count = 0 THEN 'missing_row'
        WHEN first_seen_at IS NULL THEN 'missing_key'
        WHEN row_count > 1 THEN 'stored_twice'
    END"""
    return id_stats_df.selectExpr(
        "id", f"{problem_expr} AS problem", "* EXCEPT (id)"
    ).filter("problem IS NOT NULL")


def compute_freshness(raw_df: DataFrame, late_after_seconds: int = 3_600) -> DataFrame:
    """Compute each entity's load delay, invalid count and staleness relative to the store's latest load."""
    deduped_df = raw_df.selectExpr(
        "id", "source", "entity", "is_valid", "observed_at", "extracted_at", "loaded_at"
    ).distinct()
    delay_expr = "(unix_micros(loaded_at) - unix_micros(extracted_at)) / 1e6"
    entity_stats_df = aggregate(
        deduped_df,
        ["source", "entity"],
        row_count="count(*)",
        invalid_count="count_if(NOT is_valid)",
        late_count=f"count_if({delay_expr} > {late_after_seconds})",
        max_delay_seconds=f"max({delay_expr})",
        last_observed_at="max(observed_at) FILTER (WHERE is_valid)",
        last_loaded_at="max(loaded_at) FILTER (WHERE is_valid)",
    )
    return entity_stats_df.withColumn(
        "newest", raw_df.selectExpr("max(loaded_at)").scalar()
    ).selectExpr(
        "* EXCEPT (newest)",
        "(unix_micros(newest) - unix_micros(last_loaded_at)) / 1e6 AS stale_seconds",
    )


def build_monthly_key_sketches(raw_df: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of provider keys per entity and extraction month."""
    # Prefix the keys because the sketch ignores empty strings, which are valid keys here.
    return aggregate(
        raw_df,
        ["source", "entity", f"trunc({EXTRACTED_DATE_EXPR}, 'MONTH') AS month"],
        row_count="count(*)",
        sketch=f"hll_sketch_agg(concat('#', source_record_id), {SKETCH_PRECISION})",
    )


def distinct_keys(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct keys per month and overall (period ``all``) using only the monthly sketches."""
    periods_df = sketches_df.selectExpr(
        "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
    )
    return aggregate(
        periods_df,
        ["source", "entity", "period"],
        row_count="sum(row_count)",
        distinct_keys="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def revalidate_records(raw_df: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Count each entity's rows whose id no longer matches their content or whose validation result changed.

    An id mismatch means the stored record was modified. A changed validation result shows how the
    current rules would treat rows that landed under earlier ones.
    """
    stored_df = raw_df.withColumnRenamed("is_valid", "was_valid").drop(
        "schema_name", "schema_version", "validation_errors"
    )
    revalidated_df = registry.validate(canonicalize_payloads(stored_df)).selectExpr(
        "*", f"id = {record_id()} AS fits"
    )
    return aggregate(
        revalidated_df,
        ["source", "entity"],
        row_count="count(*)",
        wrong_id_count="count_if(NOT fits)",
        first_wrong_id="min(id) FILTER (WHERE NOT fits)",
        now_invalid_count="count_if(was_valid AND NOT is_valid)",
        now_valid_count="count_if(is_valid AND NOT was_valid)",
    )


def compute_volume_stats(raw_df: DataFrame) -> DataFrame:
    """Count rows, invalid rows, payload bytes, distinct records and distinct batches with ``cube_subtotals``."""
    return cube_subtotals(
        raw_df.selectExpr("*", "trunc(date(observed_at), 'MONTH') AS observed_month"),
        ["source", "entity", "observed_month"],
        sums={
            "row_count": "1",
            "invalid_count": "int(NOT is_valid)",
            "payload_bytes": "octet_length(payload)",
        },
        distinct={"record_count": "id", "batch_count": "batch_id"},
    )
