"""Usage metrics for the query gateway, computed from its audit log."""

from decimal import Decimal

from pyspark.sql import DataFrame

from marketlake.functions.json import get_path, kind
from marketlake.functions.numbers import to_number
from marketlake.operators.grouping import aggregate, exact_quantile
from marketlake.serving.audit import parse_audit_events
from marketlake.serving.gate import MAX_ROWS
from marketlake.session import materialize


def extract_event_fields(audit_lines_df: DataFrame) -> DataFrame:
    """Parse audit events and extract their fields as columns. Missing or unparseable fields are null."""

    def get_string(field: str) -> str:
        return get_path("event", field, as_type="STRING")

    def has_type(field: str, json_type: str) -> str:
        return f"{kind(get_path('event', field))} <=> '{json_type}'"

    return parse_audit_events(audit_lines_df).selectExpr(
        "* EXCEPT (event, line)",
        f"{get_string('sql_sha256')} AS sql_sha256",
        f"{has_type('sql_sha256', 'string')} AS has_hash",
        f"IF({has_type('success', 'boolean')}, {get_string('success')} = 'true', NULL) AS success",
        f"{to_number(get_string('row_count'))} AS row_count",
        f"{get_string('error')} AS error",
        f"{to_number(get_string('duration_ms'), 'DOUBLE')} AS duration_ms",
    )


def compute_daily_usage(audit_lines_df: DataFrame) -> DataFrame:
    """Count queries, failures, policy rejections and capped results per UTC day, with mean and p95 latency."""
    events_df = extract_event_fields(audit_lines_df).selectExpr(
        "CAST(event_at AS DATE) AS day",
        "sql_sha256",
        "success",
        "row_count",
        "error",
        "duration_ms",
    )
    events_df = materialize(events_df, "audit-events")
    daily_df = aggregate(
        events_df,
        ["day"],
        query_count="count(*)",
        failed_count="count_if(NOT success)",
        refused_count="count_if(error = 'PolicyError')",
        capped_count=f"count_if(row_count = {MAX_ROWS})",
        distinct_queries="count(DISTINCT sql_sha256)",
        mean_ms="avg(duration_ms)",
    )
    p95_df = exact_quantile(events_df, ["day"], "duration_ms", Decimal("0.95"))
    return daily_df.join(p95_df.withColumnRenamed("quantile", "p95_ms"), "day", "left")


def find_frequent_statements(
    audit_lines_df: DataFrame, min_share: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return the statement hashes that account for at least ``min_share`` of events with a hash, and their counts.

    Map-side partial aggregation makes frequent hashes cheap to shuffle, so no approximate sketch
    is needed and the counts are exact.
    """
    counts_df = aggregate(
        extract_event_fields(audit_lines_df).filter("has_hash"),
        ["sql_sha256"],
        uses="count(*)",
    )
    total_count = counts_df.selectExpr("sum(uses)").scalar()
    return counts_df.withColumn("total_count", total_count).filter(
        f"uses >= {min_share:f} * total_count"
    )
