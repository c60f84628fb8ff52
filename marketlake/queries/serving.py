"""Jobs that run consumer SQL through the query gateway and process its audit log."""

import json
import logging
from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.errors import PolicyError
from marketlake.functions.sql import array_of
from marketlake.models.catalog import CATALOG
from marketlake.queries.workspace import create_warehouse, table, load_warehouse_inputs
from marketlake.serving.audit import AuditLog, statement_hash
from marketlake.serving.gate import QueryGateway
from marketlake.serving.usage import (
    compute_daily_usage,
    find_frequent_statements,
    extract_event_fields,
)
from marketlake.session import new_work_folder
from marketlake.storage import local_frame

logger = logging.getLogger(__name__)

# Scheduled queries scan entire marts, so they get a longer timeout than interactive ones.
BATCH_TIMEOUT_SECONDS = 3_600

LATEST_SNAPSHOTS = """
    SELECT coin_id, observed_at, current_price_usd, market_cap_rank
    FROM mart_coin_market_snapshots
    ORDER BY observed_at DESC NULLS LAST, coin_id NULLS LAST
    LIMIT 5000"""

# Two statements that pass the policy, followed by one for each type of violation.
POLICY_TEST_STATEMENTS = (
    "SELECT COUNT(*) FROM mart_coins",
    "SELECT coin_id FROM mart_coins LIMIT 5000",
    "SELECT coin_id FROM mart_coins",
    "SELECT id FROM raw_records LIMIT 5",
    "DELETE FROM mart_coins",
    "SELECT COUNT(*) FROM mart_coins;",
    "SELECT coin_id FROM mart_coins LIMIT 5 -- x",
)

# Queries for the consumer-facing daily overview.
OVERVIEW_QUERIES = {
    "market_totals": """
        SELECT count(*) AS snapshots, min(extracted_at) AS first_at, max(extracted_at) AS last_at,
               max(total_market_cap_usd) AS peak_market_cap
        FROM mart_global_snapshots""",
    "largest_daily_moves": """
        WITH moves AS (
            SELECT coin_id, observed_at,
                   CAST(close AS DOUBLE) / nullif(CAST(lag(close) OVER by_day AS DOUBLE), 0) - 1 AS move
            FROM mart_coin_ohlc_daily
            WHERE vs_currency = 'usd'
            WINDOW by_day AS (PARTITION BY coin_id ORDER BY observed_at))
        SELECT coin_id, observed_at, round(move, 6) AS move
        FROM moves
        WHERE move IS NOT NULL
        ORDER BY abs(moves.move) DESC, coin_id, observed_at
        LIMIT 20""",
    "coins_by_asset_type": """
        SELECT coalesce(asset.asset_type, 'unmapped') AS asset_type,
               count(DISTINCT coin.coin_id) AS coins
        FROM mart_coins coin
        LEFT JOIN mart_asset_mappings link
               ON link.provider_source = 'aggregator' AND link.provider_asset_id = coin.coin_id
        LEFT JOIN mart_internal_assets asset ON asset.internal_asset_id = link.internal_asset_id
        GROUP BY 1
        ORDER BY 1
        LIMIT 1000""",
    "busiest_exchanges_by_month": """
        SELECT month, exchange_id, quotes,
               rank() OVER (PARTITION BY month ORDER BY quotes DESC) AS place
        FROM (SELECT date_trunc('MONTH', observed_at) AS month, exchange_id, count(*) AS quotes
              FROM mart_tickers
              GROUP BY 1, 2)
        ORDER BY month DESC NULLS LAST, place, exchange_id NULLS LAST
        LIMIT 1000""",
}


def serve_bounded_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest coin snapshots via the gateway: row-limited, JSON-compatible, with a truncation flag."""
    gateway, _ = _create_gateway(spark, data_dir, ["mart_coin_market_snapshots"])
    result = gateway.execute(LATEST_SNAPSHOTS)
    return local_frame(
        spark,
        [
            (position, *row, result.truncated)
            for position, row in enumerate(result.rows, start=1)
        ],
        """position INT, coin_id STRING, observed_at STRING, current_price_usd STRING,
        market_cap_rank INT, truncated BOOLEAN""",
    )


def serve_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit allowed and disallowed statements to the gateway and return the audit event for each."""
    gateway, audit_log = _create_gateway(spark, data_dir, ["mart_coins"])
    for mart in gateway.list_marts():
        logger.info("serving %s", gateway.describe(mart))
    for statement in POLICY_TEST_STATEMENTS:
        with suppress(PolicyError):
            gateway.execute(statement)
    hashes = array_of(map(statement_hash, POLICY_TEST_STATEMENTS))
    return extract_event_fields(audit_log.lines()).selectExpr(
        f"CAST(array_position({hashes}, sql_sha256) AS INT) AS statement_no",
        "sql_sha256",
        "success",
        "CAST(row_count AS BIGINT) AS row_count",
        "error",
        "duration_ms",
    )


def serve_adhoc_sql(
    spark: SparkSession, data_dir: str, statements: Mapping[str, str] = OVERVIEW_QUERIES
) -> DataFrame:
    """Run ad hoc SQL against all marts and return each result row serialized as a JSON object."""
    gateway, _ = _create_gateway(spark, data_dir, CATALOG.marts)
    result_rows = []
    for name, sql in statements.items():
        result = gateway.execute(sql)
        columns = [column for column, _ in result.columns]
        result_rows += [
            (
                name,
                position,
                json.dumps(dict(zip(columns, row, strict=True))),
                result.truncated,
            )
            for position, row in enumerate(result.rows, start=1)
        ]
    return local_frame(
        spark,
        result_rows,
        "statement STRING, position INT, row STRING, truncated BOOLEAN",
    )


def describe_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gateway's column metadata, including types and descriptions, for every served mart."""
    gateway, _ = _create_gateway(spark, data_dir, CATALOG.marts)
    rows = [
        (
            mart["name"],
            col["name"],
            position,
            col["type"],
            col["nullable"],
            col["description"],
            mart["description"],
        )
        for mart in map(gateway.describe, gateway.list_marts())
        for position, col in enumerate(mart["columns"], start=1)
    ]
    schema = """mart STRING, column_name STRING, position INT, data_type STRING, is_nullable BOOLEAN,
        description STRING, mart_description STRING"""
    return local_frame(spark, rows, schema)


def prune_audit_log(
    spark: SparkSession, data_dir: str, now: str | datetime = "2024-04-01T00:00:00Z"
) -> DataFrame:
    """Apply the 30-day retention policy to a working copy of the audit log and return the retained lines."""
    audit_log = AuditLog(
        spark, new_work_folder(spark, "audit"), table(spark, data_dir, "audit_lines")
    )
    return audit_log.prune(now).selectExpr("line_no", "event_at", "line")


def audit_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gateway's daily usage, rejection and latency metrics."""
    return compute_daily_usage(table(spark, data_dir, "audit_lines"))


def approx_frequent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statements that account for at least 1% of the audit log, as candidates for dedicated marts."""
    frequent_df = find_frequent_statements(table(spark, data_dir, "audit_lines"))
    return frequent_df.withColumnRenamed("uses", "estimated_count")


def _create_gateway(
    spark: SparkSession, data_dir: str, marts: Sequence[str]
) -> tuple[QueryGateway, AuditLog]:
    warehouse = create_warehouse(spark)
    published_marts = warehouse.publish(
        load_warehouse_inputs(spark, data_dir, marts), marts
    )
    audit_log = AuditLog(spark, new_work_folder(spark, "audit"))
    return (
        QueryGateway(
            warehouse, audit_log, published_marts, timeout_seconds=BATCH_TIMEOUT_SECONDS
        ),
        audit_log,
    )
