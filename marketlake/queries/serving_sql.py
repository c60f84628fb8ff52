"""DuckDB SQL equivalents of the audit log jobs."""

from marketlake.queries.values_sql import parse_decimal, json_or_null, field, instant

_EVENTS = f"""(
    SELECT * FROM (
        SELECT *, {json_or_null("line")} AS event, {instant(field("timestamp", of="event"))} AS event_at
        FROM audit_lines)
    WHERE event_at IS NOT NULL)"""

RETAINED_LINES = (
    f"SELECT line_no, event_at, line FROM {_EVENTS} WHERE event_at >= '2024-03-02'"
)

DAILY_USAGE = f"""
    SELECT CAST(event_at AS DATE) AS day, count(*) AS query_count,
           count(*) FILTER (WHERE CAST(event -> '$.success' AS VARCHAR) = 'false') AS failed_count,
           count(*) FILTER (WHERE {field("error", of="event")} = 'PolicyError') AS refused_count,
           count(*) FILTER (WHERE {parse_decimal(field("row_count", of="event"))} = 1000) AS capped_count,
           count(DISTINCT {field("sql_sha256", of="event")}) AS distinct_queries,
           avg(ms) AS mean_ms,
           list_sort(list(ms))[CAST(ceil(0.95 * count(ms)) AS BIGINT)] AS p95_ms
    FROM (SELECT *, {parse_decimal(field("duration_ms", of="event"), "DOUBLE")} AS ms FROM {_EVENTS})
    GROUP BY 1"""

FREQUENT_STATEMENTS = f"""
    SELECT {field("sql_sha256", of="event")} AS sql_sha256, count(*) AS estimated_count,
           CAST(sum(count(*)) OVER () AS BIGINT) AS total_count
    FROM {_EVENTS} WHERE json_type(event, '$.sql_sha256') = 'VARCHAR'
    GROUP BY 1 QUALIFY estimated_count * 100 >= total_count"""
