"""DuckDB SQL implementations of the envelope validation and landing summary queries."""

from marketlake.queries.values_sql import RAW_RECORDS, json_or_null, to_utc

ENVELOPE_VIOLATIONS = f"""
    SELECT record_no, field, problem FROM (
        UNPIVOT (
            SELECT record_no,
                   CASE WHEN coalesce(COLUMNS('^(source|entity)$'), '') = '' THEN 'empty'
                        WHEN length(COLUMNS('^(source|entity)$')) > 64 THEN 'too_long'
                        WHEN regexp_matches(COLUMNS('^(source|entity)$'), '[^a-z0-9_]')
                            THEN 'bad_pattern' END,
                   CASE WHEN length(source_record_id) > 512 THEN 'too_long' END AS source_record_id,
                   CASE WHEN batch_id = '' THEN 'empty'
                        WHEN length(batch_id) > 128 THEN 'too_long' END AS batch_id,
                   CASE WHEN json_valid(payload) IS NOT TRUE THEN 'not_json'
                        WHEN json_type({json_or_null("payload")}) <> 'OBJECT'
                            THEN 'not_object' END AS payload
            FROM extracted_records)
        ON COLUMNS(* EXCLUDE record_no) INTO NAME field VALUE problem)"""

PARTITION_SIZES = f"""
    SELECT source || '.raw_' || entity AS raw_table, CAST(extracted_at AS DATE) AS extracted_date,
           count(*) AS row_count, count(DISTINCT id) AS record_count,
           count(DISTINCT batch_id) AS batch_count,
           count(*) FILTER (WHERE NOT is_valid) AS invalid_count
    FROM {RAW_RECORDS} GROUP BY 1, 2"""

SOURCE_RUN_TOTALS = f"""
    SELECT run_id, source, {to_utc("min(started_at)")} AS started_at, {to_utc("max(ended_at)")} AS ended_at,
           count(DISTINCT batch_id) AS entity_count,
           count(*) FILTER (WHERE failed_count > 0) AS failed_entities,
           CAST(sum(COLUMNS('_count$')) AS BIGINT)
    FROM (SELECT DISTINCT * FROM entity_runs) GROUP BY 1, 2"""

COMPLETION_EVENTS = """
    SELECT DISTINCT batch_id, 'raw.' || source || '.' || entity || '.completed' AS event_name,
           'raw.' || source || '.' || entity AS resource_id, source, entity,
           'stg_' || source || '__' || entity || '+' AS selector, extracted_count, inserted_count,
           skipped_duplicate_count AS skipped_count, failed_count
    FROM entity_runs
    WHERE failed_count = 0
      AND (source IN ('aggregator', 'equities') AND inserted_count > 0
           OR source = 'csv_import' AND inserted_count - invalid_count > 0)"""

REPAIRED_STORE = f"""
    SELECT source, entity, id, extracted_at, loaded_at, batch_id, is_valid,
           count(*) OVER (PARTITION BY source, entity, id) - 1 AS removed_count,
           coalesce({to_utc("registry.first_seen_at")}, min(loaded_at) OVER (PARTITION BY id)) AS first_seen_at,
           registry.first_seen_at IS NULL AS key_added
    FROM {RAW_RECORDS} LEFT JOIN raw_record_keys registry USING (id)
    QUALIFY row_number() OVER (PARTITION BY source, entity, id ORDER BY loaded_at) = 1"""
