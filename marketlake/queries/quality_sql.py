"""The data quality tests and raw store reports as DuckDB SQL."""

from marketlake.queries import marts_sql
from marketlake.queries.values_sql import (
    JSON_NUMERIC_TYPES,
    NUMBER_PATTERN,
    RAW_RECORDS,
    field,
    newest,
    strip_whitespace,
    to_utc,
)

_MODELS = marts_sql.SQL_BY_MART | {
    "stage_coin_candles": marts_sql.COIN_CANDLES,
    "internal_assets": "FROM internal_assets",
    "asset_mappings": "FROM asset_mappings",
}

NULL_VALUES = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, {id_column} AS row_ref
    FROM ({_MODELS[model]}) WHERE "{column}" IS NULL"""
    for model, id_column, columns in [
        ("mart_coin_market_snapshots", "raw_record_id", "coin_id observed_at"),
        (
            "stage_coin_candles",
            "raw_record_id",
            "coin_id vs_currency observed_at open high low close",
        ),
        ("mart_stock_daily_prices", "raw_record_id", "symbol trading_date"),
        (
            "internal_assets",
            "internal_asset_id",
            "internal_asset_id asset_name asset_symbol asset_type",
        ),
        (
            "asset_mappings",
            "internal_asset_id",
            "internal_asset_id provider_source provider_asset_id",
        ),
    ]
    for column in columns.split()
)

DUPLICATE_SEED_KEYS = """
    SELECT 'internal_assets' AS model, NULL AS provider_source, internal_asset_id AS key_value,
           count(*) AS row_count
    FROM internal_assets WHERE internal_asset_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
    UNION ALL
    SELECT 'asset_mappings', provider_source, provider_asset_id, count(*)
    FROM asset_mappings GROUP BY 2, 3 HAVING count(*) > 1"""

DUPLICATE_GRAIN_KEYS = f"""
    SELECT *, count(*) AS row_count FROM (
        SELECT 'mart_stock_daily_prices' AS model, symbol AS asset, NULL AS vs_currency,
               CAST(trading_date AS TIMESTAMP) AS observed_at
        FROM ({marts_sql.STOCK_DAILY_PRICES})
        UNION ALL
        SELECT 'mart_file_ohlcv', asset_slug, NULL, observed_at FROM ({marts_sql.FILE_OHLCV})
        UNION ALL
        SELECT 'mart_coin_ohlcv_daily', coin_id, vs_currency, observed_at
        FROM ({marts_sql.COIN_OHLCV_DAILY}))
    GROUP BY ALL HAVING count(*) > 1"""

UNACCEPTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, CAST("{column}" AS VARCHAR) AS value,
           count(*) AS row_count
    FROM ({_MODELS[model]}) WHERE "{column}" NOT IN ({accepted_values}) GROUP BY 3"""
    for model, column, accepted_values in [
        ("stage_coin_candles", "days", "30"),
        ("stage_coin_candles", "interval", "'4h'"),
        ("mart_coin_daily_metrics", "interval", "'daily'"),
        ("internal_assets", "asset_type", "'crypto', 'stock', 'currency'"),
    ]
)

_IS_NOT_MIDNIGHT = "CAST(observed_at AS TIME) <> TIME '00:00:00'"

RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{test}' AS test, coin_id, observed_at, raw_record_id FROM ({_MODELS[model]}) WHERE {failure_condition}"
    for test, model, failure_condition in [
        ("price_not_negative", "mart_coin_market_snapshots", "current_price_usd < 0"),
        ("utc_midnight", "mart_coin_daily_metrics", _IS_NOT_MIDNIGHT),
        ("high_not_below_low", "stage_coin_candles", "high < low"),
    ]
)


def _test_results_sql(model: str, grain: str, **rules: str) -> str:
    failure_conditions = {
        f"not_null_{column}": f"{column} IS NULL" for column in grain.split(", ")
    } | rules
    count_exprs = {
        name: f"count(*) FILTER (WHERE {condition})"
        for name, condition in failure_conditions.items()
    }
    count_exprs["unique_grain"] = "count(*) FILTER (WHERE copy_no = 2)"
    return f"""
    SELECT '{model}' AS model, unnest({list(count_exprs)}) AS test, count(*) AS row_count,
           unnest([{", ".join(count_exprs.values())}]) AS failures
    FROM (SELECT *, row_number() OVER (PARTITION BY {grain}) AS copy_no FROM ({_MODELS[model]}))"""


_CORE_TESTS = [
    _test_results_sql("mart_coins", "coin_id"),
    _test_results_sql(
        "mart_coin_market_snapshots",
        "coin_id, observed_at",
        price_not_negative="current_price_usd < 0",
    ),
    _test_results_sql(
        "mart_coin_ohlc_daily",
        "coin_id, vs_currency, observed_at",
        utc_midnight=_IS_NOT_MIDNIGHT,
    ),
    _test_results_sql(
        "mart_coin_ohlcv_daily",
        "coin_id, vs_currency, observed_at",
        utc_midnight=_IS_NOT_MIDNIGHT,
    ),
    _test_results_sql("mart_tickers", "exchange_id, symbol, observed_at"),
    _test_results_sql("mart_order_book_snapshots", "exchange_id, symbol, observed_at"),
    _test_results_sql("mart_stock_daily_prices", "symbol, trading_date"),
    _test_results_sql("mart_file_ohlcv", "asset_slug, observed_at"),
    _test_results_sql("mart_series_observations", "series_id, observation_date"),
]

CORE_TEST_RESULTS = (
    f"SELECT *, failures = 0 AS passed FROM ({' UNION ALL '.join(_CORE_TESTS)})"
)

UNPARSEABLE_NUMBERS = f"""
    SELECT source, entity, IF(entity = 'econ_series', 'value', member.key) AS field,
           member.value ->> '$' AS bad_text, count(DISTINCT r.id) AS record_count,
           min(r.id) AS first_raw_record_id
    FROM {RAW_RECORDS} r, json_each(r.payload) member
    WHERE is_valid AND member.type = 'VARCHAR'
      AND NOT regexp_full_match({strip_whitespace("member.value ->> '$'")}, '({NUMBER_PATTERN})?')
      AND list_contains(CASE source || '/' || entity
        WHEN 'aggregator/coins_markets'
            THEN ['market_cap', 'total_volume', 'circulating_supply', 'total_supply']
        WHEN 'aggregator/global_defi' THEN ['defi_market_cap', 'eth_market_cap', 'defi_to_eth_ratio']
        WHEN 'equities/time_series_daily'
            THEN ['1. open', '2. high', '3. low', '4. close', '5. volume']
        WHEN 'csv_import/ohlcv'
            THEN ['open', 'high', 'low', 'close', 'volume', 'marketCap', 'circulatingSupply']
        WHEN 'csv_import/econ_series' THEN [{field("_meta", "identity", "series_id")}]
        END, member.key)
    GROUP BY 1, 2, 3, 4"""

CANDLE_GAPS = f"""
    SELECT *, CAST(ceil(epoch(gap_before - gap_after) / 14400) - 1 AS BIGINT) AS missing_candles
    FROM (
        SELECT coin_id, vs_currency,
               lag(observed_at) OVER (PARTITION BY coin_id, vs_currency ORDER BY observed_at)
                   AS gap_after,
               observed_at AS gap_before
        FROM ({marts_sql.COIN_CANDLES}) WHERE {marts_sql.IS_FOUR_HOUR_CANDLE})
    WHERE gap_before > gap_after + INTERVAL 4 HOUR"""

CANDLE_REVISIONS = f"""
    SELECT coin_id, vs_currency, observed_at, count(*) AS version_count,
           count(*) FILTER (WHERE changed) AS change_count,
           arg_min(close, place) AS first_close, arg_max(close, place) AS last_close,
           min(close) AS min_close, max(close) AS max_close,
           max(extracted_at) FILTER (WHERE changed) AS last_changed_at
    FROM (
        SELECT *, row_number() OVER history AS place, close <> lag(close) OVER history AS changed
        FROM (SELECT DISTINCT * FROM ({marts_sql.CANDLE_VERSIONS}))
        WHERE days = 30 AND "interval" = '4h' AND close IS NOT NULL
        WINDOW history AS (PARTITION BY coin_id, vs_currency, observed_at
                           ORDER BY extracted_at, loaded_at, raw_record_id))
    GROUP BY 1, 2, 3 HAVING change_count > 0"""

SCHEMA_DRIFT = f"""
    SELECT source, entity, member.key AS field,
           CASE WHEN member.type IN {JSON_NUMERIC_TYPES} THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS json_type,
           count(*) AS row_count, count(*) / min(entity_rows) AS share,
           min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
    FROM (SELECT *, count(*) OVER (PARTITION BY source, entity) AS entity_rows FROM {RAW_RECORDS}) r,
         json_each(r.payload) member
    GROUP BY 1, 2, 3, 4"""

REGISTRY_INCONSISTENCIES = f"""
    SELECT id,
           CASE WHEN copies IS NULL THEN 'missing_row'
                WHEN k.id IS NULL THEN 'missing_key'
                ELSE 'stored_twice' END AS problem,
           coalesce(copies, 0) AS row_count,
           make_timestamp(epoch_us(first_seen_at)) AS first_seen_at, first_loaded_at
    FROM (SELECT id, count(*) AS copies, min(loaded_at) AS first_loaded_at FROM {RAW_RECORDS} GROUP BY id)
    FULL JOIN raw_record_keys k USING (id)
    WHERE copies IS DISTINCT FROM 1 OR k.id IS NULL"""

FRESHNESS = f"""
    SELECT source, entity, count(*) AS row_count,
           count(*) FILTER (WHERE NOT is_valid) AS invalid_count,
           count(*) FILTER (WHERE loaded_at > extracted_at + INTERVAL 1 HOUR) AS late_count,
           max(epoch(loaded_at - extracted_at)) AS max_delay_seconds,
           max(observed_at) FILTER (WHERE is_valid) AS last_observed_at,
           max(loaded_at) FILTER (WHERE is_valid) AS last_loaded_at,
           epoch((SELECT max(loaded_at) FROM {RAW_RECORDS}) - last_loaded_at) AS stale_seconds
    FROM (SELECT DISTINCT * FROM {RAW_RECORDS})
    GROUP BY 1, 2"""

_PROVIDER_MARTS = [
    name
    for name in marts_sql.SQL_BY_MART
    if name not in ("mart_internal_assets", "mart_asset_mappings")
]
_STAGED_MODELS = [
    name
    for name in ("stage_coin_candles", *_PROVIDER_MARTS)
    if not name.startswith("mart_coin_ohlc")
]


def _batch_row_counts_sql(models: list[str]) -> str:
    """Build SQL that counts the models' rows per batch, using the latest raw record's batch_id if a model has none."""
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT COLUMNS('^(raw_record_id|batch_id)$') FROM ({_MODELS[name]})"
        for name in models
    )
    return f"""(
        SELECT source, entity, coalesce(rows.batch_id, landing.batch_id) AS batch_id, count(*) AS n
        FROM ({union_sql}) rows
        JOIN ({newest(f"SELECT *, id AS raw_record_id FROM {RAW_RECORDS} WHERE is_valid", "id")}) landing USING (raw_record_id)
        GROUP BY ALL)"""


BATCH_LINEAGE = f"""
    SELECT source, entity, batch_id, row_count, invalid_count,
           IF(count(staged.n) OVER (PARTITION BY source, entity) = 0, row_count - invalid_count, 0) AS unmodelled_count,
           coalesce(staged.n, 0) AS staged_count,
           row_count - invalid_count - unmodelled_count - staged_count AS superseded_count,
           coalesce(published.n, 0) AS mart_rows
    FROM (
        SELECT source, entity, batch_id, count(*) AS row_count, count(*) FILTER (WHERE NOT is_valid) AS invalid_count
        FROM raw_records GROUP BY ALL)
    LEFT JOIN {_batch_row_counts_sql(_STAGED_MODELS)} staged USING (source, entity, batch_id)
    LEFT JOIN {_batch_row_counts_sql(_PROVIDER_MARTS)} published USING (source, entity, batch_id)"""

_AGGREGATOR_RUNS = f"""(
    SELECT DISTINCT batch_id, entity, failed_count > 0 AS failed,
           {to_utc("started_at")} AS started_at, {to_utc("ended_at")} AS ended_at
    FROM entity_runs WHERE source = 'aggregator')"""

RUNS_IN_GAPS = f"""
    SELECT coin_id, vs_currency, gap_after, gap_before, count(batch_id) AS run_count,
           count(*) FILTER (failed) AS failed_runs,
           coalesce(sum(shared) FILTER (batch_id IS NOT NULL), 0) / 1e6 AS overlap_seconds,
           first(batch_id ORDER BY shared DESC, batch_id) FILTER (failed) AS failed_batch_id
    FROM (
        SELECT *, epoch_us(least(gap_before, greatest(started_at, ended_at)))
                  - epoch_us(greatest(gap_after, started_at)) AS shared
        FROM ({CANDLE_GAPS})
        LEFT JOIN {_AGGREGATOR_RUNS} ON started_at < gap_before AND greatest(started_at, ended_at) > gap_after)
    GROUP BY 1, 2, 3, 4"""

SOURCE_INCIDENTS = f"""
    WITH runs AS (
        SELECT DISTINCT batch_id, source, entity, failed_count > 0 AS failed, {to_utc("started_at")} AS began,
               {to_utc("greatest(started_at, ended_at)")} AS ended
        FROM entity_runs),
    outcomes AS (SELECT source, entity, ended, bool_and(failed) AS failed FROM runs GROUP BY ALL),
    turns AS (
        FROM outcomes QUALIFY failed <> lag(failed, 1, FALSE) OVER (PARTITION BY source, entity ORDER BY ended)),
    steps AS (
        SELECT source, ended, count(*) FILTER (failed) AS outages, sum(IF(failed, 1, -1)) AS step,
               sum(sum(IF(failed, 1, -1))) OVER (PARTITION BY source ORDER BY ended) AS down
        FROM turns GROUP BY source, ended),
    incidents AS (
        SELECT source, min(ended) AS down_from, max(ended) FILTER (down = 0) AS recovered_at,
               sum(outages)::BIGINT AS outage_count, max(down)::BIGINT AS peak_entities_down
        FROM (SELECT *, count(*) FILTER (down = step) OVER (PARTITION BY source ORDER BY ended) AS number FROM steps)
        GROUP BY source, number)
    SELECT incidents.source, down_from, recovered_at,
           (epoch_us(coalesce(recovered_at, (SELECT max(ended) FROM runs))) - epoch_us(down_from)) / 1e6
               AS down_seconds,
           outage_count, peak_entities_down, count(batch_id) AS run_count,
           coalesce(sum(epoch_us(least(ended, recovered_at)) - epoch_us(greatest(began, down_from)))
                    FILTER (batch_id IS NOT NULL), 0) / 1e6 AS run_seconds
    FROM incidents
    LEFT JOIN runs ON runs.source = incidents.source AND ended > down_from
                  AND began < coalesce(recovered_at, 'infinity')
    GROUP BY incidents.source, down_from, recovered_at, outage_count, peak_entities_down"""

SCHEDULED_CAPTURES = f"""
    WITH runs AS {_AGGREGATOR_RUNS},
    span AS (SELECT min(started_at) AS first_start, max(started_at) AS last_start FROM runs),
    due AS (
        SELECT entity, to_hours(hours) AS step, first_start,
               unnest(generate_series(first_start::DATE + to_minutes(minutes), last_start, step)) AS due_at
        FROM span, (VALUES ('coins_list', 24, 0), ('asset_platforms_list', 24, 15), ('coins_ohlc', 24, 180),
                           ('coins_market_chart', 24, 195), ('coins_markets', 24, 210),
                           ('global', 1, 0), ('global_defi', 1, 15)) schedule(entity, hours, minutes)),
    judged AS (
        SELECT due.entity, due_at, count(batch_id) AS run_count, count(*) FILTER (failed) AS failed_runs,
               CASE run_count WHEN 0 THEN 'missed' WHEN failed_runs THEN 'failed' ELSE 'ok' END AS status,
               (epoch_us(min(ended_at) FILTER (NOT failed)) - epoch_us(due_at)) / 1e6 AS delay_seconds
        FROM due LEFT JOIN runs ON runs.entity = due.entity AND started_at >= due_at AND started_at < due_at + step
        WHERE due_at >= first_start GROUP BY 1, 2)
    SELECT * EXCLUDE (oks),
           count(*) FILTER (status <> 'ok') OVER (PARTITION BY entity, oks ORDER BY due_at) AS bad_streak
    FROM (SELECT *, count(*) FILTER (status = 'ok') OVER (PARTITION BY entity ORDER BY due_at) AS oks FROM judged)"""

STORE_SUBTOTALS = f"""
    SELECT grouping(source, entity, observed_month)::INT AS total_level, source, entity, observed_month,
           count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_count,
           sum(strlen(payload))::BIGINT AS payload_bytes,
           count(DISTINCT id) AS record_count, count(DISTINCT batch_id) AS batch_count
    FROM (SELECT *, date_trunc('month', observed_at)::DATE AS observed_month FROM {RAW_RECORDS})
    GROUP BY CUBE (source, entity, observed_month) HAVING count(*) > 0"""

AUDIT_SAMPLE = """
    WITH records AS (
        SELECT source, entity, id, arg_min(is_valid, loaded_at) AS is_valid,
               arg_min(strlen(payload), loaded_at) AS weight,
               weight / ((('0x' || left(sha256('audit|' || id), 13))::BIGINT + 1) / pow(16, 13)) AS priority
        FROM raw_records GROUP BY 1, 2, 3)
    SELECT source, entity, id, (row_number() OVER ranked)::INT AS sample_rank, is_valid, weight,
           greatest(1, coalesce(nth_value(priority, 101) OVER ranked, 0) / weight) AS represents
    FROM records
    WINDOW ranked AS (PARTITION BY source, entity ORDER BY priority DESC, id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY sample_rank <= 100"""
