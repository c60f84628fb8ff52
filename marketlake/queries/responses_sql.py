"""DuckDB SQL equivalents of the market and response validation jobs."""

from marketlake.queries.values_sql import (
    JSON_NUMERIC_TYPES,
    json_or_null,
    field,
    instant,
    strip_whitespace,
)

_MARKET_FIELDS = (
    "exchange_id, symbol, base_asset, quote_asset, order_book_limit, is_active"
)

MARKET_VALIDATION_RESULTS = f"""
    SELECT exchange_id, symbol,
           IF(verdict LIKE '%active', try_cast(order_book_limit AS INT), NULL) AS order_book_limit,
           verdict
    FROM (
        SELECT *, CASE
            WHEN len(list_filter([{_MARKET_FIELDS}], lambda x: x <> '')) < 6 THEN 'missing_field'
            WHEN NOT regexp_full_match(order_book_limit, '[0-9]+')
                OR coalesce(try_cast(order_book_limit AS INT), 0) < 1 THEN 'bad_limit'
            WHEN lower(is_active) = 'true' THEN 'active'
            WHEN lower(is_active) = 'false' THEN 'inactive'
            ELSE 'bad_flag' END AS verdict
        FROM (SELECT {strip_whitespace("COLUMNS(*)")} FROM market_universe))"""

_ACTIVE_MARKETS = f"""(
    SELECT exchange_id, symbol, max(order_book_limit) AS depth
    FROM ({MARKET_VALIDATION_RESULTS}) WHERE verdict = 'active' GROUP BY ALL)"""

CAPTURE_REQUESTS = f"""
    SELECT DISTINCT source, entity, NULL AS exchange_id, {strip_whitespace("provider_asset_id")} AS target,
           vs_currency, size
    FROM asset_mappings
    JOIN (VALUES
        ('aggregator', 'coins_ohlc', 'usd', 30),
        ('aggregator', 'coins_market_chart', 'usd', 90),
        ('equities', 'time_series_daily', NULL, NULL)) kinds(source, entity, vs_currency, size)
      ON source = provider_source
    WHERE target <> ''
    UNION ALL
    SELECT 'exchange', 'ticker', exchange_id, symbol, NULL, NULL FROM {_ACTIVE_MARKETS}
    UNION ALL
    SELECT 'exchange', 'order_book', exchange_id, symbol, NULL, depth FROM {_ACTIVE_MARKETS}"""

RESPONSE_VALIDATION_RESULTS = f"""
    SELECT DISTINCT response_id, source, entity,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN doc IS NULL THEN 'not_json'
                WHEN source = 'equities'
                    AND list_has_any(json_keys(doc), ['Error Message', 'Information', 'Note'])
                    THEN 'error_note'
                WHEN items IS NULL THEN 'wrong_shape'
                ELSE 'ok' END AS verdict,
           CAST(IF(verdict = 'ok', items, NULL) AS INT) AS item_count
    FROM (
        SELECT *, {json_or_null("body")} AS doc, CASE
            WHEN entity IN ('coins_list', 'asset_platforms_list', 'coins_markets', 'coins_ohlc')
                THEN IF(json_type(doc) = 'ARRAY', json_array_length(doc), NULL)
            WHEN entity IN ('global', 'global_defi')
                THEN IF(json_type(doc, '$.data') = 'OBJECT', 1, NULL)
            WHEN entity = 'coins_market_chart'
                THEN IF(json_type(doc, '$.prices') = 'ARRAY'
                        AND json_type(doc, '$.market_caps') = 'ARRAY'
                        AND json_type(doc, '$.total_volumes') = 'ARRAY',
                        json_array_length(doc, '$.prices'), NULL)
            WHEN entity = 'time_series_daily'
                THEN IF(json_type(doc, '$."Time Series (Daily)"') = 'OBJECT',
                        len(json_keys(doc, '$."Time Series (Daily)"')), NULL)
            ELSE IF(json_type(doc) = 'OBJECT', 1, NULL) END AS items
        FROM api_responses)"""

EXCHANGE_RUNS = f"""
    SELECT run_id, entity, IF(bool_or(bad), 0, count(*)) AS extracted_count,
           CAST(bool_or(bad) AS BIGINT) AS failed_count,
           min(response_id) FILTER (WHERE bad) AS first_bad_response_id
    FROM (
        SELECT DISTINCT response_id, run_id, entity, {json_or_null("body")} AS doc, CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN TRUE
            WHEN json_type(doc, '$.timestamp') IN {JSON_NUMERIC_TYPES} THEN FALSE
            WHEN json_type(doc, '$.datetime') = 'VARCHAR'
                THEN {instant(field("datetime", of="doc"))} IS NULL
            ELSE FALSE END AS bad
        FROM exchange_responses JOIN {_ACTIVE_MARKETS} USING (exchange_id, symbol)
        WHERE entity IN ('ticker', 'order_book'))
    GROUP BY 1, 2"""
