"""The marts as DuckDB SQL."""

from marketlake.queries.values_sql import (
    NORMALIZED_MAPPINGS,
    parse_decimal,
    decimal_columns,
    field,
    instant,
    newest,
    to_utc,
    select_valid_records,
    parse_integer,
)

_LINEAGE_COLUMNS = (
    "extracted_at, loaded_at, id AS raw_record_id, source_record_id, batch_id"
)
_COIN_DAY_KEY = "coin_id, vs_currency, observed_at"
_MARKET_COLUMNS = f"""{field("exchange_id")} AS exchange_id, {field("symbol")} AS symbol, observed_at,
    {field("base_asset")} AS base_asset, {field("quote_asset")} AS quote_asset"""
_POLL_TIME_COLUMNS = f"""{parse_integer(field("timestamp"), "BIGINT")} AS timestamp_ms,
    {instant(field("datetime"))} AS provider_datetime"""

COIN_VERSIONS = f"""
    SELECT {field("id")} AS coin_id, {field("symbol")} AS coin_symbol, {field("name")} AS coin_name,
           {_LINEAGE_COLUMNS}
    FROM {select_valid_records("aggregator", "coins_list")}"""

COINS = f"""
    SELECT coin_id, coin_symbol, upper(replace(coin_symbol, 'ß', 'ss')) AS coin_symbol_upper,
           coin_name, extracted_at AS last_seen_at, raw_record_id
    FROM ({newest(COIN_VERSIONS, "coin_id")})"""

_PLATFORM_VERSIONS = f"""
    SELECT {field("id")} AS asset_platform_id, {field("name")} AS asset_platform_name, {_LINEAGE_COLUMNS}
    FROM {select_valid_records("aggregator", "asset_platforms_list")}"""

ASSET_PLATFORMS = f"""
    SELECT asset_platform_id, asset_platform_name, extracted_at AS last_seen_at, raw_record_id
    FROM ({newest(_PLATFORM_VERSIONS, "asset_platform_id")})"""

COIN_MARKET_SNAPSHOTS = newest(
    f"""
    SELECT {field("id")} AS coin_id, observed_at,
           {field("symbol")} AS coin_symbol, {field("name")} AS coin_name,
           {decimal_columns(current_price_usd="current_price", market_cap_usd="market_cap")},
           {parse_integer(field("market_cap_rank"), "INT")} AS market_cap_rank,
           {decimal_columns(total_volume_usd="total_volume")},
           {decimal_columns("price_change_percentage_24h", "circulating_supply", "total_supply")},
           {_LINEAGE_COLUMNS}
    FROM {select_valid_records("aggregator", "coins_markets")}""",
    "coin_id, observed_at",
)

CANDLE_VERSIONS = f"""
    SELECT {field("coin_id")} AS coin_id, {field("vs_currency")} AS vs_currency, observed_at,
           {parse_integer(field("days"), "INT")} AS days,
           coalesce(nullif({field("interval")}, ''), 'provider_default') AS "interval",
           {parse_integer(field("timestamp_ms"), "BIGINT")} AS timestamp_ms,
           {decimal_columns("open", "high", "low", "close")}, {_LINEAGE_COLUMNS}
    FROM {select_valid_records("aggregator", "coins_ohlc")}"""

COIN_CANDLES = newest(CANDLE_VERSIONS, _COIN_DAY_KEY)

IS_FOUR_HOUR_CANDLE = """days = 30 AND "interval" = '4h'
    AND coin_id IS NOT NULL AND vs_currency IS NOT NULL AND observed_at IS NOT NULL"""


def _daily_rollup_sql(candles_sql: str) -> str:
    return f"""
    WITH candles AS (
        SELECT *, CAST(CAST(observed_at AS DATE) AS TIMESTAMP) AS midnight
        FROM ({candles_sql}) WHERE {IS_FOUR_HOUR_CANDLE}),
    spans AS (
        SELECT coin_id, vs_currency, midnight, count(*) AS candle_count, max(high) AS high,
               min(low) AS low, min(observed_at) AS first_at, max(observed_at) AS last_at
        FROM candles GROUP BY ALL)
    SELECT s.coin_id, s.vs_currency, s.midnight AS observed_at, 30 AS days, 'daily' AS "interval",
           epoch_ms(s.midnight) AS timestamp_ms, a.open, s.high, s.low, z.close, z.extracted_at,
           z.loaded_at, z.raw_record_id, z.source_record_id, z.batch_id, s.candle_count
    FROM spans s
    JOIN candles a
      ON a.coin_id = s.coin_id AND a.vs_currency = s.vs_currency AND a.observed_at = s.first_at
    JOIN candles z
      ON z.coin_id = s.coin_id AND z.vs_currency = s.vs_currency AND z.observed_at = s.last_at"""


DAILY_CANDLES = _daily_rollup_sql(COIN_CANDLES)

COIN_OHLC_DAILY = f"SELECT * EXCLUDE (candle_count) FROM ({DAILY_CANDLES})"

COIN_DAILY_METRICS = newest(
    f"""
    SELECT {field("coin_id")} AS coin_id, {field("vs_currency")} AS vs_currency,
           {field("interval")} AS "interval", observed_at, {parse_integer(field("days"), "INT")} AS days,
           {parse_integer(field("timestamp_ms"), "BIGINT")} AS timestamp_ms,
           {decimal_columns("price", "market_cap", "total_volume")}, {_LINEAGE_COLUMNS}
    FROM {select_valid_records("aggregator", "coins_market_chart")}""",
    f'{_COIN_DAY_KEY}, "interval"',
)

COIN_OHLCV_DAILY = f"""
    SELECT {_COIN_DAY_KEY}, m."interval" AS metrics_interval, d.open, d.high, d.low, d.close,
           m.total_volume AS volume, m.market_cap, m.price, d.extracted_at, d.loaded_at,
           d.raw_record_id, d.source_record_id, d.batch_id
    FROM ({COIN_OHLC_DAILY}) d JOIN ({COIN_DAILY_METRICS}) m USING ({_COIN_DAY_KEY})"""

GLOBAL_SNAPSHOTS = newest(
    f"""
    SELECT source_record_id, extracted_at,
           {parse_integer(field("active_cryptocurrencies"), "INT")} AS active_cryptocurrencies,
           {parse_integer(field("markets"), "INT")} AS markets,
           {parse_decimal(field("total_market_cap", "usd"))} AS total_market_cap_usd,
           loaded_at, id AS raw_record_id, batch_id
    FROM {select_valid_records("aggregator", "global")}""",
    "source_record_id, extracted_at",
)

DEFI_SNAPSHOTS = newest(
    f"""
    SELECT source_record_id, extracted_at,
           {decimal_columns("defi_market_cap", "eth_market_cap", "defi_to_eth_ratio")},
           loaded_at, id AS raw_record_id, batch_id
    FROM {select_valid_records("aggregator", "global_defi")}""",
    "source_record_id, extracted_at",
)

TICKER_VERSIONS = f"""
    SELECT {_MARKET_COLUMNS}, {_POLL_TIME_COLUMNS}, {decimal_columns("bid", "ask", last_price="last")},
           {decimal_columns(open_price="open", high_price="high", low_price="low", close_price="close")},
           {decimal_columns("base_volume", "quote_volume", "vwap", "percentage")}, {_LINEAGE_COLUMNS}
    FROM {select_valid_records("exchange", "ticker")}"""

TICKERS = newest(TICKER_VERSIONS, "exchange_id, symbol, observed_at")

_RAW_NONCE = rf"""IF(
    json_type(payload, '$.nonce') = 'DOUBLE',
    regexp_extract(payload, '"nonce":\s*([-+.eE0-9]+)', 1),
    {field("nonce")})"""

ORDER_BOOK_VERSIONS = f"""
    SELECT {_MARKET_COLUMNS}, {parse_integer(field("limit"), "INT")} AS order_book_limit, {_POLL_TIME_COLUMNS},
           nullif({_RAW_NONCE}, '') AS nonce, {decimal_columns("best_bid", "best_ask")},
           best_ask - best_bid AS spread,
           CAST(replace(CAST(best_ask + best_bid AS VARCHAR), '.', '') AS HUGEINT) AS units,
           CAST((units + sign(units)) // 2 AS DECIMAL(38, 0)) * 0.000000000000000001 AS mid_price,
           IF(json_type(payload, '$.bids') = 'ARRAY', json_array_length(payload, '$.bids'), NULL)::INT
               AS bid_levels,
           IF(json_type(payload, '$.asks') = 'ARRAY', json_array_length(payload, '$.asks'), NULL)::INT
               AS ask_levels,
           {_LINEAGE_COLUMNS}, payload
    FROM {select_valid_records("exchange", "order_book")}"""

CURRENT_ORDER_BOOKS = newest(ORDER_BOOK_VERSIONS, "exchange_id, symbol, observed_at")

ORDER_BOOK_SNAPSHOTS = f"SELECT * EXCLUDE (units, payload) FROM ({CURRENT_ORDER_BOOKS})"

STOCK_DAILY_PRICES = f"""
    SELECT {field("symbol")} AS symbol, CAST({instant(field("trading_date"))} AS DATE) AS trading_date,
           {decimal_columns(open_price="1. open", high_price="2. high")},
           {decimal_columns(low_price="3. low", close_price="4. close")},
           {parse_integer(field("5. volume"), "BIGINT")} AS volume, {_LINEAGE_COLUMNS}
    FROM {select_valid_records("equities", "time_series_daily")}"""

_SERIES_ID = field("_meta", "identity", "series_id")
_SERIES_VALUE = (
    f"payload ->> ('/' || replace(replace({_SERIES_ID}, '~', '~0'), '/', '~1'))"
)

SERIES_OBSERVATIONS = newest(
    f"""
    SELECT {_SERIES_ID} AS series_id, {field("observation_date")} AS date_text,
           CAST({instant(field("observation_date"))} AS DATE) AS observation_date,
           {parse_decimal(_SERIES_VALUE)} AS value, {_LINEAGE_COLUMNS}
    FROM {select_valid_records("csv_import", "econ_series")}""",
    "series_id, date_text",
)

FILE_OHLCV = newest(
    f"""
    SELECT {field("_meta", "identity", "asset_slug")} AS asset_slug,
           {field("timestamp")} AS timestamp_text, {field("name")} AS source_asset_id,
           {instant(field("timestamp"))} AS observed_at,
           {instant(field("timeOpen"))} AS time_open, {instant(field("timeClose"))} AS time_close,
           {instant(field("timeHigh"))} AS time_high, {instant(field("timeLow"))} AS time_low,
           {decimal_columns("open", "high", "low", "close", "volume")},
           {decimal_columns(market_cap="marketCap", circulating_supply="circulatingSupply")}, {_LINEAGE_COLUMNS}
    FROM {select_valid_records("csv_import", "ohlcv")}""",
    "asset_slug, timestamp_text",
)

INTERNAL_PLATFORMS = "SELECT internal_asset_platform_id, asset_platform_name FROM internal_asset_platforms"

PROVIDER_COVERAGE = f"""
    SELECT a.*, coalesce(c.link_count, 0) AS link_count, coalesce(c.providers, 0) AS provider_count
    FROM internal_assets a
    LEFT JOIN (
        SELECT internal_asset_id, count(*) AS link_count, count(DISTINCT provider_source) AS providers
        FROM {NORMALIZED_MAPPINGS} GROUP BY ALL) c USING (internal_asset_id)"""

SQL_BY_MART = {
    "mart_coins": f"SELECT *, last_seen_at AS extracted_at FROM ({COINS})",
    "mart_asset_platforms": f"SELECT *, last_seen_at AS extracted_at FROM ({ASSET_PLATFORMS})",
    "mart_coin_market_snapshots": COIN_MARKET_SNAPSHOTS,
    "mart_coin_ohlc_daily": COIN_OHLC_DAILY,
    "mart_coin_daily_metrics": COIN_DAILY_METRICS,
    "mart_coin_ohlcv_daily": COIN_OHLCV_DAILY,
    "mart_global_snapshots": GLOBAL_SNAPSHOTS,
    "mart_defi_snapshots": DEFI_SNAPSHOTS,
    "mart_tickers": TICKERS,
    "mart_order_book_snapshots": ORDER_BOOK_SNAPSHOTS,
    "mart_stock_daily_prices": STOCK_DAILY_PRICES,
    "mart_series_observations": SERIES_OBSERVATIONS,
    "mart_file_ohlcv": FILE_OHLCV,
    "mart_internal_assets": "SELECT *, NULL::TIMESTAMP AS extracted_at FROM internal_assets",
    "mart_asset_mappings": "SELECT *, NULL::TIMESTAMP AS extracted_at FROM asset_mappings",
}

REPLICATED_MART_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, raw_record_id, extracted_at FROM ({SQL_BY_MART[name]})"
    for name in ("mart_coin_ohlc_daily", "mart_stock_daily_prices")
)

MART_SIZES = " UNION ALL ".join(
    f"""SELECT '{name}' AS mart, count(*) AS row_count, max(extracted_at) AS last_extracted_at
    FROM ({mart_sql})"""
    for name, mart_sql in SQL_BY_MART.items()
)

TRIGGERED_MARTS = f"""
    SELECT mart, count(*) OVER (PARTITION BY mart) AS trigger_count,
           {to_utc("ended_at")} AS last_triggered_at, batch_id AS last_batch_id, row_count
    FROM (SELECT DISTINCT * FROM entity_runs)
    JOIN (VALUES
        ('coins_list', 'mart_coins'),
        ('asset_platforms_list', 'mart_asset_platforms'),
        ('global', 'mart_global_snapshots'),
        ('global_defi', 'mart_defi_snapshots'),
        ('coins_markets', 'mart_coin_market_snapshots'),
        ('coins_ohlc', 'mart_coin_ohlc_daily'),
        ('coins_ohlc', 'mart_coin_ohlcv_daily'),
        ('coins_market_chart', 'mart_coin_daily_metrics'),
        ('coins_market_chart', 'mart_coin_ohlcv_daily'),
        ('time_series_daily', 'mart_stock_daily_prices'),
        ('ohlcv', 'mart_file_ohlcv'),
        ('econ_series', 'mart_series_observations')) below(entity, mart) USING (entity)
    JOIN ({MART_SIZES}) USING (mart)
    WHERE failed_count = 0 AND inserted_count > CASE
        WHEN source IN ('aggregator', 'equities') THEN 0
        WHEN source = 'csv_import' THEN invalid_count END
    QUALIFY row_number() OVER (PARTITION BY mart ORDER BY ended_at DESC, batch_id DESC) = 1"""

_EARLY_CANDLES = f"SELECT * FROM ({CANDLE_VERSIONS}) WHERE loaded_at < '2024-03-29'"

MERGED_DAILY_OHLC = f"""
    SELECT {_COIN_DAY_KEY}, n.open, n.high, n.low, n.close, n.raw_record_id,
           CASE WHEN o.raw_record_id IS NULL THEN 'inserted'
                WHEN (n.open, n.high, n.low, n.close, n.raw_record_id) IS DISTINCT FROM
                     (o.open, o.high, o.low, o.close, o.raw_record_id) THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM ({DAILY_CANDLES}) n
    LEFT JOIN ({_daily_rollup_sql(newest(_EARLY_CANDLES, _COIN_DAY_KEY))}) o USING ({_COIN_DAY_KEY})"""

# SQL and join key for each provider mart. Stock bars have no unique key, so they are joined on
# the whole row plus a row number that distinguishes duplicates.
_DIFFED_MARTS = {
    "mart_coins": (COINS, "coin_id"),
    "mart_asset_platforms": (ASSET_PLATFORMS, "asset_platform_id"),
    "mart_coin_market_snapshots": (COIN_MARKET_SNAPSHOTS, "coin_id, observed_at"),
    "mart_coin_ohlc_daily": (COIN_OHLC_DAILY, _COIN_DAY_KEY),
    "mart_coin_daily_metrics": (COIN_DAILY_METRICS, f'{_COIN_DAY_KEY}, "interval"'),
    "mart_coin_ohlcv_daily": (COIN_OHLCV_DAILY, f"{_COIN_DAY_KEY}, metrics_interval"),
    "mart_global_snapshots": (GLOBAL_SNAPSHOTS, "source_record_id, extracted_at"),
    "mart_defi_snapshots": (DEFI_SNAPSHOTS, "source_record_id, extracted_at"),
    "mart_tickers": (TICKERS, "exchange_id, symbol, observed_at"),
    "mart_order_book_snapshots": (
        ORDER_BOOK_SNAPSHOTS,
        "exchange_id, symbol, observed_at",
    ),
    "mart_stock_daily_prices": (
        STOCK_DAILY_PRICES,
        "mart, row_number() OVER (PARTITION BY mart)",
    ),
    "mart_series_observations": (SERIES_OBSERVATIONS, "series_id, date_text"),
    "mart_file_ohlcv": (FILE_OHLCV, "asset_slug, timestamp_text"),
}


def _snapshot_sql(mart_sql: str, join_key: str, cutoff_date: str) -> str:
    as_of_sql = mart_sql.replace(
        "FROM raw_records",
        f"FROM raw_records WHERE loaded_at < TIMESTAMPTZ '{cutoff_date} 00:00:00+00'",
    )
    return f"(SELECT json_array({join_key}) AS match, to_json(mart) AS cells, raw_record_id FROM ({as_of_sql}) mart)"


MART_CHANGES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS mart,
           CASE WHEN o.cells IS NULL THEN 'added' WHEN n.cells IS NULL THEN 'removed' ELSE 'changed' END AS change,
           o.raw_record_id AS old_record_id, n.raw_record_id AS new_record_id,
           IF(change = 'changed', array_to_string(list_sort(
               [name FOR name IN json_keys(n.cells) IF (o.cells -> name) IS DISTINCT FROM (n.cells -> name)]), '|'),
              NULL) AS changed_columns
    FROM {_snapshot_sql(mart_sql, join_key, "2024-03-29")} o FULL JOIN {_snapshot_sql(mart_sql, join_key, "2024-04-02")} n USING (match)
    WHERE o.cells IS DISTINCT FROM n.cells"""
    for name, (mart_sql, join_key) in _DIFFED_MARTS.items()
)
