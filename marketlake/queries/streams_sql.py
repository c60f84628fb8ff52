"""Expected final output of the streaming jobs, as DuckDB batch queries over their full input."""

from marketlake.queries import marts_sql
from marketlake.queries.values_sql import RAW_RECORDS, to_utc

_HAS_TICKER_KEY = (
    "exchange_id IS NOT NULL AND symbol IS NOT NULL AND observed_at IS NOT NULL"
)

DAILY_CANDLES = f"""
    SELECT coin_id, vs_currency, observed_at, candle_count, open, high, low, close
    FROM ({marts_sql.DAILY_CANDLES})"""

LATEST_QUOTES = f"""
    SELECT exchange_id, symbol, observed_at, bid, ask, last_price, raw_record_id
    FROM ({marts_sql.TICKERS}) WHERE {_HAS_TICKER_KEY}
    QUALIFY row_number() OVER (PARTITION BY exchange_id, symbol ORDER BY observed_at DESC) = 1"""

TICKER_CANDLES = f"""
    SELECT exchange_id, symbol, time_bucket(INTERVAL 4 HOUR, observed_at) AS period_start,
           first(last_price ORDER BY observed_at, last_price) AS open,
           max(last_price) AS high, min(last_price) AS low,
           last(last_price ORDER BY observed_at, last_price) AS close, count(*) AS tick_count
    FROM (
        SELECT DISTINCT exchange_id, symbol, observed_at, last_price
        FROM ({marts_sql.TICKER_VERSIONS}) WHERE {_HAS_TICKER_KEY} AND last_price IS NOT NULL)
    GROUP BY 1, 2, 3"""

TICKER_BOOK_PAIRS = f"""
    SELECT DISTINCT exchange_id, symbol, t.raw_record_id AS ticker_id, b.raw_record_id AS book_id,
           t.observed_at AS ticker_observed_at, b.observed_at AS book_observed_at,
           epoch_us(t.observed_at) - epoch_us(b.observed_at) AS lag_micros
    FROM ({marts_sql.TICKER_VERSIONS}) t
    JOIN ({marts_sql.ORDER_BOOK_VERSIONS}) b USING (exchange_id, symbol)
    WHERE abs(lag_micros) <= 10000000"""

HOURLY_FEED_HEALTH = f"""
    SELECT source, entity, hour_start, count(*) FILTER (on_time) AS on_time_count,
           count(*) FILTER (on_time AND NOT is_valid) AS invalid_count,
           max(epoch_us(loaded_at) - epoch_us(extracted_at)) FILTER (on_time) / 1e6 AS max_delay_seconds,
           count(*) FILTER (NOT on_time) AS late_count
    FROM (
        SELECT DISTINCT source, entity, id, is_valid, extracted_at, loaded_at,
               date_trunc('hour', extracted_at) AS hour_start, loaded_at < hour_start + INTERVAL 2 HOUR AS on_time
        FROM {RAW_RECORDS})
    GROUP BY 1, 2, 3"""

INACTIVITY_EVENTS = f"""
    WITH silences AS (
        SELECT exchange_id, symbol, loaded_at AS last_heard_at, loaded_at + INTERVAL 1 HOUR AS deadline,
               lead(loaded_at) OVER (PARTITION BY exchange_id, symbol ORDER BY loaded_at) AS heard_again
        FROM (SELECT DISTINCT exchange_id, symbol, loaded_at FROM ({marts_sql.TICKER_VERSIONS}))
        WHERE exchange_id IS NOT NULL AND symbol IS NOT NULL
        QUALIFY coalesce(heard_again, (SELECT max(loaded_at) FROM {RAW_RECORDS})) > deadline)
    SELECT exchange_id, symbol, last_heard_at, 'alert' AS event, deadline AS event_at FROM silences
    UNION ALL
    SELECT exchange_id, symbol, last_heard_at, 'recovery', heard_again FROM silences WHERE heard_again IS NOT NULL"""

POLL_SESSIONS = f"""
    WITH polls AS (SELECT DISTINCT * REPLACE ({to_utc("fetched_at")} AS fetched_at) FROM exchange_responses),
    marked AS (
        SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY exchange_id, symbol ORDER BY fetched_at)
                      + INTERVAL 2 MINUTE AS opens
        FROM polls)
    SELECT exchange_id, symbol, min(fetched_at) AS session_start, max(fetched_at) AS session_end,
           count(*) AS poll_count, count(*) FILTER (entity = 'order_book') AS book_count,
           count(*) - count(body) AS failed_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY exchange_id, symbol ORDER BY fetched_at) AS number
          FROM marked)
    GROUP BY exchange_id, symbol, number"""

UNPAIRED_POLLS = f"""
    WITH answers AS (
        SELECT DISTINCT response_id, run_id, entity, exchange_id, symbol, {to_utc("fetched_at")} AS fetched_at
        FROM exchange_responses WHERE body IS NOT NULL AND entity IN ('ticker', 'order_book'))
    FROM answers own WHERE NOT EXISTS (
        FROM answers other
        WHERE other.run_id = own.run_id AND other.exchange_id = own.exchange_id AND other.symbol = own.symbol
          AND other.entity <> own.entity AND abs(epoch_us(other.fetched_at) - epoch_us(own.fetched_at)) <= 60000000)"""
