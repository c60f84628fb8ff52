"""DuckDB SQL implementations of the analytics queries."""

from marketlake.queries import marts_sql
from marketlake.queries.values_sql import (
    NORMALIZED_MAPPINGS,
    RAW_RECORDS,
    parse_decimal,
    field,
    newest,
)

_CLOSES = f"(SELECT *, CAST(close AS DOUBLE) AS price FROM ({marts_sql.COIN_OHLC_DAILY}) WHERE close > 0)"
_COIN_DAILY_WINDOW = "PARTITION BY coin_id, vs_currency ORDER BY observed_at"
_CLOSES_WITH_PREVIOUS_DAY = f"""(
    SELECT today.*, eve.price AS eve_price
    FROM {_CLOSES} today
    LEFT JOIN {_CLOSES} eve
      ON eve.coin_id = today.coin_id AND eve.vs_currency = today.vs_currency
     AND eve.observed_at + INTERVAL 1 DAY = today.observed_at)"""

DAILY_RETURNS = f"""
    SELECT coin_id, vs_currency, observed_at, close,
           lag(close) OVER ({_COIN_DAILY_WINDOW}) AS previous_close, lead(close) OVER ({_COIN_DAILY_WINDOW}) AS next_close,
           price / eve_price - 1 AS daily_return,
           price / max(price) OVER ({_COIN_DAILY_WINDOW}) - 1 AS drawdown
    FROM {_CLOSES_WITH_PREVIOUS_DAY}"""

ROLLING_STATS = f"""
    SELECT coin_id, vs_currency, observed_at,
           avg(price) OVER ({_COIN_DAILY_WINDOW} RANGE INTERVAL 6 DAY PRECEDING) AS mean_7d,
           avg(price) OVER recent AS mean_30d,
           count(eve_price) OVER recent AS return_count,
           stddev_samp(ln(price / eve_price)) OVER recent AS volatility_30d
    FROM {_CLOSES_WITH_PREVIOUS_DAY}
    WINDOW recent AS ({_COIN_DAILY_WINDOW} RANGE INTERVAL 29 DAY PRECEDING)"""

MOVING_AVERAGES = f"""
    SELECT coin_id, vs_currency, observed_at,
           list_reduce(history, lambda mean, x: x * 2 / 13 + mean * 11 / 13) AS ema_12,
           list_reduce(history, lambda mean, x: x * 2 / 27 + mean * 25 / 27) AS ema_26
    FROM (SELECT *, list(price) OVER ({_COIN_DAILY_WINDOW}) AS history FROM {_CLOSES})"""

BETAS = f"""
    SELECT coin_id, count(*) AS return_count,
           covar_pop(own, market) / nullif(var_pop(market), 0) AS beta,
           covar_pop(own, market) / nullif(stddev_pop(own) * stddev_pop(market), 0) AS correlation
    FROM (
        SELECT coin_id, price / eve_price - 1 AS own,
               avg(own) OVER (PARTITION BY observed_at) AS market
        FROM {_CLOSES_WITH_PREVIOUS_DAY} WHERE vs_currency = 'usd' AND eve_price IS NOT NULL)
    GROUP BY coin_id HAVING count(*) >= 3"""

CLOSEST_PEERS = f"""
    WITH returns AS (
        SELECT coin_id, observed_at, price / eve_price - 1 AS own
        FROM {_CLOSES_WITH_PREVIOUS_DAY} WHERE vs_currency = 'usd' AND eve_price IS NOT NULL)
    SELECT a.coin_id, b.coin_id AS peer_id,
           CAST(row_number() OVER (
               PARTITION BY a.coin_id ORDER BY round(corr(a.own, b.own), 9) DESC, b.coin_id) AS INT) AS peer_rank,
           count(*) AS common_days, corr(a.own, b.own) AS correlation
    FROM returns a JOIN returns b ON a.observed_at = b.observed_at AND a.coin_id <> b.coin_id
    GROUP BY a.coin_id, b.coin_id
    HAVING count(*) >= 5 AND min(a.own) < max(a.own) AND min(b.own) < max(b.own)
    QUALIFY peer_rank <= 5"""

LARGEST_COINS = f"""
    SELECT day, coin_id,
           CAST(rank() OVER (PARTITION BY day ORDER BY market_cap_usd DESC) AS INT) AS cap_rank,
           market_cap_usd,
           market_cap_usd / sum(CAST(market_cap_usd AS DOUBLE)) OVER (PARTITION BY day) AS market_share
    FROM (
        SELECT *, CAST(observed_at AS DATE) AS day FROM ({marts_sql.COIN_MARKET_SNAPSHOTS})
        WHERE coin_id IS NOT NULL AND observed_at IS NOT NULL AND market_cap_usd > 0
        QUALIFY row_number() OVER (PARTITION BY coin_id, day ORDER BY observed_at DESC) = 1)
    QUALIFY cap_rank <= 10"""

NAME_HISTORY = f"""
    SELECT coin_id, CAST(row_number() OVER history AS INT) AS version, coin_symbol, coin_name,
           extracted_at AS valid_from, lead(extracted_at) OVER history AS valid_to,
           lead(extracted_at) OVER history IS NULL AS is_current
    FROM (
        SELECT * FROM ({newest(marts_sql.COIN_VERSIONS, "coin_id, extracted_at")})
        QUALIFY [coin_symbol, coin_name] IS DISTINCT FROM
                lag([coin_symbol, coin_name]) OVER (PARTITION BY coin_id ORDER BY extracted_at))
    WINDOW history AS (PARTITION BY coin_id ORDER BY extracted_at)"""

_BAR_VERSIONS = f"""
    SELECT * FROM ({marts_sql.STOCK_DAILY_PRICES})
    WHERE symbol IS NOT NULL AND trading_date IS NOT NULL"""
_LATEST_BARS = newest(_BAR_VERSIONS, "symbol, trading_date")

MONTHLY_BARS = f"""
    SELECT symbol, CAST(date_trunc('month', trading_date) AS DATE) AS month, count(*) AS trading_days,
           arg_min(open_price, trading_date) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, arg_max(close_price, trading_date) AS close_price,
           CAST(sum(volume) AS BIGINT) AS volume,
           sum(CAST(close_price AS DOUBLE) * volume)
               / nullif(sum(volume) FILTER (WHERE close_price IS NOT NULL), 0) AS weighted_close
    FROM ({_LATEST_BARS}) GROUP BY 1, 2"""

POINT_IN_TIME_CLOSES = f"""
    SELECT symbol, trading_date, known.close_price AS known_close, latest.close_price AS latest_close,
           known.raw_record_id AS known_record_id,
           known.close_price IS DISTINCT FROM latest.close_price AS was_revised
    FROM ({newest(_BAR_VERSIONS + " AND loaded_at <= '2024-03-29'", "symbol, trading_date")}) known
    JOIN ({_LATEST_BARS}) latest USING (symbol, trading_date)"""

AS_OF_RATES = f"""
    SELECT symbol, trading_date, close_price, r.value AS rate, r.observation_date AS rate_date,
           CAST(trading_date - r.observation_date AS INT) AS age_days
    FROM ({_LATEST_BARS})
    LEFT JOIN (
        SELECT * FROM ({marts_sql.SERIES_OBSERVATIONS})
        WHERE series_id = 'BASERATE1W' AND value IS NOT NULL) r ON r.observation_date <= trading_date
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trading_date
        ORDER BY rate_date DESC, r.extracted_at DESC, r.loaded_at DESC, r.raw_record_id DESC) = 1"""

_MAPPED_CLOSES = f"""(
    SELECT * FROM (
        SELECT 'aggregator' AS provider_source, coin_id AS provider_asset_id,
               CAST(observed_at AS DATE) AS price_date, close
        FROM ({marts_sql.COIN_OHLC_DAILY}) WHERE vs_currency = 'usd'
        UNION ALL
        SELECT 'equities', symbol, trading_date, close_price FROM ({_LATEST_BARS})
        UNION ALL
        SELECT 'csv_import', asset_slug, CAST(observed_at AS DATE) AS day, close
        FROM ({marts_sql.FILE_OHLCV})
        QUALIFY row_number() OVER (
            PARTITION BY asset_slug, day
            ORDER BY observed_at DESC, extracted_at DESC, loaded_at DESC, raw_record_id DESC) = 1)
    JOIN {NORMALIZED_MAPPINGS} USING (provider_source, provider_asset_id)
    WHERE close IS NOT NULL AND price_date IS NOT NULL)"""

PRICES_BY_INTERNAL_ASSET = f"""
    SELECT internal_asset_id, provider_source, provider_asset_id, price_date,
           (SELECT min(asset_type) FROM internal_assets a
            WHERE a.internal_asset_id = c.internal_asset_id) AS asset_type,
           close
    FROM {_MAPPED_CLOSES} c"""

PRICE_PANEL = f"""
    WITH chosen AS (
        FROM {_MAPPED_CLOSES} WHERE close > 0
        QUALIFY row_number() OVER (
            PARTITION BY internal_asset_id, price_date ORDER BY provider_source, provider_asset_id) = 1),
    calendar AS (
        SELECT internal_asset_id,
               CAST(unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY)) AS DATE) AS day
        FROM chosen GROUP BY 1)
    SELECT calendar.*, close, provider_source, provider_asset_id, price_date, CAST(day - price_date AS INT) AS age_days
    FROM calendar ASOF JOIN chosen ON calendar.internal_asset_id = chosen.internal_asset_id AND day >= price_date"""

COMPARED_CLOSES = f"""
    WITH chosen AS (
        SELECT * FROM {_MAPPED_CLOSES}
        QUALIFY row_number() OVER (
            PARTITION BY internal_asset_id, price_date, provider_source
            ORDER BY provider_asset_id) = 1)
    SELECT internal_asset_id, price_date, a.close AS aggregator_close, f.close AS file_close,
           (f.close - a.close) / nullif(a.close, 0) AS relative_gap,
           CASE WHEN f.close IS NULL THEN 'aggregator_only'
                WHEN a.close IS NULL THEN 'file_only'
                WHEN abs(f.close - a.close) * 20 > abs(a.close) THEN 'mismatch'
                ELSE 'match' END AS status
    FROM (SELECT * FROM chosen WHERE provider_source = 'aggregator') a
    FULL JOIN (SELECT * FROM chosen WHERE provider_source = 'csv_import') f
        USING (internal_asset_id, price_date)"""

UNMAPPED_ASSETS = f"""
    SELECT provider_source, provider_asset_id, count(DISTINCT id) AS record_count,
           max(extracted_at) AS last_extracted_at
    FROM (
        SELECT id, extracted_at, source AS provider_source,
               CASE source || '/' || entity
                   WHEN 'aggregator/coins_list' THEN {field("id")}
                   WHEN 'aggregator/coins_markets' THEN {field("id")}
                   WHEN 'aggregator/coins_ohlc' THEN {field("coin_id")}
                   WHEN 'aggregator/coins_market_chart' THEN {field("coin_id")}
                   WHEN 'equities/time_series_daily' THEN {field("symbol")}
                   WHEN 'csv_import/ohlcv' THEN {field("_meta", "identity", "asset_slug")}
               END AS provider_asset_id
        FROM {RAW_RECORDS} WHERE is_valid)
    ANTI JOIN {NORMALIZED_MAPPINGS} USING (provider_source, provider_asset_id)
    WHERE provider_asset_id IS NOT NULL
    GROUP BY 1, 2"""

ASSET_GROUPS = f"""
    WITH RECURSIVE links AS {NORMALIZED_MAPPINGS},
    reach(internal_asset_id, other) AS (
        SELECT internal_asset_id, internal_asset_id FROM links
        UNION
        SELECT reach.internal_asset_id, b.internal_asset_id
        FROM reach
        JOIN links a ON a.internal_asset_id = reach.other
        JOIN links b USING (provider_source, provider_asset_id))
    SELECT reach.internal_asset_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
           count(DISTINCT (provider_source, provider_asset_id)) AS provider_id_count
    FROM reach JOIN links ON links.internal_asset_id = reach.other
    GROUP BY 1"""

BOOK_DEPTH = f"""
    WITH books AS (SELECT * FROM ({marts_sql.CURRENT_ORDER_BOOKS}) WHERE mid_price IS NOT NULL),
    levels AS (
        SELECT *, {parse_decimal("(level ->> '$[0]')")} AS price, {parse_decimal("(level ->> '$[1]')")} AS size
        FROM (
            SELECT *, 'bid' AS side, unnest(payload -> '$.bids[*]') AS level FROM books
            UNION ALL
            SELECT *, 'ask', unnest(payload -> '$.asks[*]') FROM books
            UNION ALL
            SELECT *, NULL, NULL FROM books)),
    near AS (
        SELECT *, IF(price * 100 BETWEEN mid_price * 99 AND mid_price * 101,
                     CAST(price AS DOUBLE) * CAST(size AS DOUBLE), NULL) AS worth
        FROM levels)
    SELECT exchange_id, symbol, observed_at, CAST(count(worth) AS INT) AS near_levels,
           coalesce(sum(worth) FILTER (WHERE side = 'bid'), 0) AS bid_depth,
           coalesce(sum(worth) FILTER (WHERE side = 'ask'), 0) AS ask_depth,
           bid_depth / nullif(bid_depth + ask_depth, 0) AS bid_share
    FROM near GROUP BY 1, 2, 3"""

TICKERS_WITH_ORDER_BOOKS = f"""
    SELECT t.exchange_id, t.symbol, t.observed_at, t.last_price, b.observed_at AS book_observed_at,
           b.mid_price, (t.last_price - b.mid_price) / nullif(b.mid_price, 0) * 10000 AS deviation_bps
    FROM ({marts_sql.TICKERS}) t
    LEFT JOIN ({marts_sql.ORDER_BOOK_SNAPSHOTS}) b
      ON b.exchange_id = t.exchange_id AND b.symbol = t.symbol
     AND b.observed_at BETWEEN t.observed_at - INTERVAL 5 MINUTE AND t.observed_at
    QUALIFY row_number() OVER (
        PARTITION BY t.exchange_id, t.symbol, t.observed_at ORDER BY b.observed_at DESC) = 1"""

_QUOTES = f"(SELECT * FROM ({marts_sql.TICKERS}) WHERE bid > 0 AND ask > 0 AND observed_at IS NOT NULL)"

BEST_QUOTES = f"""
    SELECT symbol, minute_start, count(*) AS exchange_count,
           max(bid) AS best_bid, first(exchange_id ORDER BY bid DESC, exchange_id) AS bid_exchange,
           min(ask) AS best_ask, first(exchange_id ORDER BY ask, exchange_id) AS ask_exchange,
           best_ask - best_bid AS spread, best_ask < best_bid AS is_crossed
    FROM (
        SELECT *, date_trunc('minute', observed_at) AS minute_start FROM {_QUOTES}
        WHERE exchange_id IS NOT NULL AND symbol IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY exchange_id, symbol, minute_start ORDER BY observed_at DESC) = 1)
    GROUP BY 1, 2 HAVING count(*) > 1"""

USD_PRICES = f"""
    WITH RECURSIVE pairs AS (
        SELECT base_asset, quote_asset, (bid + ask) / 2 AS rate FROM {_QUOTES}
        WHERE base_asset IS NOT NULL AND quote_asset IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY base_asset, quote_asset
            ORDER BY observed_at DESC, extracted_at DESC, loaded_at DESC, raw_record_id DESC) = 1),
    assets AS (SELECT base_asset AS asset FROM pairs UNION SELECT quote_asset FROM pairs),
    walks(asset, hops) AS (
        SELECT 'USD', 0
        UNION
        SELECT base_asset, hops + 1 FROM walks JOIN pairs ON quote_asset = asset
        WHERE hops < (SELECT count(*) FROM assets)),
    routes AS (
        SELECT pairs.* FROM pairs JOIN walks ON quote_asset = asset WHERE base_asset <> 'USD'
        QUALIFY row_number() OVER (PARTITION BY base_asset ORDER BY hops, quote_asset) = 1),
    priced(asset, hops, via_asset, usd_price) AS (
        SELECT 'USD', 0, CAST(NULL AS VARCHAR), CAST(1 AS DOUBLE)
        UNION ALL
        SELECT base_asset, hops + 1, asset, rate * usd_price
        FROM priced JOIN routes ON quote_asset = asset)
    SELECT * FROM assets LEFT JOIN priced USING (asset)"""

ORDER_FILLS = f"""
    WITH sides AS (
        SELECT exchange_id, symbol, observed_at, mid_price, side, row_number() OVER () AS side_no,
               IF(side = 'buy', payload -> '$.asks[*]', payload -> '$.bids[*]') AS levels
        FROM ({marts_sql.CURRENT_ORDER_BOOKS}), (VALUES ('buy'), ('sell')) orders(side)),
    ladder AS (
        SELECT *, IF(price > 0 AND size > 0, price * size, NULL) AS worth,
               coalesce(sum(worth) OVER (PARTITION BY side_no ORDER BY IF(side = 'buy', price, -price), size
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
        FROM (
            SELECT *, {parse_decimal("(level ->> '$[0]')")}::DOUBLE AS price, {parse_decimal("(level ->> '$[1]')")}::DOUBLE AS size
            FROM (SELECT *, unnest(list_append(levels, NULL)) AS level FROM sides)))
    SELECT exchange_id, symbol, observed_at, side, order_value, coalesce(sum(taken), 0) AS filled_value,
           coalesce(sum(taken / price), 0) AS filled_amount, filled_value / nullif(filled_amount, 0) AS average_price,
           IF(mid_price > 0, average_price / mid_price::DOUBLE, NULL) AS mid_ratio
    FROM (
        SELECT *, IF(worth > 0, least(worth, greatest(order_value - ahead, 0)), NULL) AS taken
        FROM ladder, (VALUES (100), (1000), (10000)) sizes(order_value))
    GROUP BY 1, 2, 3, 4, 5, mid_price"""

_KEYED_TICKERS = f"""(
    FROM ({marts_sql.TICKERS}) WHERE exchange_id IS NOT NULL AND symbol IS NOT NULL AND observed_at IS NOT NULL)"""

MARKET_DRAWDOWNS = f"""
    WITH quotes AS (
        SELECT exchange_id, symbol, observed_at, bid, count(*) OVER (PARTITION BY exchange_id, symbol) AS quote_count,
               max(bid) OVER (PARTITION BY exchange_id, symbol ORDER BY observed_at) AS top,
               (top - bid)::DOUBLE / top::DOUBLE AS fall
        FROM {_KEYED_TICKERS} WHERE bid > 0),
    troughs AS (
        FROM quotes QUALIFY row_number() OVER (PARTITION BY exchange_id, symbol ORDER BY fall DESC, observed_at) = 1)
    SELECT exchange_id, symbol, t.quote_count, t.fall AS max_drawdown,
           min(q.observed_at) FILTER (t.fall > 0 AND q.bid = t.top) AS peak_at, IF(t.fall > 0, t.top, NULL) AS peak_bid,
           IF(t.fall > 0, t.observed_at, NULL) AS trough_at, IF(t.fall > 0, t.bid, NULL) AS trough_bid,
           min(q.observed_at) FILTER (t.fall > 0 AND q.bid >= t.top AND q.observed_at > t.observed_at) AS recovered_at
    FROM troughs t JOIN quotes q USING (exchange_id, symbol) GROUP BY ALL"""

_PRICE_SHEET_EXCHANGES = ("brevanto", "nuvrix", "oskelo", "quillmart", "tarnovex")

PRICE_SHEET = f"""
    SELECT symbol, hour_start,
           {", ".join(f"max(price) FILTER (exchange_id = '{name}') AS {name}" for name in _PRICE_SHEET_EXCHANGES)},
           string_agg(exchange_id || '=' || price, '|' ORDER BY exchange_id)
               FILTER (exchange_id NOT IN {_PRICE_SHEET_EXCHANGES}) AS other_prices,
           count(*) AS exchange_count
    FROM (
        SELECT symbol, exchange_id, date_trunc('hour', observed_at) AS hour_start,
               arg_max(last_price, observed_at) AS price
        FROM {_KEYED_TICKERS} WHERE last_price IS NOT NULL GROUP BY ALL)
    GROUP BY 1, 2"""

INDEX_LEVELS = f"""
    WITH points AS (
        SELECT observed_at::DATE AS day, coin_id, price::DOUBLE AS price,
               market_cap::DOUBLE / sum(market_cap::DOUBLE) OVER (PARTITION BY observed_at) AS share,
               day = min(day) OVER (PARTITION BY date_trunc('week', observed_at)) AS is_rebalance
        FROM ({marts_sql.COIN_DAILY_METRICS})
        WHERE vs_currency = 'usd' AND "interval" = 'daily' AND observed_at = observed_at::DATE
          AND coin_id IS NOT NULL AND price > 0 AND market_cap > 0),
    days AS (
        SELECT *, max(IF(is_rebalance, day, NULL)) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
                      AS bought_on
        FROM (SELECT day, is_rebalance, count(*) AS coins FROM points GROUP BY ALL)),
    valued AS (
        SELECT d.day, b.coin_id, any_value(b.share / b.price) * arg_max(p.price, p.day) AS worth,
               coalesce(max(p.share) FILTER (p.day = d.day), 0) AS new_share
        FROM days d JOIN points b ON b.day = d.bought_on
        JOIN points p ON p.coin_id = b.coin_id AND p.day BETWEEN b.day AND d.day GROUP BY 1, 2),
    steps AS (
        SELECT day, growth, sum(least(worth / growth, new_share)) AS kept
        FROM (SELECT *, sum(worth) OVER (PARTITION BY day) AS growth FROM valued) GROUP BY 1, 2)
    SELECT day,
           100 * coalesce(product(IF(is_rebalance, growth, 1)) OVER (ORDER BY day), 1) * IF(is_rebalance, 1, growth)
               AS index_level,
           is_rebalance, last(IF(is_rebalance, coins, NULL) IGNORE NULLS) OVER (ORDER BY day) AS coin_count,
           IF(is_rebalance, kept, NULL) AS kept_share
    FROM days LEFT JOIN steps USING (day)"""
