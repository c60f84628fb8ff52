"""Check every job expressible in SQL against a DuckDB reference query over the same tables."""

import pytest

from marketlake.queries import (
    analytics,
    analytics_sql,
    landing,
    landing_sql,
    marts,
    marts_sql,
    quality,
    quality_sql,
    responses,
    responses_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)
from tests.support.frames import assert_same_rows

REFERENCE_SQL_BY_JOB = {
    responses.check_market_universe: responses_sql.MARKET_VALIDATION_RESULTS,
    responses.plan_capture_requests: responses_sql.CAPTURE_REQUESTS,
    responses.triage_responses: responses_sql.RESPONSE_VALIDATION_RESULTS,
    responses.isolate_entity_failures: responses_sql.EXCHANGE_RUNS,
    landing.check_record_envelopes: landing_sql.ENVELOPE_VIOLATIONS,
    landing.partition_raw_store: landing_sql.PARTITION_SIZES,
    landing.repair_raw_store: landing_sql.REPAIRED_STORE,
    landing.source_run_summary: landing_sql.SOURCE_RUN_TOTALS,
    landing.completion_events: landing_sql.COMPLETION_EVENTS,
    marts.stage_coin_candles: marts_sql.COIN_CANDLES,
    marts.mart_coins: marts_sql.COINS,
    marts.mart_asset_platforms: marts_sql.ASSET_PLATFORMS,
    marts.mart_coin_market_snapshots: marts_sql.COIN_MARKET_SNAPSHOTS,
    marts.mart_coin_ohlc_daily: marts_sql.COIN_OHLC_DAILY,
    marts.mart_coin_daily_metrics: marts_sql.COIN_DAILY_METRICS,
    marts.mart_coin_ohlcv_daily: marts_sql.COIN_OHLCV_DAILY,
    marts.mart_global_snapshots: marts_sql.GLOBAL_SNAPSHOTS,
    marts.mart_defi_snapshots: marts_sql.DEFI_SNAPSHOTS,
    marts.mart_tickers: marts_sql.TICKERS,
    marts.mart_order_book_snapshots: marts_sql.ORDER_BOOK_SNAPSHOTS,
    marts.mart_stock_daily_prices: marts_sql.STOCK_DAILY_PRICES,
    marts.mart_series_observations: marts_sql.SERIES_OBSERVATIONS,
    marts.mart_file_ohlcv: marts_sql.FILE_OHLCV,
    marts.mart_internal_asset_platforms: marts_sql.INTERNAL_PLATFORMS,
    marts.load_asset_seeds: marts_sql.PROVIDER_COVERAGE,
    marts.build_all_marts: marts_sql.MART_SIZES,
    marts.rebuild_on_completion: marts_sql.TRIGGERED_MARTS,
    marts.merge_daily_ohlc: marts_sql.MERGED_DAILY_OHLC,
    marts.publish_mart_changes: marts_sql.MART_CHANGES,
    marts.follow_mart_changes: marts_sql.REPLICATED_MART_ROWS,
    quality.dq_not_null: quality_sql.NULL_VALUES,
    quality.dq_unique_seed_keys: quality_sql.DUPLICATE_SEED_KEYS,
    quality.dq_unique_grain: quality_sql.DUPLICATE_GRAIN_KEYS,
    quality.dq_accepted_values: quality_sql.UNACCEPTED_VALUES,
    quality.dq_expression: quality_sql.RULE_VIOLATIONS,
    quality.dq_report: quality_sql.CORE_TEST_RESULTS,
    quality.dq_cast_failures: quality_sql.UNPARSEABLE_NUMBERS,
    quality.candle_gaps: quality_sql.CANDLE_GAPS,
    quality.candle_revisions: quality_sql.CANDLE_REVISIONS,
    quality.payload_schema_drift: quality_sql.SCHEMA_DRIFT,
    quality.reconcile_key_registry: quality_sql.REGISTRY_INCONSISTENCIES,
    quality.source_freshness: quality_sql.FRESHNESS,
    quality.trace_batch_lineage: quality_sql.BATCH_LINEAGE,
    quality.runs_during_gaps: quality_sql.RUNS_IN_GAPS,
    quality.check_run_schedule: quality_sql.SCHEDULED_CAPTURES,
    quality.source_incidents: quality_sql.SOURCE_INCIDENTS,
    quality.landing_subtotals: quality_sql.STORE_SUBTOTALS,
    quality.draw_audit_sample: quality_sql.AUDIT_SAMPLE,
    analytics.daily_returns: analytics_sql.DAILY_RETURNS,
    analytics.rolling_price_stats: analytics_sql.ROLLING_STATS,
    analytics.price_ema: analytics_sql.MOVING_AVERAGES,
    analytics.market_beta: analytics_sql.BETAS,
    analytics.correlated_coins: analytics_sql.CLOSEST_PEERS,
    analytics.market_cap_leaders: analytics_sql.LARGEST_COINS,
    analytics.coin_name_history: analytics_sql.NAME_HISTORY,
    analytics.monthly_stock_bars: analytics_sql.MONTHLY_BARS,
    analytics.stock_prices_as_known: analytics_sql.POINT_IN_TIME_CLOSES,
    analytics.stock_rate_asof: analytics_sql.AS_OF_RATES,
    analytics.cross_provider_prices: analytics_sql.PRICES_BY_INTERNAL_ASSET,
    analytics.asset_price_panel: analytics_sql.PRICE_PANEL,
    analytics.reconcile_provider_closes: analytics_sql.COMPARED_CLOSES,
    analytics.unmapped_provider_assets: analytics_sql.UNMAPPED_ASSETS,
    analytics.linked_asset_groups: analytics_sql.ASSET_GROUPS,
    analytics.order_book_depth: analytics_sql.BOOK_DEPTH,
    analytics.ticker_book_asof: analytics_sql.TICKERS_WITH_ORDER_BOOKS,
    analytics.cross_exchange_spreads: analytics_sql.BEST_QUOTES,
    analytics.usd_conversion_rates: analytics_sql.USD_PRICES,
    analytics.backtest_market_index: analytics_sql.INDEX_LEVELS,
    analytics.order_book_fills: analytics_sql.ORDER_FILLS,
    analytics.worst_market_falls: analytics_sql.MARKET_DRAWDOWNS,
    analytics.exchange_price_sheet: analytics_sql.PRICE_SHEET,
    serving.prune_audit_log: serving_sql.RETAINED_LINES,
    serving.audit_usage_daily: serving_sql.DAILY_USAGE,
    serving.approx_frequent_queries: serving_sql.FREQUENT_STATEMENTS,
    streams.stream_daily_ohlc: streams_sql.DAILY_CANDLES,
    streams.stream_latest_quotes: streams_sql.LATEST_QUOTES,
    streams.stream_ticker_candles: streams_sql.TICKER_CANDLES,
    streams.stream_ticker_book_pairs: streams_sql.TICKER_BOOK_PAIRS,
    streams.stream_feed_health: streams_sql.HOURLY_FEED_HEALTH,
    streams.stream_silence_alerts: streams_sql.INACTIVITY_EVENTS,
    streams.stream_poll_sessions: streams_sql.POLL_SESSIONS,
    streams.stream_unpaired_polls: streams_sql.UNPAIRED_POLLS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, duck, job):
    result_df = job(spark, data_dir)
    expected = duck(REFERENCE_SQL_BY_JOB[job])

    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)
