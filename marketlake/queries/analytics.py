"""Analytics jobs for coins, stocks, providers and quotes, computed directly from the raw store."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import anomalies, coins, peers, providers, quotes, stocks
from marketlake.analytics.correlations import find_most_correlated_peers
from marketlake.analytics.fills import simulate_order_fills
from marketlake.analytics.forecast import forecast_ranges
from marketlake.analytics.index import backtest_index
from marketlake.models.marts import with_spread
from marketlake.models.staging import COINS, ORDER_BOOKS
from marketlake.operators.joins import union_all
from marketlake.queries.workspace import model, table
from marketlake.session import materialize, new_work_folder
from marketlake.sources.dataset import Dataset
from marketlake.storage import Table

logger = logging.getLogger(__name__)

# Exchanges that are pivoted into columns on the price sheet.
PRICE_SHEET_EXCHANGES = ("brevanto", "nuvrix", "oskelo", "quillmart", "tarnovex")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily return, adjacent closes and drawdown."""
    return coins.compute_daily_returns(model(spark, data_dir, "mart_coin_ohlc_daily"))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's moving averages and volatility over calendar-day windows."""
    return coins.compute_rolling_stats(model(spark, data_dir, "mart_coin_ohlc_daily"))


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each coin's closes."""
    return coins.compute_moving_averages(model(spark, data_dir, "mart_coin_ohlc_daily"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta relative to the overall coin market."""
    return coins.compute_betas(model(spark, data_dir, "mart_coin_ohlc_daily"))


def correlated_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's five most correlated peers by daily USD returns."""
    return find_most_correlated_peers(
        coins.get_returns_for_currency(
            model(spark, data_dir, "mart_coin_ohlc_daily"), "usd"
        )
    )


def market_cap_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten coins by market cap, with their market share."""
    return coins.rank_by_daily_market_cap(
        model(spark, data_dir, "mart_coin_market_snapshots")
    )


def backtest_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a cap-weighted index of all coins, write its weekly holdings and return its daily level and turnover."""
    backtest = backtest_index(model(spark, data_dir, "mart_coin_daily_metrics"))
    Table(spark, new_work_folder(spark, "index-holdings")).replace(backtest.holdings)
    return backtest.days


def coin_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's symbol and name history, with validity periods."""
    return coins.build_name_history(
        COINS.versions(table(spark, data_dir, "raw_records"))
    )


def monthly_stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the latest version of daily stock prices to monthly bars."""
    return stocks.resample_monthly_bars(
        model(spark, data_dir, "mart_stock_daily_prices")
    )


def stock_prices_as_known(
    spark: SparkSession, data_dir: str, moment: str | datetime = "2024-03-29T00:00:00Z"
) -> DataFrame:
    """Return point-in-time stock closes as of ``moment``, alongside their current values."""
    return stocks.get_closes_as_of(
        model(spark, data_dir, "mart_stock_daily_prices"), moment
    )


def stock_rate_asof(
    spark: SparkSession, data_dir: str, series_id: str = "BASERATE1W"
) -> DataFrame:
    """As-of join each daily stock bar to the policy rate in effect."""
    bars_df = model(spark, data_dir, "mart_stock_daily_prices")
    observations_df = model(spark, data_dir, "mart_series_observations")
    return stocks.join_series_as_of(bars_df, observations_df, series_id)


def cross_provider_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every provider's daily closes to internal asset ids."""
    dataset = Dataset(spark, data_dir)
    return providers.map_to_internal_assets(
        _load_all_closes(spark, data_dir),
        dataset["asset_mappings"],
        dataset["internal_assets"],
    )


def asset_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily price series per internal asset, so stocks and coins share a calendar."""
    return providers.build_price_panel(
        _load_all_closes(spark, data_dir), table(spark, data_dir, "asset_mappings")
    )


def reconcile_provider_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the aggregator's daily closes with those from imported files."""
    return providers.compare_closes(
        providers.get_aggregator_closes(model(spark, data_dir, "mart_coin_ohlc_daily")),
        providers.get_file_closes(model(spark, data_dir, "mart_file_ohlcv")),
        table(spark, data_dir, "asset_mappings"),
    )


def unmapped_provider_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List provider assets that have landed data but no internal asset mapping, for manual curation."""
    dataset = Dataset(spark, data_dir)
    return providers.find_unmapped_assets(
        dataset["raw_records"], dataset["asset_mappings"]
    )


def linked_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group internal assets that are connected by shared provider ids."""
    return providers.group_linked_assets(table(spark, data_dir, "asset_mappings"))


def order_book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order book's depth within 1% of the mid price, and its imbalance."""
    return quotes.compute_depth_near_mid(
        model(spark, data_dir, "mart_order_book_snapshots")
    )


def order_book_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate fills and prices for market orders of 100, 1,000 and 10,000 notional against each order book."""
    return simulate_order_fills(model(spark, data_dir, "mart_order_book_snapshots"))


def worst_market_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's maximum drawdown over its full history, and when it recovered."""
    return quotes.compute_max_drawdowns(model(spark, data_dir, "mart_tickers"))


def exchange_price_sheet(
    spark: SparkSession, data_dir: str, exchanges: Sequence[str] = PRICE_SHEET_EXCHANGES
) -> DataFrame:
    """Pivot each symbol's hourly prices into one column per exchange."""
    return quotes.pivot_hourly_prices(model(spark, data_dir, "mart_tickers"), exchanges)


def ticker_book_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's last price with the mid price of the preceding order book, using an as-of join."""
    books_df = with_spread(ORDER_BOOKS.current(table(spark, data_dir, "raw_records")))
    return quotes.join_tickers_to_books(
        model(spark, data_dir, "mart_tickers"), books_df
    )


def cross_exchange_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute's best bid and ask across exchanges, and whether they are crossed."""
    return quotes.get_best_quotes_by_minute(model(spark, data_dir, "mart_tickers"))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each market's quoted spread."""
    return quotes.compute_spread_quantiles(model(spark, data_dir, "mart_tickers"))


def usd_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traded asset's USD price, chaining cross rates through intermediate markets as needed."""
    rates_df = quotes.compute_conversion_rates(
        model(spark, data_dir, "mart_tickers"), "USD"
    )
    return rates_df.withColumnRenamed("price", "usd_price")


def forecast_daily_range(
    spark: SparkSession, data_dir: str, split_date: str | datetime = "2024-03-28"
) -> DataFrame:
    """Predict each coin's daily price range from ``split_date`` onward, using a model trained on earlier days."""
    daily_ohlc_df = model(spark, data_dir, "mart_coin_ohlc_daily")
    work_dir = new_work_folder(spark, "range-forecast")
    forecast = forecast_ranges(daily_ohlc_df, split_date, f"{work_dir}/model")
    errors_table = Table(spark, f"{work_dir}/errors")
    errors_table.replace(forecast.errors)
    logger.info("range forecast: %s", errors_table.read().first())
    return forecast.predictions


def cluster_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into four peer groups by mean daily range and turnover."""
    ohlcv_df = model(spark, data_dir, "mart_coin_ohlcv_daily")
    profiles_df = materialize(peers.build_coin_profiles(ohlcv_df), "coin-profiles")
    if profiles_df.isEmpty():
        return profiles_df.selectExpr("*", "0 AS cluster")
    model_path = new_work_folder(spark, "peer-groups")
    peers.fit_peer_groups(profiles_df, model_path)
    return peers.assign_peer_groups(profiles_df, model_path)


def learn_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a profile per market, then score each ticker against it and label likely errors."""
    tickers_df = model(spark, data_dir, "mart_tickers")
    signals_df = materialize(
        anomalies.compute_quote_signals(tickers_df), "quote-signals"
    )
    profiles_table = Table(spark, new_work_folder(spark, "quote-profiles"))
    profiles_table.replace(anomalies.fit_signal_profiles(signals_df))
    return anomalies.score_quotes(signals_df, profiles_table.read())


def _load_all_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        [
            providers.get_aggregator_closes(
                model(spark, data_dir, "mart_coin_ohlc_daily")
            ),
            providers.get_stock_closes(
                model(spark, data_dir, "mart_stock_daily_prices")
            ),
            providers.get_file_closes(model(spark, data_dir, "mart_file_ohlcv")),
        ]
    )
