"""Coin returns, trends and rankings.

Window functions run over daily rows, so a coin's partition size is bounded by the number of days,
regardless of how often the coin is polled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.functions.numbers import safe_divide, relative_change
from marketlake.models.marts import COIN_DAY_KEYS, COIN_SERIES_KEYS
from marketlake.operators.grouping import aggregate
from marketlake.operators.history import build_scd2_periods
from marketlake.operators.joins import join_summary
from marketlake.operators.latest import latest_by
from marketlake.operators.smoothing import with_exponential_moving_averages

_EPOCH_DAY = "unix_date(CAST(observed_at AS DATE))"
_DAILY_WINDOW = "PARTITION BY coin_id, vs_currency ORDER BY day"

# Returns that differ only by floating-point error have a variance below this.
_VARIANCE_EPSILON = 1e-28


def _with_previous_close(daily_prices: DataFrame) -> DataFrame:
    """Filter to positive closes and add the previous calendar day's close, if any, as ``eve_close``."""
    closes = daily_prices.filter("close > 0").selectExpr(
        *COIN_DAY_KEYS, "close", f"{_EPOCH_DAY} AS day"
    )
    is_consecutive = f"lag(day) OVER ({_DAILY_WINDOW}) = day - 1"
    return closes.selectExpr(
        "*",
        f"IF({is_consecutive}, lag(close) OVER ({_DAILY_WINDOW}), NULL) AS eve_close",
    )


def compute_daily_returns(daily_prices: DataFrame) -> DataFrame:
    """Compute each day's previous and next close, daily return, and drawdown from the running peak."""
    return (
        _with_previous_close(daily_prices)
        .selectExpr("*", f"max(close) OVER ({_DAILY_WINDOW}) AS peak")
        .selectExpr(
            *COIN_DAY_KEYS,
            "close",
            f"lag(close) OVER ({_DAILY_WINDOW}) AS previous_close",
            f"lead(close) OVER ({_DAILY_WINDOW}) AS next_close",
            f"{relative_change('close', 'eve_close')} AS daily_return",
            f"{relative_change('close', 'peak')} AS drawdown",
        )
    )


def compute_rolling_stats(daily_prices: DataFrame) -> DataFrame:
    """Compute the mean close over 7 and 30 calendar days, and the 30-day volatility of log returns."""

    def trailing_window(num_days: int) -> str:
        return f"OVER ({_DAILY_WINDOW} RANGE {num_days - 1} PRECEDING)"

    log_returns = _with_previous_close(daily_prices).selectExpr(
        "*",
        "CAST(close AS DOUBLE) AS price",
        f"ln({safe_divide('close', 'eve_close')}) AS log_return",
    )
    return log_returns.selectExpr(
        *COIN_DAY_KEYS,
        f"avg(price) {trailing_window(7)} AS mean_7d",
        f"avg(price) {trailing_window(30)} AS mean_30d",
        f"count(log_return) {trailing_window(30)} AS return_count",
        f"stddev_samp(log_return) {trailing_window(30)} AS volatility_30d",
    )


def compute_moving_averages(
    daily_prices: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute exponential moving averages of the positive closes as ``ema_<span>`` columns."""
    ema_spans = {f"ema_{span}": span for span in spans}
    closes = daily_prices.filter("close > 0").selectExpr(*COIN_DAY_KEYS, "close")
    return with_exponential_moving_averages(
        closes, COIN_SERIES_KEYS, "observed_at", "close", ema_spans
    ).drop("close")


def get_returns_for_currency(daily_prices: DataFrame, currency: str) -> DataFrame:
    """Return each coin's non-null daily returns (``own``) in one currency, keyed by epoch ``day``."""
    return (
        _with_previous_close(daily_prices.filter(daily_prices.vs_currency == currency))
        .selectExpr("coin_id", "day", f"{relative_change('close', 'eve_close')} AS own")
        .filter("own IS NOT NULL")
    )


def compute_betas(
    daily_prices: DataFrame, currency: str = "usd", min_returns: int = 3
) -> DataFrame:
    """Compute each coin's beta and correlation against the mean daily return of all coins."""
    returns = get_returns_for_currency(daily_prices, currency)
    returns_with_market = join_summary(
        returns, aggregate(returns, ["day"], market="avg(own)"), ["day"]
    )
    moments = aggregate(
        returns_with_market,
        ["coin_id"],
        return_count="count(*)",
        covariance="covar_pop(own, market)",
        own_variance=f"IF(var_pop(own) > {_VARIANCE_EPSILON}, var_pop(own), NULL)",
        market_variance=f"IF(var_pop(market) > {_VARIANCE_EPSILON}, var_pop(market), NULL)",
    )
    return moments.filter(f"return_count >= {min_returns}").selectExpr(
        "coin_id",
        "return_count",
        "covariance / market_variance AS beta",
        "covariance / sqrt(own_variance * market_variance) AS correlation",
    )


def rank_by_daily_market_cap(snapshots: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top coins by latest market cap, with their share of the total across all coins.

    Spark applies the rank limit within each task before the final ranking, so no task sorts a full day.
    """
    valid_snapshots = snapshots.filter(
        "coin_id IS NOT NULL AND observed_at IS NOT NULL AND market_cap_usd > 0"
    )
    daily_caps = aggregate(
        valid_snapshots,
        ["CAST(observed_at AS DATE) AS day", "coin_id"],
        market_cap_usd="max_by(market_cap_usd, observed_at)",
    )
    rank_expr = (
        "rank() OVER (PARTITION BY day ORDER BY market_cap_usd DESC) AS cap_rank"
    )
    top_coins = daily_caps.selectExpr("*", rank_expr).filter(f"cap_rank <= {top_n}")
    daily_totals = aggregate(
        daily_caps, ["day"], total="sum(CAST(market_cap_usd AS DOUBLE))"
    )
    return top_coins.join(daily_totals, "day").selectExpr(
        "day",
        "coin_id",
        "cap_rank",
        "market_cap_usd",
        f"{safe_divide('market_cap_usd', 'total')} AS market_share",
    )


def build_name_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's symbol and name."""
    deduplicated = latest_by(
        versions, ["coin_id", "extracted_at"], ["loaded_at", "raw_record_id"]
    )
    return build_scd2_periods(
        deduplicated, ["coin_id"], "extracted_at", ["coin_symbol", "coin_name"]
    )
