"""Anomaly detection for tickers that are likely feed errors.

Each market's baseline is the median and interquartile range of three signals. These statistics are
robust to the outliers being detected, and their sketches can be merged across tasks, so memory use
does not grow with a market's quote volume.
"""

from pyspark.sql import DataFrame

from marketlake.functions.sql import comma_join, literal, named_struct
from marketlake.operators.grouping import aggregate
from marketlake.operators.history import with_sequence_context
from marketlake.operators.joins import null_safe_join, union_all
from marketlake.session import materialize
from marketlake.sources.curated import MARKET_KEY

# Maps each signal to the anomaly reason reported for its outliers.
SIGNALS = {"spread": "wide_spread", "trade_gap": "price_spike", "move": "quote_jump"}

# Scores are robust z-scores; a ticker at or above this threshold is an anomaly.
ANOMALY_THRESHOLD = 12.0
# Each market's profile is shrunk toward the pooled profile, which has the weight of this many quotes.
POOLED_PRIOR_WEIGHT = 10
# This many consecutive identical quotes, including traded volume, indicate a stale feed.
STALE_QUOTE_THRESHOLD = 3

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Differences below ten basis points are noise, even in a low-volatility market.
_MIN_SCALE = 1e-3


def compute_quote_signals(tickers: DataFrame) -> DataFrame:
    """Compute three log ratios per ticker: ask to bid, last trade to mid, and mid to neighbouring mids.

    The neighbours are the two preceding and two following quotes, regardless of the time gap. The
    smaller move relative to their middle values is used, so an adjacent spike or a lasting level shift
    is not flagged. Volatility scales with the square root of time, so moves over more than an hour
    are scaled down accordingly.
    """
    quotes = tickers.selectExpr(
        *MARKET_KEY,
        "observed_at",
        "raw_record_id",
        "bid",
        "ask",
        "last_price",
        "base_volume",
        "coalesce((ln(bid) + ln(ask)) / 2, ln(last_price)) AS level",
    )
    quotes = materialize(quotes, "quotes")
    is_valid = "level IS NOT NULL AND observed_at IS NOT NULL"
    quote_expr = "struct(bid, ask, last_price, base_volume)"
    sequenced = with_sequence_context(
        quotes.filter(is_valid),
        MARKET_KEY,
        "observed_at",
        "struct(level, observed_at)",
        quote_expr,
    )
    middle_neighbours_expr = "slice(sort_array(neighbours), int((size(neighbours) + 1) / 2), 2 - size(neighbours) % 2)"
    gap_hours_expr = (
        "abs(unix_seconds(observed_at) - unix_seconds(other.observed_at)) / 3600"
    )
    moves_expr = f"transform({middle_neighbours_expr}, other -> (level - other.level) / sqrt(greatest({gap_hours_expr}, 1)))"
    min_move_expr = f"array_min(transform({moves_expr}, move -> struct(abs(move) AS size, move AS move))).move"
    return union_all([sequenced, quotes.filter(f"NOT ({is_valid})")]).selectExpr(
        "* EXCEPT (base_volume, level, neighbours, place_in_run)",
        "ln(ask) - ln(bid) AS spread",
        "ln(last_price) - (ln(bid) + ln(ask)) / 2 AS trade_gap",
        f"IF(size(neighbours) > 0, {min_move_expr}, NULL) AS move",
        "coalesce(place_in_run, 1) AS times_seen",
    )


def fit_signal_profiles(signals: DataFrame) -> DataFrame:
    """Compute each signal's quartiles per market, plus one ``is_pooled`` row across all markets."""
    quartiles_expr = named_struct(
        **{
            name: f"percentile_approx({name}, array(0.25D, 0.5D, 0.75D))"
            for name in SIGNALS
        }
    )
    aggregations = {"quote_count": "count(spread)", "quartiles": quartiles_expr}
    market_profiles = aggregate(signals, MARKET_KEY, is_pooled="FALSE", **aggregations)
    pooled_profile = aggregate(signals, [], is_pooled="TRUE", **aggregations)
    return union_all([market_profiles, pooled_profile])


def score_quotes(signals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each ticker with its ``score``, an ``is_anomaly`` flag and, for anomalies, a ``reason``.

    Crossed, frozen and non-positive quotes are always flagged, regardless of the fitted profiles.
    """
    weight_expr = f"quote_count / (quote_count + {POOLED_PRIOR_WEIGHT}) AS trust"
    market_profiles = profiles.filter("NOT is_pooled").selectExpr(
        *MARKET_KEY, "quartiles AS own", weight_expr
    )
    pooled_quartiles = profiles.filter("is_pooled").select("quartiles").scalar()

    def z_score_expr(signal: str) -> str:
        q1, median, q3 = (
            f"coalesce(trust * own.{signal}[{n}] + (1 - trust) * pooled.{signal}[{n}], pooled.{signal}[{n}])"
            for n in range(3)
        )
        return f"abs({signal} - {median}) / greatest(({q3} - {q1}) / {_NORMAL_IQR}, {_MIN_SCALE})"

    scores = {reason: z_score_expr(signal) for signal, reason in SIGNALS.items()}
    scores["wide_spread"] = f"IF(spread > 0, {scores['wide_spread']}, NULL)"
    scores["crossed"] = (
        f"IF(bid > ask, {ANOMALY_THRESHOLD} + coalesce({z_score_expr('spread')}, 0), NULL)"
    )
    scores["frozen"] = (
        f"IF(times_seen >= {STALE_QUOTE_THRESHOLD}, {ANOMALY_THRESHOLD} + times_seen, NULL)"
    )
    scores["not_positive"] = (
        f"IF(least(bid, ask, last_price) <= 0, {10 * ANOMALY_THRESHOLD}, NULL)"
    )
    score_structs = (
        named_struct(
            score=f"coalesce(CAST({score} AS DOUBLE), 0D)", reason=literal(reason)
        )
        for reason, score in scores.items()
    )
    return (
        null_safe_join(signals, market_profiles, MARKET_KEY, "left")
        .withColumn("pooled", pooled_quartiles)
        .selectExpr("*", f"array_max(array({comma_join(score_structs)})) AS worst")
        .selectExpr(
            *MARKET_KEY,
            "observed_at",
            "raw_record_id",
            "bid",
            "ask",
            "last_price",
            "worst.score",
            f"worst.score >= {ANOMALY_THRESHOLD} AS is_anomaly",
            f"IF(worst.score >= {ANOMALY_THRESHOLD}, worst.reason, NULL) AS reason",
        )
    )
