"""Tests for sketch error bounds and the forecasting, clustering and anomaly detection models."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from marketlake.analytics import anomalies, peers
from marketlake.analytics.forecast import forecast_ranges
from marketlake.models.staging import TICKERS
from marketlake.queries import analytics, marts_sql, quality
from marketlake.storage import local_frame
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    collect_dicts,
    make_input_df,
    make_raw_row,
)

DAILY_PRICES_SCHEMA = "coin_id STRING, vs_currency STRING, observed_at TIMESTAMP, high DOUBLE, low DOUBLE, close DOUBLE"
PROFILES_SCHEMA = "coin_id STRING, mean_range DOUBLE, mean_turnover DOUBLE"


def test_distinct_keys_are_estimated_within_five_percent(spark, data_dir, rows_of):
    ids_by_group = defaultdict(list)
    for row in rows_of("raw_records"):
        for period in (f"{row['extracted_at']:%Y-%m}", "all"):
            ids_by_group[row["source"], row["entity"], period].append(
                row["source_record_id"]
            )

    estimates = collect_dicts(quality.approx_distinct_records(spark, data_dir))
    assert len(estimates) == len(ids_by_group)
    for row in estimates:
        record_ids = ids_by_group[row["source"], row["entity"], row["period"]]
        assert row["row_count"] == len(record_ids)
        assert row["distinct_keys"] == pytest.approx(
            len(set(record_ids) - {None}), rel=0.05
        )


def test_spread_quantile_rank_error_is_within_half_a_percent(spark, data_dir, duck):
    exact_rows = duck(f"""
        SELECT exchange_id, symbol, list_sort(list((ask - bid) / (ask + bid) * 20000)) AS spreads
        FROM ({marts_sql.TICKERS}) WHERE bid > 0 AND ask > 0 GROUP BY ALL""")
    spreads_by_market = {
        (row["exchange_id"], row["symbol"]): row["spreads"] for row in exact_rows
    }

    for row in collect_dicts(analytics.approx_spread_quantiles(spark, data_dir)):
        spreads = spreads_by_market.pop((row["exchange_id"], row["symbol"]))
        assert row["quote_count"] == len(spreads)
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(spreads)), 1)
            max_rank = min(
                math.ceil((percentile + 0.5) / 100 * len(spreads)), len(spreads)
            )
            assert (
                spreads[min_rank - 1] - 1e-6
                <= row[f"p{percentile}_bps"]
                <= spreads[max_rank - 1] + 1e-6
            )
    assert not spreads_by_market


def test_forecast_beats_mean_baseline_on_holdout_set(spark, data_dir, duck):
    ranges_sql = f"""
        SELECT coin_id, vs_currency, observed_at, (high - low) / close AS actual_range
        FROM ({marts_sql.COIN_OHLC_DAILY}) WHERE close > 0 AND high >= low"""
    (baseline,) = duck(
        f"SELECT avg(actual_range) AS mean FROM ({ranges_sql}) WHERE observed_at < '2024-03-28'"
    )
    holdout_rows = duck(
        f"""
        FROM ({ranges_sql})
        QUALIFY observed_at >= '2024-03-28' AND observed_at - INTERVAL 1 DAY
            = lag(observed_at) OVER (PARTITION BY coin_id, vs_currency ORDER BY observed_at)"""
    )

    forecast_df = analytics.forecast_daily_range(spark, data_dir)
    assert_same_rows(forecast_df.drop("predicted_range"), holdout_rows)
    actual, predicted = np.array(
        forecast_df.select("actual_range", "predicted_range").collect()
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.abs(predicted - actual).mean() < np.abs(baseline["mean"] - actual).mean()


@pytest.mark.parametrize("training_days", [1, 9, 60])
def test_forecast_has_no_lookahead_leakage(spark, tmp_path, training_days):
    def predict_ranges(model_name: str, last_high: float) -> list[float]:
        rng, split_at = Random(1), parse_utc("2024-03-28")
        highs = [100 + rng.choice([0, 1, 5]) for _ in range(training_days + 3)] + [
            last_high
        ]
        rows = [
            ("awk", "usd", split_at + timedelta(n - training_days), high, 100, 100)
            for n, high in enumerate(highs)
        ]
        forecast = forecast_ranges(
            local_frame(spark, rows, DAILY_PRICES_SCHEMA),
            split_at,
            str(tmp_path / model_name),
        )
        assert (
            collect_dicts(forecast.errors)[0]["prediction_count"] == 4
            and (tmp_path / model_name / "metadata").is_dir()
        )
        return [
            row["predicted_range"]
            for row in collect_dicts(forecast.predictions.orderBy("observed_at"))
        ]

    assert predict_ranges("calm", 101) == predict_ranges("wild", 900)


def test_peer_groups_recover_clusters_deterministically_and_assign_new_coins(
    spark, tmp_path
):
    rng = Random(2)
    centroids = [(0.01, 100), (0.01, 900), (0.09, 100), (0.09, 900)]
    coins = [
        (f"c{n}", rng.gauss(x, 0.005), rng.gauss(y, 50))
        for n, (x, y) in enumerate(centroids * 15)
    ]

    def fit_and_assign(
        model_name: str, rows: list[tuple], num_partitions: int
    ) -> list[int]:
        model_path = str(tmp_path / model_name)
        peers.fit_peer_groups(
            local_frame(spark, rows, PROFILES_SCHEMA).repartition(num_partitions),
            model_path,
        )
        assigned_df = peers.assign_peer_groups(
            local_frame(spark, [*coins, ("new", 0.1, 1000.0)], PROFILES_SCHEMA),
            model_path,
        )
        return [row["cluster"] for row in collect_dicts(assigned_df)]

    labels = fit_and_assign("first", coins, 1)
    assert sorted(labels[:4]) == [0, 1, 2, 3] and labels == labels[:4] * 15 + [
        labels[3]
    ]
    assert fit_and_assign("reversed", coins[::-1], 7) == labels


def test_every_coin_is_profiled_and_clustered(spark, data_dir, duck):
    expected = duck(f"""
        SELECT coin_id, avg((high - low) / close) AS mean_range, avg(volume / market_cap) AS mean_turnover
        FROM ({marts_sql.COIN_OHLCV_DAILY})
        WHERE vs_currency = 'usd' AND metrics_interval = 'daily' AND close > 0 AND market_cap > 0
          AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL
        GROUP BY 1""")
    clustered_df = analytics.cluster_coins(spark, data_dir)

    assert_same_rows(clustered_df.drop("cluster"), expected)
    *features, labels = np.array(clustered_df.drop("coin_id").collect()).T
    points = np.transpose(features / np.std(features, axis=1, keepdims=True))
    within_cluster_var = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).mean()
        for label in range(4)
    )
    assert (
        set(labels) == {0, 1, 2, 3}
        and within_cluster_var <= 0.4 * points.var(axis=0).sum()
    )


@pytest.mark.parametrize("minutes", [1, 30, 60])
def test_injected_anomalies_are_detected_at_any_polling_interval(spark, minutes):
    # Synthetic quotes with deliberately injected anomalies.
    rng, quotes = Random(3), []
    for _ in range(300):
        mid = 100 * math.exp(rng.gauss(0, 0.001))
        quotes.append(
            {
                "bid": mid - 0.05,
                "ask": mid + 0.05,
                "last": mid + rng.choice([-0.05, 0.05]),
            }
        )
    quotes[20]["last"] *= 10
    quotes[70] |= {"bid": quotes[70]["ask"], "ask": quotes[70]["bid"]}
    quotes[100] = {name: price * 2 for name, price in quotes[100].items()}
    quotes[130] |= {"bid": 90, "ask": 111.11}
    quotes[160]["last"] = 0
    quotes[180] = quotes[181] = quotes[179]
    sparse_market_bids = (2, 2.002, 200, 2.001, 2.003)
    quotes += [
        {"symbol": "FEW/USD", "bid": bid, "ask": bid * 1.001, "last": bid}
        for bid in sparse_market_bids
    ]
    market = {"exchange_id": "xa", "symbol": "AWK/USD"}
    start = parse_utc("2024-03-01")
    raw_rows = [
        make_raw_row(
            "exchange",
            "ticker",
            market | quote,
            observed_at=start + n * timedelta(minutes=minutes),
            id=str(n),
        )
        for n, quote in enumerate(
            [*quotes, {"symbol": "NEW/USD", "bid": 1, "ask": 1.001, "last": 5}]
        )
    ]

    signals_df = anomalies.compute_quote_signals(
        TICKERS.current(make_input_df(spark, "raw_records", raw_rows))
    )
    scored_df = anomalies.score_quotes(
        signals_df, anomalies.fit_signal_profiles(signals_df)
    )
    assert {
        row["raw_record_id"]: row["reason"]
        for row in collect_dicts(scored_df)
        if row["is_anomaly"]
    } == {
        "20": "price_spike",
        "70": "crossed",
        "100": "quote_jump",
        "130": "wide_spread",
        "160": "not_positive",
        "181": "frozen",
        "302": "quote_jump",
        "305": "price_spike",
    }


def test_all_tickers_are_scored_and_crossed_quotes_are_flagged(spark, data_dir, duck):
    scored_df = analytics.learn_quote_anomalies(spark, data_dir)

    assert_same_rows(
        scored_df.select("raw_record_id"),
        duck(f"SELECT raw_record_id FROM ({marts_sql.TICKERS})"),
    )
    assert scored_df.filter(
        "score IS NULL OR isnan(score) OR bid > ask AND NOT is_anomaly"
    ).isEmpty()
