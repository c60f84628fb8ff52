"""Test queries on small inputs against hand-calculated expected values."""

import json
import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from marketlake.analytics.correlations import find_most_correlated_peers
from marketlake.queries import analytics, marts, quality
from marketlake.storage import local_frame
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    make_input_df,
    make_raw_row,
)

START = parse_utc("2024-01-01")


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on raw rows and compares the selected columns with expected tuples."""

    def assert_job_output(
        job,
        raw_rows: list[dict],
        columns: str,
        expected: list[tuple],
        asset_mappings: list[tuple] = (),
    ) -> None:
        mapping_columns = ("internal_asset_id", "provider_source", "provider_asset_id")
        tables = {
            "raw_records": raw_rows,
            "asset_mappings": [
                dict(zip(mapping_columns, mapping, strict=True))
                for mapping in asset_mappings
            ],
        }
        for name, rows in tables.items():
            make_input_df(spark, name, rows).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        result_df = job(spark, tmp_path).select(columns.split())
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_job_output


def make_close_rows(coin_id: str, closes_by_day: dict[int, float]) -> list[dict]:
    request_params = {
        "coin_id": coin_id,
        "vs_currency": "usd",
        "days": 30,
        "interval": "4h",
    }
    return [
        make_raw_row(
            "aggregator",
            "coins_ohlc",
            request_params | {"close": close},
            observed_at=START + timedelta(day),
        )
        for day, close in closes_by_day.items()
    ]


def make_csv_close_rows(slug: str, closes_by_day: dict[int, str]) -> list[dict]:
    metadata = {"_meta": {"identity": {"asset_slug": slug}}}
    return [
        make_raw_row(
            "csv_import",
            "ohlcv",
            metadata
            | {"timestamp": (START + timedelta(day)).isoformat(), "close": close},
        )
        for day, close in closes_by_day.items()
    ]


def test_daily_return_requires_previous_day_but_drawdown_does_not(check):
    raw_rows = make_close_rows("a", {0: 100, 1: 125, 2: 0, 3: 50, 4: 150})
    expected = [
        (None, None, 0.0),
        (Decimal(100), 0.25, 0.0),
        (Decimal(125), None, -0.6),
        (Decimal(50), 2.0, 0.0),
    ]
    check(
        analytics.daily_returns,
        raw_rows,
        "previous_close daily_return drawdown",
        expected,
    )


def test_rolling_windows_use_calendar_days(check):
    # The log returns are ln 2 on day 1, -ln 2 on day 7 and ln 2 on day 31.
    volatility = math.sqrt(2) * math.log(2)
    raw_rows = make_close_rows("a", {0: 10, 1: 20, 6: 60, 7: 30, 30: 10, 31: 20})
    expected = [(10.0, 10.0, 0, None), (15.0, 15.0, 1, None), (30.0, 30.0, 1, None)]
    expected += [
        (110 / 3, 30.0, 2, volatility),
        (10.0, 30.0, 2, volatility),
        (15.0, 30.0, 2, volatility),
    ]
    check(
        analytics.rolling_price_stats,
        raw_rows,
        "mean_7d mean_30d return_count volatility_30d",
        expected,
    )


def test_beta_uses_equal_weighted_market_return(check):
    # Coin a returns 1, -0.5 and 0.5, b returns -1/5 of a, and c is flat, so the market return is 4/15 of a's.
    prices_by_coin = {"a": [8, 16, 8, 12], "b": [1000, 800, 880, 792], "c": [5] * 4}
    raw_rows = [
        row
        for coin, prices in prices_by_coin.items()
        for row in make_close_rows(coin, dict(enumerate(prices)))
    ]
    raw_rows += make_close_rows("too_few", {10: 1, 11: 2, 12: 3})
    expected = [("a", 3, 3.75, 1.0), ("b", 3, -0.75, -1.0), ("c", 3, 0.0, None)]
    check(
        analytics.market_beta,
        raw_rows,
        "coin_id return_count beta correlation",
        expected,
    )


def test_market_cap_leaders_include_ties_at_rank_ten_and_use_total_cap_for_share(check):
    market_caps = [
        ("c0", 1, 999),
        ("c0", 3, 0),
        *((f"c{n}", 2, cap) for n, cap in enumerate([15, *[10] * 8, 2, 2, 1])),
    ]
    raw_rows = [
        make_raw_row(
            "aggregator",
            "coins_markets",
            {"id": coin, "market_cap": cap},
            observed_at=START.replace(hour=hour),
        )
        for coin, hour, cap in market_caps
    ]
    check(
        analytics.market_cap_leaders,
        raw_rows,
        "cap_rank market_share",
        [(1, 0.15), *[(2, 0.1)] * 8, *[(10, 0.02)] * 2],
    )


def test_order_book_depth_includes_price_band_boundaries(check):
    sides = {
        "bids": [[99, 2], ["98.999999999999999999", 50], [99, 1], [100, "n/a"]],
        "asks": [[101, 1], ["101.000000000000000001", 50]],
    }
    order_books = {
        "near": sides | {"best_bid": 99, "best_ask": 101},
        "far": {"best_bid": 1, "best_ask": 3},
        "no_mid": sides,
    }
    raw_rows = [
        make_raw_row("exchange", "order_book", book | {"symbol": symbol})
        for symbol, book in order_books.items()
    ]
    expected = [("near", 3, 297.0, 101.0, 297 / 398), ("far", 0, 0.0, 0.0, None)]
    check(
        analytics.order_book_depth,
        raw_rows,
        "symbol near_levels bid_depth ask_depth bid_share",
        expected,
    )


def test_cross_exchange_spreads_use_latest_quotes_per_minute(check):
    quotes = [("a", 0, 50, 51), ("a", 30, 10, 12), ("a", 40, 0, 9), ("b", 59, 13, 14)]
    quotes += [("b", 60, 7, 7), ("c", 61, 7, 7), ("a", 120, 1, 2)]
    raw_rows = [
        make_raw_row(
            "exchange",
            "ticker",
            {"exchange_id": exchange, "symbol": "S", "bid": bid, "ask": ask},
            observed_at=START + timedelta(seconds=second),
        )
        for exchange, second, bid, ask in quotes
    ]
    expected = [("b", "a", Decimal(-1), True), ("b", "b", Decimal(0), False)]
    check(
        analytics.cross_exchange_spreads,
        raw_rows,
        "bid_exchange ask_exchange spread is_crossed",
        expected,
    )


def test_close_reconciliation_uses_inclusive_five_percent_tolerance(check):
    raw_rows = make_close_rows("a", {0: 100, 1: 100, 2: 0, 3: 7}) + make_close_rows(
        "z", {0: 1}
    )
    raw_rows += make_csv_close_rows(
        "f", {0: "105", 1: "94.999999999999999999", 2: "0", 4: "7"}
    )
    asset_mappings = [
        ("x", "aggregator", "a"),
        ("x", "aggregator", "z"),
        ("x", "csv_import", " f "),
    ]
    expected = [
        (0.05, "match"),
        (-0.05, "mismatch"),
        (None, "match"),
        (None, "aggregator_only"),
        (None, "file_only"),
    ]
    check(
        analytics.reconcile_provider_closes,
        raw_rows,
        "relative_gap status",
        expected,
        asset_mappings,
    )


def test_price_panel_falls_back_to_csv_closes_and_forward_fills(check):
    raw_rows = make_close_rows("a", {0: 1, 1: 0, 3: 4}) + make_csv_close_rows(
        "f", {0: "9", 1: "2"}
    )
    daily_closes = [(1, 1, 0), (2, 2, 0), (3, 2, 1), (4, 4, 0)]
    expected = [
        (date(2024, 1, day), Decimal(close), age) for day, close, age in daily_closes
    ]
    asset_mappings = [("x", "aggregator", "a"), ("x", "csv_import", "f")]
    check(
        analytics.asset_price_panel,
        raw_rows,
        "day close age_days",
        expected,
        asset_mappings,
    )


def test_correlated_peers_are_independent_of_block_size(spark):
    rng = np.random.default_rng(1)
    rows = [
        (f"c{coin:02}", day, rng.normal())
        for coin in range(30)
        for day in range(12)
        if rng.random() < 0.7
    ]
    rows += [
        (f"twin{n}", day, (n + 1) * day**2 / 100) for n in range(8) for day in range(12)
    ]
    rows += [("flat", day, 0.1 if day < 12 else 5.0) for day in range(14)]
    returns_df = local_frame(spark, rows, "coin_id STRING, day INT, own DOUBLE")

    baseline_df = find_most_correlated_peers(returns_df)
    assert_same_rows(find_most_correlated_peers(returns_df, block_coins=7), baseline_df)
    assert baseline_df.filter("'flat' IN (coin_id, peer_id)").isEmpty()
    tied_peers = baseline_df.filter("coin_id = 'twin2'").orderBy("peer_rank").collect()
    assert [row.peer_id for row in tied_peers] == [
        "twin0",
        "twin1",
        "twin3",
        "twin4",
        "twin5",
    ]


def test_peers_are_ranked_by_correlation_on_overlapping_days(spark):
    returns_by_coin = {
        "a": [1, 2, 3, 4, 5],
        "b": [2, 1, 4, 3, 5, 99],
        "c": [5, 4, 3, 2, 1],
        "short": [1, 2, 3, 4],
    }
    rows = [
        (coin, day, float(value))
        for coin, values in returns_by_coin.items()
        for day, value in enumerate(values)
    ]
    peers_df = find_most_correlated_peers(
        local_frame(spark, rows, "coin_id STRING, day INT, own DOUBLE")
    )
    expected = [
        ("a", "b", 1, 5, 0.8),
        ("a", "c", 2, 5, -1.0),
        ("b", "a", 1, 5, 0.8),
        ("b", "c", 2, 5, -0.8),
    ]
    expected += [("c", "b", 1, 5, -0.8), ("c", "a", 2, 5, -1.0)]
    assert_same_rows(
        peers_df, [dict(zip(peers_df.columns, row, strict=True)) for row in expected]
    )


def test_batch_lineage_counts_each_row_as_invalid_unmodelled_superseded_or_staged(
    check,
):
    first_batch = make_close_rows("a", {0: 1, 0.5: 2, 1: 3}) + [
        make_close_rows("a", {2: 4})[0] | {"is_valid": False}
    ]
    second_batch = [
        row | {"batch_id": "second", "extracted_at": parse_utc("2024-03-11")}
        for row in make_close_rows("a", {1: 5})
    ]
    unmodelled_batch = [make_raw_row("desk", "notes", {}, batch_id="notes")]
    columns = "batch_id row_count invalid_count unmodelled_count superseded_count staged_count mart_rows"
    expected = [
        ("batch", 4, 1, 0, 1, 2, 1),
        ("second", 2, 0, 0, 1, 1, 1),
        ("notes", 1, 0, 1, 0, 0, 0),
    ]
    check(
        quality.trace_batch_lineage,
        first_batch + second_batch * 2 + unmodelled_batch,
        columns,
        expected,
    )


def test_daily_load_counts_renamed_and_new_coins_as_fresh(spark, tmp_path):
    coins = [{"id": name, "symbol": name, "name": name} for name in "abc"]
    response = {
        "response_id": 1,
        "run_id": 1,
        "source": "aggregator",
        "entity": "coins_list",
        "http_status": 200,
    }
    market = dict.fromkeys(
        ["exchange_id", "symbol", "base_asset", "quote_asset", "order_book_limit"], "1"
    )
    body = json.dumps([coins[0] | {"name": "renamed"}, coins[2]])
    tables = dict.fromkeys(
        ["raw_record_keys", "exchange_responses", "csv_files"], []
    ) | {
        "raw_records": [
            make_raw_row("aggregator", "coins_list", coin) for coin in coins[:2]
        ]
        + make_close_rows("a", {0: 1}),
        "api_responses": [
            response | {"fetched_at": parse_utc("2024-04-01"), "body": body}
        ],
        "market_universe": [market | {"is_active": "true"}],
    }
    for name, rows in tables.items():
        make_input_df(spark, name, rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    counts_by_mart = {
        row.mart: row[1:4] for row in marts.refresh_warehouse(spark, tmp_path).collect()
    }
    assert (
        counts_by_mart.pop("mart_coins"),
        counts_by_mart.pop("mart_coin_ohlc_daily"),
    ) == ((2, 3, 2), (1, 1, 0))
    assert list(counts_by_mart.values()) == [(0, 0, 0)] * 11
