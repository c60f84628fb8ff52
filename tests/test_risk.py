"""Drawdowns, order fills and the index backtest match pure-Python reference implementations."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from marketlake.analytics.fills import simulate_order_fills
from marketlake.analytics.index import backtest_index
from marketlake.analytics.quotes import compute_max_drawdowns
from marketlake.functions.numbers import AMOUNT
from marketlake.storage import local_frame
from tests.support.frames import assert_same_rows, parse_utc

START = parse_utc("2024-03-01")
SNAPSHOT_KEY_SCHEMA = "exchange_id STRING, symbol STRING, observed_at TIMESTAMP"


def reference_drawdown(symbol: str, bids: list[Decimal]) -> dict:
    details = dict.fromkeys(
        ["peak_at", "peak_bid", "trough_at", "trough_bid", "recovered_at"]
    )
    max_drawdown, peak_idx = Fraction(0), 0
    for idx, bid in enumerate(bids):
        peak_idx = idx if bid > bids[peak_idx] else peak_idx
        if (drawdown := 1 - Fraction(bid) / Fraction(bids[peak_idx])) > max_drawdown:
            recovery_times = (
                START + timedelta(n)
                for n in range(idx, len(bids))
                if bids[n] >= bids[peak_idx]
            )
            values = (
                START + timedelta(peak_idx),
                bids[peak_idx],
                START + timedelta(idx),
                bid,
                next(recovery_times, None),
            )
            max_drawdown = drawdown
            details = dict(zip(details, values, strict=True))
    return {
        "exchange_id": "xa",
        "symbol": symbol,
        "quote_count": len(bids),
        "max_drawdown": float(max_drawdown),
    } | details


@pytest.mark.parametrize("points_per_slice", [97, 10**6])
def test_max_drawdown_matches_reference_for_any_slice_size(
    spark, monkeypatch, points_per_slice
):
    monkeypatch.setattr(
        "marketlake.operators.drawdown.POINTS_PER_SLICE", points_per_slice
    )
    rng = random.Random(9)
    series = {
        f"s{n}": rng.choices(["0.1", "0.3", "1", "3", "9"], k=rng.randint(1, 12))
        for n in range(60)
    }
    series |= {
        "hot": [str(500 + abs(n - 900) + rng.randrange(40)) for n in range(2_000)],
        "rising": ["1", "1", "2"],
    }
    series |= {
        "tie": ["0.3", "0.1", "3", "1"],
        "by a hair": ["3", "1", "3", "0.999999999999999999"],
    }
    series = {symbol: list(map(Decimal, bids)) for symbol, bids in series.items()}
    rows = [
        ("xa", symbol, START + timedelta(n), bid)
        for symbol in series
        for n, bid in enumerate(series[symbol])
    ]
    rows += [
        ("xa", "hot", None, Decimal(1)),
        (None, "hot", START, Decimal(1)),
        ("xa", "zero", START, Decimal(0)),
    ]
    tickers_df = local_frame(
        spark, rng.sample(rows, len(rows)), f"{SNAPSHOT_KEY_SCHEMA}, bid {AMOUNT}"
    )

    assert_same_rows(
        compute_max_drawdowns(tickers_df),
        [reference_drawdown(symbol, bids) for symbol, bids in series.items()],
    )
    assert compute_max_drawdowns(tickers_df.limit(0)).isEmpty()


def reference_fill(
    levels: list[tuple] | None,
    order_value: int,
    descending: bool,
    mid_price: Decimal | None,
) -> dict:
    filled_value = filled_amount = Fraction(0)
    valid_levels = [
        tuple(map(Fraction, level))
        for level in levels or ()
        if None not in level and min(level) > 0
    ]
    for price, amount in sorted(valid_levels, reverse=descending):
        level_fill = min(price * amount, order_value - filled_value)
        filled_value = filled_value + level_fill
        filled_amount = filled_amount + level_fill / price
    avg_price = float(filled_value / filled_amount) if filled_amount else None
    mid_ratio = (
        avg_price / float(mid_price)
        if avg_price and mid_price and mid_price > 0
        else None
    )
    return {
        "filled_value": float(filled_value),
        "filled_amount": float(filled_amount),
        "average_price": avg_price,
        "mid_ratio": mid_ratio,
    }


def test_order_fills_match_reference(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = random.Random(10)
    numbers = [None, *map(Decimal, ["-1", "0", "0.1", "2", "2", "25", "50", "1000"])]

    def generate_levels() -> list[tuple] | None:
        return rng.choice(
            [
                None,
                *(
                    [tuple(rng.choices(numbers, k=2)) for _ in range(size)]
                    for size in (0, 1, 5, 40)
                ),
            ]
        )

    snapshot_keys = [
        ("xa", rng.choice(["A", None]), START + timedelta(n)) for n in range(150)
    ]
    rows = [
        (*key, rng.choice(numbers), generate_levels(), generate_levels())
        for key in snapshot_keys
    ]
    levels_type = f"ARRAY<STRUCT<price: {AMOUNT}, amount: {AMOUNT}>>"
    books_df = local_frame(
        spark,
        rows + rows[:5],
        f"{SNAPSHOT_KEY_SCHEMA}, mid_price {AMOUNT}, bids {levels_type}, asks {levels_type}",
    )
    expected = [
        {
            "exchange_id": "xa",
            "symbol": symbol,
            "observed_at": observed_at,
            "side": side,
            "order_value": order_value,
        }
        | reference_fill(levels, order_value, side == "sell", mid_price)
        for _, symbol, observed_at, mid_price, bids, asks in rows + rows[:5]
        for side, levels in (("buy", asks), ("sell", bids))
        for order_value in (100, 1_000, 10_000)
    ]
    assert_same_rows(simulate_order_fills(books_df), expected)
    assert simulate_order_fills(books_df.limit(0)).isEmpty()


def test_index_backtest_matches_daily_simulation(spark):
    rng = random.Random(11)
    offsets = [n for n in range(70) if rng.random() < 0.6 and not 20 < n < 36]
    quotes = {
        date(2023, 12, 7)
        + timedelta(n): {
            x: (rng.randint(1, 9), rng.randint(1, 3)) for x in rng.sample("abcdef", 3)
        }
        for n in offsets
    }
    expected_days, expected_holdings, units, prices, week_start = [], [], {}, {}, None
    for day, coins in quotes.items():
        prices |= {coin: price for coin, (price, _) in coins.items()}
        level, kept_share = (
            sum(units[coin] * prices[coin] for coin in units) or 100.0,
            None,
        )
        if is_rebalance := week_start != (week_start := day - timedelta(day.weekday())):
            weights = {
                coin: cap / sum(cap for _, cap in coins.values())
                for coin, (_, cap) in coins.items()
            }
            kept_share = (
                sum(
                    min(weights.get(x, 0.0), units[x] * prices[x] / level)
                    for x in units
                )
                if units
                else None
            )
            units = {
                coin: level * weight / prices[coin] for coin, weight in weights.items()
            }
            expected_holdings += [
                {
                    "day": day,
                    "coin_id": coin,
                    "share": weights[coin],
                    "units": units[coin],
                }
                for coin in units
            ]
        metrics = {
            "index_level": level,
            "is_rebalance": is_rebalance,
            "coin_count": len(units),
            "kept_share": kept_share,
        }
        expected_days.append({"day": day} | metrics)

    rows = [
        (x, "usd", "daily", parse_utc(str(day)), *quote)
        for day in quotes
        for x, quote in quotes[day].items()
    ]
    ignored_quotes = [("a", "eur", 1), (None, "usd", 1), ("a", "usd", 0)]
    rows += [
        (coin, currency, "daily", START, price, 1)
        for coin, currency, price in ignored_quotes
    ]
    schema = "coin_id STRING, vs_currency STRING, interval STRING, observed_at TIMESTAMP, price INT, market_cap INT"
    backtest = backtest_index(local_frame(spark, rows, schema))
    assert_same_rows(backtest.days, expected_days)
    assert_same_rows(backtest.holdings, expected_holdings)
    assert backtest_index(local_frame(spark, rows[-3:], schema)).days.isEmpty()
