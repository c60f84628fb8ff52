"""Each period of inactivity emits one alert, triggered by event time alone, and one recovery event."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

from marketlake.streaming.alerts import InactivityAlerts
from tests.support.frames import assert_same_rows, parse_utc, column, make_raw_row

START = parse_utc("2024-03-01")
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


def make_heartbeat_row(
    offset: timedelta, symbol: str | None = "AWK/USD", **overrides
) -> dict:
    row = make_raw_row(
        "exchange",
        "ticker",
        {"exchange_id": "xa", "symbol": symbol},
        loaded_at=START + offset,
        **overrides
    )
    return row | {"symbol": symbol}


def make_unrelated_row(offset: timedelta) -> dict:
    return make_raw_row(
        "desk",
        "ticker",
        {"exchange_id": "xa", "symbol": "B"},
        loaded_at=START + offset,
        is_valid=False,
    )


def reference_events(rows: list[dict]) -> list[dict]:
    heartbeats = defaultdict(set)
    max_event_time = max(row["loaded_at"] for row in rows)
    events = []
    for row in rows:
        if row["is_valid"] and row.get("symbol") is not None:
            heartbeats[row["symbol"]].add(row["loaded_at"])
    for symbol, timestamps in heartbeats.items():
        for last_seen, next_seen in pairwise([*sorted(timestamps), None]):
            if (next_seen or max_event_time) > last_seen + HOUR:
                base_event = {
                    "exchange_id": "xa",
                    "symbol": symbol,
                    "last_heard_at": last_seen,
                }
                events.append(
                    base_event | {"event": "alert", "event_at": last_seen + HOUR}
                )
                events += (
                    [base_event | {"event": "recovery", "event_at": next_seen}]
                    if next_seen
                    else []
                )
    return events


def test_timeout_alerts_once_with_microsecond_precision_across_restarts(deliver):
    def deliver_and_get_events(*rows: dict, crash: bool = False) -> list[str]:
        return column(
            deliver(InactivityAlerts, list(rows), crash)
            .events.read()
            .orderBy("event_at"),
            "event",
        )

    assert deliver_and_get_events() == []
    assert (
        deliver_and_get_events(
            make_heartbeat_row(MICROSECOND), make_unrelated_row(HOUR + MICROSECOND)
        )
        == []
    )
    assert deliver_and_get_events(make_unrelated_row(HOUR + 2 * MICROSECOND)) == [
        "alert"
    ]
    assert deliver_and_get_events(make_unrelated_row(50 * HOUR)) == ["alert"]
    assert deliver_and_get_events(
        make_heartbeat_row(50 * HOUR), make_heartbeat_row(0 * HOUR), crash=True
    ) == ["alert", "recovery"]


def test_micro_batches_match_batch_result_with_one_state_row_per_market(deliver):
    rng, rows = random.Random(2), []
    for _ in range(500):
        offset = rng.randrange(150) * HOUR / 2 + rng.choice([0, 0, 1]) * MICROSECOND
        rows.append(
            make_heartbeat_row(
                offset,
                rng.choice(["A", "A", "A", "a", "", "é", None]),
                is_valid=rng.random() < 0.9,
            )
        )
    rows = sorted(
        [*rows, *rows[:80], make_unrelated_row(76 * HOUR)],
        key=lambda row: row["loaded_at"],
    )

    for start in range(0, len(rows), 200):
        job = deliver(InactivityAlerts, rows[start : start + 200])
    assert_same_rows(job.events.read(), reference_events(rows))
    assert job.state("applyInPandasWithState").count() == 4
