"""Unpaired polls are reported once, late polls are quarantined, and expired join state is evicted."""

import random
from datetime import timedelta

import pytest

from marketlake.streaming.unpaired import UnpairedPolls
from tests.support.frames import parse_utc, column


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


def poll(
    response_id: int, run_id: int, entity: str, offset_seconds: float, **overrides
) -> dict:
    identifiers = {
        "response_id": response_id,
        "run_id": run_id,
        "entity": entity,
        "exchange_id": "desk",
        "symbol": "A/B",
    }
    return (
        identifiers
        | {
            "fetched_at": parse_utc("2024-03-01") + timedelta(seconds=offset_seconds),
            "body": "{}",
        }
        | overrides
    )


def reference_unpaired_ids(polls: list[dict]) -> list[int]:
    def are_paired(left: dict, right: dict) -> bool:
        within_tolerance = abs(left["fetched_at"] - right["fetched_at"]) <= timedelta(
            seconds=60
        )
        return (
            within_tolerance
            and left["entity"] != right["entity"]
            and all(left[key] == right[key] for key in ("run_id", "symbol"))
        )

    successful_polls = [row for row in polls if row["body"] is not None]
    return sorted(
        {
            row["response_id"]
            for row in successful_polls
            if not any(are_paired(row, other) for other in successful_polls)
        }
    )


def test_micro_batches_match_batch_result_after_crash_with_bounded_state(deliver):
    rng, polls = random.Random(6), []
    for response_id in range(500):
        run_id = rng.randrange(60)
        entity = rng.choice(["ticker", "order_book"])
        offset_seconds = 45 * run_id + rng.choice(
            [0, 0.0004, 1, 60, 60.0004, 60.000401, 100]
        )
        polls.append(
            poll(
                response_id,
                run_id,
                entity,
                offset_seconds,
                symbol=rng.choice("AAB"),
                body="{}" if response_id % 5 else None,
            )
        )
    polls = sorted(polls + rng.sample(polls, 150), key=lambda row: row["fetched_at"])

    deliver(UnpairedPolls, polls[:301])
    job = deliver(UnpairedPolls, polls[300:], crash=True)

    assert sorted(column(job.report(), "response_id")) == reference_unpaired_ids(polls)
    assert job.quarantine.read().isEmpty()
    assert polls[-1]["fetched_at"] - min(column(job.held(), "fetched_at")) < timedelta(
        seconds=121
    )


def test_idle_join_side_does_not_stall_watermark_and_late_polls_are_quarantined(
    deliver,
):
    tickers = [
        poll(1, 1, "ticker", 0),
        poll(2, 2, "ticker", 950),
        poll(3, 3, "ticker", 1_000.0009),
    ]
    assert column(deliver(UnpairedPolls, tickers).results.read(), "response_id") == [1]

    # The watermark is at exactly 940 seconds because Spark tracks it with millisecond precision.
    books = [
        poll(4, 1, "order_book", 1),
        poll(5, 9, "order_book", 940),
        poll(6, 2, "order_book", 940.000001),
    ]
    job = deliver(UnpairedPolls, books * 2)
    assert sorted(column(job.quarantine.read(), "response_id")) == [4, 5]
    assert sorted(column(job.report(), "response_id")) == [1, 3]


def test_empty_input_produces_empty_report(deliver):
    assert deliver(UnpairedPolls, []).report().isEmpty()
