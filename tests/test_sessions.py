"""Sessionization does not depend on the order in which polls arrive."""

import random
from datetime import timedelta

import pytest

from marketlake.errors import ConfigurationError
from marketlake.operators.sessions import merge_sessions
from marketlake.streaming.sessions import PollSessions
from tests.support.frames import assert_same_rows, parse_utc, column

MIDNIGHT = parse_utc("2024-04-01")


def poll(
    response_id: int,
    offset_seconds: float,
    symbol: str = "A",
    entity: str = "ticker",
    body: str | None = "{}",
) -> dict:
    fields = {"exchange_id": "xa", "symbol": symbol, "entity": entity, "body": body}
    return fields | {
        "response_id": response_id,
        "run_id": 1,
        "fetched_at": MIDNIGHT + timedelta(seconds=offset_seconds),
    }


def reference_sessions(polls: list[dict]) -> list[dict]:
    sessions = []
    polls_by_id = {row["response_id"]: row for row in polls}
    for row in sorted(
        polls_by_id.values(), key=lambda row: (row["symbol"], row["fetched_at"])
    ):
        session = sessions[-1] if sessions else {}
        if session.get("symbol") != row["symbol"] or row["fetched_at"] - session[
            "session_end"
        ] > timedelta(minutes=2):
            session = {
                "exchange_id": "xa",
                "symbol": row["symbol"],
                "session_start": row["fetched_at"],
            }
            sessions.append(
                session := session
                | dict.fromkeys(["poll_count", "book_count", "failed_count"], 0)
            )
        session["session_end"] = row["fetched_at"]
        session["poll_count"] += 1
        session["book_count"] += row["entity"] == "order_book"
        session["failed_count"] += row["body"] is None
    return sessions


def test_late_poll_merges_sessions_across_midnight(deliver):
    assert deliver(PollSessions, []).sessions.read().isEmpty()
    isolated_polls = [poll(1, -120), poll(2, 120), poll(3, 240.000001), poll(4, 10**7)]
    assert deliver(PollSessions, isolated_polls).sessions.read().count() == 4

    job = deliver(
        PollSessions,
        [poll(5, 0, entity="order_book", body=None), isolated_polls[0]],
        crash=True,
    )
    counts = column(
        job.sessions.read().orderBy("session_start"),
        "array(poll_count, book_count, failed_count)",
    )
    assert counts == [[3, 1, 1], [1, 0, 0], [1, 0, 0]]


def test_out_of_order_polls_match_batch_result(deliver):
    rng = random.Random(3)
    polls = [
        poll(
            n,
            60 * rng.randrange(-400, 400),
            rng.choice("AAAab"),
            *rng.choice([("ticker", ""), ("order_book", None)]),
        )
        for n in range(900)
    ]
    polls += [poll(5_000 + n, 120 * n, "long") for n in range(-1_000, 1_000)] + polls[
        :200
    ]
    rng.shuffle(polls)
    for batch_idx in range(3):
        job = deliver(PollSessions, polls[batch_idx::3])
        job.compact()
    assert_same_rows(job.sessions.read(), reference_sessions(polls))


def test_session_gap_must_be_positive(spark):
    with pytest.raises(ConfigurationError):
        merge_sessions(spark.range(1), [], 0, [])
