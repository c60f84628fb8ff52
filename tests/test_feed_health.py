"""Tests that hourly windows are finalized exactly once, late records are quarantined and state stays bounded."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from marketlake.streaming.health import FeedHealth
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    column,
    collect_dicts,
    make_input_df,
    make_raw_row,
)

START = parse_utc("2024-03-01")


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


def landing(
    extracted_minute: float, loaded_minute: float, entity: str = "notes", **overrides
) -> dict:
    offsets = {"extracted_at": extracted_minute, "loaded_at": loaded_minute}
    return make_raw_row(
        "desk",
        entity,
        {},
        **{name: START + timedelta(minutes=offsets[name]) for name in offsets},
        **overrides,
    )


def get_extraction_hour(row: dict):
    return row["extracted_at"].replace(minute=0, second=0, microsecond=0)


def is_late(row: dict) -> bool:
    return row["loaded_at"] >= get_extraction_hour(row) + timedelta(hours=2)


def distinct(rows: list[dict]) -> list[dict]:
    return list({(row["id"], row["loaded_at"]): row for row in rows}.values())


def reference_report(rows: list[dict]) -> list[dict]:
    rows_by_window = defaultdict(list)
    for row in distinct(rows):
        rows_by_window[row["source"], row["entity"], get_extraction_hour(row)].append(
            row
        )
    report = []
    for (source, entity, hour_start), window_rows in rows_by_window.items():
        on_time_rows = [row for row in window_rows if not is_late(row)]
        delays = [
            (row["loaded_at"] - row["extracted_at"]).total_seconds()
            for row in on_time_rows
        ]
        report.append(
            {
                "source": source,
                "entity": entity,
                "hour_start": hour_start,
                "on_time_count": len(on_time_rows),
            }
            | {"invalid_count": sum(not row["is_valid"] for row in on_time_rows)}
            | {
                "max_delay_seconds": max(delays, default=None),
                "late_count": len(window_rows) - len(on_time_rows),
            }
        )
    return report


def test_stream_matches_batch_with_bounded_state_across_micro_batches_and_crash(
    spark, deliver
):
    rng, rows = random.Random(1), []
    for i in range(600):
        extracted_minute = 15 * rng.randrange(200)
        loaded_minute = extracted_minute + rng.choice(
            [-90, 0, 15, 60, 105, 120, 120 - 1 / 60e6, 900]
        )
        rows.append(
            landing(
                extracted_minute,
                min(loaded_minute, 3_000),
                rng.choice("ab"),
                is_valid=i % 7 > 0,
            )
        )
    rows += rng.sample(rows, 200) + [
        row | {"loaded_at": row["loaded_at"] - timedelta(minutes=15)}
        for row in rows[:50]
    ]
    rng.shuffle(rows)
    rows.sort(key=lambda row: row["loaded_at"])

    first_run_windows = collect_dicts(deliver(FeedHealth, rows[:301]).results.read())
    job = deliver(FeedHealth, rows[300:], crash=True)

    expected = reference_report(rows)
    assert_same_rows(job.report(), expected)
    closed_windows = collect_dicts(job.results.read())
    assert first_run_windows and all(
        closed_windows.count(window) == 1 for window in first_run_windows
    )
    assert max(window["hour_start"] for window in closed_windows) == START + timedelta(
        hours=48
    )
    late_df = make_input_df(spark, "raw_records", list(filter(is_late, distinct(rows))))
    assert_same_rows(job.quarantine.read().select(late_df.columns), late_df)

    open_windows = [
        window
        for window in expected
        if window["hour_start"] > START + timedelta(hours=48)
    ]
    assert job.state("stateStoreSave").count() == len(open_windows) == 2
    assert job.state("dedupeWithinWatermark").count() == sum(
        window["on_time_count"] for window in open_windows
    )


@pytest.mark.parametrize(
    "disorder_minutes, reasons",
    [(0, ["hour_closed", "loaded_late"]), (30, ["loaded_late"])],
)
def test_out_of_order_record_is_counted_or_quarantined(
    deliver, disorder_minutes, reasons
):
    options = {"disorder_seconds": 60 * disorder_minutes}
    deliver(FeedHealth, [landing(0, 10), landing(0, 120)], **options)
    job = deliver(
        FeedHealth, [landing(1, 119), landing(61, 62), landing(0, 120)], **options
    )

    assert sorted(column(job.quarantine.read(), "reason")) == reasons
    assert column(job.report(), "sum(on_time_count + late_count)") == [4]
    assert column(job.results.read(), "on_time_count") == [1] * (disorder_minutes == 0)


def test_empty_input_produces_empty_report(deliver):
    assert deliver(FeedHealth, []).report().isEmpty()
