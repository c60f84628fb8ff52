"""Tests that the overlap join emits each pair once, avoids nested loop joins and handles long intervals efficiently."""

import random
import re
from collections import Counter
from datetime import timedelta

from marketlake.operators import intervals
from marketlake.operators.intervals import overlap_join
from marketlake.operators.periods import SECONDS_PER_HOUR
from marketlake.quality.runs import (
    CaptureSchedule,
    check_schedule,
    match_runs_to_gaps,
    get_source_runs,
)
from marketlake.storage import local_frame
from tests.support.frames import parse_utc, column, collect_dicts, make_input_df

EPOCH = parse_utc("1970-01-01")


def make_intervals_df(spark, name: str, rows: list[tuple]):
    timestamp_rows = [
        (key, *(x if x is None else EPOCH + timedelta(microseconds=x) for x in bounds))
        for key, *bounds in rows
    ]
    indexed_rows = [(i, *row) for i, row in enumerate(timestamp_rows)]
    return local_frame(
        spark,
        indexed_rows,
        f"{name} INT, key STRING, {name}_from TIMESTAMP, {name}_to TIMESTAMP",
    )


def run_overlap_join(spark, left: list[tuple], right: list[tuple]):
    interval_cols = ("a_from", "a_to"), ("b_from", "b_to")
    return overlap_join(
        make_intervals_df(spark, "a", left),
        make_intervals_df(spark, "b", right),
        *interval_cols,
        ["key"],
    )


def run(
    name: str, start_time: str, end_time: str, failed: int = 0, **overrides
) -> dict:
    timestamps = {
        "started_at": parse_utc(f"2024-03-01T{start_time}"),
        "ended_at": parse_utc(f"2024-03-01T{end_time}"),
    }
    return (
        {
            "batch_id": name,
            "source": "aggregator",
            "entity": "global",
            "failed_count": failed,
        }
        | timestamps
        | overrides
    )


def test_overlap_join_matches_brute_force_across_time_scales(spark, capsys):
    rng = random.Random(4)

    def make_random_interval() -> tuple:
        unit = 2 ** rng.choice([0, 19, 20, 22, 31, 44])
        start = rng.randint(-9, 9) * unit
        return (
            rng.choice(["k", "k", "m", None]),
            start,
            rng.choice([None, *(start + n * unit for n in range(-1, 6))]),
        )

    left, right = ([make_random_interval() for _ in range(500)] for _ in range(2))
    expected = Counter(
        (a, b, min(a_to, b_to) - max(a_from, b_from))
        for a, (a_key, a_from, a_to) in enumerate(left)
        for b, (b_key, b_from, b_to) in enumerate(right)
        if None not in (a_key, a_to, b_to) and a_key == b_key
        if a_from <= a_to and b_from <= b_to and a_from < b_to and b_from < a_to
    )
    pairs_df = run_overlap_join(spark, left, right)
    assert (
        Counter(map(tuple, pairs_df.select("a", "b", "overlap_micros").collect()))
        == expected
    )
    pairs_df.explain()
    assert not re.search("NestedLoop|Cartesian", capsys.readouterr().out)
    assert (
        run_overlap_join(spark, left, []).isEmpty()
        and run_overlap_join(spark, [], right).isEmpty()
    )


def test_long_interval_does_not_explode_rows_or_join_candidates(spark, monkeypatch):
    binned_dfs = []
    original_placed = intervals._placed
    monkeypatch.setattr(
        intervals,
        "_placed",
        lambda *args: binned_dfs.append(original_placed(*args)) or binned_dfs[-1],
    )
    rows = [("k", n * 10**7, n * 10**7 + 10**6) for n in range(2_000)] + [
        ("k", -1, 100 * 365 * 86_400 * 10**6)
    ]

    assert run_overlap_join(spark, rows, rows).count() == 3 * 2_000 + 1
    # Allow five cells per interval: two on each side's fine grid and one on the coarse grid.
    assert all(df.count() <= 5 * len(rows) for df in binned_dfs)
    assert binned_dfs[0].join(binned_dfs[1], ["_grid", "_cell"]).count() <= 2 * (
        3 * 2_000 + 1
    )


def test_gaps_are_matched_to_overlapping_runs(spark):
    gap_hours = [("awk", 4, 12), ("bwk", 4, 12), ("awk", 16, 23)]
    rows = [
        (coin, *(parse_utc(f"2024-03-01T{hour:02}:00") for hour in bounds))
        for coin, *bounds in gap_hours
    ]
    runs = [
        *[run("b", "03:00", "05:00", failed=1)] * 2,
        run("B", "11:00", "13:00", failed=2),
        run("a", "06:00", "06:00:00.5", failed=1),
        run("backwards", "07:00", "01:00"),
        run("touching", "12:00", "16:00", failed=1),
        run("foreign", "00:00", "23:00", source="desk"),
    ]
    gaps_df = local_frame(
        spark, rows, "coin STRING, gap_after TIMESTAMP, gap_before TIMESTAMP"
    )
    matched_df = match_runs_to_gaps(
        gaps_df,
        get_source_runs(make_input_df(spark, "entity_runs", runs), "aggregator"),
    )
    actual = [
        tuple(row.values())[3:]
        for row in collect_dicts(matched_df.orderBy("gap_after"))
    ]
    assert actual == [(4, 3, 7_200.5, "B"), (4, 3, 7_200.5, "B"), (0, 0, 0.0, None)]


def test_check_schedule_reports_status_and_consecutive_missed_or_failed_slots(spark):
    runs = [
        run("opens", "00:15", "00:16", entity="news"),
        run("a", "01:20", "01:30", failed=1),
        *[run("b", "03:14:59", "03:15:01.5")] * 2,
        run("c", "02:15", "02:16", failed=1),
        run("closes", "03:15", "03:15", entity="news"),
    ]

    def run_schedule_check(rows: list[dict]):
        return check_schedule(
            get_source_runs(make_input_df(spark, "entity_runs", rows), "aggregator"),
            [CaptureSchedule("global", SECONDS_PER_HOUR, 900)],
        )

    result_df = run_schedule_check(runs).orderBy("due_at")
    assert column(result_df, "hour(due_at)") == [0, 1, 2, 3]
    assert [tuple(row.values())[2:] for row in collect_dicts(result_df)] == [
        (0, 0, "missed", None, 1),
        (1, 1, "failed", None, 2),
        (2, 1, "ok", 3_601.5, 0),
        (0, 0, "missed", None, 1),
    ]
    assert run_schedule_check([]).isEmpty()
