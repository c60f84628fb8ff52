"""Sweep-line interval operators match brute-force references without materializing overlapping pairs."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from marketlake.operators.sweep import merge_intervals, with_overlap_totals
from marketlake.quality.incidents import find_incidents
from marketlake.storage import local_frame
from tests.support.frames import parse_utc, column, collect_dicts, make_input_df

INTERVAL_COLUMNS = ("opens", "closes")


@pytest.fixture(autouse=True)
def many_slices(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def timestamp_at_minute(minute: int | None):
    return (
        None
        if minute is None
        else parse_utc("1969-12-31T22:00") + timedelta(minutes=minute)
    )


def generate_random_intervals(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for start in rng.choices(range(300), k=400):
        end = rng.choice([None, *(start + length for length in (-1, 0, 0, 1, 2, 3, 9))])
        rows.append(
            (
                rng.choice(["hot", "hot", "cold", None]),
                timestamp_at_minute(start),
                timestamp_at_minute(end),
            )
        )
    return [*rows, *rows[:40], ("hot", None, timestamp_at_minute(5))]


def make_intervals_df(spark, rows: list[tuple]):
    return local_frame(spark, rows, "key STRING, opens TIMESTAMP, closes TIMESTAMP")


def collect_multiset(df) -> Counter:
    return Counter(tuple(row.values()) for row in collect_dicts(df))


def test_merged_intervals_match_reference(spark):
    rows = generate_random_intervals(1)
    expected = Counter()
    for key in ("hot", "cold", None):
        groups = []
        for start, end in sorted(
            (start, end)
            for row_key, start, end in rows
            if row_key == key and start and end
        ):
            if start >= end:
                continue
            if not groups or start > max(prev_end for _, prev_end in groups[-1]):
                groups.append([])
            groups[-1].append((start, end))
        for group in groups:
            peak_concurrency = max(
                sum(start <= instant < end for start, end in group)
                for instant, _ in group
            )
            expected[
                key,
                group[0][0],
                max(end for _, end in group),
                len(group),
                peak_concurrency,
            ] += 1

    assert (
        collect_multiset(
            merge_intervals(make_intervals_df(spark, rows), INTERVAL_COLUMNS, ["key"])
        )
        == expected
    )


def test_overlap_totals_match_nested_loop_join(spark):
    def is_valid_interval(key, start, end) -> bool:
        return None not in (key, start, end) and start <= end

    left = generate_random_intervals(2)
    right = generate_random_intervals(3)
    expected = Counter()
    for key, start, end in left:
        overlap_seconds = [
            (min(end, right_end) - max(start, right_start)).total_seconds()
            for right_key, right_start, right_end in right
            if is_valid_interval(key, start, end)
            and is_valid_interval(right_key, right_start, right_end)
            if key == right_key and start < right_end and right_start < end
        ]
        expected[key, start, end, len(overlap_seconds), sum(overlap_seconds)] += 1

    assert (
        collect_multiset(
            with_overlap_totals(
                make_intervals_df(spark, left),
                make_intervals_df(spark, right),
                INTERVAL_COLUMNS,
                INTERVAL_COLUMNS,
                ["key"],
            )
        )
        == expected
    )


def test_counts_ten_billion_overlaps_on_hot_key_without_materializing_pairs(spark):
    num_rows = 100_000
    df = spark.range(num_rows).selectExpr(
        "'hot' AS key",
        "timestamp_seconds(1700000000 + id) AS opens",
        "timestamp_seconds(1800000000 + id) AS closes",
    )
    assert column(
        with_overlap_totals(df, df, INTERVAL_COLUMNS, INTERVAL_COLUMNS, ["key"]),
        "sum(overlap_count)",
    ) == [num_rows * num_rows]


def test_overlapping_entity_outages_merge_into_one_incident(spark):
    run_log = [
        ("quotes", 0, 10, 1),
        ("quotes", 15, 20, 1),
        ("books", 22, 25, 1),
        ("quotes", 28, 30, 0),
        ("books", 35, 40, 0),
        ("books", 50, 60, 1),
        ("books", 55, 60, 0),
        ("quotes", 90, 70, 1),
    ]
    runs = [
        {
            "batch_id": str(i),
            "source": "desk",
            "entity": entity,
            "failed_count": failed_count,
        }
        | {
            "started_at": timestamp_at_minute(start),
            "ended_at": timestamp_at_minute(end),
        }
        for i, (entity, start, end, failed_count) in enumerate(run_log)
    ]
    assert collect_multiset(
        find_incidents(make_input_df(spark, "entity_runs", runs * 2))
    ) == {
        (
            "desk",
            timestamp_at_minute(10),
            timestamp_at_minute(40),
            30 * 60,
            2,
            2,
            4,
            (5 + 3 + 2 + 5) * 60,
        ): 1,
        ("desk", timestamp_at_minute(90), None, 0, 1, 1, 0, 0): 1,
    }


def test_empty_input_produces_no_incidents(spark):
    assert find_incidents(make_input_df(spark, "entity_runs", [])).isEmpty()
