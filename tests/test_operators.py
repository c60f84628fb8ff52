"""Check operators against brute-force results on random data with ties, nulls and partition boundaries."""

import math
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby, pairwise
from random import Random

import pytest

from marketlake.operators.asof import asof_join, band_join, join_effective_dated
from marketlake.operators.candles import aggregate_candles
from marketlake.operators.graph import connected_components, shortest_path_products
from marketlake.operators.grouping import exact_quantile
from marketlake.operators.history import (
    gaps,
    with_sequence_context,
    summarize_changes,
    build_scd2_periods,
)
from marketlake.operators.latest import earliest_by, latest_by
from marketlake.operators.periods import collect_periods
from marketlake.operators.smoothing import with_exponential_moving_averages
from marketlake.storage import local_frame
from tests.support.frames import assert_same_rows, parse_utc, column, collect_dicts

EVENTS_SCHEMA = "k STRING, t TIMESTAMP, v INT"


def events(seed: int, count: int = 120, seconds: int = 600) -> list[tuple]:
    """Generate time-ordered rows for each key, with unique timestamps on both sides of the Unix epoch."""
    rng = Random(seed)
    start = parse_utc("1969-12-31T23:55:00")
    return [
        (key, start + timedelta(seconds=second), rng.choice([1, 1, 1, 2, None]))
        for key in ("a", "b", None)
        for second in sorted(rng.sample(range(seconds), count))
    ]


def group_by_key(rows: list[tuple]) -> dict:
    return {
        key: [row[1:] for row in group]
        for key, group in groupby(rows, key=lambda row: row[0])
    }


@pytest.fixture(params=[2, 50])
def slices(request, settings):
    """Configure Spark to split series into either a few large partitions or many with only a row or two."""
    settings(
        {
            "spark.sql.shuffle.partitions": str(request.param),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_null_keys_group_together_and_null_sorts_last(spark):
    df = local_frame(
        spark,
        [(None, 1), (None, None), ("a", 2), ("a", 3), ("a", 3)],
        "k STRING, n INT",
    )

    assert_same_rows(
        latest_by(df, ["k"], ["n"]), [{"k": None, "n": None}, {"k": "a", "n": 3}]
    )
    assert_same_rows(
        earliest_by(df, ["k"], ["n"]), [{"k": None, "n": 1}, {"k": "a", "n": 2}]
    )


@pytest.mark.parametrize("skip_nulls, ends", [(False, (None, None)), (True, (5, 3))])
def test_candle_open_and_close_respect_skip_nulls(spark, skip_nulls, ends):
    ticks_df = local_frame(spark, enumerate([None, 5, 9, 3, None]), "t INT, p INT")
    (candle,) = aggregate_candles(
        ticks_df, [], "t", ["p"] * 4, skip_nulls=skip_nulls
    ).collect()
    assert tuple(candle) == (ends[0], 9, 3, ends[1])


def test_detects_gaps(spark):
    rows = events(1)
    expected = [
        {
            "k": key,
            "gap_after": start,
            "gap_before": end,
            "missing": math.ceil((end - start).seconds / 5) - 1,
        }
        for key, series in group_by_key(rows).items()
        for (start, _), (end, _) in pairwise(series)
        if (end - start).seconds > 5
    ]
    assert_same_rows(
        gaps(local_frame(spark, rows, EVENTS_SCHEMA), ["k"], "t", 5), expected
    )


def test_counts_changes_across_partitions(spark, slices):
    rows = [row for row in events(2) if row[2] is not None]
    expected = []
    for key, series in group_by_key(rows).items():
        change_times = [
            t for (_, previous), (t, current) in pairwise(series) if previous != current
        ]
        expected.append(
            {
                "k": key,
                "version_count": len(series),
                "change_count": len(change_times),
                "first_value": series[0][1],
                "last_value": series[-1][1],
                "min_value": 1,
                "max_value": 2,
                "last_changed_at": change_times[-1],
            }
        )
    assert_same_rows(
        summarize_changes(local_frame(spark, rows, EVENTS_SCHEMA), ["k"], ["t"], "v"),
        expected,
    )


def test_merges_scd2_periods_across_partitions(spark, slices):
    rows, expected = events(3), []
    for key, series in group_by_key(rows).items():
        run_starts = [
            next(run) for _, run in groupby(series, key=lambda entry: entry[1])
        ]
        for version, ((start, value), (end, _)) in enumerate(
            pairwise([*run_starts, (None, None)]), start=1
        ):
            period = {"valid_from": start, "valid_to": end, "is_current": end is None}
            expected.append({"k": key, "version": version, "v": value} | period)
    assert_same_rows(
        build_scd2_periods(local_frame(spark, rows, EVENTS_SCHEMA), ["k"], "t", ["v"]),
        expected,
    )


def test_asof_join(spark, slices):
    left = [*events(4), ("a", None, 1), ("a", None, 1)]
    right = [*events(5), ("a", None, 7)]
    expected = []
    for key, time, _ in left:
        candidates = [
            (t, v)
            for k, t, v in right
            if key and time and t and k == key and 0 <= (time - t).total_seconds() <= 3
        ]
        latest_match = candidates[-1] if candidates else (None, None)
        expected.append(
            {
                "k": key,
                "t": time,
                "found_t": latest_match[0],
                "found_v": latest_match[1],
            }
        )

    joined_df = asof_join(
        local_frame(spark, left, EVENTS_SCHEMA),
        local_frame(spark, right, EVENTS_SCHEMA),
        ["k"],
        "t",
        3,
    )
    assert_same_rows(
        joined_df.selectExpr("k", "t", "match.t AS found_t", "match.v AS found_v"),
        expected,
    )


def test_asof_join_distributes_skewed_timestamp_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    noon = parse_utc("2024-01-01T12:00:00")
    order_books = [
        ("a", noon + timedelta(seconds=second), second) for second in (-2, -1, 1)
    ]
    skewed_df = local_frame(spark, [("a", noon, 0)] * 4000, EVENTS_SCHEMA)

    joined_df = asof_join(
        skewed_df, local_frame(spark, order_books, EVENTS_SCHEMA), ["k"], "t", 3
    )

    assert joined_df.groupBy("match.v").count().collect() == [(-1, 4000)]
    partition_sizes_df = (
        spark.read.parquet(*joined_df.inputFiles()).groupBy("_slice").count()
    )
    assert partition_sizes_df.selectExpr("max(count)").first()[0] < 500


def test_band_join(spark):
    left = [row[:2] for row in events(6)]
    right = [row[:2] for row in events(7)]
    expected = [
        {"k": left_key, "a": a, "b": b}
        for left_key, a in left
        for right_key, b in right
        if left_key and left_key == right_key and abs(a - b) <= timedelta(seconds=4)
    ]
    input_dfs = local_frame(spark, left, "k STRING, a TIMESTAMP"), local_frame(
        spark, right, "k STRING, b TIMESTAMP"
    )
    assert_same_rows(band_join(*input_dfs, ["k"], "a", "b", 4), expected)


@pytest.mark.parametrize("entries", [{}, {10: 1}, {3: 1, 4: 2, 20: 3}])
def test_join_effective_dated(spark, entries):
    days = [date(2024, 1, day) for day in range(1, 32)]
    series_rows = [("RATE", days[day - 1], v) for day, v in entries.items()]
    series_df = local_frame(spark, series_rows, "series_id STRING, since DATE, v INT")
    joined_df = join_effective_dated(
        local_frame(spark, zip([*days, None]), "day DATE"), "day", series_df, "since"
    )

    effective_values = [
        max((v for since, v in entries.items() if since <= day.day), default=None)
        for day in days
    ]
    assert column(joined_df.orderBy("day"), "v") == [None, *effective_values]


def test_exponential_moving_averages_on_long_series(spark):
    rng = Random(8)
    values = [rng.uniform(1, 2) * 10 ** rng.randrange(-6, 12) for _ in range(6_000)]
    df = local_frame(
        spark,
        [("a", n, value) for n, value in enumerate(values)],
        "k STRING, n INT, v DOUBLE",
    )
    spans = {"fast": 2, "slow": 900}
    result = collect_dicts(
        with_exponential_moving_averages(df, ["k"], "n", "v", spans).orderBy("n")
    )

    for name, span in spans.items():
        expected_ema = values[0]
        for row in result:
            expected_ema += 2 / (span + 1) * (row["v"] - expected_ema)
            assert row[name] == pytest.approx(expected_ema, rel=1e-9)


@pytest.mark.parametrize("share", ["0.01", "0.5", "0.95", "1"])
def test_quantile_is_exact_with_low_accuracy_sketch(spark, share):
    rng = Random(9)
    groups = {
        "one": [4.0],
        "twenty": list(map(float, range(20))),
        "ties": [1.0] * 95 + [2.0] * 5,
    }
    groups[None] = [rng.expovariate(1) for _ in range(20_000)]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = local_frame(spark, rows, "k STRING, v DOUBLE").repartition(5)

    expected = [
        {
            "k": key,
            "quantile": sorted(values)[math.ceil(Decimal(share) * len(values)) - 1],
        }
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_quantile(df, ["k"], "v", Decimal(share), accuracy=50), expected
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(10).sample(range(300), 300)
    edges = [*pairwise(chain), *((1_000 + leaf, 1_500) for leaf in range(200))]
    edges += [
        (2_001, 2_002),
        (2_002, 2_000),
        (2_000, 2_001),
        (2_000, 2_001),
        (3_000, 3_000),
    ]
    components = dict(
        map(
            tuple,
            connected_components(local_frame(spark, edges, "a INT, b INT")).collect(),
        )
    )

    nodes = {node for edge in edges for node in edge}
    assert components == {node: node // 1_000 * 1_000 for node in nodes if node % 1_000}


def test_shortest_paths_break_ties_by_smallest_next_node(spark):
    edges = [
        ("B", "$", 2.0),
        ("A", "$", 3.0),
        ("C", "B", 5.0),
        ("C", "A", 7.0),
        ("D", "C", 0.5),
    ]
    edges += [
        ("A", "D", 9.0),
        ("$", "A", 9.0),
        ("D", "D", 9.0),
        ("X", "Y", 9.0),
        ("Y", "X", 9.0),
    ]
    paths_df = shortest_path_products(
        local_frame(spark, edges, "tail STRING, head STRING, weight DOUBLE"), "$"
    )

    assert sorted(map(tuple, paths_df.collect())) == [
        ("$", 0, None, 1.0),
        ("A", 1, "$", 3.0),
        ("B", 1, "$", 2.0),
        ("C", 2, "A", 21.0),
        ("D", 3, "C", 10.5),
    ]


def test_sequence_context_is_independent_of_partitioning(spark, slices):
    rng = Random(9)
    seconds = sorted(rng.sample(range(150), 80))
    states = rng.choices("ab", [4, 1], k=80)
    df = local_frame(spark, zip(seconds, states, strict=True), "n INT, state STRING")
    events_df = df.selectExpr("*", "string(NULL) AS k", "timestamp_seconds(n) AS t")

    expected = [
        (
            seconds[max(index - 2, 0) : index] + seconds[index + 1 : index + 3],
            len(prefix) - len(prefix.rstrip(state)),
        )
        for index, state in enumerate(states)
        for prefix in ["".join(states[: index + 1])]
    ]
    result_df = with_sequence_context(events_df, ["k"], "t", "n", "state").orderBy("n")
    assert result_df.select("neighbours", "place_in_run").collect() == expected


def test_non_contiguous_periods_select_only_matching_rows(spark):
    df = spark.range(-500, 500).selectExpr("id", "timestamp_seconds(id) AS observed_at")
    periods = collect_periods(df.filter("id % 50 = 0"), 10, margin_seconds=1)
    selected_ids = [
        row.id for row in df.filter(periods.contain("observed_at")).collect()
    ]
    assert selected_ids == [
        second for second in range(-500, 490) if second % 50 < 10 or second % 50 >= 40
    ]
