"""Tests that change sets are exact multiset diffs, skip unchanged partitions and reproduce the new snapshot."""

import random
from collections import Counter

import pytest

from marketlake.errors import ConfigurationError
from marketlake.models.catalog import CATALOG
from marketlake.operators.diff import (
    apply_changes,
    compute_change_set,
    find_changed_partitions,
)
from marketlake.plans.change_feed import list_changes, publish_changes
from marketlake.sources.dataset import Dataset
from marketlake.storage import WHOLE, local_frame
from tests.support.frames import assert_same_rows, parse_utc, column, make_input_df
from tests.support.scans import rows_shuffled
from tests.test_warehouse import make_candle_row

SCHEMA = "k STRING, a INT, b INT"


def collect_changes(df) -> Counter:
    return Counter(
        (row.change, row.old, row.new, tuple(row.changed_columns or ()))
        for row in df.collect()
    )


def test_keyless_diff_preserves_duplicate_counts(spark):
    rng = random.Random(5)
    old, new = (
        [(rng.choice("xyz"), *rng.choices([1, 2, None], k=2)) for _ in range(200)]
        for _ in range(2)
    )
    snapshots = [local_frame(spark, rows, SCHEMA) for rows in (old, new)]
    changes_df = compute_change_set(*snapshots, [], "k")

    expected = Counter(
        ("removed", row, None, ()) for row in (Counter(old) - Counter(new)).elements()
    )
    expected += Counter(
        ("added", None, row, ()) for row in (Counter(new) - Counter(old)).elements()
    )
    assert collect_changes(changes_df) == expected
    assert_same_rows(apply_changes(snapshots[0], changes_df), snapshots[1])
    with pytest.raises(ConfigurationError, match="another state"):
        apply_changes(snapshots[0].distinct(), changes_df)


def test_keyed_diff_reports_changed_columns_and_is_null_safe(spark):
    old_df = local_frame(
        spark, [(None, 1, None), ("same", None, 1), ("gone", 1, 1), ("b", 1, 1)], SCHEMA
    )
    new_df = local_frame(
        spark,
        [(None, None, 1), ("same", None, 1), ("come", None, None), ("b", 1, 2)],
        SCHEMA,
    )
    assert set(
        collect_changes(compute_change_set(old_df, new_df, ["k"], "coalesce(k, '-')"))
    ) == {
        ("changed", (None, 1, None), (None, None, 1), ("a", "b")),
        ("changed", ("b", 1, 1), ("b", 1, 2), ("b",)),
        ("removed", ("gone", 1, 1), None, ()),
        ("added", None, ("come", None, None), ()),
    }
    assert compute_change_set(old_df.limit(0), new_df.limit(0), ["k"], WHOLE).isEmpty()


def test_checksum_detects_microsecond_difference(spark):
    old, new = (
        local_frame(
            spark, [(parse_utc(f"2024-03-01T00:00:00.00000{n}"),)], "at TIMESTAMP"
        )
        for n in (1, 2)
    )
    assert (
        find_changed_partitions(old, new, WHOLE),
        find_changed_partitions(old, old, WHOLE),
    ) == (["all"], [])


def test_unchanged_partitions_are_not_shuffled(spark):
    old_df = spark.range(100_000, numPartitions=4).selectExpr("id", "0 AS value")
    new_df = spark.range(100_000, numPartitions=5).selectExpr(
        "id", "int(id = 4321) AS value"
    )
    shuffled_before = rows_shuffled(spark)
    assert column(
        compute_change_set(old_df, new_df, ["id"], "string(id DIV 1000)"), "new.id"
    ) == [4321]
    # Each diff direction shuffles the changed partition of both snapshots,
    # and the checksums add one row per task and partition.
    assert rows_shuffled(spark) - shuffled_before < 4 * 1_000 + 300


def test_published_changes_reproduce_new_marts_without_duplicates(
    spark, data_dir, lake
):
    extra_rows = [
        make_candle_row("2020-01-01", 5, "2024-03-01"),
        make_candle_row("2020-01-01", 5, "2024-03-30", days=90),
    ]
    raw_df = Dataset(spark, data_dir)["raw_records"].unionByName(
        make_input_df(spark, "raw_records", extra_rows)
    )
    watermarks = ("2024-03-29", "2024-04-03")
    marts = ["mart_coin_ohlc_daily", "mart_order_book_snapshots"]
    publish_changes(lake.warehouse, raw_df, *watermarks, marts[:1])
    published = publish_changes(lake.warehouse, raw_df, *watermarks, marts)

    assert set(column(list_changes(published), "change")) == {
        "added",
        "removed",
        "changed",
    }
    for mart in marts:
        old, new = (
            CATALOG.evaluate(
                mart, {"raw_records": raw_df.filter(f"loaded_at < '{ts}'")}
            )
            for ts in watermarks
        )
        assert_same_rows(apply_changes(old, published[mart]), new)
    for invalid_args in (watermarks[::-1], (*watermarks, ["mart_internal_assets"])):
        with pytest.raises(ConfigurationError):
            publish_changes(lake.warehouse, raw_df, *invalid_args)
