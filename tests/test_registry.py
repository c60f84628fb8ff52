"""The compacted key registry is bucketed, sorted and partition-pruned by month, and is never shuffled."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from marketlake.landing.registry import PERIOD_EXPR
from marketlake.plans.ingest import land_records
from marketlake.plans.lake import Lake
from marketlake.plans.repair import compact_key_registry, repair_store
from marketlake.queries.landing import land_raw_records
from marketlake.queries.workspace import create_lake_with_history
from marketlake.session import materialize
from marketlake.sources.dataset import Dataset
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    column,
    make_input_df,
    make_raw_row,
)
from tests.support.plain_landing import record_id
from tests.test_landing import COIN, records, collect_statuses


@pytest.fixture(scope="module")
def consolidated(spark, data_dir) -> Lake:
    lake = create_lake_with_history(Dataset(spark, data_dir))
    compact_key_registry(lake.raw)
    return lake


def test_only_batch_side_is_shuffled_when_too_large_to_broadcast(
    consolidated, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    candles_df = consolidated.raw.records().filter(
        "entity = 'coins_ohlc' AND observed_at < '2024-03-01'"
    )
    batch_keys_df = materialize(
        candles_df.selectExpr(
            "id", "source", "entity", f"{PERIOD_EXPR} AS period"
        ).distinct(),
        "ids",
    )
    matches_df = consolidated.raw.traces_of(batch_keys_df)
    matches_df.explain("formatted")
    plan = capsys.readouterr().out

    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and re.search("PartitionFilters.*2024-02", plan)
    )
    assert re.findall(
        r"(?m)^\(\d+\) Exchange\nInput \[\d+]: \[(.*)]", plan
    ) == re.findall(r"Right keys.*\[(.*)]", plan)
    assert set(column(matches_df, "id")) == set(
        column(batch_keys_df.join(consolidated.raw.keys(), "id"), "id")
    )


def test_each_partition_has_one_sorted_file_per_bucket(consolidated):
    registry = consolidated.raw.key_table
    files = [
        Path(urlparse(path).path)
        for path in registry.read([registry.last_replacement]).inputFiles()
    ]
    assert len(
        {(file.parent, re.search(r"_(\d+)\.", file.name)[1]) for file in files}
    ) == len(files)
    for ids in (pq.ParquetFile(file).read()["id"].to_pylist() for file in files):
        assert ids == sorted(ids)


def test_compaction_does_not_change_landing_results(spark, data_dir, consolidated):
    batch_df = Dataset(spark, data_dir)["extracted_records"]
    assert_same_rows(
        land_records(consolidated, batch_df).drop("write_id"),
        land_raw_records(spark, data_dir),
    )

    keys_df = consolidated.raw.keys()
    compact_key_registry(consolidated.raw)
    assert_same_rows(consolidated.raw.keys(), keys_df)
    assert "inserted" not in collect_statuses(
        land_records(Lake(spark, consolidated.root), batch_df)
    )


def test_repair_assigns_month_partition_only_when_id_matches_record(spark, lake):
    defaults = {
        "source": "aggregator",
        "entity": "coins_list",
        "payload": COIN,
        "source_record_id": "awk",
    }
    overrides = [{"observed_at": parse_utc(f"2020-0{month}-01")} for month in (1, 2, 3)]
    rows = [
        make_raw_row(**defaults, **override, id=record_id(defaults | override))
        for override in overrides
    ]
    rows[2]["observed_at"] = parse_utc("1999-01-01")
    lake.raw.adopt(make_input_df(spark, "raw_records", rows))
    repair_store(lake)

    assert sorted(column(lake.raw.key_table.read(), "period")) == [
        "2020-01",
        "2020-02",
        "any",
        "any",
    ]
    assert (
        collect_statuses(land_records(lake, records(spark, *overrides)))
        == ["skipped"] * 3
    )


def test_empty_registry_can_be_compacted(spark, lake):
    compact_key_registry(lake.raw)
    assert collect_statuses(land_records(lake, records(spark, {}, {}))) == [
        "inserted",
        "skipped",
    ]
