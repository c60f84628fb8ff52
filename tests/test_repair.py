"""Repair keeps the earliest copy of each record, quarantines duplicates, and is safe to interrupt and rerun."""

import pytest

from marketlake.plans.ingest import land_records
from marketlake.plans.lake import Lake
from marketlake.plans.refresh import rebuild_affected_marts
from marketlake.plans.repair import repair_store
from marketlake.quality.store import find_registry_inconsistencies
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    column,
    make_input_df,
    generate_incompressible_text,
    make_raw_row,
)
from tests.support.plain_landing import record_id
from tests.support.scans import bytes_shuffled
from tests.test_landing import COIN, records, collect_statuses

PLATFORM = {
    "source": "aggregator",
    "entity": "asset_platforms_list",
    "payload": COIN,
    "source_record_id": "awk",
}


@pytest.mark.parametrize(
    "stopped_at", [None, ("key_table", "replace"), ("record_table", "replace")]
)
def test_repair_gives_same_result_after_interruption(
    spark, tmp_path, monkeypatch, stopped_at
):
    original = make_raw_row(**PLATFORM, id=record_id(PLATFORM))
    duplicate = original | {"loaded_at": parse_utc("2024-03-20"), "batch_id": "later"}
    unregistered = make_raw_row("desk", "notes", {})
    keys = [
        {"id": key, "first_seen_at": parse_utc("2024-01-01")}
        for key in (original["id"], "orphan")
    ]

    def open_lake() -> Lake:
        history_df = make_input_df(
            spark, "raw_records", [duplicate, original, original, unregistered]
        )
        return Lake(
            spark,
            tmp_path,
            base_records=history_df,
            base_keys=make_input_df(spark, "raw_record_keys", keys),
        )

    lake = open_lake()
    land_records(lake, records(spark, {}))
    if stopped_at:
        monkeypatch.setattr(getattr(lake.raw, stopped_at[0]), stopped_at[1], None)
        with pytest.raises(TypeError):
            repair_store(lake)
        assert open_lake().raw.records().count() == 5
    result = repair_store(open_lake())
    store = open_lake().raw

    assert_same_rows(
        result.quarantined, make_input_df(spark, "raw_records", [duplicate, original])
    )
    assert column(result.keys_without_rows, "id") == ["orphan"]
    assert column(
        find_registry_inconsistencies(store.records(), store.keys()), "id"
    ) == ["orphan"]
    assert (store.records().count(), store.keys().count()) == (3, 4)

    repair_store(lake := open_lake())
    assert lake.raw.records().inputFiles() == store.records().inputFiles()
    assert list(rebuild_affected_marts(lake).marts) == ["mart_coins"]
    assert (
        collect_statuses(
            land_records(lake, records(spark, {}, {"entity": PLATFORM["entity"]}))
        )
        == ["skipped"] * 2
    )


def test_unique_records_are_shuffled_only_for_rewrite(spark, lake):
    rows = [
        make_raw_row(
            "desk",
            "notes",
            {"note": generate_incompressible_text(i, 20_000)},
            id=f"note-{i}",
        )
        for i in range(50)
    ]
    duplicate = rows[0] | {"loaded_at": parse_utc("2030-01-01"), "batch_id": "later"}
    lake.raw.adopt(make_input_df(spark, "raw_records", [duplicate, *rows]))
    lake.raw.recover()

    bytes_before = bytes_shuffled(spark)
    result = repair_store(lake)
    assert bytes_shuffled(spark) - bytes_before < 1.5 * 50 * 20_000
    assert_same_rows(
        result.quarantined, make_input_df(spark, "raw_records", [duplicate])
    )
    assert_same_rows(lake.raw.records(), make_input_df(spark, "raw_records", rows))
