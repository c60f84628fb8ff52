import json
from pathlib import Path

import pytest

from marketlake.errors import ConfigurationError
from marketlake.landing import rules, writer
from marketlake.landing.envelopes import validate_envelopes
from marketlake.landing.registry import PERIOD_EXPR
from marketlake.landing.rules import PayloadSchema, SchemaRegistry
from marketlake.landing.store import ENVELOPE_COLUMNS
from marketlake.models.staging import COINS
from marketlake.plans.ingest import land_records
from marketlake.plans.lake import Lake
from marketlake.plans.repair import compact_key_registry
from marketlake.quality.store import revalidate_records, find_registry_inconsistencies
from marketlake.session import materialize
from marketlake.sources.dataset import Dataset
from tests.support.frames import (
    parse_utc,
    column,
    collect_dicts,
    make_input_df,
    make_raw_row,
)
from tests.support.plain_landing import record_id

COIN = {"id": "awk", "symbol": "awk", "name": "Awk"}


def records(spark, *overrides: dict):
    defaults = {
        "write_id": 1,
        "source": "aggregator",
        "entity": "coins_list",
        "source_record_id": "awk",
        "extracted_at": parse_utc("2024-04-01T10:00"),
        "payload": json.dumps(COIN),
    }
    return make_input_df(
        spark,
        "extracted_records",
        [defaults | {"record_no": n} | row for n, row in enumerate(overrides)],
    )


def collect_statuses(outcomes_df) -> list[str]:
    return column(outcomes_df.orderBy("record_no"), "status")


def test_recomputed_ids_match_stored_ids(spark, sample_dir, lake):
    report_df = revalidate_records(
        Dataset(spark, sample_dir)["raw_records"], lake.registry
    )
    assert column(report_df, "sum(wrong_id_count)") == [0]


def test_landing_writes_partitioned_envelopes_idempotently(spark, lake):
    batch_df = records(
        spark,
        {"batch_id": "given"},
        {
            "payload": json.dumps(dict(reversed(COIN.items())), indent=2),
            "extracted_at": parse_utc("2024-04-05"),
        },
        {
            "payload": '{"id": 5, "name": "Awk"}',
            "extracted_at": parse_utc("2024-04-02"),
        },
        {"source": "desk", "entity": "notes", "write_id": 2},
        {"entity": "Bad Name"},
    )
    assert collect_statuses(land_records(lake, batch_df)) == [
        "inserted",
        "skipped",
        "inserted",
        "inserted",
        "rejected",
    ]

    reopened_lake = Lake(spark, lake.root)
    assert collect_statuses(land_records(reopened_lake, batch_df)) == [
        "skipped"
    ] * 4 + ["rejected"]
    valid, invalid, note = collect_dicts(
        reopened_lake.raw.records().orderBy("source", "extracted_at")
    )
    assert tuple(valid) == ENVELOPE_COLUMNS
    assert (valid["batch_id"], valid["schema_name"], valid["schema_version"]) == (
        "given",
        "aggregator_coins_list",
        "1",
    )
    assert (invalid["batch_id"], invalid["is_valid"]) == ("given", False)
    assert [
        (error["path"], error["type"]) for error in invalid["validation_errors"]
    ] == [
        ("id", "string_type"),
        ("symbol", "missing"),
    ]
    assert (
        note["batch_id"] != "given" and note["is_valid"] and note["schema_name"] is None
    )
    assert find_registry_inconsistencies(
        reopened_lake.raw.records(), reopened_lake.raw.keys()
    ).isEmpty()

    (file,) = reopened_lake.raw.records([("desk", "notes")]).inputFiles()
    assert Path(file).parts[-4:-1] == (
        "source=desk",
        "entity=notes",
        "extracted_date=2024-04-01",
    )
    assert column(lake.log("rejected_records").last_write(), "breaches") == [
        [{"field": "entity", "problem": "bad_pattern"}]
    ]


@pytest.mark.parametrize("consolidated", [False, True])
def test_id_is_duplicate_only_when_both_registered_and_stored(
    spark, tmp_path, consolidated
):
    cases = ["both", "key_only", "row_only", "other_table"]
    defaults = {"source": "aggregator", "entity": "coins_list", "payload": COIN}
    incoming_records = {
        case: {"source_record_id": case, "observed_at": parse_utc("2024-04-01")}
        for case in cases
    }
    ids = {
        case: record_id(defaults | record) for case, record in incoming_records.items()
    }
    stored_rows = [
        make_raw_row(**defaults, id=ids[case]) for case in ("both", "row_only")
    ]
    stored_rows.append(make_raw_row("desk", "notes", COIN, id=ids["other_table"]))
    keys = [
        {"id": ids[case], "first_seen_at": parse_utc("2024-01-01")}
        for case in cases
        if case != "row_only"
    ]
    lake = Lake(
        spark,
        tmp_path,
        base_records=make_input_df(spark, "raw_records", stored_rows),
        base_keys=make_input_df(spark, "raw_record_keys", keys),
    )
    if consolidated:
        compact_key_registry(lake.raw)

    outcomes_df = land_records(lake, records(spark, *incoming_records.values()))
    assert collect_statuses(outcomes_df) == [
        "skipped",
        "inserted",
        "inserted",
        "inserted",
    ]
    assert sorted(column(lake.raw.keys(), "id")) == sorted(ids.values())


def test_next_landing_recovers_from_crash_between_row_and_key_writes(
    spark, lake, monkeypatch
):
    def simulate_crash(*args, **kwargs):
        raise ConnectionError("the job was killed")

    batch_df = records(spark, {}, {"source_record_id": "bwk"})
    monkeypatch.setattr(
        lake.raw.key_table, "draft", lambda *args, **kwargs: simulate_crash
    )
    with pytest.raises(ConnectionError):
        land_records(lake, batch_df)

    restarted_lake = Lake(spark, lake.root)
    assert (
        restarted_lake.raw.records().count(),
        restarted_lake.raw.keys().count(),
    ) == (2, 0)
    files_before = restarted_lake.raw.records().inputFiles()
    assert collect_statuses(land_records(restarted_lake, batch_df)) == [
        "skipped",
        "skipped",
    ]
    assert find_registry_inconsistencies(
        restarted_lake.raw.records(), restarted_lake.raw.keys()
    ).isEmpty()
    assert restarted_lake.raw.records().inputFiles() == files_before


def test_duplicate_lookup_scans_same_files_as_unrelated_history_grows(spark, lake):
    def land_history(years: range):
        rows = [{"observed_at": parse_utc(f"{year}-06-01")} for year in years] + [
            {"entity": f"e{year}"} for year in years
        ]
        land_records(lake, records(spark, *rows))

    batch_df = records(
        spark,
        {"observed_at": parse_utc("1999-06-01")},
        {"observed_at": parse_utc("2020-05-01")},
        {},
    )
    land_records(lake, batch_df)
    incoming_df = lake.raw.records().selectExpr(
        "id", "source", "entity", f"{PERIOD_EXPR} AS period"
    )
    land_history(range(2000, 2002))
    scanned_files = set(lake.raw.traces_of(incoming_df).inputFiles())
    land_history(range(2002, 2022))

    assert set(lake.raw.traces_of(incoming_df).inputFiles()) == scanned_files
    assert collect_statuses(land_records(lake, batch_df)) == ["skipped"] * 3


def test_large_batch_applies_bloom_filters_to_history_scans(
    spark, sample_dir, tmp_path, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
        }
    )
    dataset = Dataset(spark, sample_dir)
    store = Lake(
        spark,
        tmp_path,
        base_records=dataset["raw_records"],
        base_keys=dataset["raw_record_keys"],
    ).raw
    incoming_df = materialize(
        store.records()
        .limit(5)
        .selectExpr("id", "source", "entity", f"{PERIOD_EXPR} AS period"),
        "ids",
    )
    store.traces_of(incoming_df).explain("formatted")
    assert capsys.readouterr().out.count("might_contain") == 2


@pytest.mark.parametrize(
    "large", ['"' + "x" * 21_000_000 + '"', "9" * 1_200], ids=["string", "number"]
)
def test_accepts_very_large_payload_values(spark, lake, large):
    batch_df = records(
        spark, {"payload": json.dumps(COIN)[:-1] + f', "extra": {large}}}'}
    )
    assert column(validate_envelopes(batch_df), "size(breaches)") == [0]
    assert column(land_records(lake, batch_df), "is_valid") == [True]
    assert column(COINS.current(lake.raw.records()), "coin_name") == ["Awk"]


def test_rejects_entire_write_with_conflicting_batch_ids(spark, lake):
    batch_df = records(
        spark,
        {"batch_id": "a"},
        {},
        {"batch_id": "b"},
        {"write_id": 2, "batch_id": "b"},
    )
    result = writer.admit_records(batch_df, lake.registry)

    assert column(result.accepted, "record_no") == [3]
    assert column(result.rejected, "breaches[0].problem") == ["conflict_in_write"] * 3


def test_caller_batch_id_applies_unless_record_conflicts(spark, lake):
    batch_df = records(
        spark, {}, {"batch_id": "mine"}, {"write_id": 2, "batch_id": "theirs"}
    )
    assert column(
        writer.admit_records(batch_df, lake.registry, "mine").accepted, "batch_id"
    ) == ["mine", "mine"]


def test_rejects_timestamps_without_time_zone(spark, lake):
    ntz_df = records(spark, {}).selectExpr(
        "* EXCEPT (extracted_at)", "localtimestamp() AS extracted_at"
    )
    with pytest.raises(ConfigurationError, match="extracted_at"):
        land_records(lake, ntz_df)


@pytest.mark.parametrize(
    "flaw", [{"source": "../up"}, {"payload": "[]"}, {"payload": "{} x"}]
)
def test_store_rejects_entire_batch_with_invalid_row(spark, lake, flaw):
    rows = [make_raw_row("desk", "notes", {}), make_raw_row("desk", "notes", {}) | flaw]
    with pytest.raises(Exception, match="illegal source, entity or payload"):
        lake.raw.adopt(make_input_df(spark, "raw_records", rows))
    assert Lake(spark, lake.root).raw.records().isEmpty()


def test_imported_duplicates_are_registered_once(spark, lake):
    rows = [
        make_raw_row("desk", "notes", {}),
        make_raw_row("desk", "notes", {}, observed_at=parse_utc("2024-01-01")),
    ]
    for _ in range(2):
        lake.raw.adopt(make_input_df(spark, "raw_records", rows))
        lake.raw.recover()
    assert (lake.raw.records().count(), lake.raw.keys().count()) == (4, 2)


def test_custom_schema_can_be_registered_only_once(spark):
    registry = SchemaRegistry()
    batch_df = records(spark, {"payload": '{"price": "bad"}'})
    assert column(registry.validate(batch_df), "is_valid") == [True]

    schema = PayloadSchema(
        "aggregator", "coins_list", {"price": rules.NUMBER}, version="2"
    )
    registry.register(schema)
    (record,) = collect_dicts(registry.validate(batch_df))
    assert registry.get("aggregator", "coins_list") is schema
    assert (record["schema_version"], record["validation_errors"][0]["type"]) == (
        "2",
        "float_parsing",
    )

    for rejected_schema in (
        schema,
        PayloadSchema("Bad", "name", {}),
        PayloadSchema("a", "b", {}, version="9" * 65),
    ):
        with pytest.raises(ConfigurationError):
            registry.register(rejected_schema)
