"""Tests for mart builds, refreshes, merges and data quality checks."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest

from marketlake.errors import ConfigurationError
from marketlake.models.catalog import CATALOG
from marketlake.models.graph import Catalog
from marketlake.models.vendor import EXPORTS, VENDOR_CATALOG
from marketlake.plans.incremental import (
    CANDLE_PARTITION,
    MIRROR_PARTITION,
    merge_changes,
    build_mirror_snapshot,
    update_daily_candles,
)
from marketlake.plans.ingest import import_files, ingest_web
from marketlake.plans.lake import Lake
from marketlake.plans.refresh import (
    rebuild_affected_marts,
    rebuild_triggered_marts,
    refresh_files,
    refresh_files_with_contract,
    refresh_web,
)
from marketlake.quality.checks import AcceptedValues, Rule, Unique, not_null, run_checks
from marketlake.queries.quality import dq_warehouse_tests
from marketlake.queries.quality_sql import CORE_TEST_RESULTS
from marketlake.sources.dataset import Dataset
from marketlake.storage import PartitionedTable, local_frame
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    column,
    collect_dicts,
    make_input_df,
    make_raw_row,
)


def make_candle_row(
    observed: str, price: int, loaded: str = "2024-03-10", **payload_overrides
) -> dict:
    prices = dict.fromkeys(["open", "high", "low", "close"], price)
    defaults = {"coin_id": "awk", "vs_currency": "usd", "days": 30, "interval": "4h"}
    return make_raw_row(
        "aggregator",
        "coins_ohlc",
        defaults | prices | payload_overrides,
        observed_at=parse_utc(observed),
        extracted_at=parse_utc(loaded),
    )


def test_selectors_resolve_model_dependencies():
    def select_model_names(*selectors):
        return [model.name for model in CATALOG.select(selectors)]

    assert select_model_names("mart_coin_ohlc_daily") == ["mart_coin_ohlc_daily"]
    assert select_model_names("stg_aggregator__coins_market_chart+") == [
        "stg_aggregator__coins_market_chart",
        "mart_coin_daily_metrics",
        "mart_coin_ohlcv_daily",
    ]
    assert len(CATALOG.marts) == 16
    with pytest.raises(ConfigurationError):
        select_model_names("mart_of_nothing+")
    with pytest.raises(ConfigurationError):
        Catalog(reversed(CATALOG.values()))


def test_marts_preserve_raw_payloads_and_rows_that_fail_checks(spark, lake):
    order_book = {
        "exchange_id": "xa",
        "symbol": None,
        "bids": [[2, "1.5"], "junk", [3, 1]],
        "asks": [],
    }
    high_precision_payload = (
        '{"defi_market_cap": 12345678901234567890.1234567890123456785}'
    )
    raw_rows = [
        make_raw_row("exchange", "order_book", order_book),
        make_raw_row("aggregator", "global_defi", high_precision_payload),
    ]
    mart_names = ["mart_order_book_snapshots", "mart_defi_snapshots"]
    build = lake.warehouse.build(
        {"raw_records": make_input_df(spark, "raw_records", raw_rows)}, mart_names
    )

    (snapshot,) = collect_dicts(lake.read_mart("mart_order_book_snapshots"))
    assert json.loads(snapshot["raw_payload"]) == order_book
    assert [tuple(level.values()) for level in snapshot["bids"]] == [
        (2, 1.5),
        (None, None),
        (3, 1),
    ]
    assert column(build.marts[mart_names[1]], "defi_market_cap") == [
        Decimal("12345678901234567890.123456789012345679")
    ]
    assert (
        not build.tests.passed
        and (mart_names[0], "not_null_symbol") in build.tests.failed
    )
    assert lake.read_mart("mart_tickers").isEmpty()


def test_duplicate_json_key_uses_last_value_even_for_dynamic_keys(spark):
    payload = '{"A.B": 1, "_meta": {"identity": {"series_id": "x", "series_id": "A.B"}}, "A.B": 2}'
    raw_df = make_input_df(
        spark, "raw_records", [make_raw_row("csv_import", "econ_series", payload)]
    )
    assert column(
        CATALOG.evaluate("mart_series_observations", {"raw_records": raw_df}), "value"
    ) == [2]


@pytest.mark.parametrize("size, failures", [(5, [1, 1, 2, 1, 1]), (0, [0] * 5)])
def test_run_checks_reports_failure_count_for_each_check(spark, size, failures):
    df = local_frame(
        spark,
        [("a", 1), ("a", 1), (None, -1), (None, None), ("b", None)][:size],
        "k STRING, n INT",
    )
    checks = [
        Unique(("k", "n")),
        Unique(("k",), ignore_nulls=True, name="unique_k"),
        *not_null("n"),
        AcceptedValues("k", ("a",)),
        Rule("positive", "n > 0"),
    ]
    expected = [
        {
            "model": "m",
            "test": check.name,
            "row_count": size,
            "failures": count,
            "passed": count == 0,
        }
        for check, count in zip(checks, failures, strict=True)
    ]
    assert_same_rows(run_checks("m", df, checks), expected)


def test_full_suite_on_materialized_marts_matches_core_suite(spark, data_dir, duck):
    results = collect_dicts(dq_warehouse_tests(spark, data_dir))

    built_models = (
        model
        for model in CATALOG.values()
        if model.name != "mart_internal_asset_platforms"
    )
    declared_checks = [
        (model.name, check.name) for model in built_models for check in model.checks
    ]
    assert sorted((row["model"], row["test"]) for row in results) == sorted(
        declared_checks
    )
    assert all(row in results for row in duck(CORE_TEST_RESULTS))


def test_only_triggered_marts_are_rebuilt_and_tested(spark, lake):
    defaults = {
        "source": "aggregator",
        "ended_at": parse_utc("2024-04-01"),
        "inserted_count": 1,
        "failed_count": 0,
    }
    runs = [
        defaults | {"batch_id": "a", "entity": "coins_ohlc"},
        defaults | {"batch_id": "b", "entity": "coins_market_chart", "failed_count": 1},
    ]
    raw_df = make_input_df(spark, "raw_records", [make_candle_row("2024-03-01", 1)])
    _, build = rebuild_triggered_marts(
        lake.warehouse,
        make_input_df(spark, "entity_runs", runs),
        {"raw_records": raw_df},
    )

    expected = {"mart_coin_ohlc_daily", "mart_coin_ohlcv_daily"}
    assert {
        name for name in CATALOG.marts if lake.warehouse.table(name).exists
    } == expected
    assert set(column(build.tests.results, "model")) == expected


def test_refresh_interrupted_after_ingestion_completes_on_rerun(spark, lake):
    response = {
        "response_id": 1,
        "run_id": 1,
        "source": "aggregator",
        "entity": "coins_list",
        "fetched_at": parse_utc("2024-04-01"),
        "http_status": 200,
        "body": json.dumps(
            [
                {"id": "awk", "symbol": "a", "name": f"Awk {number}"}
                for number in range(20)
            ]
        ),
    }
    responses_df = make_input_df(spark, "api_responses", [response])
    ingest_web(lake, responses_df, ["coins_list"])

    rerun = refresh_web(Lake(spark, lake.root), responses_df, ["coins_list"])
    assert column(rerun.ingestion.totals(), "inserted_count") == [0]
    assert column(lake.read_mart("mart_coins"), "coin_name") == ["Awk 19"]
    assert column(lake.log("completion_events").read(), "selector") == [
        "stg_aggregator__coins_list+"
    ]
    assert not refresh_web(
        Lake(spark, lake.root), responses_df, ["coins_list"]
    ).build.marts


def test_completion_events_include_run_counts_and_are_emitted_once_despite_compaction(
    spark, lake
):
    def make_csv_files_df(file_id: int, csv_rows: str):
        file_metadata = {
            "file_id": file_id,
            "contract_id": "econ_series",
            "input_uri": "a.csv",
            "received_at": parse_utc("2024-04-01"),
        }
        return make_input_df(
            spark,
            "csv_files",
            [file_metadata | {"content": "observation_date,X\n" + csv_rows}],
        )

    refresh_files(lake, make_csv_files_df(1, "2024-01-01,1\n2024-01-02,2\n"))
    import_files(
        lake, make_csv_files_df(2, "2024-01-01,1\n2024-01-02,2\n2024-01-03,3\n")
    )
    lake.raw.record_table.compact()
    lake.log("entity_runs").compact()
    rebuild_affected_marts(lake)

    counts = column(
        lake.log("completion_events").read(),
        "array(extracted_count, inserted_count, skipped_count)",
    )
    assert sorted(counts) == [[2, 2, 0], [3, 1, 2]]
    assert lake.read_mart("mart_series_observations").count() == 3
    lake.raw.record_table.compact()
    assert not rebuild_affected_marts(lake).marts


def test_contract_refresh_rebuilds_selected_marts_and_emits_completion_events(
    spark, sample_dir, tmp_path
):
    lake = Lake(spark, tmp_path, catalog=VENDOR_CATALOG)
    csv_files_df = Dataset(spark, sample_dir)["csv_files"]
    with pytest.raises(ConfigurationError, match="mart_of_nothing"):
        refresh_files_with_contract(
            lake, csv_files_df, replace(EXPORTS, selector="mart_of_nothing")
        )
    assert not lake.raw.record_table.exists

    build = refresh_files_with_contract(lake, csv_files_df, EXPORTS).build
    assert (
        set(build.marts)
        == set(column(build.tests.results, "model"))
        == {"mart_vendor_bars"}
    )
    events_df = (
        lake.log("completion_events").read().select("event_name", "selector").distinct()
    )
    assert events_df.collect() == [("raw.vendor.bars.completed", "mart_vendor_bars")]
    assert refresh_files_with_contract(
        lake, csv_files_df, EXPORTS
    ).ingestion.stored.isEmpty()


def test_files_with_only_invalid_rows_do_not_trigger_rebuild(spark, lake):
    file_metadata = {
        "file_id": 1,
        "contract_id": "econ_series",
        "input_uri": "a.csv",
        "received_at": parse_utc("2024-04-01"),
    }
    refresh = refresh_files(
        lake,
        make_input_df(
            spark,
            "csv_files",
            [file_metadata | {"content": "observation_date,X\nsoon,1"}],
        ),
    )

    assert lake.raw.records().count() == 1
    assert not refresh.build.marts and refresh.build.tests.passed


def test_candle_merge_rewrites_only_affected_days_and_is_idempotent(spark, tmp_path):
    initial_rows = [
        make_candle_row("2024-03-01T04:00", 5),
        make_candle_row("2024-03-02T04:00", 9),
        make_candle_row("2024-03-03T04:00", 7),
    ]
    late_rows = [
        make_candle_row("2024-03-02T04:00", 6, loaded="2024-03-20"),
        make_candle_row("2024-03-03T04:00", 7, loaded="2024-03-20", days=90),
        make_candle_row("2024-03-04T00:00", 8, loaded="2024-03-20"),
    ]
    raw_df = make_input_df(spark, "raw_records", initial_rows + late_rows)
    daily_table = PartitionedTable(spark, tmp_path, CANDLE_PARTITION)
    update_daily_candles(daily_table, raw_df, "2024-03-20")
    initial_files = set(daily_table.read().inputFiles())
    update_daily_candles(daily_table, raw_df)

    highs_df = daily_table.read().selectExpr("day(observed_at)", "high")
    assert dict(map(tuple, highs_df.collect())) == {1: 5, 2: 6, 4: 8}
    rewritten_df = spark.read.parquet(
        *set(daily_table.read().inputFiles()) - initial_files
    )
    assert sorted(column(rewritten_df, "day(observed_at)")) == [2, 4]

    reopened_table = PartitionedTable(spark, tmp_path, CANDLE_PARTITION)
    update_daily_candles(reopened_table, raw_df)
    assert set(reopened_table.read().inputFiles()) == set(
        daily_table.read().inputFiles()
    )


def test_merge_changes_keeps_stored_version_when_timestamps_tie(spark, tmp_path):
    def make_changes_df(payload: str):
        row = {
            "id": "a",
            "project_id": "desk",
            "entity": "notes",
            "updated_at": "2024-03-01",
        }
        return make_input_df(spark, "change_records", [row | {"payload_json": payload}])

    mirror_table = PartitionedTable(spark, tmp_path, MIRROR_PARTITION)
    mirror_table.replace(build_mirror_snapshot(make_input_df(spark, "raw_records", [])))
    merge_changes(mirror_table, make_changes_df('"first"'))
    merge_changes(mirror_table, make_changes_df('"same instant"'))

    assert column(mirror_table.read(), "get_json_object(payload, '$.payload')") == [
        "first"
    ]
