"""Test that incremental mart updates match a full rebuild and do not scan more rows as history grows."""

import json
from datetime import timedelta

import pytest

from marketlake.models.catalog import CATALOG, mart
from marketlake.models.graph import Catalog
from marketlake.plans.ingest import land_records
from marketlake.plans.lake import Lake
from marketlake.plans.refresh import rebuild_affected_marts
from marketlake.plans.repair import repair_store
from marketlake.plans.update import update_marts
from marketlake.sources.dataset import Dataset
from marketlake.storage import PartitionedTable
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    column,
    make_input_df,
    make_raw_row,
)
from tests.support.plain_landing import record_id
from tests.support.scans import rows_scanned
from tests.test_warehouse import make_candle_row


def test_incremental_updates_match_full_rebuild_for_all_marts(spark, data_dir, lake):
    raw_df = Dataset(spark, data_dir)["raw_records"]
    for bucket in range(2):
        lake.raw.adopt(raw_df.filter(f"pmod(hash(id, loaded_at), 2) = {bucket}"))
        marts = update_marts(
            lake.warehouse, lake.raw, ["raw_records+"], tested=False
        ).marts

    assert len(marts) == 13
    for name, mart_df in marts.items():
        assert_same_rows(mart_df, CATALOG.evaluate(name, {"raw_records": raw_df}))


def test_rows_scanned_per_batch_do_not_grow_with_history(spark, tmp_path):
    def make_ticker_record(days_ago: int, bid: int) -> dict:
        market = {
            "exchange_id": "xa",
            "symbol": "AWK/USD",
            "base_asset": "AWK",
            "quote_asset": "USD",
        }
        payload = market | {"raw_response": {}, "bid": bid}
        observed_at = parse_utc("2024-03-20") - timedelta(days_ago)
        return {
            "source": "exchange",
            "entity": "ticker",
            "payload": payload,
            "observed_at": observed_at,
        }

    def measure_rows_scanned(months: int) -> int:
        history = [
            make_ticker_record(10 * step, 1) | {"source_record_id": None}
            for step in range(3 * months)
        ]
        history_df = make_input_df(
            spark,
            "raw_records",
            [make_raw_row(**record, id=record_id(record)) for record in history],
        )
        lake = Lake(spark, tmp_path / str(months))
        lake.raw.adopt(history_df)
        rebuild_affected_marts(lake)
        repair_store(lake)

        defaults = {"write_id": 1, "extracted_at": parse_utc("2024-03-22")}
        batch = [
            make_ticker_record(0, 1),
            make_ticker_record(0, 2),
            make_ticker_record(-1, 3),
        ]
        batch = [
            defaults | row | {"record_no": n, "payload": json.dumps(row["payload"])}
            for n, row in enumerate(batch)
        ]
        scanned_before = rows_scanned(spark)
        land_records(lake, make_input_df(spark, "extracted_records", batch))
        build = rebuild_affected_marts(lake)
        scanned_count = rows_scanned(spark) - scanned_before
        assert sorted(column(build.marts["mart_tickers"], "bid")) == [1] * (
            3 * months - 1
        ) + [2, 3]
        assert set(column(build.tests.results, "row_count")) == {2}
        return scanned_count

    assert 0 < measure_rows_scanned(20) <= measure_rows_scanned(2)


def make_daily_bar_row(close: str) -> dict:
    return make_raw_row(
        "equities",
        "time_series_daily",
        {"symbol": "A", "trading_date": "2024-03-01", "4. close": close},
    )


def test_repair_removes_duplicate_rows_from_marts(spark, lake):
    lake.raw.adopt(
        make_input_df(
            spark,
            "raw_records",
            [make_daily_bar_row("1"), make_daily_bar_row("1"), make_daily_bar_row("2")],
        )
    )
    assert rebuild_affected_marts(lake).marts["mart_stock_daily_prices"].count() == 3
    repair_store(lake)
    assert sorted(column(lake.read_mart("mart_stock_daily_prices"), "close_price")) == [
        1,
        2,
    ]


def test_interrupted_update_resumes_without_duplicating_versions(
    spark, lake, monkeypatch
):
    selectors = ["mart_stock_daily_prices", "mart_coin_ohlc_daily"]
    lake.raw.adopt(
        make_input_df(
            spark,
            "raw_records",
            [
                make_daily_bar_row("1"),
                make_candle_row("2024-01-01T04:00", 5),
                make_candle_row("2024-03-01", 6),
            ],
        )
    )
    update_marts(lake.warehouse, lake.raw, selectors)
    lake.raw.adopt(
        make_input_df(
            spark,
            "raw_records",
            [
                make_daily_bar_row("2"),
                make_candle_row("2024-01-01T04:00", 5, "2024-03-20", days=90),
            ],
        )
    )

    def fail_on_rollup_overwrite(
        table, df, *args, original_overwrite=PartitionedTable.overwrite, **kwargs
    ):
        if "mart_coin_ohlc_daily" in table.read().inputFiles()[0]:
            raise ConnectionError("the job was killed")
        original_overwrite(table, df, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(PartitionedTable, "overwrite", fail_on_rollup_overwrite)
        update_marts(lake.warehouse, lake.raw, selectors)
    marts = update_marts(lake.warehouse, lake.raw, selectors).marts

    assert sorted(column(marts["mart_stock_daily_prices"], "close_price")) == [1, 2]
    assert column(marts["mart_coin_ohlc_daily"], "close") == [6]


def test_rebuilds_mart_that_spans_partitions_or_was_fully_overwritten(spark, tmp_path):
    day_count_mart = mart(
        "mart_days",
        "The number of days.",
        "mart_coin_ohlc_daily",
        {},
        build=lambda df: df.groupBy().count(),
    )
    lake = Lake(spark, tmp_path, catalog=Catalog([*CATALOG.values(), day_count_mart]))
    for month in (1, 2, 3):
        lake.raw.adopt(
            make_input_df(
                spark, "raw_records", [make_candle_row(f"2024-0{month}-01", 5)]
            )
        )
        if month == 3:
            lake.warehouse.publish(
                {"raw_records": lake.raw.records().limit(0)}, ["mart_coin_ohlc_daily"]
            )
        assert column(
            update_marts(lake.warehouse, lake.raw, [day_count_mart.name]).marts[
                day_count_mart.name
            ],
            "count",
        ) == [month]
