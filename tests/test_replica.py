"""A replica built from change sets matches a full build and rewrites only the affected partitions."""

import pytest

from marketlake.errors import ConfigurationError
from marketlake.models.catalog import CATALOG
from marketlake.plans.change_feed import INITIAL_WATERMARK, publish_changes
from marketlake.plans.replica import MartReplica
from tests.support.frames import assert_same_rows, parse_utc, make_input_df
from tests.test_warehouse import make_candle_row

MART = "mart_coin_ohlc_daily"
WATERMARKS = [
    INITIAL_WATERMARK,
    parse_utc("2024-03-10"),
    parse_utc("2024-03-20"),
    parse_utc("2024-03-30"),
]


@pytest.fixture
def raw(spark):
    """Return three daily candles, then an update to one and a legacy candle that removes another from the mart."""
    initial_rows = [
        make_candle_row(day, 5, "2024-03-01")
        for day in ("2020-01-05", "2021-01-05", "2022-01-05")
    ]
    updates = [
        make_candle_row("2021-01-05", 6, "2024-03-15"),
        make_candle_row("2022-01-05", 5, "2024-03-25", days=90),
    ]
    return make_input_df(spark, "raw_records", initial_rows + updates)


@pytest.fixture
def publish(lake, raw):
    return lambda step: publish_changes(
        lake.warehouse, raw, WATERMARKS[step], WATERMARKS[step + 1], [MART]
    )


@pytest.fixture
def reopened(lake, tmp_path):
    return lambda: MartReplica(lake.warehouse, MART, tmp_path / "copy")


def test_replica_rejects_gaps_and_applies_each_change_set_once(raw, publish, reopened):
    publish(0)
    assert reopened().catch_up() == [(WATERMARKS[0], WATERMARKS[1])]
    folders_before = reopened().table.folders()

    publish(2)
    with pytest.raises(ConfigurationError, match="from 2024-03-10"):
        reopened().catch_up()
    publish(1)
    assert (len(reopened().catch_up()), reopened().catch_up(), reopened().mark) == (
        2,
        [],
        WATERMARKS[3],
    )

    assert_same_rows(
        reopened().table.read(), CATALOG.evaluate(MART, {"raw_records": raw})
    )
    assert reopened().table.read().count() == 2
    assert [
        name[:4]
        for name, _ in folders_before.items() & reopened().table.folders().items()
    ] == ["2020"]


def test_drifted_replica_raises_and_keeps_its_watermark(publish, reopened):
    publish(0)
    replica = reopened()
    replica.catch_up()
    replica.table.replace(replica.table.read().filter("year(observed_at) <> 2021"))
    publish(1)

    with pytest.raises(ConfigurationError, match="another state"):
        replica.catch_up()
    assert reopened().mark == WATERMARKS[1]
