"""Update tables incrementally by merging changes instead of rebuilding them."""

from datetime import datetime

from pyspark.sql import DataFrame

from marketlake.functions.json import read_as_text
from marketlake.functions.sql import literal, evaluate_once
from marketlake.functions.times import (
    parse_iso_timestamp,
    parse_instant,
    format_utc_timestamp,
)
from marketlake.models.marts import (
    CANDLE_DAY,
    COIN_DAY_KEYS,
    COIN_SERIES_KEYS,
    daily_candles,
)
from marketlake.models.staging import COIN_CANDLES
from marketlake.operators.latest import latest_by
from marketlake.operators.periods import (
    SECONDS_PER_DAY,
    day_partition_expr,
    collect_partitions,
    collect_periods,
)
from marketlake.plans.upserts import replace_rows, upsert
from marketlake.session import materialize
from marketlake.sources.changes import read_changes
from marketlake.storage import PartitionedTable

CANDLE_PARTITION = day_partition_expr("observed_at")

MIRROR_PARTITION = "concat(source, '.', entity)"
MIRROR_KEY = ("source", "entity", "source_record_id")
MIRROR_COLUMNS = (*MIRROR_KEY, "updated_at", "is_deleted", "payload")


def update_daily_candles(
    table: PartitionedTable,
    raw_df: DataFrame,
    loaded_before: str | datetime | None = None,
) -> None:
    """Update daily OHLC from the raw rows loaded before ``loaded_before`` (default: all rows).

    The first call builds the table. Later calls recompute only the coin days affected by newly
    loaded rows. The load watermark is committed with the data, so repeated calls are idempotent.
    """
    if loaded_before is None:
        watermark_expr = (
            "coalesce(max(loaded_at), timestamp_micros(0)) + INTERVAL 1 MICROSECOND"
        )
        loaded_before = raw_df.selectExpr(format_utc_timestamp(watermark_expr)).first()[
            0
        ]
    watermark = parse_instant(loaded_before)
    loaded_df = raw_df.filter(f"loaded_at < {literal(watermark)}")
    if not table.exists:
        table.replace(
            daily_candles(COIN_CANDLES.current(loaded_df)),
            load_mark=watermark.isoformat(),
        )
        return
    previous_watermark = parse_instant(table.notes["load_mark"])
    if watermark <= previous_watermark:
        return
    new_versions = COIN_CANDLES.versions(
        loaded_df.filter(f"loaded_at >= {literal(previous_watermark)}")
    )
    affected_days = materialize(get_affected_days(new_versions), "touched-days")
    versions = COIN_CANDLES.versions(
        loaded_df.filter(
            collect_periods(affected_days, SECONDS_PER_DAY).contain("observed_at")
        )
    )
    merge_daily_candles(table, versions, affected_days, load_mark=watermark.isoformat())


def get_affected_days(candles: DataFrame) -> DataFrame:
    """Return the distinct coin days covered by the given candle versions."""
    return (
        candles.selectExpr(*COIN_SERIES_KEYS, f"{CANDLE_DAY} AS observed_at")
        .dropna()
        .distinct()
    )


def merge_daily_candles(
    table: PartitionedTable, versions: DataFrame, affected_days: DataFrame, **notes
) -> None:
    """Recompute the affected coin days from all versions of their candles.

    Adjusting the stored aggregate is not enough: a revision can lower a high, or remove a day's only
    candle, in which case the day is deleted.
    """
    day_keys = affected_days.withColumnRenamed("observed_at", "day")
    affected_versions = versions.selectExpr("*", f"{CANDLE_DAY} AS day").join(
        day_keys, day_keys.columns, "semi"
    )
    daily_df = daily_candles(COIN_CANDLES.newest(affected_versions.drop("day")))
    replace_rows(
        table,
        affected_days,
        daily_df,
        COIN_DAY_KEYS,
        collect_partitions(affected_days, table.partition),
        **notes,
    )


def build_mirror_snapshot(raw_df: DataFrame) -> DataFrame:
    """Return the latest imported version of each change row in the raw store."""
    # Cheap prefilter that avoids parsing most payloads. Only a Unicode escape could hide the key.
    may_have_provenance = (
        r"(contains(payload, 'provenance') OR contains(payload, '\\u00'))"
    )
    parse_expr = read_as_text(
        "payload", "provenance STRUCT<updated_at: STRING, deleted_at: STRING>"
    )
    versions = (
        raw_df.filter(
            f"is_valid AND source_record_id IS NOT NULL AND {may_have_provenance}"
        )
        .selectExpr("*", f"{evaluate_once(parse_expr)} AS doc")
        .selectExpr(
            "*",
            f"{parse_iso_timestamp('doc.provenance.updated_at')} AS updated_at",
            "doc.provenance.deleted_at IS NOT NULL AS is_deleted",
        )
        .filter("updated_at IS NOT NULL")
    )
    latest = latest_by(versions, MIRROR_KEY, ["updated_at", "loaded_at", "id"])
    return latest.selectExpr(*MIRROR_COLUMNS)


def merge_changes(mirror: PartitionedTable, changes: DataFrame) -> None:
    """Upsert the valid change rows that are new, or strictly newer than the mirror's version.

    A soft delete is applied as an update: the row is kept and flagged as deleted.
    """
    incoming = read_changes(changes).filter("fault IS NULL AND updated_at IS NOT NULL")
    existing = mirror.read().selectExpr(*MIRROR_KEY, "updated_at AS stored_at")
    updates = incoming.join(existing, list(MIRROR_KEY), "left").filter(
        "stored_at IS NULL OR updated_at > stored_at"
    )
    upsert(mirror, updates.selectExpr(*MIRROR_COLUMNS), MIRROR_KEY)
