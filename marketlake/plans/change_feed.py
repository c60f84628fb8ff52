"""Publish mart changes between two load watermarks, so consumers do not need full snapshots."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import array_of, literal, is_in
from marketlake.functions.times import parse_instant
from marketlake.models.graph import Catalog, Model
from marketlake.operators.diff import compute_change_set
from marketlake.operators.joins import union_all
from marketlake.plans.warehouse import Warehouse
from marketlake.session import run_concurrently, materialize
from marketlake.storage import WHOLE, Table
from marketlake.storage.folders import Folder

# Precedes every load, so a change set starting at this watermark contains the entire mart.
INITIAL_WATERMARK = datetime(1970, 1, 1, tzinfo=timezone.utc)

WatermarkRange = tuple[datetime, datetime]

_WATERMARK_FORMAT = "%Y%m%dT%H%M%S%f"

# These columns duplicate the raw record, so any change to them is already reflected in its id.
_PAYLOAD_COLUMNS = ("raw_payload", "bids", "asks")


def publish_changes(
    warehouse: Warehouse,
    raw_df: DataFrame,
    old_watermark: str | datetime,
    new_watermark: str | datetime,
    marts: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Write and return the change set of each selected mart (default: all marts built from raw records).

    A mart's snapshot at a watermark is built from the rows loaded before it. Both snapshots cover only
    the periods affected by rows loaded between the watermarks. Republishing the same watermark range
    overwrites its change sets.
    """
    catalog = warehouse.catalog
    watermarks = (parse_instant(old_watermark), parse_instant(new_watermark))
    available_marts = [
        model.name for model in catalog.select(["raw_records+"]) if model.is_mart
    ]
    marts = list(dict.fromkeys(marts or available_marts))
    if watermarks[0] > watermarks[1] or not set(marts) <= set(available_marts):
        raise ConfigurationError(
            f"give the earlier mark first, and marts out of {available_marts}"
        )
    views_by_mart = {
        mart: [model for model in catalog.with_ancestors([catalog[mart]]) if model.view]
        for mart in marts
    }
    raw_df = raw_df.filter(f"loaded_at < {literal(watermarks[1])}")
    filters = _build_staging_filters(
        catalog, views_by_mart, raw_df.filter(f"loaded_at >= {literal(watermarks[0])}")
    )
    tasks = (
        partial(materialize, catalog[name].versions(raw_df).filter(predicate), name)
        for name, predicate in filters.items()
    )
    versions = dict(zip(filters, run_concurrently(warehouse.spark, tasks), strict=True))

    def build_snapshot(mart: str, index: int) -> DataFrame:
        load_filter = f"loaded_at < {literal(watermarks[index])}"
        staged = {
            model.name: model.view.settle(versions[model.name].filter(load_filter))
            for model in views_by_mart[mart]
        }
        mart_df = catalog.evaluate(
            mart, staged | {"raw_records": raw_df.filter(load_filter)}
        )
        return mart_df.selectExpr("*", f"{index} AS _state")

    def publish(mart: str) -> DataFrame:
        snapshots = materialize(
            build_snapshot(mart, 0).unionByName(build_snapshot(mart, 1)),
            "mart-states",
            partition_by=["_state"],
        )
        old_df, new_df = (
            snapshots.filter(f"_state = {index}").drop("_state") for index in (0, 1)
        )
        table = get_change_table(warehouse, mart, watermarks)
        table.replace(
            compute_change_set(old_df, new_df, catalog.key(mart), catalog.period(mart))
        )
        return table.read()

    return dict(
        zip(
            marts,
            run_concurrently(
                warehouse.spark, (partial(publish, mart) for mart in marts)
            ),
            strict=True,
        )
    )


def get_change_table(
    warehouse: Warehouse, mart: str, watermarks: WatermarkRange
) -> Table:
    """Return the table that stores a mart's change set for a watermark range."""
    dir_name = "-".join(
        watermark.astimezone(timezone.utc).strftime(_WATERMARK_FORMAT)
        for watermark in watermarks
    )
    return Table(warehouse.spark, f"{warehouse.root}/changes/{mart}/{dir_name}")


def list_published_watermarks(warehouse: Warehouse, mart: str) -> list[WatermarkRange]:
    """Return the sorted watermark ranges of a mart's committed change sets."""
    dir_names = (
        path.rpartition("/")[2]
        for path in Folder(warehouse.spark, warehouse.root).glob(f"changes/{mart}/*-*")
    )
    ranges = (
        tuple(
            datetime.strptime(part, _WATERMARK_FORMAT).replace(tzinfo=timezone.utc)
            for part in dir_name.split("-")
        )
        for dir_name in dir_names
    )
    return sorted(
        watermarks
        for watermarks in ranges
        if get_change_table(warehouse, mart, watermarks).exists
    )


def list_changes(change_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the marts' change sets into one schema with the old and new raw record ids and the changed columns."""
    return union_all(
        changes.selectExpr(
            f"{literal(mart)} AS mart",
            "change",
            "old.raw_record_id AS old_record_id",
            "new.raw_record_id AS new_record_id",
            f"array_join(array_except(changed_columns, {array_of(_PAYLOAD_COLUMNS)}), '|') AS changed_columns",
        )
        for mart, changes in change_sets.items()
    )


def _build_staging_filters(
    catalog: Catalog, views_by_mart: Mapping[str, Sequence[Model]], delta_df: DataFrame
) -> dict[str, str]:
    """Return a predicate per staging view that selects the versions needed to compute its marts' changes."""
    required_periods = {
        model.name: set() for models in views_by_mart.values() for model in models
    }
    period_dfs = (
        catalog[name]
        .versions(delta_df)
        .selectExpr(f"{literal(name)} AS view", f"{catalog.period(name)} AS period")
        for name in required_periods
    )
    # Safe to collect: each view has a bounded number of calendar periods.
    affected_periods = union_all(period_dfs).distinct().collect()
    full_scan_views = set()
    for mart, models in views_by_mart.items():
        view_names = {model.name for model in models}
        full_scan_views |= view_names if catalog.period(mart) == WHOLE else set()
        for name in view_names:
            required_periods[name] |= {
                period for view, period in affected_periods if view in view_names
            }
    return {
        name: (
            "TRUE"
            if name in full_scan_views
            else is_in(catalog.period(name), sorted(required_periods[name]))
        )
        for name in required_periods
    }
