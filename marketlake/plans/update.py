"""Update marts incrementally, so the cost scales with new data rather than the full history.

Each table is partitioned by its model's period and stores a watermark: the last raw store write
that it reflects. New rows determine the affected partitions. Within those, a staging view's latest
versions are selected from its existing rows and the new ones, without rescanning older raw rows, and
downstream models are recomputed from the result. All other partitions are left unchanged.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from marketlake.landing.store import RawStore
from marketlake.models.graph import Model
from marketlake.operators.joins import union_all
from marketlake.operators.periods import collect_partitions
from marketlake.plans.warehouse import BuildResult, Warehouse, partition_by_entity
from marketlake.session import run_concurrently


def update_marts(
    warehouse: Warehouse, store: RawStore, selectors: Sequence[str], tested: bool = True
) -> BuildResult:
    """Update the selected models and their upstream dependencies to match a full rebuild from the store.

    A table is rebuilt from all rows if it is new, was last written by a full refresh, or predates a
    store repair. Data tests run on the rewritten partitions. Each table is committed together with
    its watermark, so an interrupted update can be rerun.
    """
    catalog = warehouse.catalog
    selected = catalog.select(selectors)
    update = _IncrementalUpdate(warehouse, store, selected)
    for ready_tables in catalog.in_waves(list(update.tables)):
        run_concurrently(
            warehouse.spark, [partial(update.catch_up, name) for name in ready_tables]
        )
    suite = {model.name: model.checks for model in selected if model.checks and tested}
    test_results = warehouse.test(
        {name: update.rewritten(name) for name in suite}, suite
    )
    return BuildResult(
        {model.name: update.rows(model.name) for model in selected if model.is_mart},
        test_results,
    )


def list_updated_tables(warehouse: Warehouse) -> list[str]:
    """Return the names of the models whose tables were last written by ``update_marts``."""
    return [
        name
        for name in warehouse.catalog
        if warehouse.table(name).notes.get("raw_write") is not None
    ]


class _IncrementalUpdate:
    """Updates the tables that the selected models need: marts, and staging views not stored in a mart."""

    def __init__(
        self, warehouse: Warehouse, store: RawStore, selected: Sequence[Model]
    ):
        self._catalog = warehouse.catalog
        self._store = store
        required_models = self._catalog.with_ancestors(selected)
        table_names = (
            self._catalog.holder(model.name)
            for model in required_models
            if model.is_mart or model.view
        )
        self.tables = {
            name: warehouse.table(name, self._catalog.period(name))
            for name in table_names
        }
        full_refresh_models = [
            self._catalog[name] for name in self.tables if self._mark(name) is None
        ]
        entities = self._catalog.raw_tables(full_refresh_models)
        self._raw = store.records(entities) if full_refresh_models else None
        if store.base_records is not None and len(entities or ()) > 1:
            self._raw = partition_by_entity(self._raw, entities)

    def catch_up(self, name: str) -> None:
        table = self.tables[name]
        watermark = self._mark(name)
        latest_write = self._store.record_table.last_append
        if watermark is None:
            table.replace(
                self._computed(name, None),
                raw_write=latest_write,
                repairs=self._store.repairs,
            )
        elif watermark < latest_write:
            new_versions = [
                model.versions(self._store.added(watermark, [model.raw_table]))
                for model in self._views(name)
            ]
            periods_df = union_all(
                df.selectExpr(f"{table.partition} AS period") for df in new_versions
            )
            if periods := collect_partitions(periods_df, "period"):
                table.overwrite(
                    self._computed(name, periods), periods, raw_write=latest_write
                )

    def rows(self, name: str, periods: Sequence[str] | None = None) -> DataFrame:
        """Return a model's rows, optionally limited to ``periods``. Its tables must already be up to date."""
        if name not in self._catalog:
            return self._catalog.evaluate(name, {"raw_records": self._raw})
        model = self._catalog[name]
        table_name = self._catalog.holder(name)
        if table_name not in self.tables:
            return self._computed(name, periods)
        stored_df = self.tables[table_name].read(periods)
        return stored_df.select(*model.view.columns) if model.view else stored_df

    def rewritten(self, name: str) -> DataFrame:
        return (
            self.tables[name].last_write() if name in self.tables else self.rows(name)
        )

    def _computed(self, name: str, periods: Sequence[str] | None) -> DataFrame:
        model = self._catalog[name]
        if model.view and periods:
            new_records = self._store.added(
                self._mark(self._catalog.holder(name)), [model.raw_table]
            )
            return model.view.settle(
                self.rows(name, periods).unionByName(model.versions(new_records))
            )

        def resolve_input(input_name: str) -> DataFrame:
            has_same_partitioning = self._catalog.period(
                input_name
            ) == self._catalog.period(name)
            read = (
                self._computed
                if self._catalog.holder(input_name) == name
                else self.rows
            )
            return read(input_name, periods if has_same_partitioning else None)

        return model.build(*map(resolve_input, model.inputs))

    def _views(self, name: str) -> list[Model]:
        return [
            model
            for model in self._catalog.with_ancestors([self._catalog[name]])
            if "raw_records" in model.inputs
        ]

    def _mark(self, name: str) -> int | None:
        """Return the last raw write that a table reflects. Models that bypass staging have no watermark."""
        metadata = self.tables[name].notes
        is_valid = metadata.get("repairs") == self._store.repairs and all(
            model.view for model in self._views(name)
        )
        return metadata.get("raw_write") if is_valid else None
