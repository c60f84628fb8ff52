"""Build, publish and test marts."""

import logging
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlake.landing.store import table_predicate
from marketlake.models.catalog import CATALOG
from marketlake.models.graph import Catalog, Model
from marketlake.operators.joins import union_all
from marketlake.quality.checks import Check, run_checks
from marketlake.session import RECORD_CODEC, run_concurrently, materialize
from marketlake.storage import WHOLE, PartitionedTable, Table, empty_frame

logger = logging.getLogger(__name__)

Inputs = Mapping[str, DataFrame]

TEST_RESULTS_SCHEMA = (
    "model STRING, test STRING, row_count BIGINT, failures BIGINT, passed BOOLEAN"
)


@dataclass(frozen=True)
class CheckReport:
    """The outcome of a test run: one row per test, and the ``(model, test)`` pairs that failed."""

    results: DataFrame
    failed: Sequence[tuple[str, str]]

    @property
    def passed(self) -> bool:
        return not self.failed


@dataclass(frozen=True)
class BuildResult:
    """The marts written by a build, read back from storage, and their test results."""

    marts: Mapping[str, DataFrame]
    tests: CheckReport


class Warehouse:
    """Stores a catalog's marts as tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog = CATALOG):
        self.spark = spark
        self.root = root
        self.catalog = catalog

    def table(self, name: str, partition: str = WHOLE) -> PartitionedTable:
        """Return a model's table. ``partition`` only affects writes."""
        return PartitionedTable(self.spark, f"{self.root}/{name}", partition)

    def build(
        self, inputs: Inputs, selectors: Sequence[str] | None = None
    ) -> BuildResult:
        """Publish the selected marts, then test the selected models.

        Failing tests are reported; they neither stop the build nor remove rows.
        """
        checks_by_model = {
            model.name: model.checks
            for model in self._select(inputs, selectors)
            if model.is_mart or model.checks
        }
        shared_models = [
            name
            for name in self.catalog.used_twice(checks_by_model.keys(), inputs)
            if not self.catalog[name].is_mart
        ]
        inputs = self._with_computed(inputs, shared_models)
        marts = self.publish(inputs, list(checks_by_model))
        return BuildResult(marts, self.test(ChainMap(marts, inputs), checks_by_model))

    def publish(
        self, inputs: Inputs, selectors: Sequence[str] | None = None
    ) -> dict[str, DataFrame]:
        """Fully overwrite the selected marts and return them as read back from storage.

        By default, everything downstream of the inputs is selected. Independent marts are written
        concurrently. Upstream marts published in the same call are read from storage; any other
        dependency is recomputed.
        """
        published: dict[str, DataFrame] = {}
        mart_names = [
            model.name for model in self._select(inputs, selectors) if model.is_mart
        ]
        for ready_marts in self.catalog.in_waves(mart_names):
            jobs = [
                partial(self._replace, name, ChainMap(published, inputs))
                for name in ready_marts
            ]
            published.update(
                zip(ready_marts, run_concurrently(self.spark, jobs), strict=True)
            )
        return published

    def test(
        self, tables: Inputs, checks_by_model: Mapping[str, Sequence[Check]]
    ) -> CheckReport:
        """Run each model's checks, append the results to the ``test_results`` table and log failures."""
        tables = self._with_computed(
            tables,
            self.catalog.used_twice(
                filter(checks_by_model.get, checks_by_model), tables
            ),
        )
        result_dfs = [
            run_checks(name, self.catalog.evaluate(name, tables), checks)
            for name, checks in checks_by_model.items()
            if checks
        ]
        if not result_dfs:
            return CheckReport(empty_frame(self.spark, TEST_RESULTS_SCHEMA), [])
        results_table = Table(self.spark, f"{self.root}/test_results")
        results_table.append(
            union_all(result_dfs).selectExpr("*", "current_timestamp() AS tested_at")
        )
        results_df = results_table.last_write().drop("tested_at")
        # Safe to collect: there is at most one row per declared test.
        failed_tests = results_df.filter("NOT passed").collect()
        for row in failed_tests:
            logger.warning("%s fails %s %d times", row.model, row.test, row.failures)
        return CheckReport(results_df, [(row.model, row.test) for row in failed_tests])

    def _select(self, inputs: Inputs, selectors: Sequence[str] | None) -> list[Model]:
        default_selectors = [f"{name}+" for name in inputs]
        return self.catalog.select(
            default_selectors if selectors is None else selectors
        )

    def _with_computed(self, tables: Inputs, model_names: Sequence[str]) -> Inputs:
        """Return ``tables`` plus the named models, each materialized once for reuse downstream."""
        tables = ChainMap({}, tables)
        for name in model_names:
            tables[name] = materialize(self.catalog.evaluate(name, tables), name)
        return tables

    def _replace(self, name: str, tables: Inputs) -> DataFrame:
        table = self.table(name)
        # The inputs do not record which raw store writes they reflect.
        table.replace(self.catalog.evaluate(name, tables), raw_write=None)
        return table.read()


def partition_by_entity(
    raw_df: DataFrame, source_entities: Sequence[tuple[str, str]]
) -> DataFrame:
    """Materialize the valid rows of the given ``(source, entity)`` pairs in one scan, partitioned by both.

    Each staging view filters the raw records independently. Partitioning first avoids a full scan
    per view when the input is not partitioned by entity.
    """
    valid_df = raw_df.filter(
        f"is_valid AND ({' OR '.join(table_predicate(*pair) for pair in source_entities)})"
    )
    return materialize(
        valid_df.drop("validation_errors"),
        "valid-records",
        ["source", "entity"],
        RECORD_CODEC,
    )


def get_mart_sizes(spark: SparkSession, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per mart with its ``row_count`` and latest extraction timestamp."""
    size_dfs = [
        empty_frame(spark, "mart STRING, row_count BIGINT, last_extracted_at TIMESTAMP")
    ]
    for name, mart_df in marts.items():
        timestamp_cols = {"extracted_at", "last_seen_at"}.intersection(mart_df.columns)
        latest_exprs = [
            f"max({column}) AS last_extracted_at" for column in timestamp_cols
        ]
        size_dfs.append(
            mart_df.selectExpr(
                f"'{name}' AS mart", "count(*) AS row_count", *latest_exprs
            )
        )
    return union_all(size_dfs)
