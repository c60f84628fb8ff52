"""Helpers for loading inputs and creating scratch lakes for the built-in jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.models.catalog import CATALOG
from marketlake.plans.lake import Lake
from marketlake.plans.warehouse import Warehouse, partition_by_entity
from marketlake.session import new_work_folder
from marketlake.sources.dataset import Dataset

# Asset and price marts: every mart except the curated platform list.
ASSET_MARTS = tuple(
    name for name in CATALOG.marts if name != "mart_internal_asset_platforms"
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table by name."""
    return Dataset(spark, data_dir)[name]


def model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Compute a model from the input tables without materializing it."""
    return CATALOG.evaluate(name, Dataset(spark, data_dir))


def create_lake(spark: SparkSession, **options) -> Lake:
    """Create an empty lake in a new working directory."""
    return Lake(spark, new_work_folder(spark, "lake"), **options)


def create_lake_with_history(dataset: Dataset) -> Lake:
    """Create a lake whose raw store is seeded with the dataset's records and keys."""
    return create_lake(
        dataset.spark,
        base_records=dataset["raw_records"],
        base_keys=dataset["raw_record_keys"],
    )


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new working directory."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"))


def load_warehouse_inputs(
    spark: SparkSession, data_dir: str, marts: Sequence[str] = ASSET_MARTS
) -> dict[str, DataFrame]:
    """Load the upstream input tables for the given marts, sharing a single scan of the raw records."""
    dataset = Dataset(spark, data_dir)
    inputs = {
        name: dataset[name]
        for mart in marts
        for name in sorted(CATALOG.ancestors(mart) - CATALOG.keys())
    }
    if len(entities := CATALOG.raw_tables(CATALOG.select(marts))) > 1:
        inputs["raw_records"] = partition_by_entity(inputs["raw_records"], entities)
    return inputs
