"""Access to the tables of a single deployment."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.landing.rules import PROVIDER_SCHEMAS, SchemaRegistry
from marketlake.landing.store import RawStore
from marketlake.models.catalog import CATALOG
from marketlake.models.graph import Catalog
from marketlake.plans.warehouse import Warehouse
from marketlake.session import configure
from marketlake.sources.dataset import SCHEMAS
from marketlake.storage import Table, empty_frame


class Lake:
    """The raw store, marts and job logs under one root directory on shared storage.

    ``base_records`` and ``base_keys`` are read-only historical data that seeds the raw store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        registry: SchemaRegistry | None = None,
        catalog: Catalog = CATALOG,
        base_records: DataFrame | None = None,
        base_keys: DataFrame | None = None,
    ):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self.registry = registry or SchemaRegistry(PROVIDER_SCHEMAS)
        self.raw = RawStore(spark, f"{self.root}/raw", base_records, base_keys)
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse", catalog)

    def read_mart(self, name: str) -> DataFrame:
        """Read the latest build of a mart, or an empty DataFrame with its schema if it was never built."""
        table = self.warehouse.table(name)
        if table.exists:
            return table.read()
        empty_inputs = {
            source: empty_frame(self.spark, schema)
            for source, schema in SCHEMAS.items()
        }
        return self.warehouse.catalog.evaluate(name, empty_inputs)

    def log(self, name: str) -> Table:
        """Return an append-only job log table, such as ``entity_runs`` or ``responses``."""
        return Table(self.spark, f"{self.root}/logs/{name}", schema=SCHEMAS.get(name))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a job log and return the written rows."""
        log = self.log(name)
        log.append(df)
        return log.last_write()
