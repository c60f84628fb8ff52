"""Registry of landed record ids, which also indexes where each record is stored.

The observation time is part of the id, so a duplicate falls in the same month partition as the
original, and a batch only needs to scan the entities and months it affects. Each landing appends a
small set of keys. Compaction rewrites all keys bucketed and sorted by id, so a batch of any size
can be joined against them without shuffling the compacted keys.
"""

import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.sql import comma_join, literal, is_in
from marketlake.operators.grouping import aggregate
from marketlake.operators.periods import month_partition_expr
from marketlake.session import RECORD_CODEC, materialize
from marketlake.storage.tables import REPLACED, Table

KEY_PARTITION_COLUMNS = ("source", "entity", "period")
PERIOD_EXPR = month_partition_expr("observed_at")
# Catch-all partition: a row whose content does not match its id could duplicate a record from any month.
ANY_PERIOD = "any"
# Source and entity partition value for orphaned keys, which have no stored row.
NO_TABLE_PLACEHOLDER = "-"

# Target number of keys per file in the largest partition, about 200 MB.
KEYS_PER_FILE = 3_000_000

# first_seen_at is null for entries that index a row whose id was already registered.
_KEY_SCHEMA = (
    "id STRING, first_seen_at TIMESTAMP, source STRING, entity STRING, period STRING"
)

# Periods to scan for each (source, entity); None selects all periods.
AffectedPartitions = Mapping[tuple[str, str], Sequence[str] | None]


class KeyRegistry(Table):
    """Key table made up of the compacted keys and those appended since the last compaction."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, schema=_KEY_SCHEMA, partition_by=KEY_PARTITION_COLUMNS
        )

    def scans(self, partitions: AffectedPartitions) -> list[DataFrame]:
        """Read the keys in the given partitions. Bucketed keys are returned separately, as a union would lose the bucketing."""
        partition_globs = [
            f"source={source}/entity={entity}/period={{{','.join(periods or '*')}}}"
            for (source, entity), periods in partitions.items()
        ]
        appended_keys = self.read(
            self.appends(after=self.last_replacement), partition_globs
        )
        if not self.last_replacement:
            return [appended_keys]
        predicates = (
            f"source = {literal(source)} AND entity = {literal(entity)}"
            + (f" AND {is_in('period', periods)}" if periods else "")
            for (source, entity), periods in partitions.items()
        )
        return [appended_keys, self._bucketed().filter(" OR ".join(predicates))]

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the registry with ``rows``, writing one sorted file per partition and bucket."""
        keys = materialize(
            rows.select("id", "first_seen_at", *KEY_PARTITION_COLUMNS),
            "keys",
            codec=RECORD_CODEC,
        )
        (max_partition_keys,) = (
            aggregate(keys, KEY_PARTITION_COLUMNS, keys="count(*)")
            .selectExpr("coalesce(max(keys), 0)")
            .first()
        )
        num_buckets = max(math.ceil(max_partition_keys / KEYS_PER_FILE), 2)
        table_name = f"marketlake_keys_{uuid.uuid4().hex}"

        def write_bucketed(df: DataFrame, folder: str) -> None:
            writer = (
                df.write.partitionBy(*KEY_PARTITION_COLUMNS)
                .bucketBy(num_buckets, "id")
                .sortBy("id")
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                path=self._folder.qualified(folder),
                compression=RECORD_CODEC,
            )
            # The table is external, so dropping it removes the catalog entry but keeps the staged files.
            self.spark.sql(f"DROP TABLE {table_name}")

        self.draft(
            keys.repartition(num_buckets, "id"),
            REPLACED,
            write_bucketed,
            buckets=num_buckets,
            catalog_name=table_name,
            **notes,
        )()

    def compact(self) -> None:
        self.replace(self.read())

    def _bucketed(self) -> DataFrame:
        """Read the compacted keys. Spark only gets bucketing metadata from the catalog, so the table is registered on first use."""
        table_name, (folder,) = self.notes["catalog_name"], self.folders(
            [self.last_replacement]
        )
        if not self.spark.catalog.tableExists(table_name):
            # Use a temporary name until all partitions are recovered, so readers never see a partial table.
            temp_table_name = f"{table_name}_{uuid.uuid4().hex}"
            self.spark.sql(f"""
                CREATE TABLE {temp_table_name} ({_KEY_SCHEMA}) USING parquet PARTITIONED BY ({comma_join(KEY_PARTITION_COLUMNS)})
                CLUSTERED BY (id) SORTED BY (id) INTO {self.notes["buckets"]} BUCKETS
                LOCATION {literal(self._folder.qualified(folder))}""")
            self.spark.catalog.recoverPartitions(temp_table_name)
            self.spark.sql(f"ALTER TABLE {temp_table_name} RENAME TO {table_name}")
        return self.spark.table(table_name)
