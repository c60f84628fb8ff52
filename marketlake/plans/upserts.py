"""Upserts and deletes implemented as an anti join and a union over the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.operators.joins import null_safe_join
from marketlake.operators.periods import collect_partitions
from marketlake.session import materialize
from marketlake.storage import PartitionedTable


def upsert(
    table: PartitionedTable, df: DataFrame, keys: Sequence[str], **notes
) -> None:
    """Upsert ``df``, which must have one row per key. A key must always map to the same partition."""
    df = materialize(df, "upserts")
    replace_rows(table, df, df, keys, collect_partitions(df, table.partition), **notes)


def replace_rows(
    table: PartitionedTable,
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    partitions: Sequence[str],
    **notes
) -> None:
    """Delete the rows whose keys are in ``old_df`` and insert ``new_df``. Both must fall within ``partitions``."""
    if table.exists:
        new_df = null_safe_join(
            table.read(partitions), old_df.select(*keys), keys, "anti"
        ).unionByName(new_df)
    table.overwrite(new_df, partitions, **notes)
