"""Computing and applying change sets between two snapshots of a table.

Rows are treated as a multiset. Each partition of each snapshot is first reduced to a checksum, which
shuffles one row per task and partition. Only partitions whose checksums differ are compared.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import identifier, comma_join, literal, is_in
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.operators.periods import collect_partitions

# Hash the JSON encoding: unlike a hash of the raw values, it captures null positions and array boundaries.
_ROW_HASH = (
    "xxhash64(to_json(struct(*), map('timestampFormat', 'yyyyMMddHHmmssSSSSSS')))"
)


def find_changed_partitions(
    old: DataFrame, new: DataFrame, partition_expr: str
) -> list[str]:
    """Return the names of partitions whose row counts or sums of 64-bit row hashes differ."""
    signed_hashes = union_all(
        df.selectExpr(
            f"{partition_expr} AS part",
            f"{sign} AS sign",
            f"CAST({_ROW_HASH} AS DECIMAL(20, 0)) AS hash",
        )
        for df, sign in ((old, -1), (new, 1))
    )
    deltas = aggregate(
        signed_hashes, ["part"], rows="sum(sign)", checksum="sum(sign * hash)"
    )
    return collect_partitions(deltas.filter("rows <> 0 OR checksum <> 0"), "part")


def compute_change_set(
    old: DataFrame, new: DataFrame, keys: Sequence[str], partition_expr: str
) -> DataFrame:
    """Return one row per difference, with its ``change`` type, full ``old`` and ``new`` rows and ``changed_columns``.

    Rows are matched null-safely on ``keys``, which must be unique in each snapshot, and classified as
    added, removed or changed. Without keys, identical rows are matched one-to-one, so rows are only
    added or removed. Both snapshots are read twice and should be materialized.
    """
    partition_filter = is_in(
        partition_expr, find_changed_partitions(old, new, partition_expr)
    )
    old, new = old.filter(partition_filter), new.filter(partition_filter)
    old_only = old.exceptAll(new).selectExpr("struct(*) AS old")
    new_only = new.exceptAll(old).selectExpr("struct(*) AS new")
    join_condition = " AND ".join(
        f"old.{key} <=> new.{key}" for key in map(identifier, keys)
    )
    diff = (
        old_only.join(new_only, expr(join_condition), "full")
        if keys
        else union_all([old_only, new_only])
    )
    changed_cols = (
        f"IF(old.{identifier(c)} <=> new.{identifier(c)}, NULL, {literal(c)})"
        for c in sorted(old.columns)
    )
    return diff.selectExpr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old",
        "new",
        f"IF(old IS NULL OR new IS NULL, NULL, array_compact(array({comma_join(changed_cols)}))) AS changed_columns",
    )


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change set to ``df``. Raise ``ConfigurationError`` if any of its old rows is missing from ``df``."""
    deletes, inserts = (
        changes.filter(f"{side} IS NOT NULL").select(f"{side}.*")
        for side in ("old", "new")
    )
    if missing_count := deletes.count() - deletes.intersectAll(df).count():
        raise ConfigurationError(
            f"the change set is for another state: {missing_count} of its old rows are not there"
        )
    return df.exceptAll(deletes).unionByName(inserts)
