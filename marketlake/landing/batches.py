"""Batch id assignment. Each write of records is one batch."""

import uuid

from pyspark.sql import DataFrame

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import literal
from marketlake.functions.text import composite_key
from marketlake.landing.envelopes import MAX_BATCH_ID_LENGTH
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.session import materialize


def new_batch_ids(*keys: str) -> str:
    """Build an expression that generates a globally unique batch id for each value of ``keys``.

    Unlike ``uuid()``, the expression is deterministic, so retried tasks produce the same ids and
    no join is needed to assign them.
    """
    return f"md5({composite_key(literal(uuid.uuid4().hex), *keys)})"


def assign_batch_ids(records: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Set each record's ``batch_id`` to that of its write and add a ``has_conflict`` flag.

    The id comes from the caller or from the write's records, and is generated if neither supplies
    one. A write has a conflict if more than one distinct id is supplied.
    """
    if batch_id is not None and not 0 < len(batch_id) <= MAX_BATCH_ID_LENGTH:
        raise ConfigurationError(
            f"a batch id has 1 to {MAX_BATCH_ID_LENGTH} characters"
        )
    min_batch_id = f"least(min(batch_id), {literal(batch_id)})"
    writes = aggregate(
        records,
        ["write_id"],
        batch_id=f"coalesce({min_batch_id}, {new_batch_ids('write_id')})",
        has_conflict=f"NOT {min_batch_id} <=> greatest(max(batch_id), {literal(batch_id)})",
    )
    return records.drop("batch_id").join(materialize(writes, "batches"), "write_id")


def resolve_batches(records: DataFrame) -> DataFrame:
    """Return one row per write with its batch id and a summary of conflicting records.

    The declared batch id is the first non-null one among the write's records. A new id is
    generated for writes that declare none.
    """
    batch_counts = aggregate(
        records, ["write_id", "batch_id"], records="count(*)", first="min(record_no)"
    )
    first_two_batches = (
        batch_counts.filter("batch_id IS NOT NULL")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY write_id ORDER BY first) AS place"
        )
        .filter("place <= 2")
    )
    declared_batch_id = "max(batch_id) FILTER (WHERE place = 1)"
    count_with_batch_id = "sum(IF(place IS NULL AND batch_id IS NOT NULL, records, 0))"
    return aggregate(
        union_all([batch_counts, first_two_batches]),
        ["write_id"],
        record_count="sum(records) FILTER (WHERE place IS NULL)",
        declared_batch_id=declared_batch_id,
        effective_batch_id=f"coalesce({declared_batch_id}, {new_batch_ids('write_id')})",
        conflict_count=f"{count_with_batch_id} - sum(IF(place = 1, records, 0))",
        first_conflict_no="max(first) FILTER (WHERE place = 2)",
    )
