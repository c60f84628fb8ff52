"""Raw store maintenance: compact the key registry, deduplicate records and register missing keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake.functions.sql import comma_join, literal, named_struct
from marketlake.landing.identity import canonicalize_payloads, record_id
from marketlake.landing.registry import ANY_PERIOD, NO_TABLE_PLACEHOLDER, PERIOD_EXPR
from marketlake.landing.store import (
    ENVELOPE_COLUMNS,
    EXTRACTED_DATE_EXPR,
    PARTITION_COLUMNS,
    RawStore,
)
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import join_summary, union_all
from marketlake.operators.latest import earliest_by
from marketlake.plans.lake import Lake
from marketlake.plans.update import update_marts, list_updated_tables
from marketlake.session import RECORD_CODEC, materialize
from marketlake.sources.dataset import SCHEMAS
from marketlake.storage import Table, empty_frame

RECORD_KEY = ["source", "entity", "id"]


@dataclass(frozen=True)
class RepairResult:
    """The rows quarantined by this and earlier repairs, and the orphaned keys that have no row."""

    quarantined: DataFrame
    keys_without_rows: DataFrame


def compact_key_registry(store: RawStore) -> None:
    """Rewrite the key registry bucketed by id, merging in the ids from any external base history.

    Deduplication behavior is unchanged, but ingestion no longer needs to scan the base history.
    """
    store.recover()
    registry = store.key_table
    entries = registry.read()
    if not registry.notes.get("holds_base"):
        base = {"raw_records": store.base_records, "raw_record_keys": store.base_keys}
        records, keys = (
            (
                empty_frame(registry.spark, SCHEMAS[name])
                if base[name] is None
                else base[name]
            )
            for name in base
        )
        entries = entries.unionByName(
            _build_registry_entries(records, keys)
            .filter("is_registered")
            .drop("is_registered")
        )
    registry.replace(entries, holds_base=True)


def repair_store(lake: Lake) -> RepairResult:
    """Keep each record's earliest row, quarantine its duplicates, and register the ids that lack a key.

    The retained rows, including external base history, are compacted into few files and are not treated
    as newly ingested. The registry is compacted before the rows are rewritten, and incrementally updated
    marts are rebuilt afterwards. Each table is replaced atomically, so an interrupted repair can be
    rerun. The repair is idempotent.
    """
    store = lake.raw
    record_table = lake.raw.record_table
    store.recover()
    if record_table.notes.get("repaired_through") != record_table.last_append:
        deduplicated, duplicates = _split_duplicates(store.records())
        repair_number = store.repairs + 1
        _get_quarantine_table(lake, repair_number).replace(duplicates)
        store.key_table.replace(
            _build_registry_entries(deduplicated, store.keys()), holds_base=True
        )
        unassigned_keys = store.key_table.read().filter(
            f"source = {literal(NO_TABLE_PLACEHOLDER)} AND first_seen_at IS NOT NULL"
        )
        lake.report(
            "keys_without_rows",
            unassigned_keys.select("id", "first_seen_at").join(
                deduplicated.hint("merge"), "id", "anti"
            ),
        )
        record_table.replace(
            deduplicated.selectExpr(
                *ENVELOPE_COLUMNS, f"{EXTRACTED_DATE_EXPR} AS extracted_date"
            ).hint("rebalance", *PARTITION_COLUMNS),
            holds_base=True,
            repairs=repair_number,
            repaired_through=record_table.last_append,
        )
    update_marts(
        lake.warehouse, store, list_updated_tables(lake.warehouse), tested=False
    )
    quarantined_dfs = (
        _get_quarantine_table(lake, index + 1).read() for index in range(store.repairs)
    )
    return RepairResult(
        union_all(quarantined_dfs), lake.log("keys_without_rows").last_write()
    )


def _split_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into the earliest row of each record and the remaining duplicates.

    Rows are first counted by a 64-bit hash of the record key, so only potential duplicates are ranked.
    """
    hashed = df.selectExpr("*", f"xxhash64({comma_join(RECORD_KEY)}) AS record_hash")
    duplicate_hashes = aggregate(hashed, ["record_hash"], copies="count(*)").filter(
        "copies > 1"
    )
    with_counts = join_summary(
        hashed,
        materialize(duplicate_hashes, "repeated-records"),
        ["record_hash"],
        "left",
    )
    numbered = with_counts.selectExpr(
        *ENVELOPE_COLUMNS, "copies", "monotonically_increasing_id() AS row_no"
    )
    df = materialize(numbered, "raw-rows", codec=RECORD_CODEC)
    candidates = df.filter("copies IS NOT NULL")
    earliest = materialize(
        earliest_by(candidates, RECORD_KEY, ["loaded_at", "batch_id"]),
        "first-rows",
        codec=RECORD_CODEC,
    )
    deduplicated = df.filter("copies IS NULL").unionByName(earliest)
    duplicates = candidates.join(earliest, "row_no", "anti")
    return deduplicated.select(*ENVELOPE_COLUMNS), duplicates.select(*ENVELOPE_COLUMNS)


def _get_quarantine_table(lake: Lake, repair_number: int) -> Table:
    """Return a repair's own quarantine table, which is overwritten if that repair is retried."""
    return Table(lake.spark, f"{lake.root}/raw/quarantine/{repair_number}")


def _build_registry_entries(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Build a registry entry for each partition that stores an id, and for each orphaned key.

    A row is registered under its month only if its id matches the recomputed record id. Otherwise the
    id could belong to a record of any table, so it is also added to the catch-all partition that every
    batch checks. An id that ``is_registered`` keeps its first_seen_at; others use their earliest loaded_at.
    """
    month_partition = named_struct(source="source", entity="entity", period=PERIOD_EXPR)
    table_partition = named_struct(
        source="source", entity="entity", period=literal(ANY_PERIOD)
    )
    catch_all_partition = named_struct(
        source=literal(NO_TABLE_PLACEHOLDER),
        entity=literal(NO_TABLE_PLACEHOLDER),
        period=literal(ANY_PERIOD),
    )
    partitions_expr = f"inline(IF(id = {record_id()}, array({month_partition}), array({table_partition}, {catch_all_partition})))"
    is_first_expr = "row_number() OVER (PARTITION BY id ORDER BY loaded_at, source, entity, period) = 1 AS is_first"
    id_partitions = (
        canonicalize_payloads(records)
        .selectExpr("id", "loaded_at", partitions_expr)
        .repartition("id")
    )
    return (
        aggregate(id_partitions, [*RECORD_KEY, "period"], loaded_at="min(loaded_at)")
        .selectExpr("*", is_first_expr)
        .join(keys.select("id", "first_seen_at"), "id", "full")
        .selectExpr(
            "id",
            "first_seen_at IS NOT NULL AS is_registered",
            "IF(NOT is_first, NULL, coalesce(first_seen_at, loaded_at)) AS first_seen_at",
            f"coalesce(source, '{NO_TABLE_PLACEHOLDER}') AS source",
            f"coalesce(entity, '{NO_TABLE_PLACEHOLDER}') AS entity",
            f"coalesce(period, '{ANY_PERIOD}') AS period",
        )
    )
