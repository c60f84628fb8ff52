"""The append-only raw store: one table per source and entity, and a registry of landed ids."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketlake.functions.json import is_object, parse_strict
from marketlake.functions.sql import literal, is_in
from marketlake.landing.envelopes import is_valid_name, is_json_object_text
from marketlake.landing.registry import (
    ANY_PERIOD,
    KEY_PARTITION_COLUMNS,
    NO_TABLE_PLACEHOLDER,
    PERIOD_EXPR,
    KeyRegistry,
)
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.operators.latest import earliest_by
from marketlake.session import RECORD_CODEC, run_concurrently, materialize
from marketlake.sources.dataset import SCHEMAS
from marketlake.storage import Table
from marketlake.storage.tables import PublishFn

ENVELOPE_COLUMNS = (
    "id",
    "source",
    "entity",
    "source_record_id",
    "observed_at",
    "extracted_at",
    "loaded_at",
    "batch_id",
    "schema_name",
    "schema_version",
    "is_valid",
    "validation_errors",
    "payload",
)
PARTITION_COLUMNS = ("source", "entity", "extracted_date")
RAW_TABLE_EXPR = "concat(source, '.raw_', entity)"
EXTRACTED_DATE_EXPR = "CAST(extracted_at AS DATE)"

# (source, entity) pairs; None selects all tables.
TableSelection = Sequence[tuple[str, str]] | None


@dataclass(frozen=True)
class LandingResult:
    """The result of deduplicating a batch against the store.

    Attributes:
        records: all incoming records.
        inserted: the new records, with all their input columns.
        registered: the incoming ids that were already in the registry.
        arrival: the columns that uniquely identify an incoming record and define arrival order.
        started_at: the base timestamp for ``loaded_at`` on new rows and ``first_seen_at`` on new keys.
    """

    records: DataFrame
    inserted: DataFrame
    registered: DataFrame
    arrival: Sequence[str]
    started_at: datetime = field(default_factory=partial(datetime.now, timezone.utc))

    def outcomes(self) -> DataFrame:
        """Return every incoming record with its ``status``: inserted or skipped."""
        # Use the arrival columns as the join key: they are unique, whereas an id may have many duplicates.
        statuses = self.inserted.selectExpr(*self.arrival, "'inserted' AS status")
        return self.records.join(statuses, list(self.arrival), "left").fillna(
            {"status": "skipped"}
        )


class RawStore:
    """Raw records and their key registry, stored under one root directory.

    ``base_records`` and ``base_keys`` are historical data stored externally. They are read as part
    of the store but never modified, and are only copied if a repair imports them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_records: DataFrame | None = None,
        base_keys: DataFrame | None = None,
    ):
        self.record_table = Table(
            spark,
            f"{root}/records",
            schema=SCHEMAS["raw_records"],
            partition_by=PARTITION_COLUMNS,
        )
        self.key_table = KeyRegistry(spark, f"{root}/keys")
        self._base_records = base_records
        self._base_keys = base_keys

    @property
    def base_records(self) -> DataFrame | None:
        return None if self.record_table.notes.get("holds_base") else self._base_records

    @property
    def base_keys(self) -> DataFrame | None:
        return None if self.key_table.notes.get("holds_base") else self._base_keys

    @property
    def repairs(self) -> int:
        """The number of repairs applied to the record table. Only a repair can delete rows."""
        return self.record_table.notes.get("repairs", 0)

    def records(self, tables: TableSelection = None) -> DataFrame:
        """Read the stored envelopes. Pass ``tables`` to avoid listing and scanning other partitions."""
        local_records = self.record_table.read(
            partitions=table_partition_paths(tables)
        ).drop("extracted_date")
        if self.base_records is None:
            return local_records
        predicate = " OR ".join(
            table_predicate(source, entity) for source, entity in tables or ()
        )
        return local_records.unionByName(
            self.base_records.selectExpr(*ENVELOPE_COLUMNS).filter(predicate or "TRUE")
        )

    def added(self, after: int, tables: TableSelection = None) -> DataFrame:
        """Read the envelopes appended since ``after``, an earlier value of ``record_table.last_append``."""
        return self.record_table.read(
            self.record_table.appends(after), table_partition_paths(tables)
        ).drop("extracted_date")

    def keys(self) -> DataFrame:
        """Read the registered keys as ``id`` and ``first_seen_at``."""
        local_keys = (
            self.key_table.read()
            .filter("first_seen_at IS NOT NULL")
            .drop(*KEY_PARTITION_COLUMNS)
        )
        return (
            local_keys
            if self.base_keys is None
            else local_keys.unionByName(self.base_keys)
        )

    def plan(self, records: DataFrame, arrival: Sequence[str]) -> LandingResult:
        """Deduplicate records by ``id`` within the batch and against the store, without writing to it.

        The first record to arrive is kept for each id. It is skipped as a duplicate only if its id
        is both registered and stored, so an orphaned key does not block the record permanently.
        ``records`` is read more than once and should be materialized.
        """
        matches = self._look_up(records)
        # With id as the only join key, the join reuses the shuffle from the in-batch deduplication.
        is_duplicate = expr(
            "id = known_id AND array_contains(stored_in, struct(source, entity))"
        )
        existing_keys = matches.selectExpr("id AS known_id", "stored_in")
        inserted = earliest_by(records, ["id"], arrival).join(
            existing_keys, is_duplicate, "anti"
        )
        return LandingResult(
            records,
            materialize(inserted, "new-records", codec=RECORD_CODEC),
            matches.select("id"),
            arrival,
        )

    def land(
        self,
        records: DataFrame,
        arrival: Sequence[str],
        *log_writers: Callable[[LandingResult], PublishFn],
    ) -> LandingResult:
        """Append the new records and register their ids. ``records`` must be validated and have ids.

        Rows, keys and the output of ``log_writers`` are staged concurrently, then published in that order.
        """
        self.recover()
        result = self.plan(records, arrival)
        write_tasks = (
            partial(writer, result)
            for writer in (self._draft_rows, self._draft_new_keys, *log_writers)
        )
        for publish in run_concurrently(records.sparkSession, write_tasks):
            publish()
        return result

    def write_rows(self, result: LandingResult) -> None:
        """Run the first half of ``land``: publish all new rows atomically, without registering their ids."""
        self._draft_rows(result)()

    def recover(self) -> None:
        """Register the ids of rows left unregistered by an interrupted landing.

        The registry's metadata tracks the last write it covers, so recovery needs only persisted state.
        """
        last_registered_write = self.key_table.notes.get("raw_write", 0)
        if last_registered_write < self.record_table.last_append:
            earliest_rows = earliest_by(
                self.added(last_registered_write), ["id"], ["loaded_at"]
            )
            # Imported rows are not guaranteed to match their ids until a repair verifies them.
            has_imported_rows = (
                self.record_table.notes.get("adopted_in", 0) > last_registered_write
            )
            registered_ids = self._look_up(
                earliest_rows, everywhere=has_imported_rows
            ).selectExpr("id")
            keys = _build_registry_keys(
                earliest_rows,
                registered_ids,
                "loaded_at",
                literal(ANY_PERIOD) if has_imported_rows else PERIOD_EXPR,
            )
            self.key_table.append(keys, raw_write=self.record_table.last_append)

    def adopt(self, envelopes: DataFrame) -> None:
        """Import rows that were landed elsewhere, unchanged and without deduplication.

        Their ids are registered by the next ``recover`` or ``land``.
        """
        rows = _validate_for_write(
            envelopes.selectExpr(*ENVELOPE_COLUMNS), is_object(parse_strict("payload"))
        )
        self.record_table.append(
            rows.hint("rebalance", *PARTITION_COLUMNS),
            adopted_in=self.record_table.next_write,
        )

    def _draft_rows(self, result: LandingResult) -> PublishFn:
        """Write the new rows and return a callback that publishes them.

        ``loaded_at`` increases by one microsecond per row in arrival order. When two versions of a
        record have the same extraction time, staging therefore picks the one that arrived later.
        Range partitioning keeps those versions in the same task, and spreads a large table across
        many tasks without every task writing a file to every partition.
        """
        range_keys = [
            "source",
            "entity",
            "extracted_at",
            "coalesce(source_record_id, id)",
        ]
        start_micros = f"unix_micros({literal(result.started_at)})"
        row_offset = f"(monotonically_increasing_id() & {2**33 - 1})"
        rows = (
            _validate_for_write(result.inserted, is_json_object_text("payload"))
            .repartitionByRange(*map(expr, range_keys))
            .sortWithinPartitions(*map(expr, [*PARTITION_COLUMNS, *result.arrival]))
            .selectExpr(
                "*", f"timestamp_micros({start_micros} + {row_offset}) AS loaded_at"
            )
        )
        return self.record_table.draft(
            rows.selectExpr(*ENVELOPE_COLUMNS, "extracted_date")
        )

    def _draft_new_keys(self, result: LandingResult) -> PublishFn:
        keys = _build_registry_keys(
            result.inserted, result.registered, literal(result.started_at), PERIOD_EXPR
        )
        return self.key_table.draft(keys, raw_write=self.record_table.next_write)

    def _look_up(self, records: DataFrame, everywhere: bool = False) -> DataFrame:
        """Return the incoming ids that are already registered, with their tables in ``stored_in``."""
        if not self.key_table.exists and self.base_keys is None:
            return records.limit(0).selectExpr(
                "id", "array(struct(source, entity)) AS stored_in"
            )
        incoming_keys = records.selectExpr(
            "id",
            "source",
            "entity",
            f"{literal('*') if everywhere else PERIOD_EXPR} AS period",
        )
        matches = aggregate(
            self.traces_of(
                materialize(incoming_keys.distinct(), "offered-ids", codec=RECORD_CODEC)
            ),
            ["id"],
            stored_in="collect_set(place)",
            is_registered="any(is_registered)",
        )
        return materialize(
            matches.filter("is_registered"), "known-ids", codec=RECORD_CODEC
        )

    def traces_of(self, incoming_keys: DataFrame) -> DataFrame:
        """Find the keys and rows matching ``incoming_keys``: distinct ids with their key partition columns.

        The store is semi-joined against the batch, not the reverse. A small batch is broadcast. A
        larger one is shuffled to match the bucketing of the compacted keys, and prunes every other
        scan with a size-bounded Bloom filter. Either way, unrelated historical ids are not shuffled.
        """
        periods_by_table = aggregate(
            incoming_keys, ["source", "entity"], periods="collect_set(period)"
        ).collect()
        affected_partitions = {
            (*table,): None if "*" in months else [*months, ANY_PERIOD]
            for *table, months in periods_by_table
        }
        entity_filter = is_in("entity", {entity for _, entity in affected_partitions})
        table_expr = "struct(source, entity) AS place"
        key_scans = self.key_table.scans(
            affected_partitions
            | {(NO_TABLE_PLACEHOLDER, NO_TABLE_PLACEHOLDER): [ANY_PERIOD]}
        )
        scans = [
            key_scan.selectExpr("id", table_expr, "TRUE AS is_registered")
            for key_scan in key_scans
        ]
        if self.base_records is not None and not self.key_table.notes.get("holds_base"):
            scans.append(
                self.base_records.filter(entity_filter).selectExpr("id", table_expr)
            )
        if self.base_keys is not None:
            scans.append(self.base_keys.selectExpr("id", "TRUE AS is_registered"))
        # Spark only builds a runtime Bloom filter from a join side that has its own filter predicate.
        return union_all(
            scan.join(incoming_keys.filter(entity_filter), "id", "semi")
            for scan in scans
        )


def table_partition_paths(tables: TableSelection) -> list[str] | None:
    """Return the record table's partition paths for the given sources and entities."""
    return tables and [f"source={source}/entity={entity}" for source, entity in tables]


def table_predicate(source: str, entity: str) -> str:
    """Build a SQL predicate that selects the records of one source and entity."""
    return f"(source = {literal(source)} AND entity = {literal(entity)})"


def _build_registry_keys(
    rows: DataFrame, registered_ids: DataFrame, seen_at: str, period: str
) -> DataFrame:
    keys = rows.join(
        registered_ids.selectExpr("id", "TRUE AS is_known"), "id", "left"
    ).selectExpr(
        "id",
        f"IF(is_known, NULL, {seen_at}) AS first_seen_at",
        "source",
        "entity",
        f"{period} AS period",
    )
    return keys.hint("rebalance", *KEY_PARTITION_COLUMNS)


def _validate_for_write(rows: DataFrame, payload_is_object: str) -> DataFrame:
    """Add ``extracted_date``, failing before any file is written if a source, entity or payload is invalid."""
    is_writable = f"{is_valid_name('source')} AND {is_valid_name('entity')} AND {payload_is_object}"
    error_expr = "raise_error(concat('record ', id, ' has an illegal source, entity or payload'))"
    return rows.selectExpr(
        "*", f"IF({is_writable}, {EXTRACTED_DATE_EXPR}, {error_expr}) AS extracted_date"
    )
