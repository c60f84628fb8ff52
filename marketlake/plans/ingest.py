"""Ingestion jobs, one per input type. Rerunning a job on the same input inserts no new records."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from marketlake.functions.sql import literal
from marketlake.landing import writer
from marketlake.landing.batches import new_batch_ids
from marketlake.landing.runs import summarize_entity_runs, sum_run_counts
from marketlake.landing.store import LandingResult, TableSelection
from marketlake.operators.joins import union_all
from marketlake.operators.latest import earliest_by
from marketlake.plans.lake import Lake
from marketlake.session import RECORD_CODEC, run_concurrently, materialize
from marketlake.sources import files
from marketlake.sources.changes import read_changes
from marketlake.sources.exchange import exchange_feeds
from marketlake.sources.feeds import Feed
from marketlake.sources.providers import WEB_FEEDS, select_feeds
from marketlake.storage.tables import PublishFn

ENTITY_RUN_KEYS = ("run_id", "source", "entity")


@dataclass(frozen=True)
class IngestionResult:
    """The result of an ingestion job.

    Attributes:
        inspected: one row per response, file or change row; ``fault`` holds the rejection reason, if any.
        landing: the records extracted from the accepted inputs, and which of them were new.
        stored: the written rows, read back from the raw store.
        entity_runs: the counts per entity run, as appended to the ``entity_runs`` log.
    """

    inspected: DataFrame
    landing: LandingResult
    stored: DataFrame
    entity_runs: DataFrame

    def landed(self) -> DataFrame:
        """Return the stored rows with the lineage columns that locate them in the input."""
        inserted = self.landing.inserted
        return self.stored.join(inserted.drop(*set(self.stored.columns) - {"id"}), "id")

    def faults(self) -> DataFrame:
        return self.inspected.filter("fault IS NOT NULL")

    def totals(self) -> DataFrame:
        """Return the total counts per source and entity."""
        return sum_run_counts(self.entity_runs, ["source", "entity"])


def ingest_web(
    lake: Lake, responses: DataFrame, entities: Iterable[str] | None = None
) -> IngestionResult:
    """Ingest web provider responses for the given entities (default: all)."""
    return ingest_feeds(lake, responses, select_feeds(WEB_FEEDS, entities))


def ingest_exchange(
    lake: Lake,
    polls: DataFrame,
    market_universe: DataFrame,
    entities: Iterable[str] | None = None,
) -> IngestionResult:
    """Ingest the ticker and order-book polls of the active markets."""
    return ingest_feeds(
        lake, polls, select_feeds(exchange_feeds(market_universe), entities)
    )


def ingest_feeds(
    lake: Lake, responses: DataFrame, feeds: Sequence[Feed]
) -> IngestionResult:
    """Ingest records from the given feeds' responses, and log each response to ``responses``.

    One invalid response fails its entity run, which then writes no records. Other runs are unaffected.
    """
    job = _IngestionJob(lake)
    inspected = lake.report(
        "responses", union_all(feed.inspect(responses) for feed in feeds)
    )
    failed_runs = (
        inspected.filter("fault IS NOT NULL").selectExpr(*ENTITY_RUN_KEYS).distinct()
    )
    valid_responses = inspected.join(failed_runs, list(ENTITY_RUN_KEYS), "anti")

    def extract_records(feed: Feed) -> DataFrame:
        feed_responses = feed.select(responses).join(
            valid_responses, "response_id", "semi"
        )
        return feed.records(
            earliest_by(feed_responses, ["response_id"], ["fetched_at"])
        )

    records = job.stage(
        union_all(map(extract_records, feeds)),
        [(feed.source, feed.entity) for feed in feeds],
    )
    return job.land(
        inspected,
        records,
        ("response_id", "position"),
        [feed.runs(responses) for feed in feeds],
    )


def import_files(
    lake: Lake,
    deliveries: DataFrame,
    contracts: Sequence[files.FileContract] = files.CONTRACTS,
    start: date | None = None,
    end: date | None = None,
) -> IngestionResult:
    """Ingest the rows of delimited files, and log each file to ``files``.

    Each file is one entity run. Pass ``start`` and ``end`` to backfill a date range; a backfill
    writes to the same tables with the same ids as a full import.
    """
    job = _IngestionJob(lake)
    files.register_rules(lake.registry, contracts)
    validated = files.validate_files(deliveries, contracts)
    records = files.filter_by_date_range(
        files.extract_file_records(validated, contracts), start, end
    )
    file_statuses = validated.selectExpr(
        "file_id",
        "input_uri",
        "file_id AS run_id",
        *files.source_and_entity_exprs(contracts),
        "IF(verdict = 'ok', NULL, verdict) AS fault",
        "headers",
    )
    log_task = partial(lake.report, "files", file_statuses.distinct())
    tables = [(contract.route.source, contract.route.entity) for contract in contracts]
    stage_task = partial(
        job.stage, records.selectExpr("*", "file_id AS run_id"), tables
    )
    return job.land(
        *run_concurrently(lake.spark, [log_task, stage_task]),
        arrival=("file_id", "row_number"),
    )


def import_changes(
    lake: Lake, changes: DataFrame, since: str | datetime | None = None
) -> IngestionResult:
    """Ingest a change table, or its rows updated after ``since``, as one batch per source and entity.

    Soft-deleted rows are ingested like any other version. Invalid rows are logged to ``bad_changes``.
    """
    job = _IngestionJob(lake)
    now = literal(job.started_at)
    staged = job.stage(
        read_changes(changes, since).selectExpr(
            "*",
            f"unix_micros({now}) AS run_id",
            f"{now} AS extracted_at",
            "CAST(NULL AS TIMESTAMP) AS observed_at",
        )
    )
    invalid_df = staged.filter("fault IS NOT NULL")
    lake.report(
        "bad_changes",
        invalid_df.selectExpr(*ENTITY_RUN_KEYS, "source_record_id", "fault"),
    )
    return job.land(
        staged, staged.filter("fault IS NULL"), arrival=("source_record_id",)
    )


def land_records(
    lake: Lake, records: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Write extracted records from any source to the raw store and return each record's outcome.

    Rejected records are logged to ``rejected_records`` with the rejection reason.
    """
    admission = writer.admit_records(records, lake.registry, batch_id)
    log = lake.log("rejected_records")
    landing = lake.raw.land(
        admission.accepted,
        writer.ARRIVAL_ORDER,
        lambda _: log.draft(admission.rejected),
    )
    return admission.outcomes(landing)


def preview_records(lake: Lake, records: DataFrame) -> DataFrame:
    """Return the outcomes of a ``land_records`` dry run, without modifying the lake."""
    admission = writer.admit_records(records, lake.registry)
    return admission.outcomes(lake.raw.plan(admission.accepted, writer.ARRIVAL_ORDER))


class _IngestionJob:
    """The ingestion steps shared by all sources once their records are normalized."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.started_at = datetime.now(timezone.utc)
        self._batch_id = f"{new_batch_ids(*ENTITY_RUN_KEYS)} AS batch_id"

    def stage(self, records: DataFrame, tables: TableSelection = None) -> DataFrame:
        """Validate the tables' records, assign record ids and a batch id per entity run, and materialize them."""
        with_ids = writer.assign_record_ids(
            records, self.lake.registry.only(tables) if tables else self.lake.registry
        )
        return materialize(
            with_ids.selectExpr("*", self._batch_id), "records", codec=RECORD_CODEC
        )

    def land(
        self,
        inspected: DataFrame,
        staged: DataFrame,
        arrival: Sequence[str],
        runs: Sequence[DataFrame] = (),
    ) -> IngestionResult:
        """Write staged records and log the counts per entity run, including any ``runs`` that read no input."""
        attempts = union_all([inspected, *runs]).selectExpr(
            *ENTITY_RUN_KEYS, self._batch_id, "fault IS NOT NULL AS failed"
        )
        count_exprs = (
            ["inline(sightings)"]
            if "sightings" in staged.columns
            else ["run_id", "1L AS copies"]
        )
        input_counts = staged.selectExpr(
            "source", "entity", "is_valid", *count_exprs
        ).selectExpr("*", self._batch_id)
        log = self.lake.log("entity_runs")

        def prepare_run_log(landing: LandingResult) -> PublishFn:
            return log.draft(
                summarize_entity_runs(
                    attempts, input_counts, landing.inserted, self.started_at
                )
            )

        landing = self.lake.raw.land(staged, arrival, prepare_run_log)
        return IngestionResult(
            inspected,
            landing,
            self.lake.raw.record_table.last_write(),
            log.last_write(),
        )
