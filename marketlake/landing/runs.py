"""Entity run metrics, totals per source run, and completion events."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from marketlake.functions.sql import literal
from marketlake.landing.store import table_predicate
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all

COUNT_COLUMNS = (
    "extracted_count",
    "inserted_count",
    "skipped_duplicate_count",
    "invalid_count",
    "failed_count",
)

# Conditions under which a run without failures counts as loading new data. Unlisted sources emit no events.
WEB_COMPLETION_CONDITION = "inserted_count > 0"
FILE_COMPLETION_CONDITION = "inserted_count > invalid_count"
COMPLETION_CONDITIONS = {
    "aggregator": WEB_COMPLETION_CONDITION,
    "equities": WEB_COMPLETION_CONDITION,
    "csv_import": FILE_COMPLETION_CONDITION,
}


@dataclass(frozen=True)
class Route:
    """Event routing for one source and entity: the trigger condition (``gate``) and the models to rebuild."""

    source: str
    entity: str
    gate: str | None
    declared_selector: str | None = None

    @property
    def name(self) -> str:
        return f"{self.source}/{self.entity}"

    @property
    def selector(self) -> str:
        return self.declared_selector or f"stg_{self.source}__{self.entity}+"


def summarize_entity_runs(
    attempts: DataFrame, extracted: DataFrame, inserted: DataFrame, started_at: datetime
) -> DataFrame:
    """Return one row of metrics per entity run, including failed and empty runs. Each run is one batch.

    ``attempts`` has ``batch_id``, ``run_id``, ``source``, ``entity`` and ``failed`` for every
    response or file. ``extracted`` holds the records read from them, with ``copies`` counting each
    record's occurrences in the batch. ``inserted`` holds the rows that were written.
    """
    combined = union_all(
        [
            attempts,
            extracted.selectExpr("batch_id", "is_valid", "copies"),
            inserted.selectExpr("batch_id", "TRUE AS stored"),
        ]
    )
    return aggregate(
        combined,
        ["batch_id"],
        run_id="max(run_id)",
        source="max(source)",
        entity="max(entity)",
        started_at=literal(started_at),
        ended_at="current_timestamp()",
        extracted_count="coalesce(sum(copies), 0)",
        inserted_count="count(stored)",
        skipped_duplicate_count="coalesce(sum(copies), 0) - count(stored)",
        invalid_count="sum(IF(NOT is_valid, copies, 0))",
        failed_count="max(IF(failed, 1L, 0L))",
    )


def sum_run_counts(entity_runs: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate entity run metrics by ``keys``. Duplicate log entries are counted once."""
    return aggregate(
        entity_runs.distinct(),
        keys,
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        entity_count="count(*)",
        failed_entities="count_if(failed_count > 0)",
        **{name: f"sum({name})" for name in COUNT_COLUMNS},
    )


def filter_completed_runs(entity_runs: DataFrame) -> DataFrame:
    """Return the distinct entity runs that have no failures and meet their source's completion condition."""
    predicates = (
        f"(source = {literal(source)} AND {condition})"
        for source, condition in COMPLETION_CONDITIONS.items()
    )
    return entity_runs.filter(
        f"failed_count = 0 AND ({' OR '.join(predicates)})"
    ).distinct()


def build_completion_events(entity_runs: DataFrame) -> DataFrame:
    """Build one event per completed run, with a selector for the models to rebuild."""
    return _build_events(
        filter_completed_runs(entity_runs), "concat('stg_', source, '__', entity, '+')"
    )


def build_routed_events(entity_runs: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Build completion events for runs that have no failures and meet their route's trigger condition."""
    route_cases = (
        f"WHEN {table_predicate(route.source, route.entity)} AND {route.gate or 'FALSE'} THEN {literal(route.selector)}"
        for route in routes
    )
    selector = (
        f"CASE WHEN failed_count > 0 THEN string(NULL) {' '.join(route_cases)} END"
    )
    return _build_events(entity_runs, selector).filter("selector IS NOT NULL")


def _build_events(runs: DataFrame, selector: str) -> DataFrame:
    resource_id = "concat('raw.', source, '.', entity)"
    return runs.selectExpr(
        "batch_id",
        f"concat({resource_id}, '.completed') AS event_name",
        f"{resource_id} AS resource_id",
        "source",
        "entity",
        f"{selector} AS selector",
        "extracted_count",
        "inserted_count",
        "skipped_duplicate_count AS skipped_count",
        "failed_count",
    )
