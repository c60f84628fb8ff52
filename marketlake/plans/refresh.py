"""Refresh jobs that ingest data and rebuild the affected marts."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import array_of, comma_join, literal
from marketlake.landing.runs import (
    COMPLETION_CONDITIONS,
    WEB_COMPLETION_CONDITION,
    Route,
    filter_completed_runs,
    build_routed_events,
)
from marketlake.models.catalog import STAGING_VIEWS, build_staging_model
from marketlake.models.graph import Catalog
from marketlake.models.staging import StagingView
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.operators.periods import month_partition_expr
from marketlake.plans.ingest import (
    IngestionResult,
    import_files,
    ingest_exchange,
    ingest_feeds,
    ingest_web,
)
from marketlake.plans.lake import Lake
from marketlake.plans.update import update_marts
from marketlake.plans.warehouse import BuildResult, Warehouse
from marketlake.session import materialize
from marketlake.sources.declared import parse_feed_declaration, build_payload_schema
from marketlake.sources.files import CONTRACTS, FileContract
from marketlake.sources.providers import WEB_FEEDS

STAGING_ROUTES = tuple(
    Route(view.source, view.entity, COMPLETION_CONDITIONS.get(view.source))
    for view in STAGING_VIEWS
)
SOURCES = tuple(dict.fromkeys(route.source for route in STAGING_ROUTES))


@dataclass(frozen=True)
class RefreshResult:
    ingestion: IngestionResult
    build: BuildResult


def refresh_web(
    lake: Lake, responses: DataFrame, entities: Iterable[str] | None = None
) -> RefreshResult:
    """Ingest web responses for the given entities (default: all), then rebuild and test the affected models."""
    return RefreshResult(
        ingest_web(lake, responses, entities), rebuild_affected_marts(lake)
    )


def refresh_declared_feed(
    lake: Lake, responses: DataFrame, declaration: Mapping
) -> RefreshResult:
    """Ingest responses for a config-defined feed, write its staging model and emit its completion events.

    ``responses`` must contain response_id, run_id, fetched_at, body and the feed's parameters;
    http_status is optional. Unless the lake's catalog already defines a staging model, a default one is
    added with each valid record's ids, timestamps, batch and payload. An invalid declaration is
    rejected before anything is written.
    """
    feed = parse_feed_declaration(declaration)
    if lake.registry.get(feed.source, feed.entity) is None:
        lake.registry.register(build_payload_schema(feed))
    view = StagingView(
        feed.source,
        feed.entity,
        ("observed_at",),
        (),
        month_partition_expr("extracted_at"),
        keeps_versions=True,
    )
    if view.name not in lake.warehouse.catalog:
        lake.warehouse.catalog = Catalog(
            [*lake.warehouse.catalog.values(), build_staging_model(view)]
        )
    constants = {"source": feed.source, "entity": feed.entity}
    constants |= {} if "http_status" in responses.columns else {"http_status": 200}
    ingestion = ingest_feeds(
        lake,
        responses.withColumns({name: lit(constants[name]) for name in constants}),
        [feed],
    )
    return RefreshResult(
        ingestion,
        rebuild_affected_marts(
            lake, [Route(feed.source, feed.entity, WEB_COMPLETION_CONDITION)]
        ),
    )


def refresh_files(
    lake: Lake, deliveries: DataFrame, contracts: Sequence[FileContract] = CONTRACTS
) -> RefreshResult:
    """Import files, then rebuild and test the models their contracts select. Unknown selectors fail before import."""
    routes = resolve_file_routes(lake, contracts)
    return RefreshResult(
        import_files(lake, deliveries, contracts), rebuild_affected_marts(lake, routes)
    )


def refresh_files_with_contract(
    lake: Lake, deliveries: DataFrame, contract: FileContract
) -> RefreshResult:
    """Run ``refresh_files`` with one contract for all files, overriding their ``contract_id``."""
    return refresh_files(
        lake, deliveries.withColumn("contract_id", lit(contract.name)), [contract]
    )


def resolve_file_routes(lake: Lake, contracts: Sequence[FileContract]) -> list[Route]:
    """Validate the contracts' selectors against the lake's catalog and return their routes."""
    lake.warehouse.catalog.select(contract.route.selector for contract in contracts)
    return [contract.route for contract in contracts]


def refresh_sources(
    lake: Lake,
    pending_inputs: Mapping[str, DataFrame],
    sources: Sequence[str] = SOURCES,
) -> tuple[list[IngestionResult], BuildResult]:
    """Run the daily load: ingest pending data for the given sources (default: all), then update their marts.

    ``pending_inputs`` must contain whichever of api_responses, exchange_responses, market_universe and
    csv_files those sources require.
    """
    if not sources or not set(sources) <= set(SOURCES):
        raise ConfigurationError(
            f"cannot refresh {list(sources)}; choose from {list(SOURCES)}"
        )
    ingestions = []
    if entities := [feed.entity for feed in WEB_FEEDS if feed.source in sources]:
        ingestions.append(ingest_web(lake, pending_inputs["api_responses"], entities))
    if "exchange" in sources:
        ingestions.append(
            ingest_exchange(
                lake,
                pending_inputs["exchange_responses"],
                pending_inputs["market_universe"],
            )
        )
    if "csv_import" in sources:
        ingestions.append(import_files(lake, pending_inputs["csv_files"]))
    return ingestions, rebuild_affected_marts(
        lake, [route for route in STAGING_ROUTES if route.source in sources]
    )


def rebuild_affected_marts(
    lake: Lake, routes: Sequence[Route] = STAGING_ROUTES
) -> BuildResult:
    """Update the marts of routes with new valid rows, then emit events for their completed runs.

    Pending updates are derived from the raw store, and events from the entity run log, which has the
    actual counts. The watermarks for both are committed with the events, after the marts are updated.
    A rerun after a failure therefore completes the marts, even though it inserts no records itself.
    """
    runs = lake.log("entity_runs")
    events = lake.log("completion_events")
    watermarks = events.notes.get("marks", {})
    routes_by_watermark = defaultdict(list)
    for route in routes:
        routes_by_watermark[tuple(watermarks.get(route.name, (0, 0)))].append(route)
    new_rows = union_all(
        lake.raw.added(raw_watermark, [(route.source, route.entity) for route in group])
        for (raw_watermark, _), group in routes_by_watermark.items()
    )
    # Safe to collect: at most one row per route.
    changed_tables = set(
        new_rows.filter("is_valid").select("source", "entity").distinct().collect()
    )
    selectors = [
        route.selector
        for route in routes
        if (route.source, route.entity) in changed_tables
    ]
    build = update_marts(lake.warehouse, lake.raw, selectors)
    event_dfs = (
        build_routed_events(runs.read(runs.appends(run_watermark)), group)
        for (_, run_watermark), group in routes_by_watermark.items()
    )
    new_watermark = lake.raw.record_table.last_append, runs.last_append
    events.append(
        union_all(event_dfs),
        marks=watermarks | {route.name: new_watermark for route in routes},
    )
    return build


def get_mart_triggers(entity_runs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per mart downstream of a completed entity run, with its trigger count and latest trigger."""
    downstream_marts = {
        view.entity: [
            model.name for model in catalog.select([f"{view.name}+"]) if model.is_mart
        ]
        for view in STAGING_VIEWS
        if view.source in COMPLETION_CONDITIONS
    }
    map_entries = comma_join(
        f"{literal(entity)}, {array_of(names)}"
        for entity, names in downstream_marts.items()
    )
    return aggregate(
        filter_completed_runs(entity_runs).selectExpr(
            "*", f"explode(map({map_entries})[entity]) AS mart"
        ),
        ["mart"],
        trigger_count="count(*)",
        last_triggered_at="max(ended_at)",
        last_batch_id="max(struct(ended_at, batch_id)).batch_id",
    )


def rebuild_triggered_marts(
    warehouse: Warehouse, entity_runs: DataFrame, inputs: Mapping[str, DataFrame]
) -> tuple[DataFrame, BuildResult]:
    """Rebuild and test the marts triggered by an entity run log, once per mart."""
    triggers = materialize(
        get_mart_triggers(entity_runs, warehouse.catalog), "triggers"
    )
    # Safe to collect: at most one row per mart.
    return triggers, warehouse.build(inputs, [row.mart for row in triggers.collect()])
