"""Command-line interface. Every command prints JSON lines and exits with status 1 if a run or a test failed."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from pathlib import Path
from pkgutil import resolve_name

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlake.errors import MarketLakeError
from marketlake.landing.runs import Route
from marketlake.landing.writer import summarize_writes
from marketlake.plans import ingest
from marketlake.plans.change_feed import list_changes, publish_changes
from marketlake.plans.lake import Lake
from marketlake.plans.refresh import (
    STAGING_ROUTES,
    SOURCES,
    resolve_file_routes,
    rebuild_affected_marts,
    refresh_declared_feed,
    refresh_sources,
)
from marketlake.plans.repair import compact_key_registry, repair_store
from marketlake.plans.replica import MartReplica
from marketlake.plans.warehouse import BuildResult
from marketlake.quality.audit import draw_sample
from marketlake.serving.audit import AuditLog
from marketlake.serving.gate import TIMEOUT_SECONDS, QueryGateway
from marketlake.session import scratch_scope
from marketlake.sources import files
from marketlake.sources.curated import (
    CURATED_LISTS,
    validate_markets,
    read_curated_list,
)
from marketlake.sources.dataset import SCHEMAS, Dataset
from marketlake.sources.inbox import scan_folder
from marketlake.streaming import alerts, health, landing, rollups, sessions, unpaired

STREAMING_JOBS = {
    job.name: job
    for job in (
        landing.RecordLanding,
        landing.FileImports,
        rollups.DailyCandles,
        rollups.TickerCandles,
        rollups.LatestQuotes,
        rollups.TickerBookPairs,
        health.FeedHealth,
        alerts.InactivityAlerts,
        sessions.PollSessions,
        unpaired.UnpairedPolls,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    lake = Lake(
        SparkSession.builder.appName("marketlake").getOrCreate(),
        args.lake,
        catalog=args.catalog,
    )
    try:
        with scratch_scope(lake.spark):
            return 0 if args.run(lake, args) else 1
    except (MarketLakeError, AnalysisException) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__)
    parser.add_argument(
        "--lake", required=True, help="the lake's folder on shared storage"
    )
    parser.add_argument(
        "--catalog",
        type=resolve_name,
        default="marketlake.models.catalog:CATALOG",
        help="the models, as MODULE:NAME",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    web_parser = add_command("ingest-web", _ingest_web, "responses")
    exchange_parser = add_command(
        "ingest-exchange", _ingest_exchange, "polls", "markets"
    )
    files_parser = add_command("import-files", _import_files, "contract", "path")
    changes_parser = add_command("import-changes", _import_changes, "table")
    add_command("land", _land_records, "records")
    refresh_parser = add_command("refresh", _refresh, "tables")
    add_command("ingest-feed", _ingest_feed, "declaration", "responses")
    stream_parser = add_command("stream", _run_stream)
    add_command("repair", _repair_raw_store)
    add_command("consolidate-keys", _consolidate_keys)
    publish_parser = add_command(
        "publish-changes", _publish_changes, "old_mark", "new_mark"
    )
    add_command("follow-changes", _follow_changes, "mart", "copy")
    sample_parser = add_command("sample", _write_audit_sample)
    build_parser = add_command("build", _build_marts)
    load_list_parser = add_command("load-list", _load_curated_list)
    query_parser = add_command("query", _run_query, "sql")
    describe_parser = add_command("describe", _describe_marts)
    prune_parser = add_command("prune-audit", _prune_audit)

    for subparser in (web_parser, exchange_parser):
        subparser.add_argument(
            "--entity", action="append", dest="entities", help="default: all"
        )
    for subparser in (web_parser, exchange_parser, files_parser):
        subparser.add_argument(
            "--rebuild", action="store_true", help="also rebuild the affected marts"
        )
    files_parser.add_argument(
        "--contracts", help="a JSON file that declares further contracts"
    )
    files_parser.add_argument(
        "--start", type=date.fromisoformat, help="first UTC date to backfill"
    )
    files_parser.add_argument(
        "--end", type=date.fromisoformat, help="last UTC date to backfill"
    )
    changes_parser.add_argument("--since", help="only rows updated after this ISO time")
    refresh_parser.add_argument(
        "--source",
        action="append",
        dest="sources",
        choices=SOURCES,
        help="default: all",
    )
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream_parser.add_argument(
        "--compact",
        action="store_true",
        help="first rewrite the job's tables into few files",
    )
    publish_parser.add_argument(
        "--mart", action="append", dest="marts", help="default: all"
    )
    sample_parser.add_argument("--size", type=int, default=100, help="records per feed")
    sample_parser.add_argument("--seed", default="audit")
    build_parser.add_argument(
        "selectors", nargs="*", default=["raw_records+"], help="MODEL or MODEL+"
    )
    load_list_parser.add_argument("name", choices=CURATED_LISTS)
    load_list_parser.add_argument("path")
    query_parser.add_argument(
        "--timeout", type=float, default=TIMEOUT_SECONDS, help="in seconds"
    )
    describe_parser.add_argument("mart", nargs="?")
    prune_parser.add_argument("--now", help="an ISO time; default: the clock")
    return parser


def _ingest_web(lake: Lake, args: argparse.Namespace) -> bool:
    """Ingest a Parquet table of web responses."""
    ingestion = ingest.ingest_web(
        lake, _read_parquet(lake, "api_responses", args.responses), args.entities
    )
    return _report_ingestion(lake, ingestion, STAGING_ROUTES if args.rebuild else ())


def _ingest_exchange(lake: Lake, args: argparse.Namespace) -> bool:
    """Ingest a Parquet table of exchange polls for the active markets listed in a CSV file."""
    markets = read_curated_list(lake.spark, "market_universe", args.markets)
    polls = _read_parquet(lake, "exchange_responses", args.polls)
    ingestion = ingest.ingest_exchange(lake, polls, markets, args.entities)
    return _report_ingestion(lake, ingestion, STAGING_ROUTES if args.rebuild else ())


def _import_files(lake: Lake, args: argparse.Namespace) -> bool:
    """Import a file, folder or glob of delimited files using a data contract."""
    custom_contracts = files.load_contracts(args.contracts) if args.contracts else ()
    (contract,) = files.select_contracts(
        [args.contract], [*files.CONTRACTS, *custom_contracts]
    )
    routes = resolve_file_routes(lake, [contract]) if args.rebuild else ()
    input_files = scan_folder(lake.spark, args.path, contract)
    ingestion = ingest.import_files(lake, input_files, [contract], args.start, args.end)
    return _report_ingestion(lake, ingestion, routes)


def _import_changes(lake: Lake, args: argparse.Namespace) -> bool:
    """Import an application's change table from Parquet."""
    changes = _read_parquet(lake, "change_records", args.table)
    return _report_ingestion(lake, ingest.import_changes(lake, changes, args.since))


def _land_records(lake: Lake, args: argparse.Namespace) -> bool:
    """Load a Parquet table of extracted records into the raw store."""
    write_results = ingest.land_records(
        lake, _read_parquet(lake, "extracted_records", args.records)
    )
    (total,) = _print_rows(summarize_writes(write_results, by=[]))
    return total["failed_count"] == 0


def _refresh(lake: Lake, args: argparse.Namespace) -> bool:
    """Run the daily load from a folder of pending responses, polls and files."""
    ingestions, build_result = refresh_sources(
        lake, Dataset(lake.spark, args.tables), args.sources or SOURCES
    )
    return all(
        [
            *(_report_ingestion(lake, ingestion) for ingestion in ingestions),
            _report_build(build_result),
        ]
    )


def _ingest_feed(lake: Lake, args: argparse.Namespace) -> bool:
    """Ingest and stage a Parquet table of responses for a feed declared in a JSON file."""
    declaration = json.loads(Path(args.declaration).read_text(encoding="utf-8"))
    return _report_ingestion(
        lake,
        refresh_declared_feed(
            lake, lake.spark.read.parquet(args.responses), declaration
        ).ingestion,
    )


def _run_stream(lake: Lake, args: argparse.Namespace) -> bool:
    """Run a streaming job over the new Parquet files in an inbox folder."""
    job = STREAMING_JOBS[args.job](lake)
    if args.compact:
        job.compact()
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    query = job.start(args.inbox, args.files_per_batch, **trigger)
    query.awaitTermination()
    _print_json(
        {
            "job": job.name,
            "tables": job.root,
            "last_batch": query.lastProgress and query.lastProgress.batchId,
        }
    )
    return True


def _consolidate_keys(lake: Lake, args: argparse.Namespace) -> bool:
    """Compact the key registry into sorted buckets."""
    compact_key_registry(lake.raw)
    _print_json({"buckets": lake.raw.key_table.notes["buckets"]})
    return True


def _publish_changes(lake: Lake, args: argparse.Namespace) -> bool:
    """Publish the mart rows that were inserted, deleted or updated between two load watermarks."""
    published = publish_changes(
        lake.warehouse, lake.raw.records(), args.old_mark, args.new_mark, args.marts
    )
    _print_rows(
        list_changes(published)
        .groupBy("mart", "change")
        .count()
        .orderBy("mart", "change")
    )
    return True


def _follow_changes(lake: Lake, args: argparse.Namespace) -> bool:
    """Sync a mart replica to the latest published watermark."""
    replica = MartReplica(lake.warehouse, args.mart, args.copy)
    _print_json({"applied": len(replica.catch_up()), "mark": replica.mark})
    return True


def _write_audit_sample(lake: Lake, args: argparse.Namespace) -> bool:
    """Write an audit sample of every feed and print the estimated totals."""
    _print_rows(
        draw_sample(
            lake.raw.records(), f"{lake.root}/audit_sample", args.size, args.seed
        ).estimates
    )
    return True


def _repair_raw_store(lake: Lake, args: argparse.Namespace) -> bool:
    """Compact the raw store, quarantine duplicate rows and register missing IDs."""
    repair_result = repair_store(lake)
    _print_json(
        {
            "quarantined": repair_result.quarantined.count(),
            "keys_without_rows": repair_result.keys_without_rows.count(),
        }
    )
    return True


def _build_marts(lake: Lake, args: argparse.Namespace) -> bool:
    """Rebuild and test the selected marts, by default all those downstream of the raw store."""
    return _report_build(
        lake.warehouse.build({"raw_records": lake.raw.records()}, args.selectors)
    )


def _load_curated_list(lake: Lake, args: argparse.Namespace) -> bool:
    """Publish and test a curated list from a CSV file."""
    curated_df = read_curated_list(lake.spark, args.name, args.path)
    if args.name == "market_universe":
        status_counts = _print_rows(
            validate_markets(curated_df).groupBy("verdict").count()
        )
        return all(row["verdict"] in ("active", "inactive") for row in status_counts)
    return _report_build(lake.warehouse.build({args.name: curated_df}))


def _run_query(lake: Lake, args: argparse.Namespace) -> bool:
    """Run a single SQL statement through the query gateway."""
    gateway = QueryGateway(
        lake.warehouse, _audit_log(lake), timeout_seconds=args.timeout
    )
    _print_json(asdict(gateway.execute(args.sql)))
    return True


def _describe_marts(lake: Lake, args: argparse.Namespace) -> bool:
    """List the queryable marts, or describe one."""
    gateway = QueryGateway(lake.warehouse, _audit_log(lake))
    _print_json(gateway.describe(args.mart) if args.mart else gateway.list_marts())
    return True


def _prune_audit(lake: Lake, args: argparse.Namespace) -> bool:
    """Drop audit events that are past their retention period."""
    _print_json({"kept": _audit_log(lake).prune(args.now).count()})
    return True


def _read_parquet(lake: Lake, table: str, path: str) -> DataFrame:
    return lake.spark.read.schema(SCHEMAS[table]).parquet(path)


def _audit_log(lake: Lake) -> AuditLog:
    return AuditLog(lake.spark, f"{lake.root}/audit")


def _report_ingestion(
    lake: Lake, ingestion: ingest.IngestionResult, routes: Sequence[Route] = ()
) -> bool:
    succeeded = all(
        total["failed_count"] == 0 for total in _print_rows(ingestion.totals())
    )
    return (
        _report_build(rebuild_affected_marts(lake, routes)) and succeeded
        if routes
        else succeeded
    )


def _report_build(result: BuildResult) -> bool:
    _print_json(
        {
            "marts": list(result.marts),
            "passed": result.tests.passed,
            "failed": result.tests.failed,
        }
    )
    return result.tests.passed


def _print_rows(summary: DataFrame) -> list[dict]:
    rows = [row.asDict() for row in summary.collect()]
    for row in rows:
        _print_json(row)
    return rows


def _print_json(value: object) -> None:
    print(json.dumps(value, default=str))
