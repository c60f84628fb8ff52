"""Reconcile the entity run log with the capture schedule and with gaps in the data."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from marketlake.functions.sql import literal
from marketlake.operators.grouping import aggregate
from marketlake.operators.intervals import overlap_join
from marketlake.operators.joins import join_summary
from marketlake.operators.periods import SECONDS_PER_DAY, SECONDS_PER_HOUR
from marketlake.session import materialize
from marketlake.storage import local_frame

GAP_BOUNDS = ("gap_after", "gap_before")


@dataclass(frozen=True)
class CaptureSchedule:
    """An entity's capture interval and its offset from UTC midnight, both in seconds."""

    entity: str
    every_seconds: int
    offset_seconds: int = 0


# Capture schedule for each of the aggregator's entities.
AGGREGATOR_SCHEDULE = (
    CaptureSchedule("coins_list", SECONDS_PER_DAY),
    CaptureSchedule("asset_platforms_list", SECONDS_PER_DAY, 15 * 60),
    CaptureSchedule("coins_ohlc", SECONDS_PER_DAY, 3 * SECONDS_PER_HOUR),
    CaptureSchedule(
        "coins_market_chart", SECONDS_PER_DAY, 3 * SECONDS_PER_HOUR + 15 * 60
    ),
    CaptureSchedule("coins_markets", SECONDS_PER_DAY, 3 * SECONDS_PER_HOUR + 30 * 60),
    CaptureSchedule("global", SECONDS_PER_HOUR),
    CaptureSchedule("global_defi", SECONDS_PER_HOUR, 15 * 60),
)


def get_source_runs(entity_runs_df: DataFrame, source: str) -> DataFrame:
    """Return a source's deduplicated entity runs with a ``failed`` flag."""
    runs_df = entity_runs_df.filter(f"source = {literal(source)}")
    return runs_df.selectExpr(
        "batch_id", "entity", "started_at", "ended_at", "failed_count > 0 AS failed"
    ).distinct()


def match_runs_to_gaps(gaps_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add to each gap its overlapping run counts, total overlap duration and ``failed_batch_id``.

    ``failed_batch_id`` is the failed run with the longest overlap, with ties broken by lowest id. An
    outage leaves the same gap in every series, so gap intervals are deduplicated before the join.
    """
    gaps_df = materialize(gaps_df, "gaps")
    run_intervals_df = runs_df.selectExpr(
        "batch_id", "failed", "started_at", "greatest(started_at, ended_at) AS until"
    )
    overlap_stats_df = aggregate(
        overlap_join(
            gaps_df.select(*GAP_BOUNDS).distinct(),
            run_intervals_df,
            GAP_BOUNDS,
            ("started_at", "until"),
        ),
        GAP_BOUNDS,
        run_count="count(*)",
        failed_runs="count_if(failed)",
        overlap_seconds="double(sum(CAST(overlap_micros AS DECIMAL(20, 0)))) / 1e6",
        failed_batch_id="min(IF(failed, struct(-overlap_micros, batch_id), NULL)).batch_id",
    )
    return join_summary(gaps_df, overlap_stats_df, GAP_BOUNDS, "left").fillna(
        0, ["run_count", "failed_runs", "overlap_seconds"]
    )


def check_schedule(
    runs_df: DataFrame, schedule: Sequence[CaptureSchedule]
) -> DataFrame:
    """Return one row per entity and scheduled slot between the earliest and latest start of any run.

    Each run is assigned to its entity's latest slot due at or before its start. ``status`` is
    ``missed``, ``failed`` or ``ok``, and ``bad_streak`` counts the slots since the last ``ok`` one.
    """
    schedule_df = local_frame(
        runs_df.sparkSession,
        map(astuple, schedule),
        "entity STRING, every BIGINT, offset BIGINT",
    )
    runs_df = materialize(runs_df, "runs")
    first_start, last_start = runs_df.selectExpr(
        "unix_micros(min(started_at))", "unix_micros(max(started_at))"
    ).first()

    def build_slot_expr(micros_expr: str) -> str:
        return f"bigint(floor((CAST({micros_expr} AS DECIMAL(20, 0)) - offset * 1000000) / (every * 1000000)))"

    slots_df = schedule_df.selectExpr(
        "*",
        f"explode(sequence({build_slot_expr(literal(first_start))}, {build_slot_expr(literal(last_start))})) AS slot",
    )
    due_slots_df = slots_df.selectExpr(
        "*", "(slot * every + offset) * 1000000 AS due"
    ).filter(f"due >= {literal(first_start)}")
    run_stats_df = aggregate(
        runs_df.join(schedule_df, "entity"),
        ["entity", f"{build_slot_expr('unix_micros(started_at)')} AS slot"],
        run_count="count(*)",
        failed_runs="count_if(failed)",
        finished="min(IF(failed, NULL, unix_micros(ended_at)))",
    )
    # Each window partition is bounded by the entity's number of scheduled slots.
    running_window = "OVER (PARTITION BY entity ORDER BY slot)"
    last_ok_slot = f"coalesce(max(IF(finished IS NULL, NULL, slot)) {running_window}, min(slot) {running_window} - 1)"
    return (
        due_slots_df.join(run_stats_df, ["entity", "slot"], "left")
        .fillna(0, ["run_count", "failed_runs"])
        .selectExpr(
            "entity",
            "timestamp_micros(due) AS due_at",
            "run_count",
            "failed_runs",
            "CASE WHEN run_count = 0 THEN 'missed' WHEN finished IS NULL THEN 'failed' ELSE 'ok' END AS status",
            "(finished - due) / 1e6 AS delay_seconds",
            f"slot - {last_ok_slot} AS bad_streak",
        )
    )
