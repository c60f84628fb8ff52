"""Detect source incidents from the entity run log.

An entity is *down* from the end of a failed run to the end of its next successful run. An *incident*
is a maximal interval during which at least one entity of a source is down, so a provider outage
produces one row regardless of how many feeds and retries it affected.
"""

from pyspark.sql import DataFrame

from marketlake.functions.sql import literal
from marketlake.operators.grouping import aggregate
from marketlake.operators.history import build_scd2_periods
from marketlake.operators.sweep import merge_intervals, with_overlap_totals
from marketlake.session import materialize

_FEED_KEY = ("source", "entity")
_OUTAGE_BOUNDS = ("down_from", "down_until")
_RUN_BOUNDS = ("started_at", "ended_at")


def find_incidents(entity_runs_df: DataFrame) -> DataFrame:
    """Return one row per source and incident, with totals for its outages and the source's overlapping runs.

    If an incident is still open at the end of the log, ``recovered_at`` is null and its duration is
    measured up to that point. When an entity's runs end at the same time, a success takes precedence
    over failures. End times before the start are clamped to the start, and runs are deduplicated.
    """
    runs_df = entity_runs_df.selectExpr(
        "batch_id",
        *_FEED_KEY,
        "started_at",
        "greatest(started_at, ended_at) AS ended_at",
        "failed_count > 0 AS failed",
    )
    runs_df = materialize(runs_df.distinct(), "runs")
    log_end_expr = f"bigint({literal(runs_df.selectExpr('unix_micros(max(ended_at))').first()[0])})"
    outcomes_df = aggregate(runs_df, [*_FEED_KEY, "ended_at"], failed="every(failed)")
    # Extend open outages one microsecond past the end of the log, so one started by the last run is not empty.
    outages_df = (
        build_scd2_periods(outcomes_df, _FEED_KEY, "ended_at", ["failed"])
        .filter("failed")
        .selectExpr(
            "source",
            "valid_from AS down_from",
            f"coalesce(valid_to, timestamp_micros({log_end_expr} + 1)) AS down_until",
        )
    )
    incidents_df = merge_intervals(outages_df, _OUTAGE_BOUNDS, ["source"])
    return with_overlap_totals(
        incidents_df, runs_df, _OUTAGE_BOUNDS, _RUN_BOUNDS, ["source"]
    ).selectExpr(
        "source",
        "down_from",
        f"IF(unix_micros(down_until) > {log_end_expr}, NULL, down_until) AS recovered_at",
        f"(least(unix_micros(down_until), {log_end_expr}) - unix_micros(down_from)) / 1e6 AS down_seconds",
        "interval_count AS outage_count",
        "peak AS peak_entities_down",
        "overlap_count AS run_count",
        "overlap_seconds AS run_seconds",
    )
