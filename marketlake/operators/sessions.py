"""Incremental sessionization, so that late-arriving events can be merged into previously stored sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.errors import ConfigurationError
from marketlake.functions.times import period_number
from marketlake.operators.grouping import aggregate

SESSION_BOUNDS = ("session_start", "session_end")


def merge_sessions(
    sessions: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    count_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's sessions that are at most ``gap_seconds`` apart, and sum their ``count_cols``.

    An event is a session whose ``session_start`` equals its ``session_end``. Sessions that start in
    the same gap-sized time bucket always merge, so they are pre-aggregated before the shuffle. The
    session window then receives at most one row per key and bucket, even for a hot key.
    """
    if gap_seconds < 1:
        raise ConfigurationError("the gap between sessions must be at least a second")
    measures = {
        "session_start": "min(session_start)",
        "session_end": "max(session_end)",
    }
    measures |= {name: f"sum({name})" for name in count_cols}
    buckets = aggregate(
        sessions,
        [*keys, f"{period_number('session_start', gap_seconds)} AS _stretch"],
        **measures,
    )
    duration = "CAST(unix_micros(session_end) - unix_micros(session_start) AS DECIMAL(18, 0)) * 0.000001"
    window = f"session_window(session_start, make_interval(0, 0, 0, 0, 0, 0, {duration} + {gap_seconds}))"
    return aggregate(buckets, [*keys, window], **measures).select(*keys, *measures)
