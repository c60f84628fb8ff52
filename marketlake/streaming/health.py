"""Hourly ingestion metrics per feed, finalized by a watermark.

Records are deduplicated on ``id`` and ``loaded_at`` and assigned to the hour of ``extracted_at``.
``loaded_at`` drives the watermark, but a record's event time is the time its hourly window closes.
A single watermark therefore both emits a window and evicts its aggregation and deduplication state.
"""

from pyspark.sql import DataFrame

from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.operators.periods import SECONDS_PER_HOUR
from marketlake.plans.lake import Lake
from marketlake.streaming.job import with_event_time
from marketlake.streaming.watermarked import WatermarkedJob

FEED_HOUR_KEY = ("source", "entity", "hour_start")

_HOUR_START = "date_trunc('HOUR', extracted_at)"


class FeedHealth(WatermarkedJob):
    """Append each closed hour's metrics to ``results`` exactly once, and late records to ``quarantine``.

    A record is late if it is loaded ``open_seconds`` or more after the start of its hour. Files
    should arrive in load order, or at most ``disorder_seconds`` out of order. A record that was
    loaded on time but reaches the stream after its hour was emitted is also quarantined, with
    ``reason`` set to ``hour_closed`` instead of ``loaded_late``. The same applies to a duplicate
    that arrives after its deduplication state was evicted.
    """

    name = "feed_health"
    input_table = "raw_records"
    clock = "loaded_at"
    row_key = ("id", "loaded_at")
    result_table = "hours"

    def __init__(
        self,
        lake: Lake,
        open_seconds: int = 2 * SECONDS_PER_HOUR,
        disorder_seconds: int = 0,
    ):
        super().__init__(lake, disorder_seconds)
        self._open_for = f"INTERVAL {open_seconds} SECONDS"
        self._closes_at = f"{_HOUR_START} + {self._open_for}"

    def settle(self, watermarked_df: DataFrame) -> DataFrame:
        on_time_df = watermarked_df.filter(f"loaded_at < {self._closes_at}").selectExpr(
            "source",
            "entity",
            "id",
            "is_valid",
            "unix_micros(loaded_at) AS loaded",
            "unix_micros(loaded_at) - unix_micros(extracted_at) AS delay",
            f"{self._closes_at} AS closes_at",
        )
        records_df = with_event_time(
            on_time_df, "closes_at", watermarked_df.schema["loaded_at"]
        )
        hourly_df = aggregate(
            records_df.dropDuplicatesWithinWatermark(["id", "loaded"]),
            ["source", "entity", "closes_at"],
            count="count(*)",
            sum="sum(int(NOT is_valid))",
            max="max(delay)",
        )
        return self._figures(hourly_df)

    def late_reason(self, watermark_micros: int) -> str:
        return f"""CASE
            WHEN loaded_at >= {self._closes_at} THEN 'loaded_late'
            WHEN unix_micros({self._closes_at}) <= {watermark_micros} THEN 'hour_closed'
        END"""

    def open_hours(self) -> DataFrame:
        """Read the partial metrics for hours that are still open from the state store."""
        state_df = self.state("stateStoreSave").select("key.*", "value.*")
        return self._figures(
            state_df.filter(f"unix_micros(closes_at) > {self._watermarks[0]}")
        )

    def report(self) -> DataFrame:
        """Return one row of metrics, including ``late_count``, per feed and open or closed hour with records."""
        late_df = self.quarantine.read().selectExpr(
            "source", "entity", f"{_HOUR_START} AS hour_start", "reason"
        )
        return aggregate(
            union_all([self.results.read(), self.open_hours(), late_df]),
            FEED_HOUR_KEY,
            on_time_count="coalesce(sum(on_time_count), 0)",
            invalid_count="coalesce(sum(invalid_count), 0)",
            max_delay_seconds="max(max_delay_seconds)",
            late_count="count(reason)",
        )

    def _figures(self, hourly_df: DataFrame) -> DataFrame:
        return hourly_df.selectExpr(
            "source",
            "entity",
            f"closes_at - {self._open_for} AS hour_start",
            "count AS on_time_count",
            "sum AS invalid_count",
            "max / 1e6 AS max_delay_seconds",
        )
