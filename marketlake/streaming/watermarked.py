"""Base class for streaming jobs that evict state by watermark without losing late rows.

Spark's stateful operators silently drop rows behind the watermark. To capture them, the job unions
the raw input with the operators' output and mirrors Spark's watermark to identify exactly which
rows were dropped.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame

from marketlake.operators.joins import union_all
from marketlake.plans.lake import Lake
from marketlake.session import SHUFFLE_PARTITIONS_KEY, materialize
from marketlake.storage import Table
from marketlake.streaming.job import HistoryTable, StreamJob, append_idempotent


class WatermarkedJob(StreamJob):
    """Appends finalized rows to ``results`` exactly once, and late rows to ``quarantine`` with a ``reason``.

    Input files should arrive ordered by the event-time column ``clock``, or at most
    ``disorder_seconds`` out of order. Rows with the same ``row_key`` are duplicates. The number of
    state partitions is fixed on the first run: the session's shuffle partitions if configured,
    otherwise one per core.
    """

    clock: str
    row_key: tuple[str, ...]
    result_table: str

    def __init__(self, lake: Lake, disorder_seconds: int):
        super().__init__(lake)
        self.results = Table(self.spark, f"{self.root}/{self.result_table}")
        self.quarantine = HistoryTable(self, "quarantine", time=self.clock)
        self._disorder_seconds = disorder_seconds
        if self.spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
            self.state_partitions = self.spark.sparkContext.defaultParallelism

    @abstractmethod
    def settle(self, watermarked_stream: DataFrame) -> DataFrame:
        """Return the results finalized by the watermark."""

    @abstractmethod
    def late_reason(self, watermark_micros: int) -> str:
        """Return a SQL expression for why ``settle`` drops a row at this watermark, or null if it does not."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union the finalized rows, wrapped in a ``result`` struct, with the raw input rows."""
        watermarked_stream = stream.withWatermark(
            self.clock, f"{self._disorder_seconds} seconds"
        )
        return union_all(
            [self.settle(watermarked_stream).selectExpr("struct(*) AS result"), stream]
        )

    def handle(self, batch: DataFrame, batch_no: int) -> None:
        # The watermark computed from batch N evicts state in batch N+1, but only drops late rows from batch N+2.
        late_event_watermark, eviction_watermark = self._watermarks
        classified_df = batch.selectExpr(
            "*", f"{self.late_reason(late_event_watermark)} AS reason"
        ).selectExpr(
            "result",
            "IF(reason IS NULL, NULL, struct(* EXCEPT (result))) AS late",
            f"unix_millis({self.clock}) * 1000 AS clock",
        )
        classified_df = materialize(classified_df, self.name)
        self.quarantine.add_unseen(
            classified_df.filter("late IS NOT NULL").select("late.*"),
            self.row_key,
            batch_no,
        )
        next_watermark_expr = f"greatest(max(clock) - {self._disorder_seconds * 1_000_000}, {eviction_watermark})"
        finalized_df = classified_df.filter("result IS NOT NULL").select("result.*")
        append_idempotent(
            self.results,
            finalized_df,
            batch_no,
            watermarks=(
                eviction_watermark,
                classified_df.selectExpr(next_watermark_expr).first()[0],
            ),
        )

    @property
    def _watermarks(self) -> tuple[int, int]:
        """The watermarks before and after the last batch, in microseconds."""
        return self.results.notes.get("watermarks", (0, 0))
