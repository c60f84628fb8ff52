"""Sessionization of exchange polls per market."""

from pyspark.sql import DataFrame

from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import join_summary, union_all
from marketlake.operators.periods import day_partition_expr, collect_partitions
from marketlake.operators.sessions import SESSION_BOUNDS, merge_sessions
from marketlake.plans.lake import Lake
from marketlake.plans.upserts import replace_rows
from marketlake.session import materialize
from marketlake.sources.curated import MARKET_KEY
from marketlake.storage import PartitionedTable
from marketlake.streaming.job import HistoryTable, StreamJob, is_batch_committed

_COUNT_COLUMNS = ("poll_count", "book_count", "failed_count")


class PollSessions(StreamJob):
    """Maintains ``sessions``: each market's polls, grouped into sessions with gaps of at most ``gap_seconds``.

    Polls can arrive arbitrarily late, which rules out a watermark. Session state is therefore kept
    in the output table, and each batch merges its new polls with the nearby stored sessions. A
    merged session replaces the sessions it was built from.
    """

    name = "poll_sessions"
    input_table = "exchange_responses"

    def __init__(self, lake: Lake, gap_seconds: int = 120):
        super().__init__(lake)
        self.sessions = PartitionedTable(
            self.spark, f"{self.root}/sessions", day_partition_expr("session_end")
        )
        self._polls = HistoryTable(self, "polls", time="fetched_at")
        self._gap_seconds = gap_seconds

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "response_id",
            *MARKET_KEY,
            "fetched_at",
            "1L AS poll_count",
            "bigint(entity = 'order_book') AS book_count",
            "bigint(body IS NULL) AS failed_count",
        )

    def handle(self, batch: DataFrame, batch_no: int) -> None:
        if is_batch_committed(self.sessions, batch_no):
            return
        new_polls = self._polls.add_unseen(batch, ["response_id"], batch_no)
        new_sessions = new_polls.selectExpr(
            *MARKET_KEY,
            *(f"fetched_at AS {bound}" for bound in SESSION_BOUNDS),
            *_COUNT_COLUMNS,
        )
        existing_sessions = self._within_reach(new_sessions)
        merged_sessions = materialize(
            merge_sessions(
                new_sessions.unionByName(existing_sessions),
                MARKET_KEY,
                self._gap_seconds,
                _COUNT_COLUMNS,
            ),
            "sessions",
        )
        partitions = collect_partitions(
            union_all([existing_sessions, merged_sessions]), self.sessions.partition
        )
        replace_rows(
            self.sessions,
            existing_sessions,
            merged_sessions,
            [*MARKET_KEY, "session_start"],
            partitions,
            batch_no=batch_no,
        )

    def _within_reach(self, new_sessions: DataFrame) -> DataFrame:
        """Return stored sessions that overlap the time range of each market's new polls, padded by the gap."""
        if not self.sessions.exists:
            return new_sessions.limit(0)
        gap = f"INTERVAL {self._gap_seconds} SECONDS"
        time_ranges = aggregate(
            new_sessions,
            MARKET_KEY,
            low=f"min(session_start) - {gap}",
            high=f"max(session_end) + {gap}",
        )
        (first_day,) = time_ranges.selectExpr(day_partition_expr("min(low)")).first()
        stored_sessions = self.sessions.read(
            {day for day in self.sessions.folders() if day >= first_day}
        )
        overlapping_sessions = join_summary(
            stored_sessions, time_ranges, MARKET_KEY
        ).filter("session_end >= low AND session_start <= high")
        return materialize(overlapping_sessions.drop("low", "high"), "near-sessions")
