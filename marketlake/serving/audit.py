"""JSON Lines audit log for the query gateway. Records query outcomes, never the SQL text."""

import hashlib
import json
import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.json import get_path, parse_strict
from marketlake.functions.sql import literal, evaluate_once
from marketlake.functions.times import parse_iso_timestamp, parse_instant
from marketlake.operators.joins import union_all
from marketlake.storage import Table, empty_frame
from marketlake.storage.folders import Folder

RETENTION = timedelta(days=30)

# Sort key for log lines: the file split, then the line's position within that split.
_POSITION_COLUMNS = (
    "format_string('%s@%020d', _metadata.file_name, _metadata.file_block_start) AS segment",
    "monotonically_increasing_id() AS line_no",
)


def statement_hash(sql: str) -> str:
    """Return the SHA-256 hash of a statement after normalizing whitespace."""
    return hashlib.sha256(" ".join(sql.split()).encode()).hexdigest()


def parse_audit_events(lines_df: DataFrame) -> DataFrame:
    """Add ``event`` and ``event_at`` columns, keeping only JSON objects with a valid timestamp."""
    event_at = parse_iso_timestamp(get_path("event", "timestamp", as_type="STRING"))
    return (
        lines_df.selectExpr("*", f"{evaluate_once(parse_strict('line'))} AS event")
        .selectExpr("*", f"{evaluate_once(event_at)} AS event_at")
        .filter("event_at IS NOT NULL")
    )


class AuditLog:
    """A directory-backed audit log that supports concurrent writes from multiple gateways.

    Object stores do not support appends, so each event is written as a small file in ``recent``.
    Pruning compacts the retained lines into ``kept`` and writes a manifest of exactly the files it
    read to ``consumed``, so late-arriving files are not lost. ``history_df`` seeds the log with
    existing lines (``line_no``, ``line``).
    """

    def __init__(
        self, spark: SparkSession, path: str, history_df: DataFrame | None = None
    ):
        self._spark = spark
        self._path = path
        self._recent = Folder(spark, f"{path}/recent")
        self._history = history_df

    def record(
        self, sql: str, duration_ms: float, row_count: int, error: str | None
    ) -> None:
        now = datetime.now(timezone.utc)
        event = {
            "timestamp": now.isoformat(),
            "sql_sha256": statement_hash(sql),
            "duration_ms": round(duration_ms, 3),
            "row_count": row_count,
            "success": error is None,
        } | ({"error": error} if error else {})
        file_name = f"statement-{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}.jsonl"
        self._recent.publish_text(file_name, json.dumps(event, sort_keys=True) + "\n")

    def lines(self) -> DataFrame:
        """Return all log lines, with ``segment, line_no`` as the sort key. Empty if the log does not exist."""
        return self._lines(self._kept(), self._recent_lines())

    def prune(
        self, now: str | datetime | None = None, retention: timedelta = RETENTION
    ) -> DataFrame:
        """Overwrite the log with the valid events within the retention period and return them."""
        cutoff = parse_instant(now or datetime.now(timezone.utc)) - retention
        compacted_table = self._kept()
        recent_df = self._recent_lines()
        manifest_id = uuid.uuid4().hex
        recent_df.select("file").distinct().write.parquet(
            f"{self._path}/consumed/{manifest_id}"
        )
        retained_df = parse_audit_events(
            self._lines(compacted_table, recent_df)
        ).filter(f"event_at >= {literal(cutoff)}")
        retained_df = retained_df.drop("event")
        # Safe to replace: in valid JSON, line breaks only occur as whitespace between tokens.
        single_line_expr = r"translate(line, '\r\n', '  ') AS value"
        compacted_table.replace(
            retained_df.orderBy("segment", "line_no").selectExpr(single_line_expr),
            consumed=manifest_id,
        )
        return retained_df

    def unused_paths(self) -> Iterator[str]:
        """Yield files and directories made obsolete by pruning, for an operator to delete between prune runs."""
        compacted_table = self._kept()
        yield from compacted_table.unused_folders()
        manifest_paths = Folder(self._spark, self._path).glob("consumed/*")
        yield from (
            path
            for path in manifest_paths
            if path.rpartition("/")[2] != compacted_table.notes.get("consumed")
        )
        yield from (
            f"{self._recent.path}/{row.file}"
            for row in self._consumed(compacted_table).toLocalIterator()
        )

    def _kept(self) -> Table:
        return Table(self._spark, f"{self._path}/kept", file_format="text")

    def _consumed(self, compacted_table: Table) -> DataFrame:
        if "consumed" not in compacted_table.notes:
            return empty_frame(self._spark, "file STRING")
        return self._spark.read.schema("file STRING").parquet(
            f"{self._path}/consumed/{compacted_table.notes['consumed']}"
        )

    def _recent_lines(self) -> DataFrame:
        """Read a snapshot of the files in ``recent``. Files added later do not appear in the DataFrame."""
        if not self._recent.exists(""):
            return empty_frame(self._spark, "file STRING")
        lines_df = self._spark.read.text(self._recent.path)
        return lines_df.selectExpr(
            *_POSITION_COLUMNS, "value AS line", "_metadata.file_name AS file"
        )

    def _lines(self, compacted_table: Table, recent_df: DataFrame) -> DataFrame:
        dfs = [empty_frame(self._spark, "segment STRING, line_no BIGINT, line STRING")]
        if compacted_table.exists:
            dfs.append(
                self._spark.read.text(compacted_table.folders()).selectExpr(
                    *_POSITION_COLUMNS, "value AS line"
                )
            )
        elif self._history is not None:
            dfs.append(self._history.selectExpr("'' AS segment", "line_no", "line"))
        return union_all(
            [
                *dfs,
                recent_df.join(self._consumed(compacted_table), "file", "anti").drop(
                    "file"
                ),
            ]
        )
