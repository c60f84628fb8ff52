"""The query gateway, the single entry point for consumer access to the marts."""

import threading
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructType,
    TimestampType,
)

from marketlake.errors import PolicyError, QueryTimeoutError
from marketlake.functions.times import format_utc_timestamp
from marketlake.models.columns import JSON_COLUMNS
from marketlake.plans.warehouse import Warehouse
from marketlake.serving.audit import AuditLog
from marketlake.serving.policy import validate_query
from marketlake.session import SHUFFLE_PARTITIONS_KEY, configure

MAX_ROWS = 1_000
TIMEOUT_SECONDS = 15


@dataclass(frozen=True)
class QueryResult:
    """A row-limited query result. ``columns`` holds ``(name, type)`` pairs, with types from before JSON conversion."""

    columns: list[tuple[str, str]]
    rows: list[tuple]
    truncated: bool


class QueryGateway:
    """Runs consumer SQL in an isolated Spark session where only the served marts are registered.

    By default, all built marts are served, pinned to their versions when the gateway was created.

    On timeout, the query's Spark jobs are cancelled. A task inside a nested-loop join only detects
    cancellation when it next reads input, so shared clusters should also set
    ``spark.task.reaper.enabled`` and ``spark.task.reaper.killTimeout``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        audit_log: AuditLog,
        marts: Iterable[str] | None = None,
        max_rows: int = MAX_ROWS,
        timeout_seconds: float = TIMEOUT_SECONDS,
    ):
        self._session = configure(warehouse.spark.newSession())
        self._session.conf.set("spark.sql.runSQLOnFiles", "false")
        self._session.conf.set("spark.sql.variable.substitute", "false")
        self._session.conf.set(
            SHUFFLE_PARTITIONS_KEY, warehouse.spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        )
        self._catalog = warehouse.catalog
        self._audit_log = audit_log
        self._max_rows = max_rows
        self._timeout_seconds = timeout_seconds
        self._marts: dict[str, DataFrame] = {}
        isolated_warehouse = Warehouse(self._session, warehouse.root, warehouse.catalog)
        for name in self._catalog.marts if marts is None else marts:
            if (table := isolated_warehouse.table(name)).exists:
                self._marts[name] = table.read()
                self._marts[name].createTempView(name)

    def list_marts(self) -> list[str]:
        return sorted(self._marts)

    def describe(self, mart: str) -> dict:
        """Return a served mart's description and each column's name, type, nullability and description."""
        if mart not in self._marts:
            raise PolicyError(f"{mart} is not a served mart")
        columns = [
            {
                "name": field.name,
                "type": (
                    "json"
                    if field.name in JSON_COLUMNS
                    else field.dataType.simpleString()
                ),
                "nullable": field.nullable,
                "description": self._catalog[mart].columns.get(field.name),
            }
            for field in self._marts[mart].schema
        ]
        return {
            "name": mart,
            "description": self._catalog[mart].description,
            "columns": columns,
        }

    def execute(self, sql: str) -> QueryResult:
        """Validate and run a statement, recording an audit event whether it succeeds or fails."""
        start_time = time.monotonic()
        row_count = 0
        error = None
        try:
            result = self._fetch(validate_query(self._session, sql, self._marts))
            row_count = len(result.rows)
            return result
        except Exception as exc:
            error = type(exc).__name__
            raise
        finally:
            self._audit_log.record(
                sql, (time.monotonic() - start_time) * 1000, row_count, error
            )

    def _fetch(self, df: DataFrame) -> QueryResult:
        with self._time_limit():
            # Fetch one extra row to detect truncation.
            rows = to_json_compatible(df.limit(self._max_rows + 1)).collect()
        limited_rows = [tuple(row) for row in rows[: self._max_rows]]
        return QueryResult(
            df.dtypes, limited_rows, truncated=len(rows) > len(limited_rows)
        )

    @contextmanager
    def _time_limit(self) -> Iterator[None]:
        job_tag = uuid.uuid4().hex
        finished = threading.Event()
        timed_out = threading.Event()

        def cancel_on_timeout() -> None:
            # A query can launch multiple Spark jobs, so keep cancelling until it terminates.
            while not finished.wait(
                0.2 if timed_out.is_set() else self._timeout_seconds
            ):
                timed_out.set()
                self._session.sparkContext.cancelJobsWithTag(job_tag)

        self._session.sparkContext.addJobTag(job_tag)
        threading.Thread(target=cancel_on_timeout, daemon=True).start()
        try:
            yield
        finally:
            finished.set()
            self._session.sparkContext.removeJobTag(job_tag)
            if timed_out.is_set():
                raise QueryTimeoutError(
                    f"the statement took more than {self._timeout_seconds} s"
                )


def to_json_compatible(df: DataFrame) -> DataFrame:
    """Make columns JSON-serializable: keep strings, booleans, integers and floats; convert the rest to strings."""

    def convert_column(column: str, data_type: DataType) -> str:
        if isinstance(data_type, TimestampType):
            return format_utc_timestamp(column, separator=" ")
        if isinstance(data_type, ArrayType | MapType | StructType):
            return f"to_json({column})"
        if isinstance(data_type, BooleanType | IntegralType | FloatType | DoubleType):
            return column
        return f"CAST({column} AS STRING)"

    # Reference columns by position because a query result may contain duplicate column names.
    column_types = {
        f"c{index}": field.dataType for index, field in enumerate(df.schema)
    }
    return (
        df.toDF(*column_types)
        .selectExpr(*map(convert_column, column_types, column_types.values()))
        .toDF(*df.columns)
    )
