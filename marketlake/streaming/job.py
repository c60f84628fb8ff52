"""Shared support for streaming jobs: file source reads, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField

from marketlake.operators.periods import SECONDS_PER_DAY, Periods, collect_periods
from marketlake.plans.lake import Lake
from marketlake.session import SHUFFLE_PARTITIONS_KEY, scratch_scope
from marketlake.sources.dataset import SCHEMAS
from marketlake.storage import PartitionedTable, Table


class StreamJob(ABC):
    """Base class for jobs that process Parquet files from an inbox directory in micro-batches.

    Spark replays a batch that was interrupted before it was checkpointed, so ``handle`` must be
    idempotent. Data materialized during a batch is released afterwards, so a job can run
    indefinitely without filling the scratch space.
    """

    name: str
    input_table: str
    output_mode = "append"
    # Set this for jobs with little state, which would otherwise get one state store per shuffle partition.
    state_partitions: int | None = None

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark = lake.spark
        self.root = f"{lake.root}/streams/{self.name}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query, before ``handle``."""
        return stream_df

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(
        self, inbox: str, files_per_batch: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query or resume from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        reader = self._stream_session().readStream.schema(SCHEMAS[self.input_table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            self.transform(reader.parquet(inbox, recursiveFileLookup=True))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/progress")
            .foreachBatch(self._handle_and_release)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def drain(self, inbox: str, files_per_batch: int | None = None) -> None:
        """Process all currently available files, then stop."""
        self.start(inbox, files_per_batch, availableNow=True).awaitTermination()

    def state(self, operator_name: str, **options: str) -> DataFrame:
        """Read the latest checkpointed ``key`` and ``value`` rows of the named Spark stateful operator."""
        checkpoint_path = f"{self.root}/progress"
        operator_metadata = (
            self.spark.read.format("state-metadata")
            .load(checkpoint_path)
            .filter(f"operatorName = '{operator_name}'")
            .first()
        )
        return self.spark.read.format("statestore").load(
            checkpoint_path, operatorId=operator_metadata.operatorId, **options
        )

    def compact(self) -> None:
        """Compact the job's tables, which gain a directory with every batch. The job must not be running."""
        candidates = (
            attr.table if isinstance(attr, HistoryTable) else attr
            for attr in vars(self).values()
        )
        for table in candidates:
            if isinstance(table, Table | PartitionedTable) and table.exists:
                table.compact()

    def _handle_and_release(self, batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope(self.spark):
            self.handle(batch_df, batch_no)

    def _stream_session(self) -> SparkSession:
        """Return the lake's session, or an isolated copy if the job overrides the shuffle partition count."""
        if self.state_partitions is None:
            return self.spark
        session = self.spark.newSession()
        inherited_conf = session.conf.getAll
        for key, value in (
            self.spark.conf.getAll
            | {SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
        ).items():
            if inherited_conf.get(key) != value:
                # A session builder can leave static configs on a running session; setting them again raises.
                with suppress(AnalysisException):
                    session.conf.set(key, value)
        return session


def with_event_time(
    df: DataFrame, column: str, watermark_field: StructField
) -> DataFrame:
    """Mark ``column`` as the event-time column by copying the metadata of ``watermark_field``.

    This lets one column advance the watermark while another determines when a row's state expires.
    """
    return df.withMetadata(column, watermark_field.metadata)


def is_batch_committed(table: Table | PartitionedTable, batch_no: int) -> bool:
    """Return whether a previous attempt already committed this batch to the table."""
    return table.notes.get("batch_no", -1) >= batch_no


def append_idempotent(table: Table, df: DataFrame, batch_no: int, **notes) -> None:
    """Append a batch's rows unless a previous attempt already committed them."""
    if not is_batch_committed(table, batch_no):
        table.append(df, batch_no=batch_no, **notes)


class HistoryTable:
    """A job's full row history, partitioned for efficient reads of individual days.

    Each partition covers a range of days, which limits the file count for batches with scattered
    late rows. Files are sorted by ``time``, so a scan can skip most of the other days.
    """

    DAYS_PER_FOLDER = 32

    def __init__(self, job: StreamJob, name: str, time: str = "observed_at"):
        self.table = Table(job.spark, f"{job.root}/{name}", partition_by=["span"])
        self._time = time

    def add(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Append a batch idempotently and return its stored rows."""
        partition_expr = f"floor(unix_date(CAST({self._time} AS DATE)) / {self.DAYS_PER_FOLDER}) AS span"
        partitioned_df = df.selectExpr(
            "*", f"{batch_no}L AS batch_no", partition_expr
        ).hint("rebalance", "span")
        append_idempotent(
            self.table,
            partitioned_df.sortWithinPartitions("span", self._time),
            batch_no,
        )
        return self.table.read([self.table.last_append]).drop("span")

    def add_unseen(
        self, df: DataFrame, keys: Sequence[str], batch_no: int
    ) -> DataFrame:
        """Deduplicate on ``keys`` and ``add`` the rows not yet stored. Rows with equal keys must share a timestamp."""
        new_rows_df = df.dropDuplicates(list(keys))
        if self.table.exists:
            new_rows_df = new_rows_df.join(
                self.read(collect_periods(df, SECONDS_PER_DAY, self._time)),
                list(keys),
                "anti",
            )
        return self.add(new_rows_df.select(df.columns), batch_no)

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read the full history, or only the rows within ``periods``, each at most one day long."""
        if periods is None:
            return self.table.read().drop("span")
        partition_values = sorted(
            {
                period_index
                * periods.seconds
                // (SECONDS_PER_DAY * self.DAYS_PER_FOLDER)
                for period_index in periods.numbers
            }
        )
        partition_globs = (
            [f"span={{{','.join(map(str, partition_values))}}}"]
            if partition_values
            else []
        )
        return (
            self.table.read(partitions=partition_globs)
            .filter(periods.contain(self._time))
            .drop("span")
        )
