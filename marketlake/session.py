"""Spark session configuration required by the library, and scratch space on shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marketlake.errors import ConfigurationError

REQUIRED_CONF = {
    # Dates, months and timezone-naive timestamps are interpreted as UTC throughout the library.
    "spark.sql.session.timeZone": "UTC",
    # Duplicate keys in a JSON object are valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the INT96 default, this encoding has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins use no broadcast hints: AQE picks strategies from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Row sizes range from a few bytes to a full API response or order book, so limit Arrow batches by bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}

# These only affect performance, so values already set on the session are not overridden.
TUNING_CONF = {
    # One response explodes into hundreds of records, so even a small shuffle benefits from many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing a few months of daily partitions is faster on the driver than in a job with one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A batch of ids too large to broadcast can still filter a store's scan with a Bloom filter of at most 8 MB.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    # Top-N-per-group limits up to this size, as used in sampling, are applied map-side before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    # Data is at least twice as large in memory as on disk, which matters for broadcast size estimates.
    "spark.sql.sources.fileCompressionFactor": "2",
    # The JVM does not JIT-compile methods above this size, and wide staging projections can generate them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8
# Records are mostly hexadecimal ids and decimal digits, which the default codec compresses poorly.
RECORD_CODEC = "zstd"

# The directories created by ``materialize`` within the innermost ``scratch_scope``.
_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("scratch")


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_CONF`` and any unset ``TUNING_CONF`` options to a running session and return it."""
    tuning_defaults = {
        key: value
        for key, value in TUNING_CONF.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (REQUIRED_CONF | tuning_defaults).items():
        spark.conf.set(key, value)
    return spark


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder on shared storage"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/marketlake/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Write a DataFrame to shared scratch space as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, enables column and partition
    pruning downstream, and gives the optimizer accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = new_work_folder(spark, purpose)
    rows.write.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    _SCRATCH_FOLDERS.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the directories created by ``materialize`` within the block on exit, even after an error.

    Results must be written or collected before the block exits. Tables, other work directories
    and the scratch data of concurrent jobs are not affected.
    """
    scratch_paths: list[str] = []
    token = _SCRATCH_FOLDERS.set(scratch_paths)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        for path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), scratch_paths
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
