import os
from functools import cache, partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from marketlake.plans.lake import Lake
from marketlake.session import configure
from tests.support import streams
from tests.support.awkward import generate_edge_case_tables

# The tests run many tiny jobs, too short to benefit from the optimizing JIT compiler or a parallel GC.
# Hadoop forks a process for each local file it creates, so use vfork and avoid writing extra files.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC -Xms2g"
    " -Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("work")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory of the unmodified sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of the sample tables with edge-case rows appended to each."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name, rows in generate_edge_case_tables().items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def rows_of(data_dir):
    """Return a function that reads a table in ``data_dir`` by name as a list of dicts."""
    return cache(lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist())


@pytest.fixture(scope="session")
def duck(data_dir):
    """Return a function that runs DuckDB SQL over ``data_dir`` and returns the rows as dicts."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def run_query(sql: str) -> list[dict]:
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]

    return run_query


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that feeds rows to a streaming job, using a per-test lake and input directory."""
    return partial(streams.deliver, spark, tmp_path)
