"""Cumulative scan and shuffle metrics for a local Spark session."""

from pyspark.sql import SparkSession


def rows_scanned(spark: SparkSession) -> int:
    return _read_counter(spark, "recordsRead")


def rows_shuffled(spark: SparkSession) -> int:
    return _read_counter(spark, "shuffleRecordsWritten")


def bytes_shuffled(spark: SparkSession) -> int:
    return _read_counter(spark, "shuffleBytesWritten")


def _read_counter(spark: SparkSession, name: str) -> int:
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().counter(name).getCount()
