"""Jobs that stream an input table's files and return the resulting output tables.

Each job processes the available files and stops. When rerun with the same ``lake_root``, it
resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlake.models.marts import COIN_DAY_KEYS
from marketlake.operators.candles import PRICE_COLUMNS
from marketlake.plans.lake import Lake
from marketlake.session import new_work_folder
from marketlake.streaming.alerts import InactivityAlerts
from marketlake.streaming.health import FeedHealth
from marketlake.streaming.job import StreamJob
from marketlake.streaming.landing import FileImports, RecordLanding
from marketlake.streaming.rollups import (
    DailyCandles,
    LatestQuotes,
    TickerBookPairs,
    TickerCandles,
)
from marketlake.streaming.sessions import PollSessions
from marketlake.streaming.unpaired import UnpairedPolls

FILES_PER_BATCH = 4_096


def stream_land_records(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stream extracted records into the raw store and return its deduplicated contents."""
    raw_df = _run_stream_job(
        RecordLanding, spark, data_dir, lake_root
    ).lake.raw.records()
    return raw_df.select(
        "id",
        "source",
        "entity",
        "source_record_id",
        "observed_at",
        "extracted_at",
        "is_valid",
    )


def stream_file_imports(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Import files as they arrive and return the import ledger, with one row per file."""
    return _run_stream_job(FileImports, spark, data_dir, lake_root).ledger.read()


def stream_daily_ohlc(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Incrementally update daily OHLC as candles and late corrections arrive."""
    return (
        _run_stream_job(DailyCandles, spark, data_dir, lake_root)
        .days.read()
        .select(*COIN_DAY_KEYS, "candle_count", *PRICE_COLUMNS)
    )


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return the latest quote for each market."""
    return _run_stream_job(LatestQuotes, spark, data_dir, lake_root).board.read()


def stream_ticker_candles(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Aggregate the stream of traded prices into four-hour candles per market."""
    return _run_stream_job(TickerCandles, spark, data_dir, lake_root).candles.read()


def stream_ticker_book_pairs(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Join each ticker to the order books observed within ten seconds of it in the same market."""
    return _run_stream_job(TickerBookPairs, spark, data_dir, lake_root).pairs.read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count on-time and late records per feed and hour. Input files must be written in load order."""
    return _run_stream_job(FeedHealth, spark, data_dir, lake_root).report()


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Emit alert and recovery events for markets inactive for over an hour. Input files must be in load order."""
    return _run_stream_job(InactivityAlerts, spark, data_dir, lake_root).events.read()


def stream_poll_sessions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Sessionize each market's polls and count the failed fetches per session."""
    return _run_stream_job(PollSessions, spark, data_dir, lake_root).sessions.read()


def stream_unpaired_polls(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return ticker and order book polls left unmatched within their run. Input files must be in fetch order."""
    return _run_stream_job(UnpairedPolls, spark, data_dir, lake_root).report()


def _run_stream_job[Job: StreamJob](
    job_cls: type[Job], spark: SparkSession, data_dir: str, lake_root: str | None
) -> Job:
    job = job_cls(Lake(spark, lake_root or new_work_folder(spark, "lake")))
    # Use a glob so the path can match either a single file or a directory.
    job.drain(
        f"{str(data_dir).rstrip('/')}/{{{job.input_table}}}.parquet", FILES_PER_BATCH
    )
    return job
