"""Helper for feeding test rows to a streaming job."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from marketlake.plans.lake import Lake
from tests.support.frames import make_input_df


def deliver(
    spark: SparkSession,
    folder: Path,
    job_type,
    rows: list[dict],
    crash: bool = False,
    **options
):
    """Append rows to the input directory and process them with a new job instance.

    With ``crash``, the first attempt fails after writing its tables but before Spark commits
    the checkpoint, so the micro-batch is processed twice.
    """

    class CrashingJob(job_type):
        def handle(self, batch_df, batch_id):
            super().handle(batch_df, batch_id)
            raise ConnectionError("the job was killed")

    input_dir = str(folder / "inbox")
    make_input_df(spark, job_type.input_table, rows).coalesce(1).write.mode(
        "append"
    ).parquet(input_dir)
    if crash:
        with pytest.raises(StreamingQueryException, match="killed"):
            CrashingJob(Lake(spark, folder / "lake"), **options).drain(input_dir)
    job = job_type(Lake(spark, folder / "lake"), **options)
    job.drain(input_dir)
    return job
