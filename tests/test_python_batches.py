"""Check that Arrow batches sent to Python are limited to a few megabytes, regardless of partition size."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from marketlake.plans.lake import Lake


def test_lake_limits_arrow_batch_bytes(spark, tmp_path):
    def get_batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.repeat(bodies.nbytes, len(bodies))

    session = Lake(spark.newSession(), tmp_path).spark
    responses_df = session.range(300, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, ' ') AS body"
    )
    batch_sizes = responses_df.select(
        arrow_udf(get_batch_bytes, "BIGINT")("body")
    ).collect()
    assert len(batch_sizes) == 300 and max(size for (size,) in batch_sizes) < 3 << 20
