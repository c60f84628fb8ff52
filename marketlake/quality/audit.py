"""Reproducible sampling of each feed's raw records for manual audit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake.operators.latest import earliest_by
from marketlake.operators.sampling import estimate_totals, priority_sample
from marketlake.session import materialize
from marketlake.storage import Table

FEED_KEY = ("source", "entity")


@dataclass(frozen=True)
class AuditSample:
    """The full sampled records, and per-feed estimates of record count, invalid count and payload bytes."""

    records: DataFrame
    estimates: DataFrame


def draw_sample(
    raw_df: DataFrame, output_dir: str, sample_size: int = 100, seed: str = "audit"
) -> AuditSample:
    """Sample ``sample_size`` records per feed, weighted by payload size, and write them under ``output_dir``.

    Records are deduplicated by id, keeping the earliest load. ``weight`` is the payload size in bytes.
    Sampling runs on a narrow projection; payloads are joined back only for the sampled records.
    """
    join_keys = [*FEED_KEY, "id", "loaded_at"]
    weighted_df = raw_df.selectExpr(
        *join_keys, "bigint(octet_length(payload)) AS weight"
    )
    sampled_df = priority_sample(
        earliest_by(weighted_df, [*FEED_KEY, "id"], ["loaded_at"]),
        FEED_KEY,
        "id",
        "weight",
        sample_size,
        seed,
    )
    records_table, estimates_table = (
        Table(raw_df.sparkSession, f"{output_dir}/{name}")
        for name in ("records", "estimates")
    )
    records_table.replace(
        raw_df.join(materialize(sampled_df, "sampled-ids"), join_keys).dropDuplicates(
            join_keys
        )
    )
    total_exprs = {
        "records": "1",
        "invalid_records": "int(NOT is_valid)",
        "payload_bytes": "weight",
    }
    estimates_table.replace(
        estimate_totals(records_table.read(), FEED_KEY, **total_exprs)
    )
    return AuditSample(records_table.read(), estimates_table.read())
