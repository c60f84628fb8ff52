"""Deterministic record ids, which make landing idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from marketlake.functions.canonical import canonical_json
from marketlake.functions.json import write_object, write_plain_string, write_string
from marketlake.functions.times import format_utc_timestamp

PAYLOAD_HASH = "sha2(payload, 256)"


def canonicalize_payloads(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with its canonical JSON, or with null if it is not valid JSON."""
    # Wrapping the UDF in explode() prevents downstream filters from evaluating it a second time.
    canonical_payload = explode(array(canonical_json("payload"))).alias("_canonical")
    return (
        records.select("*", canonical_payload)
        .drop("payload")
        .withColumnRenamed("_canonical", "payload")
    )


def record_id() -> str:
    """Build the id expression for a well-formed record with a canonical payload.

    The id is a hash of the record's content, so extracting the same record again produces the same
    id. The extraction time is included only if the record has neither a provider key nor an
    observation time. The batch id is never included.
    """
    lacks_natural_key = "source_record_id IS NULL AND observed_at IS NULL"
    id_fields = {
        "source": write_plain_string("source"),
        "entity": write_plain_string("entity"),
        "source_record_id": write_string("source_record_id"),
        "observed_at": write_plain_string(format_utc_timestamp("observed_at")),
        "extracted_at": write_plain_string(
            format_utc_timestamp(f"IF({lacks_natural_key}, extracted_at, NULL)")
        ),
        "payload_hash": write_plain_string(PAYLOAD_HASH),
    }
    return f"sha2({write_object(id_fields)}, 256)"
