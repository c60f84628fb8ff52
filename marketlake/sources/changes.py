"""Extract records from an application's change table, which holds each record's latest state with soft deletes.

Each project is treated as a separate source, and its entities do not need to be declared. The table
can come from any Spark data source, including JDBC.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from marketlake.functions.canonical import canonical_json
from marketlake.functions.json import write_object, write_string
from marketlake.functions.sql import first_matching_label, literal, evaluate_once
from marketlake.functions.text import is_empty, slugify
from marketlake.functions.times import parse_iso_timestamp, parse_instant
from marketlake.landing.envelopes import (
    MAX_NAME_LENGTH,
    MAX_RECORD_KEY_LENGTH,
    is_valid_name,
)

# Change table columns that are stored unchanged alongside the payload.
PROVENANCE_COLUMNS = (
    "id",
    "project_id",
    "local_id",
    "source",
    "captured_at",
    "created_at",
    "updated_at",
    "deleted_at",
)


def read_changes(
    changes_df: DataFrame, since: str | datetime | None = None
) -> DataFrame:
    """Convert change rows to records, setting ``fault`` on those that cannot be imported.

    If ``since`` is given, only rows updated strictly after that watermark are kept. Rows with an
    unparseable ``updated_at`` cannot be compared with it, so they are kept and flagged with a fault.
    """
    updated_at = parse_iso_timestamp("updated_at")
    is_metadata_missing = f"({is_empty('metadata_json')} OR metadata <=> 'null')"
    fault_conditions = {
        "bad_metadata": f"NOT {is_metadata_missing} AND startswith(metadata, '{{') IS NOT TRUE",
        "bad_project": is_empty("raw_source"),
        "bad_payload": "content IS NULL",
        "bad_identifier": f"""{is_valid_name("entity")} IS NOT TRUE
            OR length(raw_source) > {MAX_NAME_LENGTH} OR length(id) > {MAX_RECORD_KEY_LENGTH}""",
    }
    if since is not None:
        changes_df = changes_df.filter(
            f"({updated_at} > {literal(parse_instant(since))}) IS NOT FALSE"
        )
        fault_conditions["bad_updated_at"] = f"{updated_at} IS NULL"
    provenance = {name: write_string(name) for name in PROVENANCE_COLUMNS}
    provenance["metadata"] = f"IF({is_metadata_missing}, '{{}}', metadata)"
    payload = write_object(
        {"payload": "content", "provenance": write_object(provenance)}
    )
    canonical_columns = {
        "content": canonical_json("payload_json"),
        "metadata": canonical_json("metadata_json"),
    }
    return (
        changes_df.withColumns(canonical_columns)
        .selectExpr("*", f"{slugify('project_id')} AS raw_source")
        .selectExpr(
            "*", f"{evaluate_once(first_matching_label(fault_conditions))} AS fault"
        )
        .selectExpr(
            "raw_source AS source",
            "entity",
            "id AS source_record_id",
            f"{updated_at} AS updated_at",
            "deleted_at IS NOT NULL AS is_deleted",
            f"IF(fault IS NULL, {payload}, NULL) AS payload",
            "fault",
        )
    )
