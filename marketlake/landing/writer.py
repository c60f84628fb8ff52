"""Prepare extracted records from any source for writing to the raw store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import named_struct
from marketlake.landing.batches import assign_batch_ids
from marketlake.landing.envelopes import IS_WELL_FORMED, envelope_violations
from marketlake.landing.identity import canonicalize_payloads, record_id
from marketlake.landing.rules import SchemaRegistry
from marketlake.landing.store import RAW_TABLE_EXPR, LandingResult
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.session import materialize

ARRIVAL_ORDER = ("record_no",)


def assign_record_ids(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Validate canonical payloads against their schemas and add an ``id`` column."""
    column_types = dict(records.dtypes)
    if non_timestamp_columns := [
        name
        for name in ("observed_at", "extracted_at")
        if column_types[name] != "timestamp"
    ]:
        raise ConfigurationError(
            f"{non_timestamp_columns} must be instants; convert local times with their zone first"
        )
    return registry.validate(records).selectExpr("*", f"{record_id()} AS id")


def validate_records(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Canonicalize payloads, check envelopes and apply ``assign_record_ids`` in one materialized pass.

    Adds ``breaches``. The id and schema validation result are meaningless for records with
    envelope violations.
    """
    canonicalized = canonicalize_payloads(records.selectExpr("*", "payload AS _given"))
    with_violations = canonicalized.selectExpr(
        "* EXCEPT (_given)", f"{envelope_violations('payload', '_given')} AS breaches"
    )
    return materialize(assign_record_ids(with_violations, registry), "screened-records")


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the malformed records, with their envelope violations in ``breaches``."""
    return validated.filter(f"NOT {IS_WELL_FORMED}").selectExpr(
        "record_no", "write_id", "breaches"
    )


@dataclass(frozen=True)
class AdmissionResult:
    """Extracted records split into accepted records, with batch ids assigned, and rejected records."""

    accepted: DataFrame
    rejected: DataFrame

    def outcomes(self, landing_result: LandingResult) -> DataFrame:
        """Return one row per record with its ``status``: inserted, skipped or rejected."""
        accepted_outcomes = landing_result.outcomes().selectExpr(
            "record_no",
            "write_id",
            "id AS raw_record_id",
            f"{RAW_TABLE_EXPR} AS raw_table",
            "schema_name",
            "is_valid",
            "status",
        )
        rejected_outcomes = self.rejected.selectExpr(
            "record_no", "write_id", "'rejected' AS status"
        )
        return union_all([accepted_outcomes, rejected_outcomes])


def admit_records(
    records: DataFrame, registry: SchemaRegistry, batch_id: str | None = None
) -> AdmissionResult:
    """Reject malformed records and all records of writes with conflicting batch ids; accept the rest."""
    validated = validate_records(records, registry)
    with_batch_ids = assign_batch_ids(validated.filter(IS_WELL_FORMED), batch_id)
    conflict_violation = named_struct(field="'batch_id'", problem="'conflict_in_write'")
    conflicting_records = with_batch_ids.filter("has_conflict").selectExpr(
        "record_no", "write_id", f"array({conflict_violation}) AS breaches"
    )
    return AdmissionResult(
        accepted=with_batch_ids.filter("NOT has_conflict").drop(
            "has_conflict", "breaches"
        ),
        rejected=union_all([get_rejected_records(validated), conflicting_records]),
    )


def summarize_writes(
    outcomes: DataFrame, by: Sequence[str] = ("write_id",)
) -> DataFrame:
    """Count received, valid, invalid, loaded, skipped and failed records, per write by default."""
    return aggregate(
        outcomes,
        by,
        received_count="count(*)",
        valid_count="count_if(is_valid)",
        invalid_count="count_if(NOT is_valid)",
        loaded_count="count_if(status = 'inserted')",
        skipped_count="count_if(status = 'skipped')",
        failed_count="count_if(status = 'rejected')",
    )
