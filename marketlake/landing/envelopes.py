"""Envelope validation: constraints a record must satisfy before it is written to the raw store."""

from pyspark.sql import DataFrame

from marketlake.functions.json import parse_strict, parse_error_conditions
from marketlake.functions.sql import (
    first_matching_label,
    comma_join,
    literal,
    evaluate_once,
    named_struct,
)
from marketlake.functions.text import is_empty, full_match

# Maximum lengths of the envelope's string fields, in characters.
MAX_NAME_LENGTH = 64
MAX_RECORD_KEY_LENGTH = 512
MAX_BATCH_ID_LENGTH = 128

# Source and entity names are used in table names and directory paths.
NAME_PATTERN = f"[a-z0-9_]{{1,{MAX_NAME_LENGTH}}}"

IS_WELL_FORMED = "size(breaches) = 0"


def is_valid_name(text: str) -> str:
    """Check that a string is a valid source or entity name."""
    return full_match(text, NAME_PATTERN)


def is_json_object_text(json_text: str) -> str:
    """Check that a JSON string is an object. Assumes the string is valid JSON."""
    return f"({json_text} RLIKE {literal(r'^\s*[{]')})"


def envelope_violations(valid_json: str, raw_payload: str = "payload") -> str:
    """Build an array of ``(field, problem)`` structs with the first violation of each invalid field.

    ``valid_json`` is the payload string, or null if ``raw_payload`` cannot be parsed as JSON.
    """
    checks_by_field = {
        name: {
            "empty": is_empty(name),
            "too_long": f"length({name}) > {MAX_NAME_LENGTH}",
            "bad_pattern": f"NOT {is_valid_name(name)}",
        }
        for name in ("source", "entity")
    } | {
        "source_record_id": {
            "too_long": f"length(source_record_id) > {MAX_RECORD_KEY_LENGTH}"
        },
        "batch_id": {
            "empty": "batch_id = ''",
            "too_long": f"length(batch_id) > {MAX_BATCH_ID_LENGTH}",
        },
        "payload": {
            **parse_error_conditions(valid_json, raw_payload),
            "not_object": f"NOT {is_json_object_text(valid_json)}",
        },
    }
    field_results = (
        named_struct(field=literal(field), problem=first_matching_label(checks))
        for field, checks in checks_by_field.items()
    )
    return f"filter(array({comma_join(field_results)}), finding -> finding.problem IS NOT NULL)"


def validate_envelopes(records: DataFrame) -> DataFrame:
    """Add a ``breaches`` column listing envelope violations. It is empty for well-formed records."""
    valid_json = evaluate_once(f"IF({parse_strict('payload')} IS NULL, NULL, payload)")
    return (
        records.selectExpr("*", f"{valid_json} AS _json")
        .selectExpr("*", f"{evaluate_once(envelope_violations('_json'))} AS breaches")
        .drop("_json")
    )


def well_formed(records: DataFrame) -> DataFrame:
    """Return the extracted records that have no envelope violations."""
    return validate_envelopes(records).filter(IS_WELL_FORMED).drop("breaches")
