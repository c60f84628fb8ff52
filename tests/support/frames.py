"""Helpers for building small test DataFrames and comparing results."""

import hashlib
import json
import math
import random
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.sources.dataset import SCHEMAS
from marketlake.storage import local_frame


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Omitted columns are null."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return local_frame(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_raw_row(source: str, entity: str, payload: dict | str, **columns) -> dict:
    """Build a valid raw row whose id is a hash of its contents."""
    row = {
        "source": source,
        "entity": entity,
        "extracted_at": parse_utc("2024-03-10"),
        "batch_id": "batch",
        "is_valid": True,
        "validation_errors": [],
        "payload": payload if isinstance(payload, str) else json.dumps(payload),
    } | columns
    row.setdefault("loaded_at", row["extracted_at"])
    return {"id": hashlib.sha256(repr(row).encode()).hexdigest()} | row


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, regardless of the local time zone."""
    return df.toArrow().to_pylist()


def column(df: DataFrame, expression: str) -> list:
    return [
        row["value"] for row in collect_dicts(df.selectExpr(f"{expression} AS value"))
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = (_normalize_rows(rows) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched = {
            key
            for key in expected_row
            if not _is_close(actual_row[key], expected_row[key])
        }
        assert (
            not mismatched
        ), f"{mismatched} differ:\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _normalize_rows(rows: DataFrame | list[dict]) -> list[dict]:
    def to_naive_utc(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    def row_sort_key(row: dict) -> tuple:
        values = [row[key] for key in sorted(row)]
        non_float_keys = [
            _sort_key(None if isinstance(value, float) else value) for value in values
        ]
        return non_float_keys, [_sort_key(value) for value in values]

    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return sorted(
        ({key: to_naive_utc(value) for key, value in row.items()} for row in rows),
        key=row_sort_key,
    )


def _sort_key(value) -> tuple:
    return (
        (0,)
        if value is None
        else (1, repr(value) if isinstance(value, list | dict) else value)
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected and type(actual) is type(expected)


def generate_incompressible_text(seed: int, size: int) -> str:
    """Generate ``size`` characters of random text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(size // 2).hex()
