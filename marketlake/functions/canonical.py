"""Canonical JSON: the normalized serialization that record IDs are computed from.

Keys are sorted by code point at every depth, whitespace between tokens is removed, duplicate keys
keep their last value, escaping is minimal, and numbers stay exactly as written. Spark's own JSON
writers reformat numbers (``1.0`` becomes ``1``), so this step is an Arrow UDF.
"""

import json
import sys
from collections.abc import Callable, Sequence
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# JSON parsers may limit nesting depth. Match Spark's limit so that both accept the same documents.
MAX_DEPTH = 999


def canonical_json(document: Column | str, path: Sequence[str] = ()) -> Column:
    """Return the canonical JSON of the value at ``path``, or null if it is missing or not strict JSON."""
    return _json_udf(document, path, _serialize, pa.string())


def canonical_elements(document: Column | str, path: Sequence[str] = ()) -> Column:
    """Return the canonical JSON of each element of the array at ``path``, or null for non-arrays."""
    return _json_udf(document, path, _serialize_elements, pa.list_(pa.string()))


def canonical_members(document: Column | str, path: Sequence[str] = ()) -> Column:
    """Return a map of key to canonical JSON for the object at ``path``, or null for non-objects."""
    return _json_udf(
        document, path, _serialize_members, pa.map_(pa.string(), pa.string())
    )


def canonical_parts(document: Column | str, array_keys: Sequence[str]) -> Column:
    """Parse an object once into a struct of its canonical ``members`` and the elements under each of ``array_keys``."""

    def serialize_parts(value: dict) -> dict:
        return {"members": _serialize_members(value)} | {
            key: _serialize_elements(value[key]) for key in array_keys if key in value
        }

    fields = {"members": pa.map_(pa.string(), pa.string())} | dict.fromkeys(
        array_keys, pa.list_(pa.string())
    )
    return _json_udf(document, (), serialize_parts, pa.struct(fields))


def _exceeds_max_depth(value: object) -> bool:
    level = [value]
    for _ in range(MAX_DEPTH):
        containers = (
            item.values() if type(item) is dict else item
            for item in level
            if type(item) in (dict, list)
        )
        level = [
            item
            for container in containers
            for item in container
            if type(item) in (dict, list)
        ]
        if not level:
            return False
    return True


def _serialize(value: object) -> str:
    value_type = type(value)
    if value_type is bytes:
        return value.decode()
    if value_type is str:
        return encode_basestring(
            value if value.isascii() else _replace_lone_surrogates(value)
        )
    if value_type is dict:
        return (
            "{"
            + ",".join(
                [f"{_serialize(key)}:{_serialize(value[key])}" for key in sorted(value)]
            )
            + "}"
        )
    if value_type is list:
        return "[" + ",".join(map(_serialize, value)) + "]"
    return "null" if value is None else "true" if value else "false"


def _serialize_elements(value: object) -> list[str] | None:
    return list(map(_serialize, value)) if type(value) is list else None


def _serialize_members(value: object) -> list[tuple[str, str]] | None:
    if type(value) is not dict:
        return None
    return [
        (_replace_lone_surrogates(key), _serialize(value[key])) for key in sorted(value)
    ]


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which UTF-8 cannot encode, the same way the JVM does."""
    return text.encode(errors="replace").decode()


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _json_udf(
    document: Column | str,
    path: Sequence[str],
    serializer: Callable,
    result_type: pa.DataType,
) -> Column:
    def canonicalize(texts: pa.Array) -> pa.Array:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 3 * MAX_DEPTH))
        # Keep numbers as bytes to preserve their formatting and distinguish them from strings.
        decoder = json.JSONDecoder(
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=_reject_constant,
        )

        def convert(text: str | None) -> object:
            try:
                value = decoder.decode(text)
                if text.count("[") + text.count("{") > MAX_DEPTH and _exceeds_max_depth(
                    value
                ):
                    return None
                for key in path:
                    value = value[key]
                return serializer(value)
            except (ValueError, TypeError, KeyError, RecursionError):
                return None

        return pa.array([convert(text) for text in texts.to_pylist()], result_type)

    return arrow_udf(canonicalize, from_arrow_type(result_type))(document)
