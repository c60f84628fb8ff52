"""Payload schemas and validation rules for each entity.

Validation is lenient: fields without a rule are not checked, numeric strings count as numbers, and
entities without a schema are always valid. Invalid records still land and are filtered out in staging.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from marketlake.errors import ConfigurationError
from marketlake.functions.json import get_path, is_object, kind, get_members, parse
from marketlake.functions.numbers import is_number, is_integral
from marketlake.functions.sql import literal, evaluate_once, is_in, named_struct
from marketlake.functions.times import parse_iso_timestamp
from marketlake.landing.envelopes import NAME_PATTERN

MAX_SCHEMA_NAME_LENGTH = 128
MAX_SCHEMA_VERSION_LENGTH = 64


@dataclass(frozen=True)
class FieldType:
    """A payload field type. ``accepts`` builds a SQL predicate from a variant expression."""

    error_type: str
    message: str
    accepts: Callable[[str], str]
    accepts_null: bool = False


def _as_string(value: str) -> str:
    return get_path(value, as_type="STRING")


def _is_string(value: str) -> str:
    return f"{kind(value)} = 'string'"


def _is_integer(value: str) -> str:
    return f"exists(array({_as_string(value)}), digits -> {is_number('digits')} AND {is_integral('digits')})"


def _all_numbers(string_array: str) -> str:
    return f"forall({string_array}, digits -> {is_number('digits')})"


def _are_valid_levels(value: str) -> str:
    levels = get_path(value, as_type="ARRAY<ARRAY<STRING>>")
    return f"forall({levels}, level -> {_all_numbers('level')})"


def _is_clean_row_metadata(value: str) -> str:
    errors = f"coalesce(to_json({get_path(value, 'validation_errors')}), 'null')"
    return f"{is_object(value)} AND " + is_in(errors, ["null", "[]", "{}", '""'])


ANY_VALUE = FieldType(
    "any_type", "may be anything", lambda value: "TRUE", accepts_null=True
)
TEXT = FieldType("string_type", "must be a string", _is_string)
NUMBER = FieldType(
    "float_parsing", "must be a number", lambda value: is_number(_as_string(value))
)
INTEGER = FieldType("int_parsing", "must be a whole number", _is_integer)
INTEGER_OR_TEXT = FieldType(
    "int_or_string_type",
    "must be a whole number or a string",
    lambda value: f"{_is_string(value)} OR {_is_integer(value)}",
)
TIME = FieldType(
    "datetime_parsing",
    "must be an ISO time",
    lambda value: f"{parse_iso_timestamp(_as_string(value))} IS NOT NULL",
)
OBJECT = FieldType("dict_type", "must be an object", is_object)
NUMBER_MAP = FieldType(
    "number_map_type",
    "must be an object of numbers",
    lambda value: _all_numbers(
        f"map_values({get_path(value, as_type='MAP<STRING, STRING>')})"
    ),
)
LEVELS = FieldType(
    "levels_type", "must be an array of arrays of numbers", _are_valid_levels
)
ROW_METADATA = FieldType(
    "value_error", "must describe a row without errors", _is_clean_row_metadata
)


@dataclass(frozen=True)
class PayloadSchema:
    """Payload schema for one entity. Optional fields may be missing or null."""

    source: str
    entity: str
    required: Mapping[str, FieldType]
    optional: Mapping[str, FieldType] = field(default_factory=dict)
    version: str = "1"

    @property
    def name(self) -> str:
        return f"{self.source}_{self.entity}"


class SchemaRegistry:
    """Payload schemas keyed by source and entity."""

    def __init__(self, schemas: Iterable[PayloadSchema] = ()):
        self._schemas: dict[tuple[str, str], PayloadSchema] = {}
        for schema in schemas:
            self.register(schema)

    def register(self, schema: PayloadSchema) -> None:
        key = (schema.source, schema.entity)
        if key in self._schemas:
            raise ConfigurationError(
                f"{schema.source}/{schema.entity} already has a schema"
            )
        if not all(re.fullmatch(NAME_PATTERN, part) for part in key):
            raise ConfigurationError(
                f"{schema.source}/{schema.entity} is not a legal name"
            )
        if len(schema.name) > MAX_SCHEMA_NAME_LENGTH:
            raise ConfigurationError(f"the schema name {schema.name} is too long")
        if len(schema.version) > MAX_SCHEMA_VERSION_LENGTH:
            raise ConfigurationError(f"the version of {schema.name} is too long")
        self._schemas[key] = schema

    def get(self, source: str, entity: str) -> PayloadSchema | None:
        return self._schemas.get((source, entity))

    def only(self, tables: Iterable[tuple[str, str]]) -> "SchemaRegistry":
        """Return a registry limited to the given (source, entity) pairs, to keep the query plan small."""
        return SchemaRegistry(
            self._schemas[table]
            for table in dict.fromkeys(tables)
            if table in self._schemas
        )

    def validate(self, records: DataFrame) -> DataFrame:
        """Add ``schema_name``, ``schema_version``, ``validation_errors`` and ``is_valid``.

        The rules are embedded as a single constant map keyed by source and entity, so the query
        plan grows with the number of field types rather than the number of entities or fields.
        """
        schema = f"{self._as_constant()}[concat(source, '/', entity)]"
        fields = get_members(f"IF({schema} IS NULL, NULL, {parse('payload')})")
        rule_with_value = named_struct(rule="rule", value="_fields[rule.path]")
        checks = f"transform({schema}.rules, rule -> {rule_with_value})"
        failed_checks = (
            f"filter({checks}, each -> NOT {self._is_met('each.rule', 'each.value')})"
        )
        field_error = named_struct(
            path="each.rule.path",
            message="IF(each.value IS NULL, 'is required', each.rule.message)",
            type="IF(each.value IS NULL, 'missing', each.rule.type)",
        )
        parse_error = named_struct(
            path="''",
            message="'must be an object that can be parsed'",
            type="'unreadable'",
        )
        errors = f"""CASE
            WHEN _fields IS NOT NULL THEN transform({failed_checks}, each -> {field_error})
            WHEN {schema} IS NULL THEN array()
            ELSE array({parse_error})
        END"""
        return (
            records.selectExpr("*", f"{evaluate_once(fields)} AS _fields")
            .selectExpr(
                "* EXCEPT (_fields)", f"{evaluate_once(errors)} AS validation_errors"
            )
            .selectExpr(
                "*",
                f"{schema}.name AS schema_name",
                f"{schema}.version AS schema_version",
                "size(validation_errors) = 0 AS is_valid",
            )
        )

    def _as_constant(self) -> str:
        schema_specs = {
            f"{schema.source}/{schema.entity}": {
                "name": schema.name,
                "version": schema.version,
                "rules": [
                    {
                        "path": path,
                        "type": field_type.error_type,
                        "message": field_type.message,
                        "optional": path in schema.optional,
                        "nullable": path in schema.optional or field_type.accepts_null,
                    }
                    for path, field_type in {
                        **schema.required,
                        **schema.optional,
                    }.items()
                ],
            }
            for schema in self._schemas.values()
        }
        rule_ddl = "STRUCT<path: STRING, type: STRING, message: STRING, optional: BOOLEAN, nullable: BOOLEAN>"
        map_ddl = f"MAP<STRING, STRUCT<name: STRING, version: STRING, rules: ARRAY<{rule_ddl}>>>"
        return f"from_json({literal(json.dumps(schema_specs))}, '{map_ddl}')"

    def _is_met(self, rule: str, value: str) -> str:
        field_types = {
            field_type.error_type: field_type
            for schema in self._schemas.values()
            for field_type in (*schema.required.values(), *schema.optional.values())
        }
        type_cases = " ".join(
            f"WHEN {rule}.type = {literal(error_type)} THEN {field_type.accepts(value)}"
            for error_type, field_type in field_types.items()
        )
        null_cases = f"WHEN {value} IS NULL THEN {rule}.optional WHEN is_variant_null({value}) THEN {rule}.nullable"
        return f"coalesce(CASE {null_cases} {type_cases} END, FALSE)"


def _fields_of_type(field_type: FieldType, *names: str) -> dict[str, FieldType]:
    return dict.fromkeys(names, field_type)


_COIN_FIELDS = _fields_of_type(TEXT, "id", "symbol", "name")
_COIN_POINT_FIELDS = _fields_of_type(
    TEXT, "coin_id", "vs_currency", "interval"
) | _fields_of_type(INTEGER, "days", "timestamp_ms")
_POLL_FIELDS = _fields_of_type(
    TEXT, "exchange_id", "symbol", "base_asset", "quote_asset"
) | {"raw_response": OBJECT}
_POLL_TIME_FIELDS = {"timestamp": INTEGER, "datetime": TIME}
_CANDLE_FIELDS = _fields_of_type(NUMBER, "open", "high", "low", "close")

# The validated fields of each provider entity.
PROVIDER_SCHEMAS = (
    PayloadSchema("aggregator", "coins_list", _COIN_FIELDS),
    PayloadSchema(
        "aggregator", "asset_platforms_list", _fields_of_type(TEXT, "id", "name")
    ),
    PayloadSchema(
        "aggregator",
        "global",
        _fields_of_type(INTEGER, "active_cryptocurrencies", "markets")
        | {"total_market_cap": NUMBER_MAP},
    ),
    PayloadSchema(
        "aggregator",
        "global_defi",
        _fields_of_type(TEXT, "defi_market_cap", "eth_market_cap", "defi_to_eth_ratio"),
    ),
    PayloadSchema(
        "aggregator",
        "coins_markets",
        _COIN_FIELDS,
        {"current_price": NUMBER, "last_updated": TIME},
    ),
    PayloadSchema("aggregator", "coins_ohlc", _COIN_POINT_FIELDS | _CANDLE_FIELDS),
    PayloadSchema(
        "aggregator",
        "coins_market_chart",
        _COIN_POINT_FIELDS
        | _fields_of_type(NUMBER, "price", "market_cap", "total_volume"),
    ),
    PayloadSchema(
        "exchange",
        "ticker",
        _POLL_FIELDS,
        _POLL_TIME_FIELDS
        | _fields_of_type(NUMBER, "bid", "ask", "last")
        | _CANDLE_FIELDS
        | _fields_of_type(NUMBER, "base_volume", "quote_volume", "vwap", "percentage"),
    ),
    PayloadSchema(
        "exchange",
        "order_book",
        _POLL_FIELDS | {"limit": INTEGER} | _fields_of_type(LEVELS, "bids", "asks"),
        _POLL_TIME_FIELDS
        | {"nonce": INTEGER_OR_TEXT}
        | _fields_of_type(NUMBER, "best_bid", "best_ask"),
    ),
    PayloadSchema(
        "equities", "time_series_daily", _fields_of_type(TEXT, "symbol", "trading_date")
    ),
    PayloadSchema("csv_import", "ohlcv", {"_meta": ROW_METADATA}),
    PayloadSchema("csv_import", "econ_series", {"_meta": ROW_METADATA}),
)
