"""Validate and parse delimited files according to file contracts.

Files arrive as rows of ``file_id, contract_id, input_uri, received_at, content``, which ``inbox``
reads from storage. A large file may arrive in several splits, each with the file's header and its
row offset in ``rows_before``. All contracts are processed in a single scan.
"""

import codecs
import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from marketlake.errors import ConfigurationError
from marketlake.functions import delimited
from marketlake.functions.json import (
    write_array,
    write_integer,
    write_object,
    write_plain_string,
    write_string,
)
from marketlake.functions.sql import (
    array_of,
    first_matching_label,
    comma_join,
    literal,
    evaluate_once,
    named_struct,
)
from marketlake.functions.text import extract_group, composite_key, is_empty
from marketlake.functions.times import parse_iso_timestamp
from marketlake.landing.envelopes import NAME_PATTERN
from marketlake.landing.rules import ROW_METADATA, PayloadSchema, SchemaRegistry
from marketlake.landing.runs import FILE_COMPLETION_CONDITION, Route

SOURCE = "csv_import"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Large files are split into chunks of this many rows, which are then rebalanced across the cluster.
ROWS_PER_CHUNK = 1_000

# Supported values of ``FileContract.identity_from``.
FILE_NAME = "file_name"
VALUE_HEADER = "value_header"

# Payload key for row metadata. If a file has a column of this name, its value is nested under "cell".
META_FIELD = "_meta"

_NON_FILE_SCHEME_PATTERN = r"(?i)^(?!file:)[a-z][a-z0-9+.-]*:"


@dataclass(frozen=True, kw_only=True)
class FileContract:
    """The format, target table and downstream models of one type of file.

    Attributes:
        identity_fields: the file-level identifiers, such as an asset or a series.
        identity_from: ``FILE_NAME`` extracts them from the capture groups of ``name_pattern``, by name
            or else by position. ``VALUE_HEADER`` uses the header at ``value_header_index`` among
            the non-required headers as the only identifier.
        key_fields: the components of a row's composite key: headers, identity fields or ``row_number``.
        time_header: the column that holds the row's observation timestamp.
        entity: the target entity within ``source``; defaults to the contract's name.
        selector: the models to rebuild after an import; defaults to those downstream of the staging view.
    """

    name: str
    delimiter: str
    required_headers: Sequence[str]
    identity_fields: Sequence[str]
    key_fields: Sequence[str]
    time_header: str
    allow_extra_headers: bool = False
    identity_from: str = FILE_NAME
    name_pattern: str = ""
    value_header_index: int = 0
    encoding: str = "UTF-8"
    drop_byte_order_mark: bool = False
    source: str = SOURCE
    entity: str | None = None
    selector: str | None = None

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(NAME_PATTERN, name)
            for name in (self.name, *self.table, *self.identity_fields)
        ):
            raise ConfigurationError(
                f"{self.name}, its source, entity and identity fields must match {NAME_PATTERN}"
            )
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ConfigurationError(
                f"{self.name}: {self.delimiter!r} cannot be a delimiter"
            )
        try:
            codecs.lookup(self.encoding)
            max_fields = {
                FILE_NAME: re.compile(self.name_pattern).groups,
                VALUE_HEADER: int(self.allow_extra_headers),
            }
        except (LookupError, re.error) as error:
            raise ConfigurationError(f"{self.name}: {error}") from error
        if self.identity_from not in max_fields:
            raise ConfigurationError(
                f"{self.name}: identity comes from {list(max_fields)}, not {self.identity_from!r}"
            )
        if not 0 < len(self.identity_fields) <= max_fields[self.identity_from]:
            raise ConfigurationError(
                f"{self.name} needs a group of its name pattern, or a value header, per field"
            )

    @property
    def table(self) -> tuple[str, str]:
        """The source and entity that the rows are loaded into."""
        return self.source, self.entity or self.name

    @property
    def route(self) -> Route:
        """The route that triggers downstream builds after an import under this contract."""
        return Route(*self.table, FILE_COMPLETION_CONDITION, self.selector)


OHLCV_CONTRACT = FileContract(
    name="ohlcv",
    delimiter=";",
    drop_byte_order_mark=True,
    required_headers=(
        "timeOpen",
        "timeClose",
        "timeHigh",
        "timeLow",
        "name",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "marketCap",
        "circulatingSupply",
        "timestamp",
    ),
    identity_fields=("asset_slug",),
    name_pattern=r"crypto-ohlcv-([a-z0-9_-]+)-[0-9]{8}\.csv",
    key_fields=("asset_slug", "timestamp", "row_number"),
    time_header="timestamp",
)
ECON_SERIES_CONTRACT = FileContract(
    name="econ_series",
    delimiter=",",
    required_headers=("observation_date",),
    allow_extra_headers=True,
    identity_fields=("series_id",),
    identity_from=VALUE_HEADER,
    key_fields=("series_id", "observation_date"),
    time_header="observation_date",
)
CONTRACTS = (OHLCV_CONTRACT, ECON_SERIES_CONTRACT)


def load_contracts(path: str | Path) -> list[FileContract]:
    """Read contracts from a JSON file that maps each name to the other fields of ``FileContract``."""
    try:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        return [
            FileContract(name=name, **settings) for name, settings in config.items()
        ]
    except (OSError, TypeError, ValueError) as error:
        raise ConfigurationError(
            f"cannot read file contracts from {path}: {error}"
        ) from error


def select_contracts(
    names: Iterable[str] | None, contracts: Sequence[FileContract] = CONTRACTS
) -> list[FileContract]:
    """Return the named contracts, or all if none are named. Raises ``ConfigurationError`` for unknown names."""
    contracts_by_name = {contract.name: contract for contract in contracts}
    selected_names = list(dict.fromkeys(names or contracts_by_name))
    if unknown_names := [
        name for name in selected_names if name not in contracts_by_name
    ]:
        raise ConfigurationError(
            f"unknown file contracts {unknown_names}; choose from {list(contracts_by_name)}"
        )
    return [contracts_by_name[name] for name in selected_names]


def register_rules(registry: SchemaRegistry, contracts: Sequence[FileContract]) -> None:
    """Register a default schema, which marks rows with errors as invalid, for each contract's entity that has none."""
    for contract in contracts:
        if not registry.get(*contract.table):
            registry.register(
                PayloadSchema(*contract.table, {META_FIELD: ROW_METADATA})
            )


def validate_files(
    files_df: DataFrame, contracts: Sequence[FileContract] = CONTRACTS
) -> DataFrame:
    """Validate each file's URI, name and header, without parsing its data rows.

    Adds ``verdict`` (ok, or the rejection reason), the offending ``headers`` and, for valid files,
    the ``identity`` values. ``text`` and ``header`` are added for ``extract_file_records``.
    """

    def per_contract(build_expr: Callable[[FileContract], str]) -> str:
        return _case_by_contract(contracts, build_expr)

    if "rows_before" not in files_df.columns:
        files_df = files_df.selectExpr("*", "0 AS rows_before")
    check_results = named_struct(
        missing=per_contract(
            lambda c: f"array_except({array_of(c.required_headers)}, header)"
        ),
        extra=per_contract(
            lambda c: "array()" if c.allow_extra_headers else _extra_headers_expr(c)
        ),
        identity=per_contract(_identity_expr),
    )
    uses_file_name = per_contract(lambda c: literal(c.identity_from == FILE_NAME))
    status_expr = first_matching_label(
        {
            "unknown_contract": f"{uses_file_name} IS NULL",
            "bad_uri": f"input_uri RLIKE {literal(_NON_FILE_SCHEME_PATTERN)}",
            "no_content": "text IS NULL",
            "bad_name": f"{uses_file_name} AND found.identity[0] IS NULL",
            "missing_headers": "size(found.missing) > 0",
            "extra_headers": "size(found.extra) > 0",
            "no_value_column": "found.identity[0] IS NULL",
        },
        otherwise="ok",
    )
    offending_headers = """CASE verdict
        WHEN 'missing_headers' THEN found.missing WHEN 'extra_headers' THEN found.extra END"""
    first_line = per_contract(lambda c: delimited.first_line("text", c.delimiter))
    header = per_contract(lambda c: delimited.split_cells("first_line", c.delimiter))
    return (
        files_df.selectExpr(
            "* EXCEPT (content)", f"{per_contract(_content_expr)} AS text"
        )
        .selectExpr("*", f"{first_line} AS first_line")
        .selectExpr("* EXCEPT (first_line)", f"{evaluate_once(header)} AS header")
        .selectExpr("*", f"{evaluate_once(check_results)} AS found")
        .selectExpr("*", f"{status_expr} AS verdict")
        .selectExpr(
            "* EXCEPT (found)",
            f"array_join(sort_array({offending_headers}), '|') AS headers",
            "IF(verdict = 'ok', found.identity, NULL) AS identity",
        )
    )


def extract_file_records(
    validated_df: DataFrame, contracts: Sequence[FileContract] = CONTRACTS
) -> DataFrame:
    """Extract one record per data row from the files that passed ``validate_files``.

    The payload holds every cell as a string, with the row's provenance and validation errors under
    ``_meta``. Rows are numbered from 2, because the header is row 1.
    """

    def per_contract(build_expr: Callable[[FileContract], str]) -> str:
        return _case_by_contract(contracts, build_expr)

    cells = per_contract(lambda c: delimited.split_cells("line", c.delimiter))
    json_value = (
        f"IF(slot.index IS NULL, meta, {write_string('get(cells, slot.index)')})"
    )
    json_members = (
        f"array_join(transform(layout, slot -> concat(slot.label, {json_value})), ',')"
    )
    return (
        _explode_data_lines(validated_df.filter("verdict = 'ok'"), contracts)
        .selectExpr("*", f"{evaluate_once(cells)} AS cells")
        .selectExpr(
            "*",
            f"{parse_iso_timestamp(per_contract(lambda c: _cell(c.time_header)))} AS observed_at",
        )
        .selectExpr("*", f"{per_contract(_row_errors_expr)} AS row_errors")
        .selectExpr("*", f"{per_contract(_row_metadata_expr)} AS meta")
        .selectExpr(
            "file_id",
            "row_number",
            "identity",
            "row_errors.type AS error_types",
            *source_and_entity_exprs(contracts),
            f"{per_contract(_row_key_expr)} AS source_record_id",
            "observed_at",
            "received_at AS extracted_at",
            f"concat('{{', {json_members}, '}}') AS payload",
        )
    )


def source_and_entity_exprs(contracts: Sequence[FileContract]) -> tuple[str, str]:
    """Build a file's ``source`` and ``entity`` expressions. Unknown contracts use ``contract_id`` as the entity."""
    return (
        f"coalesce({_case_by_contract(contracts, lambda c: literal(c.table[0]))}, {literal(SOURCE)}) AS source",
        f"coalesce({_case_by_contract(contracts, lambda c: literal(c.table[1]))}, contract_id) AS entity",
    )


def filter_by_date_range(
    records_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Keep records observed between the UTC dates ``start`` and ``end``, inclusive. Either bound may be ``None``.

    Records with a null ``observed_at`` are always kept, so that a backfill does not hide malformed rows.
    """
    if start and end and start > end:
        raise ConfigurationError(f"the start date {start} is after the end date {end}")
    observed_date = "CAST(observed_at AS DATE)"
    return records_df.filter(
        f"({observed_date} < {literal(start)} OR {observed_date} > {literal(end)}) IS NOT TRUE"
    )


def _explode_data_lines(
    files_df: DataFrame, contracts: Sequence[FileContract]
) -> DataFrame:
    """Explode files into one row per data line, with the column indexes and payload layout from the header."""
    column_names = "array_distinct(header)"
    last_index = "CAST(size(header) - array_position(reverse(header), name) AS INT)"
    layout_entry = named_struct(
        label=f"concat({write_string('name')}, ':')",
        index=f"IF(name = '{META_FIELD}', NULL, columns[name])",
    )
    lines = _case_by_contract(contracts, lambda c: delimited.lines("text", c.delimiter))
    chunk = named_struct(
        first_row="start", chunk=f"slice(lines, start, {ROWS_PER_CHUNK})"
    )
    chunk_starts = f"sequence(2, greatest(size(lines), 2), {ROWS_PER_CHUNK})"
    return (
        files_df.selectExpr(
            "*",
            f"map_from_arrays({column_names}, transform({column_names}, name -> {last_index})) AS columns",
        )
        .selectExpr(
            "*",
            f"transform(sort_array(array_union(header, array('{META_FIELD}'))), name -> {layout_entry}) AS layout",
        )
        .selectExpr("* EXCEPT (text)", f"{evaluate_once(lines)} AS lines")
        .selectExpr(
            "* EXCEPT (lines)", f"inline(transform({chunk_starts}, start -> {chunk}))"
        )
        .hint("rebalance")
        .selectExpr("*", "posexplode(chunk) AS (place, line)")
        .selectExpr("*", "rows_before + first_row + place AS row_number")
    )


def _case_by_contract(
    contracts: Sequence[FileContract], build_expr: Callable[[FileContract], str]
) -> str:
    branches = (
        f"WHEN {literal(contract.name)} THEN {build_expr(contract)}"
        for contract in contracts
    )
    return f"CASE contract_id {' '.join(branches)} END"


def _content_expr(contract: FileContract) -> str:
    if not contract.drop_byte_order_mark:
        return "content"
    return f"IF(startswith(content, {literal(BYTE_ORDER_MARK)}), substring(content, 2), content)"


def _extra_headers_expr(contract: FileContract) -> str:
    return f"array_except(header, {array_of(contract.required_headers)})"


def _identity_expr(contract: FileContract) -> str:
    if contract.identity_from == VALUE_HEADER:
        return f"array(get({_extra_headers_expr(contract)}, {contract.value_header_index}))"
    group_indexes = re.compile(contract.name_pattern).groupindex
    pattern = re.sub(r"\(\?P<\w+>", "(", contract.name_pattern)
    groups = (
        group_indexes.get(name, index)
        for index, name in enumerate(contract.identity_fields, start=1)
    )
    return f"array({comma_join(extract_group("substring_index(input_uri, '/', -1)", pattern, group) for group in groups)})"


def _identity_field_exprs(contract: FileContract) -> dict[str, str]:
    return {
        name: f"identity[{index}]"
        for index, name in enumerate(contract.identity_fields)
    }


def _cell(header: str) -> str:
    return f"get(cells, columns[{literal(header)}])"


def _key_field_exprs(contract: FileContract) -> dict[str, str]:
    derived_exprs = _identity_field_exprs(contract) | {"row_number": "row_number"}
    return {name: derived_exprs.get(name, _cell(name)) for name in contract.key_fields}


def _row_key_expr(contract: FileContract) -> str:
    return composite_key(*_key_field_exprs(contract).values())


def _row_errors_expr(contract: FileContract) -> str:
    def error_expr(condition: str, path: str, message: str, error_type: str) -> str:
        error_struct = named_struct(
            message=literal(message), path=literal(path), type=literal(error_type)
        )
        return f"IF({condition}, {error_struct}, NULL)"

    missing_timestamp_error = error_expr(
        "observed_at IS NULL",
        contract.time_header,
        "no readable time",
        "csv_observed_required",
    )
    missing_key_errors = [
        error_expr(
            is_empty(_cell(name)),
            name,
            "no value for the row's key",
            "csv_identity_required",
        )
        for name in contract.key_fields
        if name not in (*contract.identity_fields, "row_number")
    ]
    return f"array_compact(array({comma_join([missing_timestamp_error, *missing_key_errors])}))"


def _row_metadata_expr(contract: FileContract) -> str:
    provenance = {
        "contract": write_plain_string(literal(contract.name)),
        "identity": write_object(
            {
                name: write_string(value)
                for name, value in _identity_field_exprs(contract).items()
            }
        ),
        "input_uri": write_string("input_uri"),
        "row_number": write_integer("row_number"),
    }
    errors = {
        "validation_errors": write_array(
            "transform(row_errors, error -> to_json(error))"
        )
    }
    metadata_json = f"IF(size(row_errors) = 0, {write_object(provenance)}, {write_object(provenance | errors)})"
    cell_prefix = f"""concat('{{"cell":', {write_string(_cell(META_FIELD))}, ',')"""
    return f"concat(IF(map_contains_key(columns, '{META_FIELD}'), {cell_prefix}, '{{'), substring({metadata_json}, 2))"
