"""How values are read, in DuckDB's dialect. Instants are plain timestamps in UTC.

DuckDB reads JSON numbers as doubles and lets the first of a repeated key count, so the SQL built on
this agrees with the jobs for payloads that depend on neither.
"""

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
)
JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def to_utc(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))"


def field(*keys: str, of: str = "payload") -> str:
    """A value as text. DuckDB respells arrays, so a flat one is taken from the document itself."""
    path = "".join(f'."{key}"' for key in keys)
    written = (
        rf"""nullif(regexp_extract({of}, '"\Q{keys[-1]}\E":\s*(\[[^][]*\])', 1), '')"""
    )
    return f"coalesce(IF(json_type({of}, '${path}') = 'ARRAY', {written}, NULL), json_extract_string({of}, '${path}'))"


def json_or_null(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def parse_decimal(text: str, sql_type: str = "DECIMAL(38, 18)") -> str:
    clean = strip_whitespace(text)
    return f"CASE WHEN regexp_full_match({clean}, '{NUMBER_PATTERN}') THEN try_cast({clean} AS {sql_type}) END"


def parse_integer(text: str, sql_type: str) -> str:
    return f"CASE WHEN {parse_decimal(text)} = trunc({parse_decimal(text)}) THEN try_cast({parse_decimal(text)} AS {sql_type}) END"


def instant(text: str) -> str:
    clean = strip_whitespace(text)
    return rf"""CASE
        WHEN NOT regexp_full_match({clean}, '{ISO_TIMESTAMP_PATTERN}') THEN NULL
        WHEN regexp_matches({clean}, '[+-]\d\d:\d\d$') THEN {to_utc(f"try_cast({clean} AS TIMESTAMPTZ)")}
        ELSE try_cast({clean} AS TIMESTAMP)
    END"""


def decimal_columns(*names: str, **renamed: str) -> str:
    keys = {name: name for name in names} | renamed
    return ", ".join(
        f'{parse_decimal(field(key))} AS "{name}"' for name, key in keys.items()
    )


RAW_RECORDS = f"""(
    SELECT * REPLACE (
        {to_utc("observed_at")} AS observed_at,
        {to_utc("extracted_at")} AS extracted_at,
        {to_utc("loaded_at")} AS loaded_at)
    FROM raw_records)"""

NORMALIZED_MAPPINGS = f"""(
    SELECT DISTINCT * FROM (
        SELECT * REPLACE ({strip_whitespace("provider_asset_id")} AS provider_asset_id) FROM asset_mappings)
    WHERE internal_asset_id <> '' AND provider_source <> '' AND provider_asset_id <> '')"""


def select_valid_records(source: str, entity: str) -> str:
    return f"(SELECT * FROM {RAW_RECORDS} WHERE is_valid AND source = '{source}' AND entity = '{entity}')"


def newest(versions: str, grain: str) -> str:
    return f"""
    SELECT * FROM ({versions})
    QUALIFY row_number() OVER (
        PARTITION BY {grain} ORDER BY extracted_at DESC, loaded_at DESC, raw_record_id DESC) = 1"""
