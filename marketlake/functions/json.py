"""Parse and serialize JSON inside the JVM.

Variants are used for structural checks, such as validity and value type. ``read_as_text`` extracts
values without losing numeric precision. The ``write_*`` helpers build canonical JSON (see
``canonical``) from typed columns, so payloads built by Spark never pass through Python.
"""

from collections.abc import Iterable, Sequence

from marketlake.functions.canonical import MAX_DEPTH
from marketlake.functions.sql import array_of, bind, comma_join, literal
from marketlake.functions.text import replace_pattern

# Repeated groups are possessive so that the regex engine's stack does not grow with the document.
_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_PUNCTUATION_PATTERN = r'[^"0123456789-]*'
# Captures everything up to the next number outside a string, then that number.
_NEXT_NUMBER_PATTERN = rf"\G({_PUNCTUATION_PATTERN}+(?:{_STRING_PATTERN}{_PUNCTUATION_PATTERN})*+)([0123456789.eE+-]+)"

# Capture the prefix of each string, or of each long digit sequence outside strings, with the preceding text.
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_STRING_PREFIX_PATTERN = (
    rf'\G([^"]*+"{_STRING_CHAR_PATTERN}{{0,10000}}+){_STRING_CHAR_PATTERN}*+"'
)
_DIGITS_PREFIX_PATTERN = rf'\G((?:[^"0-9]++|{_STRING_PATTERN}|[0-9]{{1,300}}+(?![0-9]))*+[0-9]{{300}})[0-9]++'

# Matches a string (with its colon if it is a key), a bracket, or a sequence of other characters.
_TOKEN_PATTERN = rf'{_STRING_PATTERN}(?:\s*+:\s*+)?|[\[\]{{}}]|[^"\[\]{{}}]++'

# A variant is limited to 128 MB and can be up to four times the size of its JSON text.
_MAX_SAFE_BYTES = 32 << 20

# Characters that have a two-character escape sequence in JSON.
_SHORT_ESCAPES = {
    '"': '"',
    "\\": "\\",
    "\b": "b",
    "\f": "f",
    "\n": "n",
    "\r": "r",
    "\t": "t",
}


def parse(text: str) -> str:
    """Parse known-valid JSON into a variant, truncating values if they exceed the parser's length limits."""
    return f"coalesce(try_parse_json({text}), try_parse_json({_truncate_long_values(text)}))"


def parse_strict(text: str) -> str:
    """Parse text into a variant, returning null unless the entire text is exactly one JSON value.

    Spark stops reading after the first value and ignores trailing content. To detect it, the text is
    parsed as the first element of an array whose second element, a checksum, must also be read.
    """
    wrapped = parse(f"concat('[', {text}, ',', CAST(xxhash64({text}) AS STRING), ']')")
    checksum_matches = f"try_variant_get(pair, '$[1]', 'BIGINT') = xxhash64({text})"
    return f"try_variant_get(get(filter(array({wrapped}), pair -> {checksum_matches}), 0), '$[0]')"


def parse_error_conditions(parsed: str, text: str) -> dict[str, str]:
    """Return error labels and their conditions, in priority order, that explain why ``parsed`` is null.

    The text is ``too_large`` if its brackets are balanced but it is too deep or too long to validate.
    """
    brackets = replace_pattern(text, rf'{_STRING_PATTERN}|[^"\[\]{{}}]++|(?s:".*+)', "")
    depth = "scan.depth + int(mark IN ('[', '{')) - int(mark IN (']', '}'))"
    exceeds_limits = f"""aggregate(
        split({brackets}, ''), struct(0 AS depth, 0 AS deepest),
        (scan, mark) -> struct({depth} AS depth, greatest(scan.depth, scan.deepest) AS deepest),
        scan -> scan.depth = 0 AND (scan.deepest > {MAX_DEPTH} OR octet_length({text}) > {_MAX_SAFE_BYTES}))"""
    return {
        "too_large": f"IF({parsed} IS NULL, {exceeds_limits}, FALSE)",
        "not_json": f"{parsed} IS NULL",
    }


def _truncate_long_values(text: str) -> str:
    """Truncate very long strings and numbers that the parser would reject.

    This preserves the document's validity and the type of every value.
    """
    return replace_pattern(
        replace_pattern(text, _STRING_PREFIX_PATTERN, '$1"'),
        _DIGITS_PREFIX_PATTERN,
        "$1",
    )


def get_path(variant: str, *keys: str, as_type: str = "VARIANT") -> str:
    """Return the value at a path of object keys, or null if it is missing or cannot be cast to ``as_type``."""
    path = "$" + "".join(f'["{key}"]' if "'" in key else f"['{key}']" for key in keys)
    return f"try_variant_get({variant}, {literal(path)}, '{as_type}')"


def elements(variant: str, *keys: str) -> str:
    """Return the elements of an array as variants, or null for non-arrays."""
    return get_path(variant, *keys, as_type="ARRAY<VARIANT>")


def get_members(variant: str, *keys: str) -> str:
    """Return the members of an object as a map of variants, or null for non-objects."""
    return get_path(variant, *keys, as_type="MAP<STRING, VARIANT>")


def is_object(variant: str, *keys: str) -> str:
    """Check whether the value is an object. The result is never null."""
    return f"({get_path(variant, *keys, as_type='STRUCT< >')} IS NOT NULL)"


def kind(variant: str) -> str:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_mapping = (
        "'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number', "
        "'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object'"
    )
    return f"map({type_mapping})[substring(schema_of_variant({variant}), 1, 3)]"


def read_as_text(document: str, schema: str) -> str:
    """Parse valid JSON with a schema whose leaf fields are all ``STRING``, keeping numbers as written.

    Spark converts JSON numbers to strings via a double, which loses precision. Quoting them first
    prevents that, and treats ``1.5`` and ``"1.5"`` as the same value.
    """
    quoted = replace_pattern(document, _NEXT_NUMBER_PATTERN, '$1"$2"')
    return read_with_schema(quoted, schema)


def read_with_schema(document: str, schema: str) -> str:
    """Apply ``from_json`` without length limits on strings and numbers."""
    return f"from_json({document}, {literal(schema)}, map('maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}'))"


def restore_container(text: str, document: str, *keys: str) -> str:
    """Return a value from ``read_as_text``, restoring the original JSON text if it is an array or object."""
    return f"coalesce({extract_raw_containers(document, [keys], [text])}[0], {text})"


def extract_raw_containers(
    document: str, paths: Iterable[Sequence[str]], texts: Iterable[str]
) -> str:
    """Extract the original JSON text of the array or object at each key path, or null for other values.

    ``texts`` holds the corresponding values from ``read_as_text``. If none of them looks like an
    array or object, the document is not scanned and the whole result is null.
    """
    may_have_container = " OR ".join(
        f"left({text}, 1) IN ('[', '{{')" for text in texts
    )
    path_lookup = f"aggregate(keys, {document}, (parent, key) -> {_extract_raw_container('key', 'parent')})"
    return f"IF({may_have_container}, transform(array({comma_join(map(array_of, paths))}), keys -> {path_lookup}), NULL)"


def _extract_raw_container(key: str, document: str) -> str:
    """Extract the array or object text at the last occurrence of a key in a valid object, or null.

    A single pass over the tokens tracks the nesting depth and records where the value starts and ends.
    """
    is_open_bracket = "token IN ('[', '{')"
    is_close_bracket = "token IN (']', '}')"
    is_key = f"""startswith(token, '"') AND get(json_object_keys('{{' || token || '0}}'), 0) = {key}"""
    next_state = f"""struct(
        scan.place + 1 AS place,
        scan.depth + int({is_open_bracket}) - int({is_close_bracket}) AS depth,
        IF(scan.depth = 1 AND {is_key}, scan.place + 1, scan.first) AS first,
        IF(scan.depth = 2 AND {is_close_bracket} AND scan.last < scan.first, scan.place, scan.last) AS last)"""
    value = "array_join(slice(tokens, scan.first, scan.last - scan.first + 1), '')"
    scan_expr = f"""aggregate(
        tokens, struct(1 AS place, 0 AS depth, 0 AS first, 0 AS last), (scan, token) -> {next_state},
        scan -> IF(get(tokens, scan.first - 1) IN ('[', '{{'), {value}, NULL))"""
    return bind(
        "tokens",
        f"regexp_extract_all({document}, {literal(_TOKEN_PATTERN)}, 0)",
        scan_expr,
    )


def write_string(text: str) -> str:
    """Serialize text as a JSON string, or ``null``."""
    return write_plain_string(_escape_characters(text, r'[\x00-\x1f"\\]'))


def escape_non_ascii(document: str) -> str:
    """Escape every character outside printable ASCII in a canonical JSON document."""
    return _escape_characters(document, "[^ -~]")


def _escape_characters(text: str, char_class: str) -> str:
    """Escape the characters that match a regex character class. Hexadecimal escapes are lowercase."""
    pattern = literal(char_class)
    short_escapes = comma_join(
        f"chr({ord(char)}), " + literal("\\" + letter)
        for char, letter in _SHORT_ESCAPES.items()
    )
    unicode_escape = replace_pattern("hex(encode(ch, 'UTF-16BE'))", "....", r"\\u$0")
    escaped_char = f"coalesce(map({short_escapes})[ch], translate({unicode_escape}, 'ABCDEF', 'abcdef'))"
    escaped_text = f"array_join(transform(split({text}, ''), ch -> IF(ch RLIKE {pattern}, {escaped_char}, ch)), '')"
    return f"IF({text} RLIKE {pattern}, {escaped_text}, {text})"


def write_plain_string(text: str) -> str:
    """Serialize text that is known to need no escaping as a JSON string, or ``null``."""
    return f"""coalesce(concat('"', {text}, '"'), 'null')"""


def write_integer(number: str) -> str:
    """Serialize an integer as JSON, or ``null``."""
    return f"coalesce(CAST({number} AS STRING), 'null')"


def write_double(number: str) -> str:
    """Serialize a finite double as JSON, or ``null``, formatted like stored payloads: ``100.0``, ``1.2e-05``."""
    text = f"CAST({number} AS STRING)"
    fixed_point = f"CAST(try_cast({number} AS DECIMAL(38, 21)) AS STRING)"
    mantissa = replace_pattern(text, r"(\.0)?E.*", "")
    exponent = f"try_cast(substring_index({text}, 'E', -1) AS INT)"
    return f"""CASE
        WHEN {number} IS NULL THEN 'null'
        WHEN {number} = 0 THEN '0.0'
        WHEN abs({number}) >= 1e-3 AND abs({number}) < 1e7 THEN {text}
        WHEN abs({number}) >= 1e-4 AND abs({number}) < 1e16
            THEN {replace_pattern(fixed_point, "(?<=[0-9])0+$", "")}
        ELSE format_string('%se%+03d', {mantissa}, {exponent})
    END"""


def write_object(values: dict[str, str]) -> str:
    """Build a JSON object with sorted keys from expressions that yield JSON text. Keys must not need escaping."""
    parts = []
    for key in sorted(values):
        parts += [literal(("," if parts else "") + f'"{key}":'), values[key]]
    return f"concat({comma_join([literal('{'), *parts, literal('}')])})"


def write_array(json_values: str) -> str:
    """Build a JSON array from an array of serialized JSON values."""
    return f"concat('[', array_join({json_values}, ','), ']')"
