"""Spark SQL string expressions."""

from marketlake.functions.sql import comma_join, literal

# Matches any Unicode whitespace character, in Java regex syntax.
WHITESPACE = r"[\h\v]"


def full_match(text: str, pattern: str) -> str:
    """Check whether the pattern matches the entire text, including any trailing line break."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def extract_group(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group if the pattern matches the entire text, otherwise return null."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"get(regexp_extract_all({text}, {literal(anchored_pattern)}, {group}), 0)"


def replace_pattern(text: str, pattern: str, replacement: str) -> str:
    """Replace every match of the pattern in the text."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def strip(text: str) -> str:
    """Remove leading and trailing whitespace. Spark's ``trim`` only removes spaces."""
    return replace_pattern(text, rf"\A{WHITESPACE}+|{WHITESPACE}+\z", "")


def is_empty(text: str) -> str:
    """Check whether the text is null or an empty string."""
    return f"(coalesce({text}, '') = '')"


def slugify(text: str) -> str:
    """Convert text to a lowercase identifier, collapsing non-alphanumeric sequences to one underscore."""
    return f"trim(BOTH '_' FROM regexp_replace(lower({text}), '[^a-z0-9]+', '_'))"


def composite_key(*parts: str) -> str:
    """Join the key parts with ``|``. Nulls become empty strings so that each part keeps its position."""
    string_parts = (f"coalesce(CAST({part} AS STRING), '')" for part in parts)
    return f"concat_ws('|', {comma_join(string_parts)})"
