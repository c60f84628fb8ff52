"""Timestamp parsing and formatting. The session time zone is UTC, see ``session.configure``."""

import re
from datetime import datetime, timezone

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import literal
from marketlake.functions.text import WHITESPACE, extract_group

# An ISO 8601 date with an optional time, fractional seconds and UTC offset.
ISO_TIME_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?"
)

# Epoch millisecond bounds for the years 1 to 9999, inclusive.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as a timestamp, or null if invalid. Defaults to UTC and midnight.

    A plain cast would also accept partial dates such as ``2024`` and named time zones.
    """
    return f"try_cast({extract_group(text, f'{WHITESPACE}*({ISO_TIME_PATTERN}){WHITESPACE}*')} AS TIMESTAMP)"


def parse_iso_date(text: str) -> str:
    """Parse an ISO 8601 string as a UTC date, or null if invalid."""
    return f"CAST({parse_iso_timestamp(text)} AS DATE)"


def is_epoch_ms(epoch_ms: str) -> str:
    """Check that an epoch millisecond value falls within the years 1 to 9999."""
    return f"({epoch_ms} BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS})"


def from_epoch_ms(epoch_ms: str) -> str:
    """Convert epoch milliseconds, possibly fractional, to a timestamp, or null if out of range."""
    micros = f"CAST(bround(CAST({epoch_ms} AS DECIMAL(24, 9)) * 1000) AS BIGINT)"
    return f"CASE WHEN {is_epoch_ms(epoch_ms)} THEN timestamp_micros({micros}) END"


def format_utc_timestamp(timestamp: str, separator: str = "T") -> str:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss+00:00``, including microseconds only if nonzero."""
    pattern = literal(f"yyyy-MM-dd'{separator}'HH:mm:ss.SSSSSS'+00:00'")
    return f"replace(date_format({timestamp}, {pattern}), '.000000', '')"


def period_number(timestamp: str, seconds: int) -> str:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    micros = f"unix_micros({timestamp})"
    period_micros = seconds * 1_000_000
    return f"(({micros} - pmod({micros}, {period_micros}L)) DIV {period_micros}L)"


def period_start(timestamp: str, seconds: int) -> str:
    """Truncate a timestamp to the start of its period."""
    return f"timestamp_seconds({period_number(timestamp, seconds)} * {seconds})"


def parse_instant(value: str | datetime) -> datetime:
    """Parse a job argument as a timezone-aware datetime, using the same rules as ``parse_iso_timestamp``."""
    if isinstance(value, str):
        if not re.fullmatch(ISO_TIME_PATTERN, value.strip()):
            raise ConfigurationError(f"{value!r} is not an ISO time")
        try:
            value = datetime.fromisoformat(value.strip())
        except ValueError as error:
            raise ConfigurationError(f"{value!r} is not an ISO time") from error
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
