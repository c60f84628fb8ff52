"""Pure-Python reference implementation of JSON, number and timestamp handling."""

import hashlib
import json
import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

INVALID_JSON = object()
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its original text."""

    text: str


def load_json(text: str | None):
    try:
        return json.loads(
            text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def dump_json(value, order_keys=sorted, space: str = "") -> str:
    """Serialize a value to JSON, which is canonical unless a custom key order or whitespace is given."""
    if isinstance(value, JsonNumber):
        return value.text
    if isinstance(value, dict):
        members = (
            f"{dump_json(key)}:{space}{dump_json(value[key], order_keys, space)}"
            for key in order_keys(value)
        )
        return "{" + f",{space}".join(members) + "}"
    if isinstance(value, list):
        return (
            "["
            + f",{space}".join(dump_json(item, order_keys, space) for item in value)
            + "]"
        )
    return json.dumps(value, ensure_ascii=bool(space))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def to_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else dump_json(value)


def to_decimal(value) -> Decimal | None:
    text = (to_text(value) or "").strip()
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.A)
        else None
    )


def to_amount(value) -> Decimal | None:
    number = to_decimal(value)
    if number is None or abs(number) >= 10**20:
        return None
    return number.quantize(Decimal("1e-18"), ROUND_HALF_UP, Context(prec=50))


def to_integer(value) -> int | None:
    number = to_decimal(value)
    return int(number) if number is not None and number == int(number) else None


def to_datetime(value) -> datetime | None:
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    if not isinstance(value, str) or not re.fullmatch(iso_pattern, value.strip()):
        return None
    try:
        timestamp = datetime.fromisoformat(value.strip())
    except ValueError:
        return None
    return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)


def from_epoch_ms(milliseconds) -> datetime:
    return EPOCH + timedelta(microseconds=round(milliseconds * 1000))


def format_identity_time(timestamp: datetime | None) -> str | None:
    return timestamp and timestamp.astimezone(timezone.utc).isoformat()
