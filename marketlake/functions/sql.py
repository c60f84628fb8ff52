"""Helpers for building Spark SQL expressions safely."""

from collections.abc import Iterable
from datetime import date, datetime


def literal(value: str | bool | int | float | date | None) -> str:
    """Format a Python value as a SQL literal. Datetimes must be timezone-aware."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        # Spark substitutes ${name} in SQL text before parsing it.
        return "'" + escaped.replace("${", "$\\u007B") + "'"
    if isinstance(value, datetime):
        if value.utcoffset() is None:
            raise ValueError(f"{value} has no time zone")
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def identifier(name: str) -> str:
    """Quote a column or field name so that it can contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def comma_join(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def array_of(values: Iterable) -> str:
    """Build an array of literals."""
    return f"array({comma_join(map(literal, values))})"


def is_in(expression: str, values: Iterable) -> str:
    """Check whether the expression equals one of the literal values."""
    values = list(values)
    return (
        f"{expression} IN ({comma_join(map(literal, values))})" if values else "FALSE"
    )


def named_struct(**fields: str) -> str:
    """Build a struct from the given field names and expressions."""
    return f"named_struct({comma_join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def first_matching_label(
    conditions: dict[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the label of the first true condition, or ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def bind(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``. The value is evaluated once, even if lambdas reference it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(expression: str) -> str:
    """Evaluate an expensive expression once per row, however often its result is used.

    Predicate pushdown inlines a projected expression into every filter pushed below it, so a document
    would be parsed again for each predicate. Filters on a generator's output are not pushed down.
    """
    return f"explode(array({expression}))"
