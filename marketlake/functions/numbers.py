"""Numeric parsing, and decimal arithmetic that preserves all 18 decimal places."""

from marketlake.functions.text import (
    WHITESPACE,
    extract_group,
    full_match,
    replace_pattern,
)

# Data type for prices, volumes and market caps.
AMOUNT = "DECIMAL(38, 18)"

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"{WHITESPACE}*{_MANTISSA_PATTERN}(?:[eE][+-]?\d+)?{WHITESPACE}*"
# Rescaling a decimal takes time proportional to its exponent, so exponents over four digits are not cast.
_CASTABLE_PATTERN = (
    rf"{WHITESPACE}*({_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?){WHITESPACE}*"
)
# Matches the numbers excluded above that are zero or underflow to zero.
_ZERO_OR_UNDERFLOW_PATTERN = rf"{WHITESPACE}*(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d+|{_MANTISSA_PATTERN}[eE]-0*+\d{{5,}}){WHITESPACE}*"


def is_number(text: str) -> str:
    """Check whether the text is a decimal number. ``NaN``, ``.`` and ``1,5`` are rejected."""
    return full_match(text, _NUMBER_PATTERN)


def is_integral(text: str) -> str:
    """Check whether a numeric string has no fractional part. Inspects the digits, so any magnitude works."""
    digits = replace_pattern(text, r"[eE].*|\D", "")
    significant_length = f"length(trim(TRAILING '0' FROM {digits}))"
    integer_length = f"length(regexp_extract({text}, '^[^0-9.]*([0-9]*)'))"
    exponent = f"coalesce(try_cast({extract_group(text, '(?s).*[eE]([-+0-9]+).*')} AS DOUBLE), 0)"
    return f"({full_match(text, '[0-9]+')} OR {significant_length} <= greatest({integer_length} + {exponent}, 0))"


def to_number(text: str, number_type: str = AMOUNT) -> str:
    """Parse text as a number, rounding half away from zero. Return null if it is invalid or out of range."""
    zero_fallback = f"IF({full_match(text, _ZERO_OR_UNDERFLOW_PATTERN)}, CAST(0 AS {number_type}), NULL)"
    return f"coalesce(try_cast({extract_group(text, _CASTABLE_PATTERN)} AS {number_type}), {zero_fallback})"


def to_integer(text: str, integer_type: str = "BIGINT") -> str:
    """Parse text such as ``30``, ``30.0`` or ``3e1`` as an integer. Return null for non-integers."""
    return f"CASE WHEN {is_integral(text)} THEN try_cast({to_number(text)} AS {integer_type}) END"


def with_narrowed_precision(formula: str, extra_digits: int, **operands: str) -> str:
    """Evaluate a formula over decimal operands without Spark reducing the scale of the result.

    Spark rounds a result that could need more than 38 digits. Narrowing the operands' precision by the
    ``extra_digits`` that the formula can add avoids that; operands too large to narrow are used as is.
    """
    narrowed_operands = {
        name: f"try_cast({operand} AS DECIMAL({38 - extra_digits}, 18))"
        for name, operand in operands.items()
    }
    return (
        f"coalesce({formula.format(**narrowed_operands)}, {formula.format(**operands)})"
    )


def difference(left: str, right: str) -> str:
    """Return ``left - right`` as an ``AMOUNT`` decimal."""
    return with_narrowed_precision(
        f"try_cast({{a}} - {{b}} AS {AMOUNT})", 1, a=left, b=right
    )


def midpoint(left: str, right: str) -> str:
    """Return the mean of two amounts, rounded half away from zero."""
    return with_narrowed_precision(
        f"try_cast(({{a}} + {{b}}) / 2 AS {AMOUNT})", 1, a=left, b=right
    )


def safe_divide(dividend: str, divisor: str) -> str:
    """Return the quotient as a double, or null if the divisor is zero."""
    return f"try_divide(CAST({dividend} AS DOUBLE), CAST({divisor} AS DOUBLE))"


def relative_change(new: str, old: str) -> str:
    """Return ``new / old - 1`` for two amounts. Subtracting first keeps small changes accurate."""
    return safe_divide(
        with_narrowed_precision("CAST({a} - {b} AS DOUBLE)", 1, a=new, b=old), old
    )
