"""Split delimited text into rows and cells inside the JVM.

Spark's CSV reader uses one header for all files, turns blank cells into nulls and does not number
rows. Imported files each have their own header, and record IDs depend on both blanks and row numbers.

Lines end in LF or CRLF. A cell that starts with a double quote may contain the delimiter, line breaks
and doubled quotes; a quote anywhere else is a literal character.
"""

from marketlake.functions.sql import literal
from marketlake.functions.text import extract_group

_QUOTED_CONTENT = r'(?:[^"]+|"")*+'


def first_line(content: str, delimiter: str) -> str:
    """Return the text of the first row, or an empty string if the content starts with a line break."""
    return f"regexp_extract({content}, {literal('^' + _row_pattern(delimiter))}, 0)"


def lines(content: str, delimiter: str) -> str:
    """Return the text of every row in order, including the header and skipping empty lines."""
    pattern = rf"\G(?:\r?\n)*+(?!\z)({_row_pattern(delimiter)})"
    return f"regexp_extract_all({content}, {literal(pattern)}, 1)"


def split_cells(line: str, delimiter: str) -> str:
    """Split a row into cells, unquoting them without trimming whitespace."""
    pattern = literal(f"{_escape_delimiter(delimiter)}({_cell_pattern(delimiter)})")
    raw_cells = (
        f"regexp_extract_all(concat({literal(delimiter)}, {line}), {pattern}, 1)"
    )
    quoted_cell_pattern = f'(?s)"({_QUOTED_CONTENT})"?(.*)'
    quoted_text = extract_group("cell", quoted_cell_pattern, 1)
    suffix = extract_group("cell", quoted_cell_pattern, 2)
    unquoted = f"""IF(startswith(cell, '"'), concat(replace({quoted_text}, '""', '"'), {suffix}), cell)"""
    return f"""CASE
        WHEN contains({line}, '"') THEN transform({raw_cells}, cell -> {unquoted})
        WHEN {line} = '' THEN array()
        ELSE split({line}, {literal(_escape_delimiter(delimiter))}, -1)
    END"""


def _escape_delimiter(delimiter: str) -> str:
    return delimiter if delimiter.isalnum() else "\\" + delimiter


def _cell_pattern(delimiter: str) -> str:
    return rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^{_escape_delimiter(delimiter)}\r\n]+|\r(?!\n))*+'


def _row_pattern(delimiter: str) -> str:
    cell_pattern = _cell_pattern(delimiter)
    return f"{cell_pattern}(?:{_escape_delimiter(delimiter)}{cell_pattern})*+"
