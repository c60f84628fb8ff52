"""Read delimited files from storage into the schema expected by the ``files`` module.

All files use the same code path regardless of size. Each task splits its byte blocks into chunks
at line feeds, without knowing the character or quoted-field boundaries. Window functions over one
narrow summary row per chunk resolve both, and the chunks are regrouped into parts of complete rows.
"""

import codecs
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from marketlake.functions import delimited
from marketlake.functions.sql import array_of, literal
from marketlake.operators.grouping import aggregate
from marketlake.session import materialize
from marketlake.sources.files import BYTE_ORDER_MARK, FileContract
from marketlake.storage import local_frame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_CHUNK = 20_000

_CHUNK_KEY = ["path", "block", "chunk"]
_URI_EXPR = "regexp_replace(path, '^[^:/]+:(//[^/]*)?', '')"
_FILE_WINDOW = "PARTITION BY path"
_ORDERED_FILE_WINDOW = f"{_FILE_WINDOW} ORDER BY block, chunk"

# Prefixes that put the row parser in each state: start of row, in an unquoted field, in a quoted field.
_PARSER_STATE_PREFIXES = ("", "x", '"')


def scan_folder(spark: SparkSession, path: str, contract: FileContract) -> DataFrame:
    """Read a file, directory or glob on any file system as input files for one contract.

    Every listed file appears in the output. Undecodable files have null content and empty files
    have empty content, so each can be rejected individually with a reason.
    ``input_uri`` omits the scheme and host so that record IDs stay stable if the storage moves.
    """
    lines_df = spark.read.text(str(path), lineSep="\n")
    chunks_df = materialize(_group_into_byte_chunks(lines_df), "file-bytes")
    chunks_df = materialize(
        _add_candidate_parses(_decode_chunks(chunks_df, contract), contract.delimiter),
        "file-texts",
    )
    split_chunk_expr = """stack(2,
        piece - int(opens_piece), 1, left(text, carried_over),
        piece, 2, substring(text, carried_over + 1)) AS (part, half, share)"""
    concat_text_expr = (
        "array_join(sort_array(collect_list((block, chunk, half, share))).share, '')"
    )
    fragments_df = chunks_df.join(
        _resolve_chunk_boundaries(chunks_df), _CHUNK_KEY
    ).selectExpr("*", split_chunk_expr)
    parts_df = aggregate(
        fragments_df.filter("part = 1 OR part > 1 AND is_readable"),
        ["path", "part"],
        received_at="max(received_at)",
        text=f"IF(every(is_readable), {concat_text_expr}, NULL)",
        rows_before="min(rows_before)",
    )
    header_expr = delimited.first_line("text", contract.delimiter)
    headers_df = parts_df.filter("part = 1").selectExpr(
        "path", f"{header_expr} AS header"
    )
    content_df = parts_df.join(headers_df.hint("rebalance"), "path").selectExpr(
        "path",
        "received_at",
        r"IF(part = 1, text, concat(header, '\r\n', text)) AS content",
        "rows_before",
    )
    # Empty files produce no rows, so recover them from Spark's file listing, which is already on the driver.
    input_files_df = local_frame(
        spark, zip(lines_df.inputFiles()), "path STRING"
    ).withColumn("uri", expr(_URI_EXPR))
    empty_files_df = input_files_df.join(
        chunks_df.selectExpr(f"{_URI_EXPR} AS uri").distinct(), "uri", "anti"
    ).selectExpr(
        "path",
        "current_timestamp() AS received_at",
        "'' AS content",
        "0L AS rows_before",
    )
    return content_df.unionByName(empty_files_df).selectExpr(
        "xxhash64(path) AS file_id",
        f"{literal(contract.name)} AS contract_id",
        f"{_URI_EXPR} AS input_uri",
        "* EXCEPT (path)",
    )


def _group_into_byte_chunks(lines_df: DataFrame) -> DataFrame:
    lines_df = lines_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS file_size",
        "_metadata.file_modification_time AS received_at",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value",
    )
    return aggregate(
        lines_df,
        [
            "path",
            "file_size",
            "received_at",
            "block",
            f"place DIV {LINES_PER_CHUNK} AS chunk",
        ],
        data=r"binary(concat(array_join(sort_array(collect_list((place, value))).value, '\n'), '\n'))",
    )


def _decode_chunks(chunks_df: DataFrame, contract: FileContract) -> DataFrame:
    """Decode the characters that start in each chunk into ``text``, or null if decoding fails.

    Spark's line reader strips a UTF-8 byte-order mark and does not report a trailing newline.
    Both are inferred from the difference between the file size and the total size of its chunks.
    """

    def leading_bytes_expr(window_frame: str) -> str:
        return f"binary(array_join(collect_list(string(opening)) OVER ({_ORDERED_FILE_WINDOW} ROWS BETWEEN {window_frame}), ''))"

    def decode(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _decode_chunk(contract_codec, strip_bom, **row)
                for row in batch.to_pylist()
            ],
            pa.string(),
        )

    contract_codec = codecs.lookup(contract.encoding).name
    strip_bom = contract.drop_byte_order_mark
    chunk_context_df = (
        chunks_df.selectExpr(
            *_CHUNK_KEY,
            "file_size",
            "length(data) AS size",
            "substring(data, 1, 4) AS opening",
        )
        .selectExpr(
            *_CHUNK_KEY,
            f"sum(size) OVER ({_ORDERED_FILE_WINDOW}) - size AS offset",
            f"file_size - sum(size) OVER ({_FILE_WINDOW}) AS missing",
            f"{leading_bytes_expr('CURRENT ROW AND 3 FOLLOWING')} AS opening",
            f"{leading_bytes_expr('1 FOLLOWING AND 3 FOLLOWING')} AS following",
        )
        .withColumn("opening", expr(f"first(opening) OVER ({_ORDERED_FILE_WINDOW})"))
    )
    original_bytes_expr = """concat(
        IF(offset = 0 AND missing IN (2, 3), X'EFBBBF', X''),
        substring(data, 1, length(data) - int(following = X'' AND missing IN (-1, 2))))"""
    text_col = arrow_udf(decode, "STRING")(
        expr(f"struct({original_bytes_expr} AS data, offset, opening, following)")
    )
    return chunks_df.join(chunk_context_df, _CHUNK_KEY).select(
        *_CHUNK_KEY, "received_at", text_col.alias("text")
    )


def _decode_chunk(
    codec: str,
    strip_bom: bool,
    data: bytes,
    offset: int,
    opening: bytes,
    following: bytes,
) -> str | None:
    if codec in ("utf-16", "utf-32"):
        codec += "-le" if opening.startswith(codecs.BOM_UTF16_LE) else "-be"
        strip_bom = True
    unit_size = 4 if "utf-32" in codec else 2 if "utf-16" in codec else 1
    buffer = data + following

    def align_to_char_boundary(pos: int) -> int:
        pos += -(offset + pos) % unit_size
        code_unit = int.from_bytes(
            buffer[pos : pos + 2], "little" if codec.endswith("le") else "big"
        )
        return pos + 2 * (
            unit_size == 2 and offset + pos > 0 and 0xDC00 <= code_unit <= 0xDFFF
        )

    try:
        text = buffer[
            align_to_char_boundary(0) : align_to_char_boundary(len(data))
        ].decode(codec)
    except UnicodeDecodeError:
        return None
    return text.removeprefix(BYTE_ORDER_MARK) if strip_bom and offset == 0 else text


def _add_candidate_parses(chunks_df: DataFrame, delimiter: str) -> DataFrame:
    """Add a ``readings`` column with one candidate parse per initial parser state.

    Each parse records the number of characters that continue the previous row (``carried_over``),
    the number of ``rows`` that start in the chunk, and whether the chunk ends ``in_quotes``.
    The last is detected by appending a sentinel row, which an open quoted field absorbs.
    """
    split_rows_expr = f"transform({array_of(_PARSER_STATE_PREFIXES)}, lead -> {delimited.lines(r"concat(lead, text, '\nx')", delimiter)})"
    parse_summary_expr = """struct(
        IF(n = 0, 0, length(rows[0]) - 1) AS carried_over,
        size(rows) - int(n > 0) - int(element_at(rows, -1) = 'x') AS rows,
        element_at(rows, -1) <> 'x' AS in_quotes)"""
    candidates_expr = (
        f"transform({split_rows_expr}, (rows, n) -> {parse_summary_expr}) AS readings"
    )
    return chunks_df.selectExpr(
        "*", candidates_expr, r"endswith(text, '\n') AS ends_line"
    )


def _resolve_chunk_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Select each chunk's correct parse, the ``piece`` its last row belongs to, and its data row offset.

    A chunk either resets the quote state to a known value, preserves it or toggles it. The state
    after a chunk is therefore the last known value, inverted once for each toggle since then.
    """
    running_window = f"OVER ({_ORDERED_FILE_WINDOW})"
    known_state_expr = (
        "IF(plain.in_quotes = quoted.in_quotes, int(plain.in_quotes) + flips, NULL)"
    )
    return (
        chunks_df.selectExpr(
            *_CHUNK_KEY,
            f"readings[IF(lag(ends_line, 1, TRUE) {running_window}, 0, 1)] AS plain",
            "readings[2] AS quoted",
            f"every(readings[0].in_quotes IS NOT NULL) OVER ({_FILE_WINDOW}) AS is_readable",
        )
        .selectExpr(
            "*",
            f"count_if(plain.in_quotes AND NOT quoted.in_quotes) {running_window} AS flips",
        )
        .selectExpr(
            "*",
            f"(coalesce(last({known_state_expr}, TRUE) {running_window}, 0) + flips) % 2 = 1 AS ends_quoted",
        )
        .selectExpr(
            "*", f"IF(lag(ends_quoted) {running_window}, quoted, plain) AS reading"
        )
        .selectExpr(
            "*",
            f"reading.rows > 0 IS TRUE OR row_number() {running_window} = 1 AS opens_piece",
        )
        .selectExpr(
            *_CHUNK_KEY,
            "is_readable",
            "opens_piece",
            "reading.carried_over",
            f"count_if(opens_piece) {running_window} AS piece",
            f"greatest(sum(reading.rows) {running_window} - reading.rows - 1, 0) AS rows_before",
        )
    )
