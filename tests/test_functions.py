import json
import math
import struct
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from marketlake.errors import ConfigurationError
from marketlake.functions import delimited, numbers, text, times
from marketlake.functions import json as json_sql
from marketlake.functions.canonical import (
    canonical_elements,
    canonical_json,
    canonical_members,
)
from marketlake.functions.sql import literal
from marketlake.storage import local_frame
from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.frames import parse_utc, column, collect_dicts


@pytest.fixture
def expect(spark):
    """Return a helper that checks an expression on column ``x`` against an input-to-expected-output mapping."""

    def assert_results(expression, cases: dict, input_type: str = "STRING") -> None:
        df = local_frame(spark, [(value,) for value in cases], f"x {input_type}")
        if not isinstance(expression, str):
            df = df.select(expression.alias("y"))
            expression = "y"
        assert dict(zip(cases, column(df, expression), strict=True)) == cases

    return assert_results


def test_literals_round_trip_through_sql_parser(spark):
    values = [*EDGE_CASE_TEXTS, "'", "\\'", "\\u0041", "\\%", "${spark.app.name}", "\n"]
    (row,) = spark.range(1).selectExpr(*map(literal, values)).collect()
    assert list(row) == values


def test_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        literal(datetime(2024, 1, 1))


def test_strip_trims_ascii_and_unicode_whitespace(expect):
    expect(
        text.strip("x"),
        {"\t a b\r\n": "a b", "\u00a0a\u3000": "a", " ": "", None: None},
    )


def test_slugify(expect):
    expect(
        text.slugify("x"),
        {" FX/Watch! ": "fx_watch", "Büro 2": "b_ro_2", "a__b": "a_b", "研究": ""},
    )


def test_composite_key_preserves_null_positions(expect):
    expect(text.composite_key("'a'", "x", "2"), {"b": "a|b|2", None: "a||2"})


def test_parse_iso_timestamp(expect):
    valid_cases = {
        "2024-03-01": parse_utc("2024-03-01"),
        " 2024-03-01 10:00:00\n": parse_utc("2024-03-01T10:00:00"),
        "2024-03-01T00:30:00.25+01:00": parse_utc("2024-02-29T23:30:00.25"),
        "2024-03-01T00:00:00.1234567Z": parse_utc("2024-03-01T00:00:00.123456"),
    }
    invalid_inputs = [
        "2024",
        "2024-3-1",
        "2023-02-29",
        "2024-03-01T10:00",
        "2024-03-01T24:00:00",
        "",
        None,
    ]
    expect(
        times.parse_iso_timestamp("x"),
        valid_cases | dict.fromkeys([*invalid_inputs, "2024-03-01 10:00:00 CET"]),
    )


def test_format_utc_timestamp_omits_zero_microseconds(expect):
    timestamps = [
        parse_utc("2024-03-01"),
        parse_utc("2024-03-01T01:02:03.000400"),
        parse_utc("1969-12-31T23:59:59.5"),
    ]
    expect(
        times.format_utc_timestamp("x"),
        {timestamp: timestamp.isoformat() for timestamp in timestamps},
        "TIMESTAMP",
    )


def test_from_epoch_ms(expect):
    cases = {
        1.5: parse_utc("1970-01-01T00:00:00.0015"),
        -1000.0: parse_utc("1969-12-31T23:59:59"),
        1e30: None,
    }
    expect(times.from_epoch_ms("x"), cases, "DOUBLE")


def test_period_start_floors_pre_epoch_timestamps(expect):
    cases = {
        parse_utc("1969-12-31T23:00"): parse_utc("1969-12-31T20:00"),
        parse_utc("2024-03-01T04:00"): parse_utc("2024-03-01T04:00"),
    }
    expect(times.period_start("x", 4 * 3600), cases, "TIMESTAMP")


@pytest.mark.parametrize("mark", ["last week", "2024-13-01", "20240301", ""])
def test_parse_instant_rejects_invalid_job_arguments(mark):
    with pytest.raises(ConfigurationError):
        times.parse_instant(mark)


def test_to_number(expect):
    valid_cases = {
        " 1.2e-05 ": Decimal("0.000012"),
        "-0.0000000000000000005": Decimal("-1e-18"),
        "99999999999999999999.5": Decimal("99999999999999999999.5"),
    }
    valid_cases |= dict.fromkeys(
        ["1e-10000", "-5.5e-999999999", "0e10000", "0.0e99", "1e-9999"], 0
    )
    invalid_inputs = ["", ".", "NaN", "1,5", "1d", "١٢", "1e20", "1e10000", "0e", None]
    expect(numbers.to_number("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_to_integer(expect):
    valid_cases = {
        "30": 30,
        " 30.00 ": 30,
        "3e1": 30,
        "-300e-1": -30,
        ".03e3": 30,
        "0.0e-5": 0,
        "+007": 7,
    }
    invalid_inputs = [
        "30.5",
        "3e-1",
        "30.0000000000000000001",
        "2147483648",
        "thirty",
        "",
    ]
    expect(numbers.to_integer("x", "INT"), valid_cases | dict.fromkeys(invalid_inputs))


def test_decimal_arithmetic_preserves_18_digit_scale(expect):
    tiny, huge = Decimal("3e-18"), Decimal("9e19")
    zero = f"CAST(0 AS {numbers.AMOUNT})"
    expect(numbers.difference(zero, "x"), {tiny: -tiny, huge: -huge}, numbers.AMOUNT)
    expect(
        numbers.midpoint(zero, "x"),
        {tiny: Decimal("2e-18"), -tiny: Decimal("-2e-18")},
        numbers.AMOUNT,
    )
    expect(numbers.midpoint("x", "x"), {huge: huge, None: None}, numbers.AMOUNT)


def test_strict_json_parsing_and_type_detection(expect):
    json_types = {
        ' {"a": 1, "a": 2} ': "object",
        "[]": "array",
        "null": "null",
        "1e3": "number",
        '"1"': "string",
    }
    malformed = [
        "",
        "{} x",
        "1, 2",
        "1] [",
        "{'a': 1}",
        "NaN",
        "[1,]",
        "01",
        '"\n"',
        "\ufeff{}",
        None,
    ]
    expect(
        json_sql.kind(json_sql.parse_strict("x")),
        json_types | {"true": "boolean"} | dict.fromkeys(malformed),
    )
    expect(canonical_json("x"), dict.fromkeys(malformed))


def test_parse_strict_and_canonical_json_accept_same_large_documents(spark):
    valid = [
        "[" * 999 + "]" * 999,
        "9" * 1_200,
        f"-0.{'1' * 1_200}e1",
        json.dumps({"k" * 60_000: '\\"9' * 400}),
    ]
    invalid = [
        "[" * 1_000 + "]" * 1_000,
        "0" * 1_200,
        '["' + "x" * 60_000 + '\\q", 1]',
        "9" * 1_200 + "x",
    ]
    df = local_frame(spark, zip(valid + invalid), "x STRING").select(
        "x", canonical_json("x").alias("y")
    )
    accepted = column(
        df, f"array({json_sql.parse_strict('x')} IS NOT NULL, y IS NOT NULL)"
    )
    assert accepted == [[True, True]] * len(valid) + [[False, False]] * len(invalid)


def test_json_values_preserve_source_formatting(expect):
    cases = {
        '{"a": 1.50}': "1.50",
        '{"b": "2: -3 \\" 4", "a": -1.2E-05}': "-1.2E-05",
        '{"a": 12345678901234567890.123456789012345678}': "12345678901234567890.123456789012345678",
        '{"a": 1, "a": "\\u00e9 7"}': "é 7",
        '{"a": [1.0, 1e2, {"a": "]"}], "b": {"a": [3]}}': '[1.0, 1e2, {"a": "]"}]',
        '{"a": [1], "b": "a", "a" : { }}': "{ }",
        '{"a": [1], "a": "[2]"}': "[2]",
        '{"a": "[1, 2]"}': "[1, 2]",
        '{"A": 1, "a": null}': None,
    }
    expect(
        json_sql.restore_container(
            json_sql.read_as_text("x", "a STRING") + ".a", "x", "a"
        ),
        cases,
    )


@pytest.mark.parametrize("depth", [1, 12, 13, 900])
def test_restore_container_preserves_formatting_with_deep_nesting_and_escaped_keys(
    expect, depth
):
    nested_array = "[ " * depth + '1.0, "]"' + "]" * depth
    cases = {
        f'{{"z": {nested_array}, "a" : [1.0, 1e2]}}': "[1.0, 1e2]",
        f'{{"a": [], "\\u0061": {nested_array}, "z": {{"a": [2.0]}}}}': nested_array,
        f'{{"a": {nested_array}, "a": "[1.0]"}}': "[1.0]",
    }
    expect(
        json_sql.restore_container(
            json_sql.read_as_text("x", "a STRING") + ".a", "x", "a"
        ),
        cases,
    )


def test_long_documents_do_not_overflow_regex_stack(expect):
    document = json.dumps({"s": '\\"' * 200_000, "t": ["x"] * 200_000, "a": 1.25})
    expect(json_sql.read_as_text("x", "a STRING") + ".a", {document: "1.25"})
    line = '"' + '""x' * 200_000 + '"' + ",y" * 200_000
    expect(
        f"size({delimited.split_cells(delimited.lines('x', ',') + '[0]', ',')})",
        {line: 200_001},
    )


@pytest.mark.parametrize("ascii_only", [False, True])
def test_string_escaping_matches_json_dumps(expect, ascii_only):
    values = [*EDGE_CASE_TEXTS, "".join(map(chr, range(300))), "a\n", "\u2028", None]
    cases = {value: json.dumps(value, ensure_ascii=ascii_only) for value in values}
    json_expr = json_sql.write_string("x")
    expect(json_sql.escape_non_ascii(json_expr) if ascii_only else json_expr, cases)


def test_double_formatting_matches_python_repr(expect):
    rng = Random(1)
    values = [
        float(f"{rng.uniform(-9, 9):.{digits}f}e{exponent}")
        for exponent in range(-12, 16)
        for digits in range(9)
    ]
    values = [value for value in values if value] + [
        1e-4,
        1e-3,
        1e7,
        1e16,
        1.5e300,
        0.0,
    ]
    expect(
        json_sql.write_double("x"), {value: repr(value) for value in values}, "DOUBLE"
    )


def test_finite_doubles_round_trip_through_json(spark):
    rng = Random(2)
    values = [
        value for _ in range(500) for value in struct.unpack("d", rng.randbytes(8))
    ]
    values = [
        *filter(math.isfinite, values),
        *(rng.random() * 10 ** (n % 24 - 6) for n in range(500)),
    ]
    serialized = column(
        local_frame(spark, zip(values), "x DOUBLE"), json_sql.write_double("x")
    )
    assert list(map(json.loads, serialized)) == values


def test_canonical_json(expect):
    cases = {
        '{"b": [1.0, 1, "1", 1e-05], "a": {"z": null, "y": true}}': '{"a":{"y":true,"z":null},"b":[1.0,1,"1",1e-05]}',
        '{"\\ud83d\\ude00": 1, "ｚ": 2}': '{"ｚ":2,"😀":1}',
        '{"a": 1, "a": "\\u001F\\/\\u00e9"}': '{"a":"\\u001f/é"}',
        '"\\ud800"': '"?"',
    }
    expect(canonical_json("x"), cases)


def test_canonical_elements_and_members_at_path(expect):
    document = '{"data": {"list": [{"b": 1.0, "a": 2}, 3]}}'
    expect(
        canonical_elements("x", ["data", "list"]),
        {document: ['{"a":2,"b":1.0}', "3"], '{"data": 1}': None},
    )
    expect(
        canonical_members("x", ["data"]),
        {document: [("list", '[{"a":2,"b":1.0},3]')], "[]": None},
    )


@pytest.mark.parametrize("delimiter", [";", "|", "\t", "x"])
def test_delimited_text_parsing(spark, delimiter):
    content = 'a;b\r\n\r\n"1;\n""2""";\n\n ;lone\rreturn\n""\nq"uote;"open\n'.replace(
        ";", delimiter
    )
    lines_df = local_frame(spark, [(content,)], "c STRING").selectExpr(
        f"explode({delimited.lines('c', delimiter)})"
    )

    assert [
        row["cells"]
        for row in collect_dicts(
            lines_df.selectExpr(f"{delimited.split_cells('col', delimiter)} AS cells")
        )
    ] == [
        ["a", "b"],
        [f'1{delimiter}\n"2"', ""],
        [" ", "lone\rreturn"],
        [""],
        ['q"uote', "open\n"],
    ]
