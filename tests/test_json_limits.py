"""Check that well-formed JSON exceeding the depth or size limit is rejected as too large, not as malformed."""

from marketlake.functions.json import parse_error_conditions
from marketlake.functions.sql import first_matching_label
from marketlake.landing import writer
from marketlake.landing.envelopes import validate_envelopes
from tests.support.frames import parse_utc, column, make_input_df


def make_nested_json(depth: int) -> str:
    return '{"a]":' * depth + "1" + "}" * depth


EXPECTED_ERRORS = {
    make_nested_json(999): None,
    make_nested_json(1_000): "too_large",
    make_nested_json(50_000): "too_large",
    make_nested_json(1_000)[:-1]: "not_json",
    '{"a": "' + "[" * 1_000 + "]" * 1_000 + '",}': "not_json",
    '"' + '\\"' * 200_000: "not_json",
    "": "not_json",
    None: "not_json",
}


def test_envelope_validation_and_writer_report_same_errors(spark, lake):
    defaults = {
        "write_id": 1,
        "source": "desk",
        "entity": "notes",
        "extracted_at": parse_utc("2024-03-01"),
    }
    rows = [
        defaults | {"record_no": record_no, "payload": payload}
        for record_no, payload in enumerate(EXPECTED_ERRORS)
    ]
    records_df = make_input_df(spark, "extracted_records", rows)

    for validated_df in (
        validate_envelopes(records_df),
        writer.validate_records(records_df, lake.registry),
    ):
        assert column(
            validated_df.orderBy("record_no"), "get(breaches, 0).problem"
        ) == [*EXPECTED_ERRORS.values()]


def test_size_limit_applies_only_to_text_that_may_overflow_variant(spark):
    df = spark.range(2).selectExpr(
        "id", f"concat('[', repeat('1', {(32 << 20) - 2} + int(id)), ']') AS text"
    )
    assert column(df, first_matching_label(parse_error_conditions("NULL", "text"))) == [
        "not_json",
        "too_large",
    ]
