"""Data quality reports on provider payloads."""

from pyspark.sql import DataFrame

from marketlake.functions.json import kind, get_members, parse
from marketlake.functions.numbers import is_number
from marketlake.functions.sql import comma_join, literal, named_struct
from marketlake.functions.text import strip
from marketlake.models import staging
from marketlake.models.staging import IndirectField, StagingView, with_fields
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import join_summary, union_all

# Numeric columns whose values are not validated by the payload rules.
UNVALIDATED_NUMERIC_COLUMNS = {
    staging.COIN_MARKETS: (
        "market_cap_usd",
        "total_volume_usd",
        "circulating_supply",
        "total_supply",
    ),
    staging.DEFI_TOTALS: ("defi_market_cap", "eth_market_cap", "defi_to_eth_ratio"),
    staging.STOCK_PRICES: (
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    ),
    staging.FILE_OHLCV: (
        "open",
        "high",
        "low",
        "close",
        "volume",
        "market_cap",
        "circulating_supply",
    ),
    staging.SERIES_OBSERVATIONS: ("value",),
}


def find_unparseable_numbers(raw_df: DataFrame) -> DataFrame:
    """Find non-numeric strings in valid records that staging would cast to null.

    Returns one row per source, entity, payload field and text. Blank strings are treated as missing
    values and are not reported.
    """
    candidates_df = union_all(
        _find_unparseable_candidates(view, columns, raw_df)
        for view, columns in UNVALIDATED_NUMERIC_COLUMNS.items()
    )
    # Re-parse only the few candidate rows to distinguish strings from other JSON types.
    is_string = f"{kind(get_members(parse('payload')) + '[key]')} = 'string'"
    return aggregate(
        candidates_df.filter(is_string),
        ["source", "entity", "field", "bad_text"],
        record_count="count(DISTINCT id)",
        first_raw_record_id="min(id)",
    )


def _find_unparseable_candidates(
    view: StagingView, columns: tuple[str, ...], raw_df: DataFrame
) -> DataFrame:
    fields = tuple(field for field in view.fields if field.name in columns)
    field_structs = (
        (
            named_struct(field=literal(field.name), key=field.key, bad_text=field.text)
            if isinstance(field, IndirectField)
            else named_struct(
                field=literal(field.path[0]),
                key=literal(field.path[0]),
                bad_text=field.text,
            )
        )
        for field in fields
    )
    is_unparseable = f"NOT {is_number('v.bad_text')} AND {strip('v.bad_text')} <> ''"
    candidates_expr = (
        f"inline(filter(array({comma_join(field_structs)}), v -> {is_unparseable}))"
    )
    parsed_df = with_fields(view.valid_rows(raw_df), fields)
    return parsed_df.selectExpr("source", "entity", "id", "payload", candidates_expr)


def detect_schema_drift(raw_df: DataFrame) -> DataFrame:
    """Profile each entity's top-level payload keys and JSON types, with frequency and first and last extraction."""
    fields_df = raw_df.selectExpr(
        "*", f"explode({get_members(parse('payload'))}) AS (field, value)"
    )
    profile_df = aggregate(
        fields_df,
        ["source", "entity", "field", f"{kind('value')} AS json_type"],
        row_count="count(*)",
        first_extracted_at="min(extracted_at)",
        last_extracted_at="max(extracted_at)",
    )
    entity_counts_df = aggregate(raw_df, ["source", "entity"], entity_rows="count(*)")
    return join_summary(profile_df, entity_counts_df, ["source", "entity"]).selectExpr(
        "source",
        "entity",
        "field",
        "json_type",
        "row_count",
        "row_count / entity_rows AS share",
        "first_extracted_at",
        "last_extracted_at",
    )
