"""Coin price history feeds, whose data points are arrays of ``[milliseconds, value, ...]``.

Values are parsed as doubles, so candles that differ only as ``100`` and ``100.0`` are deduplicated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake.functions.json import (
    get_path,
    elements,
    read_with_schema,
    write_double,
    write_integer,
    write_object,
    write_plain_string,
    write_string,
)
from marketlake.functions.sql import comma_join, literal, evaluate_once
from marketlake.functions.text import composite_key, full_match
from marketlake.functions.times import is_epoch_ms
from marketlake.operators.candles import PRICE_COLUMNS
from marketlake.operators.grouping import aggregate
from marketlake.sources.feeds import WebFeed

# Maps each series in a chart response to its payload field.
CHART_SERIES_FIELDS = {
    "prices": "price",
    "market_caps": "market_cap",
    "total_volumes": "total_volume",
}

_POINTS_SCHEMA = "ARRAY<ARRAY<DOUBLE>>"
_NUMERIC_POINTS_PATTERN = r"ARRAY<(VOID|ARRAY<(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>)>"


@dataclass(frozen=True, kw_only=True)
class PointFeed(WebFeed):
    interval: str
    parameters: tuple[str, ...] = ("coin_id", "vs_currency", "days")

    def _sightings(self) -> str:
        return "sightings"

    def _as_records(
        self, points_df: DataFrame, value_cols: Sequence[str], *extra_keys: str
    ) -> DataFrame:
        """Convert points to records, deduplicating before JSON serialization because fetches overlap heavily."""
        dedup_cols = [*self.parameters, "timestamp_ms", *value_cols]
        first_arrival_expr = "min((response_id, position, run_id, fetched_at))"
        per_run_df = aggregate(
            points_df.repartition(*dedup_cols),
            [*dedup_cols, "run_id"],
            copies="count(*)",
            arrival=first_arrival_expr,
        )
        deduped_df = aggregate(
            per_run_df,
            dedup_cols,
            arrival="min(arrival)",
            sightings="collect_list((run_id, copies))",
        )
        payload_fields = {
            "coin_id": write_string("coin_id"),
            "vs_currency": write_string("vs_currency"),
            "days": write_integer("days"),
            "interval": write_plain_string(literal(self.interval)),
            "timestamp_ms": write_integer("timestamp_ms"),
        } | {name: write_double(name) for name in value_cols}
        return deduped_df.selectExpr(
            "arrival.*",
            "sightings",
            f"{composite_key('coin_id', 'vs_currency', *extra_keys, 'timestamp_ms')} AS source_record_id",
            "timestamp_millis(timestamp_ms) AS observed_at",
            f"{write_object(payload_fields)} AS payload",
        )


@dataclass(frozen=True, kw_only=True)
class CandleFeed(PointFeed):
    """Feed whose response body is an array of ``[ms, open, high, low, close]`` candles."""

    def item_count(self) -> str:
        return f"array_size({elements('doc')})"

    def _item_faults(self) -> dict[str, str]:
        return {"bad_item": f"NOT {_valid_points_expr('doc', 1 + len(PRICE_COLUMNS))}"}

    def _split(self, responses_df: DataFrame) -> DataFrame:
        price_exprs = (
            f"point[{index}] AS {name}"
            for index, name in enumerate(PRICE_COLUMNS, start=1)
        )
        candles_df = responses_df.selectExpr(
            "*",
            f"posexplode({read_with_schema('body', _POINTS_SCHEMA)}) AS (index, point)",
        )
        candles_df = candles_df.selectExpr(
            "*",
            "index + 1 AS position",
            "CAST(point[0] AS BIGINT) AS timestamp_ms",
            *price_exprs,
        )
        return self._as_records(candles_df, PRICE_COLUMNS)


@dataclass(frozen=True, kw_only=True)
class ChartFeed(PointFeed):
    """Feed whose response body holds several ``[ms, value]`` series that must share the same timestamps."""

    def item_count(self) -> str:
        series_exprs = [elements("doc", name) for name in CHART_SERIES_FIELDS]
        has_all_series = " AND ".join(
            f"{series} IS NOT NULL" for series in series_exprs[1:]
        )
        return f"IF({has_all_series}, array_size({series_exprs[0]}), NULL)"

    def _item_faults(self) -> dict[str, str]:
        validity_checks = (
            _valid_points_expr(get_path("doc", name), 2) for name in CHART_SERIES_FIELDS
        )
        timestamp_exprs = (
            f"sort_array(array_distinct(transform({get_path('doc', name, as_type=_POINTS_SCHEMA)}, p -> CAST(p[0] AS BIGINT))))"
            for name in CHART_SERIES_FIELDS
        )
        return {
            "bad_item": f"NOT ({' AND '.join(validity_checks)})",
            "misaligned": f"size(array_distinct(array({comma_join(timestamp_exprs)}))) > 1",
        }

    def _split(self, responses_df: DataFrame) -> DataFrame:
        map_entries = comma_join(
            f"{literal(field)}, chart.{name}"
            for name, field in CHART_SERIES_FIELDS.items()
        )
        chart_expr = read_with_schema(
            "body",
            comma_join(f"{name} {_POINTS_SCHEMA}" for name in CHART_SERIES_FIELDS),
        )
        points_df = (
            responses_df.selectExpr("*", f"{evaluate_once(chart_expr)} AS chart")
            .selectExpr("*", f"explode(map({map_entries})) AS (field, points)")
            .selectExpr("*", "posexplode(points) AS (index, point)")
        )
        request_cols = ["response_id", "run_id", "fetched_at", *self.parameters]
        last_value_exprs = {
            field: f"max_by(point[1], index) FILTER (WHERE field = {literal(field)})"
            for field in CHART_SERIES_FIELDS.values()
        }
        pivoted_df = aggregate(
            points_df,
            [*request_cols, "CAST(point[0] AS BIGINT) AS timestamp_ms"],
            **last_value_exprs,
        ).selectExpr("*", "timestamp_ms AS position")
        return self._as_records(
            pivoted_df, list(last_value_exprs), literal(self.interval)
        )


def _valid_points_expr(variant: str, point_size: int) -> str:
    """Build a predicate that every point has ``point_size`` finite JSON numbers, the first a valid timestamp.

    Checking the variant's schema excludes strings and booleans, some of which would cast to double.
    """
    points_expr = get_path(variant, as_type=_POINTS_SCHEMA)
    all_finite = "forall(p, value -> abs(value) < double('inf'))"
    all_valid = f"forall({points_expr}, p -> size(p) = {point_size} AND {all_finite} AND {is_epoch_ms('get(p, 0)')})"
    return f"coalesce({full_match(f'schema_of_variant({variant})', _NUMERIC_POINTS_PATTERN)} AND {all_valid}, FALSE)"
