"""Grouped aggregates."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlake.functions.sql import identifier, comma_join
from marketlake.operators.joins import join_summary


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Run ``groupBy(keys).agg(measures)`` with keys and measures given as SQL expressions."""
    agg_exprs = [
        expr(f"{measure} AS {identifier(name)}") for name, measure in measures.items()
    ]
    return rows.groupBy(*map(expr, keys)).agg(*agg_exprs)


def exact_quantile(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probability: Decimal,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return each key's ``quantile``: the value at rank ``ceil(probability * n)`` of its n non-null values.

    Spark's exact percentiles buffer a group's values in one task. Here an approximate percentile first
    bounds the result, so values outside the bounds are only counted and the few inside are ranked.
    """
    values = rows.filter(f"{value_col} IS NOT NULL").selectExpr(
        *keys, f"{value_col} AS _value"
    )
    margin = Decimal(2) / accuracy
    percentiles = (
        f"array({max(probability - margin, 0):f}D, {min(probability + margin, 1):f}D)"
    )
    bounds = aggregate(
        values, keys, _bracket=f"percentile_approx(_value, {percentiles}, {accuracy})"
    )
    clamped = "least(greatest(_value, _bracket[0]), _bracket[1]) AS _value"
    counts = aggregate(
        join_summary(values, bounds, keys), [*keys, clamped], _rows="count(*)"
    )
    partition_by = f"PARTITION BY {comma_join(keys)}"
    ranked = counts.selectExpr(
        "*",
        f"sum(_rows) OVER ({partition_by} ORDER BY _value) AS _last_place",
        f"ceil({probability:f} * sum(_rows) OVER ({partition_by})) AS _wanted_place",
    )
    return aggregate(
        ranked.filter("_last_place >= _wanted_place"), keys, quantile="min(_value)"
    )
