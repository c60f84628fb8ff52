"""Cube subtotals with exact distinct counts.

A plain cube duplicates each row for every grouping set, and again for every distinct count. Here
rows are pre-aggregated into *cells*, one per combination of dimension values, and each distinct value
is reduced to its *cell set* (``_footprint``): the cells it occurs in. Values with the same cell set
contribute equally to every subtotal, so only the few cells and cell sets go through the cube.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id

from marketlake.functions.sql import comma_join
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all


def cube_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, str],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Return one row per grouping set and combination of dimension values present in the input.

    ``sums`` maps output names to integer expressions to sum, and ``distinct`` to expressions whose
    distinct non-null values are counted. A rolled-up dimension is null and sets its bit in
    ``total_level`` (the first dimension is the most significant bit), which distinguishes it from a
    null in the data. Empty input returns no rows, not even a grand total.
    """
    cells = aggregate(
        df, dimensions, **{name: f"sum({value})" for name, value in sums.items()}
    )
    cell_set_counts = (
        _count_by_cell_set(df, dimensions, name, value)
        for name, value in distinct.items()
    )
    facts = union_all([cells.selectExpr("*", "'' AS _footprint"), *cell_set_counts])
    # Use max for distinct counts so that a cell set with several cells in one subtotal is counted once.
    agg_exprs = [F.sum(name).alias(name) for name in sums] + [
        F.max(name).alias(name) for name in distinct
    ]
    grouping_sets = [
        [
            "_footprint",
            *(name for index, name in enumerate(dimensions) if mask >> index & 1),
        ]
        for mask in range(2 ** len(dimensions))
    ]
    total_level = grouping_id().cast("int").alias("total_level")
    cube = facts.groupingSets(grouping_sets, "_footprint", *dimensions).agg(
        total_level, *agg_exprs
    )
    return aggregate(
        cube,
        ["total_level", *dimensions],
        **{c: f"coalesce(sum({c}), 0)" for c in (*sums, *distinct)},
    )


def _count_by_cell_set(
    df: DataFrame, dimensions: Sequence[str], name: str, value: str
) -> DataFrame:
    """Count the distinct values that share each cell set, returning one row per cell in the set."""
    values = df.selectExpr(f"{value} AS _value", *dimensions).filter(
        "_value IS NOT NULL"
    )
    cell_sets = aggregate(
        values,
        ["_value"],
        cells=f"sort_array(collect_set(struct({comma_join(dimensions)})))",
    )
    cell_set_hash = f"sha2(concat('{name}', to_json(cells, map('timestampFormat', 'yyyyMMddHHmmssSSSSSS'))), 256)"
    counts = aggregate(cell_sets, ["cells"], **{name: "count(*)"}).selectExpr(
        "*", f"{cell_set_hash} AS _footprint"
    )
    return counts.selectExpr("_footprint", name, "inline(cells)")
