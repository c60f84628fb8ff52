"""Long-to-wide pivot with a fixed output schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import first

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import array_of, identifier
from marketlake.operators.grouping import aggregate


def pivot_declared(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    value: str,
    declared_names: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key and one column per declared name, with other (name, value) pairs in ``others``.

    ``df`` must have one row per key and name. Declaring the columns avoids a scan to discover them
    and keeps the schema stable across runs. ``others`` is sorted by name, and ``value_count`` counts
    all names, declared or not. Names must match exactly.
    """
    output_cols = [
        column.lower() for column in (*keys, *declared_names, "others", "value_count")
    ]
    if len(set(output_cols)) < len(output_cols):
        raise ConfigurationError(
            f"{list(declared_names)} would give two columns of one name"
        )
    index_expr = f"coalesce(array_position(CAST({array_of(declared_names)} AS ARRAY<STRING>), {name}), 0) AS _place"
    entries = aggregate(
        df,
        [*keys, index_expr],
        _entries=f"collect_list(struct({name} AS name, {value} AS value))",
    )
    indices = range(len(declared_names) + 1)
    pivoted = (
        entries.groupBy(*keys)
        .pivot("_place", list(indices))
        .agg(first("_entries", ignorenulls=True))
    )
    return pivoted.selectExpr(
        *keys,
        *(
            f"`{index}`[0].value AS {identifier(column)}"
            for index, column in enumerate(declared_names, start=1)
        ),
        "sort_array(coalesce(`0`, array())) AS others",
        f"bigint({' + '.join(f'coalesce(array_size(`{index}`), 0)' for index in indices)}) AS value_count",
    )
