"""Weighted, stratified priority sampling and estimation of totals from the sample.

Implements the method of Duffield, Lund and Thorup ("Priority Sampling for Estimation of Arbitrary
Subset Sums", 2007). Random numbers are derived from key hashes, so a sample is reproducible and
independent of row order, partitioning and other strata.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import comma_join, literal
from marketlake.operators.grouping import aggregate

# Maximum number of hexadecimal digits that a double represents exactly.
_HASH_HEX_DIGITS = 13


def priority_sample(
    df: DataFrame, strata: Sequence[str], key: str, weight: str, size: int, seed: str
) -> DataFrame:
    """Return the ``size`` highest-priority rows per stratum, with ``sample_rank`` and sampling weight ``represents``.

    A row's priority is its positive weight divided by a number in (0, 1] derived from the seed and
    its key, which must be unique within the stratum. Ties are broken by the smallest key. Each map
    task emits only its top rows per stratum, so a large stratum does not cause skew.
    """
    if size < 1:
        raise ConfigurationError("a sample needs at least one row per stratum")
    key_hash = f"bigint(conv(left(sha2(concat({literal(seed + '|')}, {key}), 256), {_HASH_HEX_DIGITS}), 16, 10))"
    partition_by = f"PARTITION BY {comma_join(strata)}"
    threshold = f"coalesce(max(IF(sample_rank > {size}, _priority, NULL)) OVER ({partition_by}), 0D)"
    return (
        df.selectExpr(
            "*", f"{weight} / (({key_hash} + 1) / {16**_HASH_HEX_DIGITS}D) AS _priority"
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_by} ORDER BY _priority DESC, {key}) AS sample_rank",
        )
        .filter(f"sample_rank <= {size + 1}")
        .selectExpr(
            "* EXCEPT (_priority)",
            f"greatest(1D, {threshold} / {weight}) AS represents",
        )
        .filter(f"sample_rank <= {size}")
    )


def estimate_totals(
    sample: DataFrame, strata: Sequence[str], /, **values: str
) -> DataFrame:
    """Return an unbiased estimate of each value's total per stratum, and its standard error as ``<name>_error``.

    Per-row estimates are uncorrelated, so their variances are additive. A fully sampled stratum has
    zero error.
    """
    measures = {"sampled": "count(*)"}
    for name, value in values.items():
        measures[name] = f"sum(({value}) * represents)"
        measures[f"{name}_error"] = (
            f"sqrt(sum(pow({value}, 2) * represents * (represents - 1)))"
        )
    return aggregate(sample, strata, **measures)
