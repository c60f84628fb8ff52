"""Declarative data quality checks. Failures can be listed per check or counted for a suite in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake.functions.sql import comma_join, literal, is_in, named_struct
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls."""

    column: str

    @property
    def name(self) -> str:
        return f"not_null_{self.column}"

    @property
    def fails(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class AcceptedValues:
    """Check that a column contains only the listed values or null."""

    column: str
    values: tuple

    @property
    def name(self) -> str:
        return f"accepted_values_{self.column}"

    @property
    def fails(self) -> str:
        return f"NOT ({is_in(self.column, self.values)})"


@dataclass(frozen=True)
class Rule:
    """Check that a SQL condition is never false. Rows where it evaluates to null pass."""

    name: str
    condition: str

    @property
    def fails(self) -> str:
        return f"NOT ({self.condition})"


@dataclass(frozen=True)
class Unique:
    """Check that the columns form a unique key. Nulls compare equal unless ``ignore_nulls`` skips those keys."""

    columns: tuple[str, ...]
    ignore_nulls: bool = False
    name: str = "unique_grain"

    @property
    def fails(self) -> str:
        """The failure predicate, evaluated on each grouped key and its ``row_count``."""
        not_null_conditions = [
            f"{column} IS NOT NULL" for column in self.columns if self.ignore_nulls
        ]
        return " AND ".join(["row_count > 1", *not_null_conditions])


RowCheck = NotNull | AcceptedValues | Rule
Check = RowCheck | Unique


def not_null(*columns: str) -> tuple[NotNull, ...]:
    return tuple(map(NotNull, columns))


def grain(*columns: str) -> tuple[Check, ...]:
    """Return the checks implied by a declared grain: the key is unique and none of its columns is null."""
    return (Unique(columns), *not_null(*columns))


def find_failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per failed check, with ``test``, ``column_name`` and ``bad_value`` added."""

    def build_failure_expr(check: RowCheck) -> str:
        column = None if isinstance(check, Rule) else check.column
        details = named_struct(
            test=literal(check.name),
            column_name=f"CAST({literal(column)} AS STRING)",
            bad_value=f"CAST({column or 'NULL'} AS STRING)",
        )
        return f"IF({check.fails}, {details}, NULL)"

    return df.selectExpr(
        "*",
        f"inline(array_compact(array({comma_join(map(build_failure_expr, checks))})))",
    )


def find_duplicate_keys(df: DataFrame, check: Unique) -> DataFrame:
    """Return the keys that violate a uniqueness check, each with its ``row_count``."""
    return aggregate(df, check.columns, row_count="count(*)").filter(check.fails)


def run_checks(model_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one row for each: ``model, test, row_count, failures, passed``.

    Row-level checks share the aggregation of the first uniqueness check, so a typical suite scans
    its model once and shuffles only the grain columns and partial counts.
    """
    unique_checks = [check for check in checks if isinstance(check, Unique)]
    row_checks = [check for check in checks if not isinstance(check, Unique)]
    count_dfs = [_count_failures(df, next(iter(unique_checks), None), row_checks)]
    count_dfs += [
        _count_failures(df, unique_check, []) for unique_check in unique_checks[1:]
    ]
    return union_all(count_dfs).selectExpr(
        f"{literal(model_name)} AS model",
        "test",
        "row_count",
        "failures",
        "failures = 0 AS passed",
    )


def _count_failures(
    df: DataFrame, unique_check: Unique | None, row_checks: Sequence[RowCheck]
) -> DataFrame:
    failure_cols = {check.name: f"_failures_{i}" for i, check in enumerate(row_checks)}
    agg_exprs = {"row_count": "count(*)"}
    agg_exprs |= {
        failure_cols[check.name]: f"count(IF({check.fails}, 1, NULL))"
        for check in row_checks
    }
    if unique_check:
        df = aggregate(df, unique_check.columns, **agg_exprs)
        agg_exprs = {column: f"coalesce(sum({column}), 0)" for column in agg_exprs}
        failure_cols[unique_check.name] = "_repeated"
        agg_exprs["_repeated"] = f"count(IF({unique_check.fails}, 1, NULL))"
    result_structs = (
        named_struct(test=literal(name), failures=column)
        for name, column in failure_cols.items()
    )
    return aggregate(df, [], **agg_exprs).selectExpr(
        "row_count", f"inline(array({comma_join(result_structs)}))"
    )
