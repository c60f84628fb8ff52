"""SQL policy for consumer queries, enforced on Spark's logical plans before any job runs.

The parsed plan is validated first, since analysing a command would execute it. The analysed plan
is validated as well, because identifiers are only resolved during analysis.
"""

import json
import re
from collections.abc import Collection, Iterator
from itertools import count, takewhile

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from marketlake.errors import PolicyError

# The functions that consumers may call.
AGGREGATE_FUNCTIONS = {"avg", "count", "max", "min", "sum"}
WINDOW_FUNCTIONS = {"dense_rank", "lag", "lead", "rank", "row_number"}
SCALAR_FUNCTIONS = {"abs", "coalesce", "date_trunc", "extract", "nullif", "round"}
# Spark parses some operators as function calls.
ALLOWED_FUNCTIONS = (
    AGGREGATE_FUNCTIONS
    | WINDOW_FUNCTIONS
    | SCALAR_FUNCTIONS
    | {"between", "like", "ilike"}
)

# Node allowlist shared by both plans: read-only clauses and SQL operators. Writes, commands, scripts,
# hints, table-valued functions and functions with special syntax are not listed, so they are rejected.
_COMMON_NODE_NAMES = """
    Aggregate Distinct Except Filter GlobalLimit Intersect Join LateralJoin LocalLimit Offset OneRowRelation
    Project Sort SubqueryAlias Union
    Add Subtract Multiply Divide IntegralDivide Remainder UnaryMinus UnaryPositive Concat And Or Not EqualTo
    EqualNullSafe LessThan LessThanOrEqual GreaterThan GreaterThanOrEqual IsNull IsNotNull In Like ILike
    Alias CaseWhen Cast Literal SortOrder Exists InSubquery LateralSubquery ListQuery ScalarSubquery
    WindowExpression WindowSpecDefinition SpecifiedWindowFrame UnspecifiedFrame UnboundedPreceding
    UnboundedFollowing CurrentRow"""
_PARSED_NODE_NAMES = """
    UnresolvedAlias UnresolvedAttribute UnresolvedExtractValue UnresolvedFunction UnresolvedHaving
    UnresolvedOrdinal UnresolvedRelation UnresolvedStar UnresolvedSubqueryColumnAliases UnresolvedWindowExpression
    UnresolvedWith WithWindowDefinition Cube GroupingSets Rollup"""
# Nodes that the analyser produces from the nodes above and from the allowed functions.
_ANALYSED_NODE_NAMES = """
    CTERelationDef CTERelationRef Expand View Window WithCTE
    AttributeReference OuterReference GetArrayItem GetArrayStructFields GetStructField
    AggregateExpression Average Count Max Min Sum DenseRank Lag Lead Rank RowNumber
    Abs Coalesce TruncTimestamp Extract NullIf Round Between Lower
    If With CommonExpressionDef CommonExpressionRef TypedNullLiteral
    Year YearOfWeek Quarter Month WeekOfYear DayOfMonth DayOfWeek WeekDay DayOfYear Hour Minute SecondWithFraction
    ExtractANSIIntervalDays ExtractANSIIntervalHours ExtractANSIIntervalMinutes ExtractANSIIntervalSeconds
    DateAdd DateSub DateAddYMInterval DatetimeSub SubtractDates SubtractTimestamps TimestampAddInterval
    TimestampAddYMInterval"""
_ALLOWED_PARSED_NODES = {*_COMMON_NODE_NAMES.split(), *_PARSED_NODE_NAMES.split()}
_ALLOWED_ANALYSED_NODES = {*_COMMON_NODE_NAMES.split(), *_ANALYSED_NODE_NAMES.split()}

# Clauses that cannot increase the row count of the SELECT they wrap.
_WRAPPER_NODES = {"UnresolvedWith", "Sort", "Distinct", "UnresolvedHaving"}


def validate_query(
    spark: SparkSession, sql: str, served_views: Collection[str]
) -> DataFrame:
    """Validate a SQL statement and return it as a lazy DataFrame.

    Raises ``PolicyError`` unless it is a single bounded, read-only query over ``served_views``.
    """
    if re.search(r";|--|/\*|\*/", sql):
        raise PolicyError("a statement may hold neither comments nor semicolons")
    _check_parse_tree(spark, sql, served_views)
    query_df = spark.sql(sql)
    for node in _walk_nodes(
        json.loads(query_df._jdf.queryExecution().analyzed().toJSON())
    ):
        if _get_node_type(node) not in _ALLOWED_ANALYSED_NODES:
            raise PolicyError(
                f"only plain reads are served, and {_get_node_type(node)} is not part of one"
            )
        if _get_node_type(node) == "View" and not _is_served(
            node["desc"]["identifier"], served_views
        ):
            raise PolicyError("the statement reads a view that is not a served mart")
    return query_df


def _check_parse_tree(
    spark: SparkSession, sql: str, served_views: Collection[str]
) -> None:
    tree, window_clauses = _parse_plan(spark, sql)
    nodes = list(_walk_nodes([tree, window_clauses]))
    if any("plan" in node for node in _walk_nodes(window_clauses)):
        raise PolicyError("a WINDOW clause may not hold a subquery")
    if sum(_get_node_type(node) == "WithWindowDefinition" for node in nodes) > len(
        window_clauses
    ):
        raise PolicyError("a WINDOW clause stands where it cannot be checked")

    cte_names = {
        entry["_1"].lower()
        for node in nodes
        for entry in node.get("cteRelations") or ()
    }
    for name in cte_names:
        # Outside the CTE's scope, its name would resolve to a catalog table of the same name and expose it.
        if not name.isidentifier() or (
            name not in served_views and spark.catalog.tableExists(name)
        ):
            raise PolicyError(f"a WITH clause may not be called {name}")
    for node in nodes:
        node_type = _get_node_type(node)
        if node_type not in _ALLOWED_PARSED_NODES:
            raise PolicyError(
                f"only plain reads are served, and {node_type} is not part of one"
            )
        if node_type == "UnresolvedRelation" and _get_node_name(node) not in {
            *served_views,
            *cte_names,
        }:
            raise PolicyError(f"{_get_node_name(node)} is not a served mart")
        if (
            node_type == "UnresolvedFunction"
            and _get_node_name(node) not in ALLOWED_FUNCTIONS
        ):
            raise PolicyError(f"the function {_get_node_name(node)} is not served")

    outermost_node = next(
        node for node in tree if _get_node_type(node) not in _WRAPPER_NODES
    )
    if _get_node_type(outermost_node) != "GlobalLimit" and not _is_ungrouped_aggregate(
        outermost_node
    ):
        raise PolicyError(
            "a statement needs a LIMIT unless it is one ungrouped aggregate"
        )


def _parse_plan(spark: SparkSession, sql: str) -> tuple[list[dict], list[list]]:
    """Return the parsed plan's nodes in pre-order, and each WINDOW clause's definitions, which the plan JSON omits."""
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    except ParseException as error:
        raise PolicyError("the statement is not valid SQL") from error
    plan_json, window_clauses = plan.toJSON(), []
    if "WithWindowDefinition" in plan_json:
        for node in takewhile(lambda node: node is not None, map(plan.apply, count())):
            if node.nodeName() == "WithWindowDefinition":
                definitions = node.windowDefinitions().values().toList()
                window_clauses.append(
                    [
                        json.loads(definitions.apply(i).toJSON())
                        for i in range(definitions.size())
                    ]
                )
    return json.loads(plan_json), window_clauses


def _walk_nodes(value: object) -> Iterator[dict]:
    """Recursively yield every plan and expression node, including subqueries but skipping view definitions.

    A tree is serialized as a flat pre-order list: each node is followed by its children.
    """
    if isinstance(value, dict):
        if "class" in value:
            yield value
        value = list(value.values())
    if isinstance(value, list):
        nodes_to_skip = 0
        for item in value:
            if nodes_to_skip:
                nodes_to_skip += item["num-children"] - 1
                continue
            yield from _walk_nodes(item)
            if (
                isinstance(item, dict)
                and "class" in item
                and _get_node_type(item) == "View"
            ):
                nodes_to_skip = item["num-children"]


def _get_node_type(node: dict) -> str:
    return node["class"].rpartition(".")[2].removesuffix("$")


def _is_served(identifier: dict, served_views: Collection[str]) -> bool:
    return identifier["table"] in served_views and not identifier.get("database")


def _get_node_name(node: dict) -> str:
    parts = node.get("multipartIdentifier") or node["nameParts"]
    return parts[1:-1].replace(", ", ".").lower()


def _is_ungrouped_aggregate(select_node: dict) -> bool:
    select_exprs = (
        select_node.get("projectList") or select_node.get("aggregateExpressions") or []
    )
    expr_nodes = [node for expr in select_exprs for node in expr]
    function_names = {
        _get_node_name(node)
        for node in expr_nodes
        if _get_node_type(node) == "UnresolvedFunction"
    }
    has_window = any("Window" in _get_node_type(node) for node in expr_nodes)
    return (
        bool(function_names & AGGREGATE_FUNCTIONS)
        and not has_window
        and not select_node.get("groupingExpressions")
    )
