"""Graph algorithms implemented as iterative joins. Each iteration is materialized to shared storage."""

from itertools import count

from pyspark.sql import DataFrame

from marketlake.functions.sql import literal
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import join_summary
from marketlake.session import materialize, new_work_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, label each ``node`` with its ``component``: the smallest node connected to it.

    The smallest node of each component is omitted. Uses the alternating large-star/small-star
    algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Long chains
    converge in a roughly logarithmic number of iterations, and the edge count never grows.
    """
    edges = edges.filter("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges.selectExpr("a AS node", "b AS component")
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["a"], least="min(b)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller still."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("a", "b")
    return join_summary(edges, min_neighbours, ["b"], "left").selectExpr(
        "a", "coalesce(least, b) AS b"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum neighbour, replacing the original edges."""
    joined = join_summary(edges, _min_neighbours(edges), ["a"])
    return joined.selectExpr("IF(b = least, a, b) AS a", "least AS b")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array((a AS node, TRUE AS upper), (b AS node, FALSE AS upper)))"
    )
    nodes = aggregate(endpoints, ["node"], unsettled="any(upper) AND count(*) > 1")
    return nodes.filter("unsettled").isEmpty()


def shortest_path_products(edges: DataFrame, root: str) -> DataFrame:
    """Given directed edges ``(tail, head, weight)``, return every ``node`` that can reach ``root``.

    ``hops`` is the shortest path's length, ``via`` the smallest next hop on such a path, and
    ``product`` the product of the weights along it. Uses breadth-first search from the root.
    """
    spark = edges.sparkSession
    work_dir = new_work_folder(spark, "paths")
    root_df = spark.range(1, numPartitions=1).selectExpr(
        f"{literal(root)} AS node",
        "0 AS hops",
        "CAST(NULL AS STRING) AS via",
        "1D AS product",
    )
    reader = spark.read.schema(root_df.schema)
    edges = edges.filter(f"tail <> {literal(root)}")
    frontier_edges = edges.filter(f"head = {literal(root)}").selectExpr(
        "*", "1D AS product"
    )
    for hops in count(1):
        aggregate(
            frontier_edges,
            ["tail AS node"],
            hops=str(hops),
            via="min(head)",
            product="min_by(weight * product, head)",
        ).write.parquet(f"{work_dir}/{hops}")
        frontier = reader.parquet(f"{work_dir}/{hops}")
        visited = reader.parquet(f"{work_dir}/*")
        if frontier.isEmpty():
            return root_df.unionByName(visited)
        frontier_edges = edges.join(
            frontier.selectExpr("node AS head", "product"), "head"
        ).join(visited.selectExpr("node AS tail"), "tail", "anti")
