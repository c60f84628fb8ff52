"""Transfer a model's vocabulary and embeddings from tokenizer A to B using the ``pairs`` of an alignment."""

from pyspark.sql import DataFrame

from marketlake.operators.grouping import aggregate


def build_vocabulary_map(pairs: DataFrame) -> DataFrame:
    """Map each linked ``b_id`` to its most frequent ``a_id`` (lowest on ties), with its ``share`` of the total ``links``."""
    return aggregate(
        pairs,
        ["b_id"],
        a_id="min(a_id) FILTER (WHERE is_best)",
        share="max(link_count) / sum(link_count)",
        links="sum(link_count)",
    )


def transfer_embeddings(pairs: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Initialize each linked ``b_id``'s ``vector`` as the mean of its A ids' vectors, weighted by link count.

    ``embeddings`` has the columns ``a_id`` and ``vector``; others are ignored. Null or missing vectors
    and components are excluded from the mean, and multiple vectors for one id are averaged first. A B
    id is omitted if none of its linked A ids has a vector.
    """
    exploded = embeddings.selectExpr("a_id", "posexplode(vector) AS (axis, value)")
    components = aggregate(exploded, ["a_id", "axis"], value="avg(value)")
    weighted_means = aggregate(
        pairs.join(components, "a_id"),
        ["b_id", "axis"],
        value="sum(value * link_count) / sum(link_count) FILTER (WHERE value IS NOT NULL)",
    )
    return aggregate(
        weighted_means,
        ["b_id"],
        vector="sort_array(collect_list(struct(axis, value))).value",
    )
