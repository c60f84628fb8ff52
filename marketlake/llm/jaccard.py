"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Prune documents with too many unshared shingles to reach the threshold with any other text.
2. Deduplicate identical sets. Then group equivalent sets under one ``twin_key``: sets of equal size
   that differ only in shingles found in no other set, and therefore have the same matches.
3. In a large group of near-duplicates (``family``), the sets close to the centroid provably all
   match each other. Links within such a clique are counted without comparing its members.
4. Apply prefix filtering: sort shingles by ascending frequency and add each set to the posting lists
   of its prefix. Lists with the same minimum set number (``leader``) form a bundle, and large
   bundles are split into tiles of bounded size.
5. Join each tile with ``skip_join``, returning link counts and a spanning forest rather than pairs.
6. When only components are needed, a large bundle may first be probed against just one of its blocks.
   The resulting components are treated as cliques, and only the remaining pairs are compared.

Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json

from marketlake.errors import ConfigurationError
from marketlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flattened,
    map_chunks,
    offsets_to_segment_ids,
    with_computed_columns,
)
from marketlake.llm.corpus import pack_rows, unpack_rows
from marketlake.llm.skip_join import TokenSets, join_tile
from marketlake.llm.words import NON_WHITESPACE, split_words
from marketlake.operators.graph import connected_components
from marketlake.operators.grouping import aggregate
from marketlake.operators.latest import earliest_by
from marketlake.session import materialize

# A block holds about ``block_sets`` sets, or fewer if the sets have more shingles than this.
TYPICAL_SHINGLE_COUNT = 2048

# Probing saves no work with up to this many blocks outside a bundle's clique. It never affects results.
MAX_UNPROBED_BLOCKS = 4

NODE_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
NO_CLIQUE = -1


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_sets: int = 256
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for each row of ``docs`` (doc_id, text).

    Each document is represented by its set of ``width``-word shingles, split on ASCII whitespace and
    with A-Z lowercased; a shorter text forms a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``threshold``. ``component_id`` is the minimum doc_id in the
    connected component, and ``n_links`` counts the directly linked rows.

    Rows with no words or a null doc_id are never linked. Duplicate rows are treated as copies of each
    other, and rows that share a doc_id are each matched on their own text. Other columns are ignored,
    and empty input gives empty output. Texts are never truncated: each is held in a single row, at
    about 30 bytes per shingle.
    """
    components = _compute_components(
        docs, width, threshold, block_sets, counts_links=True
    )
    return components.selectExpr(
        "node.doc_id", "n_shingles", "component.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_sets: int = 256,
    skip_connected: bool = False,
) -> DataFrame:
    """Keep the row with the minimum doc_id in each component of ``cluster_near_duplicates``.

    Ties on doc_id are broken by the minimum text hash. Rows with equal doc_id and text, including
    nulls, are deduplicated to the one whose other columns sort first as JSON. All other rows with no
    words or a null doc_id are kept. Extra columns pass through, and empty input gives empty output.

    ``skip_connected`` does not change the result. It adds a second pass, but avoids quadratic work on
    large groups of near-duplicates that are connected without being cliques.
    """
    components = _compute_components(
        docs, width, threshold, block_sets, counts_links=not skip_connected
    )
    duplicates = materialize(
        components.filter("node <> component").select("node.*"), "near-duplicates"
    )
    rows = pack_rows(docs).selectExpr(
        "row", "bigint(row.doc_id) AS doc_id", "xxhash64(row.text) AS text_hash"
    )
    rows = rows.withColumn("others", to_json(col("row").dropFields("text")))
    distinct_rows = earliest_by(rows, duplicates.columns, ["others"])
    return unpack_rows(distinct_rows.join(duplicates, duplicates.columns, "anti"))


def _compute_components(
    docs: DataFrame,
    width: int,
    min_similarity: float,
    block_sets: int,
    counts_links: bool,
) -> DataFrame:
    """Return node, n_shingles and component for each row, plus n_links if ``counts_links`` is set."""
    if width < 1 or not 0 < min_similarity <= 1:
        raise ConfigurationError(
            "shingles need at least one word, and a threshold above 0 and at most 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    rows = materialize(_build_shingle_sets(docs, width, threshold), "shingle-sets")
    distinct_sets = aggregate(
        rows.filter("set_key IS NOT NULL"),
        ["set_key"],
        head="min(node)",
        copies="count(*)",
        size="max(n_shingles)",
        shingles="first(shingles)",
    )
    distinct_sets = materialize(
        distinct_sets.selectExpr("*", "monotonically_increasing_id() AS set_no"),
        "distinct-sets",
    )
    ordered_sets = materialize(
        _order_tokens_by_frequency(distinct_sets, threshold), "ordered-sets"
    )
    class_results = _link_identical_sets(
        ordered_sets, threshold, block_sets, counts_links
    )
    linked_sets = ordered_sets.select("set_no", "twin_key").join(
        class_results.hint("rebalance"), "twin_key"
    )
    set_results = distinct_sets.join(linked_sets, "set_no", "left").selectExpr(
        "set_key",
        "coalesce(component, head) AS component",
        "IF(twins_link, weight, copies) - 1 + coalesce(outer_links, 0) AS n_links",
    )
    unlinked_rows = rows.filter("set_key IS NULL").selectExpr(
        "node", "n_shingles", "node AS component", "0L AS n_links"
    )
    result = (
        rows.join(set_results, "set_key")
        .select(unlinked_rows.columns)
        .unionByName(unlinked_rows)
    )
    return result if counts_links else result.drop("n_links")


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles as one flat array, with the per-text offsets."""
    words = split_words(texts, NON_WHITESPACE)
    lengths = np.diff(words.bounds)
    is_complete = words.remaining() >= np.repeat(np.minimum(lengths, width), lengths)
    shingles = words.shingles(width)[is_complete]
    offsets = lengths_to_offsets(is_complete)[words.bounds]
    for segment in np.split(shingles, offsets[1:-1]):
        segment.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def _build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return node, n_shingles, set_key and shingles per row, with shingles empty if no other text can match.

    A set can only match if at most ``1 - threshold`` of its shingles are unshared. Counting those in
    a somewhat larger fraction of the hash range gives a lower bound that already prunes most sets.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    max_sampled_hash = (
        int(min((1 - threshold) * Fraction(8, 5), 1) * (2**64 - 1)) - 2**63
    )

    def sample_shingles(text_hashes: pa.Array, batch: pa.Array) -> dict:
        shingles, offsets = _distinct_shingles(batch, width)
        is_sampled = shingles <= max_sampled_hash
        return {
            "shingle": shingles[is_sampled],
            "holder": text_hashes.to_numpy()[
                offsets_to_segment_ids(offsets)[is_sampled]
            ],
        }

    def compute_set_columns(batch: pa.Array, n_unshared: pa.Array) -> dict:
        shingles, offsets = _distinct_shingles(batch, width)
        sizes = np.diff(offsets)
        is_candidate = (
            sizes - n_unshared.to_numpy()
        ) * threshold.denominator >= sizes * threshold.numerator
        return {
            "n_shingles": sizes,
            "set_key": [
                xxhash.xxh3_128_digest(segment)
                for segment in np.split(shingles, offsets[1:-1])
            ],
            "shingles": to_list_array(
                shingles[np.repeat(is_candidate, sizes)],
                lengths_to_offsets(sizes * is_candidate),
            ),
        }

    postings = map_chunks(
        texts.select("text_hash", "text"),
        sample_shingles,
        "shingle BIGINT, holder BIGINT",
    )
    unshared_shingles = aggregate(
        postings, ["shingle"], text_hash="min(holder)", other="max(holder)"
    ).filter("text_hash = other")
    unshared_counts = materialize(
        aggregate(unshared_shingles, ["text_hash"], unshared="count(*)"),
        "unshared-shingles",
    )
    schema = "n_shingles BIGINT, set_key BINARY, shingles ARRAY<BIGINT>"
    rows = with_computed_columns(
        texts.join(unshared_counts, "text_hash", "left"),
        compute_set_columns,
        schema,
        "text",
        "coalesce(unshared, 0)",
    )
    return rows.selectExpr(
        "struct(doc_id, text_hash) AS node",
        "n_shingles",
        "IF(n_shingles > 0 AND doc_id IS NOT NULL, set_key, NULL) AS set_key",
        "shingles",
    )


def _order_tokens_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate sets with their shared ``tokens`` in ascending frequency and their prefix ``leaders``.

    A token's leader is the minimum set_no in its posting list. A set's ``family`` is the median
    leader of its tokens, which near-duplicates tend to share.
    """
    postings = sets.selectExpr("set_no", "explode(shingles) AS token")
    token_stats = aggregate(
        postings, ["token"], holders="count(*)", leader="min(set_no)"
    ).filter("holders > 1")
    shared_tokens = aggregate(
        postings.join(token_stats.hint("rebalance"), "token"),
        ["set_no"],
        entries="sort_array(collect_list(struct(holders, token, leader)))",
    )
    min_overlap_expr = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    return (
        shared_tokens.join(sets.drop("shingles"), "set_no")
        .filter(f"size(entries) >= {min_overlap_expr}")
        .selectExpr(
            "set_no",
            "head",
            "copies",
            "size",
            "entries.token AS tokens",
            f"slice(entries.leader, 1, int(size(entries) - {min_overlap_expr} + 1)) AS leaders",
            "sort_array(entries.leader)[size(entries) DIV 2] AS family",
            "md5(concat(size, to_json(entries.token))) AS twin_key",
        )
    )


def _link_identical_sets(
    ordered_sets: DataFrame, threshold: Fraction, block_sets: int, counts_links: bool
) -> DataFrame:
    """Return the row count (``weight``), links and component of each equivalence class that has a link."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, threshold)

    def run_join_pass(
        cliques: DataFrame, bundles: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        tiles = _tiles(_explode_prefix_members(set_classes, cliques), bundles).groupBy(
            "tile"
        )
        links = tiles.applyInArrow(
            process_tile, f"head {NODE_TYPE}, root {NODE_TYPE}, links BIGINT"
        )
        links = materialize(
            links.unionByName(_compute_clique_links(cliques)), "answers"
        )
        return links, connected_components(links.selectExpr("head AS a", "root AS b"))

    set_classes = aggregate(
        ordered_sets,
        ["twin_key"],
        head="min(head)",
        weight="sum(copies)",
        size="max(size)",
        tokens="first(tokens)",
        leaders="first(leaders)",
    )
    cliques = materialize(_find_cliques(ordered_sets, threshold, block_sets), "cliques")
    is_probed_expr = (
        "FALSE" if counts_links else f"outer_blocks > {MAX_UNPROBED_BLOCKS}"
    )
    bundles = _build_comparison_blocks(
        _explode_prefix_members(set_classes, cliques), block_sets
    ).selectExpr("*", f"{is_probed_expr} AS is_probed")
    links, components = run_join_pass(cliques, bundles)
    if not (probed_leaders := bundles.filter("is_probed").select("leader")).isEmpty():
        component_cliques = materialize(
            _components_to_cliques(ordered_sets, components), "cliques"
        )
        remaining_bundles = _build_comparison_blocks(
            _explode_prefix_members(set_classes, component_cliques), block_sets
        ).join(probed_leaders, "leader", "semi")
        links, components = run_join_pass(
            component_cliques, remaining_bundles.selectExpr("*", "FALSE AS is_probed")
        )
    intra_class_link_expr = f"size(tokens) * {threshold.denominator} >= (2 * size - size(tokens)) * {threshold.numerator}"
    return (
        aggregate(
            ordered_sets,
            ["twin_key"],
            head="min(head)",
            weight="sum(copies)",
            twins_link=f"any({intra_class_link_expr})",
        )
        .join(aggregate(links, ["head"], outer_links="sum(links)"), "head", "left")
        .join(components.withColumnRenamed("node", "head"), "head", "left")
        .filter("twins_link OR outer_links > 0")
        .selectExpr(
            "twin_key",
            "weight",
            "twins_link",
            "outer_links",
            "coalesce(component, head) AS component",
        )
    )


def _find_cliques(
    ordered_sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return the equivalence classes that belong to a ``clique``, with their ``head`` and ``weight``.

    A family's centroid C is the tokens found in most of its sets, so it is at most twice their mean
    size. Two sets with a and b centroid tokens overlap in at least a + b - |C|. A set belongs to the
    clique if it contributes its half of the overlap required for any pair. Families that fit in one
    block are left to the tile join, which gives the same result.
    """
    large_families = aggregate(ordered_sets, ["family"], members="count(*)").filter(
        f"members > {block_sets}"
    )
    postings = ordered_sets.join(large_families.hint("rebalance"), "family").selectExpr(
        "*", "explode(tokens) AS token"
    )
    # Use a single key column to force a shuffle; otherwise Spark would reuse the partitioning by family.
    token_stats = aggregate(
        postings,
        ["array(family, token) AS key"],
        is_usual="2 * count(*) > max(members)",
    )
    centroids = aggregate(
        token_stats.filter("is_usual"),
        ["key[0] AS family"],
        centre="collect_list(key[1])",
    )
    contribution_expr = "2L * size(array_intersect(tokens, centre)) - size(centre)"
    clique_members = ordered_sets.join(centroids.hint("rebalance"), "family").filter(
        f"({contribution_expr}) * {threshold.numerator + threshold.denominator} >= 2 * size * {threshold.numerator}"
    )
    return aggregate(
        clique_members,
        ["twin_key"],
        clique="max(family)",
        head="min(head)",
        weight="sum(copies)",
    )


def _components_to_cliques(ordered_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Convert components, including their roots, to the ``_find_cliques`` schema. The clique ID is the root's set_no."""
    set_classes = aggregate(
        ordered_sets, ["twin_key"], head="min(head)", weight="sum(copies)"
    )
    components_with_ids = components.join(
        ordered_sets.selectExpr("head AS component", "set_no AS clique"), "component"
    )
    return set_classes.join(
        components_with_ids.selectExpr(
            "explode(array(node, component)) AS head", "clique"
        ).distinct(),
        "head",
    )


def _compute_clique_links(cliques: DataFrame) -> DataFrame:
    """For each clique member, return the clique's minimum node and the row count of the other members."""
    totals = aggregate(cliques, ["clique"], root="min(head)", total="sum(weight)")
    return cliques.join(totals.hint("rebalance"), "clique").selectExpr(
        "head", "root", "total - weight AS links"
    )


def _explode_prefix_members(set_classes: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return one row per set and distinct prefix ``leader``, with the set's ``clique`` if it has one."""
    with_cliques = set_classes.join(
        cliques.select("twin_key", "clique"), "twin_key", "left"
    )
    return with_cliques.selectExpr("*", "explode(array_distinct(leaders)) AS leader")


def _build_comparison_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """For each leader with pairs to compare, count the inner blocks (its largest clique) and outer blocks (the rest)."""

    def block_count_expr(members: str, load: str) -> str:
        return (
            f"least(ceil(({load}) / {block_sets * TYPICAL_SHINGLE_COUNT}), {members})"
        )

    bundles = aggregate(
        aggregate(
            members,
            ["leader", "clique"],
            members="count(*)",
            load=f"sum(greatest(size, {TYPICAL_SHINGLE_COUNT}))",
        ),
        ["leader"],
        all_members="sum(members)",
        all_load="sum(load)",
        main="max(struct(members, load, clique)) FILTER (WHERE clique IS NOT NULL)",
    )
    outer_blocks_expr = block_count_expr(
        "all_members - coalesce(main.members, 0)", "all_load - coalesce(main.load, 0)"
    )
    return bundles.filter("all_members > coalesce(main.members, 1)").selectExpr(
        "leader",
        "main.clique AS inner_clique",
        f"{block_count_expr('main.members', 'main.load')} AS inner_blocks",
        f"{outer_blocks_expr} AS outer_blocks",
    )


def _tiles(members: DataFrame, bundles: DataFrame) -> DataFrame:
    """Replicate each set to every tile it belongs to. A tile is a pair of blocks from one leader's bundle.

    Inner blocks are paired only with outer blocks, and in an ``is_probed`` bundle only with the first block.
    The tile key is a single column to force a shuffle; otherwise Spark would reuse the partitioning by leader.
    """
    is_inner_expr = "clique = inner_clique"
    hash_expr = "xxhash64(twin_key)"
    block_expr = f"IF({is_inner_expr}, outer_blocks + pmod({hash_expr}, inner_blocks), pmod({hash_expr}, outer_blocks))"
    paired_blocks_expr = f"sequence(0, outer_blocks + IF({is_inner_expr}, 0, coalesce(inner_blocks, 0)) - 1)"
    return (
        members.join(bundles.hint("rebalance"), "leader")
        .selectExpr("*", f"{block_expr} AS block")
        .selectExpr(
            "*",
            f"explode(IF(is_probed AND block > 0, array(0L), {paired_blocks_expr})) AS other",
        )
        .selectExpr(
            "*",
            "concat_ws('/', leader, least(block, other), greatest(block, other)) AS tile",
        )
        .select(
            "tile",
            "leader",
            "block",
            "other",
            "clique",
            "head",
            "weight",
            "size",
            "tokens",
            "leaders",
        )
    )


def _compute_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """For each linked set in a tile, return the minimum reachable node and the count of linked rows outside its clique."""
    batch = tile.sort_by("size").combine_chunks().to_batches()[0]
    tokens, token_offsets = flattened(batch["tokens"])
    token_sets = TokenSets(
        batch["size"].to_numpy(),
        np.unique(tokens, return_inverse=True)[1],
        token_offsets,
    )
    leaders, prefix_offsets = flattened(batch["leaders"])
    owned_prefix_masks = np.split(
        leaders == batch["leader"][0].as_py(), prefix_offsets[1:-1]
    )
    join_sides = (
        None if batch["block"][0] == batch["other"][0] else batch["block"].to_numpy()
    )

    node_order = np.lexsort(
        [field.to_numpy() for field in reversed(batch["head"].flatten())]
    )
    roots = np.argsort(node_order)
    weights = batch["weight"].to_numpy()
    link_counts = np.zeros(len(batch), np.int64)
    clique_ids = batch["clique"].fill_null(NO_CLIQUE).to_numpy()
    for set_idx, matches in join_tile(
        token_sets, owned_prefix_masks, join_sides, threshold
    ):
        if clique_ids[set_idx] != NO_CLIQUE:
            matches = matches[clique_ids[matches] != clique_ids[set_idx]]
        link_counts[set_idx] += weights[matches].sum()
        link_counts[matches] += weights[set_idx]
        merge_mask = np.zeros(len(batch), bool)
        merge_mask[roots[matches]] = merge_mask[roots[set_idx]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    result = pa.table(
        {
            "head": batch["head"],
            "root": batch["head"].take(node_order[roots]),
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)
