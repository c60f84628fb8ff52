"""Learn a tree of path templates per host and score each template's purity (its share of unwanted pages).

The tree is built level by level, for all hosts at once, as an edge table:

1. Numbers and identifiers inside a segment become ``{n}`` and ``{id}``.
2. Infrequent segments, such as article slugs, become the wildcard ``*``.
3. Sibling branches whose label distributions do not differ significantly are merged, along with
   their subtrees, into one branch ``~name``, named after the one with the most labels. This pools
   their label counts.

A host's data is never collected into a single task. Each branch is compared only with a few
*leaders* among its siblings: the branch with the most labels in each purity bin.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from marketlake.functions.sql import literal
from marketlake.functions.text import replace_pattern
from marketlake.llm.corpus import ascii_lower
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import join_summary, union_all
from marketlake.session import materialize
from marketlake.storage import Table

WILDCARD = "*"

_URL_PARTS_PATTERN = literal("://([^/?#]*+)([^?#]*+)")
HOST_EXPR = ascii_lower(f"coalesce(regexp_extract(url, {_URL_PARTS_PATTERN}, 1), '')")
PATH_EXPR = f"coalesce(regexp_extract(url, {_URL_PARTS_PATTERN}, 2), '')"

# A UUID, or a long run of hexadecimal digits.
_IDENTIFIER_PATTERN = (
    r"(?i)(?<![0-9a-f])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)"
)

_NODE_KEYS = ["host", "template"]
_COUNT_AGGREGATES = {
    "urls": "sum(urls)",
    "labelled": "sum(labelled)",
    "unwanted": "sum(unwanted)",
}


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for building and scoring a template tree.

    Attributes:
        max_depth: segments beyond this depth collapse into one trailing ``**``.
        min_urls: a segment shared by fewer URLs under its node becomes a wildcard.
        min_labels: minimum number of labels needed to merge a branch or reject a template.
        tolerance: branches whose purities differ by at most this are equivalent at any sample size.
        critical_value: branches whose chi-squared statistic is below this are also equivalent; 10.83 is p = 0.001.
        prior_weight: number of pseudo-labels that smooth a template towards the crawl-wide purity.
        max_purity: a template is rejected if its smoothed share of unwanted pages is at least this.
    """

    max_depth: int = 6
    min_urls: int = 5
    min_labels: int = 5
    tolerance: float = 0.1
    critical_value: float = 10.83
    prior_weight: float = 2.0
    max_purity: float = 0.75


@dataclass(frozen=True)
class TemplateTree:
    """The learned template trees for all hosts.

    Attributes:
        levels: one edge table per depth, mapping ``host``, ``template`` and ``segment`` to a ``branch``.
        templates: one row per host and template that URLs resolve to, with the counts ``urls``,
            ``labelled`` and ``unwanted``, the smoothed ``purity`` and the ``rejected`` flag.
    """

    levels: Sequence[DataFrame]
    templates: DataFrame
    growth: TreeParams

    def judge(self, url_shapes: DataFrame) -> DataFrame:
        """Add ``template``, ``purity`` and ``rejected`` to rows of ``host`` and ``segments``.

        An unknown segment falls back to its node's wildcard. If there is none, all three are null.
        """
        traversed = url_shapes.withColumn("template", lit(""))
        for depth, edges in enumerate(self.levels):
            traversed = _extend_templates(traversed, edges, depth)
        resolved = traversed.withColumn(
            "template", expr(f"IF(size(segments) > {len(self.levels)}, NULL, template)")
        )
        return join_summary(
            resolved,
            self.templates.select(*_NODE_KEYS, "purity", "rejected"),
            _NODE_KEYS,
            "left",
        )

    def save(self, path: str) -> None:
        """Save the trees as one table for scoring later crawls, overwriting any previously saved at ``path``."""
        edges = (
            level.selectExpr("struct(*) AS edge", f"{depth} AS depth")
            for depth, level in enumerate(self.levels)
        )
        df = union_all(
            [
                self.templates.selectExpr(
                    "struct(*) AS leaf", f"{len(self.levels)} AS depth"
                ),
                *edges,
            ]
        )
        table = Table(df.sparkSession, path, partition_by=["depth"])
        table.replace(df, depths=len(self.levels), growth=asdict(self.growth))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TemplateTree":
        """Load the trees most recently saved at ``path``."""
        table = Table(spark, path, partition_by=["depth"])
        df, n_levels = table.read(), table.notes["depths"]
        levels = [
            df.filter(f"depth = {depth}").select("edge.*") for depth in range(n_levels)
        ]
        return cls(
            levels,
            df.filter(f"depth = {n_levels}").select("leaf.*"),
            TreeParams(**table.notes["growth"]),
        )


def path_segments_expr(path: str, max_depth: int) -> str:
    """Build SQL for a path's non-empty segments, with template metacharacters escaped and numbers and identifiers masked."""
    for char in "*~{":
        path = f"replace({path}, '{char}', '{char}{char}{char}')"
    masked = replace_pattern(
        replace_pattern(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    truncated = replace_pattern(
        masked, rf"(?s)\A((?:/++[^/]++){{{max_depth}}})/++.++", "$1/**"
    )
    return f"array_remove(split({truncated}, '/'), '')"


def majority_labels(pages: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its majority-vote ``unwanted`` label, or null if tied or unlabelled."""
    return aggregate(pages, ["url"], unwanted="nullif(avg(int(unwanted)), 0.5) > 0.5")


def learn_templates(
    pages: DataFrame, params: TreeParams = TreeParams()
) -> TemplateTree:
    """Train the trees on all rows of ``pages``, which has ``url`` and the nullable label ``unwanted``.

    Unlabelled rows affect the tree's structure but not its label counts. URLs are deduplicated and
    take their majority label; ties count as unlabelled. URLs without a host are ignored, as are other
    columns. Empty input gives a tree that rejects nothing.
    """
    url_shapes = aggregate(
        majority_labels(pages),
        [
            f"{HOST_EXPR} AS host",
            f"{path_segments_expr(PATH_EXPR, params.max_depth)} AS segments",
            "'' AS template",
        ],
        urls="count(*)",
        labelled="count(unwanted)",
        unwanted="count_if(unwanted)",
    )
    url_shapes = materialize(url_shapes.filter("host <> ''"), "url-shapes")
    n_levels, prior = url_shapes.selectExpr(
        "max(size(segments))", "try_divide(sum(unwanted), sum(labelled))"
    ).first()
    levels = []
    for depth in range(n_levels or 0):
        levels.append(
            materialize(_build_level_edges(url_shapes, depth, params), "template-edges")
        )
        url_shapes = materialize(
            _extend_templates(url_shapes, levels[-1], depth), "url-shapes"
        )
    weight = literal(float(params.prior_weight))
    templates = (
        aggregate(url_shapes, _NODE_KEYS, **_COUNT_AGGREGATES)
        .selectExpr(
            "*",
            f"try_divide(unwanted + {weight} * {literal(prior or 0.0)}, labelled + {weight}) AS purity",
        )
        .selectExpr(
            "*",
            f"labelled >= {params.min_labels} AND purity >= {literal(params.max_purity)} AS rejected",
        )
    )
    return TemplateTree(levels, materialize(templates, "templates"), params)


def _build_level_edges(
    url_shapes: DataFrame, depth: int, params: TreeParams
) -> DataFrame:
    """Build one level of edges for all hosts, mapping each frequent segment and wildcard to its branch."""
    children = aggregate(
        url_shapes.filter(f"size(segments) > {depth}"),
        [*_NODE_KEYS, f"segments[{depth}] AS segment"],
        **_COUNT_AGGREGATES,
    )
    segment_or_wildcard = (
        f"IF(urls < {params.min_urls}, '{WILDCARD}', segment) AS segment"
    )
    branches = aggregate(
        children, [*_NODE_KEYS, segment_or_wildcard], **_COUNT_AGGREGATES
    ).selectExpr(
        "*",
        f"IF(labelled >= {params.min_labels}, try_divide(unwanted, labelled), NULL) AS purity",
    )
    purity_bins = aggregate(
        branches.filter("purity IS NOT NULL"),
        [*_NODE_KEYS, f"floor(purity / {literal(params.tolerance)})"],
        leader="min(struct(-labelled AS rank, segment, labelled, unwanted, purity))",
    )
    leaders = aggregate(
        purity_bins, _NODE_KEYS, leaders="sort_array(collect_list(leader))"
    )
    leader_expr = (
        f"get(filter(leaders, other -> {_same_distribution_expr(params)}), 0).segment"
    )
    with_leader = join_summary(branches, leaders, _NODE_KEYS, "left").selectExpr(
        *_NODE_KEYS, "segment", f"{leader_expr} AS leader"
    )
    merged_leaders = aggregate(
        with_leader.filter("leader <> segment"),
        [*_NODE_KEYS, "leader"],
        is_merged="TRUE",
    )
    return join_summary(
        with_leader, merged_leaders, [*_NODE_KEYS, "leader"], "left"
    ).selectExpr(
        *_NODE_KEYS, "segment", "IF(is_merged, concat('~', leader), segment) AS branch"
    )


def _same_distribution_expr(params: TreeParams) -> str:
    """Build a SQL predicate testing whether the labels of a branch and ``other`` could share one distribution."""
    pooled_rate = "((unwanted + other.unwanted) / (labelled + other.labelled))"
    variance = f"{pooled_rate} * (1 - {pooled_rate}) * (try_divide(1, labelled) + 1 / other.labelled)"
    margin = f"greatest({literal(params.tolerance)}, sqrt({literal(params.critical_value)} * {variance}))"
    return f"abs(purity - other.purity) <= {margin}"


def _extend_templates(url_shapes: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Append to each ``template`` the branch for its segment at ``depth``, falling back to the node's wildcard."""
    wildcards = edges.filter(f"segment = '{WILDCARD}'").selectExpr(
        *_NODE_KEYS, "branch AS fallback"
    )
    with_segment = url_shapes.selectExpr("*", f"get(segments, {depth}) AS segment")
    joined = join_summary(
        join_summary(with_segment, edges, [*_NODE_KEYS, "segment"], "left"),
        wildcards,
        _NODE_KEYS,
        "left",
    )
    template = "IF(segment IS NULL, template, concat(template, '/', coalesce(branch, fallback)))"
    return joined.withColumn("template", expr(template)).select(url_shapes.columns)
