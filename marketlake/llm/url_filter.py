"""Allow or block URLs using explicit rules, falling back to learned path templates."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlake.errors import ConfigurationError
from marketlake.functions.sql import first_matching_label, literal, is_in
from marketlake.llm.corpus import left_join_findings
from marketlake.llm.url_templates import (
    HOST_EXPR,
    PATH_EXPR,
    TreeParams,
    TemplateTree,
    learn_templates,
    majority_labels,
    path_segments_expr,
)
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.session import materialize


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ConfigurationError(
                f"a rule must allow or block, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def fits(self) -> str:
        host_matches = f"endswith(concat('.', host), {literal('.' + self.host)})"
        return f"{host_matches} AND startswith(path, {literal(self.path)})"


def filter_urls(
    pages: DataFrame, tree: TemplateTree, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` based on each row's ``url``.

    The longest matching rule applies. Ties go to block rules, then to the lexicographically smallest
    name. If no rule matches, a URL is blocked if the tree rejects its template and allowed otherwise.

    A URL that is null or has no ``://`` gets an empty host and path and no template, and is allowed,
    as is any URL unknown to the tree. URLs are never truncated. Duplicate rows get identical results,
    existing columns with an output name are overwritten, and empty input gives empty output.
    """
    segments = path_segments_expr(PATH_EXPR, tree.growth.max_depth)
    url_shapes = pages.selectExpr(
        f"{HOST_EXPR} AS host", f"{segments} AS segments"
    ).distinct()
    predictions = tree.judge(url_shapes).selectExpr(
        "array_prepend(segments, host) AS shape",
        "IF(rejected, 'block', 'allow') AS verdict",
        "IF(purity IS NULL, NULL, template) AS template",
        "purity",
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    longest_match = (
        first_matching_label({rule.name: rule.fits for rule in sorted_rules})
        if rules
        else "string(NULL)"
    )
    is_block_rule = is_in(
        "rule", [rule.name for rule in rules if rule.verdict == "block"]
    )
    with_rule = pages.withColumns(
        {"host": expr(HOST_EXPR), "path": expr(PATH_EXPR)}
    ).withColumn("rule", expr(longest_match))
    verdict = f"CASE WHEN rule IS NULL THEN verdict WHEN {is_block_rule} THEN 'block' ELSE 'allow' END"
    return left_join_findings(
        with_rule, f"array_prepend({segments}, host)", predictions
    ).withColumn("verdict", expr(verdict))


def cross_validate(
    pages: DataFrame, params: TreeParams = TreeParams(), folds: int = 3
) -> DataFrame:
    """Compute ``blocked``, ``precision`` and ``recall`` on labelled URLs for each ``max_purity`` from 0.05 to 0.95.

    ``pages`` has the same schema as for ``learn_templates``. URLs are assigned to folds by checksum,
    so duplicates share a fold, and each is scored once by a tree trained on the other folds. A ratio
    with a zero denominator is null. Null URLs are ignored, and input without labels gives empty output.
    """
    if folds < 2:
        raise ConfigurationError("cross-validation needs at least two folds")
    urls = materialize(
        majority_labels(pages).selectExpr("*", f"crc32(url) % {folds} AS fold"),
        "url-folds",
    )
    predictions = union_all(
        filter_urls(
            urls.filter(f"fold = {fold} AND unwanted IS NOT NULL"),
            learn_templates(
                urls.filter(f"fold <> {fold}"), replace(params, max_purity=0.0)
            ),
        )
        for fold in range(folds)
    )
    threshold_sweep = predictions.selectExpr(
        "*", "explode(transform(sequence(1, 19), step -> step / 20)) AS max_purity"
    )
    return aggregate(
        threshold_sweep.selectExpr(
            "*", "verdict = 'block' AND purity >= max_purity AS is_blocked"
        ),
        ["max_purity"],
        blocked="count_if(is_blocked)",
        precision="try_divide(count_if(is_blocked AND unwanted), count_if(is_blocked))",
        recall="try_divide(count_if(is_blocked AND unwanted), count_if(unwanted))",
    )
