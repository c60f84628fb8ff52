"""Main text extraction from web pages by diffing each page against the page with the nearest URL.

Pages that are close in a site's URL tree share a template and little else, so each page's lines
are aligned with its neighbour's and the shared lines are removed. Article lines are aligned by
text. Peripheral lines are aligned by *slot* (their DOM path), so menus and adverts are detected
even when their text varies from page to page.

Markup handles the cases a diff cannot. Boilerplate found on only one of the pages, such as reader
comments, is removed although it is not shared, and article paragraphs are kept even if they are.
"""

from collections import Counter
from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from marketlake.functions.sql import literal
from marketlake.llm.batches import with_computed_columns
from marketlake.llm.corpus import left_join_findings
from marketlake.llm.html_lines import Line, extract_page_lines
from marketlake.operators.grouping import aggregate
from marketlake.session import materialize

# Capture groups: (1) the host without user info or port, (2) the path and query string.
URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
)
# A line counts as a paragraph if it has at least this many words or ends with a sentence terminator.
MIN_PARAGRAPH_WORDS = 10
SENTENCE_TERMINATORS = tuple(".!?…。")
PAGE_KEY = "unhex(md5(concat(md5(coalesce(url, '')), coalesce(html, ''))))"


def extract_main_text(pages: DataFrame, duplicate_threshold: float = 0.9) -> DataFrame:
    """Return page_id, url, text and n_shared_lines for each row of ``pages`` (page_id, url, html).

    ``text`` is the remaining blocks joined by newlines. ``n_shared_lines`` counts the lines that
    align with the neighbour. The neighbour is whichever adjacent page in the host's path order has
    the longer common path prefix, with ties going to the earlier page. A candidate that contains
    more than a ``duplicate_threshold`` fraction of the page's content is a near-duplicate and is
    skipped, as is a whole run of near-duplicates. If a slot has more shared than unique paragraph
    text, the two pages are treated as versions of one article and those paragraphs do not count
    as shared.

    A page without a URL or neighbour is cleaned using its markup only. Null or empty html gives empty
    text, duplicate rows get identical results, other columns are ignored, and empty input gives empty
    output. Pages are not truncated; run time is quadratic only in the lines common to both pages.
    """
    keyed_pages = pages.selectExpr("page_id", "url", "html", f"{PAGE_KEY} AS page_key")
    boilerplate = _find_boilerplate_lines(
        _fingerprint_pages(keyed_pages), duplicate_threshold
    )
    schema = "lines ARRAY<STRUCT<number: INT, text: STRING, is_prose: BOOLEAN>>"
    content = with_computed_columns(
        keyed_pages, _extract_content_lines, schema, "html"
    ).drop("html")
    main_lines_expr = "filter(lines, line -> line.is_prose OR shared IS NULL OR NOT shared[line.number])"
    shared_masks = materialize(
        boilerplate.filter("array_contains(shared, TRUE)").select("page_key", "shared"),
        "shared-lines",
    )
    return left_join_findings(content, "page_key", shared_masks).selectExpr(
        "page_id",
        "url",
        f"array_join({main_lines_expr}.text, '\\n') AS text",
        "bigint(coalesce(array_size(array_remove(shared, FALSE)), 0)) AS n_shared_lines",
    )


def _parse_html_batch(batch: pa.Array) -> list[list[Line]]:
    return [
        extract_page_lines(html and html.decode(errors="replace"))
        for html in batch.cast(pa.binary()).to_pylist()
    ]


def _extract_content_lines(batch: pa.Array) -> dict:
    pages = (enumerate(lines) for lines in _parse_html_batch(batch))
    content_lines = [
        [(n, line.text, line.is_prose) for n, line in page if not line.is_furniture]
        for page in pages
    ]
    return {"lines": content_lines}


def _fingerprint_batch(batch: pa.Array) -> dict:
    """Return each line's alignment key (negative for slots), length (0 if peripheral) and slot (content paragraphs only)."""

    def alignment_key(line: Line) -> int:
        return (
            -1 - line.slot
            if line.is_peripheral
            else xxhash.xxh3_64_intdigest(line.text.encode()) >> 1
        )

    def is_paragraph(line: Line) -> bool:
        return (
            line.text.endswith(SENTENCE_TERMINATORS)
            or line.text.count(" ") + 1 >= MIN_PARAGRAPH_WORDS
        )

    pages = _parse_html_batch(batch)
    return {
        "hashes": [list(map(alignment_key, lines)) for lines in pages],
        "weights": [
            [0 if line.is_peripheral else len(line.text) for line in lines]
            for lines in pages
        ],
        "slots": [
            [x.slot if is_paragraph(x) and not x.is_peripheral else None for x in lines]
            for lines in pages
        ],
    }


def _fingerprint_pages(pages: DataFrame) -> DataFrame:
    """Return line fingerprints for the distinct non-empty pages, so sorting and pairing never shuffle page text."""
    pages_with_host = pages.selectExpr(
        "page_key",
        "html",
        f"lower(regexp_extract(url, {literal(URL_PATTERN)}, 1)) AS host",
        f"regexp_extract(url, {literal(URL_PATTERN)}, 2) AS path",
    ).filter("host <> ''")
    schema = "hashes ARRAY<BIGINT>, weights ARRAY<INT>, slots ARRAY<BIGINT>"
    fingerprints = with_computed_columns(
        pages_with_host, _fingerprint_batch, schema, "html"
    )
    page_struct = "struct(path, hashes, weights, slots) AS page"
    fingerprints = fingerprints.filter("size(hashes) > 0").selectExpr(
        "host", "page_key", page_struct
    )
    return materialize(fingerprints.dropDuplicates(["page_key"]), "outlines")


def _with_adjacent_pages(fingerprints: DataFrame) -> DataFrame:
    """Add the pages ``before`` and ``after`` each page in its host's path order.

    Range partitioning keeps partitions evenly sized even when a host is very large. Each partition
    gets a copy of the boundary row of each adjacent partition, so the result does not depend on
    where the boundaries fall.
    """
    sort_key = "host, page.path, page_key"
    partitioned = fingerprints.repartitionByRange("host", "page.path", "page_key")
    partitioned = materialize(
        partitioned.selectExpr("spark_partition_id() AS part", "*"), "ranged-outlines"
    )
    row = "struct(host, page_key, page)"
    bounds = aggregate(
        partitioned,
        ["part"],
        low=f"min_by({row}, struct({sort_key}))",
        high=f"max_by({row}, struct({sort_key}))",
    )
    boundary_rows = bounds.selectExpr(
        "stack(2, part - 1, low, part + 1, high) AS (part, lent)"
    ).select("part", "lent.*")
    window = f"OVER (PARTITION BY part, host ORDER BY {sort_key})"
    return (
        partitioned.selectExpr("*", "TRUE AS is_own")
        .unionByName(boundary_rows.selectExpr("*", "FALSE AS is_own"))
        .selectExpr(
            "*", f"lag(page) {window} AS before", f"lead(page) {window} AS after"
        )
        .filter("is_own")
    )


def _find_boilerplate_lines(
    fingerprints: DataFrame, duplicate_threshold: float
) -> DataFrame:
    """Return, per page_key, the mask of lines ``shared`` with the nearest non-duplicate page on its host, if any.

    If an adjacent page is a near-duplicate, the search in that direction widens exponentially until
    it finds a non-duplicate or runs out of pages on the host. Only the two endpoints of a run of
    duplicates are candidates, so longer runs need no extra iterations.
    """
    sides_expr = "stack(2, -1, before, 1, after) AS (side, other)"
    pairs = _with_adjacent_pages(fingerprints).selectExpr(
        "part", "host", "page.path", "page_key", "page", sides_expr
    )
    adjacent_diffs = _compare_page_pairs(
        pairs.filter("other IS NOT NULL"), duplicate_threshold
    )
    matches = adjacent_diffs.filter("shared IS NOT NULL").select(
        "page_key", "side", "shared", "closeness"
    )

    numbered = _number_duplicate_runs(adjacent_diffs)
    pages = fingerprints.drop("host")
    endpoints = (
        numbered.filter("is_end")
        .selectExpr("host", "number AS wanted", "page_key AS other_key")
        .hint("rebalance")
    )
    other_pages = pages.selectExpr("page_key AS other_key", "page AS other").hint(
        "rebalance"
    )
    pending = numbered.selectExpr(
        "host", "page_key", "number", "explode(copy_sides) AS side"
    )
    min_step = 1
    max_step = 4
    while not pending.isEmpty():
        candidates = pending.selectExpr(
            "*", f"explode(sequence({min_step}, {max_step})) AS step"
        )
        candidates = candidates.selectExpr(
            "*", "number + IF(side > 0, step, 1 - step) AS wanted"
        ).join(endpoints, ["host", "wanted"])
        diffs = _compare_page_pairs(
            candidates.join(pages, "page_key").join(other_pages, "other_key"),
            duplicate_threshold,
        )
        first_match_expr = (
            "min_by(struct(shared, closeness), IF(shared IS NULL, NULL, step))"
        )
        nearest = aggregate(
            diffs, pending.columns, hit=first_match_expr, furthest="max(step)"
        )
        matches = matches.union(
            nearest.filter("hit IS NOT NULL").select("page_key", "side", "hit.*")
        )
        pending = nearest.filter(f"hit IS NULL AND furthest = {max_step}").select(
            pending.columns
        )
        min_step = max_step + 1
        max_step = 4 * max_step
    return aggregate(
        matches, ["page_key"], shared="max_by(shared, struct(closeness, -side))"
    )


def _number_duplicate_runs(adjacent_diffs: DataFrame) -> DataFrame:
    """Return each page with the sides that have a near-duplicate, and ``number``, a running count of run endpoints."""
    duplicate_sides_expr = "collect_list(IF(shared IS NULL, side, NULL))"
    pages = aggregate(
        adjacent_diffs,
        ["part", "host", "path", "page_key"],
        copy_sides=duplicate_sides_expr,
    )
    pages = pages.selectExpr("*", "size(copy_sides) < 2 AS is_end")
    endpoint_counts = aggregate(pages, ["part"], ends="count_if(is_end)")
    offsets = endpoint_counts.selectExpr(
        "part", "sum(ends) OVER (ORDER BY part) - ends AS earlier"
    )
    number_expr = "earlier + count_if(is_end) OVER (PARTITION BY part ORDER BY host, path, page_key) AS number"
    numbered = pages.join(offsets, "part").selectExpr(
        "host", "page_key", "copy_sides", "is_end", number_expr
    )
    return materialize(numbered, "numbered-pages")


def _compare_page_pairs(pairs: DataFrame, duplicate_threshold: float) -> DataFrame:
    """Replace ``page`` and ``other`` with the ``shared`` line mask and ``closeness``, the common path prefix length."""

    def diff_batch(pages: pa.Array, other_pages: pa.Array) -> dict:
        rows = list(zip(pages.to_pylist(), other_pages.to_pylist(), strict=True))
        return {
            "shared": [
                _match_shared_lines(page, other, duplicate_threshold)
                for page, other in rows
            ],
            "closeness": [
                len(commonprefix([page["path"], other["path"]])) for page, other in rows
            ],
        }

    diffs = with_computed_columns(
        pairs, diff_batch, "shared ARRAY<BOOLEAN>, closeness INT", "page", "other"
    )
    return materialize(diffs.drop("page", "other"), "page-differences")


def _match_shared_lines(
    page: dict, other: dict, duplicate_threshold: float
) -> np.ndarray | None:
    """Return a mask of the lines of ``page`` that align with ``other``, or None if ``other`` is a near-duplicate."""
    (collapsed, collapsed_indices), weights = _collapse_slot_runs(
        page["hashes"]
    ), np.array(page["weights"])
    is_aligned = np.zeros(len(collapsed), bool)
    is_aligned[
        longest_common_subsequence(collapsed, _collapse_slot_runs(other["hashes"])[0])
    ] = True
    is_shared = is_aligned[collapsed_indices]
    if weights[is_shared].sum() > duplicate_threshold * weights.sum():
        return None
    slot_weights = Counter()
    for slot, shared, weight in zip(
        page["slots"], is_shared.tolist(), page["weights"], strict=True
    ):
        slot_weights[slot, shared] += weight
    return is_shared & [
        slot is None or not 0 < slot_weights[slot, False] < slot_weights[slot, True]
        for slot in page["slots"]
    ]


def _collapse_slot_runs(hashes: list[int]) -> tuple[list[int], list[int]]:
    """Collapse consecutive equal slot keys, since menus vary in length. Also return each line's index in the result."""
    collapsed, collapsed_indices = [], []
    for value in hashes:
        if value >= 0 or collapsed[-1:] != [value]:
            collapsed.append(value)
        collapsed_indices.append(len(collapsed) - 1)
    return collapsed, collapsed_indices


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using Hirschberg's linear-space algorithm."""
    common = set(left) & set(right)
    indices = [i for i, value in enumerate(left) if value in common]
    left_common = [left[i] for i in indices]
    right_common = [value for value in right if value in common]
    if left_common == right_common:
        return indices
    return [
        indices[i]
        for i in _lcs_indices(np.array(left_common), np.array(right_common), 0)
    ]


def _lcs_indices(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    if not len(right):
        return []
    if len(left) == 1 or np.array_equal(left, right):
        return list(range(offset, offset + len(left))) if left[0] in right else []
    mid = len(left) // 2
    totals = (
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = totals.argmax()
    return _lcs_indices(left[:mid], right[:split], offset) + _lcs_indices(
        left[mid:], right[split:], offset + mid
    )


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths
