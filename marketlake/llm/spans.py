"""Spark SQL helpers for finding, collecting and replacing text spans.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlake.functions.sql import array_of, comma_join, literal, evaluate_once
from marketlake.llm.corpus import TEXT_KEY, left_join_findings

# Spark locates a code point by scanning from the start of the string, so long texts are read in chunks.
CHUNK_CHARS = 1024


@dataclass(frozen=True)
class SpanPattern:
    """A regular expression that never matches the empty string.

    ``hint`` is a cheaper prefilter regex that must occur in every match; texts without it are
    skipped. A match is dropped, with no retry, unless its ``value`` passes the SQL predicate ``check``.
    """

    regex: str
    hint: str = ""
    check: str = "TRUE"


def let_expr(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating it once even if lambdas reference it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def array_range_expr(array_expr: str, first: str, last: str) -> str:
    """Build SQL for an inclusive index range of an array, null past its end. ``slice`` would copy the whole array."""
    return f"transform(sequence({first}, {last}), index -> get({array_expr}, index))"


def find_pattern_matches(
    docs: DataFrame,
    patterns: Mapping[str, SpanPattern],
    context: int = 0,
    anchors: Collection[str] | None = None,
) -> DataFrame:
    """Find the leftmost non-overlapping matches of each named pattern in each distinct text of ``docs``.

    Returns the columns text_key, pattern, start, end and value, plus ``before`` and ``after`` with
    ``context`` characters on either side of the match (fewer only at the text boundaries). If
    ``anchors`` is given, texts that match none of those patterns are excluded. Only matches are
    shuffled, and duplicate texts are deduplicated within each task first.

    Spark does not return match offsets. Splitting on the same pattern gives the gaps between
    matches, and a running sum of gap and match lengths recovers the offsets.
    """
    hints = list(dict.fromkeys(pattern.hint for pattern in patterns.values()))

    before, after = f"right(gaps[n], {context})", f"left(gaps[n + 1], {context})"
    if context:
        # If a gap is short, the context extends into adjacent matches. None is empty, so ``context`` matches suffice.
        preceding = f"""transform(sequence(greatest(n - {context}, 0), n - 1),
            k -> right(gaps[k], {context}) || right(found[k], {context}))"""
        following = f"""transform(sequence(n + 1, least(n + {context}, size(found) - 1)),
            k -> left(found[k], {context}) || left(gaps[k + 1], {context}))"""
        before = f"""IF(n = 0 OR length(gaps[n]) >= {context},
            {before}, right(array_join({preceding}, '') || gaps[n], {context}))"""
        after = f"""IF(n + 1 = size(found) OR length({after}) = {context},
            {after}, left(gaps[n + 1] || array_join({following}, ''), {context}))"""

    def build_matches_expr(name: str, pattern: SpanPattern) -> str:
        regex = literal(pattern.regex)
        match_struct = f"""struct(
            {literal(name)} AS pattern, n AS number, value AS value, length(gaps[n]) + length(value) AS advance,
            {before} AS before, {after} AS after)"""
        match_structs = let_expr(
            "gaps",
            f"split(text, {regex})",
            f"transform(found, (value, n) -> {match_struct})",
        )
        match_values = f"IF(hinted[{hints.index(pattern.hint)}], regexp_extract_all(text, {regex}, 0), array())"
        return let_expr(
            "found", match_values, f"IF(size(found) > 0, {match_structs}, array())"
        )

    hint_flags = f"array({comma_join(f'text RLIKE {literal(hint)}' for hint in hints)})"
    all_matches = let_expr(
        "hinted",
        hint_flags,
        f"concat({comma_join(map(build_matches_expr, patterns, patterns.values()))})",
    )
    end_offset = "sum(advance) OVER (PARTITION BY text_key, pattern ORDER BY number ROWS UNBOUNDED PRECEDING)"
    return (
        docs.selectExpr("text", f"{evaluate_once(all_matches)} AS matches")
        .filter(f"arrays_overlap(matches.pattern, {array_of(anchors or patterns)})")
        .selectExpr(f"{TEXT_KEY} AS text_key", "matches")
        .dropDuplicates(["text_key"])
        .selectExpr("text_key", "inline(matches)")
        .selectExpr("*", f"int({end_offset}) AS end")
        .filter(
            case_by_pattern({name: pattern.check for name, pattern in patterns.items()})
        )
        .selectExpr(
            "text_key",
            "pattern",
            "end - length(value) AS start",
            "end",
            "value",
            "before",
            "after",
        )
    )


def case_by_pattern(expressions: Mapping[str, str]) -> str:
    """Build a CASE that selects the expression for a row's ``pattern``, or null if there is none."""
    return f"CASE pattern {' '.join(f'WHEN {literal(name)} THEN {value}' for name, value in expressions.items())} END"


def collect_spans(kinds: Sequence[str], *fields: str) -> str:
    """Build an aggregate that collects (kind, start, end, fields) rows into spans, sorted by start, then ``kinds`` order."""
    field_names = ("kind", "start", "end", *fields)
    sortable_span = f"struct(start, array_position({array_of(kinds)}, kind) AS rank, struct({comma_join(field_names)}) AS span)"
    return f"sort_array(collect_set({sortable_span})).span"


def format_spans(spans: str) -> str:
    """Build SQL that formats spans as comma-separated ``kind:start:end`` entries."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Build SQL that replaces each range covered by ``spans`` with ``replacement``. Overlapping spans are merged.

    With starts and ends sorted independently, the uncovered text lies between each end and the next start.
    """
    chunks = f"regexp_extract_all({text}, '(?s).{{1,{CHUNK_CHARS}}}', 0)"
    gap_bounds = f"""zip_with(
        array_prepend(sort_array({spans}.end), 0), array_append(sort_array({spans}.start), length({text})),
        (low, high) -> struct(low AS low, high AS high))"""
    gaps = f"filter({gap_bounds}, gap -> gap.low <= gap.high)"
    gap_chunks = array_range_expr(
        "pieces", f"int(gap.low / {CHUNK_CHARS})", f"int(gap.high / {CHUNK_CHARS})"
    )
    gap_texts = f"transform({gaps}, gap -> substring(array_join({gap_chunks}, ''), gap.low % {CHUNK_CHARS} + 1, gap.high - gap.low))"
    return f"IF(size({spans}) > 0, {let_expr('pieces', chunks, f'array_join({gap_texts}, {replacement})')}, {text})"


def with_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``spans`` from ``findings`` on the text key, defaulting to an empty array."""
    return left_join_findings(docs, TEXT_KEY, findings).withColumn(
        "spans", expr("coalesce(spans, array())")
    )
