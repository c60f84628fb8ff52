"""Quality filtering with fixed base rules and a learned decision list, in pure Spark SQL.

Statistics are computed per row without a shuffle. Only a bounded sample of labelled statistics is
collected to the driver, and the learned rules are applied as a single CASE expression.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.sql import comma_join, literal, evaluate_once
from marketlake.llm.corpus import bounded_sample
from marketlake.llm.decision_list import DecisionList, fit_decision_list
from marketlake.llm.spans import let_expr
from marketlake.operators.grouping import aggregate

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW_WORDS = 8

BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

CHARACTER_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_punctuation": r"\p{Punct}",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
}

# Ratio features available to the learned rules, as (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("n_words", *RATIOS)


def compute_text_statistics(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys``, text counts and ``RATIOS`` for each row of ``docs``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by
    eight-word windows that occur more than once. Null text is treated as empty, with all counts and
    ratios 0. Duplicate rows get identical results, other columns are ignored, and empty input gives
    empty output. Texts are never truncated and need about a hundred bytes of memory per word.
    """
    words_expr = f"regexp_extract_all(text, {literal(WORD_PATTERN)}, 0)"
    lines_expr = (
        f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})"
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_distinct_words": "size(array_distinct(words))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_expr(),
        **{
            name: f"regexp_count(text, {literal(pattern)})"
            for name, pattern in CHARACTER_COUNT_PATTERNS.items()
        },
    }
    fields = comma_join(
        f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()
    )
    counts_struct = let_expr(
        "words", words_expr, let_expr("lines", lines_expr, f"struct({fields})")
    )
    ratio_exprs = (
        f"{numerator} / greatest({denominator}, 1) AS {name}"
        for name, (numerator, denominator) in RATIOS.items()
    )
    return (
        docs.selectExpr(
            *keys,
            f"{evaluate_once(let_expr('text', "coalesce(text, '')", counts_struct))} AS _counts",
        )
        .select(*keys, "_counts.*")
        .selectExpr("*", *ratio_exprs)
    )


def _repeated_word_count_expr() -> str:
    """Build SQL that counts the ``words`` covered by a repeated window. Windows are compared by 64-bit hash."""
    window_hash = f"xxhash64({comma_join(f'hashes[n + {offset}]' for offset in range(REPEAT_WINDOW_WORDS))})"
    window_hashes = f"transform(sequence(0, size(hashes) - {REPEAT_WINDOW_WORDS}), n -> {window_hash})"
    windows = let_expr(
        "hashes", "transform(words, word -> xxhash64(word))", window_hashes
    )
    duplicate_starts = "filter(ranked, (own, n) -> own.hash IN (get(ranked, n - 1).hash, get(ranked, n + 1).hash)).start"
    starts = let_expr(
        "ranked",
        "sort_array(transform(windows, (hash, n) -> struct(hash AS hash, n AS start)))",
        duplicate_starts,
    )
    covered_lengths = f"transform(starts, (start, n) -> least(get(starts, n + 1) - start, {REPEAT_WINDOW_WORDS}))"
    covered_count = let_expr(
        "starts",
        f"sort_array({starts})",
        f"aggregate({covered_lengths}, 0, (sum, advance) -> sum + advance)",
    )
    repeated_count = let_expr(
        "windows",
        windows,
        f"IF(size(array_distinct(windows)) < size(windows), {covered_count}, 0)",
    )
    return f"IF(size(words) > {REPEAT_WINDOW_WORDS}, {repeated_count}, 0)"


def train_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Learn rejection rules from ``labels`` (doc_id, quality), where quality 0 marks a bad document.

    Trains on at most ``max_examples`` labelled documents that pass the base rules, sampled by a hash
    of their id. Null labels are ignored, duplicate labels are resolved by majority vote, and ties
    are dropped. Unless both classes are present, the decision list is empty and rejects nothing.
    """
    votes = aggregate(labels, ["doc_id"], against="avg(int(quality = 0))").filter(
        "against <> 0.5"
    )
    examples = statistics.filter(f"NOT ({BASE_FAILURE_CONDITION})").join(
        votes.hint("rebalance"), "doc_id"
    )
    sample = bounded_sample(
        examples.select("doc_id", "against", *FEATURES), "doc_id", max_examples
    )
    reject_share, *feature_values = (
        np.array([example[1:] for example in sample], float)
        .reshape(-1, 1 + len(FEATURES))
        .T
    )
    return fit_decision_list(
        dict(zip(FEATURES, feature_values, strict=True)), reject_share > 0.5
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (the learned rule that rejects an otherwise passing row) and ``kept``.

    Rows are evaluated independently, so duplicate rows get identical results and empty input gives empty
    output. A null statistic matches no rule condition. Existing columns with these names are replaced.
    """
    return (
        statistics.withColumn("base_failed", F.expr(BASE_FAILURE_CONDITION))
        .withColumn(
            "rejected_by", F.expr(f"IF(base_failed, NULL, {rules.rejecting_rule()})")
        )
        .withColumn("kept", F.expr("NOT base_failed AND rejected_by IS NULL"))
    )
