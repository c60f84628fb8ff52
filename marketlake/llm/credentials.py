"""Secret detection by linking the components of a credential, in pure Spark SQL.

Strong matches are always reported. Weak matches (a random-looking string, a short password, a user
name or a host) are harmless alone, and are reported only when a complementary match is nearby in
the same scope: a secret next to an identifier or endpoint.
"""

from pyspark.sql import DataFrame

from marketlake.functions.sql import literal, is_in
from marketlake.llm.corpus import TEXT_KEY, left_join_findings, pack_rows, unpack_rows
from marketlake.llm.spans import (
    SpanPattern,
    collect_spans,
    find_pattern_matches,
    replace_spans,
    with_spans,
)
from marketlake.operators.grouping import aggregate
from marketlake.session import materialize

ASSIGNMENT_OPERATOR_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNMENT_REGEX = rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT_OPERATOR_REGEX}([A-Za-z0-9+/_.=-]+)"
# An ASCII-armoured key through its END line. A truncated key matches through its headers and base64 body.
PRIVATE_KEY_REGEX = (
    r"----[- ]BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?[- ]----(?:"
    r"(?:[^-]++|-(?!---[- ](?:BEGIN|END) ))*+----[- ]END [A-Z0-9 ]*+-*+"
    r"|(?:\s*+[A-Za-z-]++: [^\n]*+)*+[A-Za-z0-9+/=\s\\]*+)"
)
# Published token formats of common services, and JSON web tokens.
SERVICE_TOKEN_REGEX = (
    r"\b(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{16,}|AIza[\w-]{35}"
    r"|(?<!-)eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,})"
)
# A well-known key id format, or a setting that identifies an account.
IDENTIFIER_REGEX = (
    r"\bASIA[A-Z0-9]{16}\b|\bAC[0-9a-f]{32}\b|(?i)(?<![a-z])"
    rf"(?:user(?:[\x20_]?(?:name|id))?|uid|login|(?:client|app|key)_?id|account_?(?:sid|id|name)){ASSIGNMENT_OPERATOR_REGEX}[\w.@-]+"
)
# A connection URI, an API URL, or a host setting.
ENDPOINT_REGEX = (
    r"(?i)(?<![a-z])(?:"
    r"(?:jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s3a?|s?ftp|ssh|ldaps?|smtp)"
    r"""://[^\s"'<>]+|https?://(?:api[.-]|[\w.-]+(?::[0-9]|\.amazonaws\.com))[^\s"'<>]*"""
    rf"|(?:host(?:_?name)?|server|endpoint){ASSIGNMENT_OPERATOR_REGEX}[\w.:/-]+)"
)
# Randomness heuristic: frequent transitions between upper case, lower case and digits.
LOOKS_RANDOM = "regexp_count(value, '[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])') * 5 >= length(value)"

# Strong patterns are always reported; weak patterns need a complementary match nearby.
STRONG_PATTERNS = {
    "assign": SpanPattern(
        ASSIGNMENT_REGEX,
        "[:=]",
        f"length(regexp_extract(value, {literal(ASSIGNMENT_REGEX)}, 2)) >= 6",
    ),
    "access": SpanPattern("AKIA[A-Z0-9]+", check="length(value) >= 20"),
    "hex": SpanPattern("[0-9a-f]{24,}"),
    "private_key": SpanPattern(PRIVATE_KEY_REGEX),
    "service_token": SpanPattern(SERVICE_TOKEN_REGEX, "_|xox|AIza|eyJ"),
    "url_password": SpanPattern(r"(?<=://)[^\s:/@]*+:[^\s/@]{3,}+(?=@)", "://"),
}
WEAK_PATTERNS = {
    "random_key": SpanPattern(r"[A-Za-z0-9+/_-]{20,}={0,2}", check=LOOKS_RANDOM),
    "password": SpanPattern(
        rf"""(?i)(?<![a-z])(?:pwd|pass(?:word|wd|phrase)?){ASSIGNMENT_OPERATOR_REGEX}[^\s"',;]+""",
        "[:=]",
    ),
    "identifier": SpanPattern(IDENTIFIER_REGEX, "[:=]|ASIA|AC[0-9a-f]"),
    "endpoint": SpanPattern(ENDPOINT_REGEX, "[:=]"),
}
SECRET_KINDS = (*STRONG_PATTERNS, *WEAK_PATTERNS)
BASE_KINDS = ("assign", "access", "hex")

# These kinds identify a credential's owner or endpoint. All other kinds are secret values.
CONTEXT_KINDS = ("access", "identifier", "endpoint")

# A scope is a paragraph, or a section of a configuration file.
SCOPE_END_PATTERN = SpanPattern(r"\n[\x20\t\r]*+\n|\n(?=\[[^\[\]\n]++\])")


def find_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Add ``spans`` (kind, start, end, linked) to ``docs`` (text), sorted by start, then ``SECRET_KINDS`` order.

    Strong matches are always reported, even if they overlap. A weak match is reported if a
    complementary match is within ``reach`` characters in the same scope, unless a strong span
    contains it. ``linked`` indicates whether such a complementary match exists.

    Null and empty texts have no spans, identical texts get identical spans, and empty input gives
    empty output. An existing ``spans`` column is replaced. Texts and secrets of any length are
    matched in full, in time and memory linear in the text length.
    """
    return with_spans(docs, _find_secret_spans(docs, reach))


def redact_secrets(
    docs: DataFrame, reach: int = 300, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Return all rows of ``docs`` with ``find_secrets`` spans replaced by ``placeholder``. Null text stays null."""
    joined_df = left_join_findings(
        pack_rows(docs, "text"), TEXT_KEY, _find_secret_spans(docs, reach)
    )
    return unpack_rows(
        joined_df, replace_spans("row.text", "spans", literal(placeholder))
    )


def _find_secret_spans(docs: DataFrame, reach: int) -> DataFrame:
    candidates_df = materialize(_extract_candidates(docs), "credential-parts")
    keys = ["text_key", "kind", "start", "end"]
    strong_df = candidates_df.filter("is_strong").selectExpr(*keys, "FALSE AS linked")
    reported_df = aggregate(
        strong_df.union(
            _find_linked_candidates(candidates_df, reach).selectExpr(*keys, "TRUE")
        ),
        keys,
        linked="any(linked)",
    )
    return aggregate(
        reported_df, ["text_key"], spans=collect_spans(SECRET_KINDS, "linked")
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return the candidate matches in each distinct text, with their scope index."""
    secret_value_kinds = [kind for kind in SECRET_KINDS if kind not in CONTEXT_KINDS]
    running_window = "OVER (PARTITION BY text_key ORDER BY start)"
    return (
        find_pattern_matches(
            docs,
            STRONG_PATTERNS | WEAK_PATTERNS | {"scope_end": SCOPE_END_PATTERN},
            anchors=sorted({*STRONG_PATTERNS, *secret_value_kinds}),
        )
        .selectExpr(
            "*",
            f"{is_in('pattern', STRONG_PATTERNS)} AS is_strong",
            f"{is_in('pattern', secret_value_kinds)} AS is_secret",
        )
        .selectExpr(
            "*",
            f"count_if(pattern = 'scope_end') {running_window} AS scope",
            f"max(IF(is_strong, end, 0)) {running_window} >= end AS in_strong",
        )
        .filter("pattern <> 'scope_end' AND (is_strong OR NOT in_strong)")
        .selectExpr(
            "text_key",
            "scope",
            "pattern AS kind",
            "start",
            "end",
            "is_secret",
            "is_strong",
        )
    )


def _find_linked_candidates(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Return candidates that have a non-overlapping complementary candidate within ``reach`` characters.

    This is a binned interval join. Each scope is split into bins of ``reach`` characters, so a candidate
    is compared only with the few that start or end in the bins around its own start and end.
    """

    def explode_bins(*positions: str) -> str:
        return f"explode(array_distinct(array({', '.join(f'({position}) DIV {reach}' for position in positions)}))) AS cell"

    left_df = candidates_df.selectExpr(
        "*", explode_bins(f"start - {reach}", "start", "end", f"end + {reach}")
    )
    right_df = candidates_df.selectExpr(
        "text_key",
        "scope",
        "NOT is_secret AS is_secret",
        "start AS low",
        "end AS high",
        explode_bins("start", "end"),
    )
    pairs_df = left_df.join(right_df, ["text_key", "scope", "is_secret", "cell"])
    return pairs_df.filter(f"greatest(start - high, low - end) BETWEEN 0 AND {reach}")
