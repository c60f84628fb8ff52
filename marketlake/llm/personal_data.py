"""Detect personal data (PII) by scoring candidate spans with boosted trees, in pure Spark SQL.

Matches of the strict base patterns are always reported. Loose generators propose many more spans,
which overlap and are mostly non-PII numbers. Boosted trees score each candidate's format and context,
and a threshold calibrated per kind selects those to redact. Person names are not detected.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlake.functions.sql import comma_join, literal, evaluate_once, is_in
from marketlake.llm.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    find_threshold_for_precision,
)
from marketlake.llm.corpus import (
    TEXT_KEY,
    left_join_findings,
    bounded_sample,
    pack_rows,
    unpack_rows,
)
from marketlake.llm.spans import (
    SpanPattern,
    case_by_pattern,
    collect_spans,
    find_pattern_matches,
    replace_spans,
    with_spans,
)
from marketlake.operators.grouping import aggregate
from marketlake.session import materialize

CONTEXT_CHARS = 40

DIGITS_EXPR = "regexp_replace(value, '[^0-9]+', '')"
# Luhn checksum: double every second digit from the right, summing the two digits of any result above 9.
LUHN_CHECK = f"""aggregate(
    transform(
        split(reverse({DIGITS_EXPR}), ''),
        (digit, n) -> int(IF(n % 2 = 0, digit, translate(digit, '123456789', '246813579')))),
    0, (sum, digit) -> sum + digit) % 10 = 0"""
# IBAN checksum: move the first four characters to the end and map letters to 10-35; the result must be 1 modulo 97.
MOD_97_CHECK = """aggregate(
    regexp_extract_all(concat(substring(value, 5), left(value, 4)), '[A-Z0-9]', 0),
    0, (rest, symbol) -> (rest * IF(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97) = 1"""
IPV4_OCTET_CHECK = r"forall(split(value, '[.]'), part -> part RLIKE '^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$')"


def _digit_count_between(min_digits: int, max_digits: int) -> str:
    return f"length({DIGITS_EXPR}) BETWEEN {min_digits} AND {max_digits}"


# The possessive quantifiers and lookbehinds do not change the matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
BASE_PATTERNS = {
    "email": SpanPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": SpanPattern(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", IPV4_OCTET_CHECK),
    "card": SpanPattern(
        r"[0-9](?:[\x20-]?[0-9])++",
        "[0-9]",
        f"IF({_digit_count_between(14, 19)}, {LUHN_CHECK}, FALSE)",
    ),
    "phone": SpanPattern(
        r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", _digit_count_between(10, 15)
    ),
}


@dataclass(frozen=True)
class CandidateGenerator:
    """A loose pattern for one PII kind, with its cue words and a SQL predicate for well-formed values."""

    kind: str
    pattern: SpanPattern
    cues: str
    well_formed: str = "TRUE"


AT = r"\x20?[\[({]at[\])}]\x20?"
DOT = r"\x20?[\[({]dot[\])}]\x20?|\x20dot\x20"
OBFUSCATED_EMAIL_PATTERN = (
    rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+(?:{AT}[\w-]++(?:(?:{DOT}|\.)[\w-]++){{1,4}}"
    rf"|\x20at\x20[\w-]++(?:(?:{DOT})[\w-]++){{1,4}})"
)
LOCAL_PHONE_PATTERN = (
    r"(?<![\w+])(?:\([0-9]{2,5}\)|\+?[0-9]{1,5})(?:[\x20./-]?[0-9]{2,8}+){1,5}"
)

CANDIDATE_GENERATORS = {
    "spelled_email": CandidateGenerator(
        "email",
        SpanPattern(OBFUSCATED_EMAIL_PATTERN, r"(?i)[\[({]at|dot"),
        "e?-?mail|write|contact|reach",
    ),
    "ipv6": CandidateGenerator(
        "ip",
        SpanPattern(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])", ":"
        ),
        "ip|ipv6|address|client|from|host",
        "value RLIKE '^([^:]+:){7}|^[^:]+:.*::|^[^:]{4}::'",
    ),
    "grouped_card": CandidateGenerator(
        "card",
        SpanPattern(
            r"(?<![0-9])[0-9]{4}([\x20.-]?)(?:(?:[0-9]{4}\1){2}[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
            "[0-9]",
        ),
        "card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
        LUHN_CHECK,
    ),
    "local_phone": CandidateGenerator(
        "phone",
        SpanPattern(LOCAL_PHONE_PATTERN, "[0-9]", _digit_count_between(7, 15)),
        "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
        r"value RLIKE '^[(+0]|^[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}$'",
    ),
    "social_security": CandidateGenerator(
        "national_id",
        SpanPattern(
            r"(?<![0-9])[0-9]{3}([\x20-]?)[0-9]{2}\1[0-9]{4}(?![0-9])", "[0-9]"
        ),
        "ssn|social security|taxpayer|national id",
        f"NOT {DIGITS_EXPR} RLIKE '^(000|666|9|...00)|0000$'",
    ),
    "iban": CandidateGenerator(
        "iban",
        SpanPattern(
            r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9][A-Z0-9]{0,2})?\b",
            "[0-9]",
        ),
        "iban|account|transfer|konto|compte|cuenta",
        MOD_97_CHECK,
    ),
    "date": CandidateGenerator(
        "birth_date",
        SpanPattern(
            r"(?<![0-9])(?:[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])",
            "[0-9]",
        ),
        "born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    "street": CandidateGenerator(
        "address",
        SpanPattern(r"\b[0-9]{1,5}(?:\x20\p{Lu}\p{Ll}{1,30}+){2,4}", "[0-9]"),
        "address|lives?|resides?|ship to|deliver to",
        "value RLIKE ' (Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court|Way)( |$)'",
    ),
}
PII_KINDS = tuple(
    dict.fromkeys(
        [
            *BASE_PATTERNS,
            *(generator.kind for generator in CANDIDATE_GENERATORS.values()),
        ]
    )
)

# Cue words that precede a non-PII number, and units that follow one.
NON_PII_CUES = (
    "order|invoice|ref|reference|serial|sku|isbn|version|build|ticket|tracking|part|item|batch|model|total"
    "|published|updated|released|due|mac|ratio|timestamp"
)
UNIT_PATTERN = "%|€|usd|eur|km|kg|ms|bytes|units|people|views"


def cue_distance_expr(cues: str) -> str:
    """Build SQL for the number of characters between the last cue and the span, or ``CONTEXT_CHARS + 1`` if there is no cue."""
    after_cue_pattern = literal(rf"(?isu)^.*(?<!\p{{L}})(?:{cues})(?!\p{{L}})(.*)")
    return f"coalesce(length(get(regexp_extract_all(before, {after_cue_pattern}, 1), 0)), {CONTEXT_CHARS + 1})"


FEATURES = (
    *(f"pattern = '{name}'" for name in CANDIDATE_GENERATORS),
    case_by_pattern(
        {
            name: generator.well_formed
            for name, generator in CANDIDATE_GENERATORS.items()
        }
    ),
    "length(value)",
    f"length({DIGITS_EXPR})",
    f"size(array_distinct(split({DIGITS_EXPR}, '')))",
    *(f"regexp_count(value, '[{separator}]')" for separator in " ./:(-"),
    case_by_pattern(
        {
            name: cue_distance_expr(generator.cues)
            for name, generator in CANDIDATE_GENERATORS.items()
        }
    ),
    cue_distance_expr(NON_PII_CUES),
    f"after RLIKE {literal(rf'(?iu)^ ?(?:{UNIT_PATTERN})(?!\p{{L}})')}",
    f"before RLIKE {literal(r'(?:[\p{L}#$_/=]|[0-9][ .,-]?|\p{L}-)\z')}",
    f"after RLIKE {literal(r'^(?:[\p{L}_/]|[ .,-]?[0-9])')}",
)
FEATURE_VECTOR = f"array({comma_join(f'double({feature})' for feature in FEATURES)})"


@dataclass(frozen=True)
class PiiDetector:
    """A calibrated boosted-tree model and the probability threshold that each generator's candidates must exceed."""

    model: BoostedTrees
    thresholds: dict[str, float]


def train_detector(
    labelled_docs: DataFrame, precision: float = 0.95, max_examples: int = 50_000
) -> PiiDetector:
    """Train a detector on texts whose ``spans`` (kind, start, end) label all of their personal data.

    A candidate is a positive example if it exactly matches a labelled span. At most ``max_examples``
    candidates are used, sampled by text hash. Two thirds of the texts are used to fit the trees; the
    rest are held out to calibrate them and tune each generator's threshold to reach ``precision``.
    A detector trained without examples selects no candidates.
    """
    ground_truth = aggregate(
        labelled_docs.selectExpr(f"{TEXT_KEY} AS text_key", "spans"),
        ["text_key"],
        spans="max(spans)",
    )
    kind_expr = case_by_pattern(
        {
            name: literal(generator.kind)
            for name, generator in CANDIDATE_GENERATORS.items()
        }
    )
    label_expr = f"exists(spans, span -> span.kind = {kind_expr} AND span.start = start AND span.end = end) <=> TRUE"
    candidates = find_pattern_matches(
        labelled_docs,
        {name: generator.pattern for name, generator in CANDIDATE_GENERATORS.items()},
        CONTEXT_CHARS,
    )
    examples = candidates.join(ground_truth, "text_key").selectExpr(
        "text_key",
        "pattern",
        f"{label_expr} AS right",
        "crc32(text_key) % 3 = 0 AS held_out",
        f"{FEATURE_VECTOR} AS row",
    )
    sample = bounded_sample(
        materialize(examples, "span-examples"), "text_key", max_examples
    )
    features = np.array([example.row for example in sample]).reshape(-1, len(FEATURES))
    labels, is_holdout = (
        np.array([example[name] for example in sample], bool)
        for name in ("right", "held_out")
    )
    model = fit_boosted_trees(features[~is_holdout], labels[~is_holdout]).calibrated(
        features[is_holdout], labels[is_holdout]
    )
    thresholds = {}
    for name in CANDIDATE_GENERATORS:
        generator_mask = is_holdout & np.array(
            [example.pattern == name for example in sample], bool
        )
        thresholds[name] = find_threshold_for_precision(
            model.probability(features[generator_mask]),
            labels[generator_mask],
            precision,
        )
    return PiiDetector(model, thresholds)


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``spans`` (kind, start, end, is_base, probability) to ``docs`` (text), sorted by start and then kind.

    All base spans are kept, with probability 1. A selected candidate is reported unless another reported
    span contains it. Of two with the same range, the more probable one is kept, with ties broken by
    generator name. Null and empty texts have no spans, identical texts get identical spans, and empty
    input gives empty output. An existing ``spans`` column is replaced. Each text is matched in full,
    whatever its length, in linear time and memory.
    """
    return with_spans(docs, _detect_spans(docs, detector))


def redact_personal_data(
    docs: DataFrame, detector: PiiDetector, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Return all rows of ``docs``, replacing the spans that ``find_personal_data`` reports with ``placeholder``.

    Nulls and duplicate rows are preserved, empty input gives empty output, and other columns are
    unchanged regardless of their names.
    """
    annotated_docs = left_join_findings(
        pack_rows(docs, "text"), TEXT_KEY, _detect_spans(docs, detector)
    )
    return unpack_rows(
        annotated_docs, replace_spans("row.text", "spans", literal(placeholder))
    )


def _detect_spans(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    patterns = BASE_PATTERNS | {
        name: generator.pattern for name, generator in CANDIDATE_GENERATORS.items()
    }
    kind_by_pattern = {kind: kind for kind in BASE_PATTERNS} | {
        name: generator.kind for name, generator in CANDIDATE_GENERATORS.items()
    }
    probability_expr = detector.model.sql(
        [f"features[{index}]" for index in range(len(FEATURES))]
    )
    widest_first_order = "start, end DESC, is_base DESC, probability DESC, pattern"
    preceding_window = f"OVER (PARTITION BY text_key ORDER BY {widest_first_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    selected_spans = (
        find_pattern_matches(docs, patterns, CONTEXT_CHARS)
        .selectExpr("*", f"{is_in('pattern', BASE_PATTERNS)} AS is_base")
        .selectExpr(
            "*", f"{evaluate_once(f'IF(is_base, NULL, {FEATURE_VECTOR})')} AS features"
        )
        .selectExpr(
            "*",
            f"{evaluate_once(f'IF(is_base, 1D, {probability_expr})')} AS probability",
        )
        .filter(
            f"is_base OR probability > {case_by_pattern({name: literal(threshold) for name, threshold in detector.thresholds.items()})}"
        )
        .selectExpr(
            "*", f"coalesce(max(end) {preceding_window} >= end, FALSE) AS is_contained"
        )
        .filter("is_base OR NOT is_contained")
        .withColumn(
            "kind",
            expr(
                case_by_pattern(
                    {name: literal(kind) for name, kind in kind_by_pattern.items()}
                )
            ),
        )
    )
    return aggregate(
        selected_spans,
        ["text_key"],
        spans=collect_spans(PII_KINDS, "is_base", "probability"),
    )
