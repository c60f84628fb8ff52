"""Labelled training examples for the PII detector, for teams without their own annotations.

``build_corpus_examples`` derives them from the corpus itself. ``build_synthetic_examples`` adds the
kinds and cue words that the strict patterns cannot find there. Its values are randomly generated, and
cover each kind's common formats and contexts along with similar-looking non-PII numbers (hard negatives).
"""

import json
import string
from collections.abc import Callable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from marketlake.functions.sql import comma_join, is_in
from marketlake.functions.text import replace_pattern
from marketlake.llm.personal_data import (
    BASE_PATTERNS,
    CONTEXT_CHARS,
    DIGITS_EXPR,
    CANDIDATE_GENERATORS,
    cue_distance_expr,
)
from marketlake.llm.spans import case_by_pattern, find_pattern_matches
from marketlake.session import materialize

EXAMPLES_SCHEMA = "ARRAY<STRUCT<text: STRING, spans: ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>>>"

ValueGenerator = Callable[[Random], str]


def _random_word(rng: Random) -> str:
    return "".join(
        rng.choice("bdfghklmnprstvw") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )


def _make_format_generator(*templates: str) -> ValueGenerator:
    """Return a generator that fills in a randomly chosen template.

    Placeholders: # is a digit, N a digit from 2 to 7, ^ an uppercase letter, ~ a hex group,
    * a lowercase word and & a capitalized word.
    """
    placeholders = {
        "#": lambda rng: rng.choice(string.digits),
        "N": lambda rng: rng.choice("234567"),
        "^": lambda rng: rng.choice(string.ascii_uppercase),
        "~": lambda rng: f"{rng.randrange(1 << 16):x}",
        "*": _random_word,
        "&": lambda rng: _random_word(rng).title(),
    }
    return lambda rng: "".join(
        placeholders[char](rng) if char in placeholders else char
        for char in rng.choice(templates)
    )


def _passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _passes_mod_97(value: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def _filter_generator(
    generator: ValueGenerator, predicate: Callable[[str], bool], expected: bool = True
) -> ValueGenerator:
    def generate(rng: Random) -> str:
        while predicate(value := generator(rng)) != expected:
            pass
        return value

    return generate


CARD_NUMBERS = _make_format_generator(
    *(
        separator.join(["N###", "####", "####", "####"])
        for separator in ("", " ", "-", ".")
    ),
    "3### ###### #####",
)
IBANS = _make_format_generator(
    "DE## #### #### #### #### ##",
    "GB## ^^^^ #### #### #### ##",
    "ES" + "#" * 22,
    "BE## #### #### ####",
)
DATES = _make_format_generator(
    "1#.0N.19##", "0N/1#/19##", "N/N/200#", "19##-0N-1#", "200#-0N-2N"
)
OBFUSCATED_EMAILS = _make_format_generator(
    "* [at] * [dot] com", "*.*(at)*.org", "* at * dot net", "*## {at} *.*.de"
)
IPV6_ADDRESSES = _make_format_generator(
    "2001:~:~:~:~:~:~:~", "2a0#:~::~", "fe80::~:~", "2001:~:~::#"
)
STREET_ADDRESSES = _make_format_generator(
    "N# & Street", "N## & Avenue", "N & & Road", "N### & Lane", "N# & St"
)
TAX_IDS = _make_format_generator("N#NN####N", "N#N N# ###N", "N#N-N#-###N")
PHONES = _make_format_generator(
    "(N##) N##-####",
    "N##-N##-####",
    "N##.N##.####",
    "0N## #######",
    "0N ## ## ## ##",
    "0N# #### ####",
    "+N# ######",
)
PLAIN_PHONES = _make_format_generator(
    "N#########", "N##-####", "N## ### ###", "0N#########"
)
NUMBERS = _make_format_generator(
    *("#" * length for length in range(7, 15)),
    "N### ####",
    "19##-20##",
    "N## ### ###",
    "N#.###.###",
    "N##.##.###.##",
)

PHONE_PREFIXES = (
    "call",
    "Call me on",
    "phone:",
    "Tel.",
    "my mobile is",
    "fax",
    "Telefon:",
    "téléphone :",
    "teléfono",
)
NON_PII_PREFIXES = "order|Order no.|invoice #|ref.|serial number|SKU|tracking code|ticket|batch|total".split(
    "|"
)
NO_PREFIX = ("",)

# Each case is (PII kind or None for a hard negative, value generator, possible prefixes).
EXAMPLE_CASES: Sequence[tuple[str | None, ValueGenerator, Sequence[str]]] = (
    ("email", OBFUSCATED_EMAILS, ("write to", "e-mail:", "")),
    (
        None,
        _make_format_generator("look at the dot *", "* at a dot *", "* at one dot *"),
        NO_PREFIX,
    ),
    ("ip", IPV6_ADDRESSES, ("client", "IP address", "from", "")),
    (
        None,
        _make_format_generator("1#:N#:N#", "0#:1#:2#", "#:#:#", "a#:#b:##:c#:#d:##"),
        ("at", "ratio", "MAC", "from", ""),
    ),
    (
        "card",
        _filter_generator(CARD_NUMBERS, _passes_luhn),
        ("card", "Visa", "paid with", ""),
    ),
    (
        "card",
        CARD_NUMBERS,
        (
            "card number:",
            "credit card",
            "my Mastercard is",
            "Kreditkarte",
            "carte",
            "tarjeta",
        ),
    ),
    (None, _filter_generator(CARD_NUMBERS, _passes_luhn, False), NO_PREFIX),
    (None, CARD_NUMBERS, NON_PII_PREFIXES),
    ("phone", PHONES, PHONE_PREFIXES),
    ("phone", PHONES, NO_PREFIX),
    ("phone", PLAIN_PHONES, PHONE_PREFIXES),
    (None, PHONES, NON_PII_PREFIXES),
    (None, NUMBERS, NON_PII_PREFIXES),
    (None, NUMBERS, NO_PREFIX),
    (
        None,
        _make_format_generator(
            "N ### ### people",
            "N###### bytes",
            "N#.###.### EUR",
            "$N######",
            "ISBN 978-#-###-#####-#",
        ),
        NO_PREFIX,
    ),
    ("national_id", _make_format_generator("N#N-N#-###N"), ("SSN", "")),
    ("national_id", TAX_IDS, ("SSN:", "social security number", "taxpayer id")),
    (None, _make_format_generator("N##-##-####"), NON_PII_PREFIXES),
    (
        "iban",
        _filter_generator(IBANS, _passes_mod_97),
        ("IBAN", "transfer to", "Konto:", "", ""),
    ),
    (
        None,
        _filter_generator(IBANS, _passes_mod_97, False),
        (*NON_PII_PREFIXES, "", ""),
    ),
    (
        "birth_date",
        DATES,
        ("born", "born on", "Date of birth:", "DOB", "geboren am", "date de naissance"),
    ),
    (None, DATES, ("published", "updated on", "due", "on", "since", "", "")),
    ("address", STREET_ADDRESSES, ("lives at", "ship to", "")),
    (None, _make_format_generator("19## & &", "N# & & &", "N & &"), ("in", "the", "")),
)


def generate_example_sentences(count: int, seed: int) -> list[dict]:
    """Generate sentences with labelled spans, cycling through ``EXAMPLE_CASES``."""
    rng, examples = Random(seed), []
    for index in range(count):
        kind, generator, prefixes = EXAMPLE_CASES[index % len(EXAMPLE_CASES)]
        filler_words = [_random_word(rng) for _ in range(rng.randrange(8))]
        before = "".join(
            f"{word} " for word in [*filler_words, rng.choice(prefixes)] if word
        )
        after = rng.choice(["", "", ".", ",", "!", ")"]) + "".join(
            f" {_random_word(rng)}" for _ in range(rng.randrange(6))
        )
        value = generator(rng)
        spans = (
            [{"kind": kind, "start": len(before), "end": len(before + value)}]
            if kind
            else []
        )
        examples.append({"text": before + value + after, "spans": spans})
    return examples


def build_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Return the output of ``generate_example_sentences`` as a DataFrame (text, spans) for ``train_detector``."""
    examples_array = from_json(
        lit(json.dumps(generate_example_sentences(count, seed))), EXAMPLES_SCHEMA
    )
    return spark.range(1, numPartitions=1).select(inline(examples_array))


# SQL expressions that rewrite the ``value`` matched by a strict pattern into alternative formats.
REWRITES = {
    "email": [
        "replace(replace(value, '@', ' [at] '), '.com', ' [dot] com')",
        "replace(value, '@', '(at)')",
        "concat(substring_index(value, '@', 1), ' at ', replace(substring_index(value, '@', -1), '.', ' dot '))",
    ],
    "ip": [
        "concat('2001:db8::', array_join(transform(split(value, '[.]'), part -> lower(hex(int(part)))), ':'))"
    ],
    "card": [replace_pattern(DIGITS_EXPR, "(....)(?=.)", "$1.")],
    "phone": [
        replace_pattern(f"right({DIGITS_EXPR}, 10)", "(...)(...)(....)", replacement)
        for replacement in ("($1) $2-$3", "$1-$2-$3", "$1.$2.$3", "0$1 $2$3")
    ],
}


def build_corpus_examples(docs: DataFrame, per_class: int = 2_000) -> DataFrame:
    """Return excerpts of ``docs`` as a DataFrame (text, spans) for ``train_detector``, up to about ``per_class`` per class.

    Positive examples are strict pattern matches, rewritten into another format within their original
    context. Negative examples are loose candidates that overlap no strict match, are not well-formed
    and follow no cue word. All texts are scanned, and the examples are sampled by hash.
    """
    patterns = BASE_PATTERNS | {
        name: generator.pattern for name, generator in CANDIDATE_GENERATORS.items()
    }
    is_base_expr = is_in("pattern", BASE_PATTERNS)
    window_spec = "PARTITION BY text_key ORDER BY start"
    overlaps_base_expr = f"""max(IF({is_base_expr}, end, 0)) OVER ({window_spec}) > start
        OR min(IF({is_base_expr}, start, NULL)) OVER ({window_spec} DESC) < end"""
    is_likely_pii_expr = case_by_pattern(
        {
            name: f"({generator.well_formed}) OR {cue_distance_expr(generator.cues)} <= {CONTEXT_CHARS}"
            for name, generator in CANDIDATE_GENERATORS.items()
        }
    )
    hash_expr = "xxhash64(text_key, start, pattern)"
    rewrite_expr = case_by_pattern(
        {
            kind: f"array({comma_join(rewrites)})[int(pmod(draw, {len(rewrites)}))]"
            for kind, rewrites in REWRITES.items()
        }
    )
    matches = find_pattern_matches(docs, patterns, CONTEXT_CHARS).selectExpr(
        "*", f"({overlaps_base_expr}) IS TRUE AS touches", f"{hash_expr} AS draw"
    )
    matches = materialize(
        matches.filter(f"{is_base_expr} OR NOT (touches OR {is_likely_pii_expr})"),
        "span-contexts",
    )

    spans_expr = "array(struct(pattern AS kind, length(before) AS start, length(before || shown) AS end))"
    class_counts = matches.selectExpr(
        f"count_if({is_base_expr})", f"count_if(NOT {is_base_expr})"
    ).first()
    sample_condition = f"pmod(xxhash64(draw), IF({is_base_expr}, {max(class_counts[0], 1)}L, {max(class_counts[1], 1)}L)) < {per_class}"
    sampled_matches = matches.filter(sample_condition).selectExpr(
        "*", f"coalesce({rewrite_expr}, value) AS shown"
    )
    examples = sampled_matches.selectExpr(
        "concat(before, shown, after) AS text",
        f"IF({is_base_expr}, {spans_expr}, array()) AS spans",
    )
    return materialize(examples, "span-excerpts")
