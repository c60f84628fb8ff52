"""Synthetic texts and pure-Python reference tokenizers for the text operator tests."""

import hashlib
import random
import re
import string
from collections import Counter

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "a",
    "Two words",
    "!!! ??? 123",
    "\x00 nul \x00",
    "  leading and  double  spaces ",
    "no break line\u0085next",
    "ÄRGER İstanbul K ß ǅ",
    "😀 astral 𝔘𝔫𝔦 👩‍👩‍👧 é",
    "漢字だけの文章には空白がありません。" * 40,
    "▁marked ▁ space▁",
    "<s> </s> <unk> <0x41>",
    "line\r\nline\r\nline\n\nline",
    "x" * 30_000,
    "7" * 30_000,
    " " * 3_000 + "end",
    "same " * 5_000,
]

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def generate_unique_words(rng: random.Random, count: int) -> list[str]:
    """Generate random eight-letter words. Collisions across calls are possible but very unlikely."""
    return ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(count)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def collect_multiset(df, *columns: str) -> Counter:
    """Collect the given DataFrame columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))
