"""All keys, passwords and accounts in this file are fake test data."""

import random
import re
from collections import Counter

import pytest

from marketlake.llm import queries
from marketlake.llm.credentials import find_secrets, redact_secrets
from tests.llm.texts import collect_multiset, sha256

KEY = "q7Lm2Xv9Rt4Bz8Kp/Wd3Hy6Nc1Fj5Gs0Ae+Uo9Ti"
ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
BASE_PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "()(AKIA[A-Z0-9]+)",
    "hex": "()([0-9a-f]+)",
}


def reference_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for (kind, pattern), min_length in zip(
            BASE_PATTERNS.items(), (6, 20, 24), strict=True
        )
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secret_spans_query_reports_base_spans(spark, corpus_dir, corpus):
    expected = Counter()
    for doc in corpus("documents"):
        spans = reference_base_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS)
        expected[
            doc["doc_id"], *counts, sha256(serialized_spans), serialized_spans
        ] += 1
    result = queries.secret_spans(spark, corpus_dir)
    assert collect_multiset(result, *result.columns) == expected


def test_base_spans_match_regex_reference_on_random_text(frame):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWd",
        "apikey",
        "ſecret",
        "abcdef012345",
        ACCESS_KEY_ID,
        "AKIA",
        "\n\n",
        *':= "😀x',
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += ["token: token: abcdefg", "token=abcdef 😀" * 5000]
    for row in find_secrets(frame(enumerate(texts))).collect():
        assert [
            span[:3] for span in row.spans if span.kind in BASE_PATTERNS
        ] == reference_base_spans(row.text)


def test_weak_matches_require_nearby_complementary_match(frame):
    cases = {
        f"checksum {KEY}": [],
        f"{KEY} {KEY[::-1]}": [],
        "user: ann, host: db.example": [],
        "user: ann wrote getApplicationContextFactory": [],
        f"😀 {ACCESS_KEY_ID}\n{KEY}": [
            ("access", ACCESS_KEY_ID, True),
            ("random_key", KEY, True),
        ],
        f"{ACCESS_KEY_ID}\n\n{KEY}": [("access", ACCESS_KEY_ID, False)],
        f"[one]\nuser=ann\n[two]\n{KEY}": [],
        f"{KEY}{' ' * 300}user=ann": [
            ("random_key", KEY, True),
            ("identifier", "user=ann", True),
        ],
        f"{KEY}{' ' * 301}user=ann": [],
        f"see https://api.example/v1?page={KEY}": [],
        "pwd=x!9 for mysql://db.example": [
            ("password", "pwd=x!9", True),
            ("endpoint", "mysql://db.example", True),
        ],
        "login: ann password: hunter22": [
            ("identifier", "login: ann", True),
            ("assign", "password: hunter22", True),
        ],
        "http://ann:s3cr3t@site.example": [("url_password", "ann:s3cr3t", False)],
        None: [],
    }
    docs = frame([(text, "x") for text in cases] * 2, "text STRING, spans STRING")
    rows = find_secrets(docs).collect()
    assert len(rows) == 2 * len(cases)
    for text, spans in rows:
        assert [
            (kind, text[start:end], linked) for kind, start, end, linked in spans
        ] == cases[text]


def test_linked_spans_match_brute_force(frame):
    secret_values = {
        "random_key": KEY,
        "password": "pwd=x!9",
        "assign": "token=abcdefgh",
    }
    context_values = {
        "access": ACCESS_KEY_ID,
        "identifier": "user=ann",
        "endpoint": "redis://db.example",
    }
    rng, expected = random.Random(2), {}
    for _ in range(400):
        text, scope, spans = "", 0, []
        for kind, value in rng.choices(
            list((secret_values | context_values).items()), k=rng.randrange(12)
        ):
            text += (
                separator := rng.choice(
                    [
                        " ",
                        " é😀 ",
                        " " * 39,
                        " " * 40,
                        " " * 41,
                        " " * 130,
                        "\n\n",
                        "\n[part] ",
                    ]
                )
            )
            scope += separator.startswith("\n")
            spans.append((kind, len(text), len(text + value), scope))
            text += value
        expected[text] = []
        for kind, start, end, scope in spans:
            candidates = (
                other
                for other in spans
                if other[3] == scope
                and (other[0] in secret_values) != (kind in secret_values)
            )
            linked = any(
                max(start - other_end, other_start - end) <= 40
                for _, other_start, other_end, _ in candidates
            )
            expected[text] += (
                [(kind, start, end, linked)] if linked or kind in BASE_PATTERNS else []
            )
    assert (
        dict(
            find_secrets(frame(enumerate(expected)), reach=40)
            .select("text", "spans")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "label, headers",
    [
        ("RSA PRIVATE KEY", ""),
        ("RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"),
        ("PGP PRIVATE KEY BLOCK", "Version: Made-up (v1.0)\n\n"),
    ],
)
def test_redacts_entire_private_key_body(frame, label, headers):
    unterminated_key = (
        f"-----BEGIN {label}-----\n{headers}" + "TWFkZSB1cA/+\n" * 20_000 + "=abcd\n"
    )
    complete_key = f"{unterminated_key}-----END {label}-----"
    cases = {
        f"a {complete_key} b {complete_key} c": "a # b # c",
        f"{unterminated_key}. Then": "#. Then",
        complete_key.replace("\n", "\\n"): "#",
    }
    assert collect_multiset(
        redact_secrets(frame(enumerate(cases)), placeholder="#"), "text"
    ) == Counter(zip(cases.values()))


def test_redacts_url_password_of_any_length(frame):
    urls = [
        f"http://{'u' * size}:{'P' * size}@site.example"
        for size in (3, 200, 201, 100_000)
    ]
    assert collect_multiset(redact_secrets(frame(enumerate(urls))), "text") == {
        ("http://[REDACTED]@site.example",): 4
    }


def test_merges_overlapping_spans_into_one_placeholder(frame):
    padding = "é😀 " * 2000
    cases = {
        f'{padding}token = "{"a1" * 15}" {padding}{ACCESS_KEY_ID}': f'{padding}[REDACTED]" {padding}[REDACTED]'
    }
    cases |= {"plain": "plain", None: None}
    docs = frame(
        [(text, "x", "y") for text in cases],
        "text STRING, spans STRING, text_key STRING",
    )
    assert collect_multiset(redact_secrets(docs), *docs.columns) == Counter(
        (text, "x", "y") for text in cases.values()
    )


def test_empty_input_returns_no_rows(frame):
    assert find_secrets(frame([])).collect() == []
