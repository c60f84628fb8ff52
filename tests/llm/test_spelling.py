"""Test spelling variant groups against a brute-force reference that enumerates single-character edits."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from marketlake.errors import ConfigurationError
from marketlake.llm import queries, spelling
from marketlake.llm.spelling import (
    group_variants,
    find_one_edit_pairs,
    normalize_spelling,
    extract_words,
)
from tests.llm.texts import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_unique_words,
)

COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def reference_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-z\u00c0-\u00ff]+", (text or "").translate(ASCII_LOWER))


def reference_neighbours(words) -> dict[str, set[str]]:
    neighbours = {word: set() for word in words}
    length_counts = Counter(map(len, neighbours))
    alphabet = set("".join(neighbours))
    for word in neighbours:
        replacements = alphabet if length_counts[len(word)] > 1 else ()
        for position, letter in product(range(len(word)), ["", *replacements]):
            candidate = word[:position] + letter + word[position + 1 :]
            if candidate != word and candidate in neighbours:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)
    return neighbours


def reference_groups(occurrences) -> Counter:
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if word and len(word) >= 5 and n >= 3
    }
    neighbours = reference_neighbours(counts)
    top_neighbour = {
        word: min(others, key=lambda x: (-counts[x], x))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return Counter(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


@pytest.fixture
def occurrences(frame):
    return lambda **counts: frame(
        [(word,) for word in Counter(counts).elements()], "word STRING"
    )


def test_spelling_variants_match_reference_on_corpus(spark, corpus_dir, corpus):
    expected = reference_groups(
        word for doc in corpus("documents") for word in reference_words(doc["text"])
    )
    assert (
        collect_multiset(queries.spelling_variants(spark, corpus_dir), *COLUMNS)
        == expected
    )


@pytest.mark.parametrize("words_per_chunk", [2, 10_000])
def test_splitting_oversized_chunks_does_not_drop_or_duplicate_pairs(
    frame, words_per_chunk
):
    rng = random.Random(3)
    words = {
        "",
        *("".join(rng.choices("aé😀", k=rng.randint(1, 9))) for _ in range(2_500)),
    }
    words |= {f"commonprefixforall{word}" for word in sorted(words)[:300]}
    pairs_df = find_one_edit_pairs(
        frame([(word,) for word in words], "word STRING"), words_per_chunk
    )
    neighbours = reference_neighbours(words)
    expected = Counter(
        (a, b) for a in neighbours for b in neighbours[a] if (len(a), a) < (len(b), b)
    )
    assert collect_multiset(pairs_df, "short.word", "long.word") == expected


def test_resolves_roots_transitively_and_breaks_ties_lexicographically(occurrences):
    words_df = occurrences(
        colour=48,
        color=24,
        colr=12,
        calor=12,
        valor=6,
        valer=3,
        batch=6,
        catch=6,
        match=3,
        rare=9,
    )
    assert set(collect_multiset(group_variants(words_df), *COLUMNS)) == {
        ("colour", None, "colour", 48, 1, None),
        ("color", "colour", "colour", 24, 2, 48),
        ("calor", "color", "colour", 12, 2, 24),
        ("valor", "calor", "colour", 6, 2, 12),
        ("valer", "valor", "colour", 3, 1, 6),
        ("batch", None, "batch", 6, 2, None),
        ("catch", None, "catch", 6, 2, None),
        ("match", "batch", "batch", 3, 2, 6),
    }


def test_does_not_broadcast_words_even_for_small_inputs(
    occurrences, monkeypatch, capsys
):
    materialize = spelling.materialize
    monkeypatch.setattr(
        spelling,
        "materialize",
        lambda df, name: df.explain("formatted") or materialize(df, name),
    )
    group_variants(occurrences(colour=12, color=6, calor=3)).explain("formatted")
    plans = capsys.readouterr().out
    broadcast_inputs = re.findall(
        r"(?m)^\(\d+\) BroadcastExchange\nInput \[\d+]: \[(.*)]", plans
    )
    assert {
        name for columns in broadcast_inputs for name in re.findall(r"(\w+)#", columns)
    } == {"bucket"}


def test_compares_long_words_without_truncation(occurrences):
    word = "ab" * 50_000
    variant_counts = {
        word[:-1] + "c": 3,
        word[:7] + word[8:]: 3,
        "c" + word[1:-1] + "d": 3,
    }
    groups_df = group_variants(occurrences(**{word: 6}, **variant_counts))
    assert collect_multiset(groups_df, "n", "n_near", "form_n") == {
        (6, 2, None): 1,
        (3, 1, 6): 2,
        (3, 0, None): 1,
    }


def test_extract_words_handles_edge_cases_and_column_name_collisions(frame):
    texts = [*EDGE_CASE_TEXTS, "ÉCOLE École×Über naïve's", "word " * 200_000]
    df = frame(
        [(n, text, "given", 7) for n, text in enumerate(texts)],
        "doc_id INT, text STRING, word STRING, n INT",
    )
    expected = Counter(
        (n, word) for n, text in enumerate(texts) for word in reference_words(text)
    )
    assert collect_multiset(extract_words(df), "doc_id", "word") == expected
    assert collect_multiset(
        group_variants(extract_words(df), min_length=4), "word", "n"
    ) == {
        ("word", 200_000): 1,
        ("same", 5_000): 1,
        ("line", 5): 1,
    }


def test_handles_null_words_and_empty_input(frame):
    assert group_variants(frame([(None,)] * 5, "word STRING")).isEmpty()
    assert group_variants(extract_words(frame([]))).columns == list(COLUMNS)


def test_rejects_dominance_that_allows_cycles(occurrences):
    with pytest.raises(ConfigurationError):
        group_variants(occurrences(), dominance=1)


def test_normalize_spelling_corrects_injected_typos(frame):
    # The vocabulary and typos are synthetic.
    rng = random.Random(8)
    vocabulary = generate_unique_words(rng, 30)
    clean_rows = []
    typo_rows = []
    for doc_id in range(200):
        words = [
            rng.choice([str.lower, str.upper, str.title])(word)
            for word in rng.choices(vocabulary, k=40)
        ]
        noisy = [
            (
                word
                if rng.random() < 0.95
                else rng.choice([word[:3] + word[4:], word + word[-1]])
            )
            for word in words
        ]
        separators = [
            *rng.choices([" ", ", ", "\n", " 😀7"], k=39),
            rng.choice(["", "."]),
        ]
        for rows, doc_words in ((clean_rows, words), (typo_rows, noisy)):
            rows.append(
                (
                    doc_id,
                    "(" * (doc_id % 2)
                    + "".join(map(str.__add__, doc_words, separators)),
                )
            )
    df = frame(typo_rows + typo_rows[:9])

    groups_df = group_variants(extract_words(df), min_count=1, dominance=8)
    assert typo_rows != clean_rows
    assert collect_multiset(
        normalize_spelling(df, groups_df), "doc_id", "text"
    ) == Counter(clean_rows + clean_rows[:9])


def test_normalize_spelling_handles_edge_cases_and_column_name_collisions(
    frame, occurrences
):
    groups_df = group_variants(occurrences(naïve=9, naive=3))
    expected = {text: text for text in EDGE_CASE_TEXTS} | {
        "a Naive " * 100_000: "a Naïve " * 100_000,
        "naives": "naives",
    }
    df = frame(
        [(text, 1, 2, 3) for text in expected],
        "text STRING, edits INT, row INT, word INT",
    )

    assert collect_multiset(normalize_spelling(df, groups_df), *df.columns) == Counter(
        (text, 1, 2, 3) for text in expected.values()
    )
    assert normalize_spelling(frame([]), groups_df).isEmpty()
