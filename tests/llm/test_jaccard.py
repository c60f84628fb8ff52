import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from marketlake.errors import ConfigurationError
from marketlake.llm import jaccard, queries
from marketlake.llm.batches import lengths_to_offsets
from marketlake.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from marketlake.llm.skip_join import (
    IncrementalOverlapCounter,
    TokenSets,
    SkipIndex,
    join_tile,
)
from tests.llm.texts import (
    collect_multiset,
    generate_unique_words,
    split_on_whitespace,
    windows,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(rows, shingle_size, threshold_percent) -> Counter:
    shingle_sets = [
        set(windows(words, min(shingle_size, len(words)))) - {()}
        for words in (split_on_whitespace(text) for _, text in rows)
    ]
    neighbours = defaultdict(set)
    for a, b in combinations(
        (
            n
            for n, (doc_id, _) in enumerate(rows)
            if doc_id is not None and shingle_sets[n]
        ),
        2,
    ):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            neighbours[a].add(b)
            neighbours[b].add(a)
    expected = Counter()
    for index, (doc_id, _) in enumerate(rows):
        component = {index}
        while (
            frontier := set().union(*(neighbours[member] for member in component))
            - component
        ):
            component |= frontier
        expected[
            doc_id,
            len(shingle_sets[index]),
            min(rows[n][0] for n in component),
            len(neighbours[index]),
        ] += 1
    return expected


def generate_near_duplicates(rng: random.Random) -> list[tuple[int, str]]:
    """Generate copies with cumulative edits from a small vocabulary, so many pairs are near the threshold."""
    texts = []
    edit_vocabulary = generate_unique_words(rng, 5)
    for num_words, num_copies in [(3, 6), (12, 15), (40, 40), (90, 60), (200, 20)]:
        variants = [generate_unique_words(rng, num_words)]
        for _ in range(num_copies):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = rng.choice(
                [[], [rng.choice(edit_vocabulary)], generate_unique_words(rng, 1)]
            )
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_jaccard_components_query_matches_brute_force(spark, corpus_dir, corpus):
    rows = [(doc["doc_id"], doc["text"]) for doc in corpus("documents")]
    assert collect_multiset(
        queries.jaccard_components(spark, corpus_dir), *COLUMNS
    ) == brute_force_components(rows, 4, 85)


@pytest.mark.parametrize(("width", "percent", "block_sets"), [(4, 85, 7), (1, 50, 256)])
def test_links_near_threshold_are_exact_for_any_block_size(
    frame, width, percent, block_sets
):
    rows = generate_near_duplicates(random.Random(width))
    clustered_df = cluster_near_duplicates(
        frame(rows), width, percent / 100, block_sets
    )
    assert collect_multiset(clustered_df, *COLUMNS) == brute_force_components(
        rows, width, percent
    )


def test_sets_differing_only_in_unique_tokens_link_directly_transitively_or_not_at_all(
    frame,
):
    rng = random.Random(3)
    direct_base, transitive_base, unlinked_base = (
        generate_unique_words(rng, size) for size in (40, 8, 8)
    )
    texts = [
        base + generate_unique_words(rng, num_unique)
        for base, num_unique in [
            (direct_base, 1),
            (transitive_base, 2),
            (unlinked_base, 2),
        ]
        for _ in range(30)
    ]
    rows = list(enumerate(" ".join(words) for words in [*texts, transitive_base]))
    rows += [(0, " ".join(unlinked_base[:3])), (1, rows[1][1].upper())]
    assert collect_multiset(
        cluster_near_duplicates(frame(rows), 1, 0.8), *COLUMNS
    ) == brute_force_components(rows, 1, 80)


def make_edited_copies(words: list[str], count: int) -> list[str]:
    """Return copies that each omit a different pair of words.

    Other copies also omit each of those words, so no two copies differ only in unique tokens.
    """
    omitted_pairs = list(combinations(words, 2))[:count]
    return [
        " ".join(word for word in words if word not in pair) for pair in omitted_pairs
    ]


@pytest.mark.parametrize("strays", [0, 3])
def test_dense_cluster_takes_linear_work(frame, monkeypatch, strays):
    words = generate_unique_words(random.Random(6), 60)
    captured_tiles = []
    original_tiles = jaccard._tiles

    def capture_tiles(*args):
        captured_tiles.append(original_tiles(*args))
        return captured_tiles[-1]

    monkeypatch.setattr(jaccard, "_tiles", capture_tiles)
    rows = list(
        enumerate(
            make_edited_copies(words, 400)
            + [" ".join(words[11 + n :]) for n in range(strays)]
        )
    )
    assert collect_multiset(
        cluster_near_duplicates(frame(rows), 1, 0.8, block_sets=8), *COLUMNS
    ) == brute_force_components(rows, 1, 80)
    # An all-pairs block comparison would replicate every set to 50 tiles.
    assert captured_tiles[0].count() <= (5 * len(rows) if strays else 0)


def test_keeps_one_complete_row_per_cluster(frame):
    words = generate_unique_words(random.Random(4), 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[1:])
    expected = [
        (2, near_duplicate, "b", "k"),
        (7, "other text", "d", "k"),
        (8, None, "e", "k"),
        (None, text, "f", "k"),
    ]
    rows = [(5, text, "a", "k"), (9, text, "c", "k"), expected[0], *expected]
    docs = frame(rows, "doc_id BIGINT, text STRING, text_hash STRING, row STRING")
    assert collect_multiset(drop_near_duplicates(docs), *docs.columns) == Counter(
        expected
    )


def test_tie_breaking_is_independent_of_row_order(frame):
    rng = random.Random(7)
    rows = [
        (doc_id, f"text{doc_id}", source)
        for doc_id in [*range(20), None]
        for source in rng.sample("abcd", 4)
    ]
    deduplicated_df = drop_near_duplicates(
        frame(rows, "doc_id BIGINT, text STRING, source STRING")
    )
    assert collect_multiset(deduplicated_df, "source") == {("a",): 21}


def test_empty_input_returns_no_rows(frame):
    assert cluster_near_duplicates(frame([])).collect() == []


def test_rejects_zero_threshold(frame):
    with pytest.raises(ConfigurationError):
        cluster_near_duplicates(frame([]), threshold=0)


def as_sets(token_lists: list[list[int]]) -> TokenSets:
    sizes = np.array(list(map(len, token_lists)))
    return TokenSets(sizes, np.concatenate(token_lists), lengths_to_offsets(sizes))


def test_join_tile_reports_each_link_once():
    rng, threshold = random.Random(5), Fraction(3, 5)
    token_lists = sorted(
        (sorted(rng.sample(range(14), rng.randint(1, 12))) for _ in range(150)), key=len
    )
    prefix_masks = [
        np.ones(len(tokens) + 1 + len(tokens) * -3 // 5, bool) for tokens in token_lists
    ]
    links = [
        (a, b)
        for b, matches in join_tile(as_sets(token_lists), prefix_masks, None, threshold)
        for a in matches
    ]
    sets = list(map(set, token_lists))
    pairs = combinations(range(len(sets)), 2)
    assert sorted(links) == [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def test_skip_index_prunes_candidates_by_token_position():
    early_match = [5, *range(30, 39)]
    late_match = [0, 1, 2, 5, *range(10, 16)]
    probe = [5, *range(40, 51)]
    candidates, _ = SkipIndex(
        as_sets([early_match, late_match, probe]), Fraction(1, 2)
    ).candidates(2, 1)
    assert candidates.tolist() == [0, 2]


def test_incremental_overlaps_match_set_intersections():
    token_lists = [
        [1, 2, 3, 4],
        [1, 2, 3, 5],
        [1, 2, 5, 6],
        [7, 8, 9, 10],
        [0, 1, 2, 3, 4],
    ]
    overlaps = IncrementalOverlapCounter(as_sets(token_lists))
    for index, tokens in enumerate(token_lists):
        assert overlaps.of(index).tolist() == [
            len(set(tokens) & set(other)) for other in token_lists
        ]
