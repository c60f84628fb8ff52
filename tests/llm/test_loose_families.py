"""Check that near-duplicate removal skips already connected pairs without changing the connected components."""

import random
from itertools import combinations

from marketlake.llm import jaccard
from tests.llm.texts import generate_unique_words, windows


def generate_near_duplicates(edits: list[tuple[int, ...]]) -> list[tuple[int, str]]:
    """Generate synthetic variants of one text, each applying its own subset of a shared pool of edits."""
    words = generate_unique_words(random.Random(1), 200)
    variants = ({10 * edit + 5 for edit in subset} for subset in edits)
    return [
        *enumerate(
            " ".join(word + "x" * (n in positions) for n, word in enumerate(words))
            for positions in variants
        )
    ]


def reference_retained_ids(docs: list[tuple[int, str]]) -> list[int]:
    shingles = [set(windows(text.split(), 5)) for _, text in docs]
    roots = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        if roots[a] != roots[b] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return sorted(set(roots))


def get_retained_ids(docs, block_sets: int) -> list[int]:
    deduplicated_df = jaccard.drop_near_duplicates(
        docs, block_sets=block_sets, skip_connected=True
    )
    return sorted(row.doc_id for row in deduplicated_df.collect())


def test_finds_sparse_edges_missed_by_first_block(frame):
    rng = random.Random(2)
    docs = generate_near_duplicates(
        [rng.sample(range(19), rng.choice([6, 7, 8])) for _ in range(120)]
    )
    # This unrelated pair is resolved before the second round over the variants and must stay connected.
    unrelated_text = " ".join(generate_unique_words(rng, 100))
    docs += [(120, unrelated_text), (121, f"{unrelated_text} more")]
    expected = reference_retained_ids(docs)

    assert expected[-1] == 120 and 10 < len(expected) < 90
    assert get_retained_ids(frame(docs), block_sets=8) == expected


def test_non_clique_component_requires_linear_work(frame, monkeypatch):
    round_counts, original_tiles = [], jaccard._tiles

    def spy_tiles(members, bundles):
        round_counts.append((members.count(), original_tiles(members, bundles).count()))
        return original_tiles(members, bundles)

    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)
    assert get_retained_ids(
        frame(generate_near_duplicates([*combinations(range(16), 3)])), block_sets=16
    ) == [0]

    (member_count, probe_count), (_, remaining_count) = round_counts
    assert probe_count < 3 * member_count
    assert remaining_count == 0
