"""Check that every operator processes texts of three million characters without truncating them."""

import random

import pytest

from marketlake.llm import pieces, queries
from marketlake.llm.credentials import find_secrets
from marketlake.llm.decontamination import find_contamination
from marketlake.llm.jaccard import cluster_near_duplicates
from marketlake.llm.licenses import scan_licenses
from marketlake.llm.passages import remove_repeated_passages
from marketlake.llm.quality import compute_text_statistics
from marketlake.session import materialize
from tests.llm.texts import collect_multiset, generate_unique_words

WORD_COUNT = 333_334
# The token is a fake credential used only for testing.
TEXT_SUFFIX = "under the MIT License token=abcdefgh"


@pytest.fixture(scope="module")
def docs(frame):
    """Return two long documents that differ only in their first word."""
    body = " ".join(
        [*generate_unique_words(random.Random(1), WORD_COUNT - 6), TEXT_SUFFIX]
    )
    return materialize(frame([(1, f"one {body}"), (2, f"two {body}")]), "long-texts")


def test_statistics_and_scans_cover_full_text(frame, docs):
    assert collect_multiset(
        compute_text_statistics(docs), "n_words", "n_repeat_words"
    ) == {(WORD_COUNT, 0): 2}
    assert find_secrets(docs).filter("spans[0].end = length(text)").count() == 2
    assert scan_licenses(docs).filter("notices[0].label = 'mit'").count() == 2
    assert collect_multiset(
        find_contamination(docs, frame([(1, TEXT_SUFFIX)], "item_id INT, text STRING")),
        "n_hit",
    ) == {(6,): 2}


def test_tokenization_round_trips(docs):
    model = queries.load_piece_model()
    assert (
        pieces.decode(pieces.encode(docs, model), model)
        .filter("decoded = text")
        .count()
        == 2
    )


def test_clusters_near_duplicates_and_removes_repeated_passages(docs):
    assert collect_multiset(cluster_near_duplicates(docs), "component_id") == {(1,): 2}
    assert collect_multiset(
        remove_repeated_passages(docs), "doc_id", "n_removed_words"
    ) == {(1, 0): 1, (2, WORD_COUNT - 1): 1}
