"""Test token alignment against a token-by-token reference built on tokenizers and sentencepiece."""

import os
import random
import subprocess
import sys
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark import cloudpickle
from tokenizers import Tokenizer

from marketlake.errors import ConfigurationError
from marketlake.llm import byte_tokens, queries
from marketlake.llm.token_alignment import GROUP_IDS_EXPR, align_tokenizers
from marketlake.llm.token_transfer import transfer_embeddings, build_vocabulary_map
from tests.llm.texts import EDGE_CASE_TEXTS, collect_multiset, sha256

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@pytest.fixture(scope="module")
def models():
    return queries.load_byte_model(), queries.load_piece_model()


@cache
def libraries():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    byte_tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.BYTE_MODEL_FILE))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECE_MODEL_FILE)
    )


@cache
def a_bytes(number: int) -> bytes:
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    code_points = map(ord, libraries()[0].id_to_token(number))
    return bytes(
        remapped_bytes[code_point - 256] if code_point > 255 else code_point
        for code_point in code_points
    )


@cache
def b_bytes(number: int) -> bytes:
    piece = libraries()[1].id_to_piece(number)
    return (
        bytes([int(piece[3:5], 16)])
        if libraries()[1].is_byte(number)
        else piece.replace("▁", " ").encode()
    )


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    a_ids = libraries()[0].encode(" " + text, add_special_tokens=False).ids
    b_ids = libraries()[1].encode(text)
    token_bytes = [list(map(a_bytes, a_ids)), list(map(b_bytes, b_ids))]
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return []
    a_ends, b_ends = (
        {end: n + 1 for n, end in enumerate(accumulate(map(len, tokens)))}
        for tokens in token_bytes
    )
    boundaries = [
        (0, 0),
        *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
    ]
    return [
        (a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in zip(boundaries, boundaries[1:])
    ]


def reference_alignment(docs: list[tuple]) -> tuple[list[tuple], Counter]:
    groups_per_doc = [reference_groups(text) for _, text in docs]
    link_counts = Counter(
        (a[-1], b[-1]) for groups in groups_per_doc for a, b in groups
    )
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    rows = []
    for (doc_id, _), groups in zip(docs, groups_per_doc):
        links = [(a[-1], b[-1]) for a, b in groups]
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
        )
        serialized_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        n_best = sum(link_counts[link] == max_counts[link[1]] for link in links)
        rows.append(
            (
                doc_id,
                *sizes,
                n_best,
                sum(link_counts[link] for link in links),
                serialized_groups,
            )
        )
    return rows, link_counts


def test_alignment_matches_reference_on_corpus(spark, corpus_dir, corpus):
    rows, _ = reference_alignment(
        [(doc["doc_id"], doc["text"]) for doc in corpus("documents")]
    )
    expected = Counter((*row[:-1], row[-1] and sha256(row[-1])) for row in rows)
    assert (
        collect_multiset(
            queries.tokenizer_alignment(spark, corpus_dir),
            "doc_id",
            *METRIC_COLUMNS,
            "groups_sha256",
        )
        == expected
    )


def test_counts_duplicate_documents_and_treats_tied_links_as_best(frame, models):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> stays text",
        "12 32",
        *["the same old story"] * 40,
    ]
    docs = [*enumerate(texts), (0, "12 32"), (None, None)]
    expected_rows, expected_counts = reference_alignment(docs)
    alignment = align_tokenizers(frame(docs), *models)

    assert collect_multiset(
        alignment.documents, "doc_id", *METRIC_COLUMNS, "groups"
    ) == Counter(expected_rows)
    assert {
        (row.a_id, row.b_id): row.link_count for row in alignment.pairs.collect()
    } == expected_counts
    assert collect_multiset(
        alignment.documents.filter("text = '12 32'"), "n_links", "n_best"
    ) == {(2, 2): 2}


def test_maps_token_ids_and_transfers_embeddings_by_link_count(frame, models, corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in corpus("documents")[:30]]
    links_by_b_id = defaultdict(dict)
    for (a_id, b_id), count in reference_alignment(docs)[1].items():
        links_by_b_id[b_id][a_id] = count
    pairs_df = align_tokenizers(frame(docs), *models).pairs

    assert {row.b_id: row[1:] for row in build_vocabulary_map(pairs_df).collect()} == {
        b_id: (
            max(sorted(links), key=links.get),
            max(links.values()) / sum(links.values()),
            sum(links.values()),
        )
        for b_id, links in links_by_b_id.items()
    }

    embeddings = [
        (a_id, [1.0, float(a_id)] if a_id % 3 else None)
        for a_id in range(len(models[0].surfaces))
    ]
    result_df = transfer_embeddings(
        pairs_df, frame(embeddings + embeddings[::2], "a_id INT, vector ARRAY<FLOAT>")
    )
    embedded_links = {
        b_id: {a_id: n for a_id, n in links.items() if a_id % 3}
        for b_id, links in links_by_b_id.items()
    }
    assert dict(result_df.collect()) == {
        b_id: pytest.approx(
            [1, sum(a_id * n for a_id, n in links.items()) / sum(links.values())]
        )
        for b_id, links in embedded_links.items()
        if links
    }
    assert transfer_embeddings(
        pairs_df, frame([], "a_id INT, vector ARRAY<FLOAT>")
    ).isEmpty()


def test_per_word_encoding_matches_full_text_encoding(models):
    rng = random.Random(5)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x1f",
        "'",
        "'s",
        "a",
        "é",
        "7",
        "!",
        "漢",
        "😀",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(5_000)]
    expected = [
        libraries()[0].encode(" " + text, add_special_tokens=False).ids
        for text in texts
    ]
    assert models[0].encode(pa.array(texts)).to_pylist() == expected


def test_aligns_long_text_without_truncation(frame, models):
    (row,) = align_tokenizers(
        frame([(1, "ab 1234 " * 375_000 + "end")]), *models, keep={}
    ).documents.collect()
    assert row.n_groups == len(reference_groups("ab 1234")) * 375_000 + 1


def test_returns_groups_as_token_ids_and_overwrites_colliding_columns(frame, models):
    df = frame(
        [("unbelievable 2024", "x", 1, "y")],
        "text STRING, n_a STRING, copies INT, `text.key` STRING",
    )
    (row,) = align_tokenizers(
        df, *models, keep={"ids": GROUP_IDS_EXPR}
    ).documents.collect()
    assert [(group.a, group.b) for group in row.ids] == reference_groups(row.text)
    assert (row.n_a, row.copies, row["text.key"]) == (
        sum(len(group.a) for group in row.ids),
        1,
        "y",
    )


def test_handles_invalid_utf8_and_empty_input(spark, frame, models):
    invalid_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert collect_multiset(
        align_tokenizers(invalid_df, *models).documents, *METRIC_COLUMNS, "groups"
    ) == {(0, 0, 0, 0, 0, 0, ""): 1}
    assert align_tokenizers(frame([]), *models).documents.isEmpty()


def test_tokenizers_unpickle_without_marketlake_installed(models, tmp_path):
    script = "import pickle, sys; sys.modules['marketlake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(models),
        cwd=tmp_path,
        check=True,
    )


def test_rejects_tokenizer_that_modifies_input():
    with pytest.raises(ConfigurationError, match="byte-level"):
        byte_tokens.load_model(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
