import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from marketlake.errors import ConfigurationError
from marketlake.llm import pieces, queries
from tests.llm.texts import EDGE_CASE_TEXTS, collect_multiset, sha256


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / queries.PIECE_MODEL_FILE


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model(model_file):
    return pieces.load_model(model_file)


def test_query_matches_sentencepiece(spark, corpus_dir, corpus, library):
    expected = Counter()
    for doc in corpus("documents"):
        ids = library.encode(doc["text"] or "")
        expected[
            doc["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids)),
        ] += 1
    result = queries.piece_round_trip(spark, corpus_dir)
    assert collect_multiset(result, *result.columns) == expected


def test_encode_matches_sentencepiece_on_random_piece_sequences(model, library):
    rng = random.Random(1)
    vocabulary = [
        library.id_to_piece(token_id) for token_id in range(259, library.vocab_size())
    ]
    repeats = [
        " ",
        "  ",
        "▁",
        "a",
        "aa",
        "-",
        "=",
        "*",
        ".",
        "\n",
        "\r",
        "\U0001fae0",
        "e",
        "re",
    ]
    texts = [
        "".join(rng.choices(pool, k=rng.randrange(120)))
        for pool in (vocabulary, repeats)
        for _ in range(500)
    ]
    texts += [text.replace("▁", "").replace(" ", "") for text in texts[::5]] + [
        " " * n + "a" for n in range(130)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encodes_text_without_spaces_without_heap_fallback(model, library, monkeypatch):
    texts = [
        "漢字だけの文章には空白がありません。" * 2_000,
        "https://example.org/a-long/path?x=12345&" * 500,
    ]
    monkeypatch.setattr(model, "_merge_by_heap", None)
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(2)
    pool = [
        0,
        1,
        2,
        259,
        264,
        28705,
        *(3 + byte for byte in b" a\xc3\xa9\xe2\x96\x81\xf0\x9f\xed\xa0\x80\xff"),
    ]
    id_lists = [rng.choices(pool, k=rng.randrange(7)) for _ in range(20_000)]
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


def test_edge_case_texts_round_trip_with_conflicting_column_names(frame, model):
    rows = [(text, "x", 1) for text in EDGE_CASE_TEXTS * 2]
    docs = frame(rows, "text STRING, TOKEN_IDS STRING, `a.b` INT")
    result = pieces.decode(pieces.encode(docs, model), model)
    assert result.columns == ["text", "a.b", "token_ids", "decoded"]
    assert collect_multiset(result, "text", "decoded") == Counter(
        (text, (text or "").replace("▁", " ")) for text, *_ in rows
    )


def test_handles_empty_input_and_nulls(frame, model):
    assert pieces.encode(frame([]), model).collect() == []
    assert pieces.encode(frame([(1, None)]), model).first().token_ids == []
    assert (
        pieces.decode(frame([(None,)], "token_ids ARRAY<INT>"), model).first().decoded
        == ""
    )


def test_rejects_non_bpe_model(model_file, tmp_path):
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ConfigurationError, match="BPE"):
        pieces.load_model(tmp_path / "other.model")
