"""Detect and remove benchmark text in training documents.

The benchmark items are compiled into a suffix automaton that is serialized with the tasks, so each
document is scanned once, without a shuffle.

Larger benchmarks are hash-partitioned into shards, whose automata are built on the executors. A
document is routed only to the shards with which it shares an n-gram hash, so the corpus is read three
times regardless of benchmark size, and the items are never collected to the driver.
"""

from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.errors import ConfigurationError
from marketlake.llm.automaton import UNKNOWN_WORD_ID, SuffixAutomaton
from marketlake.llm.batches import (
    map_chunks,
    offsets_to_segment_ids,
    with_computed_columns,
)
from marketlake.llm.corpus import TEXT_KEY, left_join_findings, pack_rows, unpack_rows
from marketlake.llm.spans import replace_spans
from marketlake.llm.words import (
    ALPHANUMERIC,
    HASH_MULTIPLIER,
    merge_overlapping_spans,
    split_words,
)
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.session import materialize

SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
FINDINGS_SCHEMA = f"""
    n_words BIGINT, n_hit BIGINT, longest_match BIGINT, item_ids ARRAY<STRING>, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}"""

# Item text per shard. An automaton built from this much text uses about 150 MB.
SHARD_BYTES = 1 << 20
# Approximate amount of document text scanned per build of a shard's automaton.
SCAN_BYTES = 32 << 20
# A Bloom filter of 2^20 64-bit words drops most corpus n-grams before the join.
BLOOM_FILTER_BITS = 20

_SHARD_FINDINGS_SCHEMA = f"text_key BINARY, longest_match BIGINT, item_ids ARRAY<STRING>, word_spans {SPANS_TYPE}"


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Annotate ``docs`` (text) with their matches against the benchmark ``items`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is
    a hit if it is part of a match of at least ``window`` words, or of one that covers a whole item.
    Adds ``n_words``, ``n_hit``, ``longest_match`` (the longest such match, in words), the sorted
    matching ``item_ids``, and the hit ranges as ``word_spans`` (words) and ``spans`` (code points).

    Items totalling more than ``shard_bytes`` are sharded across several automata, with the same
    result. Texts are never truncated, and scan time and memory are linear in their length.

    Null text has no words. Items without words match nothing, duplicate items count once, and an item
    with a null ID produces hits but is not listed. Rows are evaluated independently, so duplicate rows
    get equal results and empty input gives empty output. Existing columns with the output names are replaced.
    """
    if window < 1:
        raise ConfigurationError("a window needs at least one word")

    items = items.selectExpr("string(item_id) AS item_id", "text").distinct()
    num_shards = ceil(
        (
            items.selectExpr(
                "sum(octet_length(concat_ws(' ', item_id, text)))"
            ).first()[0]
            or 1
        )
        / shard_bytes
    )
    if num_shards == 1:
        return with_computed_columns(
            docs,
            partial(_scan_texts, *_build_automaton(items.toArrow(), window)),
            FINDINGS_SCHEMA,
            "text",
        )
    items = materialize(
        items.selectExpr("*", f"pmod(xxhash64(item_id, text), {num_shards}) AS shard"),
        "sharded-items",
    )
    findings = _scan_in_shards(
        _route_to_shards(
            docs.selectExpr(f"{TEXT_KEY} AS text_key", "text"), items, window
        ),
        items,
        window,
    )
    empty_matcher = _build_automaton(items.limit(0).toArrow(), window)
    prior_findings_expr = "struct(longest_match, item_ids, word_spans)"
    return with_computed_columns(
        left_join_findings(docs, TEXT_KEY, findings),
        partial(_scan_texts, *empty_matcher),
        FINDINGS_SCHEMA,
        "text",
        prior_findings_expr,
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    max_hit_share: float = 0.5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every span reported by ``find_contamination`` from the text of ``docs``.

    A document is dropped if more than ``max_hit_share`` of its words are hits. Removing a span can
    create a new match from the surrounding words, so edited documents are rescanned until they are
    clean. Other rows, including those with null text, and all other columns are unchanged.
    """
    clean_dfs = []
    while True:
        scanned = find_contamination(
            pack_rows(docs, "text"), items, window, shard_bytes
        )
        scanned = materialize(
            scanned.select("row", "n_words", "n_hit", "spans"), "scanned-documents"
        )
        clean_dfs.append(unpack_rows(scanned.where("n_hit = 0")))
        docs_to_edit = scanned.where(
            f"n_hit > 0 AND n_hit <= {max_hit_share} * n_words"
        )
        if docs_to_edit.isEmpty():
            return union_all(clean_dfs)
        docs = unpack_rows(docs_to_edit, replace_spans("row.text", "spans", "''"))


def _route_to_shards(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct text and shard that have an n-gram hash in common."""

    def hash_item_ngrams(batch: pa.Array, shards: pa.Array) -> dict:
        words = split_words(batch, ALPHANUMERIC)
        item_indices = offsets_to_segment_ids(words.bounds)
        window_sizes = np.minimum(np.diff(words.bounds), window)[item_indices]
        hashes = np.zeros(len(item_indices), np.int64)
        for size in np.unique(window_sizes):
            hashes[window_sizes == size] = words.shingles(size)[window_sizes == size]
        is_complete = words.remaining() >= window_sizes
        slots, bitmasks = _bloom_filter_positions(hashes[is_complete])
        return dict(
            hash=hashes[is_complete],
            size=window_sizes[is_complete],
            shard=shards.take(item_indices[is_complete]),
            slot=slots,
            bits=bitmasks,
        )

    def find_candidate_ngrams(text_keys: pa.Array, batch: pa.Array) -> dict:
        words = split_words(batch, ALPHANUMERIC)
        hashes = np.concatenate(
            [np.zeros(0, np.int64), *map(words.shingles, ngram_sizes)]
        )
        slots, bitmasks = _bloom_filter_positions(hashes)
        candidates = np.flatnonzero(bloom_filter[slots] & bitmasks == bitmasks)
        return {
            "text_key": text_keys.take(
                np.tile(offsets_to_segment_ids(words.bounds), len(ngram_sizes))[
                    candidates
                ]
            ),
            "hash": hashes[candidates],
        }

    schema = "hash BIGINT, size BIGINT, shard BIGINT, slot BIGINT, bits BIGINT"
    item_ngrams = materialize(
        map_chunks(items.select("text", "shard"), hash_item_ngrams, schema),
        "item-windows",
    )
    ngram_sizes = [size for (size,) in item_ngrams.select("size").distinct().collect()]
    slot_masks = aggregate(item_ngrams, ["slot"], bits="bit_or(bits)").toArrow()
    bloom_filter = np.zeros(1 << BLOOM_FILTER_BITS, np.int64)
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    candidate_ngrams = map_chunks(
        texts, find_candidate_ngrams, "text_key BINARY, hash BIGINT"
    ).distinct()
    routes = (
        candidate_ngrams.join(item_ngrams.select("hash", "shard").distinct(), "hash")
        .select("text_key", "shard")
        .distinct()
    )
    routes = materialize(routes, "routes")
    candidate_texts = texts.join(routes, "text_key", "semi").dropDuplicates(
        ["text_key"]
    )
    return materialize(candidate_texts, "suspect-texts").join(routes, "text_key")


def _bloom_filter_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index in the Bloom filter and the mask of its three bits in that word."""
    mixed = hashes.view(np.uint64) * HASH_MULTIPLIER
    one = np.uint64(1)
    bitmasks = (
        one << (mixed >> 26 & 63)
        | one << (mixed >> 32 & 63)
        | one << (mixed >> 38 & 63)
    )
    return (mixed >> 64 - BLOOM_FILTER_BITS).view(np.int64), bitmasks.view(np.int64)


def _scan_in_shards(
    routed_texts: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Scan each text against its shards and merge the findings. Hot shards are salted to limit skew."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SHARD_FINDINGS_SCHEMA))

    def scan_group(texts: pa.Table, shard_items: pa.Table) -> pa.Table:
        matcher = _build_automaton(shard_items, window)
        result_batches = []
        for batch in texts.to_batches(max_chunksize=256):
            findings = _scan_texts(*matcher, batch["text"]) | {
                "text_key": batch["text_key"]
            }
            result_batches.append(pa.RecordBatch.from_pydict(findings, arrow_schema))
        return pa.Table.from_batches(result_batches, arrow_schema)

    salt_counts = aggregate(
        routed_texts, ["shard"], parts=f"sum(octet_length(text)) DIV {SCAN_BYTES} + 1"
    ).hint("rebalance")
    salted_key_expr = "array(shard, pmod(xxhash64(text_key), parts)) AS part"
    salted_texts = routed_texts.join(salt_counts, "shard").selectExpr(
        salted_key_expr, "text_key", "text"
    )
    replicated_items = items.join(salt_counts, "shard").selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS number"
    )
    replicated_items = replicated_items.selectExpr(
        "array(shard, number) AS part", "item_id", "text"
    )
    return aggregate(
        salted_texts.groupBy("part")
        .cogroup(replicated_items.groupBy("part"))
        .applyInArrow(scan_group, _SHARD_FINDINGS_SCHEMA),
        ["text_key"],
        longest_match="max(longest_match)",
        item_ids="flatten(collect_list(item_ids))",
        word_spans="flatten(collect_list(word_spans))",
    )


def _build_automaton(items: pa.Table, window: int) -> tuple[pa.Array, SuffixAutomaton]:
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    sequences = (
        words.codes[start:end].tolist() for start, end in pairwise(words.bounds)
    )
    return words.vocabulary, SuffixAutomaton(
        list(zip(items["item_id"].to_pylist(), sequences, strict=True)), window
    )


def _scan_texts(
    vocabulary: pa.Array,
    automaton: SuffixAutomaton,
    texts: pa.Array,
    earlier: pa.Array | None = None,
) -> dict:
    words = split_words(texts, ALPHANUMERIC)
    word_ids = (
        pc.index_in(words.vocabulary, vocabulary)
        .fill_null(UNKNOWN_WORD_ID)
        .to_numpy()[words.codes]
    )
    findings = {
        name: []
        for name in ("n_hit", "longest_match", "item_ids", "word_spans", "spans")
    }
    for row_idx, (row_start, row_end) in enumerate(pairwise(words.bounds)):
        longest_match, spans, item_ids = automaton.scan(
            word_ids[row_start:row_end].tolist()
        )
        if longest_match < automaton.window:
            longest_match = max((end - start for start, end in spans), default=0)
        if (
            earlier is not None
            and (prior_findings := earlier[row_idx].as_py())["word_spans"]
        ):
            longest_match = max(longest_match, prior_findings["longest_match"])
            spans += [
                (span["start"], span["end"]) for span in prior_findings["word_spans"]
            ]
            item_ids.update(prior_findings["item_ids"])
        spans = merge_overlapping_spans(spans)
        findings["n_hit"].append(sum(end - start for start, end in spans))
        findings["longest_match"].append(longest_match)
        findings["item_ids"].append(sorted(item_ids))
        findings["word_spans"].append(spans)
        findings["spans"].append(
            spans
            and words.character_spans(
                row_idx, texts[row_idx].as_buffer().to_pybytes(), spans
            )
        )
    return {"n_words": np.diff(words.bounds), **findings}
