"""Align two tokenizations of a corpus for distillation and vocabulary transfer.

Byte offsets where both tokenizers end a token split a text into *groups*. The two tokens that end
a group are *linked*. Rows are shuffled by their full text, so each distinct text is tokenized and
aligned once, and its links are weighted by how often the text occurs.

In a linked pair, one token is a suffix of the other. The id pair table is therefore bounded by the
byte size of the two vocabularies, regardless of corpus size, and is safe to send to every task.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flattened,
    map_chunks,
    offsets_to_segment_ids,
    with_computed_columns,
)
from marketlake.llm.corpus import TEXT_KEY, left_join_findings
from marketlake.llm.words import to_binary_array, to_utf8_buffer
from marketlake.operators.grouping import aggregate
from marketlake.session import materialize

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNMENT_SCHEMA = """
    n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING, pairs ARRAY<BIGINT>, links ARRAY<INT>"""

# Parses the serialized ``groups`` string into an array of (a, b) structs, where each field is an array of ids.
GROUP_IDS_EXPR = """transform(array_remove(split(groups, ';'), ''), one -> named_struct(
    'a', CAST(split(split_part(one, '|', 1), ',') AS ARRAY<INT>),
    'b', CAST(split(split_part(one, '|', 2), ',') AS ARRAY<INT>)))"""


class Encoder(Protocol):
    """A tokenizer that prepends a space to every text. ``surfaces`` maps each token id to its bytes."""

    surfaces: pa.Array

    def encode(self, texts: pa.Array) -> pa.ListArray: ...


@dataclass(frozen=True)
class TokenizerAlignment:
    """The result of aligning two tokenizers on a corpus.

    Attributes:
        documents: the input rows with token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
            ``n_best`` (links whose pair is the most frequent for its B id, ties included),
            ``count_sum`` (the sum of their links' corpus-wide counts) and the ``keep`` columns.
        pairs: each linked ``a_id`` and ``b_id`` with its ``link_count`` and ``is_best`` flag.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame, a: Encoder, b: Encoder, keep: Mapping[str, str] | None = None
) -> TokenizerAlignment:
    """Tokenize each full ``text`` with ``a`` and ``b`` and align the tokens.

    ``groups`` serializes a text's ids as ``a1,a2|b1;a3|b2,b3`` and is about four times the text's
    size. ``keep`` maps column names to SQL expressions over it to store instead, such as
    ``GROUP_IDS_EXPR`` or a digest.

    A text that is null, empty, invalid UTF-8, or does not round-trip through both tokenizers gets
    zero counts and empty groups. Texts are never truncated, and aligning one takes about sixty times
    its size in memory. Duplicate rows are preserved and counted. Other columns are passed through,
    unless an output column of the same name overwrites them. Empty input gives empty output.
    """
    keep = {"groups": "groups"} if keep is None else keep
    distinct_texts = aggregate(docs, ["coalesce(text, '') AS text"], copies="count(*)")
    aligned = with_computed_columns(
        distinct_texts,
        _BatchAligner(a, b),
        _ALIGNMENT_SCHEMA,
        "try_validate_utf8(text)",
    ).selectExpr(
        f"{TEXT_KEY} AS text_key",
        "copies",
        "pairs",
        "links",
        *_COUNT_COLUMNS,
        *(f"{expression} AS {name}" for name, expression in keep.items()),
    )
    aligned = materialize(aligned, "aligned-texts")
    pairs = materialize(_count_pairs(aligned, len(b.surfaces)), "token-pairs")
    metrics = _with_link_metrics(aligned, pairs).select(
        "text_key", *_COUNT_COLUMNS, "n_best", "count_sum", *keep
    )
    return TokenizerAlignment(
        left_join_findings(docs, TEXT_KEY, metrics), pairs.drop("pair")
    )


def _count_pairs(aligned: DataFrame, b_vocab_size: int) -> DataFrame:
    """Count links per pair across the corpus. Each batch is pre-aggregated so frequent pairs don't become hot keys."""

    def sum_weighted_links(
        pairs: pa.ListArray, links: pa.ListArray, copies: pa.Array
    ) -> dict:
        weights = (
            links.flatten().to_numpy()
            * copies.to_numpy()[offsets_to_segment_ids(flattened(links)[1])]
        )
        weighted = pa.table({"pair": pairs.flatten(), "links": weights})
        totals = weighted.group_by("pair", use_threads=False).aggregate(
            [("links", "sum")]
        )
        return {
            "pair": totals["pair"].combine_chunks(),
            "links": totals["links_sum"].combine_chunks(),
        }

    partial_counts = map_chunks(
        aligned.select("pairs", "links", "copies"),
        sum_weighted_links,
        "pair BIGINT, links BIGINT",
    )
    return (
        aggregate(partial_counts, ["pair"], link_count="sum(links)")
        .selectExpr(
            "pair",
            f"int(pair DIV {b_vocab_size}) AS a_id",
            f"int(pair % {b_vocab_size}) AS b_id",
            "link_count",
        )
        .selectExpr(
            "*", "link_count = max(link_count) OVER (PARTITION BY b_id) AS is_best"
        )
    )


def _with_link_metrics(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    lookup_table = (
        pairs.select("pair", "link_count", "is_best").toArrow().sort_by("pair")
    )
    pair_keys, link_counts, is_best = (
        column.to_numpy() for column in lookup_table.columns
    )

    def compute_metrics(pairs: pa.ListArray, links: pa.ListArray) -> dict:
        indices = pair_keys.searchsorted(pairs.flatten().to_numpy())
        links, offsets = flattened(links)
        return {
            "n_best": np.diff(lengths_to_offsets(links * is_best[indices])[offsets]),
            "count_sum": np.diff(
                lengths_to_offsets(links * link_counts[indices])[offsets]
            ),
        }

    return with_computed_columns(
        aligned, compute_metrics, "n_best BIGINT, count_sum BIGINT", "pairs", "links"
    )


class _BatchAligner:
    """Aligns a batch of texts.

    Each text's distinct ``pairs`` are encoded as ``a_id * b_vocab_size + b_id``, with their counts in ``links``.
    """

    def __init__(self, a: Encoder, b: Encoder):
        self._a, self._b = a, b
        # Pre-serialize every id twice: followed by a comma, and by the delimiter that ends its side of a group.
        delimiters = ((a, ",|"), (b, ",;"))
        id_strings = [
            f"{n}{sep}"
            for encoder, seps in delimiters
            for n in range(len(encoder.surfaces))
            for sep in seps
        ]
        self._spellings = pa.array(id_strings, pa.large_binary())

    def __call__(self, texts: pa.Array) -> dict:
        a = _Tokens(self._a, self._a.encode(texts))
        b = _Tokens(self._b, self._b.encode(texts))
        round_trips = a.restores(texts) & b.restores(texts)
        if not round_trips.all():
            a, b = a.only(round_trips), b.only(round_trips)
        a_end_mask = a.ends_with(b)
        b_end_mask = b.ends_with(a)
        group_offsets = lengths_to_offsets(a_end_mask)[a.bounds]
        pair_keys = (
            np.int64(a.ids[a_end_mask]) * len(self._b.surfaces) + b.ids[b_end_mask]
        )
        return {
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": np.diff(group_offsets),
            "n_links": np.diff(group_offsets),
            "groups": self._spelled(a, b, a_end_mask, b_end_mask),
            **self._tallied(pair_keys, group_offsets),
        }

    def _spelled(
        self, a: "_Tokens", b: "_Tokens", a_end_mask: np.ndarray, b_end_mask: np.ndarray
    ) -> pa.Array:
        """Serialize each text's groups by interleaving the two sides: a group's A tokens, then its B tokens."""
        a_offsets, b_offsets = (
            np.append(0, np.flatnonzero(mask) + 1) for mask in (a_end_mask, b_end_mask)
        )
        indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        indices[
            np.arange(len(a.ids)) + np.repeat(b_offsets[:-1], np.diff(a_offsets))
        ] = (2 * a.ids + a_end_mask)
        b_indices = 2 * (len(self._a.surfaces) + b.ids) + b_end_mask
        indices[
            np.arange(len(b.ids)) + np.repeat(a_offsets[1:], np.diff(b_offsets))
        ] = b_indices
        data, offsets = to_utf8_buffer(self._spellings.take(indices))
        return pc.ascii_rtrim(
            to_binary_array(data, offsets[a.bounds + b.bounds]).cast(pa.string()), ";"
        )

    def _tallied(self, pair_keys: np.ndarray, group_offsets: np.ndarray) -> dict:
        stride = len(self._a.surfaces) * len(self._b.surfaces)
        keys, counts = np.unique(
            offsets_to_segment_ids(group_offsets) * stride + pair_keys,
            return_counts=True,
        )
        offsets = keys.searchsorted(np.arange(len(group_offsets)) * stride)
        return {
            "pairs": to_list_array(keys % stride, offsets),
            "links": to_list_array(np.int32(counts), offsets),
        }


class _Tokens:
    """One tokenizer's flattened token ids for a batch, with their byte ``offsets``."""

    def __init__(self, model: Encoder, token_ids: pa.ListArray):
        self._model = model
        self.ids, self.bounds = flattened(token_ids)
        self._data, self.offsets = to_utf8_buffer(model.surfaces.take(self.ids))

    def restores(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts whose tokens decode to a leading space plus the original text."""
        expected = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
        is_equal = pc.equal(
            to_binary_array(self._data, self.offsets[self.bounds]), expected
        )
        return is_equal.fill_null(False).to_numpy(zero_copy_only=False)

    def only(self, mask: np.ndarray) -> "_Tokens":
        """Return a copy in which texts not selected by ``mask`` have no tokens."""
        lengths = np.diff(self.bounds)
        return _Tokens(
            self._model,
            to_list_array(
                self.ids[np.repeat(mask, lengths)], lengths_to_offsets(lengths * mask)
            ),
        )

    def ends_with(self, other: "_Tokens") -> np.ndarray:
        """Return a mask of the tokens that end at the same byte offset as a token in ``other``."""
        is_end = np.zeros(other.offsets[-1] + 1, bool)
        is_end[other.offsets] = True
        return is_end[self.offsets[1:]]
