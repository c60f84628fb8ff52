"""Set similarity join within one bounded tile of sets, optimized using set relations.

Index-level and answer-level skipping follow Wang, Qin, Lin, Zhang and Chang, "Leveraging Set
Relations in Exact Set Similarity Join" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from marketlake.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)


@dataclass
class TokenSets:
    """Token sets sorted by ascending size. ``tokens`` holds each set's small integer ids in one global order.

    Tokens unique to one set count towards ``sizes`` but are not stored; they would sort first.
    """

    sizes: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens[self.bounds[number] : self.bounds[number + 1]]


def min_required_overlap(threshold: Fraction, size, other_size):
    """Return the minimum overlap that sets of these sizes need to reach the Jaccard threshold."""
    return -(
        -(size + other_size)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


class SkipIndex:
    """Inverted index of prefix tokens, with posting lists split into blocks by set size and sorted by position.

    All entries in a block require the same overlap, so once an entry fails the position filter the
    remaining ones fail too, and the probe skips to the next block.
    """

    def __init__(self, sets: TokenSets, threshold: Fraction):
        self.sets, self.threshold = sets, threshold
        self.stride = int(sets.sizes.max()) + 1
        set_ids = offsets_to_segment_ids(sets.bounds)
        sizes = sets.sizes[set_ids]
        remaining = sets.bounds[1:][set_ids] - np.arange(len(set_ids))
        in_prefix = remaining >= min_required_overlap(threshold, sizes, sizes)
        block_keys = (sets.tokens * self.stride + sizes)[in_prefix]
        positions = (sizes - remaining)[in_prefix]
        order = np.lexsort((positions, block_keys))
        self.block_keys, self.block_starts, block_ids = np.unique(
            block_keys[order], return_index=True, return_inverse=True
        )
        self.entry_keys = block_ids * self.stride + positions[order]
        self.holders = set_ids[in_prefix][order]

    def candidates(
        self, number: int, prefix_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate sets no larger than set ``number``, and the first prefix position that matched each."""
        tokens = self.sets[number]
        size = self.sets.sizes[number]
        numer = self.threshold.numerator
        denom = self.threshold.denominator
        token_keys = tokens[:prefix_length] * self.stride
        remaining = len(tokens) - np.arange(prefix_length)
        min_size = -(-size * numer // denom)
        max_sizes = np.minimum(size, remaining * (numer + denom) // numer - size)
        blocks, prefix_positions = expand_ranges(
            self.block_keys.searchsorted(token_keys + min_size),
            self.block_keys.searchsorted(token_keys + max_sizes, "right"),
        )
        block_sizes = self.block_keys[blocks] % self.stride
        max_positions = block_sizes - min_required_overlap(
            self.threshold, size, block_sizes
        )
        stops = self.entry_keys.searchsorted(
            blocks * self.stride + max_positions, "right"
        )
        entries, entry_blocks = expand_ranges(self.block_starts[blocks], stops)
        candidate_ids, first_indices = np.unique(
            self.holders[entries], return_index=True
        )
        return candidate_ids, prefix_positions[entry_blocks[first_indices]]


class IncrementalOverlapCounter:
    """Computes a set's overlap with every set in the tile by updating the previous query's counts.

    Only the posting lists of tokens that differ between the two queries are read. Near-duplicates
    are processed consecutively, so this is much cheaper than recounting from scratch.
    """

    def __init__(self, sets: TokenSets):
        self.sets = sets
        self.holders = offsets_to_segment_ids(sets.bounds)[np.argsort(sets.tokens)]
        self.lists = lengths_to_offsets(np.bincount(sets.tokens))
        self.base = sets.tokens[:0]
        self.counts = np.zeros(len(sets.sizes), np.int64)

    def of(self, number: int) -> np.ndarray:
        tokens = self.sets[number]
        added = tokens[~np.isin(tokens, self.base, kind="table")]
        removed = self.base[~np.isin(self.base, tokens, kind="table")]
        if len(added) + len(removed) < len(tokens):
            self.counts = self.counts + self._count(added) - self._count(removed)
        else:
            self.counts = self._count(tokens)
        self.base = tokens
        return self.counts

    def _count(self, tokens: np.ndarray) -> np.ndarray:
        entries, _ = expand_ranges(self.lists[tokens], self.lists[tokens + 1])
        return np.bincount(self.holders[entries], minlength=len(self.counts))


def join_tile(
    sets: TokenSets,
    ownership_masks: list[np.ndarray],
    sides: np.ndarray | None,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each set that matches earlier sets, along with the indices of those sets.

    ``ownership_masks`` marks the tokens in each set's prefix whose posting lists this tile owns. A
    pair is assigned to the posting list of its first common token, so exactly one tile emits it. If
    ``sides`` is given, only sets from different sides are compared.
    """
    index = SkipIndex(sets, threshold)
    overlap_counter = IncrementalOverlapCounter(sets)
    for set_id in range(1, len(sets.sizes)):
        candidate_ids, prefix_positions = index.candidates(
            set_id, len(ownership_masks[set_id])
        )
        candidate_ids = candidate_ids[
            (candidate_ids < set_id) & ownership_masks[set_id][prefix_positions]
        ]
        if sides is not None:
            candidate_ids = candidate_ids[sides[candidate_ids] != sides[set_id]]
        if len(candidate_ids):
            min_overlaps = min_required_overlap(
                threshold, sets.sizes[set_id], sets.sizes[candidate_ids]
            )
            matched_ids = candidate_ids[
                overlap_counter.of(set_id)[candidate_ids] >= min_overlaps
            ]
            if len(matched_ids):
                yield set_id, matched_ids
