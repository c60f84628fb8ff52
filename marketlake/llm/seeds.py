"""Seed selection: choose the shingles used as join keys to match texts that share a passage.

All shingles in the corpus are counted, and only recurring ones can be seeds. As a corpus grows,
however, more and more short shingles of frequent words recur by chance. Each shingle is therefore
*extended* word by word until a chance match is unlikely in a corpus of this size (adaptive seeds:
Kielbasa, Wan, Sato, Horton and Frith, 2011). Regions in which recurring shingles span less than
half a passage are then discarded, and long runs are downsampled by hash, so that the sampling is
consistent across texts.

Exhaustive mode skips the extension and the discarding. An edit invalidates at most as many shingles
as a shingle has words, so two texts that share a passage have a known fraction of their shingles in
common. Every region of a text keeps its rarest shingles until they outnumber those that edits could
invalidate. This guarantees that both texts keep their rarest common shingles (prefix filtering:
Chaudhuri, Ganti and Kaushik, 2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
)
from marketlake.llm.words import HASH_MULTIPLIER, to_binary_array
from marketlake.operators.grouping import aggregate
from marketlake.session import materialize

MAX_SEED_WORDS = 6
MAX_EXTENDED_SEED_WORDS = 10
# Seeds are sized so that edits invalidate at most this fraction. Unextended seeds need slack to skip frequent shingles.
SPOILED_SHARE, SPOILED_SHARE_IF_GROWN = 0.65, 0.85
# A seed is extended until, assuming independent words, it would recur by chance in about one in 2^16 corpora.
SPARE_BITS = 16
# Runs of more than SHORT_RUN recurring shingles are downsampled to about one seed in THINNING.
SHORT_RUN, THINNING = 8, 4
# Number of hash slots for word counts. Collisions can only make seeds longer.
WORD_HASH_SLOTS = 1 << 18
# Approximate array size for counting shingles: first per shard of texts (``shelf``), then per hash bucket.
WORDS_PER_SHARD = 400_000
# Maximum number of rows an array is split into per shuffle, which keeps rows large at any corpus size.
FAN_OUT = 2_048

# A shingle's key is its bucket plus 32 hash bits. Collisions can only make a unique shingle appear to recur.
_COUNT_COLUMNS = ("buckets", "hashes", "counts", "shelves")
_PARTITIONED_COUNTS_SCHEMA = f"sender BIGINT, range BIGINT, {', '.join(f'{name} BINARY' for name in _COUNT_COLUMNS)}"

SEEDS_SCHEMA = "ARRAY<STRUCT<seed: BIGINT, place: INT, repeats: INT, is_spanning: BOOLEAN, stretch: INT>>"
WINDOWS_SCHEMA = "ARRAY<STRUCT<seed: BIGINT, place: INT>>"


@dataclass(frozen=True)
class PassageThresholds:
    """The minimum length and identity of a passage, and the seed parameters derived from them.

    Texts matched ``by_probes`` expose only some of their shared seeds, so a single seed is sufficient.
    """

    min_words: int
    min_identity: float
    exhaustive: bool = False
    by_probes: bool = False

    @property
    def edit_share(self) -> float:
        """Maximum edits per word, plus an epsilon so that rounding never drops an edit."""
        return 1 - self.min_identity + 1e-9

    @property
    def seed_words(self) -> int:
        max_invalid_share = SPOILED_SHARE if self.exhaustive else SPOILED_SHARE_IF_GROWN
        return max(1, min(int(max_invalid_share / self.edit_share), MAX_SEED_WORDS))

    @property
    def longest_seed(self) -> int:
        return self.seed_words if self.exhaustive else MAX_EXTENDED_SEED_WORDS

    @property
    def shingles(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.seed_words + 1

    @property
    def fewest_seeds(self) -> int:
        """Guaranteed number of common seeds between texts that share a passage: a quarter of the intact shingles."""
        intact_shingles = self.shingles - int(
            self.min_words * self.edit_share * self.seed_words
        )
        return 1 if self.by_probes else max(1, intact_shingles // 4)

    @property
    def least_chain(self) -> int:
        """Minimum number of words that a candidate pair's seeds must span to qualify for alignment."""
        return 0 if self.exhaustive or self.by_probes else self.min_words // 4

    @property
    def seeded_places(self) -> int:
        """Number of positions spanned by a minimum-length passage's seeds after worst-case downsampling at both ends."""
        return self.shingles - 2 * (SHORT_RUN - 1)

    @property
    def drift(self) -> int:
        """Maximum difference between the diagonals of a passage's seeds.

        A passage of twice the minimum length has a half that meets the same identity threshold.
        """
        return int(2 * self.min_words * self.edit_share)

    @property
    def reach(self) -> int:
        """Size in words of the window that contains the seeds needed to match a passage."""
        return 2 * self.min_words + self.drift


def select_seeds(texts: DataFrame, thresholds: PassageThresholds) -> DataFrame:
    """Return doc_id, text_no, seeds and windows for ``texts`` (doc_id, text_no, size, words as 32-bit hashes).

    Consecutive identical seeds, produced by a repeated word, are run-length encoded using ``repeats``.
    A seed ``is_spanning`` if its run of recurring shingles covers ``min_words``, which excludes short quotes.
    Seeds in the same run share a ``stretch`` id.
    ``windows`` are the candidate exact duplicates: sequences of ``min_words`` words whose shingles all recur.
    """
    num_shards = ceil((texts.selectExpr("sum(size)").first()[0] or 1) / WORDS_PER_SHARD)
    sharded = texts.selectExpr(
        f"pmod(xxhash64(text_no), {num_shards}) AS shelf",
        "doc_id",
        "text_no",
        "size",
        "words",
    )
    surprisal_weights = (
        None if thresholds.exhaustive else _compute_surprisal_weights(texts)
    )
    num_levels = max(ceil(log(num_shards, FAN_OUT)), 1)
    fan_out = ceil(num_shards ** (1 / num_levels))

    def to_shingle_keys(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * num_shards >> 32 << 32 | hashes & 0xFFFFFFFF

    def count_shingles(shard: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            to_shingle_keys(_hash_shingles(shard, thresholds, surprisal_weights)[0]),
            return_counts=True,
        )
        shard_id = shard["shelf"][0].as_py()
        return _partition_counts(
            shard_id,
            fan_out ** (num_levels - 1),
            keys >> 32,
            keys,
            counts,
            np.full(len(keys), shard_id),
        )

    def select_shard_seeds(shard: pa.Table, totals: pa.Table) -> pa.Table:
        hashes, base_hashes, offsets = _hash_shingles(
            shard, thresholds, surprisal_weights
        )
        rows = pc.index_in(
            to_shingle_keys(hashes),
            pa.array(_unpack_binary(totals["keys"], np.uint64)[0]),
        ).fill_null(-1)
        log_counts = np.append(
            _unpack_binary(totals["octaves"], np.uint8)[0], np.uint8(0)
        )[rows.to_numpy()]
        # Positions are consecutive within a text, with a gap between texts.
        positions = (
            np.arange(len(hashes)) + offsets_to_segment_ids(offsets) * thresholds.reach
        )
        recurring = np.flatnonzero(log_counts)
        if thresholds.exhaustive:
            ranks = np.where(
                log_counts > 0, 4 * log_counts + (hashes >> 32 & 3).astype(np.uint8), 0
            )
            seeds, repeats = _collapse_consecutive_duplicates(
                _select_rarest_shingles(positions, ranks, thresholds), positions, hashes
            )
        else:
            seeds, repeats = _downsample_seeds(recurring, positions, hashes, thresholds)
        run_ids, is_spanning = (
            values[recurring.searchsorted(seeds)]
            for values in _find_shingle_runs(positions[recurring], thresholds)
        )
        window_starts, window_hashes = _hash_recurring_windows(
            positions, base_hashes, recurring, thresholds
        )
        list_columns = {
            "seeds": _to_list_array(
                hashes[seeds],
                seeds,
                offsets,
                repeats=repeats,
                is_spanning=is_spanning,
                stretch=run_ids,
            ),
            "windows": _to_list_array(window_hashes, window_starts, offsets),
        }
        return pa.table(
            {"doc_id": shard["doc_id"], "text_no": shard["text_no"], **list_columns}
        )

    counts = sharded.groupBy("shelf").applyInArrow(
        count_shingles, _PARTITIONED_COUNTS_SCHEMA
    )
    for level in reversed(range(num_levels - 1)):
        counts = _repartition_counts(counts, fan_out, fan_out**level)
    totals = counts.groupBy("range").applyInArrow(
        _find_recurring_shingles, "shelf BIGINT, keys BINARY, octaves BINARY"
    )
    totals = materialize(totals, "recurring-shingles")
    cogrouped = sharded.groupBy("shelf").cogroup(totals.groupBy("shelf"))
    return cogrouped.applyInArrow(
        select_shard_seeds,
        f"doc_id BIGINT, text_no BIGINT, seeds {SEEDS_SCHEMA}, windows {WINDOWS_SCHEMA}",
    )


def _partition_counts(
    sender: int, buckets_per_range: int, *columns: np.ndarray
) -> pa.Table:
    """Pack count columns, already sorted by bucket, into one row per range of ``buckets_per_range`` buckets."""
    range_ids, sizes = np.unique(columns[0] // buckets_per_range, return_counts=True)
    packed = (
        _pack_binary(values.astype(np.uint32), lengths_to_offsets(sizes))
        for values in columns
    )
    return pa.table(
        [np.full(len(sizes), sender), range_ids.astype(np.int64), *packed],
        ["sender", "range", *_COUNT_COLUMNS],
    )


def _repartition_counts(
    counts: DataFrame, senders_per_group: int, buckets_per_range: int
) -> DataFrame:
    """Combine each range's counts across a group of senders, and repartition them into narrower ranges."""

    def split_range(group: pa.Table) -> pa.Table:
        columns = [_unpack_binary(group[name], np.uint32)[0] for name in _COUNT_COLUMNS]
        order = columns[0].argsort()
        return _partition_counts(
            group["sender"][0].as_py(),
            buckets_per_range,
            *(column[order] for column in columns),
        )

    rekeyed = counts.selectExpr(
        f"sender DIV {senders_per_group} AS sender", "range", *_COUNT_COLUMNS
    )
    return rekeyed.groupBy("sender", "range").applyInArrow(
        split_range, _PARTITIONED_COUNTS_SCHEMA
    )


def _find_recurring_shingles(bucket: pa.Table) -> pa.Table:
    """Return each shard's recurring shingles in this bucket, with the log2 of their total counts."""
    buckets, hashes, counts, shards = (
        _unpack_binary(bucket[name], np.uint32)[0] for name in _COUNT_COLUMNS
    )
    hash_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    totals = np.bincount(hash_ids, counts)[hash_ids]
    recurring = np.flatnonzero(totals > 1)
    recurring = recurring[shards[recurring].argsort(kind="stable")]
    shard_ids, sizes = np.unique(shards[recurring], return_counts=True)
    columns = buckets[recurring].astype(np.uint64) << 32 | hashes[recurring], np.log2(
        totals[recurring]
    ).astype(np.uint8)
    packed = (_pack_binary(values, lengths_to_offsets(sizes)) for values in columns)
    return pa.table([shard_ids.astype(np.int64), *packed], ["shelf", "keys", "octaves"])


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    segments = column.to_pylist()
    values = np.frombuffer(b"".join(segments), dtype)
    return (
        values,
        lengths_to_offsets(np.array([len(segment) for segment in segments], np.int64))
        // values.itemsize,
    )


def _compute_surprisal_weights(texts: DataFrame) -> np.ndarray:
    """Return the surprisal of a word in each hash slot, as a fraction of the total that a seed requires."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_HASH_SLOTS, np.int64)
        for batch in batches:
            counts += np.bincount(
                _unpack_binary(batch["words"], np.uint32)[0] % WORD_HASH_SLOTS,
                minlength=WORD_HASH_SLOTS,
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "words": counts[counts > 0]}
        )

    partial_counts = texts.select("words").mapInArrow(
        count_words, "slot BIGINT, words BIGINT"
    )
    totals = aggregate(partial_counts, ["slot"], words="sum(words)").toArrow()
    counts = np.ones(WORD_HASH_SLOTS)
    counts[totals["slot"].to_numpy()] = totals["words"].to_numpy()
    total_words = max(totals["words"].to_numpy().sum(), 1)
    return np.float32(
        np.log2(total_words / counts) / (np.log2(total_words) + SPARE_BITS)
    )


def _hash_shingles(
    shard: pa.Table, thresholds: PassageThresholds, surprisal_weights: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the extended and base hashes of every complete shingle in a shard, and the per-text offsets."""
    words, offsets = _unpack_binary(shard["words"], np.uint32)
    width = thresholds.seed_words
    base_hashes = np.zeros(len(words) - width + 1, np.uint64)
    for step in range(width):
        base_hashes += words[step : step + len(base_hashes)]
        base_hashes *= HASH_MULTIPLIER
    starts, text_idx = expand_ranges(offsets[:-1], offsets[1:] - width + 1)
    extended_hashes = base_hashes[starts]
    base_hashes = base_hashes[starts]
    if surprisal_weights is not None:
        word_weights = surprisal_weights[words % WORD_HASH_SLOTS]
        deficit = (
            1
            - sum(
                word_weights[step : len(words) - width + 1 + step]
                for step in range(width)
            )[starts]
        )
        active = np.flatnonzero(deficit > 0)
        for step in range(width, thresholds.longest_seed):
            active = active[
                (deficit[active] > 0)
                & (starts[active] + step < offsets[1:][text_idx[active]])
            ]
            extended_hashes[active] = (
                extended_hashes[active] + words[starts[active] + step]
            ) * HASH_MULTIPLIER
            deficit[active] -= word_weights[starts[active] + step]
    return (
        extended_hashes,
        base_hashes,
        lengths_to_offsets(np.diff(offsets) - width + 1),
    )


def _collapse_consecutive_duplicates(
    selected: np.ndarray, positions: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the selected shingles, returning the first index and length of each run of equal hashes."""
    is_run_start = np.ones(len(selected), bool)
    is_run_start[1:] = (np.diff(positions[selected]) > 1) | (
        np.diff(hashes[selected]) != 0
    )
    return selected[is_run_start], np.diff(
        np.flatnonzero(is_run_start), append=len(selected)
    ).astype(np.int32)


def _downsample_seeds(
    recurring: np.ndarray,
    positions: np.ndarray,
    hashes: np.ndarray,
    thresholds: PassageThresholds,
) -> tuple[np.ndarray, ...]:
    """Sample seeds from the runs of recurring shingles that span half a passage, and return them with repeat counts."""
    half_passage = thresholds.min_words // 2
    candidates = recurring[
        _compute_run_extents(positions[recurring], half_passage) + thresholds.seed_words
        > half_passage
    ]
    seeds, repeats = _collapse_consecutive_duplicates(candidates, positions, hashes)
    in_short_run = (
        _compute_run_extents(positions[candidates], 1)[candidates.searchsorted(seeds)]
        <= SHORT_RUN
    )
    is_sampled = in_short_run | (repeats > 1) | ((hashes[seeds] >> 40) % THINNING == 0)
    # Wherever sampling skips SHORT_RUN consecutive seeds, also keep the one with the minimum hash.
    cumulative_sampled = lengths_to_offsets(is_sampled)
    gap_starts = np.flatnonzero(
        cumulative_sampled[SHORT_RUN:] == cumulative_sampled[:-SHORT_RUN]
    )
    is_sampled[
        gap_starts
        + hashes[seeds[gap_starts[:, None] + np.arange(SHORT_RUN)]].argmin(axis=1)
    ] = True
    return seeds[is_sampled], repeats[is_sampled]


def _find_shingle_runs(
    positions: np.ndarray, thresholds: PassageThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return each recurring shingle's run id and whether the run spans ``min_words``, allowing gaps caused by edits."""
    max_gap = int(thresholds.min_words * thresholds.edit_share) + thresholds.seed_words
    return (
        np.cumsum(np.diff(positions, prepend=0) > max_gap, dtype=np.int32),
        _compute_run_extents(positions, max_gap) >= thresholds.shingles,
    )


def _compute_run_extents(positions: np.ndarray, max_gap: int) -> np.ndarray:
    """Return the extent of the run containing each sorted position, where steps up to ``max_gap`` continue a run."""
    run_offsets = np.append(
        np.flatnonzero(np.diff(positions, prepend=-max_gap - 1) > max_gap),
        len(positions),
    )
    return (positions[run_offsets[1:] - 1] - positions[run_offsets[:-1]] + 1)[
        offsets_to_segment_ids(run_offsets)
    ]


def _select_rarest_shingles(
    positions: np.ndarray, ranks: np.ndarray, thresholds: PassageThresholds
) -> np.ndarray:
    """Select the shingles that may be among the rarest shared by two copies of a passage. Rank 0 means unique."""
    is_selected = np.zeros(len(positions), bool)
    rank = 0
    remaining = np.flatnonzero(_in_sparse_region(positions, ranks == 0, thresholds, 0))
    while (is_higher := (remaining_ranks := ranks[remaining]) > rank).any():
        rank = remaining_ranks[is_higher].min()
        is_selected[remaining[remaining_ranks == rank]] = True
        remaining = remaining[
            _in_sparse_region(
                positions[remaining],
                remaining_ranks <= rank,
                thresholds,
                thresholds.fewest_seeds - 1,
            )
        ]
    return np.flatnonzero(is_selected)


def _in_sparse_region(
    positions: np.ndarray,
    is_rare: np.ndarray,
    thresholds: PassageThresholds,
    slack: int,
) -> np.ndarray:
    """Flag shingles in regions of at least ``min_words`` words where edits could invalidate all but ``slack`` rare shingles."""
    width = thresholds.shingles
    invalid_share = thresholds.seed_words * thresholds.edit_share
    if len(positions) < width:
        return np.zeros(len(positions), bool)
    deltas = is_rare - invalid_share
    # Penalise gaps in the positions heavily enough that no region can span one.
    prefix_sums = np.cumsum(deltas) + np.cumsum(np.diff(positions, prepend=0) > 1) * (
        len(positions) + thresholds.min_words
    )
    suffix_min = np.minimum.accumulate(prefix_sums[::-1])[::-1]
    prefix_max = np.maximum.accumulate(prefix_sums - deltas)
    excess = suffix_min[width - 1 :] - prefix_max[: 1 - width]
    cumulative_starts = np.cumsum(
        np.pad(
            excess <= invalid_share * (thresholds.seed_words - 1) + slack + 1e-3,
            (width, width - 1),
        )
    )
    return cumulative_starts[width:] > cumulative_starts[:-width]


def _hash_recurring_windows(
    positions: np.ndarray,
    hashes: np.ndarray,
    recurring: np.ndarray,
    thresholds: PassageThresholds,
) -> tuple[np.ndarray, ...]:
    """Return the start index and hash of each window of ``min_words`` words whose shingles all recur."""
    # The last few shingles may have been extended past the end of the window, so they need not recur.
    last_offset = thresholds.shingles - 1
    last_contained = thresholds.min_words - thresholds.longest_seed
    starts = recurring[:-last_contained][
        positions[recurring[last_contained:]] - positions[recurring[:-last_contained]]
        == last_contained
    ]
    starts = starts[
        positions[np.minimum(starts + last_offset, len(positions) - 1)]
        - positions[starts]
        == last_offset
    ]
    window_hashes = np.zeros(len(starts), np.uint64)
    for step in (*range(0, last_offset, thresholds.seed_words), last_offset):
        window_hashes = (
            window_hashes ^ window_hashes >> 32
        ) * HASH_MULTIPLIER + hashes[starts + step]
    return starts, window_hashes


def _to_list_array(
    hashes: np.ndarray,
    selected: np.ndarray,
    text_offsets: np.ndarray,
    **fields: np.ndarray,
) -> pa.ListArray:
    """Build one list per text of the selected shingles' hashes, positions within the text and extra ``fields``."""
    offsets = np.searchsorted(selected, text_offsets)
    positions = (selected - text_offsets[offsets_to_segment_ids(offsets)]).astype(
        np.int32
    )
    fields = {"seed": hashes.view(np.int64), "place": positions, **fields}
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
    )
