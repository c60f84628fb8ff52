"""Collinear chaining of seed matches between two texts, and word-level alignment of the chains."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Penalty for each word a chain skips in either text. A matched word scores 1.
GAP_PENALTY = 0.2

# An alignment can skip this many words in each text, or the edit budget of a minimum-length passage if larger.
MAX_EDIT_LENGTH = 8
# Shorter runs of matching words may be coincidental.
MIN_MATCH_AFTER_EDIT = 3


class Match(NamedTuple):
    """A run of ``length`` words at ``start`` in the text, aligned with ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """Two aligned word spans. ``identity`` is the fraction of the longer span that matches."""

    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, slots: int, least):
        self.nodes = [least] * (slots + 1)

    def offer(self, slot: int, value) -> None:
        node = slot + 1
        while node < len(self.nodes):
            self.nodes[node] = max(self.nodes[node], value)
            node += node & -node

    def among_first(self, slots: int):
        max_value = self.nodes[0]
        while slots:
            max_value = max(max_value, self.nodes[slots])
            slots &= slots - 1
        return max_value


def compute_chain_scores(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each match, and the index of that match's predecessor.

    ``matches`` must be sorted by start. The gap cost is linear, so it separates into one term for the
    earlier match's end and one for the later match's start. A sweep over the text with a prefix maximum
    over the source then runs in O(n log n) (Abouelhoda and Ohlebusch, "Chaining algorithms", 2005).
    """
    source_ends = sorted({match.source_end for match in matches})
    prefix_max = PrefixMaxTree(len(source_ends), (0.0, -1))
    pending = sorted(
        range(len(matches)), key=lambda index: matches[index].end, reverse=True
    )
    scores, predecessors = [], []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            index = pending.pop()
            candidate = matches[index]
            adjusted_score = scores[index] + GAP_PENALTY * (
                candidate.end + candidate.source_end
            )
            prefix_max.offer(
                bisect_left(source_ends, candidate.source_end), (adjusted_score, index)
            )
        adjusted_score, index = prefix_max.among_first(
            bisect_right(source_ends, match.source_start)
        )
        gain = adjusted_score - GAP_PENALTY * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def find_chains(matches: Sequence[Match], min_span: int = 0) -> Iterator[list[Match]]:
    """Yield disjoint chains that span at least ``min_span`` words, highest score first."""
    scores, predecessors = compute_chain_scores(matches)
    visited = {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain and chain[0].end - chain[-1].start >= min_span:
            yield chain[::-1]


def find_passages(
    words: list[int],
    source: list[int],
    matches: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> list[Passage]:
    """Return the aligned passages along every chain, however short. ``matches`` must be sorted by start."""

    def score_run(run: Match) -> int:
        # A word that is unique in both texts is as unlikely to match by chance as several frequent words.
        run_words = words[run.start : run.end]
        return sum(
            MIN_MATCH_AFTER_EDIT if words.count(word) == source.count(word) == 1 else 1
            for word in run_words
        )

    passages, max_edit = [], _max_edit_length(min_words, min_identity)
    for chain in find_chains(matches) if len(matches) > 1 else [matches]:
        if not any(
            passage.start <= chain[0].start and chain[-1].end <= passage.end
            for passage in passages
        ):
            passages += split_into_passages(
                align_chain(words, source, chain, max_edit),
                min_words,
                min_identity,
                score_run,
            )
    return passages


def _max_edit_length(min_words: int, min_identity: float) -> int:
    return max(MAX_EDIT_LENGTH, round(min_words * (1 - min_identity)))


def align_chain(
    words: list[int],
    source: list[int],
    chain: Iterable[Match],
    max_edit: int = MAX_EDIT_LENGTH,
) -> list[Match]:
    """Return the runs of matching words along a chain, extended in both directions across small edits.

    Where the alignment breaks and restarts, the short runs on either side may overlap.
    """
    reversed_words = words[::-1]
    reversed_source = source[::-1]
    size, source_size = len(words), len(source)
    runs, end, source_end = [], 0, 0
    for start, source_start, length in chain:
        overlap = max(end - start, source_end - source_start, 0)
        if overlap >= length:
            continue
        start = start + overlap
        source_start = source_start + overlap
        reversed_bounds = (size - start, source_size - source_start), (
            size - end,
            source_size - source_end,
        )
        backward_runs = _extend_alignment(
            reversed_words, reversed_source, *reversed_bounds, max_edit
        )
        runs += [
            Match(size - run.end, source_size - run.source_end, run.length)
            for run in reversed(backward_runs)
        ]
        for run in _extend_alignment(
            words, source, (start, source_start), (size, source_size), max_edit
        ):
            runs.append(run)
            if run.length >= min(MIN_MATCH_AFTER_EDIT, length):
                end, source_end = run.end, run.source_end
    return runs


def _extend_alignment(
    words: list[int],
    source: list[int],
    origin: tuple[int, int],
    stop: tuple[int, int],
    max_edit: int,
) -> list[Match]:
    (pos, source_pos), runs = origin, []
    while True:
        length = 0
        max_length = min(stop[0] - pos, stop[1] - source_pos)
        while (
            length < max_length and words[pos + length] == source[source_pos + length]
        ):
            length += 1
        if length:
            runs.append(Match(pos, source_pos, length))
        path, can_extend = _bridge_gap(
            words, source, (pos + length, source_pos + length), stop, max_edit
        )
        if can_extend:
            pos, source_pos = path.pop()
        for x, y in path:
            merged_length = (
                runs.pop().length
                if runs and (runs[-1].end, runs[-1].source_end) == (x, y)
                else 0
            )
            runs.append(Match(x - merged_length, y - merged_length, merged_length + 1))
        if not can_extend:
            return runs


def _bridge_gap(
    words: list[int],
    source: list[int],
    origin: tuple[int, int],
    stop: tuple[int, int],
    max_edit: int,
) -> tuple[list[tuple[int, int]], bool]:
    """Return the longest path of matching word pairs through an edit, and whether its last pair starts a long run."""
    pos, source_pos = origin
    # A node is (match count, negated distance from the starting diagonal, text position, source position, parent).
    best = (0, 0, pos - 1, source_pos - 1, None)
    frontier, last_match_pos, can_extend = [best], pos - 1, False
    band_start, band = (
        source_pos,
        source[source_pos : min(source_pos + max_edit + 1, stop[1])],
    )
    for x in range(pos, stop[0]):
        if x - last_match_pos > max_edit + 1:
            break
        if words[x] not in band:
            continue
        frontier = [node for node in frontier if x - node[2] <= max_edit + 1]
        new_nodes = []
        for y in [y for y, word in enumerate(band, band_start) if word == words[x]]:
            if predecessors := [
                node for node in frontier if 0 < y - node[3] <= max_edit + 1
            ]:
                parent = max(predecessors)
                # Every passage contains a segment under twice the minimum length with at most this many edits.
                if max(x - pos, y - source_pos) - parent[0] <= 2 * max_edit:
                    new_nodes.append(
                        (parent[0] + 1, -abs(x - pos - y + source_pos), x, y, parent)
                    )
        if not new_nodes:
            continue
        lookahead = words[x : x + MIN_MATCH_AFTER_EDIT]
        if anchors := [
            node
            for node in new_nodes
            if source[node[3] : node[3] + MIN_MATCH_AFTER_EDIT] == lookahead
        ]:
            best, can_extend = max(anchors), True
            break
        frontier, last_match_pos, best = frontier + new_nodes, x, max(best, *new_nodes)
        source_positions = [node[3] for node in frontier]
        band_start = min(source_positions) + 1
        band = source[band_start : min(max(source_positions) + max_edit + 2, stop[1])]
    path = []
    while best[4]:
        path.append(best[2:4])
        best = best[4]
    return path[::-1], can_extend


def split_into_passages(
    runs: list[Match],
    min_words: int,
    min_identity: float,
    score_run: Callable[[Match], int] = lambda run: run.length,
) -> Iterator[Passage]:
    """Split an alignment at large gaps and overlaps, and yield passages that meet the length and identity minimums.

    A short run at either end is an outlier if its gap is wider than its ``score_run`` score. Outliers
    are used only where no passage is found without them.
    """
    if sum(run.length for run in runs) / min_words < min_identity:
        return
    max_edit = _max_edit_length(min_words, min_identity)
    gaps = [
        sorted((b.start - a.end, b.source_start - a.source_end))
        for a, b in pairwise(runs)
    ]
    split_points = [
        index
        for index, (min_gap, max_gap) in enumerate(gaps, 1)
        if min_gap < 0 or max_gap > max_edit
    ]
    for low, high in pairwise([0, *split_points, len(runs)]):
        anchors = [
            index
            for index in range(low, high)
            if runs[index].length >= MIN_MATCH_AFTER_EDIT
        ] or [low]
        first, last = anchors[0], anchors[-1]
        while first > low and score_run(runs[first - 1]) >= gaps[first - 1][1]:
            first -= 1
        while last + 1 < high and score_run(runs[last + 1]) >= gaps[last][1]:
            last += 1
        passages, segment = (
            _find_covering_passages(runs[first : last + 1], min_words, min_identity),
            runs[low:high],
        )
        if passages:
            yield from _find_covering_passages(
                [run for run in segment if run.end <= passages[0].start],
                min_words,
                min_identity,
            )
            yield from passages
            segment = [run for run in segment if run.start >= passages[-1].end]
        yield from _find_covering_passages(segment, min_words, min_identity)


def _find_covering_passages(
    runs: list[Match], min_words: int, min_identity: float
) -> list[Passage]:
    """Return a small set of passages covering every span of runs that meets the length and identity minimums."""
    if not runs or runs[-1].end - runs[0].start < min_words:
        return []
    starts, source_starts, lengths = np.array(runs).T
    ends = starts + lengths
    source_ends = source_starts + lengths
    passages = []
    for index, first in enumerate(runs):
        span_lengths = ends[index:] - first.start
        identities = lengths[index:].cumsum() / np.maximum(
            span_lengths, source_ends[index:] - first.source_start
        )
        valid_indices = np.flatnonzero(
            (span_lengths >= min_words) & (identities >= min_identity)
        )
        if len(valid_indices) and (last := runs[index + valid_indices[-1]]).end > (
            passages[-1].end if passages else 0
        ):
            if len(passages) > 1 and first.start <= passages[-2].end:
                passages.pop()
            identity = float(identities[valid_indices[-1]])
            passages.append(
                Passage(
                    first.start, last.end, first.source_start, last.source_end, identity
                )
            )
            if last is runs[-1]:
                break
    return passages
