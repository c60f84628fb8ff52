"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Each distinct text is reduced to seeds that are unlikely to recur by chance.
2. Every occurrence of a seed is joined to the earliest one. If the shared seeds around it span a
   whole passage, it is also joined to the earliest such spanning occurrence, skipping shorter quotes.
   A line in a million documents therefore yields at most two million matches, not a quadratic number.
3. The matches between two texts are chained, and each chain is aligned using the surrounding
   blocks of words.
4. All of a passage's seeds may first occur in other, shorter fragments. The uncovered ranges are
   therefore compared window by window, which finds every exact repeat.
5. Seeds that are still uncovered are matched in rounds against more and more of the texts containing
   them, until none remain. A common line is not a passage by itself, so texts that share a passage
   around it are found through rarer neighboring seeds (a prefix filter), and texts that share only
   the line are not paired.
"""

from dataclasses import replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.errors import ConfigurationError
from marketlake.llm import chaining
from marketlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flattened,
    map_chunks,
    offsets_to_segment_ids,
    with_computed_columns,
)
from marketlake.llm.corpus import TEXT_KEY, left_join_findings
from marketlake.llm.seeds import PassageThresholds, select_seeds
from marketlake.llm.words import (
    NON_WHITESPACE,
    to_binary_array,
    merge_overlapping_spans,
    split_words,
    to_utf8_buffer,
)
from marketlake.operators.grouping import aggregate
from marketlake.operators.joins import union_all
from marketlake.session import materialize

MIN_PASSAGE_WORDS = 26
BLOCK_WORDS = 128
# The number of candidate sources per seed grows by this factor each round.
SOURCE_GROWTH_FACTOR = 32
# Pairs of texts with a common seed are aligned in tiles of about this many texts per side, to reuse word blocks.
DOCS_PER_TILE = 128
# Tiles are aligned in batches that fetch about this many blocks.
BLOCKS_PER_BATCH = 20_000
# Average excerpt length. Boundaries are chosen by window hash (content-defined chunking), so shared text splits identically.
WINDOWS_PER_EXCERPT = 11

CANDIDATE_SCHEMA = (
    "text_no BIGINT, source_no BIGINT, source_id BIGINT, tile INT, "
    "starts ARRAY<INT>, source_starts ARRAY<INT>, lengths ARRAY<INT>"
)
EXCERPTS_SCHEMA = "ARRAY<STRUCT<offset: INT, hashes: ARRAY<BIGINT>>>"
PASSAGE_FIELDS = ("start", "end", "source_id", "source_start", "source_end", "identity")
ALIGNMENT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("text_no", "source_no", "source_id")]
    + [(name, pa.int32()) for name in ("start", "end", "source_start", "source_end")]
    + [("identity", pa.float64())]
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_identity: float = 0.8,
    exhaustive: bool = False,
) -> DataFrame:
    """Return one row per row of ``docs`` (doc_id, text), removing passages that occur under a lower doc_id.

    A passage has at least ``min_words`` words, of which a fraction of at least ``min_identity`` aligns
    with the source. Words are split on ASCII whitespace, with A-Z lowercased. No run of ``min_words``
    input words is retained in two documents. A run of mismatched words counts as new text and ends a
    passage if it exceeds both eight words and the edit budget of a passage of ``min_words`` words.

    A source is found regardless of how many earlier documents contain the same seeds. Seeding misses
    a few passages: heavily edited ones made of frequent words, and those whose only seeds lie in a
    common line too short to be a passage. An ``exhaustive`` search aligns an edited passage with a source
    whenever at most ``1 - min_identity`` of its words were replaced, inserted or deleted, unless part
    of it already belongs to another passage. This requires comparing all texts that contain such a line.

    The output columns are doc_id, n_words, n_removed_words, the remaining text, ``shares_passage``
    (also true for the source), ``source_ids`` and ``passages`` (word spans in this text and the source).

    Null texts, short texts and rows without a doc_id are returned unchanged. Rows with the same doc_id
    are never each other's source, so duplicate rows get identical results and repeats within a document
    are kept. Each text is read in full by a single task, whatever its length, using about 150 bytes per
    word. Other columns are ignored, and empty input gives empty output.
    """
    if min_words < MIN_PASSAGE_WORDS or not 0 < min_identity <= 1:
        raise ConfigurationError(
            f"passages need {MIN_PASSAGE_WORDS} words, and an identity up to 1"
        )
    thresholds = PassageThresholds(min_words, min_identity, exhaustive)
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    texts = materialize(_hash_distinct_texts(docs, min_words), "hashed-texts")
    seeded_texts = materialize(select_seeds(texts, thresholds), "seeds")
    seeds = seeded_texts.selectExpr("doc_id", "text_no", "inline(seeds)")
    aligned_passages = _align_matches(_match_earliest_sources(seeds), texts, thresholds)
    passages = aligned_passages.unionByName(
        materialize(
            _find_uncovered_exact_repeats(seeded_texts, aligned_passages, min_words),
            "exact-passages",
        )
    )
    passages = _add_later_source_passages(
        passages,
        materialize(_filter_shared_seeds(seeds), "shared-seeds"),
        texts,
        thresholds,
    )
    passages_by_text = materialize(
        _collect_passages_by_text(texts, passages), "passages"
    )

    full_copy_expr = """array(struct(
        0 AS start, size AS end, first_id AS source_id, 0 AS source_start, size AS source_end, 1D AS identity))"""
    annotated_docs = left_join_findings(docs, TEXT_KEY, passages_by_text).selectExpr(
        "doc_id",
        "text",
        "doc_id IS NOT NULL AND first_id IS NOT NULL AS shares_passage",
        f"CASE WHEN doc_id > first_id THEN {full_copy_expr} WHEN doc_id = first_id THEN passages ELSE array() END"
        " AS passages",
    )
    stripped_docs = with_computed_columns(
        annotated_docs,
        _strip_passages,
        "n_words BIGINT, n_removed_words BIGINT, text STRING",
        "text",
        "passages",
    )
    source_ids_expr = "sort_array(array_distinct(passages.source_id)) AS source_ids"
    return stripped_docs.selectExpr(
        "doc_id",
        "n_words",
        "n_removed_words",
        "text",
        "shares_passage",
        source_ids_expr,
        "passages",
    )


def _hash_words(batch: pa.Array) -> dict:
    words = split_words(batch, NON_WHITESPACE)
    hashes = words.hashes().astype(np.uint32)
    return {
        "size": np.diff(words.bounds),
        "words": to_binary_array(hashes.view(np.uint8), words.bounds * hashes.itemsize),
    }


def _hash_distinct_texts(docs: DataFrame, min_words: int) -> DataFrame:
    """Hash and deduplicate texts of at least ``min_words`` words, giving each its lowest doc_id and a compact text_no."""
    keyed_docs = docs.where("doc_id IS NOT NULL").selectExpr(
        "*", f"{TEXT_KEY} AS text_key"
    )
    hashed_docs = with_computed_columns(
        keyed_docs, _hash_words, "size INT, words BINARY", "text"
    ).where(f"size >= {min_words}")
    distinct_texts = aggregate(
        hashed_docs,
        ["text_key"],
        doc_id="min(doc_id)",
        is_copied="min(doc_id) < max(doc_id)",
        size="max(size)",
        words="first(words)",
    )
    return distinct_texts.selectExpr("*", "monotonically_increasing_id() AS text_no")


def _filter_shared_seeds(seeds: DataFrame) -> DataFrame:
    """Keep occurrences of seeds found in multiple documents, adding each seed's frequency as ``holders``."""
    seed_counts = aggregate(
        seeds,
        ["seed"],
        holders="count(*)",
        first_id="min(doc_id)",
        last_id="max(doc_id)",
    )
    shared_counts = seed_counts.where("first_id < last_id").drop("last_id")
    occurrences = seeds.join(shared_counts.hint("rebalance"), "seed")
    return occurrences.selectExpr(
        *seeds.columns, "holders", "doc_id = first_id AS is_first"
    )


def _source_aliases(seeds: DataFrame) -> list[str]:
    aliases = {
        "doc_id": "source_id",
        "text_no": "source_no",
        "place": "source_place",
        "repeats": "source_repeats",
    }
    aliases["is_rarest"] = "is_rarest_in_source"
    return [
        f"{name} AS {alias}" for name, alias in aliases.items() if name in seeds.columns
    ]


def _match_seeds(seeds: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each seed to its earliest occurrence in ``sources``, if that is in an earlier document."""
    earliest_expr = f"min(struct({', '.join(_source_aliases(sources))}))"
    earliest_sources = aggregate(sources, ["seed"], origin=earliest_expr).select(
        "seed", "origin.*"
    )
    return seeds.join(earliest_sources.hint("rebalance"), "seed").where(
        "source_id < doc_id"
    )


def _match_earliest_sources(seeds: DataFrame) -> DataFrame:
    """Join each seed to its earliest occurrence, and each spanning seed to its earliest spanning occurrence too."""
    source_struct = f"struct({', '.join(_source_aliases(seeds))})"
    earliest_sources = aggregate(
        seeds,
        ["seed"],
        holders="count(*)",
        first=f"min({source_struct})",
        spanning=f"min(IF(is_spanning, {source_struct}, NULL))",
    )
    sources_expr = "inline(IF(is_spanning AND spanning <> first, array(first, spanning), array(first)))"
    matches = seeds.join(
        earliest_sources.where("holders > 1").hint("rebalance"), "seed"
    )
    return matches.selectExpr(*seeds.columns, "holders", sources_expr).where(
        "source_id < doc_id"
    )


def _add_later_source_passages(
    passages: DataFrame,
    shared_seeds: DataFrame,
    texts: DataFrame,
    thresholds: PassageThresholds,
) -> DataFrame:
    """Add passages whose source is not the earliest text containing their seeds.

    Each candidate source is assigned to a round (``turn``) by hashing its doc_id, so no task has to
    rank all occurrences of a seed. Most texts with a frequent passage find a source among the few
    candidates in the first round and drop out. The last round joins the remaining seeds to all candidates.
    """
    span_exprs = "place", f"place + repeats + {thresholds.seed_words - 1}"
    later_seeds = shared_seeds.where("NOT is_first")
    uncovered_seeds = probes = materialize(
        _filter_uncovered(later_seeds, *span_exprs, passages), "open-seeds"
    )
    if not thresholds.exhaustive:
        thresholds = replace(thresholds, by_probes=True)
        context_seeds = _expand_to_spanning_runs(uncovered_seeds, later_seeds)
        probes = _select_probe_seeds(uncovered_seeds, context_seeds, thresholds)
    source_seeds = materialize(
        shared_seeds.join(probes.select("seed").distinct().hint("rebalance"), "seed"),
        "seed-holders",
    )
    if thresholds.by_probes:
        # The rarest seed of a passage is also the rarest in its source.
        source_seeds = _select_probe_seeds(
            source_seeds,
            _expand_to_spanning_runs(source_seeds, shared_seeds),
            thresholds,
        )
    rank_expr = f"1 + (holders - 1) * (pmod(xxhash64(doc_id), {1 << 30}) / {1 << 30})"
    sources = source_seeds.selectExpr(
        "seed",
        *_source_aliases(source_seeds),
        f"int(log({SOURCE_GROWTH_FACTOR}, {rank_expr})) AS turn",
    )
    round_passages = None
    for round_no in sorted(
        row.turn for row in sources.select("turn").distinct().collect()
    ):
        if round_passages is not None:
            uncovered_seeds = materialize(
                _filter_uncovered(uncovered_seeds, *span_exprs, round_passages),
                "open-seeds",
            )
            probes = (
                _select_probe_seeds(uncovered_seeds, context_seeds, thresholds)
                if thresholds.by_probes
                else uncovered_seeds
            )
            if probes.where(f"holders >= {SOURCE_GROWTH_FACTOR**round_no}").isEmpty():
                break
        # Include earlier rounds, because the seeds shared by one pair of texts can fall in different rounds.
        matches = probes.join(sources.where(f"turn <= {round_no}"), "seed").where(
            "source_id < doc_id"
        )
        if thresholds.by_probes:
            matches = _filter_chainable_matches(matches, thresholds)
        round_passages = _align_matches(
            matches, texts, thresholds, is_new=f"turn = {round_no}"
        )
        if thresholds.by_probes:
            # A probe inside a known passage finds that passage again, so keep only the new ones.
            passages = passages.unionByName(
                materialize(
                    _filter_uncovered(round_passages, "start", "end", passages),
                    "new-passages",
                )
            )
        else:
            passages = passages.unionByName(round_passages)
    return passages


def _expand_to_spanning_runs(selected_seeds: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the seeds of every spanning run (``stretch``) that contains one of ``selected_seeds``."""
    context_seeds = seeds.where("is_spanning").join(
        selected_seeds.hint("merge"), ["text_no", "stretch"], "semi"
    )
    return materialize(context_seeds, "stretches")


def _filter_chainable_matches(
    matches: DataFrame, thresholds: PassageThresholds
) -> DataFrame:
    """Keep matches for text pairs that share a candidate rarest seed, or enough probes to form a chain."""
    pair_window = "OVER (PARTITION BY text_no, source_no)"
    span_length_expr = f"max(place + repeats + {thresholds.seed_words - 1}) {pair_window} - min(place) {pair_window}"
    min_chain_length = replace(thresholds, by_probes=False).least_chain
    is_chained_expr = f"any(is_rarest AND is_rarest_in_source) {pair_window} OR {span_length_expr} >= {min_chain_length} AS is_chained"
    return matches.selectExpr("*", is_chained_expr).where("is_chained")


def _select_probe_seeds(
    target_seeds: DataFrame, context_seeds: DataFrame, thresholds: PassageThresholds
) -> DataFrame:
    """Select the probe seeds used to find texts that share a passage around one of ``target_seeds``.

    A seed whose occurrences all fit in one round is its own probe. For any other, probing with the
    passage's rarest seed is enough. A seed can be the rarest only if the surrounding ``context_seeds``
    that are at least as frequent span a passage and include a target seed.
    """
    max_gap = thresholds.min_words // 2

    def select_rarest_seeds(seeds: pa.Array) -> dict:
        flat_seeds = seeds.flatten()
        offsets = lengths_to_offsets(seeds.value_lengths().to_numpy())
        positions, repeats, frequencies, is_target = (
            flat_seeds.field(name).to_numpy(zero_copy_only=False)
            for name in seed_fields[:4]
        )
        position_keys = offsets_to_segment_ids(offsets) << 32 | positions
        frequency_buckets = np.log2(frequencies).astype(int)
        is_probe = np.zeros(len(flat_seeds), bool)
        for bucket in np.unique(frequency_buckets):
            indices = np.flatnonzero(frequency_buckets >= bucket)
            starts = position_keys[indices]
            ends = position_keys[indices] + repeats[indices]
            run_offsets = np.append(
                np.flatnonzero(starts - np.append(-max_gap, ends[:-1]) >= max_gap),
                len(indices),
            )
            run_starts = starts[run_offsets[:-1]][offsets_to_segment_ids(run_offsets)]
            run_ends = ends[run_offsets[1:] - 1][offsets_to_segment_ids(run_offsets)]
            max_distance = thresholds.seeded_places + max_gap
            target_mask = is_target[indices]
            num_started = starts[target_mask].searchsorted(
                np.minimum(ends + max_distance, run_ends)
            )
            num_ended = ends[target_mask].searchsorted(
                np.maximum(starts - max_distance, run_starts), "right"
            )
            is_probe[indices] = (run_ends - run_starts >= thresholds.seeded_places) & (
                num_started > num_ended
            )
        return {
            "seeds": to_list_array(
                flat_seeds.filter(is_probe), lengths_to_offsets(is_probe)[offsets]
            )
        }

    text_keys = ["doc_id", "text_no"]
    seed_fields = ["place", "repeats", "holders", "is_left", "seed"]
    target_flags = target_seeds.selectExpr("text_no", "place", "TRUE AS is_left").hint(
        "merge"
    )
    flagged_seeds = context_seeds.join(
        target_flags, ["text_no", "place"], "left"
    ).fillna({"is_left": False})
    runs = aggregate(
        flagged_seeds,
        [*text_keys, "stretch"],
        seeds=f"sort_array(collect_list(struct({', '.join(seed_fields)})))",
    )
    rarest_seeds = with_computed_columns(
        runs,
        select_rarest_seeds,
        f"seeds {runs.schema['seeds'].dataType.simpleString()}",
        "seeds",
    )
    # Skip seeds with only two occurrences: the later one has already been matched to the earlier one.
    single_round_seeds = target_seeds.where(
        f"holders BETWEEN 3 AND {SOURCE_GROWTH_FACTOR}"
    ).selectExpr("*", "FALSE AS is_rarest")
    combined_seeds = union_all(
        [
            rarest_seeds.selectExpr(*text_keys, "inline(seeds)", "TRUE AS is_rarest"),
            single_round_seeds,
        ]
    )
    probes = aggregate(
        combined_seeds,
        [*text_keys, "seed", "place", "repeats", "holders"],
        is_rarest="any(is_rarest)",
    )
    return materialize(probes, "probes")


def _filter_uncovered(
    df: DataFrame, start_expr: str, end_expr: str, passages: DataFrame
) -> DataFrame:
    """Keep rows whose word range, ``start_expr`` to ``end_expr``, is not fully covered by their text's passages."""
    window_spec = "PARTITION BY text_no ORDER BY start, end"
    previous_end_expr = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    spans = passages.selectExpr(
        "text_no", "start", "end", f"start > {previous_end_expr} AS follows_gap"
    )
    spans = spans.selectExpr(
        "text_no AS covered_no",
        "start",
        "end",
        f"count_if(follows_gap) OVER ({window_spec}) AS gaps",
    )
    covered_ranges = aggregate(
        spans, ["covered_no", "gaps"], low="min(start)", high="max(end)"
    )
    return df.join(
        covered_ranges,
        expr(f"text_no = covered_no AND {start_expr} >= low AND {end_expr} <= high"),
        "left_anti",
    )


def _build_candidates(
    matches: DataFrame, thresholds: PassageThresholds, is_new: str
) -> DataFrame:
    """Group matches into candidate passages, for text pairs with at least one new match."""

    def group_matches(*columns: pa.Array) -> dict:
        (positions, offsets), (source_positions, _), (repeats, _), (tiles, _) = map(
            flattened, columns[3:]
        )
        pair_ids = offsets_to_segment_ids(offsets)
        diagonals = source_positions - positions
        indices, group_ids = np.arange(len(positions)), pair_ids
        for values, max_gap in (
            (diagonals, thresholds.drift),
            (positions, thresholds.reach),
        ):
            order = np.lexsort((values[indices], group_ids))
            indices = indices[order]
            group_ids = np.cumsum(
                _mark_run_starts(group_ids[order])
                | _mark_run_starts(values[indices], max_gap)
            )
            has_enough_seeds = (
                np.bincount(group_ids, repeats[indices])[group_ids]
                >= thresholds.fewest_seeds
            )
            indices, group_ids = indices[has_enough_seeds], group_ids[has_enough_seeds]

        # Merge adjacent or overlapping seeds on the same diagonal.
        indices = indices[
            np.lexsort((positions[indices], diagonals[indices], group_ids))
        ]
        is_run_start = (
            _mark_run_starts(group_ids)
            | _mark_run_starts(diagonals[indices])
            | _mark_run_starts(positions[indices], thresholds.seed_words)
        )
        order = np.lexsort((positions[indices[is_run_start]], group_ids[is_run_start]))
        first_idx = indices[is_run_start][order]
        last_idx = indices[np.roll(is_run_start, -1)][order]
        group_starts = np.flatnonzero(_mark_run_starts(group_ids))
        list_offsets = np.append(
            np.flatnonzero(_mark_run_starts(group_ids[is_run_start])), len(first_idx)
        )
        return {
            name: column.take(pair_ids[indices[group_starts]])
            for name, column in zip(pair_keys, columns, strict=False)
        } | {
            "tile": np.minimum.reduceat(tiles[indices], group_starts),
            "starts": to_list_array(positions[first_idx], list_offsets),
            "source_starts": to_list_array(source_positions[first_idx], list_offsets),
            "lengths": to_list_array(
                positions[last_idx]
                + repeats[last_idx]
                - positions[first_idx]
                + thresholds.seed_words
                - 1,
                list_offsets,
            ),
        }

    pair_keys = ["text_no", "source_no", "source_id"]
    tiles_per_side = f"holders DIV {DOCS_PER_TILE} + 1"
    tile_expr = f"hash(seed, pmod(hash(text_no), {tiles_per_side}), pmod(hash(source_no), {tiles_per_side})) AS tile"
    # When two runs of a repeated word differ in length, match them at both their starts and their ends.
    at_end_expr = (
        "explode(IF(repeats = source_repeats, array(0), array(0, 1))) AS at_end"
    )
    anchored_matches = matches.selectExpr("*", at_end_expr).selectExpr(
        *pair_keys,
        "place + at_end * greatest(repeats - source_repeats, 0) AS place",
        "source_place + at_end * greatest(source_repeats - repeats, 0) AS source_place",
        "least(repeats, source_repeats) AS repeats",
        tile_expr,
        f"{is_new} AS is_new",
    )
    seed_fields = ("place", "source_place", "repeats", "tile")
    seeds_expr = f"collect_list(struct({', '.join(seed_fields)}))"
    pairs = aggregate(
        anchored_matches.repartition(*pair_keys),
        pair_keys,
        seeds=seeds_expr,
        total="sum(repeats)",
        is_new="any(is_new)",
    )
    pairs = pairs.where(f"is_new AND total >= {thresholds.fewest_seeds}")
    candidates = map_chunks(
        pairs.select(*pair_keys, *(f"seeds.{field}" for field in seed_fields)),
        group_matches,
        CANDIDATE_SCHEMA,
    )
    return candidates.where(
        f"{_max_end_expr('starts')} - array_min(starts) >= {thresholds.least_chain}"
    )


def _max_end_expr(starts_col: str) -> str:
    return (
        f"array_max(zip_with({starts_col}, lengths, (start, length) -> start + length))"
    )


def _mark_run_starts(values: np.ndarray, max_gap: int = 0) -> np.ndarray:
    """Return a mask of the first value and each value more than ``max_gap`` from the previous one."""
    return np.abs(np.diff(values, prepend=values[:1] - max_gap - 1)) > max_gap


def _align_matches(
    matches: DataFrame,
    texts: DataFrame,
    thresholds: PassageThresholds,
    is_new: str = "TRUE",
) -> DataFrame:
    """Align the texts around their seed matches and return the resulting passages."""

    def align_batch(batch: pa.Table, block_table: pa.Table) -> pa.Table:
        blocks = {
            (text_no, block_no): words
            for _, text_no, block_no, words in _iter_rows(block_table)
        }

        def read_word_hashes(text_no: int, block_nos: list[int]) -> list[int]:
            return np.frombuffer(
                b"".join([blocks[text_no, block_no] for block_no in block_nos]),
                np.uint32,
            ).tolist()

        rows = []
        for (
            _,
            text_no,
            source_no,
            source_id,
            text_blocks,
            source_blocks,
            *seed_arrays,
        ) in _iter_rows(batch):
            text_offset, source_offset = (
                text_blocks[0] * BLOCK_WORDS,
                source_blocks[0] * BLOCK_WORDS,
            )
            seeds = [
                chaining.Match(
                    start - text_offset, source_start - source_offset, length
                )
                for start, source_start, length in zip(*seed_arrays, strict=True)
            ]
            words, source_words = read_word_hashes(
                text_no, text_blocks
            ), read_word_hashes(source_no, source_blocks)
            for passage in chaining.find_passages(
                words,
                source_words,
                seeds,
                thresholds.min_words,
                thresholds.min_identity,
            ):
                spans = (
                    passage.start + text_offset,
                    passage.end + text_offset,
                    passage.source_start + source_offset,
                    passage.source_end + source_offset,
                )
                rows.append((text_no, source_no, source_id, *spans, passage.identity))
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(ALIGNMENT_SCHEMA)))

    def block_range_expr(starts_col: str) -> str:
        end_expr = f"{_max_end_expr(starts_col)} + {thresholds.reach}"
        start_expr = f"greatest(array_min({starts_col}) - {thresholds.reach}, 0)"
        return (
            f"sequence({start_expr} DIV {BLOCK_WORDS}, ({end_expr}) DIV {BLOCK_WORDS})"
        )

    candidates = materialize(
        _build_candidates(matches, thresholds, is_new), "candidates"
    ).selectExpr(
        "*",
        f"{block_range_expr('starts')} AS blocks",
        f"{block_range_expr('source_starts')} AS source_blocks",
    )
    num_batches = ceil(
        (candidates.selectExpr("2 * sum(size(blocks))").first()[0] or 1)
        / BLOCKS_PER_BATCH
    )
    columns = (
        "text_no",
        "source_no",
        "source_id",
        "blocks",
        "source_blocks",
        "starts",
        "source_starts",
        "lengths",
    )
    batch_expr = f"pmod(tile, {num_batches}) AS batch"
    block_lists = candidates.selectExpr(
        batch_expr,
        "stack(2, text_no, blocks, source_no, source_blocks) AS (text_no, blocks)",
    )
    required_blocks = block_lists.selectExpr(
        "batch", "text_no", "explode(blocks) AS block"
    ).distinct()
    required_blocks = aggregate(
        required_blocks, ["text_no"], wanted="collect_list(struct(batch, block))"
    )
    block_words_expr = f"substring(words, int(block) * {4 * BLOCK_WORDS} + 1, {4 * BLOCK_WORDS}) AS words"
    joined_texts = texts.join(required_blocks, "text_no").selectExpr(
        "text_no", "words", "inline(wanted)"
    )
    word_blocks = joined_texts.selectExpr("batch", "text_no", "block", block_words_expr)
    cogrouped = (
        candidates.selectExpr(batch_expr, *columns)
        .groupBy("batch")
        .cogroup(word_blocks.groupBy("batch"))
    )
    return materialize(
        cogrouped.applyInArrow(align_batch, from_arrow_schema(ALIGNMENT_SCHEMA)),
        "aligned-passages",
    )


def _iter_rows(table: pa.Table) -> zip:
    return zip(*table.to_pydict().values(), strict=True)


def _find_uncovered_exact_repeats(
    seeded_texts: DataFrame, aligned_passages: DataFrame, min_words: int
) -> DataFrame:
    """Find exact repeats that no aligned passage covers, as runs of consecutive windows.

    Excerpts are deduplicated first, so one that is uncovered in many texts is matched to its sources only once.
    """
    covered_ranges = aggregate(
        aligned_passages,
        ["text_no"],
        spans=f"collect_list(struct(start, end - {min_words} AS last))",
    )
    windowed_texts = (
        seeded_texts.drop("seeds")
        .where("size(windows) > 0")
        .join(covered_ranges, "text_no", "left")
    )
    excerpts_by_text = with_computed_columns(
        windowed_texts,
        _extract_uncovered_excerpts,
        f"excerpts {EXCERPTS_SCHEMA}",
        "windows",
        "spans.start",
        "spans.last",
    )
    excerpts = excerpts_by_text.selectExpr(
        "doc_id", "text_no", "inline(excerpts)"
    ).selectExpr("*", "xxhash64(hashes) AS excerpt")
    # Force a sort-merge join: repeated hashes compress well on disk, so Spark would underestimate the broadcast size.
    excerpts = materialize(excerpts, "open-excerpts").hint("merge")
    distinct_excerpts = aggregate(
        excerpts, ["excerpt"], doc_id="max(doc_id)", hashes="first(hashes)"
    )
    windows = distinct_excerpts.selectExpr(
        "excerpt", "doc_id", "posexplode(hashes) AS (place, seed)"
    )
    # A window that is removed from its own text is still a source for later texts.
    sources = seeded_texts.selectExpr("doc_id", "text_no", "inline(windows)")
    span_exprs = (
        "place AS start",
        f"place + {min_words} AS end",
        "source_place AS source_start",
    )
    runs = _merge_contiguous_repeats(
        _match_seeds(windows, sources).selectExpr("*", *span_exprs),
        "excerpt",
        min_words,
    )
    repeats = excerpts.join(runs.hint("rebalance"), "excerpt").where(
        "source_id < doc_id"
    )
    shifted_repeats = repeats.withColumns(
        {name: expr(f"offset + {name}") for name in ("start", "end")}
    )
    return _merge_contiguous_repeats(shifted_repeats, "text_no", min_words).select(
        aligned_passages.columns
    )


def _merge_contiguous_repeats(
    spans: DataFrame, group_col: str, min_words: int
) -> DataFrame:
    """Merge exact repeats, each of one or more windows, that continue one another in the same source."""
    keys = [group_col, "source_no", "source_id", "source_start - start"]
    running_total_expr = f"sum(end - start - {min_words - 1}) OVER (PARTITION BY {', '.join(keys)} ORDER BY start)"
    return aggregate(
        spans.selectExpr("*", f"end - {running_total_expr} AS run"),
        [*keys, "run"],
        start="min(start)",
        end="max(end)",
        source_start="min(source_start)",
        source_end="max(source_start + end - start)",
        identity="1D",
    ).select(group_col, "source_no", *PASSAGE_FIELDS)


def _extract_uncovered_excerpts(
    windows: pa.Array, firsts: pa.Array, lasts: pa.Array
) -> dict:
    """Group each text's windows outside its inclusive ranges (``firsts`` to ``lasts``) into contiguous excerpts."""

    def to_sorted_keys(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.sort(offsets_to_segment_ids(offsets) << 32 | positions)

    flat_windows = windows.flatten()
    offsets = lengths_to_offsets(windows.value_lengths().to_numpy())
    position_keys = to_sorted_keys(flat_windows.field("place").to_numpy(), offsets)
    range_starts = to_sorted_keys(*flattened(firsts))
    range_ends = to_sorted_keys(*flattened(lasts))
    is_uncovered = range_starts.searchsorted(
        position_keys, "right"
    ) == range_ends.searchsorted(position_keys)
    uncovered_windows = flat_windows.filter(is_uncovered)
    excerpt_starts = np.flatnonzero(
        _mark_run_starts(position_keys[is_uncovered], 1)
        | (uncovered_windows.field("seed").to_numpy() % WINDOWS_PER_EXCERPT == 0)
    )
    fields = uncovered_windows.field("place").take(excerpt_starts), to_list_array(
        uncovered_windows.field("seed"),
        np.append(excerpt_starts, len(uncovered_windows)),
    )
    excerpts = pa.StructArray.from_arrays(fields, ["offset", "hashes"])
    return {
        "excerpts": to_list_array(
            excerpts,
            excerpt_starts.searchsorted(lengths_to_offsets(is_uncovered)[offsets]),
        )
    }


def _collect_passages_by_text(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Collect the passages to remove from each text that contains a repeat, is the source of one, or is duplicated."""
    unpivot_expr = f"stack(2, text_no, struct({', '.join(PASSAGE_FIELDS)}), source_no, NULL) AS (text_no, passage)"
    passages_by_text = aggregate(
        passages.selectExpr(unpivot_expr),
        ["text_no"],
        passages="sort_array(collect_set(passage))",
    )
    return (
        texts.join(passages_by_text, "text_no", "left")
        .where("is_copied OR passages IS NOT NULL")
        .selectExpr(
            "text_key",
            "doc_id AS first_id",
            "size",
            "coalesce(passages, array()) AS passages",
        )
    )


def _strip_passages(batch: pa.Array, passages: pa.Array) -> dict:
    """Remove the passages from each text. Only word boundaries are needed, and only texts with passages are rebuilt."""
    data, byte_offsets = to_utf8_buffer(batch)
    is_word_byte = np.frombuffer(data.translate(NON_WHITESPACE), bool)
    is_boundary = np.diff(is_word_byte, prepend=False, append=False)
    is_boundary[byte_offsets] = True
    word_starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    word_ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    word_offsets = word_starts.searchsorted(byte_offsets)
    texts = batch.cast(pa.binary()).to_pylist()
    removed_counts = np.zeros(len(batch), np.int64)
    for row, row_passages in enumerate(passages.to_pylist()):
        if row_passages:
            spans = merge_overlapping_spans(
                (
                    word_offsets[row] + passage["start"],
                    word_offsets[row] + passage["end"],
                )
                for passage in row_passages
            )
            removed_counts[row] = sum(end - start for start, end in spans)
            passage_bounds = (
                offset
                for start, end in spans
                for offset in (word_starts[start], word_ends[end - 1])
            )
            slice_bounds = [byte_offsets[row], *passage_bounds, byte_offsets[row + 1]]
            texts[row] = b"".join(
                data[start:end]
                for start, end in zip(
                    slice_bounds[::2], slice_bounds[1::2], strict=True
                )
            )
    stripped_texts = pa.array(texts, pa.binary()).view(pa.string())
    return {
        "n_words": np.diff(word_offsets),
        "n_removed_words": removed_counts,
        "text": stripped_texts,
    }
