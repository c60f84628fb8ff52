"""Language identification based on word frequencies, with backoff to character n-grams.

A word seen in any training language is scored by its log frequency in each language. An
out-of-vocabulary word is scored by its highest-order character n-grams that are in the model.
The method follows Jauhiainen, Lindén and
Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlake.errors import ConfigurationError
from marketlake.llm.batches import (
    lengths_to_offsets,
    map_chunks,
    offsets_to_segment_ids,
    expand_ranges,
    with_computed_columns,
)
from marketlake.llm.corpus import TEXT_KEY, left_join_findings, pack_rows, unpack_rows
from marketlake.llm.words import (
    HASH_MULTIPLIER,
    make_byte_class,
    to_code_points,
    hash_strings,
    split_words,
)
from marketlake.operators.grouping import aggregate
from marketlake.session import materialize

UNDETERMINED = "und"
LETTER_CANDIDATE_BYTES = make_byte_class(rb"[A-Za-z\x80-\xFF]")

# Features are 64-bit hashes. Level 0 holds words, and level n holds character n-grams.
COUNTS_SCHEMA = "lang STRING, level INT, feature BIGINT, count BIGINT"
WORD_LEVEL = 0


@dataclass
class Level:
    """Sparse feature-by-language lookup table for one backoff level, sorted by feature.

    The entries of feature ``i`` span ``bounds[i]`` to ``bounds[i + 1]``, one per language that has it.
    An entry's gain is the log ratio of the feature's frequency in that language to the frequency of
    an unseen feature, and is always positive.
    """

    features: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, languages: list[str]) -> "Level":
        """Build a level from a table of distinct (feature, lang, gain) entries."""
        entries = entries.sort_by("feature")
        features, entry_counts = np.unique(
            entries["feature"].to_numpy(), return_counts=True
        )
        language_ids = pc.index_in(
            entries["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        return cls(
            features,
            lengths_to_offsets(entry_counts),
            language_ids,
            entries["gain"].to_numpy(),
        )

    def mean_gains(
        self, features: np.ndarray, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain per word and language, ignoring features that are not in this level."""
        rows = self.features.searchsorted(features)
        is_known = rows < len(self.features)
        is_known[is_known] = self.features[rows[is_known]] == features[is_known]
        rows = rows[is_known]
        word_ids = word_ids[is_known]
        entry_ids, range_ids = expand_ranges(self.bounds[rows], self.bounds[rows + 1])
        sums = np.bincount(
            word_ids[range_ids] * shape[1] + self.languages[entry_ids],
            self.gains[entry_ids],
            shape[0] * shape[1],
        )
        return (
            sums.reshape(shape)
            / np.maximum(np.bincount(word_ids, minlength=shape[0]), 1)[:, None]
        )


@dataclass
class LanguageModel:
    """A trained model: sorted languages, one lookup table per level, and the ``rare_words`` pruned from the tables."""

    languages: list[str]
    levels: list[Level]
    rare_words: DataFrame | None = None

    def predict(
        self, texts: pa.Array, rare_entries: pa.ListArray | None = None
    ) -> dict:
        vocabulary, codes, row_ids = _tokenize_words(texts)
        n_words = np.bincount(row_ids, minlength=len(texts))
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
                "n_words": n_words,
            }
        scores = self._word_scores(vocabulary, rare_entries)
        totals = np.column_stack(
            [np.bincount(row_ids, column[codes], len(texts)) for column in scores.T]
        )
        # Words are far from independent, so scale the log odds down by the square root of the word count.
        odds = np.exp(
            (totals - totals.max(axis=1, keepdims=True))
            / np.sqrt(np.maximum(n_words, 1))[:, None]
        )
        best_ids = np.where(n_words > 0, totals.argmax(axis=1), len(self.languages))
        lengths = pc.utf8_length(vocabulary).to_numpy()
        scored_chars, total_chars = (
            np.bincount(row_ids, weights[codes], len(texts))
            for weights in (lengths * scores.any(1), lengths)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_ids),
            "score": scored_chars / np.maximum(total_chars, 1) / odds.sum(axis=1),
            "n_words": n_words,
        }

    def _word_scores(
        self, words: pa.Array, rare_entries: pa.ListArray | None
    ) -> np.ndarray:
        hashes = hash_strings(words).view(np.int64)
        n_languages = len(self.languages)
        word_levels = [self.levels[WORD_LEVEL]]
        if rare_entries is not None:
            entries = pa.Table.from_struct_array(rare_entries.flatten())
            word_levels.append(
                Level.of(
                    entries.group_by(entries.column_names).aggregate([]), self.languages
                )
            )
        scores = sum(
            level.mean_gains(hashes, np.arange(len(words)), (len(words), n_languages))
            for level in word_levels
        )
        for ngram_size in range(len(self.levels) - 1, 0, -1):
            unscored = np.flatnonzero(~scores.any(axis=1))
            ngrams, word_ids = _extract_ngrams(
                *_padded_code_points(words.take(unscored)), ngram_size
            )
            scores[unscored] = self.levels[ngram_size].mean_gains(
                ngrams, word_ids, (len(unscored), n_languages)
            )
        return scores


def train_language_model(
    docs: DataFrame,
    longest_gram: int = 5,
    min_share: float = 5e-6,
    max_entries: int = 10_000_000,
    smoothing: float = 5e-7,
) -> LanguageModel:
    """Train a model from per-language word and n-gram counts of ``docs`` (text, lang), skipping rows with a null in either.

    ``smoothing`` is added to every relative frequency, so it is also the frequency of an unseen feature.
    The lookup tables shipped to the executors keep only features with a relative frequency of at least
    ``min_share`` in their level, which caps them at ``1 / min_share`` entries per language and level
    regardless of corpus size. If the total exceeds ``max_entries``, an error is raised before anything is
    collected. Rarer words remain in a table on shared storage, which ``identify_languages`` can join.
    """
    if smoothing <= 0:
        raise ConfigurationError("unseen_share must be positive")
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").selectExpr(
        "string(lang) AS lang", "text"
    )
    words = map_chunks(labelled, _count_words, "lang STRING, word STRING, count BIGINT")
    words = aggregate(words, ["lang", "word"], count="sum(count)")
    features = map_chunks(words, partial(_count_features, longest_gram), COUNTS_SCHEMA)
    counts = materialize(
        aggregate(features, ["lang", "level", "feature"], count="sum(count)"),
        "language-counts",
    )
    totals = aggregate(counts, ["lang", "level"], total="sum(count)")
    frequencies = counts.join(totals.hint("rebalance"), ["lang", "level"]).selectExpr(
        "*", "count / total AS share"
    )
    gains = frequencies.selectExpr(
        "level",
        "feature",
        "lang",
        f"float(log1p(share / {smoothing})) AS gain",
        "share",
    )
    frequent_features = materialize(
        gains.filter(f"share >= {min_share}").drop("share"), "language-model"
    )
    if (n_entries := frequent_features.count()) > max_entries:
        raise ConfigurationError(
            f"the model has {n_entries} entries; raise min_share or max_entries"
        )

    table = frequent_features.toArrow()
    languages = sorted(lang for (lang,) in counts.select("lang").distinct().collect())
    levels = [
        Level.of(table.filter(pc.field("level") == level), languages)
        for level in range(longest_gram + 1)
    ]
    rare_words = gains.filter(f"level = {WORD_LEVEL} AND share < {min_share}").select(
        "feature", "lang", "gain"
    )
    return LanguageModel(languages, levels, rare_words)


def identify_languages(
    docs: DataFrame, model: LanguageModel, join_rare_words: bool = False
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``n_words``, computed only from each row's full text.

    By default, words too rare for the model's lookup tables back off to n-grams like unseen words. With
    ``join_rare_words`` they are looked up with a join instead, which shuffles each text's distinct words.

    The score is the top language's normalized probability multiplied by the fraction of letters in
    words that the model can score. A text in an unknown script therefore scores 0, and a few
    loanwords do not give it a high score, even if the model has only one language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the first language in sorted order. Duplicate rows get identical results,
    empty input gives empty output, and existing columns with the output names are overwritten. Long
    texts are not truncated and need about twenty times their size in memory.
    """
    predict = replace(model, rare_words=None).predict
    schema = "lang_pred STRING, score DOUBLE, n_words BIGINT"
    if not join_rare_words:
        return with_computed_columns(docs, predict, schema, "text")
    words = map_chunks(
        docs.selectExpr(TEXT_KEY, "text"),
        _distinct_word_hashes,
        "text_key BINARY, feature BIGINT",
    ).distinct()
    # The score column temporarily holds the rare-word entries until the prediction overwrites it.
    entries_expr = "collect_list(struct(feature, lang, gain))"
    rare_entries = aggregate(
        words.join(model.rare_words, "feature"), ["text_key"], score=entries_expr
    )
    return with_computed_columns(
        left_join_findings(docs, TEXT_KEY, rare_entries),
        predict,
        schema,
        "text",
        "score",
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose language score is above ``min_score``, with their columns unchanged.

    A model with no languages cannot score texts, so it drops only those that contain no letters.
    """
    predictions = identify_languages(pack_rows(docs, "text"), model)
    return unpack_rows(
        predictions.filter(f"score > {min_score}" if model.languages else "n_words > 0")
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lowercase runs of letters. Return the vocabulary and each token's vocabulary and row index."""
    candidates = split_words(texts, LETTER_CANDIDATE_BYTES)
    # Run the Unicode-aware operations on the distinct candidate words only.
    decoded = pa.array(
        [
            word.decode(errors="replace")
            for word in candidates.vocabulary.to_numpy(False)
        ],
        pa.string(),
    )
    parts = pc.split_pattern_regex(pc.utf8_lower(decoded), r"[^\pL\pM]+")
    is_word = pc.match_substring_regex(parts.flatten(), r"\pL")
    offsets = np.searchsorted(
        parts.value_parent_indices().filter(is_word).to_numpy(),
        np.arange(len(parts) + 1),
    )
    codes, candidate_ids = expand_ranges(
        offsets[candidates.codes], offsets[candidates.codes + 1]
    )
    return (
        parts.flatten().filter(is_word),
        codes,
        offsets_to_segment_ids(candidates.bounds)[candidate_ids],
    )


def _distinct_word_hashes(keys: pa.Array, texts: pa.Array) -> dict:
    vocabulary, codes, row_ids = _tokenize_words(texts)
    packed = np.unique(row_ids << 32 | codes)
    return {
        "text_key": keys.take(packed >> 32),
        "feature": hash_strings(vocabulary).view(np.int64)[packed & 0xFFFFFFFF],
    }


def _padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_code_points(pc.binary_join_element_wise(" ", words, " ", ""))


def _extract_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of space-padded words and the word index of each. Unigrams exclude the padding."""
    padding = int(ngram_size == 1)
    starts, word_ids = expand_ranges(
        offsets[:-1] + padding, offsets[1:] - ngram_size + 1 - padding
    )
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(ngram_size):
        hashes = (hashes + code_points[starts + i]) * HASH_MULTIPLIER
    return hashes.view(np.int64), word_ids


def _count_words(labels: pa.Array, texts: pa.Array) -> dict:
    vocabulary, codes, row_ids = _tokenize_words(texts)
    labels = labels.dictionary_encode()
    packed, counts = np.unique(
        np.int64(codes) << 32 | labels.indices.to_numpy()[row_ids], return_counts=True
    )
    return {
        "lang": labels.dictionary.take(packed & 0xFFFFFFFF),
        "word": vocabulary.take(packed >> 32),
        "count": counts,
    }


def _count_features(
    longest_gram: int, labels: pa.Array, words: pa.Array, counts: pa.Array
) -> dict:
    def iter_level_features() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield hash_strings(words).view(np.int64), np.arange(len(words))
        padded = _padded_code_points(words)
        yield from (
            _extract_ngrams(*padded, ngram_size)
            for ngram_size in range(1, longest_gram + 1)
        )

    keys = ["lang", "level", "feature"]
    occurrences = pa.concat_tables(
        pa.table(
            [
                labels.take(word_ids),
                np.full(len(word_ids), level),
                features,
                counts.take(word_ids),
            ],
            [*keys, "count"],
        )
        for level, (features, word_ids) in enumerate(iter_level_features())
    )
    totals = occurrences.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    totals = totals.rename_columns({"count_sum": "count"})
    return {name: totals[name].combine_chunks() for name in totals.column_names}
