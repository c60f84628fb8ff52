import random
from collections import Counter, defaultdict

from marketlake.llm import queries
from marketlake.llm.automaton import UNKNOWN_WORD_ID, SuffixAutomaton
from marketlake.llm.decontamination import decontaminate, find_contamination
from tests.llm.texts import (
    split_alphanumeric_words,
    collect_multiset,
    generate_unique_words,
    sha256,
    windows,
)
from tests.support.scans import rows_scanned

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def build_ngram_index(items, ngram_size: int) -> dict[tuple, set[str]]:
    index = defaultdict(set)
    for item_id, words in items:
        for ngram in windows(words, min(ngram_size, len(words))) if words else ():
            index[ngram].add(str(item_id))
    return index


def brute_force_matches(words, index) -> tuple[set[int], set[str]]:
    matched_positions, matched_ids = set(), set()
    for ngram_size in set(map(len, index)):
        for start, ngram in enumerate(windows(words, ngram_size)):
            if ngram in index:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids |= index[ngram]
    return matched_positions, matched_ids


def test_contamination_query_matches_brute_force(spark, corpus_dir, corpus):
    index = build_ngram_index(
        (
            (item["item_id"], split_alphanumeric_words(item["text"]))
            for item in corpus("benchmark")
        ),
        10,
    )
    expected = Counter()
    for doc in corpus("documents"):
        words = split_alphanumeric_words(doc["text"])
        matched_positions, matched_ids = brute_force_matches(words, index)
        expected[
            doc["doc_id"],
            len(words),
            len(matched_positions),
            len(matched_ids),
            sha256(",".join(sorted(matched_ids))),
            bool(matched_positions),
        ] += 1
    result = queries.benchmark_contamination(spark, corpus_dir)
    assert collect_multiset(result, *result.columns[:6]) == expected
    assert any(row[-1] for row in expected)


def test_suffix_automaton_matches_brute_force_on_repetitive_input():
    rng = random.Random(1)
    for _ in range(300):
        items = [
            (str(item_id), rng.choices(range(3), k=rng.randrange(12)))
            for item_id in range(4)
        ]
        vocabulary = {word for _, words in items for word in words}
        words = [
            word if word in vocabulary else UNKNOWN_WORD_ID
            for word in rng.choices(range(4), [5, 5, 5, 1], k=40)
        ]
        longest_match, spans, matched_ids = SuffixAutomaton(items, 5).scan(words)
        assert (
            {position for span in spans for position in range(*span)},
            matched_ids,
        ) == brute_force_matches(words, build_ngram_index(items, 5))
        item_ngrams = {
            ngram
            for _, item in items
            for size in range(12)
            for ngram in windows(item, size)
        }
        assert longest_match == max(
            size for size in range(12) if item_ngrams.intersection(windows(words, size))
        )


def test_edge_case_items_give_same_result_for_any_shard_count(frame):
    items = [
        (2, "One two three four five"),
        (10, "FOUR, five; six!"),
        (None, "é"),
        (3, None),
        (4, "?"),
    ]
    items = frame(items * 2, ITEMS_SCHEMA)
    docs = frame([(1, "😀 é É: two three four five six seven"), (2, None)]).selectExpr(
        "*", "'own' AS n_hit"
    )
    for shard_bytes in (1000, 16):
        first, second = (
            find_contamination(docs, items, 4, shard_bytes).orderBy("doc_id").collect()
        )
        assert first[2:] == (9, 6, 4, ["10", "2"], [(1, 2), (3, 8)], [(2, 3), (7, 30)])
        assert second[2:] == (0, 0, 0, [], [], [])


def test_more_shards_give_same_results_without_extra_scans(
    spark, corpus_dir, monkeypatch
):
    monkeypatch.setattr("marketlake.llm.decontamination.SCAN_BYTES", 5_000)
    docs, items = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )

    def run_with_shard_size(shard_bytes: int) -> tuple[list, int]:
        scanned_before = rows_scanned(spark)
        result = sorted(
            find_contamination(docs, items, 10, shard_bytes).drop("text").collect(),
            key=repr,
        )
        return result, rows_scanned(spark) - scanned_before

    (
        (single_shard_result, _),
        (few_shards_result, few_shards_scanned),
        (many_shards_result, many_shards_scanned),
    ) = map(run_with_shard_size, (10**9, 2_000, 200))
    assert single_shard_result == few_shards_result == many_shards_result and any(
        row.n_hit for row in single_shard_result
    )
    assert many_shards_scanned < few_shards_scanned + docs.count() / 2


def test_removes_spans_until_no_contamination_remains(frame):
    rng = random.Random(2)
    outer, inner, filler = (generate_unique_words(rng, size) for size in (10, 12, 300))
    prefix = "😀 " + " ".join(filler)
    items = frame([(1, " ".join(outer)), (2, " ".join(inner))], ITEMS_SCHEMA)
    nested_text = " ".join([prefix, *outer[:5], *inner, *outer[5:], "end"])
    clean_rows = [(3, " ".join(outer[:9]), "c"), (4, None, "d"), (4, None, "d")]
    rows = [(1, nested_text, "a"), (2, " ".join([*inner, "end"]), "b"), *clean_rows]
    docs = frame(rows, "doc_id BIGINT, text STRING, spans STRING")
    assert collect_multiset(decontaminate(docs, items), *docs.columns) == Counter(
        [(1, f"{prefix}  end", "a"), *clean_rows]
    )


def test_handles_empty_tables(frame):
    assert decontaminate(frame([]), frame([(1, "word")], ITEMS_SCHEMA)).collect() == []
    assert (
        find_contamination(frame([(1, "word")]), frame([], ITEMS_SCHEMA)).first().n_hit
        == 0
    )
