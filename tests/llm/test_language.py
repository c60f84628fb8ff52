import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from marketlake.errors import ConfigurationError
from marketlake.llm import queries
from marketlake.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.texts import collect_multiset

LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(frame):
    # Two synthetic languages. "zub" is a word in the first, but its n-grams are far more frequent in the second.
    rows = [
        ("kala kalo mila milo zub", "aa"),
        ("zubrü zubrö zubzub brüzub", "bb"),
        ("ignored", None),
        (None, "cc"),
    ]
    return train_language_model(frame(rows * 2, LABELLED_SCHEMA), longest_gram=3)


def test_predictions_are_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    docs_by_id = {doc["doc_id"]: doc for doc in corpus("documents")}
    rows = queries.language_predictions(spark, corpus_dir).collect()
    assert len(rows) == len(corpus("documents"))
    for row in rows:
        assert row.held_out == (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        )
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, docs_by_id[row.doc_id]["text"] or ""))
        )
        assert 0 <= row.score <= 1
    is_correct = [
        row.lang_pred == docs_by_id[row.doc_id]["lang"]
        for row in rows
        if row.held_out and docs_by_id[row.doc_id]["lang"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 250


def extract_features(word: str, level: int) -> list[str]:
    padded = word if level == 1 else f" {word} "
    return (
        [padded[n : n + level] for n in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def reference_language_scores(
    text: str, frequencies: dict[int, dict[str, dict[str, float]]]
) -> Counter:
    """Score each language by the log frequencies of each word's longest known features, relative to an unseen feature."""
    scores = Counter()
    for word in text.split():
        for level in (0, 3, 2, 1):
            if known_features := [
                frequencies[level][feature]
                for feature in extract_features(word, level)
                if feature in frequencies[level]
            ]:
                for by_language in known_features:
                    scores.update(
                        {
                            lang: math.log1p(frequency / 5e-7) / len(known_features)
                            for lang, frequency in by_language.items()
                        }
                    )
                break
    return scores


@pytest.mark.parametrize(
    "min_share, whole_vocabulary", [(0, False), (0.01, False), (0.01, True)]
)
def test_scores_match_reference_backoff_model(frame, min_share, whole_vocabulary):
    rng = random.Random(1)
    alphabets = {"aa": "aabcde", "bb": "abbcdé", "cc": "abccde"}

    def generate_text(lang: str) -> str:
        return " ".join(
            "".join(rng.choices(alphabets[lang], k=rng.randint(1, 6)))
            for _ in range(rng.randint(1, 9))
        )

    training_rows = [(generate_text(lang), lang) for lang in [*alphabets] * 60]
    frequencies = defaultdict(lambda: defaultdict(dict))
    for lang in alphabets:
        words = " ".join(text for text, label in training_rows if label == lang).split()
        for level in range(4):
            counts = Counter(
                feature for word in words for feature in extract_features(word, level)
            )
            for feature, count in counts.items():
                if count / counts.total() >= min_share or (
                    whole_vocabulary and not level
                ):
                    frequencies[level][feature][lang] = count / counts.total()

    trained_model = train_language_model(
        frame(training_rows, LABELLED_SCHEMA), longest_gram=3, min_share=min_share
    )
    docs = frame(enumerate(generate_text(lang) for lang in [*alphabets] * 100))
    for row in identify_languages(docs, trained_model, whole_vocabulary).collect():
        scores = reference_language_scores(row.text, frequencies)
        odds = [
            math.exp(
                (scores[lang] - max(scores.values())) / len(row.text.split()) ** 0.5
            )
            for lang in alphabets
        ]
        assert (scores[row.lang_pred], row.score) == pytest.approx(
            (max(scores.values()), 1 / sum(odds)), rel=1e-4
        )


def test_prefers_known_words_and_backs_off_to_shorter_ngrams(frame, model):
    cases = dict.fromkeys(["zub", "kalami", "xxkxx", "«kala»—milo"], "aa")
    cases |= dict.fromkeys(["ZUBRÜ", "zubz", "xxöxx"], "bb")
    cases |= {
        None: "und",
        "": "und",
        "12 € ́ 😀": "und",
        "kala " * 50_000 + "zubrü " * 60_000: "bb",
    }
    docs = frame([(text, "x") for text in cases], "text STRING, score STRING")
    assert (
        dict(identify_languages(docs, model).select("text", "lang_pred").collect())
        == cases
    )


def test_unknown_scripts_score_zero_and_are_filtered_out(frame, model):
    assert identify_languages(frame([(1, "совсем другое")]), model).first()[2:4] == (
        "aa",
        0,
    )
    expected = [("kala milo", "x")] * 2
    docs = frame(
        [*expected, ("совсем другое", "y"), (None, "z")], "text STRING, score STRING"
    )
    assert collect_multiset(
        filter_by_language_score(docs, model), "text", "score"
    ) == Counter(expected)


def test_few_loanwords_do_not_change_filter_result(frame, model):
    docs = frame(
        [
            (1, "совсем другое письмо kala milo"),
            (2, "kala milo mila kalo да"),
            (3, "漢字の文章" * 9 + " kala"),
        ]
    )
    monolingual_model = train_language_model(
        frame([("kala kalo mila milo", "aa")], LABELLED_SCHEMA)
    )
    for language_model in (model, monolingual_model):
        assert collect_multiset(
            filter_by_language_score(docs, language_model), "doc_id"
        ) == {(2,): 1}


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(frame):
    empty_model = train_language_model(frame([], LABELLED_SCHEMA))
    docs = frame([(1, "words"), (2, "123")])
    assert collect_multiset(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == {("und", 0): 2}
    assert filter_by_language_score(docs, empty_model).collect() == [(1, "words")]
    assert identify_languages(frame([]), empty_model).collect() == []


def test_model_size_is_bounded(frame):
    docs = frame([("common " * 99 + "rare", "aa")], LABELLED_SCHEMA)
    assert len(train_language_model(docs, min_share=0.1).levels[0].features) == 1
    with pytest.raises(ConfigurationError):
        train_language_model(docs, max_entries=3)
