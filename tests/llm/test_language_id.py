import math
import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_words,
    create_documents,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemark.llm.language_id import (
    UNSEEN_PSEUDOCOUNT,
    fit_languages,
    identify_languages,
)
from tidemark.llm.queries import language_predictions

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {"ka": "ka ri to mu na", "ze": "zé or na sch ül", "ру": "до ми ля ро"}


def brute_force_language_scores(training: list[tuple], text: str) -> dict[str, float]:
    def extract_features(word: str, length: int) -> list[str]:
        if not length:
            return [word]
        return [
            f" {word} "[start : start + length]
            for start in range(len(word) + 3 - length)
        ]

    counts = {}
    for lang in SYLLABLES:
        words = [
            word
            for line, label in set(training)
            if label == lang
            for word in line.split()
        ]
        for length in range(6):
            words_to_count = set(words) if length else words
            counts[length, lang] = Counter(
                f for word in words_to_count for f in extract_features(word, length)
            )

    def log_frequency(feature: str, length: int, lang: str) -> float:
        unseen_frequency = UNSEEN_PSEUDOCOUNT / max(
            counts[length, other_lang].total() for other_lang in SYLLABLES
        )
        return math.log(
            counts[length, lang][feature] / counts[length, lang].total()
            or unseen_frequency
        )

    scores = Counter()
    for word in text.split():
        for length in (0, 5, 4, 3, 2, 1):
            features = extract_features(word, length)
            if known_features := [
                f
                for f in features
                if any(counts[length, lang][f] for lang in SYLLABLES)
            ]:
                for lang in SYLLABLES:
                    scores[lang] += sum(
                        log_frequency(f, length, lang) for f in known_features
                    ) / len(known_features)
                break
    likelihoods = {
        lang: math.exp(score / len(text.split())) for lang, score in scores.items()
    }
    return {
        lang: value / sum(likelihoods.values()) for lang, value in likelihoods.items()
    }


@pytest.fixture(scope="module")
def training():
    return [
        (" ".join(generate_words(8, syllables, seed)), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    ignored_rows = [training[0], (None, "ka"), ("", "xx"), ("kari kari", None)]
    return fit_languages(
        with_conflicting_columns(
            table(spark, [*training, *ignored_rows], LABELLED_SCHEMA)
        )
    )


def test_identifies_language_of_held_out_documents(sample):
    sample.run(language_predictions)
    [(coverage, held_out_fraction, accuracy)] = sample.rows("""
        SELECT count(lang_pred) / count(*), avg(held_out::int),
            avg((lang = lang_pred)::int) FILTER (held_out)
        FROM documents LEFT JOIN result USING (doc_id)
    """)
    assert coverage == 1 and 0.15 < held_out_fraction < 0.25 and accuracy > 0.98


def test_scores_match_brute_force_for_known_and_unseen_words(spark, training, model):
    rng = random.Random(0)
    word_pool = [
        *training[0][0].split(),
        *generate_words(40, " ".join(SYLLABLES.values()), 99),
        "q",
    ]
    texts = [" ".join(rng.sample(word_pool, 3)) for _ in range(25)]
    predictions = collect_by_id(
        identify_languages(
            create_documents(spark, [text.upper() for text in texts]), model
        )
    )
    for doc_id, text in enumerate(texts):
        lang, probability = max(
            brute_force_language_scores(training, text).items(),
            key=lambda entry: entry[1],
        )
        assert (predictions[doc_id].lang_pred, predictions[doc_id].score) == (
            lang,
            pytest.approx(probability),
        )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\u0301 ½ ①", "語", "語"]
    predictions = collect_by_id(
        identify_languages(
            with_conflicting_columns(create_documents(spark, texts)), model
        )
    )
    for doc_id, text in enumerate(texts):
        if any(map(str.isalpha, text or "")):
            assert (
                predictions[doc_id].lang_pred in SYLLABLES
                and 0 < predictions[doc_id].score <= 1
            )
        else:
            assert (predictions[doc_id].lang_pred, predictions[doc_id].score) == (
                "und",
                0,
            )


def test_language_ties_are_broken_alphabetically(spark):
    docs = table(spark, [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA)
    predictions_df = identify_languages(docs, fit_languages(docs))
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    empty_model = fit_languages(table(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(create_documents(spark, ["word"]), empty_model), "lang_pred"
    ) == [("und",)]
    assert identify_languages(create_documents(spark, []), empty_model).collect() == []
