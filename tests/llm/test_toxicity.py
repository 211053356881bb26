import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    BLANK_TEXTS,
    collect_by_id,
    generate_words,
    create_documents,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemark.llm.kneser_ney import build_levels, compute_probabilities
from tidemark.llm.queries import toxicity_scores
from tidemark.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic words are used in place of real abusive language.
INSULTS = ["zwurf"] * 50 + [
    f"grobnak{suffix}" for suffix in generate_words(100, "a e s t n")
]
NEUTRAL_VOCABULARY = generate_words(400, "ka ri to mu na le")


def generate_text(rng: random.Random, num_insults: int) -> str:
    words = rng.choices(NEUTRAL_VOCABULARY, k=80) + rng.choices(INSULTS, k=num_insults)
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, 3 * (n % 5 == 0)) for n in range(400)]
    near_duplicates = [f"a harmless bystander saw grobnak {n}" for n in range(60)]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(460)]
    docs = with_conflicting_columns(
        create_documents(spark, [*texts, *near_duplicates, *BLANK_TEXTS])
    )
    edge_case_labels = [labels[0], (None, 1), (460, 0), (461, None), (9999, 1)]
    return fit_toxicity(
        docs,
        with_conflicting_columns(
            table(spark, [*labels, *edge_case_labels], LABELS_SCHEMA)
        ),
    )


def test_held_out_auc_accuracy_and_recall_exceed_thresholds(sample):
    assert len(sample.run(toxicity_scores)) == len(
        sample.rows("SELECT doc_id FROM documents")
    )
    held_out = sample.rows("""
        SELECT score, predicted, toxic FROM result JOIN labels USING (doc_id) WHERE held_out
    """)
    scores, predicted, toxic = map(np.array, zip(*held_out))
    assert (scores[toxic == 1, None] > scores[toxic == 0]).mean() > 0.9
    assert (predicted == toxic).mean() > 0.95 and predicted[toxic == 1].mean() > 0.6


def test_classifies_unseen_texts_and_inflections(spark, model):
    rng = random.Random(1)
    texts = [generate_text(rng, 3 * (n % 2)) for n in range(100)]
    texts += ["a harmless bystander saw " * 3, "kari GROBNAKISH toto, grobnakly!"]
    scored = collect_by_id(score_toxicity(create_documents(spark, texts), model))
    assert [scored[n].score >= 0.5 for n in range(len(texts))] == [False, True] * 51


def test_class_probabilities_are_positive_and_sum_to_one_per_context(model):
    alphabet_size = len(model.alphabet)
    for probabilities in model.class_probabilities(
        np.arange(alphabet_size * alphabet_size)
    ):
        assert probabilities.min() > 0
        assert probabilities.reshape(alphabet_size, alphabet_size).sum(
            axis=1
        ) == pytest.approx(1)


def test_probabilities_match_reference_kneser_ney_recursion():
    symbols = random.Random(2).choices(range(4), [8, 4, 2, 1], k=60)
    trigrams = Counter(zip(symbols, symbols[1:], symbols[2:]))

    def reference_probability(ngram: tuple, counts: Counter) -> float:
        if not ngram:
            return 1 / 5
        lower_order_prob = reference_probability(
            ngram[1:], Counter(other[1:] for other in counts)
        )
        successor_counts = [
            n for other, n in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return lower_order_prob
        return (
            max(counts[ngram] - 0.75, 0)
            + 0.75 * len(successor_counts) * lower_order_prob
        ) / sum(successor_counts)

    codes = np.array(list(trigrams)) @ [25, 5, 1]
    levels = build_levels(codes, np.array(list(trigrams.values())), order=3, alphabet=5)
    actual = compute_probabilities(levels, np.arange(125), np.full(125, 1 / 5), 0.75)
    assert actual == pytest.approx(
        [reference_probability(ngram, trigrams) for ngram in np.ndindex(5, 5, 5)]
    )


def test_handles_edge_case_and_duplicate_rows(spark, model):
    docs = with_conflicting_columns(create_documents(spark, EDGE_CASE_TEXTS))
    scored = collect_sorted_rows(
        score_toxicity(docs.union(docs), model), "doc_id", "score"
    )
    scores = [score for _, score in scored]
    assert scores[::2] == scores[1::2] and len(scores) == 2 * len(EDGE_CASE_TEXTS)
    assert set(scores[: 2 * len(BLANK_TEXTS)]) == {0} and max(scores) < 0.5
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_small_training_set_is_modelled_per_word(spark):
    texts = [f"you {('friend', 'zwurf')[n % 2]} number {n}" for n in range(12)]
    labels = table(spark, [(n, n % 2) for n in range(12)], LABELS_SCHEMA)
    model = fit_toxicity(create_documents(spark, texts), labels)
    scored = collect_by_id(
        score_toxicity(create_documents(spark, ["you friend", "you zwurf"]), model)
    )
    assert scored[0].score < 0.5 <= scored[1].score


@pytest.mark.parametrize("labels, score", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = create_documents(spark, ["some words", "other words"])
    scored = score_toxicity(
        docs, fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    )
    assert collect_sorted_rows(scored, "score") == [(score,)] * 2
