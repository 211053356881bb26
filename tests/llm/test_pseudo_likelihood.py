import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    tokenize_on_whitespace,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemark.llm import pseudo_likelihood
from tidemark.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from tidemark.llm.queries import masked_lm_scores
from tidemark.llm.window_network import WindowNetwork

NETWORK = WindowNetwork(inputs=6, outputs=4, embedding=3, hidden=5)


def random_parameters() -> np.ndarray:
    return np.random.default_rng(0).normal(
        size=len(NETWORK.initial(np.full(4, 0.25), 0))
    )


def generate_phrases(rng: random.Random) -> str:
    return " ".join(f"open{n} middle{n} close{n}" for n in rng.choices(range(10), k=30))


def test_gradient_matches_finite_differences():
    parameters = random_parameters()
    inputs = np.array([0, 0, 1, 2, 5, 2, 3, 0, 0])
    targets = np.array([1, 0, -1, 3, 2])

    def loss(delta: np.ndarray) -> float:
        return -NETWORK.log_probabilities(parameters + delta, inputs, targets)[
            targets >= 0
        ].sum()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(parameters))
    ]
    assert NETWORK.gradient(parameters, inputs, targets) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_prediction_uses_bidirectional_context_and_ignores_masked_token():
    def predict_log_probs(inputs: np.ndarray) -> list[float]:
        targets = np.arange(4)[:, None]
        return [
            NETWORK.log_probabilities(random_parameters(), inputs, t)[0]
            for t in targets
        ]

    window = np.arange(5)
    assert np.exp(predict_log_probs(window)).sum() == pytest.approx(1)
    changed = [
        predict_log_probs(np.where(window == n, 5, window)) != predict_log_probs(window)
        for n in range(5)
    ]
    assert changed == [True, True, False, True, True]


def test_held_out_perplexity_is_below_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(0)
    model = fit_masked_model(
        create_documents(spark, [generate_phrases(rng) for _ in range(3000)]), rounds=2
    )
    held_out = generate_phrases(rng)
    shuffled = " ".join(rng.sample(held_out.split(), 90))
    docs = create_documents(spark, [held_out, shuffled, held_out, "never seen"])
    scored = collect_by_id(score_pseudo_likelihood(docs, model))
    assert scored[0].pseudo_perplexity < 3 and scored[1].pseudo_perplexity > 30
    assert scored[2].log_likelihood == pytest.approx(scored[0].log_likelihood, rel=1e-4)
    assert scored[1].pseudo_perplexity < scored[3].pseudo_perplexity < math.inf


@pytest.mark.parametrize("max_common_tokens", [0, 3, 10_000])
def test_untrained_model_matches_exact_unigram_likelihood(spark, max_common_tokens):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(200)}" for _ in range(40)) for _ in range(20)]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, "one"), (None, "one")]
    docs = with_conflicting_columns(table(spark, rows))
    model = fit_masked_model(docs, epochs=0, max_common_tokens=max_common_tokens)
    scored = collect_sorted_rows(score_pseudo_likelihood(docs, model))

    counts = Counter(word for _, text in rows for word in tokenize_on_whitespace(text))
    log_probs = {word: math.log(n / (counts.total() + 1)) for word, n in counts.items()}
    assert len(scored) == len(rows)
    for id_, n_tokens, log_likelihood, perplexity in scored:
        words = tokenize_on_whitespace(dict(rows)[id_])
        assert n_tokens == len(words) and (perplexity is None) == (not words)
        assert log_likelihood == pytest.approx(
            sum(map(log_probs.get, words)), abs=1e-5 * n_tokens
        )


def test_model_is_independent_of_tree_aggregation_fan_in(spark, monkeypatch):
    docs = spark.range(200, numPartitions=5).selectExpr(
        "concat('a b', id % 7, ' c') AS text"
    )
    expected = fit_masked_model(docs, rounds=1).predictor.parameters
    monkeypatch.setattr(pseudo_likelihood, "UPDATES_PER_SUM", 2)
    assert np.array_equal(
        fit_masked_model(docs, rounds=1).predictor.parameters, expected
    )


def test_training_on_sample_documents_improves_on_unigram_baseline(sample):
    scored = sample.run(masked_lm_scores)
    texts = sample.rows("SELECT text FROM documents")
    counts = np.array(
        list(
            Counter(
                w for [text] in texts for w in tokenize_on_whitespace(text)
            ).values()
        )
    )
    assert (
        len(scored) == len(texts)
        and scored["n_tokens"].to_numpy().sum() == counts.sum()
    )
    gain = scored["log_likelihood"].to_numpy().sum() - counts @ np.log(
        counts / counts.sum()
    )
    assert gain / counts.sum() > 0.1


def test_empty_input_returns_no_scores(spark):
    docs = create_documents(spark, [])
    assert score_pseudo_likelihood(docs, fit_masked_model(docs)).collect() == []
