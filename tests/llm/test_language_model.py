"""Test n-gram scores against an in-memory reference model, and accuracy on held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import ngram_counts
from starforge.llm.language_model import fit_mixture, score_documents
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
)
from tests.support import assert_rows

START, END = object(), object()


def tokenize_text(text):
    return [*split_lowercase_words(text), END]


def extract_ngram_events(text):
    """Pair each token with its unigram, bigram and trigram contexts."""
    padded = [START, START, *tokenize_text(text)]
    return [([(), (b,), (a, b)], c) for a, b, c in zip(padded, padded[1:], padded[2:])]


def generate_markov_texts(count):
    """Generate texts in which each word is usually determined by the previous two."""
    rng, texts = random.Random(1), []
    for _ in range(count):
        words = [rng.randrange(12), rng.randrange(12)]
        while rng.random() > 0.03:
            next_word = (words[-2] * 5 + words[-1]) % 12
            words.append(
                next_word if rng.random() < 0.8 else int(rng.paretovariate(0.5))
            )
        texts.append(" ".join(f"w{word}" for word in words))
    return texts


def score_by_remainder(docs, **kwargs):
    remainder = F.col("doc_id") % 4
    scores = score_documents(
        docs, held_out=remainder == 0, tuning=remainder == 1, **kwargs
    )
    return scores.orderBy("doc_id").collect()


def test_scores_match_reference_model(spark, monkeypatch):
    texts = generate_markov_texts(600)
    uniform_prob = 1 / (
        len({t for n, text in enumerate(texts) if n % 4 for t in tokenize_text(text)})
        + 1
    )

    def fit_model(folds):
        events = [
            e
            for n, text in enumerate(texts)
            if n % 4 in folds
            for e in extract_ngram_events(text)
        ]
        ngrams = Counter((c, token) for contexts, token in events for c in contexts)
        context_counts = Counter(c for contexts, _ in events for c in contexts)

        def estimate(contexts, token):
            seen = [c for c in contexts if context_counts[c]]
            probs = [
                uniform_prob,
                *[ngrams[c, token] / context_counts[c] for c in seen],
            ]
            return (len(seen), context_counts[seen[-1]].bit_length()), probs

        return estimate

    train_model = fit_model({2, 3})
    full_model = fit_model({1, 2, 3})
    tuning_probs = defaultdict(list)
    for bucket, probs in (
        train_model(*event)
        for text in texts[1::4]
        for event in extract_ngram_events(text)
    ):
        tuning_probs[bucket].append(probs)
    weights = {
        b: fit_mixture(np.array(p), np.ones(len(p)))
        for b, p in sorted(tuning_probs.items())
    }

    def score(event):
        (n_seen, frequency), probs = full_model(*event)
        nearest_bucket = min(
            (b for b in weights if b[0] == n_seen), key=lambda b: abs(b[1] - frequency)
        )
        return math.log10(weights[nearest_bucket] @ probs)

    docs = documents(spark, enumerate(texts))
    actual = [row.score for row in score_by_remainder(docs)]
    # The weights are learned from rounded estimates, so they differ slightly.
    assert actual == pytest.approx(
        [sum(map(score, extract_ngram_events(text))) for text in texts], rel=0.01
    )

    monkeypatch.setattr(ngram_counts, "_NGRAMS_PER_SHARD", 300)
    sharded_scores = [
        row.score for row in score_by_remainder(docs.repartition(3), block_bytes=9000)
    ]
    assert sharded_scores == pytest.approx(actual, rel=1e-12)


def test_trigram_model_outperforms_unigram_on_held_out_text(spark):
    docs = documents(spark, enumerate(generate_markov_texts(800)))
    unigram_score, trigram_score = (
        sum(row.score for row in score_by_remainder(docs, order=order) if row.held_out)
        for order in (1, 3)
    )
    assert trigram_score > 0.65 * unigram_score


def test_expectation_maximization_recovers_mixture_weights():
    probs = np.array([[0.8, 0.1], [0.1, 0.3], [0.1, 0.6]])
    assert fit_mixture(probs, 1e6 * probs @ [0.3, 0.7]) == pytest.approx(
        [0.3, 0.7], abs=1e-3
    )


def test_empty_corpus_or_training_set(spark):
    all_rows = F.lit(True)
    assert score_documents(documents(spark, []), all_rows, all_rows).isEmpty()
    scores = score_documents(documents(spark, [(1, "a b")]), all_rows, all_rows)
    assert_rows(
        scores.select("n_tokens", "n_known", "train_tokens", "score"), [(3, 0, 0, 0.0)]
    )
