"""Score documents with an n-gram model smoothed by deleted interpolation.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of all orders. An order's reliability depends on how often its context was seen, so the mixture
has separate weights for each context-frequency bucket. To learn them, a tuning split of the
training documents is excluded from the counts, and expectation-maximization (EM) finds the weights
that maximize its likelihood. The final model then counts all training documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import text_or_empty
from starforge.llm.ngram_counts import (
    BLOCK_BYTES,
    ESTIMATING,
    TUNING,
    UNSEEN,
    NgramBlock,
    Totals,
    count_ngrams,
    read_blocks,
)
from starforge.session import pickle_module_by_value
from starforge.storage.scratch import Workspace, materialize

pickle_module_by_value(__name__)

DEFAULT_ORDER = 3
MAX_ORDER = 6

# A bucket id encodes the longest observed context and the binary exponent of its frequency.
_FREQUENCY_BUCKETS = 64
# For weight fitting, log probabilities are quantized to quarter bits and stored in one byte.
_STEPS_PER_BIT, _IMPOSSIBLE = 4, 255
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-6
_SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, unigram_score double, score double
"""


@dataclass(frozen=True)
class _Estimates:
    """Per-token probability estimates for each order, and each token's context bucket."""

    by_order: np.ndarray
    buckets: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tuning: Column,
    order: int = DEFAULT_ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and return the log10 ``score`` of every row.

    ``tuning`` selects the training rows used to fit the weights. Tokens are ASCII-lowercased words
    plus an end token. The output also includes ``perplexity``, ``n_tokens``, ``n_known``,
    ``train_tokens`` and a baseline ``unigram_score`` with add-0.5 smoothing.

    Null or empty text yields only the end token, and a null condition is treated as false. Every
    row is counted and scored, including duplicates. Other columns are ignored. Without tuning rows
    all orders get equal weight; without training rows every token maps to the unknown token, with
    probability 1.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 1 and {MAX_ORDER}")
    role = F.when(held_out, UNSEEN).when(tuning, TUNING).otherwise(ESTIMATING)
    texts = docs.select(
        F.col("doc_id").cast("long"), role.alias("role"), text_or_empty().alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        ngram_counts, totals = count_ngrams(texts, order, workspace, block_bytes)
        weights = _learn_weights(ngram_counts, totals, order, workspace)

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _score_block(block, totals, weights)
                for block in read_blocks(batches, order)
            )

        scores = materialize(ngram_counts.mapInArrow(score_batches, _SCORES_SCHEMA))
    return scores.withColumns(
        {
            "train_tokens": F.lit(sum(totals.tokens)).cast("long"),
            "perplexity": F.pow(10, -F.col("score") / F.col("n_tokens")),
        }
    )


def fit_mixture(probabilities: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per column by EM, with the rows weighted by ``counts``.

    Add-one smoothing keeps every weight above zero.
    """
    n_components = probabilities.shape[1]
    weights = np.full(n_components, 1 / n_components)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = weights * (
            (counts / (probabilities @ weights)) @ probabilities
        )
        prev_weights = weights
        weights = (expected_counts + 1) / (counts.sum() + n_components)
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _estimate_probabilities(
    counts: np.ndarray, starts: np.ndarray, n_tokens: int, n_docs: int
) -> _Estimates:
    """Compute each token's maximum-likelihood estimates and context bucket.

    A context is always followed by a token, so its count equals that of the matching n-gram.
    """
    by_order = np.empty(counts.shape)
    n_seen_orders = np.zeros(counts.shape[1], np.int64)
    frequency = np.zeros(counts.shape[1], np.int64)
    context_counts = np.full(counts.shape[1], n_tokens)
    for n, ngram_counts in enumerate(counts):
        by_order[n] = ngram_counts / np.maximum(context_counts, 1)
        n_seen_orders += context_counts > 0
        frequency = np.where(context_counts > 0, context_counts, frequency)
        context_counts = np.roll(ngram_counts, 1)
        context_counts[starts] = n_docs
    return _Estimates(
        by_order, n_seen_orders * _FREQUENCY_BUCKETS + np.frexp(frequency)[1]
    )


def _learn_weights(
    ngram_counts: DataFrame, totals: Totals, order: int, workspace: Workspace
) -> np.ndarray:
    """Return the interpolation weights by bucket: the uniform weight, then one per order.

    Tuning tokens are aggregated by bucket and quantized estimates. That grid has a fixed size, so
    one task can fit a bucket regardless of how many tokens it contains.
    """

    def count_events(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_tuning_events(block, totals) for block in read_blocks(batches, order)
        )

    def fit_bucket(events: pa.Table) -> pa.Table:
        events = events.sort_by("cell")
        bucket = events["bucket"][0].as_py()
        shifts = 8 * np.arange(bucket // _FREQUENCY_BUCKETS)
        quantized = events["cell"].to_numpy()[:, None] >> shifts & 0xFF
        estimates = np.where(
            quantized == _IMPOSSIBLE, 0, np.exp2(-quantized / _STEPS_PER_BIT)
        )
        probabilities = np.insert(estimates, 0, 1 / (totals.vocabulary + 1), axis=1)
        weights = fit_mixture(probabilities, events["n"].to_numpy())
        return pa.table({"bucket": [bucket], "weights": [weights]})

    fitted_weights = workspace.hold(
        ngram_counts.mapInArrow(count_events, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .withColumn("bucket", F.shiftright("cell", 8 * order))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )
    return _build_weight_table(dict(fitted_weights.collect()), order)


def _count_tuning_events(block: NgramBlock, totals: Totals) -> pa.RecordBatch:
    is_tuning = block.roles == TUNING
    lengths = np.diff(block.offsets)
    counts = block.counts[ESTIMATING][:, np.repeat(is_tuning, lengths)]
    starts = np.cumsum(lengths[is_tuning]) - lengths[is_tuning]
    estimates = _estimate_probabilities(
        counts, starts, totals.tokens[ESTIMATING], totals.documents[ESTIMATING]
    )
    cells = estimates.buckets
    for order_probs in estimates.by_order[::-1]:
        with np.errstate(divide="ignore"):
            quantized = np.minimum(
                np.rint(-_STEPS_PER_BIT * np.log2(order_probs)), _IMPOSSIBLE
            )
        cells = cells << 8 | quantized.astype(np.int64)
    return pa.record_batch(list(np.unique(cells, return_counts=True)), ["cell", "n"])


def _build_weight_table(
    fitted_weights: dict[int, list[float]], order: int
) -> np.ndarray:
    """Build the weight lookup table.

    A bucket without tuning tokens falls back to the nearest fitted bucket with the same orders.
    """
    table = np.zeros(((order + 1) * _FREQUENCY_BUCKETS, order + 1))
    for bucket, row in enumerate(table):
        n_components = bucket // _FREQUENCY_BUCKETS + 1
        candidates = sorted(
            other
            for other, weights in fitted_weights.items()
            if len(weights) == n_components
        )
        nearest = min(candidates, key=lambda other: abs(other - bucket), default=None)
        row[:n_components] = fitted_weights.get(nearest, 1 / n_components)
    return table


def _score_block(
    block: NgramBlock, totals: Totals, weights: np.ndarray
) -> pa.RecordBatch:
    counts = block.counts.sum(axis=0)
    starts = block.offsets[:-1]
    n_tokens = sum(totals.tokens)
    estimates = _estimate_probabilities(counts, starts, n_tokens, sum(totals.documents))
    interpolated_probs = weights[estimates.buckets, 0] / (totals.vocabulary + 1)
    for n, order_probs in enumerate(estimates.by_order, start=1):
        interpolated_probs += weights[estimates.buckets, n] * order_probs
    unigram_probs = (counts[0] + 0.5) / (n_tokens + 0.5 * (totals.vocabulary + 1))
    return pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "held_out": block.roles == UNSEEN,
            "n_tokens": np.diff(block.offsets),
            "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), starts),
        }
    )
