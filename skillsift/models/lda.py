"""Latent Dirichlet allocation by batch variational Bayes (Blei, Ng and Jordan, 2003).

Each document is a row of word indices (``slots``) and their ``counts``. Its topic distribution
takes dozens of cheap iterations to converge, so tasks vectorise them over thousands of documents.
Spark sums the expected counts by word index, and only the fixed-size model is collected to the
driver.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BAG_OF_WORDS_COLUMNS = ["slots", "counts"]
# A document has converged once the mean absolute change in its topic counts is at most this.
_TOLERANCE = 1e-3
_CELLS_PER_BLOCK = 1 << 22
_EPSILON = 1e-30
_NEGLIGIBLE_WEIGHT = 1e-20


def fit_topics(
    documents: DataFrame, topics: np.ndarray, passes: int, word_prior: float
) -> np.ndarray:
    """Iteratively update ``topics``, a count matrix with a row per word and a column per topic.

    Each pass processes every document once.
    """
    for _ in range(passes):
        topics = word_prior + _compute_expected_counts(documents, topics)
    return topics


def infer_topic_distributions(documents: DataFrame, topics: np.ndarray) -> DataFrame:
    """Replace each document's bag of words with ``mix``, its topic proportions, which sum to 1."""
    weights = _compute_word_weights(topics)
    passthrough_schema = documents.drop(*_BAG_OF_WORDS_COLUMNS).schema

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_topics = weights.shape[1]
        for batch in batches:
            distributions = np.full((len(batch), n_topics), 1 / n_topics)
            for rows, word_ids, counts in _blocks(batch, n_topics):
                topic_counts = _infer_topic_counts(weights[word_ids], counts).astype(
                    float
                )
                distributions[rows] = topic_counts / topic_counts.sum(
                    axis=1, keepdims=True
                )
            distribution_array = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * n_topics, distributions.ravel()
            )
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, distribution_array],
                [*passthrough_schema.names, "mix"],
            )

    schema = StructType(
        [*passthrough_schema, StructField("mix", ArrayType(DoubleType()))]
    )
    return documents.mapInArrow(infer_partition, schema)


def _compute_expected_counts(documents: DataFrame, topics: np.ndarray) -> np.ndarray:
    """Compute the expected count of each word in each topic across all documents (the E-step)."""
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        _compute_word_weights(topics)
    )
    topic_cols = [f"topic_{i}" for i in range(topics.shape[1])]

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights = broadcast_weights.value
        totals = np.zeros(weights.shape[::-1])
        for batch in batches:
            for _, word_ids, counts in _blocks(batch, len(topic_cols)):
                word_weights = weights[word_ids]
                topic_weights = _exp_digamma(_infer_topic_counts(word_weights, counts))
                ratios = counts / (
                    (word_weights @ topic_weights[:, :, None])[:, :, 0] + _EPSILON
                )
                for total, topic_weight in zip(totals, topic_weights.T.astype(float)):
                    np.add.at(
                        total,
                        word_ids.ravel(),
                        (ratios * topic_weight[:, None]).ravel(),
                    )
        nonzero_ids = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [nonzero_ids, *(totals[:, nonzero_ids] * weights[nonzero_ids].T)],
            ["slot", *topic_cols],
        )

    schema = ", ".join(["slot BIGINT", *(f"{name} DOUBLE" for name in topic_cols)])
    sums_df = (
        documents.select(_BAG_OF_WORDS_COLUMNS)
        .mapInArrow(compute_partition_counts, schema)
        .groupBy("slot")
        .agg(*map(F.sum, topic_cols))
    )
    word_ids, *columns = (column.to_numpy() for column in sums_df.toArrow().columns)
    broadcast_weights.destroy()
    expected_counts = np.zeros_like(topics)
    expected_counts[word_ids] = np.column_stack(columns)
    return expected_counts


def _blocks(batch: pa.RecordBatch, n_topics: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, word indices and zero-padded counts for documents bucketed by length."""
    word_ids, counts = (
        batch[name].flatten().to_numpy() for name in _BAG_OF_WORDS_COLUMNS
    )
    lengths = batch["slots"].value_lengths().to_numpy()
    starts, (_, buckets) = np.cumsum(lengths) - lengths, np.frexp(lengths)
    for bucket in np.unique(buckets[lengths > 0]):
        bucket_rows = np.flatnonzero(buckets == bucket)
        positions = np.arange(lengths[bucket_rows].max())
        rows_per_block = max(1, _CELLS_PER_BLOCK // (len(positions) * n_topics))
        for rows in np.array_split(bucket_rows, -(-len(bucket_rows) // rows_per_block)):
            is_word = positions < lengths[rows, None]
            flat_indices = np.where(is_word, starts[rows, None] + positions, 0)
            yield rows, word_ids[flat_indices], counts[flat_indices].astype(
                np.float32
            ) * is_word


def _infer_topic_counts(word_weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Infer each document's topic counts (gamma) from its per-topic ``word_weights``."""
    word_weights = np.ascontiguousarray(word_weights.transpose(0, 2, 1))
    gamma = np.ones(word_weights.shape[:2], np.float32)
    topic_counts, rows, is_active = (
        gamma.copy(),
        np.arange(len(word_weights)),
        np.ones(len(word_weights), bool),
    )
    n_topics = word_weights.shape[1]
    uniform_weights = np.full(n_topics, 1 / n_topics, np.float32)
    # Scale the tolerance so rounding error in large counts cannot prevent convergence.
    tolerance = max(_TOLERANCE, 1e-5 * counts.sum(axis=1).max())
    while len(rows):
        topic_weights = _exp_digamma(gamma)
        prev_gamma = gamma
        ratios = counts / ((topic_weights[:, None, :] @ word_weights)[:, 0] + _EPSILON)
        gamma = (
            topic_weights * (word_weights @ ratios[:, :, None])[:, :, 0] + 1 / n_topics
        )
        converged = is_active & ~(
            np.abs(gamma - prev_gamma) @ uniform_weights > tolerance
        )
        if converged.any():
            topic_counts[rows[converged]], is_active[converged] = (
                gamma[converged],
                False,
            )
            # Dropping rows copies the remaining ones, so wait until enough have converged.
            if np.count_nonzero(is_active) < 0.75 * len(rows):
                state = (rows, word_weights, counts, gamma, is_active)
                rows, word_weights, counts, gamma, is_active = [
                    array[is_active] for array in state
                ]
    return topic_counts


def _compute_word_weights(topics: np.ndarray) -> np.ndarray:
    """Compute each word's weight per topic. Only the ratios matter, so float32 is sufficient."""
    weights = _exp_digamma(topics) / _exp_digamma(topics.sum(axis=0))
    weights /= weights.max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
    return np.where(weights > _NEGLIGIBLE_WEIGHT, weights, 0).astype(np.float32)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to five digits.

    Evaluates the asymptotic series at x + 4, then applies the digamma recurrence four times.
    """
    z, product = x + 3.5, x * (x + 3)
    series = z + (1 / 24 - (37 / 5760) / (z * z)) / z
    return series * np.exp((-2 * x - 3) * (1 / product + 1 / (product + 2)))
