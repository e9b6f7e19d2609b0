"""LDA fitting uses every document once per pass and matches a reference implementation."""

import math
import random

import numpy as np
import pytest

from skillsift.models.lda import fit_topics, infer_topic_distributions
from skillsift.models.topics import extract_description_topics
from tests.builders import make_df
from tests.compare import rows

BAG_OF_WORDS_SCHEMA = "id INT, slots ARRAY<INT>, counts ARRAY<DOUBLE>"


@np.vectorize
def digamma(x: float) -> float:
    return (math.lgamma(x + 1e-5) - math.lgamma(x - 1e-5)) / 2e-5


def infer_single_document(topics, indices, counts):
    """Return one document's topic counts and its expected word counts per topic."""
    weights = np.exp(digamma(topics[indices]) - digamma(topics.sum(axis=0)))
    n_topics = topics.shape[1]
    current, previous = np.ones(n_topics), np.inf
    while True:
        scores = weights * np.exp(digamma(current))
        expected = scores * (counts / scores.sum(axis=1))[:, None]
        if np.abs(current - previous).mean() <= 1e-3:
            return current, expected
        current, previous = expected.sum(axis=0) + 1 / n_topics, current


def test_batched_lda_matches_per_document_reference(spark):
    rng = random.Random(2)
    doc_indices = [
        rng.sample(range(200), size) for size in [1, 2, 3, 9, 12, 15, 150] * 3
    ]
    corpus = [
        (n, indices, [rng.uniform(0.1, 5) for _ in indices])
        for n, indices in enumerate(doc_indices)
    ]
    documents = make_df(
        spark, BAG_OF_WORDS_SCHEMA, [(99, [], []), *corpus]
    ).repartition(2)
    initial_topics = np.random.default_rng(3).gamma(100, 1 / 100, (200, 4))
    first_pass, second_pass = (
        fit_topics(documents, initial_topics, passes, 0.1) for passes in (1, 2)
    )

    expected = np.full_like(first_pass, 0.1)
    distributions = []
    for _, indices, counts in corpus:
        topic_counts, word_counts = infer_single_document(first_pass, indices, counts)
        expected[indices] += word_counts
        distributions.append(topic_counts / topic_counts.sum())
    assert second_pass == pytest.approx(expected, abs=1e-2)
    actual = [
        row.mix
        for row in infer_topic_distributions(documents, first_pass)
        .orderBy("id")
        .collect()
    ]
    assert np.array(actual) == pytest.approx(
        np.array([*distributions, [0.25] * 4]), abs=1e-3
    )


def test_topics_are_independent_of_partition_count(spark, settings):
    rng = random.Random(4)
    words = [a + b for a in "bcdfg" for b in "qxz"]
    texts = [
        (str(n), " ".join(rng.choices(words[n % 3 :: 2], k=12))) for n in range(30)
    ]
    jobs_df = make_df(spark, "id STRING, description STRING", texts)
    weights = []
    for n_partitions in ("1", "3"):
        settings({"spark.sql.shuffle.partitions": n_partitions})
        weights.append(
            [row[2] for row in rows(extract_description_topics(jobs_df, n_topics=3))]
        )
    assert weights[0] == pytest.approx(weights[1], abs=1e-3)
