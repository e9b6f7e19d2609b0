"""Tests for the line-level quality model: exact inference, held-out accuracy and edge cases."""

import itertools
import random

import numpy as np
import pytest

from skillsift.llm import plans, quality
from skillsift.llm.chain_crf import ChainCrf
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark, market_dir):
    docs = plans.read_corpus_table(spark, market_dir, "documents")
    return plans.train_corpus_quality_model(docs, market_dir)


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    chains = [rng.normal(size=(length, 3)) for length in (1, 9, 2, 4)]
    expected = []
    for chain in chains:
        labels = np.array(list(itertools.product([0, 1], repeat=len(chain))))
        transition_scores = crf.transitions[labels[:, :-1], labels[:, 1:]].sum(axis=1)
        unnormalised_probs = np.exp(labels @ chain @ crf.weights + transition_scores)
        expected += list(unnormalised_probs @ labels / unnormalised_probs.sum())
    is_first = np.concatenate([np.arange(len(chain)) == 0 for chain in chains])
    assert crf.marginals(np.vstack(chains), is_first) == pytest.approx(expected)


def test_accuracy_on_held_out_labels(spark, large_market_dir):
    true_labels = dict(
        corpus.read_table_rows(large_market_dir, "labels", "doc_id", "quality")
    )
    scored_rows = (
        plans.quality_scores(spark, large_market_dir).filter("held_out").collect()
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.97


def test_mixed_document_score_reflects_fraction_of_good_text(spark, market_dir, model):
    true_labels = dict(
        corpus.read_table_rows(market_dir, "labels", "doc_id", "quality")
    )
    texts = corpus.read_table_rows(market_dir, "documents", "doc_id", "text")
    good_text = next(
        text for doc_id, text in texts if true_labels.get(doc_id) and len(text) > 2000
    )
    # Synthetic spam, three times as long as the good text.
    spam = "BUY!! NOW### " * (3 * len(good_text.encode()) // 13)
    mixed_df = corpus.documents(spark, [(1, f"{good_text}\n{spam}")])
    [row] = quality.score_quality(mixed_df, model).collect()
    assert row.score == pytest.approx(0.25, abs=0.08)
    assert row.line_scores[0] > 0.9 > 0.1 > row.line_scores[-1]


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = corpus.make_document_rows(
        [
            *corpus.EDGE_CASE_TEXTS,
            "x\n" * 100_000,
            corpus.generate_prose(random.Random(0), 90),
        ]
    )
    docs = corpus.documents(spark, rows)
    scored_rows = quality.score_quality(docs, model).select("text", "score").collect()
    assert len(scored_rows) == len(rows)
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert len(set(scored_rows)) == len({text for _, text in rows})
    filtered_df = quality.filter_by_quality(docs, model, 0.3)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        sum(s >= 0.3 for _, s in scored_rows),
    )


@pytest.mark.parametrize("rows", [[], [(1, "Some text."), (2, None)]])
def test_scores_are_neutral_without_valid_labels(spark, rows):
    docs = corpus.documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (None, 1), (9, 1)], LABEL_SCHEMA
    )
    scored_df = quality.score_quality(docs, quality.fit_quality_model(docs, labels_df))
    assert [row.score for row in scored_df.collect()] == [0.5] * len(rows)
