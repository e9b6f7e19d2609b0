"""Tests for bottom-k sketches, validated against exact shingle sets."""

import random

import pytest
from pyspark.sql.functions import col

from skillsift.llm import fingerprints
from tests.llm import corpus


def estimate_similarities(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "first string, second string")
    a, b = col("a"), col("b")
    sketches_df = fingerprints.add_sketches(pairs_df, {"a": "first", "b": "second"})
    estimates = fingerprints.estimate_jaccard(a, b), fingerprints.estimate_containment(
        a, b
    )
    return sketches_df.select(
        *estimates, fingerprints.estimate_distinct_shingles(a)
    ).collect()


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        ("a b c d e f", "A b\nc d e f g h"),
        (None, " "),
        ("a", ""),
        ("a b", "a  b"),
    ]
    assert estimate_similarities(spark, pairs) == [
        (0.5, 1, 2),
        (1, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    words = [f"w{i}" for i in range(300_000)]
    pair = " ".join(words[:200_000] * 2), " ".join(words[100_000:])
    [(jaccard, containment, n_distinct)] = estimate_similarities(spark, [pair])
    assert jaccard == pytest.approx(1 / 3, abs=0.12)
    assert containment == pytest.approx(1 / 2, abs=0.13)
    assert n_distinct == pytest.approx(200_000, rel=0.25)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = corpus.generate_prose(random.Random(0), 3000).split()
    chunks = [
        (1, " ".join(words[start : start + 1004])) for start in range(0, 3000, 1000)
    ]
    docs = corpus.documents(spark, [*chunks, (2, " ".join(words)), (None, None)])
    merged = dict(
        fingerprints.merge_sketches(
            fingerprints.add_sketches(docs), ["doc_id"]
        ).collect()
    )
    assert merged[1] == merged[2] == sorted(merged[2])
    assert (len(merged[2]), merged[None]) == (fingerprints.DEFAULT_K, [])


@pytest.mark.parametrize(
    "rows", [[], corpus.make_document_rows(corpus.EDGE_CASE_TEXTS)]
)
def test_every_row_gets_a_fingerprint(spark, rows):
    sketches_df = fingerprints.add_sketches(corpus.documents(spark, rows))
    actual = sketches_df.select(
        "text", "sketch", fingerprints.to_hex(col("sketch"))
    ).collect()
    assert len(actual) == len(rows)
    assert all(
        fingerprint == "".join(f"{h:016x}" for h in sketch)
        for _, sketch, fingerprint in actual
    )
    assert len({(text, fingerprint) for text, _, fingerprint in actual}) == len(
        {text for _, text in rows}
    )
