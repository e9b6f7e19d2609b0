"""Tests for substring deduplication, validated against a brute-force sliding window index."""

import hashlib
import random
import re
from collections import Counter

import pytest

from skillsift.llm import plans
from skillsift.llm.suffix_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from tests.llm import corpus


def brute_force_dedup(rows, window_size: int):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, content in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(content) - window_size + 1):
            min_id_by_window.setdefault(content[start : start + window_size], doc_id)
    for doc_id, content in encoded_rows:
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[content[start : start + window_size]] < doc_id
            ):
                duplicate_mask[start : start + window_size] = b"x" * window_size
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ), kept_bytes


@pytest.mark.parametrize("size", [17, 50])
def test_duplicate_substrings_match_brute_force(spark, spread_out, size):
    rng = random.Random(size)
    source = corpus.generate_prose(rng, 400)
    long_text = corpus.generate_prose(rng, 25_000)
    fragments = [
        source[start : start + rng.randint(5, 120)]
        for start in range(0, len(source), 9)
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(150)),
        *("".join(rng.choices("ab", [30, 1], k=200)) for _ in range(20)),
        *("x" * length for length in (size - 1, size - 1, size, size + 1, 70_000)),
        *(long_text, long_text[30_000:] + long_text[:70_001], source, source),
    ]
    rows = [
        *corpus.make_document_rows(texts),
        (-(1 << 62), fragments[3]),
        (1 << 62, source),
    ]
    actual = find_duplicate_substrings(
        corpus.documents(spark, rows), size, block_bytes=8000
    ).collect()
    assert Counter(
        (r.doc_id, tuple(r.removed), bytes(r.kept_bytes)) for r in actual
    ) == Counter(brute_force_dedup(rows, size))


def test_repeated_passages_report_matches_brute_force(spark, market_dir):
    rows = corpus.read_table_rows(market_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, kept_bytes in brute_force_dedup(rows, 50):
        n_removed = sum(b - a for a, b in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + n_removed, n_removed, len(spans), digest)
        )
    assert sorted(plans.repeated_passages(spark, market_dir).collect()) == sorted(
        expected
    )


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    shared = "0123456789" * 2 + "abcdefghijklmnopqrstuvwxyzABCD"
    docs = corpus.documents(spark, [(1, f"{shared}é"), (2, f"<{shared}è>"), (3, None)])
    result = remove_duplicate_substrings(docs)
    assert result.columns == docs.columns
    assert dict(result.select("doc_id", "text").collect()) == {
        1: f"{shared}é",
        2: "<>",
        3: None,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, corpus.generate_prose(random.Random(0), 50)), (2, "short")]]
)
def test_input_without_duplicates_is_unchanged(spark, rows):
    result = remove_duplicate_substrings(corpus.documents(spark, rows))
    assert sorted(result.select("doc_id", "text").collect()) == rows
