"""Tests for encoding, token counting and sequence packing against the tokenizers library."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from skillsift.llm import bpe, plans, token_counts
from skillsift.llm.packing import PackingConfig, find_optimal_splits, pack_documents
from tests.llm import corpus

TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    corpus.generate_prose(random.Random(1), 3000),
    "Last one. Really.",
]


def unpack_token_ids(value) -> list[int]:
    return np.frombuffer(value, "<u4").tolist()


def generate_random_texts(n_texts: int, n_fragments: int) -> list[str]:
    rng = random.Random(2)
    source = " ".join(filter(None, corpus.EDGE_CASE_TEXTS))
    fragments = [
        source[start : start + rng.randint(1, 20)] for start in range(len(source))
    ]
    return ["".join(rng.choices(fragments, k=n_fragments)) for _ in range(n_texts)]


@pytest.mark.parametrize("name", [corpus.WORD_BPE, corpus.BYTE_BPE])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer = corpus.load_reference_tokenizer(name)
    path = corpus.tokenizer_path(name)
    rows = corpus.make_document_rows([*generate_random_texts(200, 10), *TEXTS])
    docs_df = corpus.documents(spark, rows)
    for result_df in (
        bpe.round_trip(docs_df, path),
        bpe.decode(bpe.encode(docs_df, path), path),
    ):
        actual = result_df.collect()
        assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
        for row in actual:
            ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
            assert (unpack_token_ids(row.ids), row.n_tokens) == (ids, len(ids))
            assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [corpus.WORD_BPE, corpus.BYTE_BPE])
def test_chunked_token_counts_are_exact_and_overlap_grows(spark, monkeypatch, name):
    overlaps, original_cut = [], token_counts._cut
    monkeypatch.setattr(
        token_counts,
        "_cut",
        lambda *args: overlaps.append(args[2]) or original_cut(*args),
    )
    long_word_text = (
        corpus.generate_prose(random.Random(3), 99) + "ab" * 700 + " and the rest" * 50
    )
    rows = corpus.make_document_rows(
        [*generate_random_texts(30, 300), long_word_text, "a" + " " * 900 + "b", *TEXTS]
    )
    docs_df = corpus.documents(spark, rows)
    tokenizer = corpus.load_reference_tokenizer(name)
    counts_df = token_counts.count_tokens(docs_df, corpus.tokenizer_path(name), 200, 80)
    assert Counter(
        counts_df.select("doc_id", "n_bytes", "n_tokens").collect()
    ) == Counter(
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    )
    assert overlaps[:2] == [80, 640]


def test_optimal_splits_match_brute_force_cost():
    rng = random.Random(4)
    for _ in range(200):
        offsets = list(itertools.accumulate(rng.choices(range(1, 9), k=9), initial=0))
        penalties = dict(zip(offsets, [0, *rng.choices([0, 2, 15], k=8), 0]))

        def cost(starts, offsets=offsets, penalties=penalties):
            lengths = np.diff([*starts, offsets[-1]])
            return (
                sum(10 - lengths)
                + sum(map(penalties.get, starts))
                + 999 * (max(lengths) > 10)
            )

        candidates = (
            c for n in range(9) for c in itertools.combinations(offsets[1:-1], n)
        )
        min_cost = min(cost([0, *splits]) for splits in candidates)
        assert (
            cost(find_optimal_splits(offsets, list(penalties.values()), 10)) == min_cost
        )


def test_packing_prefers_document_and_sentence_boundaries(spark):
    rows = [(1, "a b c"), (2, "a b"), (3, "a b c . d e f . g h i"), (4, "a")]
    segments_df = pack_documents(
        corpus.documents(spark, rows), packing=PackingConfig(window=8)
    )
    layout_df = segments_df.select("doc_id", "start", "length", "sequence_id", "offset")
    assert sorted(layout_df.collect()) == [
        (1, 0, 4, 0, 0),
        (2, 0, 3, 0, 4),
        (3, 0, 8, 7, 0),
        (3, 8, 4, 15, 0),
        (4, 0, 2, 15, 4),
    ]


def assert_packed(segments, rows, window: int) -> int:
    """Assert that the segments reconstruct the documents in order; return the sequence count."""
    tokenizer = corpus.load_reference_tokenizer()
    sequence_lengths = Counter()
    unpacked = []
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
        if segment.start == 0:
            unpacked.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.start, segment.length) == (
            len(unpacked[-1][2]),
            len(unpack_token_ids(segment.ids)),
        )
        unpacked[-1][2].extend(unpack_token_ids(segment.ids))
    assert max(sequence_lengths.values()) <= window
    assert all(total == len(ids) for _, total, ids in unpacked)
    assert Counter((doc_id, *ids) for doc_id, _, ids in unpacked) == Counter(
        (doc_id, *tokenizer.encode(text or "").ids, 1) for doc_id, text in rows
    )
    doc_ids = [-1 if doc_id is None else doc_id for doc_id, _, _ in unpacked]
    assert doc_ids == sorted(doc_ids)
    return len(sequence_lengths)


def test_packing_preserves_token_ids_across_shards(spark, spread_out):
    rows = corpus.make_document_rows(["no sentence end " * 200, *TEXTS])
    segments_df = pack_documents(
        corpus.documents(spark, rows), None, PackingConfig(64, shard_tokens=100)
    )
    assert_packed(segments_df.collect(), rows, 64)


def test_corpus_packing_has_high_utilization(spark, market_dir):
    rows = corpus.read_table_rows(market_dir, "documents", "doc_id", "text")
    segments = plans.build_packing_report(
        plans.read_corpus_table(spark, market_dir, "documents")
    ).collect()
    assert sum(segment.length for segment in segments) > 0.985 * 2048 * assert_packed(
        segments, rows, 2048
    )
    assert all(segment.ids_crc32 == zlib.crc32(segment.ids) for segment in segments)


@pytest.mark.parametrize(
    "operator", [bpe.round_trip, token_counts.count_tokens, pack_documents]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(corpus.documents(spark, [])).collect() == []
