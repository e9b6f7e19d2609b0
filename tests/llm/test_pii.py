"""Tests for PII detection. All names, addresses, numbers and credentials here are synthetic."""

import hashlib
import itertools
import random
import re
from unittest.mock import Mock

import numpy as np
import pytest

from skillsift.llm import pii, pii_graph, plans
from skillsift.llm.pii_patterns import find_pattern_spans
from skillsift.llm.skip_chain import Graph, SkipChainCrf
from tests.llm import corpus


@pytest.fixture(scope="module")
def model(spark, market_dir):
    return pii.fit_pii_model(plans.read_corpus_table(spark, market_dir, "documents"))


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        weighted = [
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(match)[::-1])
        ]
        return (
            14 <= len(weighted) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@@..-+( é",
        "a",
        "b.c",
        "1.2",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+31 20 555 01",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        assert find_pattern_spans(text) == reference_pii_spans(text)


def generate_pii_texts(n_texts: int) -> list[str]:
    """Generate synthetic texts from random fragments of names, fields and credentials."""
    rng = random.Random(0)
    words = [
        "Mr",
        "Mrs",
        "Dear",
        "name",
        "Key",
        " is ",
        " ist ",
        " est ",
        "Émile",
        "swordfish",
    ]
    fragments = [*"   ==::\"'.,;/-_\n xé中7٣²🙂", " " * 21, *words]
    return ["".join(rng.choices(fragments, k=14)) for _ in range(n_texts)]


def test_candidates_match_reference_regex():
    reference_regex = re.compile(
        r"""[=:] ?["']?([^\s"',;/]{5,}[^\s"',;/.])|\b([A-ZÉ]\w*|\w*\d\w*)"""
    )
    for text in generate_pii_texts(20_000):
        expected = [
            match.span(match.lastindex) for match in reference_regex.finditer(text)
        ]
        assert list(pii_graph._iter_candidates(text, 0, len(text))) == expected


def test_token_cues_match_preceding_context():
    for text in generate_pii_texts(20_000):
        for start, *_, cue in pii_graph._find_candidate_tokens(text, set(), set()):
            expected = pii_graph._cue_in(text[:start][-pii_graph._CONTEXT_CHARS :])
            assert cue == expected or (cue == pii_graph._SURNAME and not expected)


def test_context_is_scanned_only_after_separator_or_salutation(monkeypatch):
    monkeypatch.setattr(pii_graph, "_cue_in", cue_spy := Mock(wraps=pii_graph._cue_in))
    text = "Dr. Okafor is here. " + "Then Okafor left. " * 100
    assert pii_graph.Candidates([text], [[]], set()).graph.anchored.shape == (2, 100)
    assert cue_spy.call_count == 2


def test_edges_do_not_cross_duplicate_texts_and_skip_empty_texts():
    text = "Varga met Dr Varga, then Mr Varga and VARGA"
    candidates = pii_graph.Candidates(["", text, " ", text], [[]] * 4, set())
    assert candidates.first_node == [0, 0, 6, 6, 12]
    single_text_edges = ([[1, 2], [3, 4]], [[0, 2], [2, 4], [4, 5]], [[2, 0], [2, 5]])
    for edges, pairs in zip(candidates.graph.edges, single_text_edges):
        assert edges.T.tolist() == pairs + [[a + 6, b + 6] for a, b in pairs]
    assert {
        edges.shape for edges in pii_graph.Candidates([], [], set()).graph.edges
    } == {(2, 0)}


def test_long_repetitive_texts_take_linear_time(model):
    texts = ["a" * 10**6, "7" * 10**6 + ".1.1.1", " @a.b" * 10**5, "Dear Sam " * 10**4]
    assert pii.find_spans(texts, model)[:3] == [[], [], []]


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    crf = SkipChainCrf(rng.normal(size=(3, 5)), rng.normal(scale=0.7, size=(3, 3, 3)))
    edges = [
        np.array(pairs).T for pairs in ([(0, 1), (2, 3)], [(0, 2)], [(1, 3), (1, 4)])
    ]
    exact = np.zeros((3, 5))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        by_edge_type = zip(crf.potentials, edges)
        pairwise_scores = [
            potential[labels[a], labels[b]].sum() for potential, (a, b) in by_edge_type
        ]
        exact[labels, range(5)] += np.exp(
            crf.weights[labels, range(5)].sum() + sum(pairwise_scores)
        )
    actual = crf.marginals(Graph(np.arange(5)[:, None], *edges))
    assert actual == pytest.approx(exact / exact.sum(axis=0), abs=0.02)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("We met Okafor in Lisbon. Okafor was late.", []),
        (
            "We met Dr. Inés Okafor in Lisbon. Okafor was late, said INES.",
            ["Inés Okafor", "Okafor", "INES"],
        ),
        (
            "Ask Varga, or write to j.varga@example.com.",
            ["Varga", "j.varga@example.com"],
        ),
        ("Hello World, said the world to Python 3.", []),
        (
            "Set password=tr0ub4dor and type tr0ub4dor in build a1b2c3.",
            ["tr0ub4dor"] * 2,
        ),
        ("Mr Okafor spoke. " + "Then Okafor left. " * 300, ["Okafor"] * 301),
    ],
    ids=["no cue", "title", "mailbox", "common word", "credential", "many mentions"],
)
def test_single_cue_propagates_to_all_mentions(model, text, expected):
    [spans] = pii.find_spans([text], model)
    assert [text[start:end] for _, start, end in spans] == expected


# The names and credentials are synthetic test data.
FULL_MENTION_CASES = [
    ("Set password=swordfish and then type swordfish.", ["swordfish"] * 2),
    (
        "Set secret=wJ4l/K7MD;bPx,Rf9 and paste wJ4l/K7MD;bPx,Rf9.",
        ["wJ4l/K7MD;bPx,Rf9"] * 2,
    ),
    ('Use password="red fox/9, ok" to log in.', ["red fox/9, ok"]),
    (
        "Set pwd=swordfish in dsn=admin:swordfish@db, not swordfishes.",
        ["swordfish"] * 2,
    ),
    ("We met Dr. Okafor, and later okafor left.", ["Okafor", "okafor"]),
    ("Dear Inés, please sign as ines.", ["Inés", "ines"]),
    ("Mr Baker went to the baker family.", ["Baker", "baker"]),
    ("Sadly the key is lost, and lost it stays.", []),
]


@pytest.mark.parametrize(("text", "expected"), FULL_MENTION_CASES)
def test_detects_full_mentions_case_insensitively(model, text, expected):
    [spans] = pii.find_spans([text], model)
    assert [text[start:end] for _, start, end in spans] == expected


def test_pii_report_matches_reference(spark, market_dir):
    texts = dict(corpus.read_table_rows(market_dir, "documents", "doc_id", "text"))
    n_false_positives = 0
    for row in plans.personal_data(spark, market_dir).collect():
        text = texts.pop(row.doc_id)
        base_spans = [
            f"{k}:{a}:{b}"
            for k, a, b in sorted(reference_pii_spans(text), key=lambda span: span[1])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(","))
        has_secret = bool(re.search('password=|token = "|AKIA', text))
        assert "secret" in row.spans or not has_secret
        n_false_positives += bool(row.spans) and not base_spans and not has_secret
    assert not texts
    assert n_false_positives <= 3


def test_mask_pii_handles_edge_case_rows(spark, model):
    rows = corpus.make_document_rows(
        [*corpus.EDGE_CASE_TEXTS, "🙂 a@10.0.0.1 or 10.0.0.2"]
    )
    docs = corpus.documents(spark, rows)
    masked_df = pii.mask_pii(docs, model)
    assert masked_df.columns == docs.columns
    expected = corpus.make_document_rows(
        [*corpus.EDGE_CASE_TEXTS, "🙂 [EMAIL] or [IP]"]
    )
    assert masked_df.select("doc_id", "text").collect() == expected


def test_empty_input_returns_no_rows(spark):
    docs = corpus.documents(spark, [])
    assert pii.find_pii(docs, pii.fit_pii_model(docs)).collect() == []
