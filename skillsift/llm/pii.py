"""Finding and masking personal data.

Patterns find what has a fixed form. A skip-chain conditional random field adds names and secrets,
which only their context gives away, and carries each finding to the other mentions in the document.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, when

from skillsift.llm import arrays
from skillsift.llm.pii_examples import generate_examples
from skillsift.llm.pii_graph import LABELS, N_FEATURES, Candidates, find_common_words
from skillsift.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from skillsift.llm.runtime import ship_package, sample_training_rows, text_or_empty
from skillsift.llm.skip_chain import SkipChainCrf

PII_KINDS = (*PATTERN_KINDS, *LABELS[1:])

_BLOCK_BYTES = 1 << 20
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class PiiModel(NamedTuple):
    """The random field, and the lower-case words that its training texts use as plain words."""

    field: SkipChainCrf
    ordinary: frozenset[str]


def fit_pii_model(
    docs: DataFrame, n_examples: int = 400, max_chars: int = 2000
) -> PiiModel:
    """Learn without annotations, from invented names and secrets put into texts of ``docs``.

    The sample is at most ``n_examples`` texts of at most ``max_chars``, chosen by their hash. It
    teaches the field what the harmless capitalised words of this corpus look like.
    """
    texts = docs.select(text_or_empty().alias("text")).filter(
        length("text").between(1, max_chars)
    )
    carriers = sample_training_rows(texts, n_examples, docs.count()).collect()
    return fit_annotated(generate_examples([row.text for row in carriers], n_examples))


def fit_annotated(examples: Sequence[tuple[str, list[Span]]]) -> PiiModel:
    """Learn from texts with their (kind, start, end) of the kinds ``name`` and ``secret``."""
    texts = [text for text, _ in examples]
    known = [find_pattern_spans(text) for text in texts]
    ordinary = find_common_words(
        texts, [[*a, *b] for a, (_, b) in zip(known, examples)]
    )
    candidates = Candidates(texts, known, ordinary)
    labels = np.zeros(len(candidates.starts), np.int64)
    borders = candidates.first_node
    for (_, spans), first, last in zip(examples, borders, borders[1:]):
        for kind, start, end in spans:
            low, high = first + np.searchsorted(
                candidates.starts[first:last], [start, end]
            )
            labels[low:high] = LABELS.index(kind)
    return PiiModel(
        SkipChainCrf.fit(candidates.graph, labels, (len(LABELS), N_FEATURES)), ordinary
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add or replace ``spans``: the ``kind``, ``start`` and ``end`` of all personal data in a text.

    Offsets are code points, with the end excluded. Spans are ordered by start and then as in
    ``KINDS``; those of different patterns may overlap. A null or empty text has none. Rows are
    independent, so repeated rows stay, other columns are kept and an empty table stays empty.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("array<struct<kind string, start long, end long>>")
    def spans_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_blocks(batches, _BLOCK_BYTES):
            yield pa.array(find_spans(texts.to_pylist(), model), _SPANS_TYPE)

    return docs.withColumn("spans", spans_of(text_or_empty()))


def mask_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace what :func:`find_pii` finds in ``text`` by its kind, as in ``[EMAIL]``.

    Overlapping spans become one mark. A null text stays null, and no other column changes.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in arrays.iter_blocks(batches, _BLOCK_BYTES):
            texts = block.to_pylist()
            yield pa.array(map(_mask, texts, find_spans(texts, model)), pa.string())

    return docs.withColumn(
        "text", when(col("text").isNotNull(), masked(text_or_empty()))
    )


def find_spans(texts: Sequence[str], model: PiiModel) -> list[list[Span]]:
    """Within a task: the ordered spans of each text. The words of one name are one span."""
    found = [find_pattern_spans(text) for text in texts]
    candidates = Candidates(texts, found, model.ordinary)
    labels = model.field.marginals(candidates.graph).argmax(axis=0)
    left, right = candidates.graph.adjacent
    continues = np.zeros(len(labels) + 1, bool)
    continues[right] = labels[left] == labels[right]
    firsts = np.flatnonzero((labels > 0) & ~continues[:-1])
    lasts = np.flatnonzero((labels > 0) & ~continues[1:])
    owners = np.searchsorted(candidates.first_node, firsts, "right") - 1
    starts = candidates.starts[firsts].tolist()
    ends = candidates.ends[lasts].tolist()
    for owner, label, start, end in zip(owners, labels[firsts], starts, ends):
        found[owner].append((LABELS[label], start, end))
    return [
        sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))
        for spans in found
    ]


def _mask(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
