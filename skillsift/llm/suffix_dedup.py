"""Exact substring deduplication: remove long substrings that occur in an earlier document.

Candidate suffixes (:mod:`~skillsift.llm.passages`) are ranked by prefix doubling
(:mod:`~skillsift.llm.prefix_doubling`). Identical passages are ranked only once, so duplicates add
no ranking cost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    flatten,
    lit,
    size,
    struct,
    transform,
    when,
)

from skillsift.llm import arrays
from skillsift.llm.passages import find_candidate_passages
from skillsift.llm.prefix_doubling import pack_into_blocks, find_repeated_spans
from skillsift.llm.runtime import (
    row_key,
    checkpoint_and_cleanup,
    ship_package,
    text_or_empty,
)

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_DEDUP_RESULT_TYPE = pa.struct(
    [
        ("removed", pa.list_(_SPAN_TYPE)),
        ("kept_bytes", pa.binary()),
        ("kept_text", pa.string()),
    ]
)


def find_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 1 << 20
) -> DataFrame:
    """Find all bytes in a substring of ``min_bytes`` that also occurs under a lower ``doc_id``.

    Texts are compared as unmodified UTF-8. Matches never cross document boundaries, and repeats
    within a document are ignored. Adds or replaces three columns: ``removed``, the maximal
    duplicate spans (end-exclusive); ``kept_bytes``, the remaining bytes; and ``kept_text``, which
    also drops partial characters left at span boundaries.

    Null text is treated as empty. Rows with the same id do not affect each other, and duplicate
    rows get the same result. Rows with a null id are excluded from matching. Empty input gives
    empty output. Each task sorts about ``block_bytes`` suffixes at a time.
    """
    input_df = docs.drop(*(field.name for field in _DEDUP_RESULT_TYPE))
    return _with_dedup_results(input_df, min_bytes, block_bytes).select(
        "row.*", "cut.*"
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 1 << 20
) -> DataFrame:
    """Replace each non-null text with its ``kept_text`` from :func:`find_duplicate_substrings`."""
    kept_text = when(col("row.text").isNotNull(), col("cut.kept_text"))
    results = _with_dedup_results(docs, min_bytes, block_bytes)
    return results.select(col("row").withField("text", kept_text).alias("row")).select(
        "row.*"
    )


def _with_dedup_results(docs: DataFrame, min_bytes: int, block_bytes: int) -> DataFrame:
    """Return each input ``row`` with its deduplication result in the ``cut`` struct."""
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    ship_package(docs.sparkSession)

    @arrow_udf(
        "removed array<struct<start long, end long>>, kept_bytes binary, kept_text string"
    )
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in arrays.slice_by_weight(
                pc.binary_length(texts).to_numpy(), 2 << 20
            ):
                yield pa.array(
                    map(_cut, texts[chunk].to_pylist(), spans[chunk].to_pylist()),
                    _DEDUP_RESULT_TYPE,
                )

    keyed = docs.select(struct("*").alias("row"), row_key().alias("key"))
    joined = keyed.join(
        _find_duplicate_spans(docs, min_bytes, block_bytes), "key", "left"
    )
    text_bytes = text_or_empty("row.text").cast("binary")
    return joined.select("row", remove_spans(text_bytes, "spans").alias("cut"))


def _find_duplicate_spans(
    docs: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Return the unordered ``spans`` to remove per row ``key``, as alternating starts and ends."""
    passages = checkpoint_and_cleanup(find_candidate_passages(docs, min_bytes))
    distinct = passages.groupBy("passage", "anchor", "length", "bytes")
    distinct = checkpoint_and_cleanup(distinct.agg(F.min("doc_id").alias("owner")))
    passages = checkpoint_and_cleanup(passages.drop("anchor", "bytes"), passages)
    blocks = checkpoint_and_cleanup(pack_into_blocks(distinct, block_bytes), distinct)
    repeated_spans = find_repeated_spans(blocks, min_bytes, block_bytes)

    # A passage is entirely duplicate in every document after the first one that contains it.
    full_span = array(lit(0), "length")
    passage_spans = when(col("doc_id") > col("owner"), full_span).otherwise(
        col("spans")
    )
    doc_spans = passages.join(repeated_spans, "passage").select(
        struct(col("doc_id").alias("id"), "content").alias("key"),
        transform(passage_spans, lambda offset: offset + col("start")).alias("spans"),
    )
    by_document = doc_spans.filter(size("spans") > 0).groupBy("key")
    spans = by_document.agg(flatten(collect_set("spans")).alias("spans"))
    return checkpoint_and_cleanup(spans, passages, repeated_spans)


def _cut(text: bytes, spans: list[int] | None) -> tuple:
    if not spans:
        return [], text, text
    starts, ends = np.sort(spans[0::2]), np.sort(spans[1::2])
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)].tolist()
    ends = ends[np.append(has_gap, True)].tolist()
    kept_segments = [text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])]
    kept_text = "".join(segment.decode(errors="ignore") for segment in kept_segments)
    return list(zip(starts, ends)), b"".join(kept_segments), kept_text
