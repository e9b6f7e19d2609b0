"""Exact token counts, with very large documents split into overlapping chunks across tasks.

The chunks of a long text are encoded independently, with offsets. Tokens near either end of a
chunk may be wrong, so adjacent chunks are merged at a boundary in their overlap that is guaranteed
to be a token boundary of the full text:

* Both chunks start a pre-token there and encode it to the same ids. BPE merges stay within
  pre-tokens, and the pre-tokenizer pattern has no lookbehind, so from there on the right chunk
  tokenizes the text as the left one does; the left one is correct by induction from the start.
* It is far enough from both chunk edges that no truncated word or special token reaches it.
* Unicode normalisation cannot combine characters across it.

If an overlap has no such boundary, the tokens up to the last merge point are kept, and the rest of
the text is re-chunked with a larger overlap.
"""

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    get,
    lag,
    lead,
    length,
    lit,
    map_keys,
    octet_length,
    sha2,
    struct,
    substr,
    substring_index,
    try_element_at,
    when,
)

from skillsift.llm import arrays
from skillsift.llm.bpe import encode_texts
from skillsift.llm.runtime import checkpoint_and_cleanup, text_or_empty
from skillsift.llm.vocabulary import Vocabulary, load_vocabulary, broadcast_vocabulary

_CHUNK_GROWTH_FACTOR = 8
_BOUNDARIES_TYPE = pa.map_(pa.string(), pa.int64())
_ENCODED_CHUNK_TYPE = pa.struct(
    [("n_tokens", pa.int64()), ("head", _BOUNDARIES_TYPE), ("tail", _BOUNDARIES_TYPE)]
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each ``text``, without adding special tokens.

    The counts do not depend on chunk or overlap size. A text that fits in one chunk is counted
    without a shuffle; longer texts are deduplicated before encoding. Null text is treated as empty,
    duplicate rows are preserved, and empty input gives empty output. Other columns are preserved
    unless they share a name with an output column.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    source = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode_texts(batches, load_vocabulary(source.value)):
            yield ids.value_lengths().cast(pa.int64())

    text = text_or_empty()
    digest = sha2(text_or_empty(), 256).alias("digest")
    sized_df = docs.drop("n_tokens").withColumn(
        "n_bytes", octet_length(text).cast("long")
    )
    is_long = (octet_length(text) > chunk_chars) & (length(text) > chunk_chars)
    long_texts_df = sized_df.filter(is_long).select(digest, text.alias("text"))
    totals_df = _count_tokens_in_chunks(
        long_texts_df, source, chunk_chars, overlap_chars
    )
    long_docs_df = (
        sized_df.filter(is_long)
        .select(struct("*").alias("row"), digest)
        .join(totals_df, "digest")
    )
    short_docs_df = sized_df.filter(~is_long).withColumn(
        "n_tokens", count_tokens_udf(text)
    )
    return short_docs_df.union(long_docs_df.select("row.*", "n_tokens"))


def _count_tokens_in_chunks(
    texts: DataFrame, source: Broadcast, size: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``digest``. At worst, retries end when a text fits in one chunk."""
    attempts = []
    pending_df = texts.withColumn("origin", lit(0))
    while True:
        size = max(size, 2 * overlap)
        chunks_df = _cut(pending_df, size, overlap).dropDuplicates(["digest", "start"])
        attempts.append(
            checkpoint_and_cleanup(
                _merge_chunk_counts(_encode_chunks(chunks_df, source, size, overlap))
            )
        )
        failed_df = attempts[-1].select("digest", "origin").dropna()
        if failed_df.isEmpty():
            break
        remaining_text = substr("text", col("origin") + 1)
        pending_df = texts.join(failed_df, "digest").withColumn("text", remaining_text)
        overlap *= _CHUNK_GROWTH_FACTOR
    partial_counts_df = functools.reduce(DataFrame.union, attempts)
    return checkpoint_and_cleanup(
        partial_counts_df.groupBy("digest").agg(F.sum("n_tokens").alias("n_tokens"))
    )


def _cut(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, origin, value in zip(*batch.columns):
                text = value.as_py()
                starts = range(0, max(1, len(text) - overlap), size)
                yield pa.record_batch(
                    {
                        "digest": [digest.as_py()] * len(starts),
                        "start": [origin.as_py() + start for start in starts],
                        "text": [
                            text[start : start + size + overlap] for start in starts
                        ],
                    }
                )

    input_df = texts.select("digest", "origin", "text")
    return input_df.mapInArrow(
        split_into_chunks, "digest string, start long, text string"
    )


def _encode_chunks(
    chunks_df: DataFrame, source: Broadcast, size: int, overlap: int
) -> DataFrame:
    @arrow_udf("n_tokens long, head map<string, long>, tail map<string, long>")
    def summarise_chunks_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        vocabulary = load_vocabulary(source.value)
        summaries = [
            _summarise_chunk(vocabulary, text.as_py(), start.as_py(), size, overlap)
            for text, start in zip(texts, starts)
        ]
        return pa.array(summaries, _ENCODED_CHUNK_TYPE)

    encoded_df = chunks_df.select(
        "digest", "start", summarise_chunks_udf("text", "start").alias("chunk")
    )
    return encoded_df.select("digest", "start", "chunk.*")


def _summarise_chunk(
    vocabulary: Vocabulary, text: str, start: int, size: int, overlap: int
) -> tuple:
    """Return a chunk's token count and the safe boundaries in its leading and trailing overlaps.

    Each boundary is keyed by its document offset and the ids of the pre-token that starts there.
    Its value is the number of tokens that precede it in the chunk.
    """
    encoding = vocabulary.tokenizer.encode(text, add_special_tokens=False)
    ids, offsets = encoding.ids, encoding.offsets
    token_starts = arrays.find_runs(np.array(encoding.word_ids))[0].tolist()
    char_starts = np.array(
        [offsets[token_idx][0] for token_idx in token_starts], np.int64
    )
    margin = max(map(len, vocabulary.added), default=1)
    safe_end = np.searchsorted(char_starts, len(text) - margin) - 2

    def find_boundaries(low: int, high: int) -> Iterator[tuple[str, int]]:
        begin, end = np.searchsorted(char_starts, [low, high])
        for word_idx in range(begin, min(end, safe_end)):
            token_idx = token_starts[word_idx]
            offset = int(char_starts[word_idx])
            if (
                token_idx
                and offsets[token_idx - 1][1] <= offset
                and _is_normalisation_boundary(text, offset)
            ):
                yield f"{start + offset}:{ids[token_idx : token_starts[word_idx + 1]]}", token_idx

    return (
        len(ids),
        list(find_boundaries(margin, overlap)),
        list(find_boundaries(size, size + overlap)),
    )


def _is_normalisation_boundary(text: str, offset: int) -> bool:
    context = text[max(0, offset - 4) : offset + 4]
    return not unicodedata.combining(text[offset]) and unicodedata.is_normalized(
        "NFC", context
    )


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Sum each text's tokens up to the first failed merge; ``origin`` is the offset to retry at."""
    window = Window.partitionBy("digest").orderBy("start")
    shared_boundaries = array_intersect(
        map_keys("tail"), map_keys(lead("head").over(window))
    )
    is_last = lead("start").over(window).isNull()
    boundaries_df = chunks_df.withColumns(
        {"exit": get(shared_boundaries, 0), "is_last": is_last}
    )
    merge_failed = col("exit").isNull() & ~col("is_last")
    boundaries_df = boundaries_df.withColumns(
        {
            "entry": lag("exit").over(window),
            "unproven": F.max(merge_failed).over(window),
        }
    )

    end_token_idx = coalesce(try_element_at("tail", col("exit")), "n_tokens")
    start_token_idx = coalesce(try_element_at("head", col("entry")), lit(0))
    entry_offset = coalesce(substring_index("entry", ":", 1).cast("long"), "start")
    return boundaries_df.groupBy("digest").agg(
        F.sum(
            when(col("unproven"), 0).otherwise(end_token_idx - start_token_idx)
        ).alias("n_tokens"),
        F.min(when(col("unproven"), entry_offset)).cast("int").alias("origin"),
    )
