"""Order-preserving sequence packing for training, with split points chosen by dynamic programming.

Documents are concatenated into one token stream, which is divided at document boundaries into
shards of about a thousand sequences. For each shard, a task finds the splits that minimise padding
plus penalties. Planning uses only lengths and sentence boundaries; the token ids are shuffled once,
at the end.
"""

import functools
import itertools
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from skillsift.llm import arrays
from skillsift.llm.bpe import ID_TYPE, encode_texts
from skillsift.llm.runtime import checkpoint_and_cleanup, text_or_empty
from skillsift.llm.vocabulary import Vocabulary, load_vocabulary, broadcast_vocabulary

# Sentence terminators, and the closing punctuation that may follow them.
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?…。！？\n")
_CLOSING_PUNCTUATION = b"\"')]"
_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    Penalties are measured in padding tokens; splitting at a document boundary has no penalty.
    Mid-sentence splits are allowed only every ``long_sentence`` tokens, so that text without
    sentence boundaries still fits. The last sequence in each ``shard_tokens`` shard may be short.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 128
    long_sentence: int = 128
    shard_tokens: int = 1 << 21

    def __post_init__(self):
        if min(self.window, self.long_sentence, self.shard_tokens) < 1:
            raise ValueError("window, long_sentence and shard_tokens must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into sequences of at most ``packing.window`` tokens, one row per chunk.

    Each document is its tokenised ``text`` followed by ``end_id``, ``doc_tokens`` tokens in total.
    A chunk's ``ids`` are the ``length`` tokens from ``start`` in the document, placed at ``offset``
    in the sequence. ``sequence_id`` is the stream position of the sequence's first token, so it
    also serves as a sort key.

    Documents are ordered by ``doc_id``, nulls first, with ties broken by a hash of the text; the
    result does not depend on partitioning. Null or empty text produces only ``end_id``, duplicate
    rows are each packed, empty input gives empty output, and other columns are ignored.
    """
    encoded = checkpoint_and_cleanup(_encode(docs, tokenizer_path, packing))
    doc_positions = _with_positions(encoded.drop("ids"))
    shards = doc_positions.withColumn(
        "shard", expr(f"position div {packing.shard_tokens}")
    )

    def plan_splits(shard: pa.Table) -> pa.Table:
        return _plan_shard(shard.sort_by("position"), packing)

    plans = shards.groupBy("shard").applyInArrow(
        plan_splits, "row long, position long, cuts array<long>"
    )
    docs_with_splits = encoded.select("row", "doc_id", "doc_tokens", "ids").join(
        plans, "row"
    )
    return docs_with_splits.mapInArrow(_split_into_chunks, _CHUNK_SCHEMA)


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the minimum-cost sequence starts covering ``positions[0]`` to ``positions[-1]``.

    Total padding up to a split is ``window`` per sequence minus the split's position. A split
    therefore costs ``window`` plus its penalty plus the minimum cost in the preceding window, which
    is tracked with a monotonic queue. Ties are broken in favour of the later split.
    """
    backpointers = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        cost, _, backpointers[index] = queue[0]
        cost += window + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    starts, index = [], len(positions) - 1
    while index:
        index = backpointers[index]
        starts.append(positions[index])
    return starts[::-1]


def _encode(
    docs: DataFrame, tokenizer_path: str | None, packing: PackingConfig
) -> DataFrame:
    """Tokenise each document, returning its compressed token ids and sentence lengths."""
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    fields = [
        ("doc_tokens", pa.int64()),
        ("sentences", pa.binary()),
        ("ids", pa.binary()),
    ]

    def build_record(ids: np.ndarray, is_sentence_end: np.ndarray) -> tuple:
        ends = np.concatenate(
            [[-1], np.flatnonzero(is_sentence_end[ids[:-1]]), [len(ids)]]
        )
        lengths = (ends[1:] - ends[:-1]).astype(ID_TYPE)
        ids_with_eos = np.append(ids, ID_TYPE.type(packing.end_id))
        return len(ids_with_eos), lengths.tobytes(), arrays.compress_array(ids_with_eos)

    @arrow_udf("doc_tokens long, sentences binary, ids binary")
    def tokenise_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = load_vocabulary(vocab_broadcast.value)
        is_sentence_end = _sentence_end_ids(vocabulary)
        for encoded_batch in encode_texts(batches, vocabulary):
            documents = encoded_batch.to_numpy(zero_copy_only=False)
            yield pa.array(
                [build_record(ids, is_sentence_end) for ids in documents],
                pa.struct(fields),
            )

    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("content"),
        tokenise_udf(text_or_empty()).alias("tokens"),
    ).select(
        monotonically_increasing_id().alias("row"), "doc_id", "content", "tokens.*"
    )


@functools.lru_cache(maxsize=2)
def _sentence_end_ids(vocabulary: Vocabulary) -> np.ndarray:
    word_end = vocabulary.word_end.encode()
    tokens = vocabulary.token_bytes.to_pylist()
    stripped = (
        token.removesuffix(word_end).rstrip(_CLOSING_PUNCTUATION) for token in tokens
    )
    return np.array([token.endswith(_SENTENCE_ENDS) for token in stripped])


def _with_positions(documents: DataFrame) -> DataFrame:
    """Compute each document's stream ``position`` as a prefix sum over sorted range partitions.

    Only one total per shuffle partition is collected to the driver and broadcast.
    """
    sort_keys = ("doc_id", "content", "row")

    def add_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            offsets = total + arrays.lengths_to_offsets(batch["doc_tokens"].to_numpy())
            yield batch.append_column("within", pa.array(offsets[:-1]))
            total = offsets[-1]

    sorted_docs = documents.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    projected = sorted_docs.select(
        "row", "doc_tokens", "sentences", spark_partition_id().alias("part")
    )
    local_offsets = checkpoint_and_cleanup(
        projected.mapInArrow(
            add_local_offsets, f"{projected.schema.toDDL()}, within long"
        )
    )
    partition_totals = sorted(local_offsets.groupBy("part").sum("doc_tokens").collect())
    prefix_sums = itertools.accumulate(
        (total for _, total in partition_totals), initial=0
    )
    base_offsets = [
        (partition_id, base)
        for (partition_id, _), base in zip(partition_totals, prefix_sums)
    ]
    base_offsets = documents.sparkSession.createDataFrame(
        base_offsets, "part int, base long"
    )
    return local_offsets.join(broadcast(base_offsets), "part").select(
        "row",
        "doc_tokens",
        "sentences",
        (col("base") + col("within")).alias("position"),
    )


def _plan_shard(shard: pa.Table, packing: PackingConfig) -> pa.Table:
    """Return the start positions of the sequences that overlap each document in a shard."""
    starts = shard["position"].to_numpy()
    ends = starts + shard["doc_tokens"].to_numpy()
    lengths = np.frombuffer(b"".join(shard["sentences"].to_pylist()), ID_TYPE).astype(
        np.int64
    )
    sentence_bounds = starts[0] + arrays.lengths_to_offsets(lengths)

    stride = min(packing.long_sentence, packing.window)
    n_segments = -(-lengths // stride)
    segment_offsets = stride * arrays.concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    candidates = np.append(
        np.repeat(sentence_bounds[:-1], n_segments) + segment_offsets, ends[-1]
    )
    penalties = np.where(
        segment_offsets > 0, packing.mid_sentence_penalty, packing.sentence_penalty
    )
    penalties[np.searchsorted(candidates, starts)] = 0

    splits = np.array(
        find_optimal_splits(
            candidates.tolist(), [*penalties.tolist(), 0], packing.window
        )
    )
    first_indices = np.searchsorted(splits, starts, "right") - 1
    counts = np.searchsorted(splits, ends) - first_indices
    doc_splits = arrays.to_list_array(
        splits[arrays.concat_ranges(first_indices, counts)],
        arrays.lengths_to_offsets(counts),
    )
    return pa.table({"row": shard["row"], "position": starts, "cuts": doc_splits})


def _split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.slice_by_weight(
            batch["doc_tokens"].to_numpy(), 1 << 20
        ):
            yield _build_chunk_batch(batch[row_slice])


def _build_chunk_batch(documents: pa.RecordBatch) -> pa.RecordBatch:
    sequence_start = documents["cuts"].flatten().to_numpy()
    doc_indices = np.repeat(
        np.arange(len(documents)), documents["cuts"].value_lengths().to_numpy()
    )
    position, doc_tokens = (
        documents[name].to_numpy()[doc_indices] for name in ("position", "doc_tokens")
    )
    start = np.maximum(sequence_start - position, 0)
    is_last = np.append(doc_indices[1:] != doc_indices[:-1], True)
    end = np.where(is_last, doc_tokens, np.roll(start, -1))
    ids = [
        arrays.decompress_array(compressed, ID_TYPE)[0]
        for compressed in documents["ids"].to_pylist()
    ]
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "start": start,
            "length": end - start,
            "doc_tokens": doc_tokens,
            "sequence_id": sequence_start,
            "offset": position + start - sequence_start,
            "ids": [
                ids[index][lo:hi].tobytes()
                for index, lo, hi in zip(doc_indices, start, end)
            ],
        }
    )
