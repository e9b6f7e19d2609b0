"""BPE encoding with a pair occurrence index, and decoding.

Each task processes its partition in blocks. It concatenates a block's distinct pre-tokens into one
linked list of symbols and indexes the positions of every mergeable pair. Merges are then applied in
ascending rank order, vectorised over all positions of a pair, and only pairs adjacent to a merge
are reindexed. No shuffle is required.

Token ids are serialised as binary arrays of little-endian unsigned 32-bit integers, the format that
training data loaders memory-map. Read a value with ``numpy.frombuffer(ids, "<u4")``.
"""

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from skillsift.llm import arrays
from skillsift.llm.runtime import text_or_empty, with_struct_fields
from skillsift.llm.vocabulary import (
    ADDED_TOKEN_MARKER,
    Vocabulary,
    load_vocabulary,
    broadcast_vocabulary,
)

ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 16 << 20
_WORDS_PER_RESULT = 1 << 17
_SENTINEL = -1


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise ``text`` without truncation, adding the ``ids`` and ``n_tokens`` columns.

    Special tokens are not inserted, but any that appear in the text map to their ids. Null or empty
    text produces no ids. Rows are processed independently, so duplicates are preserved and empty
    input gives empty output. Other columns are preserved unless they share an output column's name.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    @arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            _serialise_ids,
            encode_texts(batches, load_vocabulary(vocab_broadcast.value)),
        )

    return _with_token_count(docs.withColumn("ids", encode_udf(text_or_empty())))


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``ids``, including special tokens, and add or replace the ``decoded`` column.

    If the tokenizer has no decoder, tokens are joined by spaces. Null ids give an empty string.
    """
    vocab_broadcast = broadcast_vocabulary(encoded.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in arrays.iter_blocks(batches, _BLOCK_BYTES):
            ids = [np.frombuffer(value, ID_TYPE) for value in block.to_pylist()]
            yield _decode(
                pa.array(ids, pa.list_(pa.uint32())),
                load_vocabulary(vocab_broadcast.value),
            )

    return encoded.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass to check what a tokenizer preserves."""
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    output_cols = ["ids", "decoded"]

    @arrow_udf("ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = load_vocabulary(vocab_broadcast.value)
        for ids in encode_texts(batches, vocabulary):
            yield pa.StructArray.from_arrays(
                [_serialise_ids(ids), _decode(ids, vocabulary)], output_cols
            )

    return _with_token_count(
        with_struct_fields(docs, round_trip_udf(text_or_empty()), output_cols)
    )


def encode_texts(
    batches: Iterable[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    """Yield each text's token ids in small batches, in input order. Runs within a task."""
    for texts in arrays.iter_blocks(batches, _BLOCK_BYTES):
        words, n_words = _split_words(texts, vocabulary)
        pre_tokens = vocabulary.pre_tokens(words.dictionary)
        pre_token_dict = pre_tokens.values.dictionary_encode()
        ids = _encode_pre_tokens(pre_token_dict.dictionary, vocabulary).take(
            pre_token_dict.indices
        )
        word_ids = arrays.flatten_groups(ids, pre_tokens.offsets.to_numpy())
        word_offsets = arrays.lengths_to_offsets(n_words)
        for chunk in arrays.slice_by_weight(n_words, _WORDS_PER_RESULT):
            ordered_ids = word_ids.take(
                words.indices[word_offsets[chunk.start] : word_offsets[chunk.stop]]
            )
            yield arrays.flatten_groups(
                ordered_ids, arrays.lengths_to_offsets(n_words[chunk])
            )


class PairIndex:
    """A linked list of symbols with an index from merge rank to pair positions.

    ``symbols`` must begin and end with the sentinel -1, which also separates words. It is modified
    in place: a merge writes its result to the left position and -1 to the right one. Stale index
    entries are not removed eagerly; they are skipped when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, vocabulary: Vocabulary):
        self._symbols = symbols
        self._vocabulary = vocabulary
        positions = np.arange(len(symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._rank_at = np.full(len(symbols), _SENTINEL, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        pair_starts = positions[:-1][
            (symbols[:-1] != _SENTINEL) & (symbols[1:] != _SENTINEL)
        ]
        for chunk in np.array_split(pair_starts, 1 + (len(pair_starts) >> 18)):
            self._file(chunk)

    def merge_all(self) -> None:
        """Apply all applicable merges, lowest rank first."""
        while self._active:
            rank = heapq.heappop(self._active)
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[self._rank_at[positions] == rank]
            if len(positions):
                self._merge(rank, positions)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left, right, merged = self._vocabulary.merges[rank]
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._symbols[positions] = merged
        self._symbols[right_positions] = self._rank_at[right_positions] = _SENTINEL
        self._next[positions], self._previous[successors] = successors, positions
        predecessors = self._previous[positions]
        self._file(
            np.concatenate(
                [predecessors[self._symbols[predecessors] != merged], positions]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        continues_run = np.append(False, self._next[positions[:-1]] == positions[1:])
        run_start = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _file(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.ranks_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        entries = np.sort(((ranks << 32) | positions)[ranks != _SENTINEL])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts, counts = arrays.find_runs(ranks)
        for rank, start, count in zip(
            ranks[starts].tolist(), starts.tolist(), counts.tolist()
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start : start + count])


def _split_words(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the independently encodable segments and the segment count for each text."""
    if not vocabulary.splits_at_spaces:
        return texts.dictionary_encode(), np.ones(len(texts), np.int64)
    words = pc.ascii_split_whitespace(texts)
    return words.flatten().dictionary_encode(), words.value_lengths().to_numpy()


def _encode_pre_tokens(pre_tokens: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids for each pre-token. The pre-tokens must be distinct."""
    boundaries = arrays.lengths_to_offsets(pc.binary_length(pre_tokens).to_numpy() + 1)
    raw_bytes = np.frombuffer(b" ".join([b"", *pre_tokens.to_pylist(), b""]), np.uint8)
    symbols = vocabulary.inner_byte_ids[raw_bytes]
    symbols[boundaries[1:] - 1] = vocabulary.last_byte_ids[
        raw_bytes[boundaries[1:] - 1]
    ]
    symbols[boundaries] = _SENTINEL
    for token, token_id in vocabulary.added.items():
        index = pre_tokens.index(ADDED_TOKEN_MARKER + token.encode()).as_py()
        if index >= 0:
            symbols[boundaries[index] : boundaries[index + 1]] = _SENTINEL
            symbols[boundaries[index] + 1] = token_id
    PairIndex(symbols, vocabulary).merge_all()
    token_positions = np.flatnonzero(symbols != _SENTINEL)
    return arrays.to_list_array(
        symbols[token_positions].astype(ID_TYPE),
        np.searchsorted(token_positions, boundaries),
    )


def _decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    tokens = (
        vocabulary.token_bytes if vocabulary.decodes_bytes else vocabulary.token_names
    )
    token_lists = pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values))
    if not vocabulary.decodes_bytes:
        return pc.binary_join(token_lists, " ")
    joined = pc.binary_join(token_lists, b"").to_pylist()
    return pa.array(
        [raw_bytes.decode(errors="replace") for raw_bytes in joined], pa.string()
    )


def _serialise_ids(ids: pa.ListArray) -> pa.Array:
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [values[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
        pa.binary(),
    )


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(
        "n_tokens", (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    )
