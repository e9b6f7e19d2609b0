"""Suffix ranking by distributed prefix doubling, up to a threshold length.

The initial rank of each position is its first seven bytes. Each pass pairs that rank with the rank
at an increasing offset, shuffles to co-locate equal pairs, sorts them, and uses the sort order as
the new ranks. These represent prefixes up to twice as long, e.g. 7, 14, 28 and then 50 bytes.
Suffixes with a unique rank are pruned from later passes, along with those that depend on them.
Ranks are exact: two ranks are equal only if the underlying bytes are equal.

Positions are stored in blocks, and their pairs are shuffled as compressed packets, one per block
and bucket. Pairs are deduplicated within a block, so very frequent strings do not skew the buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, inline, monotonically_increasing_id

from skillsift.llm import arrays
from skillsift.llm.runtime import compute_bucket_count, checkpoint_and_cleanup

_INITIAL_PREFIX_LENGTH = 7
_UNIQUE = 0
_BLOCK_SCHEMA = "passages array<binary>, owners array<long>, lengths array<long>, state binary, n_open long"
_RESULT_SCHEMA = "passage binary, owner long, spans array<long>"


def find_repeated_spans(
    blocks: DataFrame, threshold: int, pairs_per_task: int
) -> DataFrame:
    """Find substrings of ``threshold`` bytes that also start in a passage with a lower ``owner``.

    Returns each ``passage`` in ``blocks`` with the ``spans`` those substrings cover, as alternating
    start and end offsets. The result is checkpointed, and the ``blocks`` checkpoint is deleted.
    """
    length = _INITIAL_PREFIX_LENGTH
    while length < threshold:
        n_active = blocks.agg(F.sum("n_open")).first()[0]
        if not n_active:
            unique = blocks.select(inline(arrays_zip("passages", "owners")))
            spans = array().cast("array<long>")
            return checkpoint_and_cleanup(
                unique.toDF("passage", "owner").withColumn("spans", spans), blocks
            )
        n_buckets = compute_bucket_count(blocks.sparkSession, n_active, pairs_per_task)
        step = _DoublingPass(
            length, min(length, threshold - length), threshold, n_buckets
        )
        blocks = step.apply(blocks)
        length = length + step.offset
    return blocks


def pack_into_blocks(passages: DataFrame, block_bytes: int) -> DataFrame:
    """Concatenate distinct passages into blocks of about ``block_bytes``, ready to checkpoint.

    Each ``passage`` row has ``bytes``, ``length`` and ``owner`` columns, plus an ``anchor`` sort
    key that co-locates similar passages in the same block.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_by_weight(
                batch["length"].to_numpy(), block_bytes
            ):
                digests, owners, lengths, contents = batch[chunk].to_pydict().values()
                row = (digests, owners, lengths, b"".join(contents), sum(lengths))
                names = ["passages", "owners", "lengths", "state", "n_open"]
                yield pa.record_batch([[value] for value in row], names=names)

    sort_keys = ("anchor", "passage")
    sorted_df = passages.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = sorted_df.select("passage", "owner", "length", "bytes").mapInArrow(
        build_blocks, _BLOCK_SCHEMA
    )
    return blocks.withColumn("block", monotonically_increasing_id())


@dataclass(frozen=True)
class _DoublingPass:
    """A pass that extends the ranked prefixes from ``length`` to ``length + offset`` bytes.

    A block sends each pair with a flag marking repeats within the block, and receives the new rank.
    In the last pass it sends its minimum owner of the pair and receives the global minimum instead.
    """

    length: int
    offset: int
    threshold: int
    n_buckets: int

    @property
    def is_last(self) -> bool:
        return self.length + self.offset == self.threshold

    def apply(self, blocks: DataFrame) -> DataFrame:
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    self._send(batch[row : row + 1]) for row in range(len(batch))
                )

        def rank(packets: pa.Table) -> pa.Table:
            return self._rank(packets)

        def receive(block: pa.Table, responses: pa.Table) -> pa.Table:
            return self._receive(block, responses)

        packet_schema = "block long, bucket long, records binary"
        requests = blocks.drop("passages").mapInArrow(send, packet_schema)
        responses = checkpoint_and_cleanup(
            requests.groupBy("bucket").applyInArrow(rank, packet_schema)
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        schema = _RESULT_SCHEMA if self.is_last else f"{_BLOCK_SCHEMA}, block long"
        return checkpoint_and_cleanup(
            cogrouped.applyInArrow(receive, schema), blocks, responses
        )

    def _send(self, block: pa.RecordBatch) -> pa.RecordBatch:
        ranks, positions, starts, counts, buckets = self._sorted_positions(block)
        payloads = (
            np.minimum.reduceat(_expand_owners(block)[positions], starts)
            if self.is_last
            else counts > 1
        )
        first_positions = positions[starts]
        records = np.stack(
            [ranks[first_positions], ranks[first_positions + self.offset], payloads]
        )
        bucket_starts, sizes = arrays.find_runs(buckets)
        compressed = [
            arrays.compress_array(records[:, a : a + n])
            for a, n in zip(bucket_starts, sizes)
        ]
        return pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(compressed)),
                "bucket": buckets[bucket_starts],
                "records": pa.array(compressed, pa.binary()),
            }
        )

    def _rank(self, packets: pa.Table) -> pa.Table:
        records = [
            arrays.decompress_array(packet.as_py(), np.int64, 3)
            for packet in packets["records"]
        ]
        offsets = np.cumsum([part.shape[1] for part in records])[:-1]
        records = np.concatenate(records, axis=1)
        order, starts, counts, _ = _sort_pairs(records[0], records[1])
        payloads = records[2][order]
        if self.is_last:
            run_results = np.minimum.reduceat(payloads, starts)
        else:
            is_repeated = (counts > 1) | (payloads[starts] == 1)
            ranks = (packets["bucket"][0].as_py() << 32) + np.cumsum(is_repeated)
            run_results = np.where(is_repeated, ranks, _UNIQUE)
        results = np.empty_like(payloads)
        results[order] = np.repeat(run_results, counts)
        compressed = pa.array(
            [arrays.compress_array(part) for part in np.split(results, offsets)],
            pa.binary(),
        )
        return packets.select(["block", "bucket"]).append_column("records", compressed)

    def _receive(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Apply responses to a block. They keep pair order, so re-sorting recovers positions."""
        ranks, positions, _, counts, _ = self._sorted_positions(block)
        packets = responses.sort_by("bucket")["records"].to_pylist()
        parts = [arrays.decompress_array(packet, np.int64)[0] for packet in packets]
        results = np.repeat(np.concatenate([np.empty(0, np.int64), *parts]), counts)
        if self.is_last:
            return self._spans(
                block, np.sort(positions[results < _expand_owners(block)[positions]])
            )
        ranks[:] = _UNIQUE
        ranks[positions] = results
        return pa.table(
            {name: block[name] for name in ("passages", "owners", "lengths", "block")}
            | {
                "state": [arrays.compress_array(ranks)],
                "n_open": [np.count_nonzero(results)],
            }
        )

    def _sorted_positions(
        self, block: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        """Return the ranks, the active positions sorted by rank pair, and the runs of equal pairs.

        A repeated substring of the threshold length contains no unique rank, so only long enough
        ranges of non-unique ranks stay active. Each run's bucket is returned, in ascending order.
        """
        ranks = self._ranks(block)
        range_starts, sizes = arrays.find_runs(ranks != _UNIQUE)
        is_active = (ranks[range_starts] != _UNIQUE) & (
            sizes > self.threshold - self.length
        )
        positions = arrays.concat_ranges(
            range_starts[is_active], sizes[is_active] - self.offset
        )
        order, starts, counts, keys = _sort_pairs(
            ranks[positions], ranks[positions + self.offset]
        )
        buckets = (keys >> np.uint64(32)).view(np.int64) * self.n_buckets >> 32
        return ranks, positions[order], starts, counts, buckets

    def _ranks(self, block: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Decode ranks from the state, initially raw text. A passage's last suffixes are unique."""
        state = block["state"][0].as_py()
        if self.length > _INITIAL_PREFIX_LENGTH:
            return arrays.decompress_array(state, np.int64)[0]
        words = np.ndarray(len(state), "<i8", state + bytes(7), strides=(1,))
        marker_bit = 1 << 8 * _INITIAL_PREFIX_LENGTH
        ranks = words & (marker_bit - 1) | marker_bit
        ends = np.cumsum(_get_block_array(block, "lengths"))
        ranks[ends[:, None] - np.arange(1, _INITIAL_PREFIX_LENGTH)] = _UNIQUE
        return ranks

    def _spans(self, block: pa.Table, positions: np.ndarray) -> pa.Table:
        offsets = arrays.lengths_to_offsets(_get_block_array(block, "lengths"))
        run_starts, counts = arrays.find_runs(positions - np.arange(len(positions)))
        starts = positions[run_starts]
        local_starts = starts - offsets[np.searchsorted(offsets, starts, "right") - 1]
        spans = np.column_stack(
            [local_starts, local_starts + counts + self.threshold - 1]
        ).ravel()
        return pa.table(
            {
                "passage": block["passages"][0].values,
                "owner": block["owners"][0].values,
                "spans": arrays.to_list_array(
                    spans, 2 * np.searchsorted(starts, offsets)
                ),
            }
        )


def _sort_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sort order of the pairs, and the start, length and key of each run of equal pairs.

    Any total order works, since only rank equality matters. Pairs are sorted by a hash key, which
    distributes evenly across buckets and fits in one machine word, and then by the pair itself.
    """
    keys = arrays.hash_uint64(
        arrays.hash_uint64(first.view(np.uint64)) + second.view(np.uint64)
    )
    order, sorted_keys = arrays.sort_hashes(keys)
    starts, counts = arrays.find_runs(sorted_keys, first[order])
    if len(starts) > 1 + np.count_nonzero(sorted_keys[1:] != sorted_keys[:-1]):
        order = np.lexsort((first, keys))
        starts, counts = arrays.find_runs(sorted_keys, first[order])
    return order, starts, counts, sorted_keys[starts]


def _get_block_array(block: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return block[name][0].values.to_numpy()


def _expand_owners(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.repeat(
        _get_block_array(block, "owners"), _get_block_array(block, "lengths")
    )
