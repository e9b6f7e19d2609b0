"""A blocked Bloom filter for strings, built with Spark and probed on executors.

A key sets one bit in each of the eight words of one 64-byte block, so a probe reads one cache line.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    expr,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from skillsift.llm import arrays
from skillsift.llm.runtime import ship_package

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


class BlockedBloomFilter:
    """Bloom filter on the ``key`` column, with about 0.1% false positives at 16 bits per key.

    Its size is capped at ``max_bytes``, which bounds the data collected and broadcast. Beyond that
    cap, additional keys only increase the false positive rate.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: int = 16, max_bytes: int = 128 << 20
    ):
        ship_package(keys.sparkSession)
        required_blocks = -(-keys.count() * bits_per_key // (8 * _BLOCK_BYTES))
        self._n_blocks = max(1, min(required_blocks, max_bytes // _BLOCK_BYTES))
        hashed = keys.select(self._locate(col("key")).alias("at")).select(
            "at.block", "at.bits"
        )
        masks = [
            expr(f"shiftleft(1L, int((bits >>> {6 * n}) & 63))")
            for n in range(_WORDS_PER_BLOCK)
        ]
        block_ids, *words = (
            hashed.groupBy("block").agg(*map(bit_or, masks)).toArrow().columns
        )
        blocks = np.zeros((self._n_blocks, _WORDS_PER_BLOCK), np.int64)
        for word_index, word in enumerate(words):
            blocks[block_ids.to_numpy(), word_index] = word.to_numpy()
        self._blocks = keys.sparkSession.sparkContext.broadcast(blocks)

    def possible_hits(self, keys: Column) -> Column:
        """Return the keys in an array that may be in the filter, with no false negatives."""
        blocks = self._blocks

        @arrow_udf("array<string>")
        def filter_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                flat_keys, block_ids, bits = batch.flatten().flatten()
                bit_positions = (
                    bits.to_numpy()[:, None] >> 6 * np.arange(_WORDS_PER_BLOCK)
                ) & 63
                is_hit = (
                    (blocks.value[block_ids.to_numpy()] >> bit_positions) & 1
                ).all(axis=1)
                offsets = arrays.lengths_to_offsets(batch.value_lengths().to_numpy())
                yield arrays.to_list_array(
                    flat_keys.filter(is_hit), arrays.lengths_to_offsets(is_hit)[offsets]
                )

        return filter_keys(transform(keys, self._locate))

    def _locate(self, key: Column) -> Column:
        block_id = pmod(xxhash64(key), lit(self._n_blocks))
        bits = xxhash64(key, lit(1))
        return struct(key.alias("key"), block_id.alias("block"), bits.alias("bits"))
