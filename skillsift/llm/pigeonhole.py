"""Exact Hamming-distance self-join of 64-bit values using the generalized pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, with the thresholds
summing to d - m + 1. Any two values within Hamming distance d are then within the threshold in at
least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Each value is
indexed under every partition and probes with the thresholds that minimize its estimated cost.
Cost estimates therefore affect only performance, never correctness.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skillsift.llm import arrays
from skillsift.llm.components import find_spanning_edges
from skillsift.llm.runtime import ship_package
from skillsift.llm.tiles import TileBatch, compare_in_tiles

_N_BITS = 64
_HISTOGRAM_BITS = 11
# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 100
_CANDIDATES_PER_STEP = 1 << 20
_VALUES_PER_STEP = 2048


def find_hamming_edges(
    values: DataFrame, max_distance: int, n_partitions: int = 3, tile_side: int = 2048
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``max_distance``.

    ``values`` must be materialized, with distinct longs in ``node``. Three bit partitions scale to
    a few billion values; two need more probes per value but yield far fewer false positives.
    """
    if not 2 <= n_partitions <= _N_BITS or max_distance < 0:
        raise ValueError(
            "There must be 2 to 64 partitions, and max_distance cannot be negative"
        )
    ship_package(values.sparkSession)
    values = values.select("node")
    partitions = group_correlated_bits(_compute_bit_correlations(values), n_partitions)
    index = _Index(
        partitions,
        _build_distance_tables(values, partitions, max_distance),
        max_distance,
    )

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VALUES_PER_STEP):
                yield from index.entries(
                    batch["node"][start : start + _VALUES_PER_STEP].to_numpy()
                )

    entries = values.mapInArrow(
        emit_entries, "bucket long, node long, is_probe boolean"
    )
    return compare_in_tiles(entries, index.verify, "a long, b long", tile_side)


def group_correlated_bits(
    correlations: np.ndarray, n_partitions: int
) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of near-equal size.

    Correlated bits reduce a partition's selectivity. Grouping them keeps the other partitions
    selective, so threshold allocation can avoid the unselective one.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(_N_BITS))
    unassigned, partitions = list(range(_N_BITS)), []
    for n_remaining in range(n_partitions, 0, -1):
        size = len(unassigned) // n_remaining
        bits = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < size:
            bits.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each value's minimum-cost thresholds by dynamic programming over the partitions.

    ``costs[partition, value, budget]`` is the cost of threshold ``budget - 1``. Budgets range from
    0 to d + 1 and must sum to d + 1 for each value.
    """
    n_partitions, n_values, n_budgets = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[:, : total + 1] + min_costs[:, total::-1]
            for total in range(n_budgets)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    budgets = np.empty((n_partitions, n_values), np.int64)
    remaining = np.full(n_values, n_budgets - 1)
    for partition in range(n_partitions - 1, 0, -1):
        budgets[partition] = choices[partition - 1][np.arange(n_values), remaining]
        remaining = remaining - budgets[partition]
    budgets[0] = remaining
    return budgets - 1


@dataclass(frozen=True)
class _Index:
    """Bit partitions and, for each of their slices, value counts by Hamming distance."""

    partitions: list[list[int]]
    tables: list[list[np.ndarray]]
    max_distance: int

    def entries(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        bits = _unpack_bits(values)
        costs = np.stack(
            [
                self._costs(bits, partition_id)
                for partition_id in range(len(self.partitions))
            ]
        )
        for partition_id, thresholds in enumerate(allocate_thresholds(costs)):
            width = len(self.partitions[partition_id])
            buckets = (partition_id << 32) + _extract_bit_keys(
                bits, self.partitions[partition_id]
            )
            yield _build_bucket_batch(buckets, values, is_probe=False)
            for distance in range(min(thresholds.max(), width) + 1):
                bit_subsets = combinations([1 << bit for bit in range(width)], distance)
                xor_masks = np.array([sum(subset) for subset in bit_subsets])
                should_probe = thresholds >= distance
                probe_buckets = (buckets[should_probe, None] ^ xor_masks).ravel()
                yield _build_bucket_batch(
                    probe_buckets,
                    np.repeat(values[should_probe], len(xor_masks)),
                    is_probe=True,
                )

    def _costs(self, bits: np.ndarray, partition_id: int) -> np.ndarray:
        """Estimate probe plus verification cost, assuming a partition's slices are independent."""
        partition = self.partitions[partition_id]
        n_distances = self.max_distance + 1
        slices = zip(_slice_partition(partition), self.tables[partition_id])
        expected, *other_counts = (
            table[_extract_bit_keys(bits, bit_slice)] for bit_slice, table in slices
        )
        for counts in other_counts:
            probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            terms = [
                expected[:, : d + 1] * probabilities[:, d::-1]
                for d in range(n_distances)
            ]
            expected = np.column_stack([term.sum(axis=1) for term in terms])
        probe_counts = np.array(
            [math.comb(len(partition), d) for d in range(n_distances)]
        )
        costs = np.cumsum(
            expected[:, :n_distances] + _PROBE_COST * probe_counts, axis=1
        )
        return np.pad(costs, ((0, 0), (1, 0)))

    def verify(self, tiles: TileBatch) -> pa.RecordBatch:
        """Return spanning edges of the matches. Matching is symmetric, so only the larger value emits."""
        nodes = tiles.rows["node"].to_numpy()
        probes = nodes[
            arrays.concat_ranges(tiles.starts + tiles.n_members, tiles.n_probes)
        ]
        member_starts = np.repeat(tiles.starts, tiles.n_probes)
        member_counts = np.repeat(tiles.n_members, tiles.n_probes)
        a = b = np.empty(0, np.int64)
        for chunk in arrays.slice_by_weight(member_counts, _CANDIDATES_PER_STEP):
            probe = np.repeat(probes[chunk], member_counts[chunk])
            member = nodes[
                arrays.concat_ranges(member_starts[chunk], member_counts[chunk])
            ]
            distances = np.bitwise_count((probe ^ member).view(np.uint64))
            is_match = (distances <= self.max_distance) & (member < probe)
            a, b = find_spanning_edges(
                np.append(a, probe[is_match]), np.append(b, member[is_match])
            )
        return pa.record_batch({"a": a, "b": b})


def _compute_bit_correlations(values: DataFrame) -> np.ndarray:
    def compute_gram_matrix(bits: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([bits, np.ones(len(bits))])
        return (augmented.T @ augmented).ravel()

    sums = _aggregate_counts(values, compute_gram_matrix).reshape(_N_BITS + 1, -1)
    moments = sums / max(sums[-1, -1], 1)
    covariances = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    stddevs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return covariances / np.outer(stddevs, stddevs)


def _build_distance_tables(
    values: DataFrame, partitions: list[list[int]], max_distance: int
) -> list[list[np.ndarray]]:
    """Build ``table[key, distance]`` counts per slice. The last column sums all larger distances."""
    slices = [
        bit_slice
        for partition in partitions
        for bit_slice in _slice_partition(partition)
    ]
    keys = np.arange(1 << _HISTOGRAM_BITS)

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        return np.ravel(
            [
                np.bincount(_extract_bit_keys(bits, bit_slice), minlength=len(keys))
                for bit_slice in slices
            ]
        )

    def build_table(histogram: np.ndarray) -> np.ndarray:
        distances = np.minimum(np.bitwise_count(keys), max_distance + 1)
        return np.array(
            [np.bincount(distances, histogram[keys ^ key], n_columns) for key in keys]
        )

    n_columns = max_distance + 2
    tables = map(
        build_table,
        _aggregate_counts(values, compute_histograms).reshape(len(slices), -1),
    )
    return [
        [next(tables) for _ in _slice_partition(partition)] for partition in partitions
    ]


def _aggregate_counts(values: DataFrame, count_fn) -> np.ndarray:
    """Sum ``count_fn`` over all values. It must map a bit matrix to a fixed-length vector."""
    totals = count_fn(np.empty((0, _N_BITS), np.uint8)).astype(np.int64)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.atleast_1d(
            sum(count_fn(_unpack_bits(batch["node"].to_numpy())) for batch in batches)
        )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "n": sums[cells].astype(np.int64)})

    cell_totals = (
        values.mapInArrow(compute_partial_sums, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return totals


def _slice_partition(partition: list[int]) -> list[np.ndarray]:
    return np.array_split(partition, -(-len(partition) // _HISTOGRAM_BITS))


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, _N_BITS)


def _extract_bit_keys(
    bits: np.ndarray, positions: list[int] | np.ndarray
) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _build_bucket_batch(
    buckets: np.ndarray, nodes: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    flags = np.full(len(nodes), is_probe)
    return pa.record_batch({"bucket": buckets, "node": nodes, "is_probe": flags})
