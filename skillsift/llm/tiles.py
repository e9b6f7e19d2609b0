"""Tiled comparison of the probes and members of each index bucket, robust to bucket skew."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from skillsift.llm import arrays
from skillsift.llm.runtime import checkpoint_and_cleanup
from skillsift.workspace import repartition_for_parallelism


class TileBatch(NamedTuple):
    """A batch of complete, contiguous tiles, each with its members followed by its probes."""

    rows: pa.RecordBatch
    starts: np.ndarray
    n_members: np.ndarray
    n_probes: np.ndarray


def compare_in_tiles(
    df: DataFrame,
    compare: Callable[[TileBatch], pa.RecordBatch],
    schema: str,
    tile_size: int,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover each probe-member pair in a bucket exactly once.

    ``df`` has ``bucket``, ``node``, ``is_probe`` and any payload columns, and is evaluated twice.
    Buckets with more than ``tile_size`` members or probes are split into a grid of tiles with about
    that many of each, spread across tasks. No rows are dropped, and pairs are never materialised.
    """
    is_probe = col("is_probe")
    grids = df.groupBy("bucket").agg(
        ceil(count_if(~is_probe) / tile_size).alias("height"),
        ceil(count_if(is_probe) / tile_size).alias("width"),
    )
    skewed_buckets = checkpoint_and_cleanup(
        grids.filter(col("height") * col("width") > 1)
    )

    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    grid_row = pmod(xxhash64("node"), height)
    grid_col = pmod(xxhash64("node"), width)
    member_tiles = sequence(grid_row * width, (grid_row + 1) * width - 1)
    probe_tiles = sequence(grid_col, height * width - 1, width)
    tile = explode(when(is_probe, probe_tiles).otherwise(member_tiles)).alias("tile")
    tiled = df.join(skewed_buckets, "bucket", "left").select(*df.columns, tile)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(compare, _iter_complete_tiles(batches))

    sorted_df = repartition_for_parallelism(
        tiled, "bucket", "tile"
    ).sortWithinPartitions("bucket", "tile", "is_probe")
    return sorted_df.mapInArrow(compare_partition, schema)


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[TileBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        buckets = rows["bucket"].dictionary_encode().indices.to_numpy()
        starts, lengths = arrays.find_runs(buckets, rows["tile"].to_numpy())
        pending = [rows[int(starts[-1]) :]]
        yield _select_comparable_tiles(rows, starts[:-1], lengths[:-1])
    for rows in pending:
        yield _select_comparable_tiles(rows, np.array([0]), np.array([len(rows)]))


def _select_comparable_tiles(
    rows: pa.RecordBatch, starts: np.ndarray, lengths: np.ndarray
) -> TileBatch:
    probe_prefix_sums = arrays.lengths_to_offsets(
        rows["is_probe"].to_numpy(zero_copy_only=False)
    )
    n_probes = probe_prefix_sums[starts + lengths] - probe_prefix_sums[starts]
    is_comparable = (n_probes > 0) & (n_probes < lengths)
    return TileBatch(
        rows,
        starts[is_comparable],
        (lengths - n_probes)[is_comparable],
        n_probes[is_comparable],
    )
