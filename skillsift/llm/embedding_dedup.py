"""Near-duplicate embedding detection with an inverted multi-index and exact cosine verification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from skillsift.llm import arrays
from skillsift.llm.components import connected_components, find_component_roots
from skillsift.llm.multi_index import MultiIndex, normalise_rows
from skillsift.llm.runtime import (
    checkpoint_and_cleanup,
    ship_package,
    sample_training_rows,
)
from skillsift.llm.tiles import TileBatch, compare_in_tiles

_VECTORS_PER_STEP = 1024


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    target_recall: float = 0.99,
    sample_size: int = 16_384,
    tile_side: int = 512,
) -> DataFrame:
    """Cluster near-duplicate embeddings.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the cluster's lowest id) and ``kept`` for
    each input row.

    Two rows match if they share a ``label``, their ``embedding`` cosine similarity is at least
    ``min_cosine`` in double precision, and the index returns them as a candidate pair. Every vector
    is indexed. The codebooks are fitted on at most ``sample_size`` vectors, and the search depth is
    calibrated to reach ``target_recall`` for pairs at the threshold. Recall is higher for closer
    pairs, and exact duplicates are always found. Large cells are verified in tiles of ``tile_side``
    by ``tile_side`` vectors.

    A row never matches if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths never match. Duplicate rows count as separate
    vectors. A row with a null id can match but is never kept. Empty input gives empty output, and
    other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < target_recall <= 1):
        raise ValueError("min_cosine and target_recall must be above 0 and at most 1")
    ship_package(vectors.sparkSession)
    dedup_keys = ["label", "embedding"]
    rows = vectors.select("vec_id", col("label").cast("string"), "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    is_valid = coalesce(col("label").isNotNull() & is_finite & is_nonzero, lit(False))
    invalid_rows = rows.filter(~is_valid).select(
        "vec_id",
        lit(0).cast("long").alias("n_links"),
        col("vec_id").alias("component_id"),
    )

    grouped = rows.filter(is_valid).groupBy(dedup_keys)
    deduped = grouped.agg(count("*").alias("weight"), F.min("vec_id").alias("first"))
    deduped = checkpoint_and_cleanup(
        deduped.withColumn("node", monotonically_increasing_id())
    )
    result = invalid_rows
    if n_vectors := deduped.count():
        sample = sample_training_rows(
            deduped.select("embedding"), sample_size, n_vectors
        )
        index = MultiIndex.fit(_as_matrix(sample), n_vectors, min_cosine, target_recall)
        clusters = _assign_components(
            deduped,
            checkpoint_and_cleanup(
                _search_neighbours(deduped, index, min_cosine, tile_side)
            ),
        )
        result = (
            rows.filter(is_valid)
            .join(clusters, dedup_keys)
            .select(invalid_rows.columns)
            .union(invalid_rows)
        )
    is_representative = coalesce(col("vec_id") == col("component_id"), lit(False))
    return result.withColumn("kept", is_representative)


def _as_matrix(sample: DataFrame) -> np.ndarray:
    vectors = sample.toArrow()["embedding"].combine_chunks()
    most_common_length = int(np.bincount(vectors.value_lengths().to_numpy()).argmax())
    return _to_unit_matrix(vectors, max(2, most_common_length))


def _to_unit_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to the index dimension, then L2-normalise them."""
    lengths = np.minimum(vectors.value_lengths().to_numpy(), dimension)
    indices = arrays.concat_ranges(
        vectors.offsets.to_numpy()[:-1].astype(np.int64), lengths
    )
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = vectors.values.to_numpy()[indices]
    return normalise_rows(matrix)


def _search_neighbours(
    deduped: DataFrame, index: MultiIndex, min_cosine: float, tile_side: int
) -> DataFrame:
    """Return each matched ``node`` per tile, with its match count (``links``) and local ``root``.

    Each pair is probed only from the lower-numbered of its two cells, to avoid double counting.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_STEP):
                chunk = batch[start : start + _VECTORS_PER_STEP]
                rows, cells = index.visit(
                    _to_unit_matrix(chunk["embedding"], index.dimension)
                )
                nearest_cells = cells[rows]
                probe_mask = cells >= nearest_cells
                assignments = chunk.take(rows[probe_mask]).append_column(
                    "cell", pa.array(cells[probe_mask])
                )
                yield assignments.append_column(
                    "at_home", pa.array((cells == nearest_cells)[probe_mask])
                )

    nodes = deduped.select("node", "weight", "label", "embedding")
    assignments = nodes.mapInArrow(
        assign_cells, f"{nodes.schema.toDDL()}, cell long, at_home boolean"
    )
    probe_flags = when(col("at_home"), lit([False, True])).otherwise(lit([True]))
    rows = assignments.select(
        concat_ws(" ", "cell", size("embedding"), "label").alias("bucket"),
        explode(probe_flags).alias("is_probe"),
        *("node", "weight", "at_home", "embedding"),
    )
    schema = "node long, root long, links long"
    return compare_in_tiles(
        rows, lambda tiles: _verify_candidates(tiles, min_cosine), schema, tile_side
    )


def _verify_candidates(tiles: TileBatch, min_cosine: float) -> pa.RecordBatch:
    nodes = tiles.rows["node"].to_numpy()
    weights = tiles.rows["weight"].to_numpy()
    is_cross_cell = ~tiles.rows["at_home"].to_numpy(zero_copy_only=False)
    n_matches = np.zeros_like(weights)
    roots = nodes.copy()
    for start, n_members, n_probes in zip(
        tiles.starts, tiles.n_members, tiles.n_probes
    ):
        probe_start = start + n_members
        end = start + n_members + n_probes
        members = slice(start, probe_start)
        probes = slice(probe_start, end)
        flat_values = tiles.rows["embedding"][start:end].flatten().to_numpy()
        vectors = normalise_rows(flat_values.reshape(end - start, -1))
        is_match = vectors[:n_members] @ vectors[n_members:].T >= min_cosine
        is_match &= is_cross_cell[probes] | (nodes[members, None] < nodes[probes])
        if is_match.any():
            n_matches[members], n_matches[probes] = (
                is_match @ weights[probes],
                weights[members] @ is_match,
            )
            member_indices, probe_indices = np.nonzero(is_match)
            local_roots = find_component_roots(
                end - start, member_indices, n_members + probe_indices
            )
            roots[start:end] = nodes[start + local_roots]
    has_match = n_matches > 0
    return pa.record_batch(
        {
            "node": nodes[has_match],
            "root": roots[has_match],
            "links": n_matches[has_match],
        }
    )


def _assign_components(deduped: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each distinct (label, embedding) pair."""
    edges = (
        matches.filter(col("node") != col("root")).select("node", "root").toDF("a", "b")
    )
    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    joined = deduped.join(match_counts, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    members = checkpoint_and_cleanup(
        joined.select(
            *("label", "embedding", "first"),
            (col("weight") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    component_ids = checkpoint_and_cleanup(
        members.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    return members.join(component_ids, "component")
