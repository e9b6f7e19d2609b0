"""Near-duplicate document detection with SimHash."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lower, lpad, struct

from skillsift.llm.components import connected_components
from skillsift.llm.pigeonhole import find_hamming_edges
from skillsift.llm.runtime import (
    row_key,
    checkpoint_and_cleanup,
    ship_package,
    text_or_empty,
)
from skillsift.llm.shingles import iter_shingle_hashes


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_partitions: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (lowest id in group).

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    groups are the connected components. The search is exact and runs on distinct fingerprints.

    Text that is null or has no words gets fingerprint zero and is linked as usual. Duplicate rows
    are preserved. Rows with a null id are still linked, and a group of only such rows has a null
    ``component_id``. Empty input gives empty output, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = _assign_components(fingerprints, max_distance, n_partitions)
    component_ids = members.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    groups = members.join(checkpoint_and_cleanup(component_ids), "component").select(
        "node", "component_id"
    )
    fingerprint_hex = lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return fingerprints.join(groups, "node").select(
        "doc_id", fingerprint_hex, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_partitions: int = 3,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_simhash_groups`.

    The row with the lowest ``doc_id`` is kept, with nulls last. Ties are broken by a hash of the
    text, and arbitrarily among rows with the same id and text.
    """
    members = _assign_components(
        _compute_fingerprints(docs, shingle_words), max_distance, n_partitions
    )
    canonical_keys = (
        members.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.key.*")
    )
    # An inner join on plain columns is not pushed below the window, and reuses its text shuffle.
    join_keys = canonical_keys.columns
    keyed = docs.select(
        struct("*").alias("row"), *(row_key()[name].alias(name) for name in join_keys)
    )
    row_number = F.row_number().over(Window.partitionBy(join_keys).orderBy(join_keys))
    deduplicated = keyed.withColumn("copy", row_number).filter(col("copy") == 1)
    return deduplicated.join(canonical_keys, join_keys).select("row.*")


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in iter_shingle_hashes(text, shingle_words):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view(np.int64)[0]
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    ship_package(docs.sparkSession)

    @arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
            )

    node = simhash_udf(text_or_empty().cast("binary")).alias("node")
    return checkpoint_and_cleanup(
        docs.select(col("doc_id").cast("long"), row_key().alias("key"), node)
    )


def _assign_components(
    fingerprints: DataFrame, max_distance: int, n_partitions: int
) -> DataFrame:
    """Return each distinct fingerprint (``node``) with its ``first`` document and ``component``."""
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    nodes = checkpoint_and_cleanup(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    edges = checkpoint_and_cleanup(
        find_hamming_edges(nodes, max_distance, n_partitions)
    )
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    return labelled_nodes.withColumn("component", coalesce("component", "node"))
