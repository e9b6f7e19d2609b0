"""Document fingerprints as bottom-k sketches: the k lowest hashes of a text's word shingles.

A sketch is an ascending array of non-negative longs. It is a uniform sample of the distinct
shingles, drawn consistently across texts, so sketches can be compared and merged without the source
texts. Estimates have a standard error of at most ``0.5 / sqrt(k)`` for Jaccard similarity and a
relative standard error of about ``1 / sqrt(k)`` for cardinality, and are exact below k shingles.
Sketch operations are native column expressions and must use the same k that built the sketches.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from skillsift.llm.runtime import ship_package, text_or_empty, with_struct_fields
from skillsift.llm.shingles import iter_shingle_hashes
from skillsift.operators.ordering import top_per_group

DEFAULT_K = 128

_SKETCH_TYPE = pa.list_(pa.int64())
_HASH_RANGE = float(1 << 63)


def add_sketches(
    docs: DataFrame,
    columns: dict[str, str] | None = None,
    k: int = DEFAULT_K,
    shingle_words: int = 5,
) -> DataFrame:
    """Add a ``sketch`` of the full ``text``, or one per {output: input} entry in ``columns``.

    Text shorter than ``shingle_words`` forms a single shingle; text that is null or has no words
    gives an empty sketch. Identical texts have identical sketches. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns are
    preserved unless they share an output column's name.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError("k must be at least 2, and shingle_words at least 1")
    ship_package(docs.sparkSession)
    columns = columns or {"sketch": "text"}
    output_cols = list(columns)

    @arrow_udf(", ".join(f"`{name}` array<long>" for name in output_cols))
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            fields = [
                pa.array(
                    [_compute_sketch(text.as_py(), k, shingle_words) for text in texts],
                    _SKETCH_TYPE,
                )
                for texts in batch.flatten()
            ]
            yield pa.StructArray.from_arrays(fields, output_cols)

    text_cols = [
        text_or_empty(input_col).cast("binary").alias(name)
        for name, input_col in columns.items()
    ]
    return with_struct_fields(docs, sketch_udf(struct(*text_cols)), output_cols)


def merge(left: Column, right: Column, k: int = DEFAULT_K) -> Column:
    """Merge two sketches into a sketch of the union of their shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], k: int = DEFAULT_K
) -> DataFrame:
    """Aggregate to one ``sketch`` per group, such as chapters by book or documents by source.

    Each task emits at most k hashes per group, regardless of group size.
    """
    key = struct(*keys).alias("key")
    hashes = sketches.select(key, explode_outer("sketch").alias("hash")).distinct()
    bottom_k = top_per_group(hashes, ["key"], [asc_nulls_last("hash")], k, "rank")
    merged = bottom_k.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")


def estimate_jaccard(left: Column, right: Column, k: int = DEFAULT_K) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""
    union_sketch = merge(left, right, k)
    intersection = array_intersect(array_intersect(left, right), union_sketch)
    return coalesce(try_divide(size(intersection), size(union_sketch)), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = DEFAULT_K
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    Returns 1 if ``query`` is empty, and null if it is so much smaller than ``reference`` that none
    of its hashes fall within the range of the reference sketch.
    """
    threshold = coalesce(get(reference, k - 1), lit((1 << 63) - 1))
    comparable = F.filter(query, lambda value: value <= threshold)
    containment = try_divide(size(array_intersect(query, reference)), size(comparable))
    return when(size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(sketch: Column, k: int = DEFAULT_K) -> Column:
    """Return an unbiased estimate of the number of distinct shingles."""
    estimate = (k - 1) * _HASH_RANGE / get(sketch, k - 1)
    return coalesce(estimate, size(sketch).cast("double"))


def to_hex(sketch: Column) -> Column:
    """Format a sketch as a string with 16 hex digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def _compute_sketch(text: bytes, k: int, shingle_words: int) -> np.ndarray:
    bottom_k = np.empty(0, np.int64)
    for hashes in iter_shingle_hashes(text, shingle_words):
        merged = np.sort(np.append(bottom_k, (hashes >> np.uint64(1)).view(np.int64)))
        bottom_k = merged[np.append(True, merged[1:] != merged[:-1])][:k].copy()
    return bottom_k
