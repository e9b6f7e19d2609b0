"""Prefilter a corpus to the passages where a duplicate substring can start.

A *window* is a substring of the threshold length starting at any byte offset. Its *anchor* is its
minimizer: the minimum hash of the shorter k-grams it contains. Consecutive windows with the same
anchor form a *segment*. Identical windows have identical anchors, so if a segment's anchor is
unique, its windows appear in no other document and can be excluded from suffix sorting. The check
needs one small record per segment, or roughly one per ten input bytes. Hash collisions can only
cause false positives.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from skillsift.llm import arrays
from skillsift.llm.runtime import (
    compute_bucket_count,
    row_key,
    checkpoint_and_cleanup,
    text_or_empty,
)

# Small enough for each step's hashes to fit in the CPU cache.
_WINDOWS_PER_STEP = 1 << 14
# Force a segment and passage boundary at this interval, even in highly repetitive text.
_MAX_WINDOWS = 1 << 16
_SEGMENTS_PER_PASSAGE = 16
_BLOCK_BYTES = 8 << 20
_RECORDS_PER_BUCKET = 1 << 20
# Anchors are truncated to the bits needed to index all segments, plus this margin.
_SPARE_BITS = 12
_PACKET_SCHEMA = "bucket long, records binary"
_PASSAGE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("content", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("anchor", pa.int64()),
        ("passage", pa.binary()),
        ("bytes", pa.binary()),
    ]
)


class _Segments(NamedTuple):
    """Ordered segments for a batch of texts. Offsets are relative to the start of ``content``."""

    content: bytes
    borders: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.starts, self.borders))


def find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return passages that together cover every window shared by two or more documents.

    Each row has the document key (``doc_id`` and the row key's ``content``), the passage's
    ``start``, ``length`` and ``bytes``, its digest (``passage``) and its minimum ``anchor``.
    Boundaries are content-defined, so duplicated text is usually split the same way.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        row_key()["content"].alias("content"),
        text_or_empty().cast("binary").alias("bytes"),
    ).filter(col("doc_id").isNotNull() & (octet_length("bytes") >= window))

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_merge_adjacent_segments(block, window) for block in _blocks(batches))

    texts_with_segments = texts.join(
        checkpoint_and_cleanup(_find_shared_segments(texts, window)), "doc_id"
    )
    return texts_with_segments.select(
        "doc_id", "content", "bytes", "segments"
    ).mapInArrow(
        extract_passages,
        "doc_id long, content long, start long, length long, anchor long, passage binary,"
        " bytes binary",
    )


def _segment_texts(texts: pa.Array, window: int) -> _Segments:
    """Segment texts independently in a single pass. Each must be at least ``window`` bytes long."""
    content = b"".join(texts.to_pylist())
    lengths = pc.binary_length(texts).to_numpy()
    text_offsets = arrays.lengths_to_offsets(lengths)
    n_chunks = (lengths - window) // _MAX_WINDOWS + 1
    chunk_offsets = _MAX_WINDOWS * arrays.concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    is_forced_start = np.zeros(len(content), bool)
    is_valid_start = np.ones(len(content), bool)
    is_forced_start[np.repeat(text_offsets[:-1], n_chunks) + chunk_offsets] = True
    for offset_from_end in range(1, window):
        is_valid_start[text_offsets[1:] - offset_from_end] = False

    starts, anchors, prev_hash = [], [], 0
    for offset in range(0, len(content) - window + 1, _WINDOWS_PER_STEP):
        min_hashes = _compute_window_min_hashes(
            content[offset : offset + _WINDOWS_PER_STEP + window - 1], window
        )
        hash_changed = np.append(
            min_hashes[0] != prev_hash, min_hashes[1:] != min_hashes[:-1]
        )
        step_slice = slice(offset, offset + len(min_hashes))
        prev_hash = min_hashes[-1]
        local_starts = np.flatnonzero(
            hash_changed & is_valid_start[step_slice] | is_forced_start[step_slice]
        )
        starts.append(offset + local_starts)
        anchors.append(min_hashes[local_starts])
    # Minimum hashes are skewed toward zero, so rehash them to get uniformly distributed bits.
    rehashed = arrays.hash_uint64(np.concatenate(anchors)) >> np.uint64(1)
    return _Segments(
        content, text_offsets, np.concatenate(starts), rehashed.view(np.int64)
    )


def _compute_window_min_hashes(content: bytes, window: int) -> np.ndarray:
    """Return the minimum k-gram hash in each window, with k about two thirds of ``window``."""
    anchor_length = window * 2 // 3 // 8 * 8
    hashes = np.ndarray(len(content) - 7, "<u8", content, strides=(1,)).copy()
    covered_bytes = 8
    while covered_bytes < anchor_length:
        step = min(covered_bytes, anchor_length - covered_bytes)
        hashes = arrays.hash_uint64(hashes[:-step] + np.uint64(step)) + hashes[step:]
        covered_bytes += step
    min_hashes = arrays.hash_uint64(hashes)
    while covered_bytes < window:
        step = min(covered_bytes - anchor_length + 1, window - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_bytes += step
    return min_hashes


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return, per ``doc_id``, the indices of the ``segments`` whose anchor is not unique."""
    n_bytes = texts.agg(F.sum(octet_length("bytes"))).first()[0] or 0
    n_segments = 5 * n_bytes // window
    n_buckets = compute_bucket_count(
        texts.sparkSession, n_segments, _RECORDS_PER_BUCKET
    )
    unused_bits = max(0, 63 - n_segments.bit_length() - _SPARE_BITS)

    def emit_anchor_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            distinct_rows, _ = arrays.find_runs(
                block["doc_id"].to_numpy(), block["content"].to_numpy()
            )
            segments = _segment_texts(block["bytes"].take(distinct_rows), window)
            counts = segments.per_text
            doc_ids = np.repeat(block["doc_id"].to_numpy()[distinct_rows], counts)
            segment_indices = arrays.concat_ranges(np.zeros_like(counts), counts)
            yield _partition_by_anchor(
                segments.anchors >> unused_bits, doc_ids, segment_indices, n_buckets
            )

    def filter_shared_segments(packets: pa.Table) -> pa.Table:
        anchors, doc_ids, segment_indices, is_shared = _unpack_records(packets, 4)
        order, _, counts = arrays.group_by_value(anchors)
        is_shared[order[np.repeat(counts > 1, counts)]] = 1
        doc_ids = doc_ids[is_shared == 1]
        segment_indices = segment_indices[is_shared == 1]
        return pa.table(
            _pack_buckets(
                _hash_to_buckets(doc_ids, n_buckets), doc_ids, segment_indices
            )
        )

    # Sort so that a retried task builds the same blocks, since bucket assignment depends on them.
    anchor_packets = texts.sortWithinPartitions("doc_id", "content").mapInArrow(
        emit_anchor_records, _PACKET_SCHEMA
    )
    shared_packets = anchor_packets.groupBy("bucket").applyInArrow(
        filter_shared_segments, _PACKET_SCHEMA
    )
    return shared_packets.groupBy("bucket").applyInArrow(
        _group_by_document, "doc_id long, segments array<int>"
    )


def _partition_by_anchor(
    anchors: np.ndarray,
    doc_ids: np.ndarray,
    segment_indices: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Partition segments into buckets by anchor.

    Only one segment per anchor per block has to go to that anchor's bucket. The rest are already
    known to be shared and are spread across buckets to avoid skew from hot anchors.
    """
    order, starts, counts = arrays.group_by_value(anchors)
    is_shared = np.empty_like(anchors)
    is_shared[order] = np.repeat(counts > 1, counts)
    buckets = _hash_to_buckets(doc_ids + segment_indices // _MAX_WINDOWS, n_buckets)
    representatives = order[starts]
    buckets[representatives] = anchors[representatives] % n_buckets
    return _pack_buckets(buckets, anchors, doc_ids, segment_indices, is_shared)


def _group_by_document(packets: pa.Table) -> pa.Table:
    doc_ids, segment_indices = _unpack_records(packets, 2)
    order, starts, counts = arrays.group_by_value(doc_ids)
    segments = arrays.to_list_array(
        segment_indices[order].astype(np.int32), arrays.lengths_to_offsets(counts)
    )
    return pa.table({"doc_id": doc_ids[order[starts]], "segments": segments})


def _hash_to_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (arrays.hash_uint64(keys.view(np.uint64)) >> np.uint64(32)).view(
        np.int64
    ) % n_buckets


def _pack_buckets(buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Serialize the rows of ``columns`` into one compressed packet per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, counts = arrays.find_runs(buckets[order])
    bucket_rows = (order[start : start + count] for start, count in zip(starts, counts))
    packed = [
        arrays.compress_array(np.stack([column[rows] for column in columns]))
        for rows in bucket_rows
    ]
    records = pa.array(packed, pa.binary())
    return pa.record_batch({"bucket": buckets[order[starts]], "records": records})


def _unpack_records(packets: pa.Table, n_columns: int) -> np.ndarray:
    chunks = [
        arrays.decompress_array(packet.as_py(), np.int64, n_columns)
        for packet in packets["records"]
    ]
    return np.concatenate(chunks, axis=1)


def _merge_adjacent_segments(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Merge adjacent shared segments into passages."""
    content, text_offsets, starts, anchors = segments = _segment_texts(
        block["bytes"], window
    )
    shared_indices = _resolve_segment_indices(block["segments"], segments.per_text)
    rows = np.searchsorted(text_offsets, starts[shared_indices], "right") - 1
    local_starts = starts[shared_indices] - text_offsets[rows]
    is_boundary = ((anchors[shared_indices] >> 32) % _SEGMENTS_PER_PASSAGE == 0) | (
        local_starts % _MAX_WINDOWS == 0
    )
    run_starts, counts = arrays.find_runs(
        np.cumsum(is_boundary), shared_indices - np.arange(len(shared_indices))
    )

    rows = rows[run_starts]
    passage_starts = starts[shared_indices[run_starts]]
    next_indices = shared_indices[run_starts] + counts
    passage_ends = np.minimum(
        np.append(starts, len(content))[next_indices] + window - 1,
        text_offsets[rows + 1],
    )
    passages = [
        content[start:end]
        for start, end in zip(passage_starts.tolist(), passage_ends.tolist())
    ]
    columns = {
        "doc_id": block["doc_id"].take(rows),
        "content": block["content"].take(rows),
        "start": local_starts[run_starts],
        "length": passage_ends - passage_starts,
        "anchor": np.minimum.reduceat(anchors[shared_indices], run_starts),
        "passage": [
            hashlib.blake2b(passage, digest_size=16).digest() for passage in passages
        ],
        "bytes": passages,
    }
    return pa.record_batch(columns, schema=_PASSAGE_SCHEMA)


def _resolve_segment_indices(
    segment_lists: pa.ListArray, segment_counts: np.ndarray
) -> np.ndarray:
    """Convert per-text segment indices to block-wide indices.

    Texts with the same ``doc_id`` also receive each other's indices, which is harmless.
    """
    local_indices = segment_lists.flatten().to_numpy()
    rows = np.repeat(
        np.arange(len(segment_lists)), segment_lists.value_lengths().to_numpy()
    )
    is_selected = np.zeros(segment_counts.sum(), bool)
    is_selected[
        (arrays.lengths_to_offsets(segment_counts)[rows] + local_indices)[
            local_indices < segment_counts[rows]
        ]
    ] = True
    return np.flatnonzero(is_selected)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["bytes"]).to_numpy()
        yield from (
            batch[row_slice]
            for row_slice in arrays.slice_by_weight(sizes, _BLOCK_BYTES)
        )
