"""List, read and write text files whose names are stored in a DataFrame column.

Spark's writers choose their own file names, and its readers skip empty files and cannot take
their list of files from a DataFrame. These helpers work around those limitations with Arrow's
file systems. File names and contents are only processed on executors.
"""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    substring,
    transform,
    when,
)

from skillsift.sources import storage
from skillsift.workspace import session_settings

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NAMES_PER_BATCH = 10_000
# Text rows are large, and by default each Python worker would receive 64 MB per Arrow batch.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}
# A row cannot span Arrow batches, so longer texts are split into rows of this size.
_SLICE_BYTES = 256 << 10


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return ``file_path`` and ``n_bytes`` for the non-hidden files that end in ``suffix``.

    The listing is not recursive and runs in a single task.
    """
    uri = storage.qualify_path(spark, folder)

    def list_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(uri)
        entries = (
            {"file_path": entry.base_name, "n_bytes": entry.size}
            for entry in file_system.get_file_info(
                fs.FileSelector(root, allow_not_found=True)
            )
            if entry.is_file
            and entry.base_name.endswith(suffix)
            and entry.base_name[0] not in "._"
        )
        while rows := list(islice(entries, _NAMES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows)

    return spark.range(1, numPartitions=1).mapInArrow(
        list_folder, "file_path STRING, n_bytes BIGINT"
    )


def read_files(file_paths: DataFrame, folder: str) -> DataFrame:
    """Return ``file_path`` and ``body``, opening only the files in ``file_paths.file_path``."""
    uri = storage.qualify_path(file_paths.sparkSession, folder)

    def read_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(uri)
        for record_batch in record_batches:
            for name in record_batch["file_path"].to_pylist():
                with file_system.open_input_file(f"{root}/{name}") as file:
                    body = file.read().decode(errors="replace")
                yield pa.record_batch({"file_path": [name], "body": [body]})

    return file_paths.select("file_path").mapInArrow(
        read_partition, "file_path STRING, body STRING"
    )


def write_files(fragments: DataFrame, folder: str) -> int:
    """Write the ``text`` column to files and return the number of files written.

    A row with a non-null ``file_path`` starts a file, and subsequent rows in the same partition
    with a null path are appended to it. Text is streamed to a hidden temporary file that is renamed
    once complete, so readers never see a partial file and task retries are idempotent.
    Python workers receive about 1 MB per batch, regardless of text or file size.
    """
    uri = storage.qualify_path(fragments.sparkSession, folder)
    target_fs, target_root = _resolve_filesystem(uri)
    target_fs.create_dir(target_root)

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(uri)
        n_files = 0
        for name, parts in groupby(
            _group_text_by_file(record_batches), key=itemgetter(0)
        ):
            if posixpath.isabs(name) or ".." in name.split("/"):
                raise ValueError(f"{name!r} does not lie below the folder")
            if "/" in name:
                file_system.create_dir(f"{root}/{posixpath.dirname(name)}")
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as file:
                file.writelines(text for _, text in parts)
            file_system.move(temp_path, f"{root}/{name}")
            n_files += 1
        yield pa.record_batch({"n_files": [n_files]})

    file_counts = _split_into_byte_slices(fragments).mapInArrow(
        write_partition, "n_files BIGINT"
    )
    with session_settings(fragments.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return file_counts.agg(F.sum("n_files")).first()[0] or 0


def _split_into_byte_slices(fragments: DataFrame) -> DataFrame:
    """Split each fragment into short rows of UTF-8 bytes. A slice may end mid-character."""

    def slice_bytes(text: Column) -> Column:
        starts = sequence(lit(1), greatest(length(text), lit(1)), lit(_SLICE_BYTES))
        return transform(starts, lambda start: substring(text, start, _SLICE_BYTES))

    # Binding the text to a lambda argument copies it once instead of once per slice.
    slices = transform(array(col("text").cast("binary")), slice_bytes)[0]
    exploded = fragments.select(
        "file_path", posexplode(slices).alias("slice_no", "text")
    )
    file_path = when(col("slice_no") == 0, col("file_path"))
    return exploded.select(file_path.alias("file_path"), "text")


def _group_text_by_file(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the name and concatenated text of each file within each record batch."""
    name = None
    for record_batch in record_batches:
        names, texts = record_batch.columns
        starts = sorted({0, *pc.indices_nonzero(names.is_valid()).to_pylist()})
        texts_by_file = pa.ListArray.from_arrays([*starts, len(texts)], texts)
        for start, text in zip(
            starts, pc.binary_join(texts_by_file, pa.scalar(b"", texts.type))
        ):
            name = names[start].as_py() or name
            yield name, text.as_buffer()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
