"""Shared Spark helpers for the corpus operators: code distribution, checkpointing and row keys."""

import io
import uuid
import zipfile
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    struct,
    xxhash64,
)

from skillsift.sources import storage
from skillsift.workspace import (
    drop_materialised,
    materialise,
    session_settings,
    get_shared_folder,
)

_PACKAGE = Path(__file__).resolve().parents[1]
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SAMPLE_MARGIN = 8
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the application's executors so that tasks can import it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    path = f"{get_shared_folder(spark)}/code-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    sc.addPyFile(storage.qualify_path(spark, path))
    _shipped_app_ids.add(sc.applicationId)


def checkpoint_and_cleanup(df: DataFrame, *to_drop: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and immediately delete its upstream shuffle files.

    By default, Spark keeps shuffle files until the next garbage collection, so a multi-step job
    would need scratch space for all steps combined rather than just the largest. For the same
    reason, earlier checkpoints that are no longer needed can be passed as ``to_drop``.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        checkpointed = materialise(df)
    drop_materialised(*to_drop)
    return checkpointed


def text_or_empty(name: str = "text") -> Column:
    """Return the named column as a string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def row_key() -> Column:
    """Return a non-null join key that matches only rows with the same ``doc_id`` and text."""
    doc_id = col("doc_id").cast("long")
    return struct(
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64(doc_id, text_or_empty()).alias("content"),
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in names})


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a one-row generator so Spark does not inline it into later expressions."""
    return explode_outer(array(expr))


def sample_training_rows(df: DataFrame, size: int, n_rows: int) -> DataFrame:
    """Sample up to ``size`` distinct rows out of about ``n_rows``, by lowest first-column hash.

    A plain top-k would send ``size`` rows from every partition to a single node. To avoid this,
    each partition is first filtered locally by a hash threshold.
    """
    key_hash = xxhash64(df.columns[0])
    fraction = _SAMPLE_MARGIN * size / max(n_rows, 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(key_hash)
        .limit(size)
    )


def compute_bucket_count(spark: SparkSession, n_records: int, bucket_size: int) -> int:
    """Return the bucket count for about ``bucket_size`` records each, and at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-n_records // bucket_size))
