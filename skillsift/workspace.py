"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import uuid
import weakref
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from skillsift.sources import storage

_RUN_ID = f"skillsift-{uuid.uuid4().hex}"
_MATERIALISED_PATHS: "weakref.WeakKeyDictionary[DataFrame, str]" = (
    weakref.WeakKeyDictionary()
)
_SMALL_SPLIT_BYTES = 16 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the session's warehouse.

    Failing that, Hadoop's scratch folder on the session's file system serves. A cluster never falls
    back to a local disk. What this process puts in either place is removed when it ends.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    is_local_mode = spark.sparkContext.master.startswith("local")
    for parent in (
        spark.conf.get("spark.sql.warehouse.dir"),
        storage.get_scratch_folder(spark),
    ):
        folder = f"{parent.rstrip('/')}/skillsift-scratch"
        file_system, run_dir = storage.resolve_hadoop_path(spark, f"{folder}/{_RUN_ID}")
        is_shared = is_local_mode or file_system.getUri().getScheme() != "file"
        if is_shared and file_system.mkdirs(run_dir):
            file_system.deleteOnExit(run_dir)
            return folder
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's sub-folder of the shared folder."""
    return f"{get_shared_folder(spark)}/{_RUN_ID}/{prefix}-{uuid.uuid4().hex}"


def cleanup_temp_folders(spark: SparkSession) -> None:
    """Delete this process's files from the shared folder. Call only when no result is in use."""
    file_system, run_dir = storage.resolve_hadoop_path(
        spark, f"{get_shared_folder(spark)}/{_RUN_ID}"
    )
    file_system.delete(run_dir, True)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in the shared folder and reading it back.

    This truncates the lineage and gives Spark accurate size statistics: a later join broadcasts
    the table if it is small, and otherwise shuffles both sides, so that skewed keys can be split.
    """
    path = new_temp_path(df.sparkSession, "step")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _MATERIALISED_PATHS[table] = path
    return table


def drop_materialised(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`materialise`. They must not be read again."""
    for table in tables:
        file_system, folder = storage.resolve_hadoop_path(
            table.sparkSession, _MATERIALISED_PATHS.pop(table)
        )
        file_system.delete(folder, True)


def repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions, for rows that are compute-heavy for their size.

    Spark skips this if the data was just shuffled by the same keys; pass their hash instead.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit input splits to 16 MB within a ``with`` block.

    To deduplicate before a shuffle, a task sorts its entire split, and full postings are over ten
    times larger in memory than in Parquet. The open cost is scaled to preserve small-file packing.
    """
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    open_cost = spark._jconf.filesOpenCostInBytes() * _SMALL_SPLIT_BYTES // split_bytes
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": str(_SMALL_SPLIT_BYTES),
        "spark.sql.files.openCostInBytes": str(open_cost),
    }
    return session_settings(
        spark, small_split_conf if split_bytes > _SMALL_SPLIT_BYTES else {}
    )


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config within a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
