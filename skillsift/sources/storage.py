"""Helpers for folder listings and marker files on the session's Hadoop file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an encoded, fully qualified URI that resolves the same on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def get_scratch_folder(spark: SparkSession) -> str:
    """Return Hadoop's temporary folder (``hadoop.tmp.dir``) on the default file system."""
    return spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def has_file(spark: SparkSession, folder: str, suffix: str) -> bool:
    """Return whether ``folder`` directly contains a non-hidden file ending in ``suffix``.

    The listing stops at the first match.
    """
    if not is_folder(spark, folder):
        return False
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.endswith(suffix) and name[0] not in "._" and entry.isFile():
            return True
    return False


def list_completed_writes(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the sub-folders that contain a ``_SUCCESS`` marker."""
    file_system, pattern = resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a short text file, or None if it is missing or empty."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode() or None
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises ``OSError`` if the target exists or the rename fails."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not rename {source} to {target}")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
