"""A merge-on-read Parquet table supporting inserts, upserts and deletes without a full rewrite."""

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, substring_index, xxhash64

from skillsift.operators.joins import null_safe_join
from skillsift.sources import storage
from skillsift.workspace import use_small_splits

COMMIT_NO = "commit_no"
# Session config key for the size at which compaction partitions its output into key buckets.
BUCKET_BYTES = "spark.skillsift.bucketBytes"

_DEFAULT_BUCKET_BYTES = 32 << 20
_MAX_BUCKETS = 1 << 16
_BUCKET_COLUMN = "key_bucket"
_DELETED_COLUMN = "is_deleted"
_COMMITS_PER_COMPACTION_CHECK = 16
_COMPACTED = "folded"

_written_by_this_process: set[str] = set()


class _Commit(NamedTuple):
    """A completed commit, stored in the folder ``commit=<number>.<kind>.<attempt>.<label>``.

    Compaction commits append ``-<since>-<buckets>`` to the kind: the first commit they supersede
    and their number of key buckets.
    """

    folder: str
    number: int
    kind: str
    label: str
    since: int
    n_buckets: int

    @classmethod
    def from_folder(cls, folder: str) -> "_Commit":
        number, kind_spec, _, label = folder.removeprefix("commit=").split(".", 3)
        kind, *compaction_fields = kind_spec.split("-")
        since, n_buckets = compaction_fields or (1 if kind == "snapshot" else number, 1)
        return cls(folder, int(number), kind, label, int(since), int(n_buckets))


class KeyedTable:
    """A table stored as numbered folders, each containing only the rows written by one commit.

    Each commit is a single Spark write that becomes visible only on completion, so an interrupted
    write leaves the table unchanged. A commit with a ``label`` is applied at most once, which
    makes micro-batch replays idempotent. A key may have multiple rows, and key matching is
    null-safe. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self._commits()), default=0)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, valid for at least 16 more commits."""
        return (
            self.entries()
            .filter(~col(_DELETED_COLUMN))
            .drop(_DELETED_COLUMN, COMMIT_NO)
        )

    def entries(self, of: DataFrame | None = None) -> DataFrame:
        """Return the current rows and tombstones, each with its ``commit_no``.

        If ``of`` is given, rows are filtered to the keys in that DataFrame before any other
        shuffle, and only the buckets for those keys are read.
        """
        active_commits = self._live_commits()
        key_hashes = None
        if of is not None and any(commit.n_buckets > 1 for commit in active_commits):
            key_hashes = [
                row[0]
                for row in of.select(self._bucket(_MAX_BUCKETS)).distinct().collect()
            ]
        df = self._scan(active_commits, of, key_hashes)
        replace_commits = [
            commit for commit in active_commits[1:] if commit.kind == "replace"
        ]
        if not replace_commits:
            return df
        max_commit_no = F.max(COMMIT_NO).alias("_last")
        replaced_keys = (
            self._scan(replace_commits, of, key_hashes)
            .groupBy(*self.keys)
            .agg(max_commit_no)
        )
        is_current = col("_last").isNull() | (col(COMMIT_NO) >= col("_last"))
        return (
            null_safe_join(df, replaced_keys, self.keys, "left")
            .filter(is_current)
            .drop("_last")
        )

    def written_after(self, version: int) -> DataFrame:
        """Return rows written after ``version``, including older rows rewritten by compaction."""
        return self._scan(
            [commit for commit in self._live_commits() if commit.number > version]
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` without modifying existing rows."""
        self._commit("append", df, lit(False), label)

    def replace(
        self, df: DataFrame, label: str | None = None, deleted: Column | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows per key. Rows matching ``deleted`` are tombstones."""
        self._commit("replace", df, lit(False) if deleted is None else deleted, label)

    def overwrite(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit("snapshot", df, lit(False), label)

    def compact(self) -> None:
        """Compact all commits into one snapshot, so readers can skip the earlier folders."""
        active_commits = self._live_commits()
        self._fold(active_commits, sum(map(self._size, active_commits)))

    def compact_if_due(self, every: int = _COMMITS_PER_COMPACTION_CHECK) -> None:
        """Compact recent commits once there are ``every`` of them or they exceed the bucket size.

        Compaction is size-tiered: an older commit is included only if the later ones total at
        least half its size. This limits both write amplification and the number of folders read.
        """
        active_commits = self._live_commits()
        if active_commits[-1].number % every == 0:
            self._expire()
        compacted_indices = [
            i for i, commit in enumerate(active_commits) if commit.label == _COMPACTED
        ]
        start = compacted_indices[-1] + 1 if compacted_indices else 0
        n_bytes = sum(map(self._size, active_commits[start:]))
        if (
            len(active_commits) - max(start, 1) < every
            and n_bytes <= self._bucket_bytes()
        ):
            return
        if start == 0 and n_bytes <= self._bucket_bytes():
            start = 1
            n_bytes = n_bytes - self._size(active_commits[0])
        while start and 2 * n_bytes >= (size := self._size(active_commits[start - 1])):
            start, n_bytes = start - 1, n_bytes + size
        self._fold(active_commits[start:], n_bytes)

    def _fold(self, commits: list[_Commit], n_bytes: int) -> None:
        """Compact the latest ``commits`` into one containing the current entries for their keys."""
        since = commits[0].since
        df = self.entries(None if since == 1 else self._scan(commits)).drop(COMMIT_NO)
        n_buckets = min(
            _MAX_BUCKETS, 1 << (n_bytes // self._bucket_bytes()).bit_length()
        )
        if n_buckets > 1 and not self._scan(commits).isEmpty():
            df = df.withColumn(_BUCKET_COLUMN, self._bucket(n_buckets)).hint(
                "rebalance", _BUCKET_COLUMN
            )
        else:
            n_buckets = 1
        kind = "snapshot" if since == 1 else "replace"
        self._write(
            commits[-1].number + 1, f"{kind}-{since}-{n_buckets}", _COMPACTED, df
        )
        self._expire()

    def _expire(self) -> None:
        """Delete folders written by this process that none of the last 16 versions references."""
        commits = self._commits()
        old_commits = [
            c
            for c in commits
            if c.number <= commits[-1].number - _COMMITS_PER_COMPACTION_CHECK
        ]
        unreferenced = {
            f"{self.path}/{commit.folder}"
            for commit in set(old_commits) - set(_get_active_commits(old_commits))
        }
        for folder in unreferenced & _written_by_this_process:
            file_system, hadoop_path = storage.resolve_hadoop_path(self.spark, folder)
            file_system.delete(hadoop_path, True)
            _written_by_this_process.remove(folder)

    def _commit(
        self, kind: str, df: DataFrame, deleted: Column, label: str | None
    ) -> None:
        commits = self._commits()
        if not any(commit.label == label for commit in commits):
            commit_no = commits[-1].number + 1 if commits else 1
            with use_small_splits(df.sparkSession):
                self._write(
                    commit_no,
                    kind,
                    label or "rows",
                    df.withColumn(_DELETED_COLUMN, deleted),
                )

    def _write(self, commit_no: int, kind_spec: str, label: str, df: DataFrame) -> None:
        folder = f"{self.path}/commit={commit_no:010d}.{kind_spec}.{uuid.uuid4().hex[:8]}.{label}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            folder, partitionBy=_BUCKET_COLUMN if _BUCKET_COLUMN in df.columns else None
        )
        _written_by_this_process.add(folder)

    def _commits(self) -> list[_Commit]:
        names = storage.list_completed_writes(self.spark, self.path)
        return [_Commit.from_folder(name) for name in names]

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"{self.path} holds no table")
        return _get_active_commits(commits)

    def _scan(
        self,
        commits: list[_Commit],
        of: DataFrame | None = None,
        key_hashes: list[int] | None = None,
    ) -> DataFrame:
        scans = []
        for n_buckets in sorted({commit.n_buckets for commit in commits}):
            folders = [
                f"{self.path}/{c.folder}" for c in commits if c.n_buckets == n_buckets
            ]
            scan = self.spark.read.option("basePath", self.path).parquet(*folders)
            if n_buckets > 1 and key_hashes is not None:
                bucket_ids = ", ".join(
                    map(str, {-1, *(key_hash % n_buckets for key_hash in key_hashes)})
                )
                scan = scan.filter(f"{_BUCKET_COLUMN} IN ({bucket_ids})")
            scans.append(scan.drop(_BUCKET_COLUMN))
        df = reduce(DataFrame.unionByName, scans)
        if of is not None:
            df = null_safe_join(
                df, of.select(*self.keys).distinct(), self.keys, "left_semi"
            )
        commit_no = substring_index("commit", ".", 1).cast("long")
        return df.withColumn(COMMIT_NO, commit_no).drop("commit")

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(n_buckets))

    def _bucket_bytes(self) -> int:
        return int(self.spark.conf.get(BUCKET_BYTES, str(_DEFAULT_BUCKET_BYTES)))

    def _size(self, commit: _Commit) -> int:
        return storage.size_in_bytes(self.spark, f"{self.path}/{commit.folder}")


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits not superseded by a later snapshot or compaction."""
    active_commits = []
    for commit in reversed(commits):
        if not active_commits or commit.number < active_commits[-1].since:
            active_commits.append(commit)
    return active_commits[::-1]
