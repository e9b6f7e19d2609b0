"""Load the raw folder incrementally: each file is read once, and the jobs table is append-only."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from skillsift.analytics.quality import posting_count
from skillsift.jobs.rebuild import jobs_from_batches
from skillsift.operators.joins import null_safe_join
from skillsift.sources import storage
from skillsift.sources.keyed_table import KeyedTable
from skillsift.sources.raw_folder import list_batch_files, read_named_batches
from skillsift.workspace import materialise

_BYTES_PER_TASK = 128 << 20


class FileLoader:
    """Incremental loader for a jobs table, with a ledger of the raw files already processed.

    A load appends its jobs before recording its files. If it fails between the two steps, the next
    load reprocesses the same files, appends only the missing ids, and records the files with job
    counts that include the interrupted load.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.jobs = KeyedTable(spark, f"{out_dir}/jobs", ["id"])
        self.ledger = KeyedTable(spark, f"{out_dir}/loaded_files", ["file_path"])
        self._recorded_up_to = f"{out_dir}/loaded_files/_JOBS_VERSION"

    def load(self, raw_dir: str, run_date: date | None = None) -> int:
        """Load the files that are not yet in the ledger and return the file count."""
        load_no = self.ledger.version() + 1
        new_files = list_batch_files(self.spark, raw_dir)
        if load_no > 1:
            new_files = new_files.join(self.ledger.read(), "file_path", "left_anti")
        new_files = materialise(new_files)
        n_files, n_bytes = new_files.agg(count("*"), F.sum("n_bytes")).first()
        if n_files == 0 and load_no > 1:
            return 0
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            (n_bytes or 0) // _BYTES_PER_TASK,
        )
        batches = materialise(
            read_named_batches(new_files.repartition(n_tasks, "file_path"), raw_dir)
        )

        self._add_jobs(jobs_from_batches(batches, run_date))
        self._record_files(batches, load_no)
        self.jobs.compact_if_due()
        storage.write_marker(self.spark, self._recorded_up_to, str(self.jobs.version()))
        return n_files

    def _add_jobs(self, jobs: DataFrame) -> None:
        if self.jobs.version():
            jobs = null_safe_join(
                jobs, self.jobs.entries(of=jobs).select("id"), ["id"], "left_anti"
            )
        self.jobs.append(jobs)

    def _record_files(self, batches: DataFrame, load_no: int) -> None:
        """Add files to the ledger. Only commits since the last completed load can hold their jobs."""
        checkpoint_version = int(
            storage.read_marker(self.spark, self._recorded_up_to) or 0
        )
        new_job_counts = (
            self.jobs.written_after(checkpoint_version).groupBy("file_path").count()
        )
        self.ledger.append(
            batches.join(new_job_counts, "file_path", "left").select(
                "file_path",
                lit(load_no).alias("load_no"),
                "readable",
                posting_count().alias("n_postings"),
                coalesce("count", lit(0)).alias("n_new_jobs"),
            )
        )
