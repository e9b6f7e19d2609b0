"""Fully rebuild the jobs and job_skills tables from the raw folder, and report on them."""

import logging
import time
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, when

from skillsift.analytics.demand import TOP_SKILLS, rank_skills, count_jobs_by_skill
from skillsift.operators.cleaning import clean_jobs
from skillsift.operators.joins import null_safe_join
from skillsift.operators.postings import unnest
from skillsift.operators.taxonomy import Taxonomy, job_skills
from skillsift.schema import FEED_SORT_COLUMNS, FILE_SORT_COLUMNS, JOB_SUMMARY_COLUMNS
from skillsift.sources import storage
from skillsift.sources.raw_folder import read_batches
from skillsift.workspace import materialise, use_small_splits

log = logging.getLogger(__name__)

_BUILD_MARKER = "_BUILD"


class JobTables:
    """The two published Parquet tables, ``jobs.parquet`` and ``job_skills.parquet``.

    job_skills is always derived from the jobs as written, so both hold the same copy of a posting
    and the raw input is read once. Each finished table carries the id of its build; different ids
    show that a build stopped between its two writes.

    A table is written beside the published one and takes its place only when it is complete. The
    table that it replaces is kept below ``_replaced``, to go back to or to expire.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.jobs_path = f"{out_dir}/jobs.parquet"
        self.job_skills_path = f"{out_dir}/job_skills.parquet"

    def jobs(self) -> DataFrame:
        """Read the jobs table, which has one row per posting."""
        return self.spark.read.parquet(self.jobs_path)

    def job_skills(self) -> DataFrame:
        """Read the job_skills table, which has one row per posting and skill."""
        return self.spark.read.parquet(self.job_skills_path)

    def write(self, jobs: DataFrame, taxonomy: Taxonomy) -> None:
        """Replace both tables."""
        self.write_jobs(jobs)
        self.write_job_skills(taxonomy)

    def write_jobs(self, jobs: DataFrame) -> None:
        """Start a new build by replacing the jobs table. Lineage columns are not published."""
        _publish(
            jobs.drop(*FEED_SORT_COLUMNS, *FILE_SORT_COLUMNS),
            self.jobs_path,
            uuid.uuid4().hex,
        )

    def write_job_skills(self, taxonomy: Taxonomy) -> None:
        """Replace the job_skills table by tagging the stored jobs."""
        build_id = self._build_of(self.jobs_path)
        if build_id is None:
            raise FileNotFoundError(
                f"{self.jobs_path} is incomplete; rebuild it from raw input"
            )
        _publish(job_skills(self.jobs(), taxonomy), self.job_skills_path, build_id)

    def in_step(self) -> bool:
        """Return whether both tables are complete and belong to the same build."""
        build_id = self._build_of(self.jobs_path)
        return build_id is not None and build_id == self._build_of(self.job_skills_path)

    def resume(self, taxonomy: Taxonomy) -> bool:
        """Finish a build that was interrupted after writing jobs. Return whether there was one."""
        if self.in_step():
            return False
        log.info("Finishing the build of %s", self.job_skills_path)
        self.write_job_skills(taxonomy)
        return True

    def retag(self, taxonomy: Taxonomy) -> DataFrame:
        """Rebuild job_skills with a new taxonomy; return added, removed or recategorised pairs."""
        join_keys = ["id", "skill"]
        category = col("skill_category")
        old = materialise(
            self.job_skills().select(*join_keys, category.alias("old_category"))
        )
        self.write_job_skills(taxonomy)
        new = self.job_skills().select(*join_keys, category.alias("new_category"))
        change_type = (
            when(col("old_category").isNull(), "added")
            .when(col("new_category").isNull(), "removed")
            .when(col("old_category") != col("new_category"), "moved")
        )
        joined = null_safe_join(old, new, join_keys, "full").withColumn(
            "change", change_type
        )
        changed = joined.dropna(subset="change")
        return changed.select(*join_keys, "change", "old_category", "new_category")

    def top_skills(self, k: int = TOP_SKILLS) -> DataFrame:
        """Return the most requested skills in the stored tables, with the total job count."""
        total_jobs = self.jobs().agg(count("*")).scalar()
        return rank_skills(count_jobs_by_skill(self.job_skills()), k).withColumn(
            "total_jobs", total_jobs
        )

    def _build_of(self, table_path: str) -> str | None:
        return storage.read_marker(self.spark, f"{table_path}/{_BUILD_MARKER}")


def jobs_from_batches(
    batches: DataFrame,
    run_date: date | None = None,
    strict: bool = False,
    file_order: Sequence[str] = ("file_path",),
) -> DataFrame:
    """Build cleaned jobs from raw files, keeping the first posting per id in file order.

    With ``strict``, all jobs are validated eagerly, so an unparseable date or salary fails the
    build before any table is replaced.
    """
    jobs = clean_jobs(
        unnest(batches, file_order), [*file_order, "pos"], run_date, strict
    )
    return materialise(jobs) if strict else jobs


def preview(jobs: DataFrame, n: int = 5) -> DataFrame:
    """Return the summary columns of the ``n`` jobs with the lowest ids."""
    return jobs.select(*JOB_SUMMARY_COLUMNS).orderBy(asc_nulls_last("id")).limit(n)


def build_jobs(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    run_date: date | None = None,
    strict: bool = False,
) -> JobTables:
    """Rebuild the jobs table from the raw folder. The run date defaults to today."""
    tables = JobTables(spark, out_dir)
    tables.write_jobs(jobs_from_batches(read_batches(spark, raw_dir), run_date, strict))
    return tables


def build_job_skills(
    spark: SparkSession, raw_dir: str, out_dir: str, taxonomy: Taxonomy
) -> JobTables:
    """Rebuild job_skills directly from the raw folder, without writing a jobs table.

    This avoids parsing descriptions.
    """
    tables = JobTables(spark, out_dir)
    fields = [*JOB_SUMMARY_COLUMNS, "posted_date_raw", "technical_tools"]
    jobs = jobs_from_batches(read_batches(spark, raw_dir, fields=fields))
    _publish(job_skills(jobs, taxonomy), tables.job_skills_path, uuid.uuid4().hex)
    return tables


def rebuild(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    run_date: date | None = None,
    taxonomy: Taxonomy | None = None,
    strict: bool = False,
) -> JobTables:
    """Rebuild both tables from the raw folder, defaulting to today and the built-in taxonomy."""
    tables = build_jobs(spark, raw_dir, out_dir, run_date, strict)
    tables.write_job_skills(taxonomy or Taxonomy.from_mapping(spark))
    for job in preview(tables.jobs()).collect():
        log.info("Stored job: %s", job.asDict())
    return tables


def _publish(df: DataFrame, path: str, build_id: str) -> None:
    spark, (parent_dir, _, name) = df.sparkSession, path.rpartition("/")
    version_name = (
        f"{name}-{time.strftime('%Y%m%d_%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    )
    staging_path = f"{parent_dir}/_drafts/{version_name}"
    with use_small_splits(spark):
        df.write.parquet(staging_path)
    storage.write_marker(spark, f"{staging_path}/{_BUILD_MARKER}", build_id)
    if storage.is_folder(spark, path):
        storage.rename(spark, path, f"{parent_dir}/_replaced/{version_name}")
    storage.rename(spark, staging_path, path)
    spark.catalog.refreshByPath(path)
