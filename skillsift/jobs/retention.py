"""Enforce retention on the live tables by archiving jobs not fetched in the look-back window."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from skillsift.defaults import LOOK_BACK_DAYS
from skillsift.functions.stamps import fetch_day
from skillsift.operators.joins import null_safe_join
from skillsift.operators.taxonomy import Taxonomy, job_skills
from skillsift.sources.keyed_table import KeyedTable
from skillsift.workspace import materialise


class JobStore:
    """A jobs table and its job_skills table, both supporting updates."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.jobs = KeyedTable(spark, f"{base_dir}/jobs", ["id"])
        self.job_skills = KeyedTable(spark, f"{base_dir}/job_skills", ["id"])

    def overwrite(self, jobs: DataFrame, taxonomy: Taxonomy) -> None:
        """Overwrite both tables with the given jobs and their skills."""
        self.jobs.overwrite(jobs)
        self.job_skills.overwrite(job_skills(self.jobs.read(), taxonomy))

    def contents(self) -> DataFrame:
        """Return the ``id``, ``title`` and ``n_skills`` of every stored job."""
        skill_counts = (
            self.job_skills.read().groupBy("id").agg(count("*").alias("n_skills"))
        )
        jobs = self.jobs.read().select("id", "title")
        return null_safe_join(jobs, skill_counts, ["id"], "left").fillna(
            {"n_skills": 0}
        )


def last_seen(sightings: DataFrame) -> DataFrame:
    """Return the latest fetch date for each ``id``."""
    return sightings.groupBy("id").agg(F.max(fetch_day()).alias("last_seen"))


def expire_jobs(
    live: JobStore,
    archive: JobStore,
    sightings: DataFrame,
    run_date: date,
    look_back: int = LOOK_BACK_DAYS,
) -> None:
    """Move the jobs last seen over ``look_back`` days ago, with their skills, to the archive.

    Rows are copied before they are deleted, the copy is idempotent, and jobs are deleted last.
    An interrupted move therefore loses no data and can be completed by rerunning it.
    """
    stale = last_seen(sightings).filter(
        datediff(lit(run_date), "last_seen") > look_back
    )
    expired = materialise(
        null_safe_join(stale, live.jobs.read().select("id"), ["id"], "left_semi")
    )
    jobs = null_safe_join(live.jobs.read(), expired, ["id"], "left_semi")
    skills = null_safe_join(live.job_skills.read(), expired, ["id"], "left_semi")
    archive.jobs.replace(jobs)
    archive.job_skills.replace(skills)
    live.job_skills.replace(skills, deleted=lit(True))
    # Tombstones are stored as full rows, so clear the description to save space.
    live.jobs.replace(jobs.withColumn("description", lit("")), deleted=lit(True))
