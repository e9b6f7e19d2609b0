"""Plans that collect result pages and search hits into raw files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skillsift.analytics.demand import count_jobs_by_skill
from skillsift.jobs import archive, collect, salvage
from skillsift.jobs.rebuild import JobTables
from skillsift.operators import fetches
from skillsift.operators.search import build_default_searches
from skillsift.plans import inputs
from skillsift.schema import BATCH_KEY, FIELD_PATHS
from skillsift.sources.dataset import read_table
from skillsift.sources.raw_folder import read_batches, read_saved_ids
from skillsift.workspace import new_temp_path


def collect_raw_batches(
    spark: SparkSession, data_dir: str, max_pages: int | None = None
) -> DataFrame:
    """Write each complete fetch in the result pages to a batch file and summarise the files."""
    raw_dir = new_temp_path(spark, "raw")
    collect.collect_batches(
        read_table(spark, data_dir, "result_pages"), raw_dir, max_pages
    )
    return collect.describe_batches(_read_saved_ids(spark, raw_dir))


def collect_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write result pages to raw files, rebuild jobs and job_skills, and count jobs per skill."""
    pages = read_table(spark, data_dir, "result_pages")
    taxonomy = inputs.taxonomy(spark, data_dir)
    raw_dir = new_temp_path(spark, "raw")
    out_dir = new_temp_path(spark, "tables")
    tables = collect.collect_and_rebuild(
        pages, raw_dir, out_dir, taxonomy, inputs.RUN_DATE
    )
    counts = taxonomy.with_category(count_jobs_by_skill(tables.job_skills()))
    return counts.select("skill", "skill_category", "n_jobs")


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's incompletely fetched phrases and the page to resume from."""
    return fetches.failed_fetches(read_table(spark, data_dir, "result_pages"))


def export_search_batches(
    spark: SparkSession, data_dir: str, started_at: datetime = inputs.RUN_STARTED
) -> DataFrame:
    """Export and list the hits for every saved search phrase, using the default filters."""
    raw_dir = new_temp_path(spark, "raw")
    searches = build_default_searches(read_table(spark, data_dir, "searches"))
    collect.export_searches(
        read_table(spark, data_dir, "raw_postings"), searches, raw_dir, started_at
    )
    return collect.list_saved_hits(read_saved_ids(spark, raw_dir))


def run_default_search(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str | None = None,
    starts: Sequence[datetime] = inputs.MONTH_END_RUNS,
) -> DataFrame:
    """Append one default search run per start time to ``raw_dir`` and return per-file counts."""
    raw_dir = raw_dir or new_temp_path(spark, "raw")
    for started_at in starts:
        collect.run_search(
            read_table(spark, data_dir, "raw_postings"), raw_dir, started_at
        )
    return collect.describe_runs(read_saved_ids(spark, raw_dir))


def salvage_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every failed fetch and recover the postings that appear only in failed fetches."""
    pages = read_table(spark, data_dir, "result_pages")
    recovered = salvage.recover_postings(pages, new_temp_path(spark, "salvage"))
    field_exprs = (
        f"posting.{FIELD_PATHS[name]} AS {name}" for name in ("title", "company_name")
    )
    return recovered.selectExpr("id", *BATCH_KEY, "page", *field_exprs, "failure")


def split_raw_batches(
    spark: SparkSession, data_dir: str, chunk_size: int = 100
) -> DataFrame:
    """Split the batches into files of at most ``chunk_size`` postings and summarise each file."""
    raw_dir = new_temp_path(spark, "raw")
    collect.split_batches(
        read_table(spark, data_dir, "raw_batches"), raw_dir, chunk_size
    )
    return collect.describe_chunks(_read_saved_ids(spark, raw_dir))


def archive_as_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw files as JSON Lines partitioned by day and return the archive totals."""
    return archive.compute_archive_totals(_load_archive(spark, data_dir))


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw files, rebuild jobs and job_skills from the archive, and rank the skills."""
    tables = JobTables(spark, new_temp_path(spark, "tables"))
    jobs = archive.jobs_from_archive(_load_archive(spark, data_dir), inputs.RUN_DATE)
    tables.write(jobs, inputs.taxonomy(spark, data_dir))
    return tables.top_skills()


def _read_saved_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_batches(spark, raw_dir, allow_empty=True, fields=["id"])


def _load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    archive_dir = new_temp_path(spark, "archive")
    archive.write_archive(
        read_batches(spark, inputs.unpack_raw_files(spark, data_dir)), archive_dir
    )
    return archive.read_archive(spark, archive_dir)
