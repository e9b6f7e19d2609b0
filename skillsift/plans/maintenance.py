"""Table maintenance plans: update stored tables from a cutoff to the end of the dataset."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skillsift.analytics.demand import count_jobs_by_skill
from skillsift.defaults import LOOK_BACK_DAYS
from skillsift.jobs import employers, merge, retention
from skillsift.jobs.history import write_history
from skillsift.jobs.ingest import FileLoader
from skillsift.jobs.rebuild import JobTables
from skillsift.operators.cleaning import clean_jobs
from skillsift.operators.joins import null_safe_join
from skillsift.operators.postings import flatten, union_sources, unnest
from skillsift.operators.taxonomy import Taxonomy
from skillsift.plans import inputs
from skillsift.schema import BATCH_KEY, FEED_SORT_COLUMNS
from skillsift.sources.dataset import read_table
from skillsift.sources.keyed_table import KeyedTable
from skillsift.sources.raw_folder import restore_folder
from skillsift.workspace import materialise, new_temp_path


def ingest_new_files(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.CUTOFF
) -> DataFrame:
    """Ingest the raw files modified before the cutoff, then the rest, and return the ledger."""
    raw_dir = new_temp_path(spark, "raw")
    loader = FileLoader(spark, new_temp_path(spark, "tables"))
    for raw_files in inputs.split_at_cutoff(
        read_table(spark, data_dir, "raw_files"), "modified_at", cutoff
    ):
        restore_folder(raw_files, raw_dir)
        loader.load(raw_dir, inputs.RUN_DATE)
    return loader.ledger.read()


def merge_new_postings(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.CUTOFF
) -> DataFrame:
    """Merge postings that arrived on or after the cutoff and return each job's merge action."""
    table = KeyedTable(spark, new_temp_path(spark, "jobs"), ["id"])
    for postings in _split_feed_at_cutoff(spark, data_dir, cutoff):
        merge.merge_first_sightings(table, postings, run_date=inputs.RUN_DATE)
    return merge.build_merge_report(table, since=1).select(
        "id",
        "merge_action",
        *FEED_SORT_COLUMNS,
        "title",
        "posted_date",
        "salary_min",
        "salary_max"
    )


def upsert_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each posting from the feed, then upsert the raw batches."""
    table = KeyedTable(spark, new_temp_path(spark, "latest"), ["id"])
    feed = flatten(read_table(spark, data_dir, "raw_postings"), FEED_SORT_COLUMNS)
    for postings in (
        feed,
        unnest(read_table(spark, data_dir, "raw_batches"), BATCH_KEY),
    ):
        merge.upsert_latest(table, postings, inputs.RUN_DATE)
    return merge.build_merge_report(table, since=1, replaced="updated").select(
        "id",
        "merge_action",
        "fetched_at",
        "title",
        "workplace_type",
        "salary_min",
        "salary_max",
    )


def sync_job_skills(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.CUTOFF
) -> DataFrame:
    """Apply updates that arrived on or after the cutoff to job_skills and return the diff."""
    table = KeyedTable(spark, new_temp_path(spark, "job_skills"), ["id"])
    taxonomy = inputs.taxonomy(spark, data_dir)
    initial_feed, incremental_feed = _split_feed_at_cutoff(spark, data_dir, cutoff)
    merge.sync_job_skills(table, initial_feed, taxonomy)
    before_sync = table.read()
    merge.sync_job_skills(table, incremental_feed, taxonomy)
    return merge.diff_job_skills(before_sync, table.read())


def resume_rebuild(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.CUTOFF
) -> DataFrame:
    """Compare the job counts per skill visible before and after an interrupted rebuild resumes."""
    out_dir = new_temp_path(spark, "tables")
    taxonomy = inputs.taxonomy(spark, data_dir)
    initial_feed, _ = _split_feed_at_cutoff(spark, data_dir, cutoff)
    interrupted_tables = JobTables(spark, out_dir)
    interrupted_tables.write(clean_jobs(initial_feed, run_date=cutoff), taxonomy)
    interrupted_tables.write_jobs(inputs.jobs(spark, data_dir))
    counts_before = materialise(
        count_jobs_by_skill(interrupted_tables.job_skills()).toDF(
            "skill", "n_jobs_before"
        )
    )

    resumed_tables = JobTables(spark, out_dir)
    resumed_tables.resume(taxonomy)
    counts_after = count_jobs_by_skill(resumed_tables.job_skills()).toDF(
        "skill", "n_jobs_after"
    )
    return counts_before.join(counts_after, "skill", "full").fillna(0)


def retag_for_new_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retag stored tables from the standard taxonomy to the custom one and return the changes."""
    tables = JobTables(spark, new_temp_path(spark, "tables"))
    tables.write(inputs.jobs(spark, data_dir), inputs.taxonomy(spark, data_dir))
    return tables.retag(Taxonomy(inputs.read_custom_terms(spark, data_dir)))


def posting_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each posting with its validity period (SCD Type 2)."""
    return write_history(
        inputs.read_feed(spark, data_dir), new_temp_path(spark, "history")
    )


def expire_stale_jobs(
    spark: SparkSession,
    data_dir: str,
    run_date: date = inputs.RUN_DATE,
    look_back: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Archive jobs that are no longer fetched and report whether each job is live or archived."""
    live, archive = (
        retention.JobStore(spark, new_temp_path(spark, name))
        for name in ("live", "archive")
    )
    live.overwrite(inputs.jobs(spark, data_dir), inputs.taxonomy(spark, data_dir))
    feed = inputs.read_feed(spark, data_dir)
    retention.expire_jobs(live, archive, feed, run_date, look_back)
    all_jobs = union_sources(live=live.contents(), archive=archive.contents())
    with_last_seen = null_safe_join(all_jobs, retention.last_seen(feed), ["id"])
    return with_last_seen.selectExpr(
        "id", "origin AS kept_in", "title", "last_seen", "n_skills"
    )


def resolve_employers(
    spark: SparkSession,
    data_dir: str,
    legal_forms: Sequence[str] = employers.LEGAL_FORMS,
) -> DataFrame:
    """Resolve company name variants into an employers table and link the jobs to it."""
    jobs = inputs.jobs(spark, data_dir)
    return employers.write_employers(
        jobs, new_temp_path(spark, "employers"), legal_forms
    )


def _split_feed_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: date
) -> list[DataFrame]:
    postings = read_table(spark, data_dir, "raw_postings")
    return [
        flatten(df, FEED_SORT_COLUMNS)
        for df in inputs.split_at_cutoff(postings, "arrived_at", cutoff)
    ]
