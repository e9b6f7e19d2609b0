"""Plans that run a streaming query over all available data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from skillsift.plans import inputs
from skillsift.sources.dataset import read_table, stream_table
from skillsift.sources.raw_folder import stream_batches
from skillsift.streaming import demand, listings, monitoring, tables
from skillsift.workspace import new_temp_path


def stream_raw_files_to_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the jobs table incrementally as raw files arrive."""
    batches = stream_batches(spark, inputs.unpack_raw_files(spark, data_dir))
    jobs = tables.live_jobs(batches, new_temp_path(spark, "jobs")).result()
    return jobs.select(
        "id",
        "file_path",
        "title",
        "company_name",
        "posted_date",
        "salary_min",
        "salary_max",
    )


def stream_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the job_skills table, correcting it when a posting's earlier record arrives late."""
    feed = inputs.read_feed_stream(spark, data_dir)
    taxonomy = inputs.taxonomy(spark, data_dir)
    job_skills = tables.live_job_skills(
        feed, taxonomy, new_temp_path(spark, "job_skills")
    ).result()
    return job_skills.select("id", "skill", "skill_category", "title", "posted_date")


def stream_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 skills, counting each posting once per skill."""
    feed = inputs.read_feed_stream(spark, data_dir)
    taxonomy = inputs.taxonomy(spark, data_dir)
    return demand.live_top_skills(
        feed, taxonomy, new_temp_path(spark, "top_skills")
    ).result()


def stream_sliding_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per skill over sliding four-week windows."""
    feed = inputs.read_feed_stream(spark, data_dir)
    taxonomy = inputs.taxonomy(spark, data_dir)
    return demand.live_window_demand(
        feed, taxonomy, new_temp_path(spark, "windows")
    ).result()


def stream_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's coverage of tools, salaries and Dutch locations per fetch day."""
    feed = inputs.read_feed_stream(spark, data_dir)
    return monitoring.live_daily_coverage(
        feed, new_temp_path(spark, "coverage")
    ).result()


def stream_fetch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the progress of each collection run from its result pages."""
    pages = stream_table(spark, data_dir, "result_pages")
    return monitoring.live_run_progress(
        pages, new_temp_path(spark, "progress")
    ).result()


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per saved search and matching posting."""
    feed = inputs.read_feed_stream(spark, data_dir)
    searches = read_table(spark, data_dir, "searches")
    return listings.live_search_alerts(
        feed, searches, new_temp_path(spark, "alerts")
    ).result()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each posting's continuous listing periods to show when it is delisted and relisted."""
    feed = inputs.read_feed_stream(spark, data_dir)
    return listings.live_listing_spells(feed, new_temp_path(spark, "spells")).result()


def stream_posting_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each posting's version history, correcting it for late-arriving records."""
    feed = inputs.read_feed_stream(spark, data_dir)
    return listings.live_history(feed, new_temp_path(spark, "history")).result()
