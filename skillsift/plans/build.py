"""Plans that build the published tables from raw input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from skillsift.functions.text import join_list
from skillsift.jobs.rebuild import build_job_skills, build_jobs, rebuild
from skillsift.operators.cleaning import clean_jobs
from skillsift.operators.dedup import summarise_sightings
from skillsift.operators.postings import stringify_array_columns, union_sources, unnest
from skillsift.operators.taxonomy import index_terms
from skillsift.plans import inputs
from skillsift.schema import BATCH_KEY, FEED_SORT_COLUMNS
from skillsift.sources.dataset import read_table
from skillsift.workspace import new_temp_path


def rebuild_tables_and_report(
    spark: SparkSession, data_dir: str, run_date: date = inputs.RUN_DATE
) -> DataFrame:
    """Rebuild jobs and job_skills from the raw files and return the top 20 skills by demand."""
    raw_dir = inputs.unpack_raw_files(spark, data_dir)
    out_dir = new_temp_path(spark, "tables")
    return rebuild(
        spark, raw_dir, out_dir, run_date, inputs.taxonomy(spark, data_dir)
    ).top_skills()


def build_jobs_table(
    spark: SparkSession,
    data_dir: str,
    run_date: date = inputs.RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Write the jobs table from the raw files and return it with array columns as strings."""
    raw_dir = inputs.unpack_raw_files(spark, data_dir)
    out_dir = new_temp_path(spark, "tables")
    return stringify_array_columns(
        build_jobs(spark, raw_dir, out_dir, run_date, strict).jobs()
    )


def build_job_skills_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the job_skills table from the raw files: one row per posting and skill."""
    raw_dir = inputs.unpack_raw_files(spark, data_dir)
    out_dir = new_temp_path(spark, "tables")
    return build_job_skills(
        spark, raw_dir, out_dir, inputs.taxonomy(spark, data_dir)
    ).job_skills()


def unnest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw batches into one flat, unparsed row per posting, with its batch key."""
    return stringify_array_columns(
        unnest(read_table(spark, data_dir, "raw_batches"), BATCH_KEY)
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the postings from the feed, raw batches and result pages, keeping duplicates."""
    posting_cols = ["id", "title"]
    arrival_day = col("arrived_at").cast("date").alias("arrival_day")
    batches = read_table(spark, data_dir, "raw_batches")
    pages = read_table(spark, data_dir, "result_pages")
    combined = union_sources(
        raw_postings=inputs.read_feed(spark, data_dir).select(
            *FEED_SORT_COLUMNS, arrival_day, *posting_cols
        ),
        raw_batches=unnest(batches, [*BATCH_KEY, "total_results"], fields=posting_cols),
        result_pages=unnest(
            pages, [*BATCH_KEY, "page"], "results", fields=posting_cols
        ),
    )
    return combined.select(
        "origin",
        *BATCH_KEY,
        "page",
        "pos",
        "total_results",
        "arrival_day",
        *posting_cols
    )


def dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings to their first occurrence, with occurrence and search phrase counts."""
    return summarise_sightings(
        inputs.read_feed(spark, data_dir), ["title", "company_name"]
    )


def clean_postings(
    spark: SparkSession,
    data_dir: str,
    run_date: date = inputs.RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Parse each job's dates and salaries, and strip markup from its description."""
    jobs = clean_jobs(
        inputs.read_feed(spark, data_dir), run_date=run_date, strict=strict
    )
    return jobs.select(
        "id", "posted_date", "ingestion_date", "salary_min", "salary_max", "description"
    )


def skill_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered taxonomy from the custom skill lists, counting conflicting categories."""
    return index_terms(inputs.read_custom_terms(spark, data_dir))


def tag_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's tools and the skills they match, in taxonomy order."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    return taxonomy.in_order(taxonomy.tag(inputs.jobs(spark, data_dir))).select(
        "id",
        join_list("technical_tools").alias("tools_text"),
        array_join("skills", ",").alias("matched_skills"),
        size("skills").alias("n_skills"),
    )


def match_description_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the skills mentioned in each job's free-text description."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    mentions = taxonomy.explode(inputs.jobs(spark, data_dir), col("description"))
    return taxonomy.with_category(mentions.select("id", "skill"))
