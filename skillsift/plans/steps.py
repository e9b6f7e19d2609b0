"""Plans that run individual build and search steps in isolation to inspect their output."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, lit, struct, to_json

from skillsift import defaults
from skillsift.analytics import demand, quality
from skillsift.functions import parsing, predicates, stamps, text
from skillsift.jobs.collect import split_batches
from skillsift.jobs.rebuild import JobTables, preview
from skillsift.operators.dedup import first_sightings
from skillsift.operators.postings import flatten, stringify_array_columns, unnest
from skillsift.operators.taxonomy import job_skills
from skillsift.plans import inputs
from skillsift.schema import (
    BATCH_KEY,
    FEED_SORT_COLUMNS,
    JOB_SUMMARY_COLUMNS,
    POSTING_COLUMNS,
)
from skillsift.sources.dataset import read_table
from skillsift.sources.raw_folder import read_batches
from skillsift.workspace import new_temp_path


def label_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch label for each run and search phrase in the feed."""
    batches = inputs.read_feed(spark, data_dir).select(*BATCH_KEY).distinct()
    return batches.withColumn("label", stamps.batch_label())


def write_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch to a raw file, then read the files back and return their postings."""
    raw_dir = new_temp_path(spark, "raw")
    split_batches(read_table(spark, data_dir, "raw_batches"), raw_dir, piece_size=None)
    fields = ["id", "title"]
    batches = read_batches(spark, raw_dir, allow_empty=True, fields=fields)
    return unnest(batches, BATCH_KEY, fields=fields)


def flatten_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feed record into its 25 fields without parsing them."""
    return stringify_array_columns(
        flatten(read_table(spark, data_dir, "raw_postings"), FEED_SORT_COLUMNS)
    )


def peek_raw_posting(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Return the first ``n`` feed records as nested JSON with the source field names."""
    first_records = (
        read_table(spark, data_dir, "raw_postings").orderBy(*FEED_SORT_COLUMNS).limit(n)
    )
    posting_json = to_json(struct(*POSTING_COLUMNS), {"ignoreNullFields": "false"})
    return first_records.select(*FEED_SORT_COLUMNS, posting_json.alias("posting"))


def parse_posted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed publish date of each feed record."""
    posted_date = parsing.parse_posted_date(col("posted_date_raw")).alias("posted_date")
    return inputs.read_feed(spark, data_dir).select(
        *FEED_SORT_COLUMNS, "id", "posted_date_raw", posted_date
    )


def cast_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each feed record's salary bounds to numbers."""
    bounds = {
        name: parsing.parse_salary(col(name)) for name in ("salary_min", "salary_max")
    }
    return (
        inputs.read_feed(spark, data_dir)
        .withColumns(bounds)
        .select(*FEED_SORT_COLUMNS, "id", *bounds)
    )


def stamp_ingestion_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's first fetch time and its ingestion date."""
    return inputs.jobs(spark, data_dir).select("id", "fetched_at", "ingestion_date")


def strip_html_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every HTML tag in each job's description with a space."""
    jobs = first_sightings(inputs.read_feed(spark, data_dir))
    return jobs.select(
        "id", text.strip_html_tags("description_html").alias("description")
    )


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace in each job's description without stripping HTML."""
    jobs = first_sightings(inputs.read_feed(spark, data_dir))
    return jobs.select(
        "id", text.normalize_whitespace("description_html").alias("description")
    )


def join_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each job's tools into a single string."""
    jobs = inputs.jobs(spark, data_dir)
    return jobs.select("id", text.join_list("technical_tools").alias("tools_text"))


def match_skills(
    spark: SparkSession, data_dir: str, column: str = "description"
) -> DataFrame:
    """Return the skills matched in the given text column of each job, in taxonomy order."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    tagged_jobs = taxonomy.in_order(
        taxonomy.tag(inputs.jobs(spark, data_dir), col(column))
    )
    return tagged_jobs.select("id", array_join("skills", ",").alias("matched_skills"))


def explode_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job and skill, with the job summary columns."""
    job_skill_pairs = inputs.taxonomy(spark, data_dir).explode(
        inputs.jobs(spark, data_dir)
    )
    return job_skill_pairs.select(*JOB_SUMMARY_COLUMNS, "skill")


def lookup_skill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job and skill, with the skill's category."""
    return job_skills(inputs.jobs(spark, data_dir), inputs.taxonomy(spark, data_dir))


def write_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the jobs table from the feed and return it with array columns as strings."""
    tables = JobTables(spark, new_temp_path(spark, "tables"))
    tables.write_jobs(inputs.jobs(spark, data_dir))
    return stringify_array_columns(tables.jobs())


def write_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the jobs and job_skills tables from the feed and return job_skills."""
    return _publish_tables(spark, data_dir).job_skills()


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the jobs and job_skills tables from the feed, then rank skills from the stored data."""
    return _publish_tables(spark, data_dir).top_skills()


def count_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct postings in the feed."""
    return (
        inputs.read_feed(spark, data_dir)
        .select("id")
        .distinct()
        .agg(count("*").alias("n_jobs"))
    )


def skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per skill."""
    job_skill_pairs = inputs.taxonomy(spark, data_dir).explode(
        inputs.jobs(spark, data_dir)
    )
    return demand.count_jobs_by_skill(job_skill_pairs)


def preview_jobs(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the summary columns of the first ``n`` jobs, ordered by id."""
    return preview(inputs.jobs(spark, data_dir), n)


def tools_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of feed records that list tools."""
    has_tools = quality.coverage_checks()["n_with_tools"]
    return quality.coverage(inputs.read_feed(spark, data_dir), has_tools)


def salary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of feed records that have a salary."""
    has_salary = quality.coverage_checks()["n_with_salary"]
    return quality.coverage(inputs.read_feed(spark, data_dir), has_salary)


def country_coverage(
    spark: SparkSession, data_dir: str, code: str = defaults.COUNTRY
) -> DataFrame:
    """Compute the share of feed records with a workplace in the given country."""
    in_country = predicates.in_country(col("workplace_countries"), code)
    return quality.coverage(inputs.read_feed(spark, data_dir), in_country)


def filter_has_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs that list tools."""
    return _filter_jobs(spark, data_dir, predicates.has_tools(col("technical_tools")))


def filter_has_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs that have a maximum salary."""
    return _filter_jobs(spark, data_dir, predicates.has_salary(col("salary_max")))


def filter_country(
    spark: SparkSession, data_dir: str, code: str = defaults.COUNTRY
) -> DataFrame:
    """Return the jobs in the given country."""
    return _filter_jobs(
        spark, data_dir, predicates.in_country(col("workplace_countries"), code)
    )


def filter_keyword(
    spark: SparkSession, data_dir: str, phrase: str = defaults.PHRASES[0]
) -> DataFrame:
    """Return the jobs whose title contains the given phrase."""
    return _filter_jobs(
        spark, data_dir, predicates.has_keyword(col("title"), lit(phrase))
    )


def filter_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: date = inputs.RUN_DATE,
    days: int = defaults.LOOK_BACK_DAYS,
) -> DataFrame:
    """Return the jobs posted within the look-back window."""
    is_recent = predicates.is_recent(col("posted_date"), lit(as_of), days)
    return _filter_jobs(spark, data_dir, is_recent)


def filter_workplace_type(
    spark: SparkSession,
    data_dir: str,
    allowed: Sequence[str] = defaults.WORKPLACE_TYPES,
) -> DataFrame:
    """Return the jobs with one of the allowed workplace types."""
    is_allowed = predicates.has_workplace_type(col("workplace_type"), allowed)
    return _filter_jobs(spark, data_dir, is_allowed)


def filter_commitment(
    spark: SparkSession,
    data_dir: str,
    allowed: Sequence[str] = defaults.COMMITMENT_TYPES,
) -> DataFrame:
    """Return the jobs with at least one of the allowed commitment types."""
    is_allowed = predicates.has_commitment(col("commitment"), lit(list(allowed)))
    return _filter_jobs(spark, data_dir, is_allowed)


def _filter_jobs(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    return inputs.jobs(spark, data_dir).filter(condition).select(*JOB_SUMMARY_COLUMNS)


def _publish_tables(spark: SparkSession, data_dir: str) -> JobTables:
    tables = JobTables(spark, new_temp_path(spark, "tables"))
    tables.write(inputs.jobs(spark, data_dir), inputs.taxonomy(spark, data_dir))
    return tables
