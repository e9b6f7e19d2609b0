"""Data quality checks on the raw input."""

from pyspark.sql import DataFrame, SparkSession

from skillsift.analytics import feed, quality
from skillsift.analytics.schema_drift import profile_fields
from skillsift.jobs import inspection
from skillsift.plans import inputs
from skillsift.sources.dataset import read_table
from skillsift.workspace import materialise, new_temp_path


def scan_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on every raw file and quarantine those that are not valid JSON objects."""
    raw_dir = inputs.unpack_raw_files(spark, data_dir)
    return inspection.scan_folder(spark, raw_dir, new_temp_path(spark, "quarantine"))


def profile_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's tool, salary and Dutch location coverage, and its first posting."""
    return inspection.profile_folder(spark, inputs.unpack_raw_files(spark, data_dir))


def inspect_first_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values of each file's first posting, including fields not in the schema."""
    return inspection.inspect_folder(spark, inputs.unpack_raw_files(spark, data_dir))


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw fields and JSON types to detect schema drift (new fields or mixed types)."""
    return profile_fields(read_table(spark, data_dir, "raw_files"))


def validate_raw_postings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine records with no id or an unparseable date or salary, and return the reasons."""
    postings = read_table(spark, data_dir, "raw_postings")
    return inspection.validate_postings(
        postings, new_temp_path(spark, "validated"), strict
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each raw batch's posting count with its declared total."""
    return quality.batch_counts(read_table(spark, data_dir, "raw_batches"))


def run_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per run and warn about runs with fewer than 500."""
    run_volumes = materialise(
        quality.compute_run_volumes(read_table(spark, data_dir, "raw_batches"))
    )
    quality.warn_about_small_runs(run_volumes)
    return run_volumes


def posting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's tool, salary and Dutch location coverage, per job board and overall."""
    return quality.compute_coverage_by(inputs.read_feed(spark, data_dir), "source")


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings and companies per search phrase and month, with totals."""
    return feed.estimate_distinct_counts(inputs.read_feed(spark, data_dir))


def approx_frequent_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tools listed in at least 0.5% of feed records, including those not in the taxonomy."""
    tools = feed.find_frequent_tools(inputs.read_feed(spark, data_dir))
    return tools.withColumnRenamed("n_rows", "approx_rows")


def page_depth_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new postings each result page adds, to help set a page limit per phrase."""
    return feed.compute_page_yield(inputs.read_feed(spark, data_dir))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays, to show for how many days late data can change daily metrics."""
    return feed.compute_arrival_delays(inputs.read_feed(spark, data_dir))
