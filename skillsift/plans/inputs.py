"""Input readers and reference dates shared by the plans."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skillsift.operators.cleaning import clean_jobs
from skillsift.operators.postings import flatten
from skillsift.operators.taxonomy import Taxonomy, extract_distinct_terms
from skillsift.schema import FEED_SORT_COLUMNS
from skillsift.sources.dataset import read_table, stream_table
from skillsift.sources.raw_folder import restore_folder
from skillsift.workspace import new_temp_path

# The final run of the reporting period, and the cutoff between historical and recent data.
RUN_STARTED = datetime(2026, 3, 31, 8)
RUN_DATE = RUN_STARTED.date()
CUTOFF = date(2026, 2, 1)
MONTH_END_RUNS = (datetime(2026, 1, 31, 8), datetime(2026, 2, 28, 8), RUN_STARTED)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the postings feed as flat, unparsed rows, including duplicates."""
    postings = read_table(spark, data_dir, "raw_postings")
    return flatten(postings, [*FEED_SORT_COLUMNS, "arrived_at", "requisition_id"])


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened postings feed as a stream."""
    return flatten(stream_table(spark, data_dir, "raw_postings"), FEED_SORT_COLUMNS)


def jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated postings, keeping the first occurrence of each."""
    postings = read_table(spark, data_dir, "raw_postings")
    return clean_jobs(flatten(postings, FEED_SORT_COLUMNS), run_date=RUN_DATE)


def taxonomy(spark: SparkSession, data_dir: str) -> Taxonomy:
    """Load the dataset's standard taxonomy."""
    return Taxonomy(read_table(spark, data_dir, "skill_terms"))


def read_custom_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct terms of the dataset's large, manually entered taxonomy."""
    return extract_distinct_terms(read_table(spark, data_dir, "skill_lists"))


def read_tagged_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the jobs and add ``skills`` by matching their tools against the standard taxonomy."""
    return taxonomy(spark, data_dir).tag(jobs(spark, data_dir))


def unpack_raw_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the dataset's raw files into a new temporary directory and return its path."""
    raw_dir = new_temp_path(spark, "raw")
    restore_folder(read_table(spark, data_dir, "raw_files"), raw_dir)
    return raw_dir


def split_at_cutoff(
    df: DataFrame, arrival_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that arrived before ``cutoff`` and those on or after it."""
    is_before_cutoff = col(arrival_col) < lit(cutoff).cast("timestamp_ntz")
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
