"""Archive raw postings as JSON Lines partitioned by fetch day (splittable, unlike batch files)."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    substring,
)

from skillsift.operators.cleaning import clean_jobs
from skillsift.operators.postings import flatten, unnest_records
from skillsift.schema import BATCH_KEY, FIELD_PATHS, FILE_SORT_COLUMNS, POSTING_SCHEMA

ARCHIVE_SCHEMA = (
    "file_path STRING, fetched_at STRING, query STRING, pos INT,"
    f" posting STRUCT<{POSTING_SCHEMA}>, day_stamp STRING"
)


def write_archive(batches: DataFrame, archive_dir: str) -> None:
    """Write a new archive with one record per posting, partitioned by day, without a shuffle."""
    records = unnest_records(batches, ["file_path", *BATCH_KEY]).withColumn(
        "day_stamp", _day_stamp()
    )
    records.write.partitionBy("day_stamp").json(archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived records. Filtering on ``day_stamp`` enables partition pruning."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(archive_dir)


def jobs_from_archive(records: DataFrame, run_date: date | None = None) -> DataFrame:
    """Build the same cleaned jobs as the source files would produce, without whole-file reads."""
    sightings = flatten(
        records.select(*FILE_SORT_COLUMNS, "posting.*"), FILE_SORT_COLUMNS
    )
    return clean_jobs(sightings, FILE_SORT_COLUMNS, run_date)


def compute_archive_totals(records: DataFrame) -> DataFrame:
    """Count files, postings, ids and description characters per day, for source reconciliation."""
    description = col(f"posting.{FIELD_PATHS['description_html']}")
    # Partition values cannot distinguish empty strings from nulls, so recompute the day per record.
    return records.groupBy(_day_stamp().alias("day_stamp")).agg(
        count_if(col("pos") == 0).alias("n_files"),
        count("*").alias("n_postings"),
        count_distinct("posting.id").alias("n_ids"),
        F.sum(coalesce(length(description), lit(0))).alias("description_chars"),
    )


def _day_stamp() -> Column:
    return substring("fetched_at", 1, 8)
