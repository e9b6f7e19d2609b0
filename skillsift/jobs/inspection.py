"""Jobs that profile and validate raw input before a build, and quarantine invalid data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, size

from skillsift.analytics.quality import describe_files, profile_files
from skillsift.analytics.schema_drift import (
    flatten_first_postings,
    extract_first_postings,
)
from skillsift.operators.cleaning import MISSING_ID, posting_validation_errors
from skillsift.operators.dedup import deduplicate_sightings
from skillsift.schema import FEED_SORT_COLUMNS, FIELD_PATHS
from skillsift.sources.raw_folder import (
    read_batches,
    read_bodies,
    read_batches_including_empty,
)
from skillsift.workspace import materialise

log = logging.getLogger(__name__)


def scan_folder(spark: SparkSession, raw_dir: str, quarantine_path: str) -> DataFrame:
    """Describe every raw file, and record the unreadable ones in a new quarantine table."""
    report = materialise(
        describe_files(
            read_batches_including_empty(spark, raw_dir, ["id", "salary_max"])
        )
    )
    unreadable = report.filter(~col("readable")).select("file_path")
    unreadable.withColumn("raw_dir", lit(raw_dir)).write.parquet(quarantine_path)
    return report


def profile_folder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return field coverage per readable raw file, and log the folder's first posting in full."""
    fields = ["id", "title", "technical_tools", "salary_max", "workplace_countries"]
    batches = read_batches(spark, raw_dir, fields=fields).filter("readable")
    profiles = materialise(profile_files(batches))
    first_profile = profiles.filter(col("n_postings") > 0).orderBy("file_path").first()
    if first_profile is not None:
        _log_first_posting(spark, raw_dir, first_profile.file_path)
    preview_columns = {
        "first_id": col("first_posting.id"),
        "first_title": col(f"first_posting.{FIELD_PATHS['title']}"),
    }
    return profiles.withColumns(preview_columns).drop("readable", "first_posting")


def inspect_folder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List every value in each file's first posting, and log the first such posting in full."""
    values = materialise(flatten_first_postings(read_bodies(spark, raw_dir)))
    if first_file := values.agg(F.min("file_path")).first()[0]:
        _log_first_posting(spark, raw_dir, first_file)
    return values


def validate_postings(
    postings: DataFrame, out_dir: str, strict: bool = False
) -> DataFrame:
    """Sort nested postings into the new tables ``accepted.parquet`` and ``quarantine.parquet``.

    Quarantined postings are kept whole, with their ``problems``; the result lists those, one per
    row. With ``strict``, a bad date or salary raises ``ValueError`` before anything is written.
    """
    validated = postings.withColumn("problems", posting_validation_errors())
    if strict:
        error = _list_problems(validated).filter(col("problem") != MISSING_ID).first()
        if error is not None:
            raise ValueError(
                f"Posting {error.id} has a {error.problem}: {error.bad_value!r}"
            )
    is_valid = size("problems") == 0
    accepted = deduplicate_sightings(validated.filter(is_valid).drop("problems"))
    accepted.write.parquet(f"{out_dir}/accepted.parquet")
    quarantine_path = f"{out_dir}/quarantine.parquet"
    deduplicate_sightings(validated.filter(~is_valid)).write.parquet(quarantine_path)
    quarantined = postings.sparkSession.read.schema(validated.schema).parquet(
        quarantine_path
    )
    return _list_problems(quarantined)


def _log_first_posting(spark: SparkSession, raw_dir: str, file_path: str) -> None:
    if log.isEnabledFor(logging.INFO):
        file_df = read_bodies(spark, raw_dir, allow_empty=True).filter(
            col("file_path") == file_path
        )
        for row in extract_first_postings(file_df).collect():
            log.info("First posting of %s, as delivered:\n%s", file_path, row.posting)


def _list_problems(validated: DataFrame) -> DataFrame:
    problems = validated.select(*FEED_SORT_COLUMNS, "id", inline("problems"))
    return problems.select(*FEED_SORT_COLUMNS, "problem", "id", "bad_value")
