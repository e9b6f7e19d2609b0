"""Readers for the collector's dataset: a folder with one ``<name>.parquet`` table per input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from skillsift.schema import BATCH_SCHEMA, POSTING_SCHEMA, POSTING_ARRAY_TYPE
from skillsift.sources import storage

TABLES = {
    "raw_postings": (
        f"{POSTING_SCHEMA}, fetched_at STRING, query STRING, pos INT, arrived_at TIMESTAMP_NTZ"
    ),
    "raw_batches": BATCH_SCHEMA,
    "raw_files": "file_path STRING, modified_at TIMESTAMP_NTZ, body STRING",
    "result_pages": (
        f"fetched_at STRING, query STRING, page INT, error_text STRING, results {POSTING_ARRAY_TYPE}"
    ),
    "searches": (
        "search_id BIGINT, phrase STRING, country STRING, past_days INT,"
        " workplace_types ARRAY<STRING>, commitment_types ARRAY<STRING>, max_pages INT"
    ),
    "skill_terms": "skill STRING, skill_category STRING, term_no BIGINT",
    "skill_lists": "list_id BIGINT, category STRING, terms ARRAY<STRING>",
}

_MICRO_BATCH_BYTES_PER_CORE = 1 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a stream of its existing and newly added files."""
    path = f"{data_dir}/{name}.parquet"
    if not storage.is_folder(spark, path):
        # The file stream source accepts a directory or a glob, but not a single file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    return file_stream(spark).schema(TABLES[name]).parquet(path)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader whose micro-batch size limit scales with cluster parallelism."""
    max_bytes = spark.sparkContext.defaultParallelism * _MICRO_BATCH_BYTES_PER_CORE
    # The default maxFileAge would skip late-arriving files with timestamps over a week old.
    return spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")
