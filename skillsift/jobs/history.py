"""Build the history table of posting changes that deduplication would otherwise discard."""

from pyspark.sql import DataFrame

from skillsift.analytics.listings import build_change_history

# Versions are compared on unparsed text, so the salary columns keep their source field names.
_RAW_COLUMN_NAMES = {
    "salary_min": "yearly_min_compensation",
    "salary_max": "yearly_max_compensation",
}


def build_history_rows(sightings: DataFrame) -> DataFrame:
    """Build the change history, using the source field names for the salary columns."""
    return build_change_history(sightings).withColumnsRenamed(_RAW_COLUMN_NAMES)


def write_history(sightings: DataFrame, path: str) -> DataFrame:
    """Write every version of every posting as a new Parquet table, and return that table."""
    history = build_history_rows(sightings)
    history.write.parquet(path)
    return sightings.sparkSession.read.schema(history.schema).parquet(path)
