"""Deduplicate sightings into jobs, since a posting recurs across runs and search queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, min_by, size, struct

from skillsift.operators.ordering import top_per_group
from skillsift.schema import FEED_SORT_COLUMNS


def first_sightings(
    sightings: DataFrame, order: Sequence[str] = FEED_SORT_COLUMNS
) -> DataFrame:
    """Return the first row for each id by ``order``. Null ids form a single group.

    Each task keeps one row per id before the shuffle, and unused columns are pruned.
    """
    return top_per_group(sightings, ["id"], order, 1, "_rank").drop("_rank")


def latest_sightings(
    sightings: DataFrame, order: Sequence[str] = FEED_SORT_COLUMNS
) -> DataFrame:
    """Return the latest row per id by ``order``. Null ids cannot be tracked and are dropped."""
    descending = [desc(column) for column in order]
    return top_per_group(
        drop_missing_ids(sightings), ["id"], descending, 1, "_rank"
    ).drop("_rank")


def drop_missing_ids(sightings: DataFrame) -> DataFrame:
    """Drop rows with a null id."""
    return sightings.filter(col("id").isNotNull())


def deduplicate_sightings(sightings: DataFrame) -> DataFrame:
    """Drop duplicate deliveries: rows with the same run, query and position."""
    return top_per_group(sightings, FEED_SORT_COLUMNS, ["pos"], 1, "_rank").drop(
        "_rank"
    )


def summarise_sightings(sightings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per id with its counts and its first sighting's sort keys and ``columns``.

    ``n_rows`` counts rows, ``n_queries`` counts distinct queries, and ``last_fetched_at`` is the
    latest run.
    """
    first = min_by(struct(*FEED_SORT_COLUMNS, *columns), struct(*FEED_SORT_COLUMNS))
    summary = sightings.groupBy("id").agg(
        first.alias("first"),
        count("*").alias("n_rows"),
        size(collect_set("query")).cast("long").alias("n_queries"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return summary.select("id", "first.*", "n_rows", "n_queries", "last_fetched_at")
