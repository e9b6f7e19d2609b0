"""Streaming health metrics for the collector."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from skillsift.analytics.quality import coverage_checks
from skillsift.functions.stamps import fetch_day
from skillsift.operators import fetches
from skillsift.schema import FEED_SORT_COLUMNS
from skillsift.sources.keyed_table import KeyedTable
from skillsift.streaming.runner import (
    LiveTable,
    increment_counts,
    first_arrivals,
    start_table_stream,
)


def live_daily_coverage(
    sightings: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Count sightings per fetch day, in total and with tools, a salary or a Dutch location."""
    table = KeyedTable(sightings.sparkSession, path, ["fetch_day"])
    checks = coverage_checks()
    check_results = sightings.withColumns(checks).select(*FEED_SORT_COLUMNS, *checks)

    def update_counts(new_rows: DataFrame, label: str) -> None:
        by_day = new_rows.groupBy(fetch_day().alias("fetch_day"))
        pass_counts = (count_if(name).alias(name) for name in checks)
        increment_counts(
            table, by_day.agg(count("*").alias("n_postings"), *pass_counts), label
        )

    return start_table_stream(
        table, first_arrivals(check_results), update_counts, interval
    )


def live_run_progress(
    pages: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Track each run's complete, failed and waiting phrases, and whether it meets the target.

    A late page can change the outcome of its fetch, so a summary of every page is stored and used
    to recompute the runs affected by each micro-batch.
    """
    spark = pages.sparkSession
    progress_table = KeyedTable(spark, path, ["fetched_at"])
    pages_table = KeyedTable(spark, f"{path}/_pages", ["fetched_at"])

    def update_progress(new_pages: DataFrame, label: str) -> None:
        pages_table.append(new_pages, label)
        outcomes = fetches.compute_fetch_outcomes(pages_table.entries(of=new_pages))
        progress_table.replace(fetches.summarise_run_progress(outcomes), label)
        pages_table.compact_if_due()

    return start_table_stream(
        progress_table, fetches.summarise_pages(pages), update_progress, interval
    )
