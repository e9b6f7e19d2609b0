"""Streaming skill demand. A posting counts once per skill found in any of its sightings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, date_add, date_sub, explode, trunc

from skillsift.analytics.demand import TOP_SKILLS, rank_skills, count_jobs_by_skill
from skillsift.functions.stamps import fetch_day
from skillsift.operators.dedup import drop_missing_ids
from skillsift.operators.taxonomy import Taxonomy
from skillsift.sources.keyed_table import KeyedTable
from skillsift.streaming.runner import (
    LiveTable,
    increment_counts,
    first_arrivals,
    start_table_stream,
)


def live_top_skills(
    sightings: DataFrame,
    taxonomy: Taxonomy,
    path: str,
    k: int = TOP_SKILLS,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the top ``k`` skills by posting count, along with the counts for all skills."""
    spark = sightings.sparkSession
    ranking_table = KeyedTable(spark, path, ["skill"])
    counts_table = KeyedTable(spark, f"{path}/_counts", ["skill"])

    def update_ranking(new_job_skills: DataFrame, label: str) -> None:
        increment_counts(counts_table, count_jobs_by_skill(new_job_skills), label)
        ranking_table.overwrite(rank_skills(counts_table.read(), k), label)
        counts_table.compact_if_due()

    job_skills = taxonomy.explode(sightings).select("id", "skill")
    return start_table_stream(
        ranking_table, first_arrivals(job_skills), update_ranking, interval
    )


def live_window_demand(
    sightings: DataFrame,
    taxonomy: Taxonomy,
    path: str,
    n_weeks: int = 4,
    interval: str | None = None,
) -> LiveTable:
    """Maintain posting counts per skill in sliding windows of ``n_weeks`` starting every Monday.

    Each (posting, skill) pair is counted once per window, no matter how late it arrives.
    """
    table = KeyedTable(sightings.sparkSession, path, ["window_start", "skill"])
    # Key each week by its Sunday, because Mondays identify windows in older checkpoint state.
    week_end = date_add(trunc(fetch_day(), "week"), 6)
    weekly_skills = taxonomy.explode(drop_missing_ids(sightings)).select(
        "id", "skill", week_end.alias("week_end")
    )

    def explode_windows(job_skills: DataFrame) -> DataFrame:
        starts = array(
            *(date_sub("week_end", 6 + 7 * weeks) for weeks in range(n_weeks))
        )
        return job_skills.select("id", "skill", explode(starts).alias("window_start"))

    def update_counts(new_rows: DataFrame, label: str) -> None:
        increment_counts(
            table, new_rows.groupBy(*table.keys).agg(count("*").alias("n_jobs")), label
        )

    return start_table_stream(
        table, first_arrivals(weekly_skills, explode_windows), update_counts, interval
    )
