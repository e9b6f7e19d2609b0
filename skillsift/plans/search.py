"""Job search plans."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, size

from skillsift.analytics.feed import compute_phrase_overlap
from skillsift.analytics.phrase_plan import plan_phrases
from skillsift.analytics.quality import filter_usable_jobs
from skillsift.analytics.skill_sets import match_jobs_to_profile
from skillsift.defaults import PHRASES
from skillsift.functions.text import strip_html_tags
from skillsift.models.similar_jobs import find_similar_jobs
from skillsift.operators import search
from skillsift.operators.dedup import first_sightings
from skillsift.operators.relevance import rank_by_relevance
from skillsift.plans import inputs
from skillsift.sources.dataset import read_table

ANALYST_PROFILE = ("python", "sql", "excel", "power bi")


def filter_usable_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs usable for analysis: those in the Netherlands with tools and a salary."""
    usable_jobs = filter_usable_jobs(inputs.jobs(spark, data_dir))
    return usable_jobs.select(
        "id", "title", size("technical_tools").alias("n_tools"), "salary_max"
    )


def search_postings(
    spark: SparkSession, data_dir: str, as_of: date = inputs.RUN_DATE
) -> DataFrame:
    """Return the jobs that match each saved search."""
    return _find_saved_search_hits(spark, data_dir, as_of).select(
        "search_id", "phrase", "id", "title", "posted_date"
    )


def page_results(
    spark: SparkSession, data_dir: str, as_of: date = inputs.RUN_DATE
) -> DataFrame:
    """Paginate each saved search's hits, newest first and 40 per page, up to its page limit."""
    return search.paginate(_find_saved_search_hits(spark, data_dir, as_of))


def search_filter_counts(
    spark: SparkSession, data_dir: str, as_of: date = inputs.RUN_DATE
) -> DataFrame:
    """Count the jobs that pass each filter of a saved search, to show which filter to relax."""
    searches = read_table(spark, data_dir, "searches")
    return search.count_filter_matches(
        inputs.jobs(spark, data_dir), searches, lit(as_of)
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of jobs per saved phrase, ranked by title and description relevance."""
    text = concat_ws(" ", "title", strip_html_tags("description_html")).alias("text")
    documents = first_sightings(inputs.read_feed(spark, data_dir)).select("id", text)
    return rank_by_relevance(documents, read_table(spark, data_dir, "searches"))


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure result overlap between the collector's search phrases to find redundant ones."""
    return compute_phrase_overlap(inputs.read_feed(spark, data_dir))


def plan_search_phrases(
    spark: SparkSession, data_dir: str, in_use: Sequence[str] = PHRASES
) -> DataFrame:
    """Suggest search phrases to add to ``in_use``, ordered by how many new postings each adds."""
    return plan_phrases(inputs.read_feed(spark, data_dir), in_use)


def jobs_for_skill_profile(
    spark: SparkSession, data_dir: str, profile: Sequence[str] = ANALYST_PROFILE
) -> DataFrame:
    """Return the jobs for which a candidate is missing at most one required skill."""
    return match_jobs_to_profile(inputs.read_tagged_jobs(spark, data_dir), profile)


def approx_similar_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job, find up to five jobs at other companies with similar tool lists."""
    return find_similar_jobs(inputs.jobs(spark, data_dir))


def _find_saved_search_hits(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    searches = read_table(spark, data_dir, "searches")
    return search.find_search_hits(inputs.jobs(spark, data_dir), searches, lit(as_of))
