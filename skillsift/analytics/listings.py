"""Listing lifecycle analytics: daily counts, change history, durations and reposts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lead,
    lit,
    median,
    nullif,
    product,
    sequence,
    struct,
    when,
)

from skillsift.defaults import MAX_GAP_DAYS
from skillsift.functions.stamps import fetch_day
from skillsift.functions.text import normalize_name
from skillsift.operators.dedup import drop_missing_ids, summarise_sightings
from skillsift.operators.ordering import SlicedWindow
from skillsift.operators.taxonomy import Taxonomy
from skillsift.schema import FEED_SORT_COLUMNS

# A change to any of these flattened fields creates a new version of a posting.
VERSIONED_FIELDS = ("title", "workplace_type", "salary_min", "salary_max")


def compute_daily_listing_counts(sightings: DataFrame) -> DataFrame:
    """Count ids first seen, last seen and active (between those dates) per calendar day.

    The running sum only processes daily totals, at one row per day.
    """
    by_id = drop_missing_ids(sightings).withColumn("day", fetch_day()).groupBy("id")
    active_periods = by_id.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    events = active_periods.selectExpr(
        "stack(2, first_day, true, last_day, false) AS (day, is_new)"
    )
    totals = events.groupBy("day").agg(
        count_if("is_new").alias("n_in"), count_if(~col("is_new")).alias("n_out")
    )
    window = Window.orderBy("day")
    intervals = totals.select(
        "*",
        F.sum(col("n_in") - col("n_out")).over(window).alias("n_staying"),
        coalesce(date_sub(lead("day").over(window), 1), "day").alias("until"),
    )
    days = intervals.withColumn("fetch_day", explode(sequence("day", "until")))
    has_events = col("fetch_day") == col("day")
    n_last_seen = when(has_events, col("n_out")).otherwise(0)
    return days.select(
        "fetch_day",
        when(has_events, col("n_in")).otherwise(0).alias("n_new"),
        n_last_seen.alias("n_last_seen"),
        (col("n_staying") + n_last_seen).alias("n_listed"),
    )


def compute_duration_by_skill(sightings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute the mean, median and maximum days from a job's first to last sighting, per skill.

    The built-in median is safe here: it stores a count per distinct value, and durations in days
    have low cardinality.
    """
    jobs = taxonomy.explode(_with_durations(sightings))
    return jobs.groupBy("skill").agg(
        count("*").alias("n_jobs"),
        avg("days").alias("mean_days"),
        median("days").alias("median_days"),
        F.max("days").alias("max_days"),
    )


def estimate_survival_by_skill(
    sightings: DataFrame,
    taxonomy: Taxonomy,
    as_of: date,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Estimate ``share_open``, the fraction of postings listed longer than ``days``, per skill.

    Raw durations underestimate the lifetime of recent postings. This Kaplan-Meier estimate treats
    a posting as closed only after an absence of more than ``max_gap_days``; the rest are
    right-censored at their last sighting. Each window partition holds one row per day.
    """
    jobs = taxonomy.explode(_with_durations(sightings))
    is_closed = datediff(lit(as_of), fetch_day("last_fetched_at")) > max_gap_days
    at_risk_window = Window.partitionBy("skill").orderBy(desc("days"))
    life_table = jobs.groupBy("skill", "days").agg(
        F.sum(count("*")).over(at_risk_window).alias("n_listed"),
        count_if(is_closed).alias("n_closed"),
    )
    conditional_survival = 1 - col("n_closed") / col("n_listed")
    share_open = product(conditional_survival).over(
        Window.partitionBy("skill").orderBy("days")
    )
    return life_table.withColumn("share_open", share_open)


def find_reposts(jobs: DataFrame) -> DataFrame:
    """Find jobs matching an earlier job's company, title and location, with the gap in days."""
    keys = ["company_name", "title", "location"]
    normalised_keys = (nullif(normalize_name(key), lit("")).alias(key) for key in keys)
    window = SlicedWindow(keys, ["posted_date", "id"])
    postings = window.slice(jobs.select("id", "posted_date", *normalised_keys).dropna())
    ranked = window.position(
        window.previous(postings, ["id", "posted_date"], "before"), "repost_no"
    )
    return ranked.filter(col("repost_no") > 0).select(
        "id",
        "posted_date",
        col("before.id").alias("previous_id"),
        datediff("posted_date", "before.posted_date").alias("gap_days"),
        col("repost_no").cast("int"),
    )


def build_change_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 posting history with raw values, validity ranges and sighting counts.

    A version starts when a sighting differs from the previous one and ends when the next starts.
    """
    deduplicated = (
        drop_missing_ids(sightings)
        .select("id", *FEED_SORT_COLUMNS, *VERSIONED_FIELDS)
        .distinct()
    )
    window = SlicedWindow(["id"], FEED_SORT_COLUMNS)
    with_previous = window.previous(
        window.slice(deduplicated), VERSIONED_FIELDS, "before"
    )
    is_unchanged = struct(*VERSIONED_FIELDS).eqNullSafe(col("before"))
    flagged = with_previous.withColumn("is_start", ~is_unchanged)
    start_flag = col("is_start").cast("int")
    with_start_counts = window.total_before(flagged, start_flag, "n_started")

    # The first sighting of a version also closes the previous version.
    current_version = col("n_started") + start_flag
    affected_versions = sequence(greatest("n_started", lit(1)), current_version)
    exploded = with_start_counts.withColumn("version_no", explode(affected_versions))
    in_version = col("version_no") == current_version
    start_record = struct(*VERSIONED_FIELDS, col("fetched_at").alias("valid_from"))
    versions = exploded.groupBy("id", "version_no").agg(
        F.max(when(in_version & col("is_start"), start_record)).alias("opening"),
        F.max(when(~in_version, col("fetched_at"))).alias("valid_to"),
        count_if(in_version).alias("n_sightings"),
    )
    version_no = col("version_no").cast("int")
    return versions.select("id", version_no, "opening.*", "valid_to", "n_sightings")


def _with_durations(sightings: DataFrame) -> DataFrame:
    jobs = summarise_sightings(drop_missing_ids(sightings), ["technical_tools"])
    return jobs.withColumn("days", datediff(fetch_day("last_fetched_at"), fetch_day()))
