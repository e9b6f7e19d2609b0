"""Hiring activity by employer and market segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    grouping_id,
    lag,
    lead,
    sequence,
    struct,
    unix_date,
    when,
)

from skillsift.defaults import LOOK_BACK_DAYS
from skillsift.functions.lists import explode_with_total
from skillsift.functions.stamps import fetch_day
from skillsift.operators.taxonomy import Taxonomy
from skillsift.schema import FEED_SORT_COLUMNS

SEGMENT_COLUMNS = ("job_category", "seniority_level", "workplace_type")


def build_hiring_profiles(tagged_jobs: DataFrame) -> DataFrame:
    """Summarise each company's jobs, titles, visas, date range, latest headcount and top skill.

    The input must include ``FEED_SORT_COLUMNS``, which determine the latest headcount.
    Each job is exploded into one row per skill plus one row for job-level metrics. Rows are
    aggregated by skill or title and then by company. This needs only one pass and reduces skewed
    keys map-side, such as a staffing agency with a third of all jobs.
    """

    def once_per_job(column: Column) -> Column:
        return when(col("skill").isNull(), column)

    head_count = when(
        col("company_size").isNotNull(), struct(*FEED_SORT_COLUMNS, "company_size")
    )
    exploded = tagged_jobs.dropna(subset="company_name").withColumn(
        "skill", explode_with_total("skills")
    )
    title = once_per_job(col("core_job_title")).alias("title")
    partial_aggs = exploded.groupBy("company_name", "skill", title).agg(
        count("*").alias("n"),
        count_if(once_per_job(col("visa_sponsorship"))).alias("n_visa"),
        F.min("posted_date").alias("first_posted"),
        F.max("posted_date").alias("last_posted"),
        F.max(once_per_job(head_count)).alias("head_count"),
    )
    skill_sort_key = when(col("skill").isNotNull(), struct(-col("n"), "skill"))
    return partial_aggs.groupBy("company_name").agg(
        F.sum(once_per_job(col("n"))).alias("n_jobs"),
        count("title").alias("n_titles"),
        F.sum("n_visa").alias("n_visa"),
        F.min("first_posted").alias("first_posted"),
        F.max("last_posted").alias("last_posted"),
        F.max("head_count")["company_size"].alias("company_size"),
        F.min(skill_sort_key)["skill"].alias("top_skill"),
    )


def build_segment_cube(jobs: DataFrame) -> DataFrame:
    """Build a cube of job, company and visa sponsorship counts over the segment columns.

    ``rolled_up`` is a bitmask of the aggregated dimensions. Jobs are pre-aggregated by company,
    so the cube's eightfold expansion applies to those counts rather than to individual jobs.
    """
    per_company = jobs.groupBy(*SEGMENT_COLUMNS, "company_name").agg(
        count("*").alias("n_jobs"), count_if("visa_sponsorship").alias("n_visa")
    )
    cube = per_company.cube(*SEGMENT_COLUMNS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_jobs").alias("n_jobs"),
        count_distinct("company_name").alias("n_companies"),
        F.sum("n_visa").alias("n_visa"),
    )
    return cube.select("rolled_up", *SEGMENT_COLUMNS, "n_jobs", "n_companies", "n_visa")


def count_rolling_employers(
    sightings: DataFrame, taxonomy: Taxonomy, look_back: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Compute the exact distinct company count per fetch day and skill over a look-back window.

    Days are grouped into window-sized buckets. Within a bucket, a company's sightings of a skill
    are less than a window apart, so only the first and last day are needed: the company counts
    from the first day until one window after the last. These intervals are clipped to remove
    overlaps and converted to +1/-1 deltas, whose running sum gives the daily count.
    """
    window_days = look_back + 1
    day = unix_date(fetch_day()).alias("day")
    company_skills = taxonomy.explode(
        sightings.dropna(subset="company_name").withColumn("day", day)
    )
    intervals = company_skills.groupBy(
        "skill", "company_name", floor(col("day") / window_days)
    ).agg(F.min("day").alias("start"), (F.max("day") + window_days).alias("end"))
    previous_end = lag("end").over(
        Window.partitionBy("skill", "company_name").orderBy("start")
    )
    clipped = intervals.withColumn("start", greatest("start", previous_end))
    deltas = clipped.selectExpr("skill", "stack(2, start, 1, end, -1) AS (day, step)")

    window = Window.partitionBy("skill").orderBy("day")
    running_counts = deltas.groupBy("skill", "day").agg(
        F.sum(F.sum("step")).over(window).alias("n_companies"),
        lead("day").over(window).alias("next_step"),
    )
    daily = running_counts.filter(col("n_companies") > 0).withColumn(
        "day", explode(sequence("day", col("next_step") - 1))
    )
    by_fetch_day = daily.join(sightings.select(day).distinct(), "day")
    return by_fetch_day.select(
        date_from_unix_date("day").alias("fetch_day"), "skill", "n_companies"
    )
