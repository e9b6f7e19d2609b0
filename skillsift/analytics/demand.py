"""Skill demand, overall and by search phrase, month, city, industry and category.

``tagged_jobs`` always has one row per job with a ``skills`` array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    lag,
    lit,
    min_by,
    sort_array,
    struct,
    trunc,
    when,
)

from skillsift.defaults import COUNTRY, WORKPLACE_TYPES
from skillsift.functions.lists import distinct_values, explode_with_total
from skillsift.functions.predicates import in_country
from skillsift.functions.text import folded_set
from skillsift.operators.dedup import drop_missing_ids
from skillsift.operators.ordering import top_per_group
from skillsift.operators.taxonomy import Taxonomy
from skillsift.schema import FEED_SORT_COLUMNS
from skillsift.workspace import materialise

TOP_SKILLS = 20


def count_jobs_by_skill(job_skills: DataFrame) -> DataFrame:
    """Count jobs per skill, given one row per (job, skill) pair."""
    return job_skills.groupBy("skill").agg(count("*").alias("n_jobs"))


def rank_skills(
    counts: DataFrame, k: int = TOP_SKILLS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` skills by ``n_jobs`` with their ``skill_rank``, breaking ties by name."""
    ranked = top_per_group(
        counts, group_cols, [desc("n_jobs"), "skill"], k, "skill_rank"
    )
    return ranked.select(
        *group_cols, "skill_rank", *(c for c in counts.columns if c not in group_cols)
    )


def count_with_totals(tagged_jobs: DataFrame, key: str) -> DataFrame:
    """Count jobs per ``key`` and skill (``n_jobs``) and in total per ``key`` (``n_group_jobs``).

    The window runs over aggregated counts, so each partition is bounded by the taxonomy size.
    """
    exploded = tagged_jobs.withColumn("skill", explode_with_total("skills"))
    counts = exploded.groupBy(key, "skill").agg(count("*").alias("n_jobs"))
    total = F.max("n_jobs").over(Window.partitionBy(key))
    return counts.withColumn("n_group_jobs", total).dropna(subset="skill")


def top_skills_by_phrase(
    sightings: DataFrame, taxonomy: Taxonomy, k: int = TOP_SKILLS
) -> DataFrame:
    """Return the top skills per search phrase and their share of all jobs it ever returned."""
    tools = min_by("technical_tools", struct(*FEED_SORT_COLUMNS)).alias(
        "technical_tools"
    )
    jobs = (
        drop_missing_ids(sightings)
        .groupBy("id")
        .agg(tools, collect_set("query").alias("queries"))
    )
    by_query = taxonomy.tag(jobs).select(
        "skills", explode_outer("queries").alias("query")
    )
    counts = count_with_totals(by_query, "query")
    return (
        rank_skills(counts, k, ["query"])
        .withColumn("share", _job_share())
        .drop("n_group_jobs")
    )


def top_skills_by_city(
    tagged_jobs: DataFrame, k: int = 5, country: str = COUNTRY
) -> DataFrame:
    """Return the top skills per city (case-insensitive) listed by jobs in ``country``."""
    country_jobs = tagged_jobs.filter(in_country(col("workplace_countries"), country))
    by_city = country_jobs.select(
        "skills", explode(folded_set("workplace_cities")).alias("city")
    )
    ranked = rank_skills(count_with_totals(by_city, "city"), k, ["city"])
    return ranked.withColumnRenamed("n_group_jobs", "n_city_jobs")


def compute_monthly_demand(tagged_jobs: DataFrame) -> DataFrame:
    """Compute the job count, share and previous month's count per posting month and skill."""
    month = trunc("posted_date", "month").alias("posted_month")
    by_month = tagged_jobs.select("skills", month).dropna(subset="posted_month")
    window = Window.partitionBy("skill").orderBy("posted_month")
    is_consecutive = lag("posted_month").over(window) == add_months("posted_month", -1)
    return count_with_totals(by_month, "posted_month").select(
        "posted_month",
        "skill",
        "n_jobs",
        _job_share().alias("share"),
        when(is_consecutive, lag("n_jobs").over(window))
        .otherwise(0)
        .alias("n_jobs_previous"),
    )


def compute_industry_demand(tagged_jobs: DataFrame) -> DataFrame:
    """Compute each skill's share of jobs per industry and its lift over the whole market."""
    industry_or_market = explode_with_total(distinct_values("company_industries"))
    by_industry = tagged_jobs.select("skills", industry_or_market.alias("industry"))
    shares = materialise(
        count_with_totals(by_industry, "industry").withColumn("share", _job_share())
    )
    is_market = col("industry").isNull()
    market_shares = shares.filter(is_market).select(
        "skill", col("share").alias("market_share")
    )
    lift = col("share") / col("market_share")
    industry_shares = shares.filter(~is_market).join(market_shares, "skill")
    return industry_shares.select(
        "industry", "skill", "n_jobs", "share", lift.alias("lift")
    )


def build_category_rollup(jobs: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count distinct jobs per skill, per category and overall, broken down by workplace type.

    Jobs are pre-aggregated by skill set, so only the sets are expanded into rollup levels.
    """
    workplace_type = coalesce("workplace_type", lit("")).alias("kind")
    set_counts = (
        taxonomy.tag(jobs)
        .groupBy(sort_array("skills").alias("skills"), workplace_type)
        .count()
    )
    exploded = taxonomy.with_category(
        set_counts.withColumn("skill", explode_outer("skills")).dropna()
    )
    levels_expr = """stack(3,
        'skill', skill_category, skill,
        'category', skill_category, NULL,
        'all', NULL, NULL
    ) AS (grain, skill_category, skill)"""
    rollup_rows = exploded.selectExpr(*set_counts.columns, levels_expr).distinct()
    # A placeholder row ensures the grand total is present even when no job has a skill.
    placeholder = jobs.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("grain")
    )
    rollup_rows = rollup_rows.unionByName(placeholder, allowMissingColumns=True)

    conditions = {
        "n_jobs": col("kind").isNotNull(),
        **{f"n_{name.lower()}": col("kind") == name for name in WORKPLACE_TYPES},
        "n_other": ~col("kind").isin(*WORKPLACE_TYPES),
    }
    sums = (
        F.sum(when(c, col("count")).otherwise(0)).alias(n)
        for n, c in conditions.items()
    )
    return rollup_rows.groupBy("grain", "skill_category", "skill").agg(*sums)


def _job_share() -> Column:
    return col("n_jobs") / col("n_group_jobs")
