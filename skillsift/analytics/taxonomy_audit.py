"""Audit how well a taxonomy covers the tools and descriptions in job postings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    size,
    transform,
)

from skillsift.functions.lists import explode_with_total
from skillsift.functions.terms import contains_word
from skillsift.functions.text import folded_set, strip_non_alphanumeric
from skillsift.operators.taxonomy import Taxonomy
from skillsift.workspace import materialise

# In shorter names, a single edit often produces a different word, e.g. 'sql' and 'sol'.
MIN_LENGTH_FOR_TYPO = 5


def explode_tools(jobs: DataFrame) -> DataFrame:
    """Return one row per job and distinct normalised ``tool``."""
    return jobs.withColumn("tool", explode(folded_set("technical_tools")))


def compute_description_demand(jobs: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count the jobs and distinct companies whose descriptions mention each skill."""
    mentions = taxonomy.explode(jobs, col("description"))
    return taxonomy.for_every_skill(_count_jobs_and_companies(mentions, "skill"))


def unmatched_tools(jobs: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the tools that match no skill, with their job and company counts."""
    tools = taxonomy.tag(explode_tools(jobs), col("tool"))
    return _count_jobs_and_companies(tools.filter(size("skills") == 0), "tool")


def audit_skill_matches(jobs: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count jobs per skill and matching tool, and those where it is the only match (``n_sole``).

    The window covers one job's tools, and cleaned jobs are already partitioned by id.
    """
    matches = taxonomy.explode(explode_tools(jobs).select("id", "tool"), col("tool"))
    is_sole = count("*").over(Window.partitionBy("id", "skill")) == 1
    is_exact = (col("tool") == col("skill")).alias("is_exact")
    return (
        matches.withColumn("is_sole", is_sole)
        .groupBy("skill", "tool", is_exact)
        .agg(count("*").alias("n_jobs"), count_if("is_sole").alias("n_sole"))
    )


def find_spelling_variants(jobs: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Find tools that are unmatched spelling variants of a skill, with their job counts.

    ``n_lost`` counts the jobs that list the variant and are not tagged with the skill.
    """
    tool_skills = explode_tools(taxonomy.tag(jobs)).withColumn(
        "skill", explode_with_total("skills")
    )
    counts = materialise(tool_skills.groupBy("tool", "skill").count())
    tools = counts.filter(col("skill").isNull()).select(
        "tool", col("count").alias("n_jobs")
    )
    variants = find_fuzzy_matches(tools, taxonomy).join(
        counts, ["tool", "skill"], "left"
    )
    n_lost = col("n_jobs") - coalesce("count", lit(0))
    return variants.select(
        "tool", "skill", "distance", "n_jobs", n_lost.alias("n_lost")
    )


def find_fuzzy_matches(tools: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Pair distinct tools with skills they fail to match only because of punctuation or one typo.

    Two names within one edit become equal when at most one character is deleted from each, so an
    equi-join on these deletion variants finds every pair without a cross join.
    """
    skills = taxonomy.terms.select(
        "skill", strip_non_alphanumeric("skill").alias("bare_skill")
    )
    max_skill_length = skills.agg(F.max(length("bare_skill"))).scalar()
    stripped_tools = tools.withColumn("bare_tool", strip_non_alphanumeric("tool"))
    eligible_tools = stripped_tools.filter(length("bare_tool") <= max_skill_length + 1)
    candidates = eligible_tools.withColumn(
        "form", _explode_deletion_variants("bare_tool")
    ).join(skills.withColumn("form", _explode_deletion_variants("bare_skill")), "form")
    max_distance = (length("bare_skill") >= MIN_LENGTH_FOR_TYPO).cast("int")
    already_matches = contains_word(col("tool"), col("skill"))
    return (
        candidates.withColumn("distance", levenshtein("bare_tool", "bare_skill"))
        .filter((col("distance") <= max_distance) & ~already_matches)
        .select(*tools.columns, "skill", "distance")
        .distinct()
    )


def compare_tools_to_description(jobs: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count the jobs that mention each skill in their tools only, description only, or both."""
    tagged = taxonomy.tag(
        taxonomy.tag(jobs, name="listed"), col("description"), "described"
    )
    mentions = tagged.withColumn("skill", explode(array_union("listed", "described")))
    is_listed = array_contains("listed", col("skill"))
    is_described = array_contains("described", col("skill"))
    counts = mentions.groupBy("skill").agg(
        count_if(is_listed & is_described).alias("n_both"),
        count_if(~is_described).alias("n_tools_only"),
        count_if(~is_listed).alias("n_description_only"),
    )
    return taxonomy.for_every_skill(counts)


def _count_jobs_and_companies(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(
        count("*").alias("n_jobs"), count_distinct("company_name").alias("n_companies")
    )


def _explode_deletion_variants(col_name: str) -> Column:
    """Explode a string into itself and all of its single-character deletions."""
    positions = sequence(lit(1), length(col_name) + 1)
    return explode(transform(positions, lambda pos: overlay(col_name, lit(""), pos, 1)))
