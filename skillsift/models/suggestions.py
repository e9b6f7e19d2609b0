"""Predict the skills an employer is likely to ask for next, based on similar employers."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    collect_set,
    desc,
    explode,
    lit,
    size,
    when,
)

from skillsift.functions.scores import quantise_score
from skillsift.operators import cooccurrence
from skillsift.operators.ordering import top_per_group
from skillsift.operators.taxonomy import Taxonomy
from skillsift.workspace import materialise, repartition_for_parallelism

# Sentinel skill added to every company, which gives each real skill a popularity baseline.
_ANY_COMPANY = ""


def suggest_skills(
    jobs: DataFrame, taxonomy: Taxonomy, cutoff: date, k: int = 5
) -> DataFrame:
    """Return the top ``k`` new skills per company, trained on jobs posted before ``cutoff``.

    Uses item-based collaborative filtering: each of a company's skills votes for a candidate skill
    with weight P(candidate | skill), estimated across companies. Companies are never compared
    pairwise. ``hit`` is true if the company asked for the skill on or after the cutoff.
    """
    is_training = col("posted_date") < cutoff
    job_skills = taxonomy.explode(jobs.dropna(subset=["company_name", "posted_date"]))
    histories = job_skills.groupBy("company_name").agg(
        collect_set(when(is_training, col("skill"))).alias("known"),
        collect_set(when(~is_training, col("skill"))).alias("later"),
    )
    companies = materialise(histories.filter(size("known") > 0))
    source_skills = array_append("known", _ANY_COMPANY)

    # The join fans out, so repartition by company first and aggregate within each partition.
    company_skills = repartition_for_parallelism(companies, "company_name").withColumn(
        "voter", explode(source_skills)
    )
    scores = (
        company_skills.join(
            _compute_skill_votes(
                cooccurrence.count_cooccurrences(companies, source_skills), taxonomy
            ),
            "voter",
        )
        .groupBy("company_name", "skill")
        .agg(quantise_score(F.sum("vote")).alias("score"))
        .filter(col("score") >= 0)
    )
    top_skills = top_per_group(
        scores, ["company_name"], [desc("score"), "skill"], k, "suggestion_rank"
    )
    hit = array_contains("later", col("skill")).alias("hit")
    with_history = top_skills.join(companies, "company_name")
    return with_history.select("company_name", "suggestion_rank", "skill", hit)


def _compute_skill_votes(cooccurrences: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute the ``vote`` weight of each (``voter``, ``skill``) pair.

    Self-pairs get negative infinity, which excludes the skills a company already has.
    """
    company_counts = cooccurrence.get_item_counts(cooccurrences).toDF(
        "voter", "n_holders"
    )
    pairs = cooccurrence.symmetrise_pairs(cooccurrences, "voter", "skill").join(
        company_counts, "voter"
    )
    conditional_prob = col("n") / col("n_holders")
    vote = when(col("voter") == col("skill"), -math.inf).otherwise(conditional_prob)
    default_votes = taxonomy.terms.select(lit(_ANY_COMPANY), "skill", lit(0.0))
    return materialise(
        pairs.select("voter", "skill", vote.alias("vote")).union(default_votes)
    )
