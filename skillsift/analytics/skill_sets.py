"""Skill set analytics: co-occurrence, frequent itemsets, profile matching and learning order.

``tagged_jobs`` always has one row per job with a ``skills`` array.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    size,
    sort_array,
    try_divide,
)

from skillsift.functions.lists import prevent_pushdown
from skillsift.operators.cooccurrence import (
    count_cooccurrences,
    get_item_counts,
    get_pairs_with_totals,
)
from skillsift.operators.taxonomy import Taxonomy
from skillsift.workspace import materialise

# Appended to every job to get the total job count. No real skill is empty, and "" sorts first.
_ALL_JOBS_SENTINEL = ""

_STEP_SCHEMA = pa.schema(
    {
        "step_no": pa.int32(),
        "skill": pa.string(),
        "n_gained": pa.int64(),
        "n_covered": pa.int64(),
    }
)


def compute_skill_cooccurrence(tagged_jobs: DataFrame) -> DataFrame:
    """Count co-occurring skill pairs; ``lift`` is the ratio of observed to expected frequency."""
    cooccurrences = count_cooccurrences(
        tagged_jobs, array_append("skills", _ALL_JOBS_SENTINEL)
    )
    n_jobs = get_item_counts(cooccurrences).agg(F.max("n")).scalar()
    lift = col("n_both") / col("n_a") * n_jobs / col("n_b")
    pairs = (
        get_pairs_with_totals(cooccurrences)
        .filter(col("a") != _ALL_JOBS_SENTINEL)
        .withColumn("lift", lift)
    )
    return pairs.withColumnsRenamed({"a": "skill_a", "b": "skill_b"})


def find_frequent_skill_sets(
    tagged_jobs: DataFrame, min_share: float = 0.01, min_jobs: int = 5
) -> DataFrame:
    """Find sets of two or more skills whose support meets both ``min_share`` and ``min_jobs``."""
    baskets = materialise(tagged_jobs.select("skills"))
    is_multi_skill = size("skills") >= 2
    n_jobs, n_multi_skill = baskets.agg(count("*"), count_if(is_multi_skill)).first()
    min_count = max(min_jobs, math.ceil(Fraction(str(min_share)) * n_jobs), 1)
    if min_count > n_multi_skill:
        itemsets = baskets.select(
            col("skills").alias("items"), lit(0).alias("freq")
        ).limit(0)
    else:
        # FP-growth converts minSupport back to a count; subtract 0.5 to avoid rounding errors.
        fp_growth = FPGrowth(
            itemsCol="skills", minSupport=(min_count - 0.5) / n_multi_skill
        )
        itemsets = fp_growth.fit(baskets.filter(is_multi_skill)).freqItemsets
    return itemsets.filter(size("items") >= 2).select(
        array_join(sort_array("items"), ",").alias("skills"),
        size("items").alias("set_size"),
        col("freq").cast("long").alias("n_jobs"),
        try_divide("freq", lit(n_jobs)).alias("share"),
    )


def match_jobs_to_profile(tagged_jobs: DataFrame, profile: Sequence[str]) -> DataFrame:
    """Return jobs with at least one skill in ``profile`` and at most one missing from it."""
    profile_skills = lit([skill.lower() for skill in profile]).cast("array<string>")
    jobs = tagged_jobs.withColumn("skills", prevent_pushdown(col("skills")))
    missing = array_except("skills", profile_skills)
    n_matched = size("skills") - size(missing)
    return jobs.filter((n_matched >= 1) & (size(missing) <= 1)).select(
        "id",
        "title",
        n_matched.alias("n_matched"),
        get(missing, 0).alias("missing_skill"),
    )


def plan_learning_order(
    tagged_jobs: DataFrame, taxonomy: Taxonomy, n_steps: int = 10
) -> DataFrame:
    """Greedily pick the skills that fully cover the most additional jobs, breaking ties by name.

    Jobs are pre-aggregated once by skill set. Each step runs one aggregation over those sets and
    collects a single row.
    """
    spark = tagged_jobs.sparkSession
    sorted_skills = tagged_jobs.select(
        prevent_pushdown(sort_array("skills")).alias("skills")
    )
    skill_sets = sorted_skills.filter(size("skills") <= n_steps).withColumn("n", lit(1))
    zero_counts = taxonomy.terms.select(
        array("skill").alias("skills"), lit(0).alias("n")
    )
    set_counts = materialise(
        skill_sets.union(zero_counts).groupBy("skills").agg(F.sum("n").alias("n"))
    )

    steps, n_covered = [], 0
    for step_no in range(1, n_steps + 1):
        learned = lit([step["skill"] for step in steps]).cast("array<string>")
        missing = array_except("skills", learned)
        candidates = set_counts.filter(size(missing) == 1).groupBy(
            missing[0].alias("skill")
        )
        best = (
            candidates.agg(F.sum("n").alias("n_gained"))
            .sort(desc("n_gained"), "skill")
            .first()
        )
        if best is None:
            break
        n_covered += best.n_gained
        steps.append({"step_no": step_no, **best.asDict(), "n_covered": n_covered})
    return spark.createDataFrame(pa.Table.from_pylist(steps, _STEP_SCHEMA))
