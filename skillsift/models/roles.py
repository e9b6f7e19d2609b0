"""Build role profiles by clustering jobs on their required skills, regardless of title."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
)

from skillsift.analytics.demand import count_with_totals
from skillsift.functions.lists import prevent_pushdown
from skillsift.models.encoding import fit_full_vocabulary
from skillsift.workspace import materialise

log = logging.getLogger(__name__)

_NUM_TOP_SKILLS = 5
_MAX_ITERATIONS = 10_000


def cluster_roles(
    tagged_jobs: DataFrame, n_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return ``n_skills``, ``cluster_no`` and ``sq_distance`` to the centroid per job with skills.

    K-means is fitted on the distinct skill sets, weighted by job count, since there are far fewer
    skill sets than jobs. Each cluster's size and top skills are logged.
    """
    skills_df = tagged_jobs.select(
        "id", prevent_pushdown(sort_array("skills")).alias("skills")
    )
    jobs_df = materialise(skills_df.filter(size("skills") > 0))
    assignments_df = _assign_clusters(jobs_df, n_clusters, seed)

    centroids_df = materialise(describe_clusters(assignments_df))
    for cluster in centroids_df.drop("centre").orderBy("cluster_no").take(n_clusters):
        log.info(
            "Cluster %d: %d jobs, led by %s",
            *cluster[:2],
            ", ".join(cluster.leading_skills),
        )

    dot_product = aggregate(
        "skills", lit(0.0), lambda acc, skill: acc + col("centre")[skill]
    )
    sq_distance = greatest(
        size("skills") - 2 * dot_product + col("sq_length"), lit(0.0)
    )
    return assignments_df.join(broadcast(centroids_df), "cluster_no").select(
        "id",
        size("skills").alias("n_skills"),
        "cluster_no",
        sq_distance.alias("sq_distance"),
    )


def describe_clusters(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size, top skills and centroid (``centre``, a skill-to-share map)."""
    share = col("n_jobs") / col("n_group_jobs")
    ranked_skills = sort_array(collect_list(struct(-share, "skill")))["skill"]
    counts_df = count_with_totals(assignments, "cluster_no")
    return counts_df.groupBy("cluster_no").agg(
        F.max("n_group_jobs").alias("size"),
        F.slice(ranked_skills, 1, _NUM_TOP_SKILLS).alias("leading_skills"),
        map_from_entries(collect_list(struct("skill", share))).alias("centre"),
        F.sum(share * share).alias("sq_length"),
    )


def _assign_clusters(jobs_df: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    if jobs_df.isEmpty():
        return jobs_df.withColumn("cluster_no", lit(0))
    skill_sets_df = materialise(
        jobs_df.groupBy("skills").count().sortWithinPartitions("skills")
    )
    encoder = fit_full_vocabulary(skill_sets_df, "skills")
    k_means = KMeans(
        k=n_clusters, weightCol="count", maxIter=_MAX_ITERATIONS, seed=seed
    )
    model = k_means.fit(encoder.transform(skill_sets_df)).setPredictionCol("cluster_no")
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The clusters did not settle in {_MAX_ITERATIONS} iterations"
        )
    return model.transform(encoder.transform(jobs_df)).drop("features")
