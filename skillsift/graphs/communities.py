"""Community detection: find groups of tools that co-occur more often than expected by chance."""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from skillsift.functions.scores import quantise_score
from skillsift.functions.text import folded_set
from skillsift.operators.cooccurrence import (
    symmetrise_pairs,
    count_cooccurrences,
    get_item_counts,
)
from skillsift.workspace import materialise

log = logging.getLogger(__name__)

# Synchronous moves could make two neighbours oscillate, so one in five tools skips each iteration.
_SKIP_MOVE_ODDS = 5


def detect_tool_communities(jobs: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return each tool's ``community``, named after its highest-strength tool, and its size.

    Each job adds one unit of ``strength`` (weighted degree) to each of its tools, split across the
    job's other tools, so an outlier with a hundred tools does not pull them into one community.
    Modularity is optimised with a parallel variant of the Louvain method: individual tools move,
    then whole communities merge, until a cycle gains no more than ``min_gain``.
    """
    tools = folded_set("technical_tools")
    pair_weights = count_cooccurrences(
        jobs, tools, weight=lambda size: 1 / greatest(size - 1, lit(1))
    )
    edges = symmetrise_pairs(pair_weights.filter(col("a") != col("b")), "tool", "other")
    members = _optimise_modularity(edges, min_gain)

    top_tool = F.min(struct(-col("strength"), "tool"))["tool"]
    communities = members.groupBy("community").agg(
        top_tool.alias("name"), F.count("*").alias("size")
    )
    all_tools = get_item_counts(pair_weights).select(col("item").alias("tool"))
    return all_tools.join(
        members.join(materialise(communities), "community"), "tool", "left"
    ).select(
        "tool",
        coalesce("name", "tool").alias("community"),
        coalesce("size", lit(1)).alias("community_size"),
        coalesce(col("strength").cast("long"), lit(0)).alias("strength"),
    )


def _optimise_modularity(edges: DataFrame, min_gain: float) -> DataFrame:
    """Return each connected ``tool``, its ``strength`` and ``community`` in the best assignment."""
    strengths = edges.groupBy("tool").agg(F.round(F.sum("n")).alias("strength"))
    members = materialise(strengths.withColumn("community", col("tool")))
    total_strength = members.agg(F.sum("strength")).first()[0]
    if not total_strength:
        return members

    best_members, best_modularity = members, -1.0
    # Tools start as singletons and first move only to stronger tools, so communities form at hubs.
    to_stronger_tool = struct("volume", "option") > struct("strength", "tool")
    members = _move_tools(edges, members, total_strength, to_stronger_tool)
    for cycle in count():
        for iteration in (2 * cycle, 2 * cycle + 1):
            can_move = xxhash64("tool", lit(iteration)) % _SKIP_MOVE_ODDS != 0
            members = _move_tools(edges, members, total_strength, can_move)
        members = _merge_communities(edges, members, total_strength)
        modularity = _compute_modularity(edges, members, total_strength)
        gain = modularity - best_modularity
        if gain > 0:
            best_members = members
            best_modularity = modularity
        if gain <= min_gain:
            log.info("Tool communities have modularity %.3f", best_modularity)
            return best_members


def _compute_community_volumes(members: DataFrame) -> DataFrame:
    """Sum the strengths in each community, which determines its expected edge weight."""
    return members.groupBy("community").agg(F.sum("strength").alias("volume"))


def _move_tools(
    edges: DataFrame, members: DataFrame, total_strength: float, can_move: Column
) -> DataFrame:
    """Move eligible tools to the neighbouring community with the highest modularity gain."""
    neighbour_labels = members.select(
        col("tool").alias("other"), col("community").alias("option")
    )
    self_edges = members.select(
        "tool", col("community").alias("option"), lit(0.0).alias("n")
    )
    candidate_edges = (
        edges.join(neighbour_labels, "other")
        .select(*self_edges.columns)
        .union(self_edges)
    )
    candidates = (
        candidate_edges.join(members, "tool")
        .join(_compute_community_volumes(members).toDF("option", "volume"), "option")
        .groupBy(*members.columns, "option", "volume")
        .agg(F.sum("n").alias("tie"))
    )
    strength = col("strength")
    is_current = col("option") == col("community")
    volume_without_tool = col("volume") - when(is_current, strength).otherwise(0)
    gain = quantise_score(col("tie") - strength * volume_without_tool / total_strength)
    new_community = when(can_move, col("option")).otherwise(col("community"))
    best_community = max_by(new_community, struct(gain, is_current, "option")).alias(
        "community"
    )
    return materialise(candidates.groupBy("tool", "strength").agg(best_community))


def _aggregate_community_edges(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Sum the edge weights between each pair of communities and within each community."""
    labels = members.select("tool", "community")
    labelled_edges = edges.join(labels, "tool").join(
        labels.toDF("other", "option"), "other"
    )
    return labelled_edges.groupBy("community", "option").agg(F.sum("n").alias("tie"))


def _merge_communities(
    edges: DataFrame, members: DataFrame, total_strength: float
) -> DataFrame:
    """Merge each community into its best neighbour if that is larger and not merging elsewhere."""
    volumes = _compute_community_volumes(members)
    candidates = (
        _aggregate_community_edges(edges, members)
        .join(volumes, "community")
        .join(volumes.toDF("option", "option_volume"), "option")
    )
    gain = quantise_score(
        col("tie") - col("volume") * col("option_volume") / total_strength
    )
    is_larger = struct("option_volume", "option") > struct("volume", "community")
    improving_merges = candidates.filter(
        (col("option") != col("community")) & (gain > 0)
    )
    best = F.max(struct(gain, "option", is_larger.alias("is_larger"))).alias("best")
    merge_targets = (
        improving_merges.groupBy("community").agg(best).filter("best.is_larger")
    )
    proposals = materialise(merge_targets.select("community", "best.option"))
    merges = proposals.join(
        proposals.select(col("community").alias("option")), "option", "left_anti"
    )
    merged = members.join(merges, "community", "left")
    new_community = coalesce("option", "community").alias("community")
    return materialise(merged.select("tool", "strength", new_community))


def _compute_modularity(
    edges: DataFrame, members: DataFrame, total_strength: float
) -> float:
    """Return the fraction of edge weight within communities minus that expected by chance."""
    internal_edges = _aggregate_community_edges(edges, members).filter(
        col("community") == col("option")
    )
    null_model_terms = _compute_community_volumes(members).select(
        -((col("volume") / total_strength) ** 2)
    )
    terms = internal_edges.select((col("tie") / total_strength).alias("term")).union(
        null_model_terms
    )
    return terms.agg(F.sum("term")).first()[0]
