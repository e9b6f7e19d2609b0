"""Infer categories for tools outside the taxonomy by label propagation over co-occurrences."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from skillsift.functions.text import folded_set
from skillsift.operators import cooccurrence
from skillsift.workspace import materialise


def propagate_categories(jobs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each tool's ``category``, labelling round (``round_no``) and source (``via_tool``).

    Round 0 seeds the tools that appear as a ``skill`` in ``terms``. In each later round, a tool
    that co-occurs with labelled tools inherits the category of the most similar one; unreachable
    tools stay null. The traversal is breadth-first, so each edge is followed at most once.
    """
    pair_counts = cooccurrence.count_cooccurrences(jobs, folded_set("technical_tools"))
    tools = cooccurrence.get_item_counts(pair_counts).select(col("item").alias("tool"))
    similarity = cooccurrence.jaccard().alias("similarity")
    pairs = cooccurrence.get_pairs_with_totals(pair_counts).select("a", "b", similarity)
    known_tools = terms.select(
        col("skill").alias("tool"), col("skill_category").alias("category")
    )
    seeds = tools.join(known_tools, "tool").withColumn(
        "via_tool", lit(None).cast("string")
    )

    labelled = frontier = materialise(seeds.withColumn("round_no", lit(0)))
    edges = cooccurrence.symmetrise_pairs(pairs, "via_tool", "tool")
    edges = materialise(edges.join(labelled.select("tool"), "tool", "left_anti"))
    for round_no in count(1):
        sources = frontier.select(col("tool").alias("via_tool"), "category")
        candidates = edges.join(sources, "via_tool").join(
            labelled.select("tool"), "tool", "left_anti"
        )
        best = F.min(struct(-col("similarity"), "via_tool", "category")).alias("best")
        new_labels = (
            candidates.groupBy("tool")
            .agg(best)
            .select("tool", "best.category", "best.via_tool")
        )
        frontier = materialise(new_labels.withColumn("round_no", lit(round_no)))
        if frontier.isEmpty():
            break
        labelled = labelled.unionByName(frontier)
    return tools.join(labelled, "tool", "left").select(
        "tool", "category", "round_no", "via_tool"
    )
