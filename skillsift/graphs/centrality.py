"""PageRank centrality over the tool co-occurrence graph."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from skillsift.functions.text import folded_set
from skillsift.operators.cooccurrence import symmetrise_pairs, count_cooccurrences
from skillsift.workspace import materialise

DAMPING = 0.85

# Degree is bounded by the node count, so up to this size skew from hubs cannot overload a task.
_MAX_UNSPLIT_NODES = 2_000_000

# Each cycle records a rank history per node: r0 at the start, then r1, r2, ... after each step.
_STEPS = range(1, 9)
_RANK_COLUMNS = [f"r{step}" for step in _STEPS]
_RANK_DELTA_EXPRS = [f"(r{step} - r{step - 1})" for step in _STEPS]
_MAX_CYCLES = 50


def compute_tool_centrality(jobs: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Return ``n_neighbours`` and ``centrality`` for each tool that co-occurs with another."""
    pairs = count_cooccurrences(jobs, folded_set("technical_tools")).filter(
        col("a") != col("b")
    )
    return page_rank(pairs, tolerance).toDF("tool", "n_neighbours", "centrality")


def page_rank(
    pairs: DataFrame, tolerance: float, max_unsplit_nodes: int = _MAX_UNSPLIT_NODES
) -> DataFrame:
    """Run PageRank on an undirected graph (``a``, ``b``, weight ``n``).

    Returns ``name``, ``n_neighbours`` and ``rank`` per node. Each cycle runs a few power iterations
    and takes their linear combination with the smallest residual (reduced rank extrapolation),
    which halves the steps that plain iteration needs. It converges when a step would change no
    rank by more than the relative ``tolerance``.
    """
    edges = symmetrise_pairs(pairs, "name", "neighbour")
    nodes = _build_nodes(edges)
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("name", "n_neighbours", lit(0.0).alias("rank"))

    transitions = _build_transitions(edges, nodes)
    ranks = nodes.select("node", lit(1 / n_nodes).alias("r0"))
    for _ in range(_MAX_CYCLES):
        history = _run_power_iterations(
            ranks,
            transitions,
            (1 - DAMPING) / n_nodes,
            split_hubs=n_nodes > max_unsplit_nodes,
        )
        weights = _solve_extrapolation_weights(history.join(nodes, "node"))
        rank = _weighted_sum(weights, _RANK_COLUMNS)
        residual = _weighted_sum(weights, _RANK_DELTA_EXPRS)
        ranks = history.select("node", rank.alias("r0"))
        if history.filter(F.abs(residual) > tolerance * rank).isEmpty():
            ranked = nodes.join(ranks, "node")
            return ranked.select("name", "n_neighbours", col("r0").alias("rank"))
    raise RuntimeError(f"Ranks did not settle to {tolerance} in {_MAX_CYCLES} cycles")


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Return each name with its numeric node id, degree and total edge weight."""
    degrees = edges.groupBy("name").agg(
        count("*").alias("n_neighbours"), F.sum("n").alias("mass")
    )
    sorted_nodes = degrees.sortWithinPartitions("name")
    return materialise(sorted_nodes.withColumn("node", monotonically_increasing_id()))


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build damped transition probabilities, plus zero-weight self-loops to carry rank history."""
    targets = nodes.select("name", "node").toDF("neighbour", "target")
    probability = (DAMPING * col("n") / col("mass")).alias("chance")
    transitions = (
        edges.join(nodes, "name")
        .join(targets, "neighbour")
        .select("node", "target", probability)
    )
    return materialise(transitions.union(nodes.select("node", "node", lit(0.0))))


def _run_power_iterations(
    history: DataFrame, transitions: DataFrame, teleport_prob: float, split_hubs: bool
) -> DataFrame:
    for step in _STEPS:
        # Each step needs one shuffle. Materialising adds another but lets Spark split skewed keys.
        sources = materialise(history) if split_hubs else history.hint("shuffle_hash")
        previous_ranks = (
            F.expr(f"sum(IF(node = target, r{i}, 0)) AS r{i}") for i in range(step)
        )
        new_rank = (F.expr(f"sum(chance * r{step - 1})") + teleport_prob).alias(
            f"r{step}"
        )
        updated = (
            transitions.join(sources, "node")
            .groupBy("target")
            .agg(*previous_ranks, new_rank)
        )
        history = updated.withColumnRenamed("target", "node")
    return materialise(history)


def _solve_extrapolation_weights(history: DataFrame) -> np.ndarray:
    """Solve for step weights that sum to 1 and minimise the combined residual's squared norm."""
    n_steps = len(_STEPS)
    inner_products = ", ".join(
        f"sum({left} * {right} / mass)"
        for left in _RANK_DELTA_EXPRS
        for right in _RANK_DELTA_EXPRS
    )
    gram = np.reshape(
        history.selectExpr(f"array({inner_products})").first()[0], (n_steps, n_steps)
    )
    norms = np.sqrt(np.diag(gram))
    if norms.min() <= 1e-9 * norms.max():
        return np.eye(n_steps)[-1]
    # Successive deltas are nearly collinear, so the system is scaled and slightly regularised.
    scaled_gram = gram / np.outer(norms, norms) + 1e-13 * np.eye(n_steps)
    weights = np.linalg.solve(scaled_gram, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum(weights: np.ndarray, exprs: list[str]) -> Column:
    return sum(F.expr(expr) * weight for expr, weight in zip(exprs, weights.tolist()))
