"""Entity resolution for postings that advertise the same vacancy under different ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    when,
    xxhash64,
)

from skillsift.operators.dedup import drop_missing_ids
from skillsift.workspace import materialise


def cluster_vacancies(postings: DataFrame) -> DataFrame:
    """Return each id with the lowest id in its vacancy (``cluster_id``) and the ``cluster_size``.

    Ids match on apply URL, or on company and requisition number; each connected component is one
    vacancy. Each id is connected only to the lowest id with the same match key, so a key shared by
    many ids produces one edge per id rather than one per pair.
    """
    match_keys = materialise(
        drop_missing_ids(postings)
        .select("id", _explode_match_keys().alias("link"))
        .distinct()
    )
    id_bounds = (
        match_keys.dropna()
        .groupBy("link")
        .agg(F.min("id").alias("a"), F.max("id").alias("b"))
    )
    shared_keys = materialise(id_bounds.filter(col("a") != col("b")).drop("b"))
    edges = match_keys.join(shared_keys, "link").select("a", col("id").alias("b"))

    members = connected_components(edges)
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered_ids = members.join(materialise(clusters), "component").withColumnRenamed(
        "node", "id"
    )
    all_ids = match_keys.select("id").distinct()
    return all_ids.join(clustered_ids, "id", "left").select(
        "id",
        coalesce("cluster_id", "id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a member of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is replaced by the one
    with the lowest hash among itself and its neighbours, until no edges remain. The graph shrinks
    by a constant factor per pass regardless of topology, so even a long chain needs few passes.
    Self-loops are ignored.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while not contractions or not edges.isEmpty():
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
        )
        representative = min_by("choice", xxhash64("choice", lit(len(contractions))))
        mapping = materialise(
            candidates.groupBy("node").agg(representative.alias("component"))
        )
        contractions.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = _deduplicate_edges(relabelled.select("new_a", "new_b").toDF("a", "b"))

    labels = contractions.pop()
    for contraction in reversed(contractions):
        resolved = contraction.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialise(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialise(canonical_edges.filter(col("a") != col("b")).distinct())


def _explode_match_keys() -> Column:
    """Explode a posting into its URL and requisition match keys, or nulls if it has neither."""
    url = col("apply_url")
    company = col("company_name")
    requisition_id = col("requisition_id")
    url_key = when(url != "", concat(lit("url "), url))
    # The length prefix prevents key collisions. Requiring a digit excludes placeholders like 'n/a'.
    composite_key = concat_ws(" ", length(company), company, requisition_id)
    requisition_key = when(
        (company != "") & requisition_id.rlike("[0-9]"), composite_key
    )
    return explode(
        array(coalesce(url_key, requisition_key), coalesce(requisition_key, url_key))
    )
