"""Tests for SimHash and embedding clustering, validated against all-pairs comparison."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from skillsift.llm import pigeonhole
from skillsift.llm.components import connected_components
from skillsift.llm.embedding_dedup import cluster_embeddings
from skillsift.llm.multi_index import MultiIndex, normalise_rows
from skillsift.llm.simhash import drop_near_duplicates, simhash, find_simhash_groups
from skillsift.workspace import materialise
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(1)
    originals = [corpus.generate_prose(rng, 150) for _ in range(4)]
    near_duplicates = [
        rng.choice(originals) + " " + corpus.generate_prose(rng, rng.randint(0, 4))
        for _ in range(90)
    ]
    rows = corpus.make_document_rows([*corpus.EDGE_CASE_TEXTS, *near_duplicates])
    fingerprints = [reference_simhash(text) for _, text in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    groups = corpus.find_connected_components(len(rows), edges)
    min_ids = [
        min(rows[m][0] for m in group if rows[m][0] is not None) for group in groups
    ]
    docs = corpus.documents(spark, rows)

    assert Counter(find_simhash_groups(docs).collect()) == Counter(
        (row[0], f"{value:016x}", min_id)
        for row, value, min_id in zip(rows, fingerprints, min_ids)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    min_id_by_group = {min(group): min_id for group, min_id in zip(groups, min_ids)}
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        min_id_by_group.values()
    )


def test_drop_near_duplicates_shuffles_text_once(spark, spread_out, capsys):
    drop_near_duplicates(materialise(corpus.documents(spark, [(1, "a")]))).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_chunked_simhash_matches_reference():
    text = " ".join(f"{i}{'x' * 9000}" for i in range(150))
    assert simhash(text.encode(), 4) % (1 << 64) == reference_simhash(text)


@pytest.mark.parametrize("n_partitions", [2, 3, 6])
def test_hamming_join_matches_brute_force_with_skewed_buckets(spark, n_partitions):
    rng = random.Random(n_partitions)
    values = [rng.getrandbits(rng.choice([30, 64])) for _ in range(120)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(3, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    nodes_df = materialise(
        spark.createDataFrame([(value,) for value in signed], "node long")
    )
    edges = pigeonhole.find_hamming_edges(
        nodes_df, 4, n_partitions, tile_side=8
    ).collect()
    pairs = itertools.combinations(range(len(values)), 2)
    expected = [(a, b) for a, b in pairs if (values[a] ^ values[b]).bit_count() <= 4]
    actual = [(signed.index(a), signed.index(b)) for a, b in edges]
    assert corpus.find_connected_components(
        len(values), actual
    ) == corpus.find_connected_components(len(values), expected)


def test_threshold_allocation_minimises_cost_for_required_sum():
    costs = np.random.default_rng(0).random((3, 50, 6)).cumsum(axis=2)
    feasible = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    for index, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        total_costs = [
            costs[range(3), index, allocation].sum() for allocation in feasible
        ]
        assert tuple(thresholds + 1) == feasible[np.argmin(total_costs)]


def test_correlated_bits_share_a_partition():
    correlations = np.eye(64)
    correlated_bits = [3, 20, 41, 63]
    correlations[np.ix_(correlated_bits, correlated_bits)] = -0.9
    partitions = pigeonhole.group_correlated_bits(correlations, 3)
    assert set(correlated_bits) <= set(partitions[0])
    assert sorted(itertools.chain(*partitions)) == list(range(64))


def test_connected_components_of_chain_and_star_exceeding_task_limit(spark):
    edges = [(n, n + 1) for n in range(150)] + [(1000, 1000 + n) for n in range(1, 100)]
    edges_df = materialise(spark.createDataFrame(edges, "a long, b long"))
    labels = dict(connected_components(edges_df, edges_per_task=40).collect())
    assert len(labels) == 251
    assert labels[0] != labels[1000]
    assert all(label == labels[node // 1000 * 1000] for node, label in labels.items())


def test_multi_index_visits_nearest_cells_first():
    rng = np.random.default_rng(0)
    codebooks = (rng.normal(size=(5, 2)), rng.normal(size=(5, 2)))
    vector = rng.normal(size=(1, 4))
    distances = [
        ((np.append(a, b) - vector) ** 2).sum()
        for a, b in itertools.product(*codebooks)
    ]
    assert (
        MultiIndex(codebooks, 1e9).visit(vector)[1].tolist()
        == np.argsort(distances).tolist()
    )


def test_embedding_recall_against_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = normalise_rows(rng.normal(size=(700, 64)))
    centroid_ids = np.append(rng.integers(700, size=2000), np.zeros(1000, int))
    # The noise puts about half of the pairs sharing a centroid just above the similarity threshold.
    vectors = centroids[centroid_ids] + rng.normal(scale=0.018, size=(3000, 64))
    labels = rng.integers(2, size=3000)
    adjacency = (normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    rows = list(zip(range(3000), vectors.tolist(), labels.tolist()))
    actual = sorted(
        cluster_embeddings(
            spark.createDataFrame(rows, VECTOR_SCHEMA), tile_side=100
        ).collect()
    )

    n_links = np.array([row.n_links for row in actual])
    expected_n_links = adjacency.sum(axis=1) - 1
    assert (n_links <= expected_n_links).all()
    for mask in (centroid_ids == 0, centroid_ids != 0):
        assert n_links[mask].sum() >= 0.97 * expected_n_links[mask].sum() > 0
    groups = corpus.find_connected_components(3000, np.argwhere(adjacency).tolist())
    assert all(row.component_id in groups[row.vec_id] for row in actual)
    assert (
        np.mean([row.component_id == min(groups[row.vec_id]) for row in actual]) >= 0.98
    )


def test_cluster_embeddings_handles_edge_case_vectors(spark):
    unit_x = [1.0, 0.0, 0.0]
    nan = float("nan")
    infinity = float("inf")
    clustered = [
        (1, unit_x, 0),
        (1, unit_x, 0),
        (2, [1e300, 1e298, -0.0], 0),
        (None, unit_x, 0),
    ]
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [1.0, nan, 0.0],
        [infinity, 0.0, 0.0],
    ] * 2
    singletons = [
        (3, unit_x, 1),
        (4, unit_x, None),
        (5, unit_x, None),
        (6, [1.0, 0.0], 0),
    ]
    singletons += [
        (7, [1.0, -0.21, 0.0], 0),
        *((10 + n, vector, 0) for n, vector in enumerate(invalid)),
    ]
    vectors_df = corpus.with_conflicting_columns(
        spark.createDataFrame(clustered + singletons, VECTOR_SCHEMA)
    )
    assert Counter(cluster_embeddings(vectors_df).collect()) == Counter(
        [(vec_id, 3, 1, vec_id == 1) for vec_id, _, _ in clustered]
        + [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_groups(corpus.documents(spark, [])).collect() == []
    assert drop_near_duplicates(corpus.documents(spark, [])).collect() == []
    assert cluster_embeddings(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []
