"""Tests for graph algorithms on worst-case topologies."""

import random

import pytest

from skillsift.graphs.categories import propagate_categories
from skillsift.graphs.centrality import page_rank
from skillsift.graphs.communities import detect_tool_communities
from skillsift.graphs.vacancies import cluster_vacancies
from tests.builders import make_feed_df, make_df, jobs, posting, sighting, taxonomy
from tests.compare import assert_same_rows, rows


def test_long_chain_and_hot_key_each_form_one_cluster(spark):
    chain_rows = [
        sighting(f"c{n:04}", apply_url=f"u{n + offset}")
        for n in range(1000)
        for offset in (0, 1)
    ]
    hot_key_rows = [
        sighting(f"s{n:04}", company_name="Acme", requisition_id="R1")
        for n in range(500)
    ]
    isolated_rows = [
        sighting("x", company_name="Acme", requisition_id="n/a", apply_url=""),
        sighting("y", company_name="Acme", requisition_id="n/a", apply_url=""),
        sighting("z", company_name="AcmeR", requisition_id="1"),
    ]
    clusters_df = cluster_vacancies(
        make_feed_df(spark, chain_rows + hot_key_rows + isolated_rows)
    )
    assert rows(clusters_df.groupBy("cluster_id", "cluster_size").count()) == [
        ("c0000", 1000, 1000),
        ("s0000", 500, 500),
        *((job_id, 1, 1) for job_id in "xyz"),
    ]


@pytest.mark.parametrize("max_unsplit", [1000, 0], ids=["chained", "stored"])
def test_page_rank_on_star_and_disconnected_pair(spark, max_unsplit):
    edges = [("hub", f"leaf {n}", 1) for n in range(7)] + [("x", "y", 5)]
    ranks_df = page_rank(
        make_df(spark, "a STRING, b STRING, n BIGINT", edges), 1e-9, max_unsplit
    )
    hub_rank = 0.015 * (1 + 0.85 * 7) / (1 - 0.85**2)
    leaves = [(f"leaf {n}", 1, (0.8 - hub_rank) / 7) for n in range(7)]
    expected = [("hub", 7, hub_rank), *leaves, ("x", 1, 0.1), ("y", 1, 0.1)]
    assert_same_rows(ranks_df.collect(), expected, 1e-8)


def test_page_rank_with_already_converged_initial_ranks(spark):
    ranks_df = page_rank(
        make_df(spark, "a STRING, b STRING, n BIGINT", [("x", "y", 3)]), 1e-9
    )
    assert_same_rows(ranks_df.collect(), [("x", 1, 0.5), ("y", 1, 0.5)])


def test_categories_propagate_one_hop_per_iteration_and_break_ties_by_name(spark):
    tool_lists = [
        ["a", "b"],
        ["b", "c"],
        ["c", "d"],
        ["d", "e"],
        ["far", "away"],
        ["alone"],
    ]
    jobs_df = jobs(
        spark, [posting(str(n), tools=tools) for n, tools in enumerate(tool_lists)]
    )
    assert rows(propagate_categories(jobs_df, taxonomy(spark, "a", "e").terms)) == [
        ("a", "a", 0, None),
        ("alone", None, None, None),
        ("away", None, None, None),
        ("b", "a", 1, "a"),
        ("c", "a", 2, "b"),
        ("d", "e", 1, "e"),
        ("e", "e", 0, None),
        ("far", None, None, None),
    ]


def test_detects_planted_communities_despite_hub_node(spark):
    rng = random.Random(4)
    tool_groups = [[f"{prefix}{n}" for n in range(12)] for prefix in "abcd"]
    tool_lists = [["sql", *rng.sample(rng.choice(tool_groups), 4)] for _ in range(400)]
    tool_lists.append([tool for group in tool_groups for tool in group])
    jobs_df = jobs(
        spark, [posting(str(n), tools=tools) for n, tools in enumerate(tool_lists)]
    )
    community_by_tool = dict(
        rows(detect_tool_communities(jobs_df), "tool", "community")
    )
    communities_per_group = [
        {community_by_tool[tool] for tool in group} for group in tool_groups
    ]
    assert [len(communities) for communities in communities_per_group] == [1, 1, 1, 1]
    assert len(set().union(*communities_per_group)) == 4
