"""Check plans that cannot be expressed in SQL against plain Python references on full datasets."""

import json
import math
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest

from skillsift.plans import discovery, market, quality, search, skills
from tests.compare import assert_same_rows, query, rows
from tests.similarity import assert_good_recommendations

CUTOFF = date(2026, 2, 1)


def group_by_key(pairs) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def tools_by_job(data_dir):
    return group_by_key(query(data_dir, "SELECT id, tool FROM job_tools"))


def skills_by_job(data_dir):
    return group_by_key(query(data_dir, "SELECT id, skill FROM job_skills"))


def all_skills(data_dir):
    return sorted(
        skill for (skill,) in query(data_dir, "SELECT skill FROM skill_terms")
    )


def count_tool_cooccurrences(data_dir) -> Counter:
    return Counter(
        p for tools in tools_by_job(data_dir).values() for p in permutations(tools, 2)
    )


def test_raw_schema_profile(spark, data_dir):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    files_by_field = defaultdict(list)

    def visit(value, path, file):
        if path is not None:
            files_by_field[path, json_types.get(type(value), "number")].append(file)
        if isinstance(value, dict):
            for key, child in value.items():
                visit(child, key if path is None else f"{path}.{key}", file)
        for child in value if isinstance(value, list) else ():
            visit(child, f"{path}[]", file)

    for file, text in query(
        data_dir, "SELECT file_path, unnest(elements) FROM raw_file_batches"
    ):
        visit(json.loads(text or "null"), None, file)
    expected = [
        (*key, len(files), len(set(files)), min(files))
        for key, files in files_by_field.items()
    ]
    assert_same_rows(quality.raw_schema_profile(spark, data_dir).collect(), expected)


def test_vacancy_clusters(spark, data_dir):
    columns = "id, apply_url, company_name, requisition_id"
    sightings = query(data_dir, f"SELECT {columns} FROM sightings WHERE id IS NOT NULL")
    links = [(url, id) for id, url, _, _ in sightings if url] + [
        ((company, requisition_id), id)
        for id, _, company, requisition_id in sightings
        if company
        and any(character in "0123456789" for character in requisition_id or "")
    ]
    cluster_by_id = {id: {id} for id, *_ in sightings}
    for ids in group_by_key(links).values():
        merged = set().union(*(cluster_by_id[id] for id in ids))
        cluster_by_id.update(dict.fromkeys(merged, merged))
    expected = [
        (id, min(cluster), len(cluster)) for id, cluster in cluster_by_id.items()
    ]
    assert_same_rows(market.vacancy_clusters(spark, data_dir).collect(), expected)


def test_tool_centrality(spark, data_dir):
    weights = count_tool_cooccurrences(data_dir)
    tools = sorted({tool for tool, _ in weights})
    n = len(tools)
    matrix = np.array([[weights[a, b] for b in tools] for a in tools], float).reshape(
        n, n
    )
    pagerank = np.linalg.solve(
        np.eye(n) - 0.85 * matrix / matrix.sum(axis=0), np.ones(n)
    )
    expected = zip(
        tools, (matrix > 0).sum(axis=0).tolist(), (pagerank / pagerank.sum()).tolist()
    )
    assert_same_rows(
        discovery.tool_centrality(spark, data_dir).collect(), expected, 1e-7
    )


def test_propagate_tool_categories(spark, data_dir):
    cooccurrences = count_tool_cooccurrences(data_dir)
    tool_counts = Counter(
        tool for tools in tools_by_job(data_dir).values() for tool in tools
    )
    terms = query(data_dir, "SELECT skill, skill_category FROM custom_patterns")
    labels = {
        tool: (category, 0, None) for tool, category in terms if tool in tool_counts
    }
    for iteration in range(1, len(tool_counts)):
        candidates = group_by_key(
            (tool, (-n / (tool_counts[tool] + tool_counts[source] - n), source))
            for (tool, source), n in cooccurrences.items()
            if source in labels and tool not in labels
        )
        if not candidates:
            break
        sources = {tool: min(options)[1] for tool, options in candidates.items()}
        labels |= {
            tool: (labels[source][0], iteration, source)
            for tool, source in sources.items()
        }
    expected = [(tool, *labels.get(tool, (None, None, None))) for tool in tool_counts]
    assert_same_rows(
        discovery.propagate_tool_categories(spark, data_dir).collect(), expected
    )


def test_skill_learning_order(spark, data_dir):
    skill_sets = list(skills_by_job(data_dir).values())
    remaining = all_skills(data_dir)
    learned, expected, prev_covered = set(), [], 0
    for step in range(1, min(10, len(remaining)) + 1):
        covered = {
            skill: sum(s <= learned | {skill} for s in skill_sets)
            for skill in remaining
        }
        best = max(remaining, key=covered.get)
        expected.append((step, best, covered[best] - prev_covered, covered[best]))
        learned, prev_covered = learned | {best}, covered[best]
        remaining.remove(best)
    assert rows(skills.skill_learning_order(spark, data_dir)) == expected


def test_skill_salary_premium(spark, data_dir):
    from_clause = "FROM jobs WHERE salary_max > 0 AND currency = 'EUR'"
    jobs = query(data_dir, f"SELECT id, seniority_level, ln(salary_max) {from_clause}")
    names = all_skills(data_dir)
    job_skills = skills_by_job(data_dir)
    levels = list({level for _, level, _ in jobs})
    n_features = len(names) + len(levels)
    design = [
        [name in job_skills.get(id, ()) for name in names]
        + [level == other for other in levels]
        + [1]
        for id, level, _ in jobs
    ]
    design = np.array(design, float).reshape(-1, n_features + 1)
    ridge_design = np.vstack([design, np.eye(n_features, n_features + 1)])
    weights = np.linalg.lstsq(ridge_design, [y for *_, y in jobs] + [0] * n_features)[0]
    expected = zip(
        names, design.sum(axis=0).astype(int).tolist(), np.exp(weights).tolist()
    )
    assert_same_rows(
        discovery.skill_salary_premium(spark, data_dir).collect(), expected
    )


def test_approx_distinct_postings(spark, data_dir):
    statement = """
        SELECT query, date_trunc('month', fetch_day)::DATE AS month,
               count(*), count(DISTINCT id), count(DISTINCT company_name)
        FROM sightings GROUP BY ROLLUP (query, month)"""
    exact = {row[:2]: row[2:] for row in query(data_dir, statement)}
    estimates = rows(quality.approx_distinct_postings(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(exact.keys())
    for row in estimates:
        assert row[2] == exact[row[:2]][0]
        assert row[3:] == pytest.approx(exact[row[:2]][1:], rel=0.02, abs=1)


def test_approx_salary_quantiles(spark, data_dir):
    statement = """
        SELECT country, currency, list(salary_max)
        FROM (SELECT *, unnest(list_distinct(workplace_countries)) AS country FROM jobs)
        WHERE salary_max > 0 AND currency IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: np.array(row[2]) for row in query(data_dir, statement)}
    result = rows(market.approx_salary_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == sorted(groups)
    for country, currency, n_jobs, *quantiles in result:
        salaries = groups[country, currency]
        assert n_jobs == len(salaries)
        for p, quantile in zip((0.1, 0.5, 0.9), quantiles):
            assert quantile in salaries
            assert (
                (salaries < quantile).mean() - 0.002
                <= p
                <= (salaries <= quantile).mean() + 0.002
            )


def test_approx_similar_jobs(spark, data_dir):
    statement = """
        SELECT id, company_name, list(tool) FROM job_tools
        WHERE id IS NOT NULL AND company_name IS NOT NULL GROUP BY ALL"""
    result = search.approx_similar_jobs(spark, data_dir)
    assert_good_recommendations(result, query(data_dir, statement), min_recall=0.999)


def get_labels_and_splits(data_dir, label_expr):
    """Map each job ID to its label and split (train, test or unlabelled)."""
    return {
        id: (
            value,
            (
                "unlabelled"
                if value is None
                else "test" if day and day >= CUTOFF else "train"
            ),
        )
        for id, value, day in query(
            data_dir, f"SELECT id, {label_expr}, posted_date FROM jobs"
        )
    }


def test_predict_salary(spark, data_dir):
    jobs = get_labels_and_splits(
        data_dir, "CASE WHEN salary_max > 0 AND currency = 'EUR' THEN salary_max END"
    )
    result = rows(discovery.predict_salary(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result], [(id, split) for id, (_, split) in jobs.items()]
    )
    assert all(0 < estimate < math.inf for *_, estimate in result)
    holdout = [
        (jobs[id][0], estimate) for id, split, estimate in result if split == "test"
    ]
    if len(holdout) >= 100:
        baseline = statistics.median(
            salary for salary, split in jobs.values() if split == "train"
        )
        error = statistics.median(
            abs(salary - estimate) for salary, estimate in holdout
        )
        assert error < 0.7 * statistics.median(
            abs(salary - baseline) for salary, _ in holdout
        )


@pytest.mark.parametrize(
    "plan, label",
    [
        (discovery.predict_seniority, "seniority_level"),
        (discovery.predict_job_category, "job_category"),
    ],
)
def test_predicted_labels(spark, data_dir, plan, label):
    jobs = get_labels_and_splits(data_dir, label)
    result = rows(plan(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result], [(id, split) for id, (_, split) in jobs.items()]
    )
    train_counts = Counter(value for value, split in jobs.values() if split == "train")
    assert {predicted for *_, predicted in result} <= set(train_counts)
    holdout = [
        (jobs[id][0], predicted) for id, split, predicted in result if split == "test"
    ]
    if len(holdout) >= 100:
        accuracy = statistics.mean(actual == predicted for actual, predicted in holdout)
        baseline = statistics.mean(
            actual == max(train_counts, key=train_counts.get) for actual, _ in holdout
        )
        assert accuracy > baseline + 0.3


def test_cluster_roles(spark, data_dir):
    job_skills = skills_by_job(data_dir)
    names = all_skills(data_dir)
    result = rows(discovery.cluster_roles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result], [(id, len(s)) for id, s in job_skills.items()]
    )
    if not result:
        return
    vectors = np.array(
        [[name in job_skills[row[0]] for name in names] for row in result], float
    )
    clusters = np.array([row[2] for row in result])
    assert set(clusters) <= set(range(8))
    assert all(
        len(ids) == 1
        for ids in group_by_key(zip(map(tuple, vectors), clusters)).values()
    )
    centroids = {k: vectors[clusters == k].mean(axis=0) for k in set(clusters)}
    sq_dists = np.array(
        [((v - centroids[k]) ** 2).sum() for v, k in zip(vectors, clusters)]
    )
    min_sq_dists = np.min(
        [((vectors - c) ** 2).sum(axis=1) for c in centroids.values()], axis=0
    )
    assert [row[3] for row in result] == pytest.approx(sq_dists)
    assert (sq_dists <= min_sq_dists + 1e-9).mean() >= 0.98
    assert sq_dists.sum() <= 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_suggest_company_skills(spark, data_dir):
    pairs_sql = (
        "SELECT company_name, skill FROM job_skills WHERE company_name IS NOT NULL"
    )
    train = group_by_key(query(data_dir, f"{pairs_sql} AND posted_date < '{CUTOFF}'"))
    holdout = set(query(data_dir, f"{pairs_sql} AND posted_date >= '{CUTOFF}'"))
    names = set(all_skills(data_dir))
    result = rows(discovery.suggest_company_skills(spark, data_dir))
    expected_ranks = [
        (c, rank + 1)
        for c, seen in train.items()
        for rank in range(min(5, len(names - seen)))
    ]
    assert [row[:2] for row in result] == sorted(expected_ranks)
    assert len({(company, skill) for company, _, skill, _ in result}) == len(result)
    for company, _, skill, hit in result:
        assert skill in names - train[company]
        assert hit == ((company, skill) in holdout)
    if len(train) >= 100:
        random_baseline = sum(
            statistics.mean(
                (company, skill) in holdout for skill in names - train[company]
            )
            for company, _ in expected_ranks
        )
        assert sum(hit for *_, hit in result) > 2 * random_baseline


def test_tool_communities(spark, data_dir, market_dir):
    result = rows(discovery.tool_communities(spark, data_dir))
    assert [row[0] for row in result] == sorted(
        set().union(*tools_by_job(data_dir).values())
    )
    labels = {tool: community for tool, community, *_ in result}
    sizes = Counter(labels.values())
    for _, community, size, _ in result:
        assert (labels[community], size) == (community, sizes[community])
    if data_dir == market_dir:
        assert (
            labels["docker"]
            == labels["kubernetes"]
            != labels["excel"]
            == labels["power bi"]
        )
        assert labels["pytorch"] == labels["tensorflow"] != labels["excel"]


def test_description_topics(spark, data_dir):
    result = rows(discovery.description_topics(spark, data_dir))
    totals = Counter()
    for id, _, weight, _ in result:
        totals[id] += weight
    assert set(totals) == {id for (id,) in query(data_dir, "SELECT id FROM jobs")}
    assert list(totals.values()) == pytest.approx([1] * len(totals))
    assert all(
        len(names) == 1
        for names in group_by_key((row[1], row[3]) for row in result).values()
    )


def test_synonyms_exclude_existing_tool_skill_matches(spark, data_dir):
    proposed = rows(discovery.discover_skill_synonyms(spark, data_dir), "tool", "skill")
    assert not set(proposed) & set(
        query(data_dir, "SELECT tool, skill FROM job_tool_skills")
    )


def test_synonyms_are_found_by_spelling_and_by_context(spark, large_market_dir):
    proposals_df = discovery.discover_skill_synonyms(spark, large_market_dir)
    proposed = dict(rows(proposals_df, "tool", "skill"))
    expected = {
        "k8s": "kubernetes",
        "golang": "go",
        "powerbi": "power bi",
        "pyton": "python",
    }
    assert expected.items() <= proposed.items()
    assert not {"docker", "kanban", "html", "crm"} & proposed.keys()
    merge_candidates = {
        tool for (tool,) in rows(proposals_df.filter("proposal = 'merge'"), "tool")
    }
    assert "k8s" in merge_candidates
    assert not {"nosql", "gitops"} & merge_candidates
