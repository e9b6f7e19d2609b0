"""Model tests on small synthetic inputs with known expected results."""

import random
from datetime import date

import numpy as np
import pytest

from skillsift.models import imputation
from skillsift.models.pay_premium import estimate_skill_premiums
from skillsift.models.roles import cluster_roles
from skillsift.models.similar_jobs import find_similar_jobs
from skillsift.models.synonyms import propose_synonyms
from skillsift.models.topics import extract_description_topics
from tests.builders import jobs, posting, taxonomy
from tests.compare import assert_same_rows, rows
from tests.similarity import assert_good_recommendations
from tests.work import capture_stages

CUTOFF = date(2026, 2, 1)


def check_similar_jobs(spark, tool_lists, min_recall, **options):
    rng = random.Random(5)
    companies = ["agency"] * 6 + ["a", "b", "c"]
    profiles = [
        (str(n), rng.choice(companies), tools) for n, tools in enumerate(tool_lists)
    ]
    jobs_df = jobs(
        spark, [posting(id, company_name=c, tools=tools) for id, c, tools in profiles]
    )
    assert_good_recommendations(
        find_similar_jobs(jobs_df, **options), profiles, min_recall
    )


def test_similar_jobs_is_exact_for_short_lists_with_many_duplicates(spark):
    rng = random.Random(6)
    random_lists = [
        rng.sample("abcdefghijklmno", rng.randint(1, 12)) for _ in range(300)
    ]
    check_similar_jobs(spark, random_lists + [["a", "b", "c"]] * 150, min_recall=1)


@pytest.mark.parametrize("n_templates, n_variants", [(40, 6), (2, 150)])
def test_similar_jobs_has_high_recall_for_long_lists(spark, n_templates, n_variants):
    rng = random.Random(7)
    names = [f"t{n}" for n in range(2000)]
    templates = [rng.sample(names, [13, 60, 20][n % 3]) for n in range(n_templates)]
    variants = [
        rng.sample(tools, round(len(tools) * rng.uniform(0.75, 1)))
        + rng.sample(names, 1)
        for tools in templates * n_variants
    ]
    check_similar_jobs(spark, variants, min_recall=0.95)


@pytest.mark.parametrize(
    "n_jobs, sizes, n_tools", [(2000, [14], 32), (1200, [13, 70, 140], 190)]
)
def test_similar_jobs_has_high_recall_for_overlapping_lists(
    spark, n_jobs, sizes, n_tools
):
    rng = random.Random(1)
    names = [f"t{n}" for n in range(n_tools)]
    tool_lists = [rng.sample(names, rng.choice(sizes)) for _ in range(n_jobs)]
    check_similar_jobs(spark, tool_lists, min_recall=0.98)


def test_similar_jobs_finds_all_top_matches_among_many_distinct_lists(spark):
    has_tool = np.random.default_rng(2).permuted(
        np.tile(np.arange(190) < 140, (3000, 1)), axis=1
    )
    postings = [
        posting(
            str(n),
            company_name=str(n),
            tools=[f"t{tool}" for tool in np.flatnonzero(row)],
        )
        for n, row in enumerate(has_tool)
    ]
    top_scores = np.zeros((len(has_tool), 5))
    for row in find_similar_jobs(jobs(spark, postings)).collect():
        top_scores[int(row.id), row.match_rank - 1] = row.similarity
    overlap = has_tool.astype(float) @ has_tool.T
    np.fill_diagonal(overlap, 0)
    assert np.array_equal(top_scores, np.sort(overlap / (280 - overlap))[:, :-6:-1])


def test_similar_jobs_matches_across_buckets_and_tiles(spark):
    rng = random.Random(3)
    names = [f"t{n}" for n in range(3000)]
    templates = [
        rng.sample(names, rng.choice([4, 9, 40])) + ["sql"] for _ in range(100)
    ]
    rare = [
        rng.sample(tools, round(len(tools) * rng.uniform(0.6, 1)))
        for tools in templates * 6
    ]
    common = [rng.sample("abcdefghij", rng.randint(1, 8)) for _ in range(400)]
    check_similar_jobs(spark, rare + common, min_recall=1, block=100)


def test_shuffle_scales_linearly_for_short_lists_of_common_tools(spark):
    def count_shuffled_rows(n_jobs):
        rng = random.Random(4)
        names = [f"t{n}" for n in range(40)]
        postings = [
            posting(str(n), company_name=str(n), tools=rng.sample(names, 6))
            for n in range(n_jobs)
        ]
        stages = capture_stages(
            spark, lambda: find_similar_jobs(jobs(spark, postings), block=50).collect()
        )
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert count_shuffled_rows(2000) < 5 * count_shuffled_rows(500)


@pytest.mark.parametrize("threshold", [0, 0.6, 0.9])
def test_similar_jobs_matches_between_short_and_long_lists(spark, threshold):
    rng = random.Random(11)
    names = [f"t{n}" for n in range(30)]
    tool_sets = [
        set(rng.sample(names[: size + 3], size)) for size in list(range(1, 27)) * 4
    ]
    postings = [
        posting(str(n), company_name=str(n % 3), tools=list(t))
        for n, t in enumerate(tool_sets)
    ]
    matches = find_similar_jobs(
        jobs(spark, postings), threshold=threshold, block=30
    ).collect()

    def jaccard(a, b):
        return len(tool_sets[a] & tool_sets[b]) / len(tool_sets[a] | tool_sets[b])

    assert all(
        row.similarity == jaccard(int(row.id), int(row.similar_id)) for row in matches
    )
    for a in range(len(tool_sets)):
        scores = sorted(jaccard(a, b) for b in range(len(tool_sets)) if a % 3 != b % 3)
        expected = [score for score in scores[-5:] if score >= threshold]
        assert sorted(row.similarity for row in matches if row.id == str(a)) == expected


def test_salary_imputation_learns_premium_for_rare_feature(spark):
    def make_salaried_posting(job_id, n, salary, *extra_tools):
        tools = [*(f"t{(n + 60 * k) % 600}" for k in range(10)), *extra_tools]
        return posting(
            job_id, tools=tools, salary_max=str(salary), salary_currency="EUR"
        )

    common = [make_salaried_posting(str(n), n, 50_000) for n in range(1800)]
    rare = [make_salaried_posting(f"rare {n}", n, 90_000, "apl") for n in range(20)]
    result = imputation.impute_salaries(jobs(spark, common + rare), CUTOFF)
    estimates = dict(rows(result.predictions, "id", "predicted_salary"))
    assert estimates["rare 0"] > 1.3 * estimates["0"]


def test_category_imputation_supports_high_cardinality_labels(spark):
    postings = [
        posting(str(n), tools=[f"tool {n}"], job_category=str(n)) for n in range(1001)
    ]
    result = imputation.impute_job_category(jobs(spark, postings), CUTOFF)
    assert result.predictions.filter("predicted = id").count() == 1001


def test_holdout_labels_do_not_leak_into_training(spark):
    train_job = posting(
        "a", tools=["SQL"], job_category="Analytics", posted_date_raw="2026-01-31"
    )
    test_job = posting(
        "b", tools=["Rust"], job_category="Software", posted_date_raw="2026-02-01"
    )
    result = imputation.impute_job_category(
        jobs(spark, [train_job, test_job, posting(None)]), CUTOFF
    )
    assert rows(result.predictions) == [
        (None, "unlabelled", "Analytics"),
        ("a", "train", "Analytics"),
        ("b", "test", "Analytics"),
    ]
    assert (result.score, result.baseline) == (0, 0)


@pytest.mark.parametrize(
    "impute", [imputation.impute_salaries, imputation.impute_seniority]
)
def test_predictions_are_null_without_training_data(spark, impute):
    result = impute(jobs(spark, [posting("a")]), CUTOFF)
    assert rows(result.predictions) == [("a", "unlabelled", None)]


def test_single_training_salary_is_predicted_for_all_jobs(spark):
    salaried = posting("a", salary_max="50000", salary_currency="EUR")
    result = imputation.impute_salaries(
        jobs(spark, [salaried, posting("b", title="Dev")]), CUTOFF
    )
    assert [row[2] for row in rows(result.predictions)] == pytest.approx([50000, 50000])


def test_iterative_and_one_pass_solvers_give_same_premiums(spark):
    rng = random.Random(10)
    postings = [
        posting(
            str(n),
            tools=rng.sample("abc", rng.randrange(3)),
            seniority_level=rng.choice(["Mid", "", None]),
            salary_max=str(rng.randrange(30_000, 90_000)),
            salary_currency="EUR",
        )
        for n in range(20)
    ]
    jobs_df = jobs(spark, postings)
    terms = taxonomy(spark, *"abcd")
    iterative_df = estimate_skill_premiums(jobs_df, terms, max_one_pass=0)
    assert_same_rows(
        iterative_df.collect(), estimate_skill_premiums(jobs_df, terms).collect(), 1e-6
    )


def test_fewer_distinct_skill_sets_than_clusters(spark):
    jobs_df = jobs(
        spark, [posting(id, tools=[tool]) for id, tool in zip("abc", ["R", "R", "SQL"])]
    )
    a, b, c = rows(cluster_roles(taxonomy(spark, "r", "sql").tag(jobs_df)))
    assert a[2] == b[2] != c[2]
    assert a[3] == b[3] == c[3] == 0


def test_topic_model_recovers_known_topics(spark):
    rng = random.Random(8)
    topics = [
        ["pension", "bonus", "holidays", "lunch", "bicycle", "café"],
        ["dashboards", "reports", "metrics", "charts", "forecasts", "queries"],
        ["clusters", "networks", "servers", "backups", "firewalls", "alerts"],
    ]
    texts = [
        " ".join(["the&nbsp;company", *rng.choices(topics[n % 3], k=20)])
        for n in range(150)
    ]
    postings = [
        posting(str(n), description_html=text) for n, text in enumerate([*texts, None])
    ]
    topic_weights_df = extract_description_topics(jobs(spark, postings), n_topics=3)
    assert topic_weights_df.count() == 3 * 151
    main_topics = rows(topic_weights_df.filter("weight > 0.8"), "id", "topic_words")
    assert not any("nbsp" in words for _, words in main_topics)
    assert len(main_topics) == 150
    assert all(
        set(words.split(", ")[:6]) == set(topics[int(id) % 3])
        for id, words in main_topics
    )


def test_synonyms_include_substitutes_but_not_cooccurring_tools(spark):
    rng = random.Random(9)
    platform = [[rng.choice(["Kubernetes"] * 3 + ["K8s"]), "Helm"] for _ in range(200)]
    office = [["Excel", rng.choice(["Outlook", "Word"])] for _ in range(200)]
    postings = [
        posting(f"{role} {n}", core_job_title=role, tools=tools)
        for role, tool_lists in (("platform", platform), ("office", office))
        for n, tools in enumerate(tool_lists)
    ]
    proposals_df = propose_synonyms(
        jobs(spark, postings), taxonomy(spark, "kubernetes", "excel")
    )
    assert rows(proposals_df, "tool", "skill") == [("k8s", "kubernetes")]

    merges_df = propose_synonyms(
        jobs(spark, postings), taxonomy(spark, "kubernetes", "k8s", "helm")
    )
    assert rows(merges_df, "tool", "skill", "proposal") == [
        ("k8s", "kubernetes", "merge"),
        ("kubernetes", "k8s", "merge"),
    ]


def test_synonym_is_found_when_many_skills_have_higher_context_similarity(spark):
    distractors = [f"addon{n}" for n in range(30)]
    platform = [["Kubernetes", "Helm", "Rancher"]] * 60 + [["K8s", "Helm"]] * 20
    postings = [
        posting(f"{role} {n}", core_job_title=role, tools=tools)
        for role, tool_lists in (
            ("platform", platform),
            ("support", [[s, "Helm"] for s in distractors]),
        )
        for n, tools in enumerate(tool_lists)
    ]
    proposals_df = propose_synonyms(
        jobs(spark, postings), taxonomy(spark, "kubernetes", *distractors)
    )
    assert rows(proposals_df, "tool", "skill") == [("k8s", "kubernetes")]
