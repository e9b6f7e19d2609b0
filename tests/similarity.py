"""Validate similar-job recommendations against brute-force Jaccard similarity."""

from collections import defaultdict

import pytest
from pyspark.sql import DataFrame


def assert_good_recommendations(
    result_df: DataFrame, jobs: list[tuple], min_recall: float
) -> None:
    """Assert valid rows and sufficient score-based recall@5 for (id, company, tools) jobs."""
    profiles = {job_id: (company, set(tools)) for job_id, company, tools in jobs}
    matches = defaultdict(list)
    for row in result_df.orderBy("match_rank").collect():
        matches[row.id].append(row)
    assert matches.keys() <= profiles.keys()

    n_expected = n_hits = 0
    for job_id, (company, tools) in profiles.items():
        scores = {
            other_id: len(tools & other_tools) / len(tools | other_tools)
            for other_id, (other_company, other_tools) in profiles.items()
            if other_company != company
        }
        top_scores = sorted(
            (score for score in scores.values() if score >= 0.6), reverse=True
        )[:5]
        actual_scores = [row.similarity for row in matches[job_id]]
        assert [row.match_rank for row in matches[job_id]] == list(
            range(1, len(actual_scores) + 1)
        )
        assert (
            len({row.similar_id for row in matches[job_id]})
            == len(actual_scores)
            <= len(top_scores)
        )
        assert actual_scores == pytest.approx(
            [scores[row.similar_id] for row in matches[job_id]]
        )
        assert (
            actual_scores == sorted(actual_scores, reverse=True)
            and min(actual_scores, default=1) >= 0.6
        )
        n_expected += len(top_scores)
        n_hits += sum(
            actual == pytest.approx(expected)
            for actual, expected in zip(actual_scores, top_scores)
        )
    assert n_hits >= min_recall * n_expected
