"""Tests for physical plan properties that affect query scalability."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from skillsift.functions import predicates
from skillsift.jobs.rebuild import jobs_from_batches
from skillsift.plans import get_all_plans, inputs
from skillsift.sources.raw_folder import read_batches
from skillsift.workspace import materialise
from tests.builders import batch, write_raw_file

TAGGING_PLANS = [
    "tag_postings",
    "match_description_skills",
    "top_skills",
    "top_skills_by_city",
    "monthly_skill_demand",
    "skill_category_rollup",
    "skill_match_audit",
    "unmatched_tools",
    "jobs_for_skill_profile",
    "company_hiring_profile",
    "forecast_skill_demand",
    "search_postings",
]


@pytest.fixture
def explain(spark, market_dir, settings, capsys):
    """Return a function that gets the physical plan of a DataFrame or named plan.

    Automatic broadcast joins are disabled to simulate large inputs.
    """
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.maxMetadataStringLength": "9999"})
    settings({"spark.sql.debug.maxToStringFields": "99"})

    def get_physical_plan(query) -> str:
        (
            get_all_plans()[query](spark, market_dir)
            if isinstance(query, str)
            else query
        ).explain()
        return capsys.readouterr().out

    return get_physical_plan


def get_scanned_fields(plan: str) -> set[str]:
    schemas = " ".join(re.findall("struct<.*", plan))
    return set(re.findall(r"(\w+):(?!struct|array<struct)", schemas))


@pytest.mark.parametrize("name", TAGGING_PLANS)
def test_each_text_is_matched_once_in_jvm_without_cross_join(explain, name):
    plan = explain(name)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)
    regex_scans = re.findall(r"regexp_extract_all\(.*?\(\?=(.*?), 1\)", plan)
    assert len(regex_scans) == len(set(regex_scans)) > 0


def test_cleaning_shuffles_once_after_map_side_deduplication(explain):
    plan = explain("clean_postings")
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_top_skills_scans_only_required_columns(explain):
    required = {
        "id",
        "technical_tools",
        "fetched_at",
        "query",
        "pos",
        "skill",
        "skill_category",
    }
    assert get_scanned_fields(explain("top_skills")) == required


@pytest.mark.parametrize("name", ["union_batches", "batch_counts", "failed_fetches"])
def test_unused_nested_posting_fields_are_pruned(explain, name):
    assert not get_scanned_fields(explain(name)) & {
        "description",
        "technical_tools",
        "apply_url",
    }


def test_raw_file_is_validated_once_and_parsed_once(spark, tmp_path, explain):
    write_raw_file(tmp_path, "a.json", batch("analyst", []))
    plan = explain(
        jobs_from_batches(read_batches(spark, str(tmp_path)).filter("readable"))
    )
    assert plan.count('concat({"values":[') == 2


@pytest.mark.parametrize("name", ["posting_coverage", "top_skills_by_phrase"])
def test_raw_postings_are_scanned_once(explain, name):
    assert explain(name).count("raw_postings.parquet") == 1


def test_filters_on_materialised_jobs_are_pushed_down(spark, market_dir, explain):
    condition = (
        predicates.has_salary(col("salary_max"))
        & predicates.is_recent(col("posted_date"), lit(date(2026, 3, 31)), 30)
        & predicates.has_workplace_type(col("workplace_type"), ["Hybrid", "Remote"])
    )
    plan = explain(materialise(inputs.jobs(spark, market_dir)).filter(condition))
    pushed_filters = plan.partition("PushedFilters")[2]
    assert "Not(EqualTo(salary_max,0.0))" in pushed_filters
    assert "GreaterThanOrEqual(posted_date,2026-03-01)" in pushed_filters
    assert "In(workplace_type, [Hybrid,Remote])" in pushed_filters
