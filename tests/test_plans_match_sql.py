"""Check that each plan with a SQL definition returns the same result as that SQL."""

import pytest

from skillsift.plans import get_all_plans
from skillsift.plans.sql import list_sql_plans, get_plan_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", list_sql_plans())
def test_plan_matches_sql_definition(spark, data_dir, name):
    assert_matches_sql(
        get_all_plans()[name](spark, data_dir), get_plan_sql(name), data_dir
    )
