"""Type casting and cleaning of flat postings, plus validation of values it would discard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    current_date,
    lit,
    struct,
    when,
)

from skillsift.functions.parsing import parse_posted_date, parse_salary
from skillsift.functions.text import html_to_text
from skillsift.operators.dedup import first_sightings
from skillsift.schema import FEED_SORT_COLUMNS, FIELD_PATHS

MISSING_ID = "missing_id"

_PARSE_CHECKS = {
    "bad_date": ("posted_date_raw", parse_posted_date),
    "bad_salary_min": ("salary_min", parse_salary),
    "bad_salary_max": ("salary_max", parse_salary),
}


def standardise(
    postings: DataFrame, run_date: date | None = None, strict: bool = False
) -> DataFrame:
    """Parse the salaries and dates of flat postings and strip HTML from their descriptions.

    ``run_date`` becomes ``ingestion_date`` and defaults to today. An unparseable date or salary
    becomes null; with ``strict`` it fails the job instead. No rows are dropped.
    """
    parsed_columns = {
        "salary_min": parse_salary(col("salary_min"), strict),
        "salary_max": parse_salary(col("salary_max"), strict),
        "posted_date": parse_posted_date(col("posted_date_raw"), strict),
        "ingestion_date": current_date() if run_date is None else lit(run_date),
        "description": html_to_text("description_html"),
    }
    return postings.withColumns(parsed_columns).drop(
        "posted_date_raw", "description_html"
    )


def clean_jobs(
    sightings: DataFrame,
    order: Sequence[str] = FEED_SORT_COLUMNS,
    run_date: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one standardised row per id, deduplicating before parsing and cleaning."""
    return standardise(first_sightings(sightings, order), run_date, strict)


def posting_validation_errors() -> Column:
    """Return a nested posting's validation errors as an array of (``problem``, ``bad_value``)."""

    def error_when(condition: Column, problem: str, value: Column) -> Column:
        return when(
            condition, struct(lit(problem).alias("problem"), value.alias("bad_value"))
        )

    checks = [error_when(col("id").isNull(), MISSING_ID, lit(None).cast("string"))]
    for problem, (field, parse) in _PARSE_CHECKS.items():
        raw = col(FIELD_PATHS[field])
        checks.append(error_when(raw.isNotNull() & parse(raw).isNull(), problem, raw))
    return array_compact(array(*checks))
