"""Completeness metrics for the raw input. All metrics count postings before deduplication."""

import logging
from collections.abc import Callable
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    try_divide,
    when,
)

from skillsift.defaults import COUNTRY, RUN_TARGET
from skillsift.functions import predicates
from skillsift.functions.lists import distinct_values
from skillsift.functions.parsing import parse_salary
from skillsift.functions.stamps import batch_label
from skillsift.schema import BATCH_KEY, FIELD_PATHS

log = logging.getLogger(__name__)

# Maps each coverage count column to the column holding its share of all postings.
SHARES = {
    "n_with_tools": "tools_share",
    "n_with_salary": "salary_share",
    "n_in_nl": "nl_share",
}

# Resolves a flattened field name to the corresponding column of a raw posting.
FieldReader = Callable[[str], Column]

_MAX_RUNS_IN_WARNING = 10


def coverage_checks(get_field: FieldReader = col) -> dict[str, Column]:
    """Return the predicate for each coverage count."""
    return {
        "n_with_tools": predicates.has_tools(get_field("technical_tools")),
        "n_with_salary": predicates.has_salary(parse_salary(get_field("salary_max"))),
        "n_in_nl": predicates.in_country(get_field("workplace_countries"), COUNTRY),
    }


def coverage(postings: DataFrame, condition: Column) -> DataFrame:
    """Return one row with the count and share of postings matching ``condition``, and the total."""
    counts = postings.agg(
        count_if(condition).alias("n_matching"), count("*").alias("n_total")
    )
    return counts.withColumn("share", try_divide("n_matching", "n_total"))


def compute_coverage_by(postings: DataFrame, key: str) -> DataFrame:
    """Compute coverage counts and shares per ``key``, plus a grand total flagged ``is_total``."""
    checks = [count_if(check).alias(name) for name, check in coverage_checks().items()]
    group_counts = postings.groupBy(key).agg(count("*").alias("n_postings"), *checks)
    exploded = group_counts.withColumn("is_total", explode(lit([False, True])))
    # A placeholder row ensures the grand total is present even when the input is empty.
    placeholder = postings.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("is_total")
    )
    rollup_rows = exploded.unionByName(placeholder, allowMissingColumns=True)
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_postings", *SHARES)
    ]
    group_key = when(~col("is_total"), col(key)).alias(key)
    return _with_shares(rollup_rows.groupBy("is_total", group_key).agg(*sums))


def filter_usable_jobs(jobs: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Return cleaned jobs in ``country`` that have both tools and a salary."""
    return jobs.filter(
        predicates.has_tools(col("technical_tools"))
        & predicates.has_salary(col("salary_max"))
        & predicates.in_country(col("workplace_countries"), country)
    )


def profile_files(batches: DataFrame) -> DataFrame:
    """Return each file's coverage metrics and ``first_posting``, without a shuffle."""

    def count_passing(name: str) -> Column:
        return _count_postings(
            lambda get_field: coverage_checks(get_field)[name]
        ).alias(name)

    counts = batches.select(
        "file_path",
        "readable",
        posting_count().alias("n_postings"),
        *(count_passing(name) for name in SHARES),
        get("jobs", 0).alias("first_posting"),
    )
    return _with_shares(counts)


def describe_files(batches: DataFrame) -> DataFrame:
    """Return each file's ``readable`` flag and, if readable, its header fields and counts."""
    n_salaries = _count_postings(lambda get_field: get_field("salary_max").isNotNull())
    return batches.select(
        "file_path",
        "readable",
        "query",
        "fetched_at",
        "total_results",
        when(col("readable"), posting_count()).alias("n_postings"),
        when(col("readable"), n_salaries).alias("n_salary_values"),
    )


def posting_count() -> Column:
    """Return the number of postings in a batch, or 0 if it has none. Reads only ``jobs.id``."""
    return _array_size_or_zero(col("jobs.id"))


def batch_counts(batches: DataFrame) -> DataFrame:
    """Count postings and distinct ids per batch, reconciling postings with ``total_results``."""
    counts = batches.select(
        *BATCH_KEY,
        batch_label().alias("label"),
        "total_results",
        posting_count().alias("n_postings"),
        _array_size_or_zero(distinct_values("jobs.id")).alias("n_ids"),
    )
    count_matches = col("n_postings") == col("total_results")
    return counts.distinct().withColumn("count_matches", count_matches)


def compute_run_volumes(batches: DataFrame, target: int = RUN_TARGET) -> DataFrame:
    """Count batches and postings per run, flagging runs with fewer than ``target`` postings."""
    sizes = batches.select(*BATCH_KEY, posting_count().alias("size")).distinct()
    runs = sizes.groupBy("fetched_at").agg(
        count("*").alias("n_batches"),
        count_if(col("size") == 0).alias("n_empty_batches"),
        F.sum("size").alias("n_postings"),
    )
    return runs.withColumn("below_target", col("n_postings") < target)


def warn_about_small_runs(runs: DataFrame) -> None:
    """Log a single warning listing the latest runs flagged ``below_target``."""
    small_runs = (
        runs.filter("below_target")
        .orderBy(desc("fetched_at"))
        .take(_MAX_RUNS_IN_WARNING + 1)
    )
    if small_runs:
        summary = ", ".join(
            f"{r.fetched_at} ({r.n_postings})"
            for r in small_runs[:_MAX_RUNS_IN_WARNING]
        )
        suffix = " and earlier ones" if len(small_runs) > _MAX_RUNS_IN_WARNING else ""
        log.warning(
            "Runs with too few postings: %s%s. Try more phrases or days.",
            summary,
            suffix,
        )


def _count_postings(condition: Callable[[FieldReader], Column]) -> Column:
    """Count the postings in a batch that match a condition on their flattened fields."""

    def matches(posting: Column) -> Column:
        return condition(
            lambda name: reduce(getitem, FIELD_PATHS[name].split("."), posting)
        )

    return _array_size_or_zero(F.filter("jobs", matches))


def _array_size_or_zero(values: Column) -> Column:
    return coalesce(array_size(values), lit(0)).cast("long")


def _with_shares(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {share: try_divide(n, "n_postings") for n, share in SHARES.items()}
    )
