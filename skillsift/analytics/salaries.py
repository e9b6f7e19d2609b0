"""Salary statistics. A job's salary is its annual maximum, and currencies are never converted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, percentile_approx, when

from skillsift.functions.lists import distinct_values
from skillsift.operators.quantiles import describe_values
from skillsift.operators.taxonomy import Taxonomy
from skillsift.workspace import materialise


def filter_jobs_with_salary(jobs: DataFrame) -> DataFrame:
    """Return jobs with a positive salary and a non-null ``currency``."""
    renamed = jobs.withColumnRenamed("salary_currency", "currency")
    return renamed.filter(col("currency").isNotNull() & (col("salary_max") > 0))


def summarise_salary_by_skill(jobs: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute the minimum, mean, median and maximum salary per skill and currency."""
    job_skills = taxonomy.explode(filter_jobs_with_salary(jobs))
    return describe_values(
        job_skills, ["skill", "currency"], "salary_max", {"median": 0.5}
    ).select(
        "skill",
        "currency",
        col("n_values").alias("n_jobs"),
        col("lowest").alias("min_salary"),
        col("mean").alias("mean_salary"),
        col("median").alias("median_salary"),
        col("highest").alias("max_salary"),
    )


def summarise_salary_by_role(jobs: DataFrame) -> DataFrame:
    """Compute exact salary quartiles per role, seniority and currency."""
    keys = ["core_job_title", "seniority_level", "currency"]
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    stats = describe_values(
        filter_jobs_with_salary(jobs), keys, "salary_max", quartiles
    )
    return stats.select(*keys, col("n_values").alias("n_jobs"), *quartiles)


def summarise_salary_by_country(
    jobs: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p10, p50 and p90 salaries per country and currency, to within ``rank_error``.

    Mergeable sketches allow a single aggregation with no sort.
    """
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx(
        "salary_max", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        filter_jobs_with_salary(jobs)
        .withColumn("country", explode(distinct_values("workplace_countries")))
        .groupBy("country", "currency")
        .agg(
            count("*").alias("n_jobs"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles))
        )
    )


def find_salary_outliers(jobs: DataFrame, factor: float = 3.0) -> DataFrame:
    """Find salaries with swapped bounds or over ``factor`` times above/below the currency median."""
    salaries = materialise(
        filter_jobs_with_salary(jobs).select(
            "id", "currency", "salary_min", "salary_max"
        )
    )
    stats = describe_values(
        salaries, ["currency"], "salary_max", {"median_salary": 0.5}
    )
    medians = materialise(stats.select("currency", "median_salary"))
    salary = col("salary_max")
    median = col("median_salary")
    reason = (
        when(col("salary_min") > salary, "swapped")
        .when(salary * factor < median, "low")
        .when(salary > median * factor, "high")
    )
    flagged = salaries.join(medians, "currency").withColumn("reason", reason)
    return flagged.dropna(subset="reason").select(
        *salaries.columns, "median_salary", "reason"
    )
