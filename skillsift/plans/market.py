"""Job market plans: salaries, employers and listing turnover."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skillsift.analytics import employers, listings, salaries
from skillsift.graphs.vacancies import cluster_vacancies
from skillsift.plans import inputs


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise salaries by skill and currency."""
    return salaries.summarise_salary_by_skill(
        inputs.jobs(spark, data_dir), inputs.taxonomy(spark, data_dir)
    )


def salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles by role, seniority and currency."""
    return salaries.summarise_salary_by_role(inputs.jobs(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quantiles by country and currency."""
    return salaries.summarise_salary_by_country(inputs.jobs(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible salaries, such as monthly figures or swapped bounds."""
    return salaries.find_salary_outliers(inputs.jobs(spark, data_dir))


def company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each company: hiring volume and period, visa sponsorship, headcount and top skill."""
    return employers.build_hiring_profiles(inputs.read_tagged_jobs(spark, data_dir))


def market_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of job, company and visa metrics by category, seniority and workplace type."""
    return employers.build_segment_cube(inputs.jobs(spark, data_dir))


def approx_rolling_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies per skill and fetch date over a rolling look-back window."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    rolling_counts = employers.count_rolling_employers(
        inputs.read_feed(spark, data_dir), taxonomy
    )
    return rolling_counts.withColumnRenamed("n_companies", "approx_companies")


def daily_listing_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings first seen, last seen and still listed on each day."""
    return listings.compute_daily_listing_counts(inputs.read_feed(spark, data_dir))


def listing_duration_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing duration by skill, as a proxy for how hard the jobs are to fill."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    return listings.compute_duration_by_skill(
        inputs.read_feed(spark, data_dir), taxonomy
    )


def listing_survival_by_skill(
    spark: SparkSession, data_dir: str, as_of: date = inputs.RUN_DATE
) -> DataFrame:
    """Estimate each skill's listing survival rate by days listed, including open postings."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    return listings.estimate_survival_by_skill(
        inputs.read_feed(spark, data_dir), taxonomy, as_of
    )


def repost_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies reposted under a new id, with the time between postings."""
    return listings.find_reposts(inputs.jobs(spark, data_dir))


def vacancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posting ids that refer to the same vacancy across job boards and reposts."""
    return cluster_vacancies(inputs.read_feed(spark, data_dir))
