"""Plans for tool co-occurrence graph analysis, prediction and clustering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skillsift.graphs import categories, centrality, communities
from skillsift.models import (
    forecast,
    imputation,
    pay_premium,
    roles,
    suggestions,
    synonyms,
    topics,
)
from skillsift.plans import inputs


def tool_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tools by centrality in the tool co-occurrence graph."""
    return centrality.compute_tool_centrality(inputs.jobs(spark, data_dir))


def tool_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities (technology ecosystems) in the tool co-occurrence graph."""
    return communities.detect_tool_communities(inputs.jobs(spark, data_dir))


def propagate_tool_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate categories from graph neighbours to tools missing from the custom taxonomy."""
    terms = inputs.read_custom_terms(spark, data_dir)
    return categories.propagate_categories(inputs.jobs(spark, data_dir), terms)


def discover_skill_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tool names that are likely synonyms of taxonomy skills, as candidates for merging."""
    return synonyms.propose_synonyms(
        inputs.jobs(spark, data_dir), inputs.taxonomy(spark, data_dir)
    )


def predict_salary(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.CUTOFF
) -> DataFrame:
    """Predict each job's annual salary in euros, since most postings omit it."""
    return imputation.impute_salaries(inputs.jobs(spark, data_dir), cutoff).predictions


def predict_seniority(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.CUTOFF
) -> DataFrame:
    """Predict each job's seniority level from its title and description."""
    return imputation.impute_seniority(inputs.jobs(spark, data_dir), cutoff).predictions


def predict_job_category(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.CUTOFF
) -> DataFrame:
    """Predict each job's category from its listed tools."""
    return imputation.impute_job_category(
        inputs.jobs(spark, data_dir), cutoff
    ).predictions


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's salary multiplier, controlling for seniority and other skills."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    return pay_premium.estimate_skill_premiums(inputs.jobs(spark, data_dir), taxonomy)


def cluster_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs by their skills into eight role profiles."""
    return roles.cluster_roles(inputs.read_tagged_jobs(spark, data_dir))


def suggest_company_skills(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.CUTOFF
) -> DataFrame:
    """Recommend five new skills per company and evaluate them against its later postings."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    return suggestions.suggest_skills(inputs.jobs(spark, data_dir), taxonomy, cutoff)


def forecast_skill_demand(
    spark: SparkSession, data_dir: str, as_of: date = inputs.RUN_DATE
) -> DataFrame:
    """Forecast new postings per skill for the next four weeks."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    return forecast.forecast_demand(inputs.jobs(spark, data_dir), taxonomy, as_of)


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from job descriptions, along with each job's topic distribution."""
    return topics.extract_description_topics(inputs.jobs(spark, data_dir))
