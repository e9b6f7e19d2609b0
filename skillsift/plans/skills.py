"""Plans for skill demand and taxonomy coverage."""

from pyspark.sql import DataFrame, SparkSession

from skillsift.analytics import demand, skill_sets, taxonomy_audit
from skillsift.operators.taxonomy import Taxonomy
from skillsift.plans import inputs


def top_skills(
    spark: SparkSession, data_dir: str, k: int = demand.TOP_SKILLS
) -> DataFrame:
    """Return the top ``k`` skills by job count."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    counts = demand.count_jobs_by_skill(taxonomy.explode(inputs.jobs(spark, data_dir)))
    ranked = taxonomy.with_category(demand.rank_skills(counts, k))
    return ranked.select("skill_rank", "skill", "skill_category", "n_jobs")


def top_skills_by_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most requested skills in each search phrase's results."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    return demand.top_skills_by_phrase(inputs.read_feed(spark, data_dir), taxonomy)


def top_skills_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested skills per city for jobs in the Netherlands."""
    return demand.top_skills_by_city(inputs.read_tagged_jobs(spark, data_dir))


def monthly_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per skill and posting month, with a month-over-month comparison."""
    return demand.compute_monthly_demand(inputs.read_tagged_jobs(spark, data_dir))


def industry_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which skills are overrepresented in each industry relative to the overall market."""
    return demand.compute_industry_demand(inputs.read_tagged_jobs(spark, data_dir))


def skill_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up job counts by skill, category and overall, split into remote, hybrid and onsite."""
    return demand.build_category_rollup(
        inputs.jobs(spark, data_dir), inputs.taxonomy(spark, data_dir)
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for pairs of skills."""
    return skill_sets.compute_skill_cooccurrence(
        inputs.read_tagged_jobs(spark, data_dir)
    )


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent skill sets of any size, with a minimum support of 1% of jobs."""
    return skill_sets.find_frequent_skill_sets(inputs.read_tagged_jobs(spark, data_dir))


def skill_learning_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select the ten skills to learn first, each adding the most fully covered jobs."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    return skill_sets.plan_learning_order(
        taxonomy.tag(inputs.jobs(spark, data_dir)), taxonomy
    )


def match_custom_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs and companies whose descriptions mention each of thousands of custom terms."""
    taxonomy = Taxonomy(inputs.read_custom_terms(spark, data_dir))
    return taxonomy_audit.compute_description_demand(
        inputs.jobs(spark, data_dir), taxonomy
    )


def unmatched_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tools with no taxonomy match, and their demand, as candidates for new terms."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    return taxonomy_audit.unmatched_tools(inputs.jobs(spark, data_dir), taxonomy)


def tool_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched spelling variants of skills, such as 'PowerBI', and count the missed jobs."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    return taxonomy_audit.find_spelling_variants(inputs.jobs(spark, data_dir), taxonomy)


def skill_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tools matched to each skill, to expose false positives such as 'R&D' for 'r'."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    return taxonomy_audit.audit_skill_matches(inputs.jobs(spark, data_dir), taxonomy)


def tools_versus_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, per skill, the jobs matched by tool list with those matched by description."""
    taxonomy = inputs.taxonomy(spark, data_dir)
    return taxonomy_audit.compare_tools_to_description(
        inputs.jobs(spark, data_dir), taxonomy
    )
