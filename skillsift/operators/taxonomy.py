"""Build skill taxonomies and tag jobs with matching skills."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from skillsift.defaults import SKILLS_BY_CATEGORY
from skillsift.functions.terms import tool_text
from skillsift.functions.text import normalize_name
from skillsift.operators.matching import MAX_INLINE_TERMS, TermMatcher
from skillsift.operators.ordering import SlicedWindow
from skillsift.schema import JOB_SUMMARY_COLUMNS

# Sorting matches against an array literal scans the whole array for every row, so cap its size.
_MAX_LITERAL_ORDER = 256


class Taxonomy:
    """A table of distinct lower-case ``skill`` terms, each with its ``skill_category``.

    A skill matches if its term occurs literally in the text, ignoring case, with no a-z or 0-9 on
    either side. Methods search a job's ``technical_tools`` unless another text column is given.
    """

    def __init__(self, terms: DataFrame, max_inline: int = MAX_INLINE_TERMS):
        self.terms = terms
        self._matcher = TermMatcher(terms.select("skill"), max_inline=max_inline)

    @classmethod
    def from_mapping(
        cls,
        spark: SparkSession,
        skills_by_category: Mapping[str, Sequence[str]] = SKILLS_BY_CATEGORY,
    ) -> "Taxonomy":
        """Build a taxonomy from a category-to-terms mapping, defaulting to the built-in skills.

        Terms are lower-cased and trimmed, and a duplicate term keeps its first category. Use
        :func:`extract_distinct_terms` for skill lists stored in a table.
        """
        category_by_skill = {}
        for category, terms in skills_by_category.items():
            for skill in filter(None, (term.lower().strip(" ") for term in terms)):
                category_by_skill.setdefault(skill, category)
        columns = {
            "skill": pa.array(category_by_skill.keys(), pa.string()),
            "skill_category": pa.array(category_by_skill.values(), pa.string()),
            "term_no": pa.array(range(len(category_by_skill)), pa.int64()),
        }
        return cls(spark.createDataFrame(pa.table(columns)))

    def tag(
        self, jobs: DataFrame, text: Column | None = None, name: str = "skills"
    ) -> DataFrame:
        """Add a non-null array of each job's distinct skills, in no guaranteed order."""
        return self._matcher.tag(jobs, tool_text() if text is None else text, name)

    def explode(self, jobs: DataFrame, text: Column | None = None) -> DataFrame:
        """Return one row per job and ``skill``, dropping unmatched jobs. Supports streaming."""
        return self._matcher.explode(
            jobs, tool_text() if text is None else text, "skill"
        )

    def in_order(self, tagged: DataFrame, name: str = "skills") -> DataFrame:
        """Sort each skills array in taxonomy order. Requires a ``term_no`` column in ``terms``."""
        first_terms = (
            self.terms.orderBy("term_no").select("skill").take(_MAX_LITERAL_ORDER + 1)
        )
        if len(first_terms) <= _MAX_LITERAL_ORDER:
            all_skills = lit([row.skill for row in first_terms]).cast("array<string>")
            return tagged.withColumn(name, array_intersect(all_skills, name))
        exploded = tagged.select(name).distinct().withColumn("skill", F.explode(name))
        grouped = self._look_up(exploded, "term_no").groupBy(name)
        sorted_skills = sort_array(collect_list(struct("term_no", "skill")))["skill"]
        joined = tagged.join(grouped.agg(sorted_skills.alias("_ordered")), name, "left")
        return joined.withColumn(name, coalesce("_ordered", name)).select(
            *tagged.columns
        )

    def with_category(self, df: DataFrame) -> DataFrame:
        """Add the ``skill_category`` of each row's ``skill``; null for an unknown skill."""
        return self._look_up(df, "skill_category")

    def for_every_skill(self, counts: DataFrame) -> DataFrame:
        """Return counts for every ``skill`` in the taxonomy, filling missing counts with zero."""
        return self.terms.select("skill").join(counts, "skill", "left").fillna(0)

    def _look_up(self, df: DataFrame, column: str) -> DataFrame:
        lookup = self.terms.select("skill", column)
        if self._matcher.is_small:
            lookup = broadcast(lookup)
        return df.join(lookup, "skill", "left").select(*df.columns, column)


def job_skills(jobs: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Build the job_skills table: one row per job and skill, with the job's summary columns."""
    return taxonomy.with_category(
        taxonomy.explode(jobs).select(*JOB_SUMMARY_COLUMNS, "skill")
    )


def extract_distinct_terms(skill_lists: DataFrame) -> DataFrame:
    """Normalise and deduplicate the terms in custom skill lists, keeping the first category.

    ``n_categories`` above 1 indicates conflicting categories; ``listed_at`` is the position of the
    term's first occurrence.
    """
    entries = skill_lists.select("*", posexplode("terms").alias("place", "term"))
    skills = entries.withColumn("skill", normalize_name("term")).filter(
        col("skill") != ""
    )
    listed_at = struct("list_id", "place")
    return skills.groupBy("skill").agg(
        min_by("category", listed_at).alias("skill_category"),
        count_distinct("category").alias("n_categories"),
        F.min(listed_at).alias("listed_at"),
    )


def index_terms(terms: DataFrame) -> DataFrame:
    """Assign each term a 0-based ``term_no`` in order of first occurrence."""
    window = SlicedWindow([], ["listed_at"])
    indexed = window.position(window.slice(terms), "term_no")
    return indexed.select("term_no", "skill", "skill_category", "n_categories")
