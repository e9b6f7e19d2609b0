"""Upsert incoming postings into stored tables.

Every stored row has version columns identifying its source record. A merge reads only those
columns, only for the incoming ids, and writes only inserted or updated rows. Each merge is atomic
and idempotent.
"""

from collections.abc import Callable, Sequence
from datetime import date
from operator import gt, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, lit, struct, when

from skillsift.operators.cleaning import standardise
from skillsift.operators.dedup import first_sightings, latest_sightings
from skillsift.operators.joins import null_safe_join
from skillsift.operators.taxonomy import Taxonomy
from skillsift.schema import FEED_SORT_COLUMNS, JOB_SUMMARY_COLUMNS
from skillsift.sources.keyed_table import COMMIT_NO, KeyedTable

_WAS_STORED_COLUMN = "replaced_a_row"


def merge_first_sightings(
    table: KeyedTable,
    incoming: DataFrame,
    order_by: Sequence[str] = FEED_SORT_COLUMNS,
    run_date: date | None = None,
    label: str | None = None,
) -> None:
    """Upsert each job's earliest record, even if it arrives late, to match a full rebuild."""
    upserts = _select_rows_to_upsert(
        table, first_sightings(incoming, order_by), incoming, order_by, lt
    )
    table.replace(standardise(upserts, run_date), label)


def upsert_latest(
    table: KeyedTable, incoming: DataFrame, run_date: date | None = None
) -> None:
    """Upsert each job's latest version. Only a row from a strictly later run replaces a job."""
    upserts = _select_rows_to_upsert(
        table, latest_sightings(incoming), incoming, ["fetched_at"], gt
    )
    table.replace(standardise(upserts, run_date))


def sync_job_skills(table: KeyedTable, incoming: DataFrame, taxonomy: Taxonomy) -> None:
    """Sync a job_skills table with the latest version of each posting."""
    upserts = _select_rows_to_upsert(
        table, latest_sightings(incoming), incoming, FEED_SORT_COLUMNS, gt
    )
    replace_job_skills(table, select_skill_inputs(upserts), taxonomy)


def merge_first_skills(
    table: KeyedTable, incoming: DataFrame, taxonomy: Taxonomy, label: str | None = None
) -> None:
    """Merge ``select_skill_inputs`` output into a job_skills table to match a full rebuild."""
    upserts = _select_rows_to_upsert(
        table, first_sightings(incoming), incoming, FEED_SORT_COLUMNS, lt
    )
    replace_job_skills(table, upserts.drop(_WAS_STORED_COLUMN), taxonomy, label)


def select_skill_inputs(sightings: DataFrame) -> DataFrame:
    """Clean flattened postings and select the columns that a job_skills table needs."""
    return standardise(sightings).select(
        *JOB_SUMMARY_COLUMNS, *FEED_SORT_COLUMNS, "technical_tools"
    )


def replace_job_skills(
    table: KeyedTable, jobs: DataFrame, taxonomy: Taxonomy, label: str | None = None
) -> None:
    """Replace all stored skills of the given jobs with their current skills.

    A job without skills gets a tombstone, which prevents an older version from restoring them.
    """
    tagged = taxonomy.tag(jobs).drop("technical_tools")
    pairs = tagged.withColumn("skill", explode_outer("skills")).drop("skills")
    table.replace(taxonomy.with_category(pairs), label, deleted=col("skill").isNull())


def build_merge_report(
    table: KeyedTable, since: int, replaced: str = "replaced"
) -> DataFrame:
    """Return the table with each job's ``merge_action`` for the merge after version ``since``."""
    action = (
        when(col(COMMIT_NO) <= since, "kept")
        .when(col(_WAS_STORED_COLUMN), replaced)
        .otherwise("inserted")
    )
    return table.entries().withColumn("merge_action", action)


def diff_job_skills(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two job_skills versions and label each job-skill pair inserted, deleted or kept."""
    join_keys = ["id", "skill", "skill_category"]
    old = before.select(*join_keys, lit(True).alias("was_there"))
    new = after.select(*join_keys, lit(True).alias("is_there"))
    action = (
        when(col("was_there").isNull(), "inserted")
        .when(col("is_there").isNull(), "deleted")
        .otherwise("kept")
    )
    return old.join(new, join_keys, "full").select(
        *join_keys, action.alias("merge_action")
    )


def _select_rows_to_upsert(
    table: KeyedTable,
    candidates: DataFrame,
    incoming: DataFrame,
    version_cols: Sequence[str],
    supersedes: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the candidates whose id is new or whose version supersedes the stored row's."""
    if not table.version():
        return candidates.withColumn(_WAS_STORED_COLUMN, lit(False))
    stored = (
        table.entries(of=incoming)
        .select("id", struct(*version_cols).alias("_stored"))
        .distinct()
    )
    joined = null_safe_join(candidates, stored, ["id"], "left")
    was_stored = col("_stored").isNotNull()
    upserts = joined.filter(
        ~was_stored | supersedes(struct(*version_cols), col("_stored"))
    )
    return upserts.withColumn(_WAS_STORED_COLUMN, was_stored).drop("_stored")
