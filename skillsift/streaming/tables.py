"""Streams that incrementally maintain the jobs and job_skills tables, matching a full rebuild."""

from pyspark.sql import DataFrame

from skillsift.jobs.merge import (
    merge_first_sightings,
    merge_first_skills,
    select_skill_inputs,
)
from skillsift.operators.postings import unnest
from skillsift.operators.taxonomy import Taxonomy
from skillsift.schema import FILE_SORT_COLUMNS
from skillsift.sources.keyed_table import KeyedTable
from skillsift.streaming.runner import LiveTable, start_table_stream


def live_jobs(batches: DataFrame, path: str, interval: str | None = None) -> LiveTable:
    """Maintain the jobs table from a stream of raw files, which may arrive out of order.

    Unreadable files yield no postings and have no effect. The table records the source of each
    job, so the stream itself is stateless.
    """
    table = KeyedTable(batches.sparkSession, path, ["id"])

    def merge_batch(new_sightings: DataFrame, label: str) -> None:
        merge_first_sightings(table, new_sightings, FILE_SORT_COLUMNS, label=label)

    return start_table_stream(
        table, unnest(batches, ["file_path"]), merge_batch, interval
    )


def live_job_skills(
    sightings: DataFrame, taxonomy: Taxonomy, path: str, interval: str | None = None
) -> LiveTable:
    """Maintain the job_skills table from a stream of flattened postings.

    Each row records its source sighting. If a late-arriving sighting predates the stored one, the
    rows for that id are replaced; other repeat sightings write nothing.
    """
    table = KeyedTable(sightings.sparkSession, path, ["id"])

    def merge_batch(new_sightings: DataFrame, label: str) -> None:
        merge_first_skills(table, new_sightings, taxonomy, label)

    return start_table_stream(
        table, select_skill_inputs(sightings), merge_batch, interval
    )
