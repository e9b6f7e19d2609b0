"""Recover postings from the partial results of failed fetches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from skillsift.operators import fetches
from skillsift.operators.dedup import first_sightings, drop_missing_ids
from skillsift.operators.postings import unnest_records
from skillsift.schema import BATCH_KEY
from skillsift.workspace import materialise


def recover_postings(pages: DataFrame, out_dir: str) -> DataFrame:
    """Write the new tables ``failures.parquet`` and ``rescued.parquet``, and return the latter.

    The first records the ``failure`` of every incomplete fetch. The second holds the first full
    ``posting`` and its lineage for each id that appears only in those fetches.
    """
    batch_key = list(BATCH_KEY)
    outcomes = materialise(
        fetches.compute_fetch_outcomes(fetches.summarise_pages(pages))
    )
    failures = fetches.get_failed_fetches(outcomes)
    failures.write.parquet(f"{out_dir}/failures.parquet")
    fetches.warn_about_failures(outcomes)

    stop_pages = outcomes.filter(col("outcome") == fetches.COMPLETE).select(
        *batch_key, "stop_page"
    )
    ids = pages.select(*batch_key, "page", col("results.id").alias("ids")).join(
        stop_pages, batch_key
    )
    saved_ids = ids.filter(col("page") <= col("stop_page")).select(
        explode("ids").alias("id")
    )

    failed_fetch_pages = pages.filter(col("error_text").isNull()).join(
        failures, batch_key
    )
    unsaved_postings = unnest_records(
        failed_fetch_pages, [*batch_key, "page", "failure"], "results"
    )
    candidates = drop_missing_ids(unsaved_postings.withColumn("id", col("posting.id")))
    recovered = first_sightings(candidates, [*batch_key, "page", "pos"]).join(
        saved_ids.distinct(), "id", "anti"
    )
    recovered.write.parquet(f"{out_dir}/rescued.parquet")
    return pages.sparkSession.read.schema(recovered.schema).parquet(
        f"{out_dir}/rescued.parquet"
    )
