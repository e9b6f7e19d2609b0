"""Jobs that write to the raw folder from result pages, searches and oversized batches."""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    struct,
    to_timestamp_ntz,
    try_element_at,
)

from skillsift.analytics.quality import warn_about_small_runs
from skillsift.defaults import PAGE_SIZE, PHRASES, RUN_TARGET
from skillsift.functions.lists import chunk_array
from skillsift.functions.stamps import (
    batch_label,
    fetch_day,
    parse_chunk_number,
    run_stamp,
)
from skillsift.jobs.rebuild import JobTables, jobs_from_batches
from skillsift.operators import fetches
from skillsift.operators.cleaning import standardise
from skillsift.operators.dedup import first_sightings, latest_sightings
from skillsift.operators.postings import flatten
from skillsift.operators.search import (
    build_default_searches,
    rank_hits,
    find_search_hits,
)
from skillsift.operators.taxonomy import Taxonomy
from skillsift.schema import BATCH_KEY, FEED_SORT_COLUMNS, POSTING_COLUMNS
from skillsift.sources.raw_folder import read_batches, write_batches
from skillsift.workspace import materialise

_POSTINGS_PER_PART = 200


def collect_batches(
    pages: DataFrame,
    raw_dir: str,
    max_pages: int | None = None,
    pages_per_file: int | None = None,
) -> int:
    """Write each complete fetch in a log of result pages as a batch and return the file count.

    Each batch is a single file, unless ``pages_per_file`` splits it into numbered files.
    A fetch with no hits produces an empty batch. Failed fetches are skipped without affecting the
    others, and a run below its target only logs a warning.
    """
    summaries = fetches.summarise_pages(pages)
    outcomes = materialise(
        fetches.compute_fetch_outcomes(summaries, max_pages=max_pages)
    )
    fetches.warn_about_failures(outcomes)
    warn_about_small_runs(fetches.summarise_run_progress(outcomes))
    stop_pages = outcomes.filter(col("outcome") == fetches.COMPLETE).select(
        *BATCH_KEY, "stop_page"
    )
    valid_pages = pages.join(stop_pages, list(BATCH_KEY)).filter(
        col("page") <= col("stop_page")
    )
    # An empty last page must not create an extra file.
    chunks = valid_pages.filter(
        (col("page") == 0) | (array_size("results") > 0)
    ).select(
        *BATCH_KEY,
        _chunk_number_for_position("page", pages_per_file),
        col("page").alias("chunk_no"),
        col("results").alias("jobs"),
    )
    return write_batches(chunks, raw_dir, _POSTINGS_PER_PART // PAGE_SIZE)


def collect_and_rebuild(
    pages: DataFrame,
    raw_dir: str,
    out_dir: str,
    taxonomy: Taxonomy,
    run_date: date | None = None,
) -> JobTables:
    """Save the complete fetches to the raw folder, then rebuild both tables from that folder."""
    spark = pages.sparkSession
    collect_batches(pages, raw_dir)
    batches = read_batches(spark, raw_dir, allow_empty=True)
    tables = JobTables(spark, out_dir)
    # File names replace spaces with underscores, so they sort differently from their phrases.
    jobs = jobs_from_batches(batches, run_date, file_order=[*BATCH_KEY, "file_path"])
    tables.write(jobs, taxonomy)
    return tables


def export_searches(
    postings: DataFrame,
    searches: DataFrame,
    raw_dir: str,
    started_at: datetime,
    piece_size: int | None = None,
    choose: Callable[[DataFrame], DataFrame] = first_sightings,
) -> int:
    """Run searches with distinct phrases over a feed of nested postings, and save their hits.

    ``choose`` deduplicates the feed by id before searching. Each phrase's hits are written newest
    first as a batch timestamped ``started_at``, in a single file unless split by ``piece_size``.
    Returns the number of files written, and warns if the run is below its target.

    Deduplication and ranking use only a few narrow columns. Full postings are read once and
    filtered by the searches before the join.
    """
    run_timestamp = lit(run_stamp(started_at))

    def find_hits(sightings: DataFrame) -> DataFrame:
        return find_search_hits(
            standardise(sightings), searches, fetch_day(run_timestamp)
        )

    records = postings.withColumns(
        {
            "sighting": struct(*FEED_SORT_COLUMNS),
            "jobs": array(struct(*POSTING_COLUMNS)),
        }
    )
    deduped_hits = find_hits(choose(flatten(records, [*FEED_SORT_COLUMNS, "sighting"])))
    ranked_hits = rank_hits(
        deduped_hits.select("phrase", "posted_date", "id", "sighting"), ["phrase"]
    )
    payloads = find_hits(flatten(records, ["sighting", "jobs"]))
    hit_chunks = ranked_hits.join(payloads, ["phrase", "sighting"]).select(
        "phrase",
        _chunk_number_for_position("pos", piece_size),
        col("pos").alias("chunk_no"),
        "jobs",
    )
    placeholders = searches.select(
        "phrase", lit(0).alias("piece_no"), lit(0).alias("chunk_no")
    )
    chunks = hit_chunks.unionByName(placeholders, allowMissingColumns=True)
    keyed_chunks = chunks.withColumns(
        {"query": col("phrase"), "fetched_at": run_timestamp}
    )
    n_files = write_batches(keyed_chunks, raw_dir, _POSTINGS_PER_PART)

    run_summary = ranked_hits.agg(
        run_timestamp.alias("fetched_at"), count("*").alias("n_postings")
    )
    warn_about_small_runs(
        run_summary.withColumn("below_target", col("n_postings") < RUN_TARGET)
    )
    return n_files


def run_search(
    postings: DataFrame,
    raw_dir: str,
    started_at: datetime,
    phrases: Sequence[str] = PHRASES,
) -> int:
    """Add one run of ``phrases`` with default filters to a raw folder and return the file count.

    Searches the latest version of each posting that arrived before ``started_at``.
    """
    spark = postings.sparkSession
    phrases_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(phrases))).alias("phrase")
    )
    cutoff = to_timestamp_ntz(lit(run_stamp(started_at)), lit("yyyyMMdd_HHmmss"))
    snapshot = postings.filter(col("arrived_at") < cutoff)
    searches = build_default_searches(phrases_df)
    return export_searches(
        snapshot, searches, raw_dir, started_at, choose=latest_sightings
    )


def split_batches(batches: DataFrame, raw_dir: str, piece_size: int | None) -> int:
    """Write batches with at most ``piece_size`` postings per file, if set; return the file count.

    Batches are split before the shuffle, so a large batch is distributed across the cluster.
    """
    if piece_size is not None and piece_size < 1:
        raise ValueError("piece_size must be at least 1")
    chunked_jobs = chunk_array(col("jobs"), piece_size) if piece_size else array("jobs")
    chunks = batches.select(
        *BATCH_KEY, posexplode(chunked_jobs).alias("piece_no", "jobs")
    )
    return write_batches(chunks.withColumn("chunk_no", lit(0)), raw_dir)


def describe_chunks(files: DataFrame) -> DataFrame:
    """Return each saved file's batch key, ``piece_no``, result count, and first and last id."""
    return files.select(
        *BATCH_KEY,
        parse_chunk_number().alias("piece_no"),
        "total_results",
        try_element_at("jobs.id", lit(1)).alias("first_id"),
        try_element_at("jobs.id", lit(-1)).alias("last_id"),
    )


def describe_batches(files: DataFrame, target: int = RUN_TARGET) -> DataFrame:
    """Return each batch's result count, first and last id, and whether its run is below target."""
    chunks = describe_chunks(files)
    batches = chunks.groupBy(*BATCH_KEY, batch_label().alias("label")).agg(
        F.sum("total_results").alias("total_results"),
        min_by("first_id", "piece_no").alias("first_id"),
        max_by("last_id", "piece_no").alias("last_id"),
    )
    run_total = F.sum("total_results").over(Window.partitionBy("fetched_at"))
    return batches.withColumns(
        {"run_total": run_total, "below_target": run_total < target}
    )


def list_saved_hits(files: DataFrame, piece_size: int | None = None) -> DataFrame:
    """List the ids in exported batches with their ``pos``; an empty batch gives one null-id row."""
    chunks = materialise(
        _extract_posting_ids(files).withColumn("piece_no", parse_chunk_number())
    )
    batch_sizes = materialise(
        chunks.groupBy(*BATCH_KEY).agg(F.sum(size("ids")).alias("total_results"))
    )
    chunks_with_totals = chunks.drop("total_results").join(batch_sizes, list(BATCH_KEY))
    hits = chunks_with_totals.select("*", posexplode_outer("ids").alias("place", "id"))
    pos = (col("piece_no") * (piece_size or 0) + col("first_pos") + col("place")).alias(
        "pos"
    )
    return hits.select(
        "query", batch_label().alias("label"), "total_results", pos, "id"
    )


def describe_runs(files: DataFrame, target: int = RUN_TARGET) -> DataFrame:
    """Count each file's hits and those not seen in earlier runs, and flag runs below target."""
    ids_by_file = materialise(_extract_posting_ids(files))
    hits = ids_by_file.select("file_path", "fetched_at", explode("ids").alias("id"))
    first_seen = hits.groupBy("id").agg(F.min("fetched_at").alias("fetched_at"))
    new_hit_counts = (
        hits.join(first_seen, ["id", "fetched_at"]).groupBy("file_path").count()
    )
    run_total = F.sum("total_results").over(Window.partitionBy("fetched_at"))
    return (
        ids_by_file.filter(col("first_pos") == 0)
        .join(new_hit_counts, "file_path", "left")
        .select(
            col("fetched_at").alias("run_stamp"),
            col("query").alias("phrase"),
            col("file_path").alias("file_name"),
            "total_results",
            coalesce("count", lit(0)).alias("n_new"),
            (run_total < target).alias("below_target"),
        )
    )


def _extract_posting_ids(files: DataFrame) -> DataFrame:
    """Replace ``jobs`` with its ``ids`` and their start offset ``first_pos`` (0 for whole files)."""
    first_pos = col("first_pos") if "first_pos" in files.columns else lit(0)
    return files.withColumns({"ids": col("jobs.id"), "first_pos": first_pos}).drop(
        "jobs"
    )


def _chunk_number_for_position(position_col: str, piece_size: int | None) -> Column:
    return (floor(col(position_col) / piece_size) if piece_size else lit(0)).alias(
        "piece_no"
    )
