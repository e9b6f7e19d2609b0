"""Derive fetch outcomes from a log of result pages. A fetch is one search query in one run.

A fetch paginates from page 0 and stops at the first page that is missing, failed or not full. It
is complete only in the last case. Any later pages are ignored.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
)

from skillsift.defaults import PAGE_SIZE, RUN_TARGET
from skillsift.schema import BATCH_KEY

COMPLETE = "complete"
ERROR = "error"
MISSING_PAGE = "missing_page"

_MAX_LOGGED_FAILURES = 10

log = logging.getLogger(__name__)


def summarise_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's postings with their count, ``n_results``."""
    n_results = coalesce(array_size("results.id"), lit(0))
    return pages.select(*BATCH_KEY, "page", "error_text", n_results.alias("n_results"))


def compute_fetch_outcomes(
    summaries: DataFrame, page_size: int = PAGE_SIZE, max_pages: int | None = None
) -> DataFrame:
    """Return the ``outcome``, ``stop_page``, ``error_text`` and ``n_results`` of each fetch.

    ``n_results`` counts the postings received up to the stop page. With ``max_pages``, a fetch is
    also complete after that many pages. Duplicate log entries for a page count once.

    Each page is exploded into three expected page numbers: 0, itself and the next page. A gap is
    then an expected page with no log row, so the stop page is a simple minimum and no task has to
    scan a whole fetch in order.
    """
    if max_pages is not None and max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    page = col("page")
    is_logged_page = col("wanted") == col("page")
    page_numbers = array(lit(0), page, page.cast("long") + 1)
    exploded = summaries.withColumn("wanted", explode(page_numbers))
    expected_pages = exploded.groupBy(*BATCH_KEY, "wanted").agg(
        F.max(when(is_logged_page, col("n_results"))).alias("n_on_page"),
        F.max(when(is_logged_page, col("error_text"))).alias("error_text"),
    )
    is_last_page = col("n_on_page") < page_size
    if max_pages is not None:
        is_last_page |= col("wanted") >= max_pages - 1
    outcome = (
        when(col("n_on_page").isNull(), MISSING_PAGE)
        .when(col("error_text").isNotNull(), ERROR)
        .when(is_last_page, COMPLETE)
    )
    stop_record = struct("wanted", outcome.alias("outcome"), "error_text", "n_on_page")
    # Pages before the stop page are full, so their result count follows from the page count. The
    # surplus list corrects for pages that exceed the service's page size, and is normally empty.
    surplus = struct("wanted", (col("n_on_page") - page_size).alias("n"))
    fetches = expected_pages.groupBy(*BATCH_KEY).agg(
        F.min(when(outcome.isNotNull(), stop_record)).alias("stop"),
        collect_list(when(col("n_on_page") > page_size, surplus)).alias("surpluses"),
    )
    stop_page = col("stop.wanted")
    n_before_stop = aggregate(
        F.filter("surpluses", lambda x: x["wanted"] < stop_page),
        stop_page * page_size,
        lambda acc, x: acc + x["n"],
    )
    n_on_stop_page = when(
        col("stop.outcome") == COMPLETE, col("stop.n_on_page")
    ).otherwise(0)
    return fetches.select(
        *BATCH_KEY,
        "stop.outcome",
        stop_page.cast("int").alias("stop_page"),
        "stop.error_text",
        (n_before_stop + n_on_stop_page).alias("n_results"),
    )


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Return incomplete fetches with the failure reason and the page to resume from."""
    failed = compute_fetch_outcomes(summarise_pages(pages)).filter(
        ~_has_outcome(COMPLETE)
    )
    return failed.select(
        *BATCH_KEY,
        col("outcome").alias("reason"),
        col("stop_page").alias("resume_page"),
        "error_text",
        col("n_results").alias("n_discarded"),
    )


def get_failed_fetches(outcomes: DataFrame) -> DataFrame:
    """Return incomplete fetches, with the error text or 'missing_page' as ``failure``."""
    failure = coalesce("error_text", "outcome").alias("failure")
    return outcomes.filter(~_has_outcome(COMPLETE)).select(*BATCH_KEY, failure)


def warn_about_failures(outcomes: DataFrame) -> None:
    """Log the number of failed fetches and the reasons for the most recent ones."""
    failed = get_failed_fetches(outcomes)
    if latest := failed.orderBy(desc("fetched_at"), "query").take(_MAX_LOGGED_FAILURES):
        reasons = "; ".join(
            f"{row.query!r} in {row.fetched_at}: {row.failure}" for row in latest
        )
        log.warning(
            "%d phrases failed and were not saved. Latest: %s", failed.count(), reasons
        )


def summarise_run_progress(outcomes: DataFrame, target: int = RUN_TARGET) -> DataFrame:
    """Count each run's fetches by outcome and flag runs with fewer than ``target`` postings.

    Only postings from complete fetches count towards the target.
    """
    runs = outcomes.groupBy("fetched_at").agg(
        count_if(_has_outcome(COMPLETE)).alias("n_complete"),
        count_if(_has_outcome(ERROR)).alias("n_failed"),
        count_if(_has_outcome(MISSING_PAGE)).alias("n_waiting"),
        F.sum(when(_has_outcome(COMPLETE), col("n_results")).otherwise(0)).alias(
            "n_postings"
        ),
    )
    return runs.withColumn("below_target", col("n_postings") < target)


def _has_outcome(outcome: str) -> Column:
    return col("outcome") == outcome
