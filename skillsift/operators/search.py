"""Match jobs against saved searches, each with a title phrase and four optional filters."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    desc_nulls_last,
    explode,
    floor,
    lit,
    lower,
    struct,
    when,
)

from skillsift import defaults
from skillsift.functions import predicates
from skillsift.operators.matching import TermMatcher
from skillsift.operators.ordering import SlicedWindow, top_per_group
from skillsift.workspace import materialise

_FILTER_COUNT_COLUMNS = (
    "n_keyword",
    "n_country",
    "n_recent",
    "n_workplace",
    "n_commitment",
    "n_hits",
)
# Spark's default threshold for applying a window group limit before the shuffle.
_MAX_EARLY_LIMIT = 1000


def build_default_searches(phrases: DataFrame) -> DataFrame:
    """Build one search per distinct ``phrase`` with the default filters."""
    filters = {
        "country": lit(defaults.COUNTRY),
        "past_days": lit(defaults.LOOK_BACK_DAYS),
        "workplace_types": lit(list(defaults.WORKPLACE_TYPES)),
        "commitment_types": lit(list(defaults.COMMITMENT_TYPES)),
    }
    return phrases.select("phrase").distinct().withColumns(filters)


def find_search_hits(jobs: DataFrame, searches: DataFrame, as_of: Column) -> DataFrame:
    """Return one row per matching (search, job) pair, with the columns of both.

    Each title is scanned once for all phrases, then joined to the searches on the matched phrases
    to avoid a cross join. Look-back windows end on ``as_of``. Supports streaming ``jobs``.
    """
    matcher = _build_phrase_matcher(searches)
    matches = matcher.explode(jobs, col("title"), "_phrase")
    lookup = searches.withColumn("_phrase", lower("phrase"))
    candidates = matches.join(
        broadcast(lookup) if matcher.is_small else lookup, "_phrase"
    )
    return candidates.filter(_passes_filters(as_of)).drop("_phrase")


def rank_hits(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``pos``, the 0-based rank within each search: newest first, then by id, nulls last."""
    window = SlicedWindow(keys, _newest_first())
    return window.position(window.slice(hits), "pos").select(*hits.columns, "pos")


def paginate(hits: DataFrame, page_size: int = defaults.PAGE_SIZE) -> DataFrame:
    """Assign 0-based page numbers to hits, limiting each search to its ``max_pages``."""
    projected = hits.select("search_id", "max_pages", "id", "posted_date")
    ranked = rank_hits(
        _prune_hits_beyond_page_limit(projected, page_size), ["search_id"]
    )
    paged = ranked.withColumn("page", floor(col("pos") / page_size).cast("int"))
    within_page_limit = col("max_pages").isNull() | (col("page") < col("max_pages"))
    return paged.filter(within_page_limit).select(
        "search_id", "page", "pos", "id", "posted_date"
    )


def count_filter_matches(
    jobs: DataFrame, searches: DataFrame, as_of: Column
) -> DataFrame:
    """Count the jobs matching each search's five conditions, individually and combined.

    Jobs are pre-aggregated by the few columns that the conditions use. Each condition is then
    evaluated against those counts with an equi-join or a running total.
    """
    tagged = _build_phrase_matcher(searches).tag(jobs, col("title"), "phrases")
    facets = [
        "phrases",
        "workplace_countries",
        "posted_date",
        "workplace_type",
        "commitment",
    ]
    facet_counts = materialise(tagged.groupBy(*facets).agg(count("*").alias("n")))
    n_jobs = facet_counts.agg(coalesce(F.sum("n"), lit(0))).scalar()

    def count_all_if_unset(filter_col: str) -> Column:
        return when(col(filter_col).isNull(), col("n_jobs"))

    unfiltered_counts = searches.withColumn("n_jobs", n_jobs).select(
        "search_id",
        "n_jobs",
        count_all_if_unset("country").alias("n_country"),
        count_all_if_unset("past_days").alias("n_recent"),
        count_all_if_unset("workplace_types").alias("n_workplace"),
        count_all_if_unset("commitment_types").alias("n_commitment"),
    )
    overlap_filters = {
        "n_country": (col("workplace_countries"), array("country")),
        "n_workplace": (array("workplace_type"), col("workplace_types")),
        "n_commitment": (col("commitment"), col("commitment_types")),
    }
    partial_counts = [
        unfiltered_counts,
        _count_phrase_matches(facet_counts, searches, as_of),
        _count_look_back_matches(facet_counts, searches, as_of),
        *(
            _count_overlap_matches(facet_counts, searches, name, *arrays)
            for name, arrays in overlap_filters.items()
        ),
    ]
    counts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_counts
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("n_jobs", *_FILTER_COUNT_COLUMNS)
    ]
    return counts.groupBy("search_id").agg(*totals)


def _prune_hits_beyond_page_limit(hits: DataFrame, page_size: int) -> DataFrame:
    """Cap searches with a small page limit at ``_MAX_EARLY_LIMIT`` hits, pruning before the shuffle.

    Other searches keep all their hits, because each hit is assigned to its own group.
    """
    has_few_pages = col("max_pages") <= _MAX_EARLY_LIMIT // page_size
    singleton_key = when(has_few_pages, None).otherwise(struct("id"))
    keyed_hits = hits.withColumn("alone", singleton_key)
    keys = ["search_id", "alone"]
    top_hits = top_per_group(
        keyed_hits, keys, _newest_first(), _MAX_EARLY_LIMIT, "rank"
    )
    return top_hits.select(hits.columns)


def _newest_first() -> list[Column]:
    return [desc_nulls_last("posted_date"), asc_nulls_last("id")]


def _build_phrase_matcher(searches: DataFrame) -> TermMatcher:
    return TermMatcher(searches.select(lower("phrase")), whole_words=False)


def _passes_filters(as_of: Column) -> Column:
    checks = {
        "country": predicates.in_country(col("workplace_countries"), col("country")),
        "past_days": predicates.is_recent(col("posted_date"), as_of, col("past_days")),
        "workplace_types": predicates.has_workplace_type(
            col("workplace_type"), col("workplace_types")
        ),
        "commitment_types": predicates.has_commitment(
            col("commitment"), col("commitment_types")
        ),
    }
    return reduce(
        and_, (col(filter_col).isNull() | check for filter_col, check in checks.items())
    )


def _count_phrase_matches(
    facet_counts: DataFrame, searches: DataFrame, as_of: Column
) -> DataFrame:
    phrase_counts = facet_counts.withColumn("found", explode("phrases"))
    return phrase_counts.join(searches, col("found") == lower("phrase")).select(
        "search_id",
        col("n").alias("n_keyword"),
        when(_passes_filters(as_of), col("n")).alias("n_hits"),
    )


def _count_overlap_matches(
    facet_counts: DataFrame,
    searches: DataFrame,
    output_col: str,
    job_values: Column,
    allowed: Column,
) -> DataFrame:
    """Count jobs per distinct ``job_values`` array that overlaps a search's ``allowed`` array."""
    array_counts = facet_counts.groupBy(job_values.alias("held")).agg(
        F.sum("n").alias(output_col)
    )
    filter_values = searches.select("search_id", explode(allowed).alias("value"))
    matches = array_counts.withColumn("value", explode("held")).join(
        filter_values, "value"
    )
    return matches.select("search_id", "held", output_col).distinct().drop("held")


def _count_look_back_matches(
    facet_counts: DataFrame, searches: DataFrame, as_of: Column
) -> DataFrame:
    """Count the jobs in each search's look-back window with a running total over age in days."""
    age_counts = facet_counts.groupBy(datediff(as_of, "posted_date").alias("age")).agg(
        F.sum("n").alias("n")
    )
    look_backs = searches.select(col("past_days").alias("age")).distinct()
    daily_counts = age_counts.join(look_backs, "age", "full").filter(col("age") >= 0)
    cumulative = daily_counts.select(
        "age", F.sum("n").over(Window.orderBy("age")).alias("n_recent")
    )
    return searches.join(cumulative, col("past_days") == col("age")).select(
        "search_id", "n_recent"
    )
