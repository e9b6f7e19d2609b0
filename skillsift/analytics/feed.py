"""Raw feed statistics for tuning the collector's configuration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from skillsift.defaults import PAGE_SIZE
from skillsift.functions.lists import explode_with_total
from skillsift.functions.stamps import fetch_day
from skillsift.functions.text import folded_set
from skillsift.operators.cooccurrence import (
    count_cooccurrences,
    jaccard,
    get_pairs_with_totals,
)
from skillsift.operators.dedup import drop_missing_ids
from skillsift.operators.ordering import SlicedWindow
from skillsift.schema import FEED_SORT_COLUMNS
from skillsift.workspace import materialise

# 2 ** 15 registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def estimate_distinct_counts(sightings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids and companies by (phrase, month), phrase and overall.

    Each row updates one HyperLogLog sketch per metric; totals are computed by merging sketches.
    """

    def build_sketch(column: str) -> Column:
        # Hash values first because sketches ignore empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, _HLL_LG_CONFIG_K).alias(column)

    month = trunc(fetch_day(), "month").alias("fetch_month")
    sketches = sightings.groupBy("query", month).agg(
        count("*").alias("n_rows"), build_sketch("id"), build_sketch("company_name")
    )
    agg_exprs = [
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("id", True)).alias("approx_ids"),
        hll_sketch_estimate(hll_union_agg("company_name", True)).alias(
            "approx_companies"
        ),
    ]
    grouping_sets = [("query", "fetch_month"), ("query",)]
    by_phrase = sketches.groupingSets(grouping_sets, "query", "fetch_month").agg(
        *agg_exprs
    )
    return by_phrase.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def find_frequent_tools(sightings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return tools listed in at least ``min_share`` of all rows, with ``n_rows`` and ``n_total``.

    Counts are exact: map-side aggregation yields one count per tool, which shuffles no more data
    than a frequent-items sketch would.
    """
    tool_or_total = explode_with_total(folded_set("technical_tools"))
    counts = materialise(
        sightings.select(tool_or_total.alias("tool")).groupBy("tool").count()
    )
    n_total = counts.agg(F.max("count")).scalar()
    tools = counts.dropna().select(
        "tool", col("count").alias("n_rows"), n_total.alias("n_total")
    )
    return tools.filter(col("n_rows") / col("n_total") >= min_share)


def compute_phrase_overlap(sightings: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of results for each pair of search phrases that share an id.

    Each id is reduced to its set of phrases before the shuffle, regardless of how often it occurs.
    """
    phrases = (
        drop_missing_ids(sightings)
        .groupBy("id")
        .agg(collect_set("query").alias("queries"))
    )
    pairs = get_pairs_with_totals(count_cooccurrences(phrases, "queries"))
    return pairs.select(
        col("a").alias("query_a"),
        col("b").alias("query_b"),
        "n_a",
        "n_b",
        col("n_both").alias("n_shared"),
        jaccard().alias("jaccard"),
    )


def compute_page_yield(sightings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Count postings per phrase and result page, and those never seen on an earlier page.

    ``share_found`` is the fraction of the phrase's postings found if pagination stops at this page.
    """
    page = floor(col("pos") / page_size).cast("int").alias("page")
    valid_sightings = drop_missing_ids(sightings).select("id", *FEED_SORT_COLUMNS)
    page_counts = (
        valid_sightings.distinct()
        .groupBy("query", page)
        .agg(count("*").alias("n_postings"))
    )
    min_positions = valid_sightings.groupBy("query", "id").agg(
        F.min("pos").alias("pos")
    )
    new_counts = min_positions.groupBy("query", page).agg(count("*").alias("n_new"))
    pages = page_counts.join(new_counts, ["query", "page"], "left").fillna(0)

    window = SlicedWindow(["query"], ["page"])
    n_new = col("n_new")
    totals = window.total(
        window.total_before(window.slice(pages), n_new, "earlier"), n_new, "all"
    )
    share = try_divide(col("earlier") + n_new, "all")
    return totals.select(*pages.columns, share.alias("share_found"))


def compute_arrival_delays(sightings: DataFrame) -> DataFrame:
    """Compute the row count and cumulative share by ``days_late`` (fetch day to arrival)."""
    days_late = datediff(col("arrived_at").cast("date"), fetch_day()).alias("days_late")
    delays = sightings.groupBy(days_late).agg(count("*").alias("n_rows"))
    n_arrived = F.sum("n_rows").over(Window.orderBy("days_late"))
    n_total = F.sum("n_rows").over(Window.partitionBy())
    return delays.withColumn("share_arrived", n_arrived / n_total)
