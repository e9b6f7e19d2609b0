"""Top-k similar jobs at other companies, ranked by the Jaccard similarity of their tools.

Nearly a third of all jobs list SQL, so a self-join on tool is infeasible. Tool lists are
deduplicated and then matched with one of two exact strategies.

Short lists are matched on shared subsets. Each list is exploded into every subset large enough to
reach the threshold, and within a subset the shortest lists are the best matches for all members.
This needs no pairwise comparison, so it is linear in the number of lists.

Long lists have too many subsets and use prefix filtering instead (Chaudhuri, Ganti and Kaushik,
2006): two lists that reach the threshold must share a tool in their rarest-first prefixes, so both
land in that tool's bucket. Within a bucket, every long list is compared with all other lists. This
is quadratic, so large buckets are split into tiles that run in separate tasks.

A shortlist of 2k candidates with at most k per company is enough to recommend k jobs: excluding any
one company still leaves k candidates at least as good as any job outside the shortlist.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from skillsift.functions.text import folded_set
from skillsift.operators.ordering import top_per_group
from skillsift.workspace import materialise, repartition_for_parallelism

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_SCHEMA = "list BIGINT, other BIGINT, company BIGINT, similarity DOUBLE"
_TILE_KEYS = ["bucket", "low", "high"]
# Partitioning and batching settings; they do not affect the computed similarities.
_SUBSETS_PER_LIST = 1000
_MAX_SHORT_LIST_LENGTH = 31
_COMMON_SHARE = 1 / 32
_LISTS_PER_BUCKET = 128
_ROWS_PER_STEP = 128
_TOOLS_PER_STEP = 1024


def find_similar_jobs(
    jobs: DataFrame, k: int = 5, threshold: float = 0.6, block: int = 4096
) -> DataFrame:
    """Return up to ``k`` matches per job, with ``similar_id``, ``match_rank`` and ``similarity``.

    Both the top-k search and the similarities are exact. Each task compares roughly ``block`` by
    ``block`` lists at a time.
    """
    tool_hashes = sort_array(
        transform(folded_set("technical_tools"), lambda tool: xxhash64(tool))
    )
    hashed_jobs = jobs.dropna(subset=["id", "company_name"]).select(
        "id", xxhash64("company_name").alias("company"), tool_hashes.alias("tools")
    )
    profiles = materialise(hashed_jobs.withColumn("list", xxhash64("tools")))
    profiles = profiles.where(F.size("tools") > 0)

    # A list used by several companies is a valid match for any job, so it gets its own company key.
    company_key = when(
        F.min("company") == F.max("company"), F.min("company")
    ).otherwise(col("list"))
    tool_lists = materialise(
        profiles.groupBy("list", "tools").agg(company_key.alias("company"))
    )
    pairs = materialise(_find_similar_lists(tool_lists, k, threshold, block))

    jobs_per_list = _select_top_candidates(profiles, ["id"], k).select(
        "list", "company", "id"
    )
    candidates = pairs.join(
        materialise(jobs_per_list.toDF("other", "company", "similar_id")), "other"
    )
    rank_order = [desc("similarity"), "similar_id"]
    # Each list has few candidates at this point, so both rankings can share one shuffle.
    shortlists = _select_top_candidates(
        repartition_for_parallelism(candidates, "list"), rank_order, k
    )
    top_candidates = materialise(shortlists.withColumnRenamed("company", "theirs"))
    eligible = profiles.join(top_candidates, "list").where(
        col("company") != col("theirs")
    )
    top_matches = top_per_group(eligible, ["id"], rank_order, k, "match_rank")
    return top_matches.select("id", "similar_id", "match_rank", "similarity")


def _select_top_candidates(
    df: DataFrame, order: list[Column | str], k: int
) -> DataFrame:
    per_company = top_per_group(df, ["list", "company"], order, k, "_rank")
    return top_per_group(per_company, ["list"], order, 2 * k, "_rank").drop("_rank")


def _find_similar_lists(
    tool_lists: DataFrame, k: int, threshold: float, block: int
) -> DataFrame:
    """Pair each ``list`` with itself and its top ``other`` lists, scored by ``similarity``."""
    omission_masks = _build_omission_masks(threshold)
    is_long = F.size("tools") > len(omission_masks)
    matches = _match_by_subsets(
        tool_lists.where(~is_long), omission_masks, k, threshold
    )
    min_long_size = tool_lists.where(is_long).agg(F.min(F.size("tools"))).first()[0]
    if min_long_size is not None:
        size_filtered = tool_lists.where(F.size("tools") / min_long_size >= threshold)
        matches = matches.union(
            _match_in_tiles(size_filtered, is_long, k, threshold, block)
        )
    pairs = repartition_for_parallelism(matches, "list").groupBy(
        "list", "other", "company"
    )
    scored = pairs.agg(F.max("similarity").alias("similarity"))
    top_matches = _select_top_candidates(scored, [desc("similarity"), "other"], k).drop(
        "company"
    )
    return top_matches.union(tool_lists.select("list", "list", lit(1.0)))


def _build_omission_masks(threshold: float) -> list[list[int]]:
    """Return bitmasks of the tools a match may omit, for each short list size starting at 1."""
    masks_by_size = []
    for size in range(1, _MAX_SHORT_LIST_LENGTH + 1):
        omit_counts = [
            n for n in range(size + 1) if n == 0 or (size - n) / size >= threshold
        ]
        if sum(comb(size, n) for n in omit_counts) > _SUBSETS_PER_LIST:
            break
        bits = [1 << pos for pos in range(size)]
        masks_by_size.append(
            [sum(combo) for n in omit_counts for combo in combinations(bits, n)]
        )
    return masks_by_size


def _match_by_subsets(
    tool_lists: DataFrame, omission_masks: list[list[int]], k: int, threshold: float
) -> DataFrame:
    """Pair each ``list`` with the top candidates for each of its subsets.

    Scores treat the subset as the full intersection, so they are lower bounds. A list shortlisted
    for a subset is also shortlisted for its larger subsets, which have fewer candidates. The
    maximum ``similarity`` returned for a pair is therefore exact.
    """
    masks_sql = ", ".join(
        f"array({', '.join(map(str, masks))})" for masks in omission_masks
    )
    omitted = explode(get(expr(f"array({masks_sql})"), F.size("tools") - 1)).alias(
        "omitted"
    )
    subset_tools = (
        when(getbit("omitted", lit(pos)) == 0, get("tools", pos))
        for pos in range(len(omission_masks))
    )
    subset_hash = reduce(
        lambda acc, x: acc.bitwiseXOR(x), map(zeroifnull, subset_tools)
    )
    members = (
        repartition_for_parallelism(tool_lists, "list")
        .select("*", omitted)
        .select(
            "list",
            "company",
            F.size("tools").alias("size"),
            (F.size("tools") - bit_count("omitted")).alias("n_shared"),
            subset_hash.alias("subset"),
        )
    )
    company_window = Window.partitionBy("subset", "company").orderBy("size", "list")
    subset_window = Window.partitionBy("subset").orderBy(
        desc("is_offered"), "size", "list"
    )
    full_window = subset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_shortlisted = col("is_offered") & (col("place") <= 2 * k)
    shortlist = collect_list(when(is_shortlisted, struct("list", "company", "size")))
    candidates = (
        repartition_for_parallelism(members, "subset")
        .withColumn("is_offered", row_number().over(company_window) <= k)
        .withColumn("place", row_number().over(subset_window))
        .withColumn("shortlist", shortlist.over(full_window))
        .withColumn("offer", explode("shortlist"))
    )
    similarity = col("n_shared") / (col("size") + col("offer.size") - col("n_shared"))
    pairs = candidates.select(
        "list",
        col("offer.list").alias("other"),
        "offer.company",
        similarity.alias("similarity"),
    )
    return pairs.where((col("list") != col("other")) & (col("similarity") >= threshold))


def _match_in_tiles(
    tool_lists: DataFrame, is_long: Column, k: int, threshold: float, block: int
) -> DataFrame:
    """Return the top ``other`` lists and their ``similarity`` for each ``list`` and tile.

    Long lists occupy the first blocks of a bucket. Blocks of short lists are compared only with
    blocks of long lists.
    """

    def match_tile(tile: pd.DataFrame) -> pd.DataFrame:
        sorted_tile = tile.assign(size=tile["tools"].map(len)).sort_values(
            ["size", "list"]
        )
        blocks = [group for _, group in sorted_tile.groupby("block")]
        left, right = blocks[0], blocks[-1]
        overlaps = _count_shared_tools(left["tools"], right["tools"])
        matches = list(_find_top_matches(left, right, overlaps, k, threshold))
        if left is not right:
            matches += _find_top_matches(right, left, overlaps.T, k, threshold)
        columns = map(np.concatenate, zip(*matches))
        return pd.DataFrame(
            dict(zip(("list", "other", "company", "similarity"), columns))
        )

    bucketed = materialise(
        repartition_for_parallelism(tool_lists, "list").join(
            _assign_buckets(tool_lists, threshold), "list"
        )
    )
    block_counts = bucketed.groupBy("bucket").agg(
        ceil(count_if(is_long) / block).alias("n_long"),
        ceil(count_if(~is_long) / block).alias("n_short"),
    )
    n_long = col("n_long")
    n_short = col("n_short")
    block_id = when(is_long, pmod("list", n_long)).otherwise(
        n_long + pmod("list", n_short)
    )
    n_paired_blocks = when(is_long, n_long + n_short).otherwise(n_long)
    tiles = (
        bucketed.join(materialise(block_counts.where(n_long > 0)), "bucket")
        .withColumn("block", block_id)
        .withColumn("facing", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .select(*tool_lists.columns, "block", *_TILE_KEYS)
    )
    return (
        repartition_for_parallelism(tiles, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInPandas(match_tile, _PAIR_SCHEMA)
    )


def _assign_buckets(tool_lists: DataFrame, threshold: float) -> DataFrame:
    """Assign each ``list`` to the ``bucket`` of every tool in its rarest-first prefix.

    The prefix has one more tool than a match may omit. Sharing a bucket between tools never drops
    a pair. Rare tools share buckets to avoid tiny tasks, and all common tools share a single bucket
    to avoid comparing the same lists repeatedly.
    """
    n_lists = tool_lists.count()
    exploded = tool_lists.select("list", explode("tools").alias("tool"))
    is_common = (col("count") > n_lists * _COMMON_SHARE) | lit(threshold <= 0)
    bucket = when(is_common, -1).otherwise(
        pmod("tool", n_lists // _LISTS_PER_BUCKET + 1)
    )
    tool_buckets = materialise(
        exploded.groupBy("tool").count().withColumn("bucket", bucket)
    )
    rarest_first = sort_array(collect_list(struct("count", "tool", "bucket")))
    ordered = (
        exploded.join(tool_buckets, "tool")
        .groupBy("list")
        .agg(rarest_first.alias("tools"))
    )
    max_omitted = floor(F.size("tools") * (1 - threshold) + 1e-6).cast("int")
    prefix = F.filter("tools.bucket", lambda _, pos: pos <= max_omitted)
    return ordered.select("list", explode(array_distinct(prefix)).alias("bucket"))


def _count_shared_tools(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Compute the intersection size of every left-right pair of lists as a matrix product."""
    all_lists = [*left, *right]
    rows = np.repeat(np.arange(len(all_lists)), list(map(len, all_lists)))
    codes, unique_tools = pd.factorize(np.concatenate(all_lists))
    left_counts = np.bincount(codes[rows < len(left)], minlength=len(unique_tools))
    is_shared = (left_counts > 0) & (left_counts < np.bincount(codes))
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((len(left), len(right)), np.float32)
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _TOOLS_PER_STEP):
        incidence = np.zeros(
            (len(all_lists), min(_TOOLS_PER_STEP, n_columns - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _TOOLS_PER_STEP)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += incidence[: len(left)] @ incidence[len(left) :].T
    return overlaps


def _find_top_matches(
    left: pd.DataFrame,
    right: pd.DataFrame,
    overlaps: np.ndarray,
    k: int,
    threshold: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the top matches in ``right`` for each list in ``left``. Both must be sorted by size."""
    left_ids = left["list"].to_numpy()
    right_ids = right["list"].to_numpy()
    left_sizes, right_sizes = (side["size"].to_numpy(float) for side in (left, right))
    companies = right["company"].to_numpy()
    for start in range(0, len(left), _ROWS_PER_STEP):
        batch = slice(start, start + _ROWS_PER_STEP)
        # Length filter: Jaccard similarity cannot exceed the ratio of the two list sizes.
        n_too_short = np.count_nonzero(right_sizes / left_sizes[start] < threshold)
        n_too_long = np.count_nonzero(left_sizes[batch][-1] / right_sizes < threshold)
        eligible = slice(max(0, n_too_short - 1), len(right) - n_too_long + 1)
        n_shared = overlaps[batch, eligible].astype(float, order="C")
        similarity = n_shared / (
            left_sizes[batch, None] + right_sizes[eligible] - n_shared
        )
        similarity[left_ids[batch, None] == right_ids[eligible]] = -np.inf
        has_match = similarity.max(axis=1) >= threshold
        top_cols, scores = _pop_top_scores(
            similarity[has_match], pd.factorize(companies[eligible])[0], k
        )
        match_idx = np.nonzero(scores >= threshold)
        matched_ids = left_ids[batch][has_match][match_idx[0]]
        cols = top_cols[match_idx]
        yield matched_ids, right_ids[eligible][cols], companies[eligible][cols], scores[
            match_idx
        ]


def _pop_top_scores(
    scores: np.ndarray, companies: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top 2k column indices and scores, with at most ``k`` per company.

    Modifies ``scores`` in place.
    """
    rows = np.arange(len(scores))
    company_counts = np.zeros(scores.shape, np.int32)
    columns, values = [], []
    for _ in range(2 * k):
        top_cols = scores.argmax(axis=1)
        columns.append(top_cols)
        values.append(scores[rows, top_cols])
        scores[rows, top_cols] = -np.inf
        company_counts[rows, companies[top_cols]] += 1
        at_limit = company_counts[rows, companies[top_cols]] == k
        scores[at_limit] = np.where(
            companies == companies[top_cols[at_limit], None], -np.inf, scores[at_limit]
        )
    return np.column_stack(columns), np.column_stack(values)
