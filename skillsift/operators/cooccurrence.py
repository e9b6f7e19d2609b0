"""Co-occurrence counts for pairs of skills or tools."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from skillsift.functions.lists import prevent_pushdown
from skillsift.workspace import materialise

_BLOCK_SIZE = 128


def count_cooccurrences(
    df: DataFrame,
    items: Column | str,
    weight: Callable[[Column], Column] = lambda size: lit(1),
    block: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return materialised co-occurrence counts (``a``, ``b``, ``n``) for lists of distinct items.

    Pairs satisfy ``a <= b``, and the row where ``a == b`` holds the item's own count.
    ``weight`` maps a list's size to its weight, which defaults to 1.

    No self-join is needed. Identical lists are aggregated first and exploded once. Long lists are
    split into block pairs that run in separate tasks, so no row explodes into more than ``block``
    squared pairs. Pairs are aggregated map-side before the shuffle.
    """

    def explode_block_indices(start: Column) -> Column:
        return explode(
            sequence(start, floor((F.size("items") - 1) / block).cast("int"))
        )

    def slice_block(index_col: str) -> Column:
        return F.slice("items", col(index_col) * block + 1, block)

    sorted_lists = df.select(prevent_pushdown(sort_array(items)).alias("items"))
    tiles = (
        sorted_lists.filter(F.size("items") > 0)
        .withColumn("i", explode_block_indices(lit(0)))
        .withColumn("j", explode_block_indices(col("i")))
        .groupBy(
            slice_block("i").alias("left"),
            when(col("j") > col("i"), slice_block("j")).alias("right"),
        )
        .agg(F.sum(weight(F.size("items"))).alias("count"))
    )
    left_exploded = tiles.select("*", posexplode("left").alias("place", "a"))
    right_items = coalesce("right", F.slice("left", col("place") + 1, block))
    pairs = left_exploded.select("a", explode(right_items).alias("b"), "count")
    return materialise(pairs.groupBy("a", "b").agg(F.sum("count").alias("n")))


def get_item_counts(cooccurrences: DataFrame) -> DataFrame:
    """Return the number of lists (``n``) that contain each ``item``."""
    return cooccurrences.filter(col("a") == col("b")).select(
        col("a").alias("item"), "n"
    )


def get_pairs_with_totals(cooccurrences: DataFrame) -> DataFrame:
    """Return pairs of different items with their joint count (``n_both``) and per-item totals."""
    totals = get_item_counts(cooccurrences)
    pairs = cooccurrences.filter(col("a") != col("b")).withColumnRenamed("n", "n_both")
    joined = pairs.join(totals.toDF("a", "n_a"), "a").join(totals.toDF("b", "n_b"), "b")
    return joined.select("a", "b", "n_both", "n_a", "n_b")


def jaccard() -> Column:
    """Return a pair's Jaccard similarity: lists with both items divided by lists with either."""
    return col("n_both") / (col("n_a") + col("n_b") - col("n_both"))


def symmetrise_pairs(pairs: DataFrame, source: str, target: str) -> DataFrame:
    """Expand each pair (``a``, ``b``) into two rows, one per direction."""
    edges = [
        struct(col(x).alias(source), col(y).alias(target)) for x, y in ("ab", "ba")
    ]
    return pairs.select(inline(array(*edges)), "*").drop("a", "b")
