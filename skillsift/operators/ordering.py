"""Ranking, running totals and lag over groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from skillsift.operators.joins import null_safe_join
from skillsift.workspace import materialise

# Session config for the maximum number of rows per group that a single task should sort.
MAX_GROUP_ROWS_KEY = "spark.skillsift.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 200_000
_SAMPLES_PER_LARGE_GROUP = 200

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles at most
    ``k`` rows per task. Without keys this is a distributed top-k of the whole input.
    """
    if not keys:
        df = df.orderBy(*order).limit(k)
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k)


class SlicedWindow:
    """An ordered window that handles skewed groups too large for one task.

    A regular window processes each group in a single task. Here :meth:`slice` detects the large
    groups and range-partitions their rows into slices of similar size, regardless of group
    boundaries. Each function then runs per slice, and groups that span several slices are adjusted
    using one summary row per slice. Without large groups, this falls back to a regular window.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[Column | str]):
        self._keys = list(keys)
        self._order = list(order)

    def slice(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` and slice its large groups, as input for the other methods.

        Sampling determines which groups are split and where, but does not affect the results.
        """
        materialised = materialise(df)
        hashed = materialised.withColumn("_group", xxhash64(lit(0), *self._keys))
        max_rows = int(
            df.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, str(_DEFAULT_MAX_GROUP_ROWS))
        )
        fraction = min(1.0, _SAMPLES_PER_LARGE_GROUP / max_rows)
        sample_counts = (
            hashed.select("_group").sample(fraction, seed=0).groupBy("_group").count()
        )
        large_groups = sample_counts.filter(col("count") > max_rows * fraction)
        if large_groups.isEmpty():
            return materialised

        large_groups = materialise(large_groups)
        sort_cols = [*self._keys, *self._order]
        partitioned = hashed.join(
            large_groups, "_group", "left_semi"
        ).repartitionByRange(*sort_cols)
        slice_cols = {
            _SLICE_COLUMN: spark_partition_id(),
            _POSITION_COLUMN: monotonically_increasing_id(),
        }
        sliced = materialise(
            partitioned.sortWithinPartitions(*sort_cols).withColumns(slice_cols)
        )
        unsliced = hashed.join(large_groups, "_group", "left_anti")
        return sliced.unionByName(unsliced, allowMissingColumns=True).drop("_group")

    def position(self, sliced: DataFrame, output_col: str) -> DataFrame:
        """Add each row's 0-based position within its group."""
        return self.total_before(sliced, lit(1), output_col)

    def total_before(
        self, sliced: DataFrame, weight: Column, output_col: str
    ) -> DataFrame:
        """Add the running total of ``weight`` per group, excluding the current row."""
        frame = (Window.unboundedPreceding, -1)
        df = self._local_and_carry(
            sliced,
            local=lambda window: F.sum(weight).over(window.rowsBetween(*frame)),
            summary=F.sum(weight),
            carry=lambda subtotal, window: F.sum(subtotal).over(
                window.rowsBetween(*frame)
            ),
        )
        total = coalesce("_local", lit(0)) + coalesce("_carry", lit(0))
        return df.withColumn(output_col, total).drop("_local", "_carry")

    def total(self, sliced: DataFrame, weight: Column, output_col: str) -> DataFrame:
        """Add the sum of ``weight`` over the whole group."""
        frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        df = self._local_and_carry(
            sliced,
            local=lambda window: F.sum(weight).over(window.rowsBetween(*frame)),
            summary=F.sum(weight),
            carry=lambda subtotal, window: F.sum(subtotal).over(
                window.rowsBetween(*frame)
            ),
        )
        return df.withColumn(output_col, coalesce("_carry", "_local")).drop(
            "_local", "_carry"
        )

    def previous(
        self, sliced: DataFrame, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the previous row's ``columns`` as a struct, or null for a group's first row."""
        value = struct(*columns)
        df = self._local_and_carry(
            sliced,
            local=lambda window: lag(value).over(window),
            summary=max_by(value, _POSITION_COLUMN),
            carry=lambda last_value, window: lag(last_value).over(window),
        )
        return df.withColumn(output_col, coalesce("_local", "_carry")).drop(
            "_local", "_carry"
        )

    def _local_and_carry(
        self,
        df: DataFrame,
        local: Callable[[WindowSpec], Column],
        summary: Column,
        carry: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Add ``_local``, computed per slice, and ``_carry``, computed across a group's slices.

        Each slice boundary splits at most one group, so at most two rows per slice are broadcast.
        """
        is_sliced = _SLICE_COLUMN in df.columns
        slice_keys = [_SLICE_COLUMN, *self._keys] if is_sliced else self._keys
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        with_local = df.withColumn("_local", local(slice_window))
        if not is_sliced:
            return with_local.withColumn("_carry", lit(None))
        group_window = Window.partitionBy(*self._keys)
        summaries = (
            df.filter(col(_SLICE_COLUMN).isNotNull())
            .groupBy(*slice_keys)
            .agg(summary.alias("_sum"))
        )
        carry_values = summaries.select(
            *slice_keys,
            carry(col("_sum"), group_window.orderBy(_SLICE_COLUMN)).alias("_carry"),
            count("*").over(group_window).alias("_n_slices"),
        )
        split_groups = carry_values.filter(col("_n_slices") > 1).drop("_n_slices")
        return null_safe_join(
            with_local, broadcast(materialise(split_groups)), slice_keys, "left"
        )
