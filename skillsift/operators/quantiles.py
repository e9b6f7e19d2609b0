"""Exact quantiles computed without collecting a group's values in one task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from skillsift.operators.ordering import SlicedWindow


def describe_values(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values``, ``lowest``, ``mean``, ``highest`` and each named quantile per group.

    Quantile p is at index p * (n - 1) of the sorted values, with linear interpolation. Spark's
    ``percentile`` gives the same result but holds all of a group's distinct values in one task's
    memory. This counts each distinct value first, then ranks them with a distributed running total.
    """
    value, count = col(column), col("count")
    window = SlicedWindow(keys, [column])
    value_counts = window.slice(
        df.filter(value.isNotNull()).groupBy(*keys, column).count()
    )
    ranked = window.total(
        window.total_before(value_counts, count, "n_lower"), count, "n_group"
    )

    def compute_quantile(probability: float) -> Column:
        position = (col("n_group") - 1) * probability
        lower = F.max(when(col("n_lower") <= floor(position), value))
        upper = F.max(when(col("n_lower") <= ceil(position), value))
        interpolated = lower + (upper - lower) * F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(interpolated)

    return ranked.groupBy(*keys).agg(
        F.sum(count).alias("n_values"),
        F.min(value).alias("lowest"),
        (F.sum(value * count) / F.sum(count)).alias("mean"),
        F.max(value).alias("highest"),
        *[
            compute_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
    )
