"""Helpers for array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_size,
    coalesce,
    explode,
    least,
    lit,
    sequence,
    transform,
    when,
)


def distinct_values(values: Column | str) -> Column:
    """Return an array's distinct non-null values, or an empty array if it is null."""
    return array_except(coalesce(values, array()), array(lit(None)))


def chunk_array(values: Column, size: int) -> Column:
    """Split an array into chunks of ``size`` elements; the last chunk may be shorter.

    An empty or null array becomes a single chunk. Elements are accessed by index because ``slice``
    would copy the whole array for every chunk.
    """
    last_idx = array_size(values) - 1

    def build_chunk(start: Column) -> Column:
        return transform(
            sequence(start, least(start + size - 1, last_idx)), lambda i: values[i]
        )

    chunks = transform(sequence(lit(0), last_idx, lit(size)), build_chunk)
    return when(last_idx >= size, chunks).otherwise(array(values))


def explode_with_total(values: Column | str) -> Column:
    """Explode an array that has no nulls, emitting an extra null per input row to mark the total.

    Grouping by the result counts rows per value and in total in a single pass.
    """
    return explode(array_append(values, None))


def prevent_pushdown(value: Column) -> Column:
    """Wrap a value in a generator so that a downstream filter does not re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression, which doubles
    the cost of tagging. A generator blocks this predicate pushdown.
    """
    return explode(array(value))
