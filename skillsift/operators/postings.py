"""Reshape postings by exploding arrays, flattening structs and unioning sources."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, lit, posexplode_outer
from pyspark.sql.types import ArrayType

from skillsift.functions.text import join_list
from skillsift.schema import FIELD_PATHS


def flatten(postings: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten nested postings into 25 unparsed columns, preceded by ``keep_cols``."""
    return postings.selectExpr(
        *keep_cols, *(f"{path} AS {name}" for name, path in FIELD_PATHS.items())
    )


def unnest_records(
    batches: DataFrame, keep_cols: Sequence[str], array_col: str = "jobs"
) -> DataFrame:
    """Explode an array into rows of ``keep_cols``, the index ``pos`` and the struct ``posting``."""
    # A non-outer explode lets Spark infer a filter on the array, which would parse the JSON again.
    exploded = batches.select(
        *keep_cols, posexplode_outer(array_col).alias("pos", "posting")
    )
    return exploded.filter(col("pos").isNotNull())


def unnest(
    batches: DataFrame,
    keep_cols: Sequence[str],
    array_col: str = "jobs",
    fields: Iterable[str] | None = None,
) -> DataFrame:
    """Explode an array of postings into flat rows, with ``keep_cols`` and the index ``pos``.

    Spark cannot prune multiple nested fields through an explode. Passing ``fields`` projects them
    before the explode, so a Parquet scan skips the unused fields.
    """
    paths = FIELD_PATHS
    if fields is not None:
        paths = {name: name for name in fields}
        field_arrays = [
            col(f"{array_col}.{FIELD_PATHS[name]}").alias(name) for name in paths
        ]
        batches = batches.withColumn(array_col, arrays_zip(*field_arrays))
    field_exprs = (f"posting.{path} AS {name}" for name, path in paths.items())
    return unnest_records(batches, keep_cols, array_col).selectExpr(
        *keep_cols, "pos", *field_exprs
    )


def union_sources(**sources: DataFrame) -> DataFrame:
    """Union the sources by column name, adding each source's name as ``origin``.

    Duplicates are preserved, and missing columns are filled with null.
    """
    labelled = (
        df.select(lit(name).alias("origin"), "*") for name, df in sources.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def stringify_array_columns(df: DataFrame) -> DataFrame:
    """Convert every array column to a string, for CSV and other flat formats."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: join_list(name) for name in array_cols})
