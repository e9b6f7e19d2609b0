"""Build the employers table, which groups spelling variants of a company name."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    trim,
)

# Dutch legal forms that appear as optional company name suffixes.
LEGAL_FORMS = ("b.v.", "n.v.")


def employer_key(name: Column, legal_forms: Sequence[str] = LEGAL_FORMS) -> Column:
    """Lowercase a name, collapse whitespace and strip its legal suffix; return null if empty."""
    key = trim(regexp_replace(lower(name), r"[\s\xA0]+", " "))
    suffix_pattern = "|".join(re.escape(form.lower()) for form in legal_forms)
    return nullif(regexp_replace(key, rf" ({suffix_pattern})\z", ""), lit(""))


def write_employers(
    jobs: DataFrame, out_dir: str, legal_forms: Sequence[str] = LEGAL_FORMS
) -> DataFrame:
    """Create ``job_employers.parquet`` and ``employers.parquet``, and return their join.

    An employer's canonical name is the most frequent spelling among its jobs.
    """

    def write_and_reload(df: DataFrame, table_name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{table_name}.parquet")
        return df.sparkSession.read.schema(df.schema).parquet(
            f"{out_dir}/{table_name}.parquet"
        )

    key = employer_key(col("company_name"), legal_forms).alias("employer_key")
    job_employers = write_and_reload(
        jobs.select("id", "company_name", key), "job_employers"
    )
    name_counts = (
        job_employers.dropna(subset="employer_key")
        .groupBy("employer_key", "company_name")
        .count()
    )
    employers = name_counts.groupBy("employer_key").agg(
        F.min(struct(-col("count"), "company_name"))["company_name"].alias(
            "employer_name"
        ),
        count("*").alias("n_spellings"),
        F.sum("count").alias("n_employer_jobs"),
    )
    joined = job_employers.join(
        write_and_reload(employers, "employers"), "employer_key", "left"
    )
    return joined.select("id", "company_name", *employers.columns)
