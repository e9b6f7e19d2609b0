"""Null-safe predicates for postings. A missing value evaluates to false, never null.

Search settings may be columns from a table of saved searches. When passed as literals, the salary,
date and workplace settings become comparisons that Spark pushes down to a Parquet scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_size,
    arrays_overlap,
    coalesce,
    date_sub,
    datediff,
    lit,
    lower,
)


def has_tools(tools: Column) -> Column:
    """Check whether the tools array is non-empty."""
    return _null_to_false(array_size(tools) > 0)


def has_salary(salary_max: Column) -> Column:
    """Check whether the parsed maximum salary is present. Job boards use zero for 'not given'."""
    return salary_max.isNotNull() & (salary_max != 0)


def in_country(countries: Column, country_code: Column | str) -> Column:
    """Check whether ``countries`` contains an exact match for ``country_code``."""
    return _null_to_false(array_contains(countries, country_code))


def has_keyword(title: Column, phrase: Column) -> Column:
    """Check whether the title contains the phrase as a literal substring, ignoring case."""
    return _null_to_false(lower(title).contains(lower(phrase)))


def is_recent(posted_date: Column, as_of: Column, days: Column | int) -> Column:
    """Check whether ``posted_date`` is on ``as_of`` or at most ``days`` days before it."""
    if isinstance(days, int):
        in_range = posted_date.between(date_sub(as_of, days), as_of)
        return posted_date.isNotNull() & as_of.isNotNull() & in_range
    return _null_to_false(datediff(as_of, posted_date).between(0, days))


def has_workplace_type(
    workplace_type: Column, allowed_types: Column | Sequence[str]
) -> Column:
    """Check whether the workplace type is in ``allowed_types``."""
    if not isinstance(allowed_types, Column):
        return workplace_type.isNotNull() & workplace_type.isin(list(allowed_types))
    return _null_to_false(array_contains(allowed_types, workplace_type))


def has_commitment(commitment: Column, allowed_types: Column) -> Column:
    """Check whether any of the posting's commitment types is in ``allowed_types``."""
    return _null_to_false(arrays_overlap(commitment, allowed_types))


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
