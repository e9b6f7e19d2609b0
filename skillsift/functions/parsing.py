"""Parse dates and salaries from the raw strings returned by the posting service."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, substring, when

# Spark's casts also accept 'NaN', '5d' or a bare year, so validate the format before casting.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
DATE_PREFIX_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_salary(text: Column, strict: bool = False) -> Column:
    """Parse a decimal string as a double. Invalid input returns null, or raises if ``strict``."""
    amount = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return _raise_if_unparsed(amount, text, "salary") if strict else amount


def parse_posted_date(text: Column, strict: bool = False) -> Column:
    """Parse the date prefix of an ISO timestamp, ignoring the time and offset.

    Invalid input returns null, or raises if ``strict``.
    """
    posted_date = when(
        text.rlike(DATE_PREFIX_PATTERN), substring(text, 1, 10).try_cast("date")
    )
    return _raise_if_unparsed(posted_date, text, "date") if strict else posted_date


def _raise_if_unparsed(parsed: Column, text: Column, field_name: str) -> Column:
    message = concat(lit(f"Unreadable {field_name}: '"), text, lit("'"))
    return coalesce(parsed, when(text.isNotNull(), raise_error(message)))
