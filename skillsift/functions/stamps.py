"""Helpers for run timestamps (``yyyyMMdd_HHmmss``, UTC) and batch file names."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    make_date,
    md5,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    when,
)

_FILE_NAME_CHARACTERS = "a-z0-9 +#-"
_MAX_NAME_LENGTH = 120


def run_stamp(started_at: datetime) -> str:
    """Format a start time as a run timestamp. Naive datetimes are treated as UTC."""
    if started_at.tzinfo is not None:
        started_at = started_at.astimezone(timezone.utc)
    return f"{started_at:%Y%m%d_%H%M%S}"


def fetch_day(stamp: Column | str = "fetched_at") -> Column:
    """Extract the date from a run timestamp, regardless of the session time zone."""
    year = substring(stamp, 1, 4)
    month = substring(stamp, 5, 2)
    day = substring(stamp, 7, 2)
    return make_date(year.cast("int"), month.cast("int"), day.cast("int"))


def batch_label(
    stamp: Column | str = "fetched_at", phrase: Column | str = "query"
) -> Column:
    """Build the label ``<stamp>_<phrase>.json``, replacing the phrase's spaces with underscores."""
    return concat(stamp, lit("_"), translate(phrase, " ", "_"), lit(".json"))


def batch_file_name(stamp: Column, phrase: Column, chunk_number: Column) -> Column:
    """Build the file name for a batch chunk. The first chunk usually gets the batch label.

    Labels are neither unique ('a b' and 'a_b') nor always valid file names ('ci/cd'), so a phrase
    with special characters is sanitised and suffixed with its hash. Later chunks append ``~`` and
    the chunk number, so a batch's files sort in the order of its postings.
    """
    sanitised = regexp_replace(lower(phrase), f"[^{_FILE_NAME_CHARACTERS}]", " ")
    hashed = concat_ws(".", substring(sanitised, 1, _MAX_NAME_LENGTH), md5(phrase))
    is_safe = phrase.rlike(rf"^[{_FILE_NAME_CHARACTERS}]{{0,{_MAX_NAME_LENGTH}}}\z")
    suffix = when(chunk_number > 0, format_string("%09d", chunk_number))
    return batch_label(
        stamp, concat_ws("~", when(is_safe, phrase).otherwise(hashed), suffix)
    )


def parse_chunk_number(file_path: Column | str = "file_path") -> Column:
    """Extract the chunk number from a file name built by :func:`batch_file_name`."""
    digits = regexp_extract(file_path, r"~([0-9]{9})\.json\z", 1)
    return concat(lit("0"), digits).cast("int")
