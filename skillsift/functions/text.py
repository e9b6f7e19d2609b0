"""Clean and tokenise string and string array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    trim,
)

# Patterns for HTML tags and repeated whitespace, and the delimiter for joining arrays.
HTML_TAG = "<[^>]+>"
WHITESPACE_RUN = r"\s{2,}"
LIST_SEPARATOR = " | "


def strip_html_tags(html: Column | str) -> Column:
    """Replace each HTML tag with a space. Entities and script contents are preserved."""
    # No tag starts after the last '>', and scanning from each unmatched '<' would be quadratic.
    tail = substring_index(html, ">", -1)
    head = left(html, length(html) - length(tail))
    return concat(regexp_replace(head, HTML_TAG, " "), tail)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse repeated whitespace to one space and trim spaces. A single newline or tab is kept."""
    return trim(regexp_replace(text, WHITESPACE_RUN, " "))


def html_to_text(html: Column | str) -> Column:
    """Strip HTML tags and normalise whitespace."""
    return normalize_whitespace(strip_html_tags(html))


def join_list(values: Column | str) -> Column:
    """Join an array into one string, skipping nulls. A null array returns an empty string."""
    return concat_ws(LIST_SEPARATOR, values)


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name for comparison."""
    return trim(lower(name))


def folded_set(names: Column | str) -> Column:
    """Normalise and deduplicate an array of names, dropping nulls and blanks. Never null."""
    normalised = transform(coalesce(names, array()), lambda name: normalize_name(name))
    return array_except(normalised, array(lit(""), lit(None)))


def words(text: Column | str) -> Column:
    """Lowercase the text and return its alphanumeric (a-z, 0-9) tokens in order. Never null."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit("[a-z0-9]+"), 0)


def strip_non_alphanumeric(name: Column | str) -> Column:
    """Keep only a-z and 0-9 in a lowercase name, so 'power-bi' and 'power bi' compare equal."""
    return regexp_replace(name, "[^a-z0-9]+", "")
