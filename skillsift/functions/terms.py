"""Match many literal terms against text in a single pass.

A *whole-word* match has no a-z or 0-9 directly before or after it. This differs from ``\\b``:
'sql' matches in 'my_sql', and 'c++' matches in 'c++ (17)'.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
)

WORD_CHARACTERS = "a-z0-9"

# The ASCII unit separator. Unlike a comma or a pipe, it does not occur in user-entered text.
_TOOL_SEPARATOR = "\x1f"
_WORD_CHARACTER = re.compile(f"[{WORD_CHARACTERS}]")
_SPAN_UNITS = {True: f"(?:[{WORD_CHARACTERS}]++|[^{WORD_CHARACTERS}])", False: "(?s:.)"}


def tool_text(tools: Column | str = "technical_tools") -> Column:
    """Join a tools array into one searchable string, delimited so no match can span two tools."""
    return concat_ws(_TOOL_SEPARATOR, tools)


def find_terms(text: Column, terms: Iterable[str], whole_words: bool = True) -> Column:
    """Return the distinct lowercase ``terms`` found in ``text``, ignoring case. Never null.

    Terms are merged by common prefix into a trie regex, applied as a lookahead wherever a term
    may start. The cost therefore scales with the text length rather than the number of terms, and
    all overlapping matches are found.
    """
    term_groups = _split_conflicting_terms(set(terms), whole_words)
    return _extract_distinct_matches(
        text, [_build_trie_pattern(group) for group in term_groups], whole_words
    )


def span_length(term: Column, whole_words: bool = True) -> Column:
    """Count a term's tokens (words and non-word characters), or characters if not ``whole_words``."""
    return regexp_count(term, lit(_SPAN_UNITS[whole_words]))


def find_spans(
    text: Column, lengths: Iterable[int], whole_words: bool = True
) -> Column:
    """Return the distinct lowercase n-grams of ``text`` with these lengths, as candidate terms."""
    patterns = [
        f"{_SPAN_UNITS[whole_words]}{{{length}}}+" for length in sorted(lengths)
    ]
    return _extract_distinct_matches(text, patterns, whole_words)


def contains_word(lower_text: Column, term: Column) -> Column:
    """Check whether lowercase text contains a term as a whole word, for terms that vary by row.

    Marking every word boundary in both strings with an uppercase sentinel reduces this to a
    substring test, which avoids compiling a regex per row.
    """

    def mark_boundaries(value: Column) -> Column:
        marked = regexp_replace(value, f"[^{WORD_CHARACTERS}]", "B$0B")
        return concat(lit("B"), marked, lit("B"))

    return lower_text.contains(term) & mark_boundaries(lower_text).contains(
        mark_boundaries(term)
    )


def _extract_distinct_matches(
    text: Column, patterns: list[str], whole_words: bool
) -> Column:
    """Return the distinct pattern matches in the lowercased text, including overlapping ones."""
    lower_text, prefix, suffix = lower(text), "", ""
    if whole_words:
        lower_text = concat(lit(" "), lower_text)
        prefix, suffix = f"[^{WORD_CHARACTERS}]", f"(?![{WORD_CHARACTERS}])"
    matches = [
        regexp_extract_all(lower_text, lit(f"{prefix}(?=({p}){suffix})"), 1)
        for p in patterns
    ]
    empty_array = array().cast("array<string>")
    return (
        coalesce(array_distinct(concat(*matches)), empty_array)
        if matches
        else empty_array
    )


def _split_conflicting_terms(terms: set[str], whole_words: bool) -> list[list[str]]:
    """Split terms into sorted groups in which no two terms can match at the same position.

    A regex returns one match per position, so 'c' and 'c++' need separate passes. Each term is
    grouped by the number of other terms that match as its prefix.
    """
    groups = defaultdict(list)
    for term in sorted(terms):
        prefix_ends = [
            i
            for i, c in enumerate(term)
            if not (whole_words and _WORD_CHARACTER.match(c))
        ]
        groups[sum(term[:end] in terms for end in prefix_ends)].append(term)
    return list(groups.values())


def _build_trie_pattern(terms: list[str]) -> str:
    """Build a regex that matches exactly these sorted terms, with common prefixes factored out."""
    if len(terms) == 1:
        return re.escape(terms[0])
    prefix = commonprefix(terms)
    suffix_groups = groupby(
        (term[len(prefix) :] for term in terms), key=lambda suffix: suffix[:1]
    )
    branches = {
        first_char: _build_trie_pattern(list(group))
        for first_char, group in suffix_groups
    }
    # Most positions match no branch, so a one-character lookahead is cheaper than trying each one.
    lookahead = (
        f"(?=[{re.escape(''.join(branches))}])"
        if len(branches) > 2 and all(branches)
        else ""
    )
    return f"{re.escape(prefix)}{lookahead}(?:{'|'.join(branches.values())})"
