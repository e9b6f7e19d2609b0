"""Match text against a table of terms without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    length,
    sha2,
    when,
)

from skillsift.functions.terms import find_spans, find_terms, span_length
from skillsift.workspace import materialise

MAX_INLINE_TERMS = 20_000
_MAX_INLINE_TERM_LENGTH = 200


class TermMatcher:
    """Matches text case-insensitively against a single-column table of lower-case terms.

    Up to ``max_inline`` terms are inlined into the query as a single expression, avoiding a join.
    A larger table stays distributed: each text is split into all spans whose length matches some
    term, and the spans are joined to the table. Both strategies return the same matches. If a small
    table has terms too long to inline, only those use span matching, so the rest stay fast.
    """

    def __init__(
        self,
        terms: DataFrame,
        whole_words: bool = True,
        max_inline: int = MAX_INLINE_TERMS,
    ):
        self._terms = terms.toDF("term").dropna()
        self._whole_words = whole_words
        inline_term = when(length("term") <= _MAX_INLINE_TERM_LENGTH, col("term"))
        head = [row[0] for row in self._terms.select(inline_term).take(max_inline + 1)]
        self._is_few = len(head) <= max_inline
        self._has_long = None in head
        self._inline = (
            [term for term in head if term is not None] if self._is_few else []
        )

    @property
    def is_small(self) -> bool:
        """Whether every term can be inlined into the query."""
        return self._is_few and not self._has_long

    def tag(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        """Add a non-null array column of the distinct terms in ``text``, in no particular order."""
        if self.is_small:
            return df.withColumn(
                name, find_terms(text, self._inline, self._whole_words)
            )
        hashed = df.withColumn("_digest", sha2(text, 256))
        distinct_texts = hashed.select("_digest", text.alias("_text")).distinct()
        matches = self.explode(distinct_texts, col("_text"), name)
        terms_by_digest = matches.groupBy("_digest").agg(collect_list(name).alias(name))
        tagged = hashed.join(materialise(terms_by_digest), "_digest", "left")
        return tagged.withColumn(name, coalesce(name, array())).drop("_digest")

    def explode(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        """Return one row per input row and term in ``text``. Supports streaming DataFrames."""
        inline_matches = find_terms(text, self._inline, self._whole_words)
        if self.is_small:
            return df.withColumn(name, F.explode(inline_matches))
        is_long = length("term") > _MAX_INLINE_TERM_LENGTH
        join_terms = self._terms.filter(is_long) if self._is_few else self._terms
        span_lengths = join_terms.select(
            span_length(col("term"), self._whole_words)
        ).distinct()
        spans = find_spans(
            text, [row[0] for row in span_lengths.collect()], self._whole_words
        )
        candidates = df.withColumn(name, F.explode(array_union(inline_matches, spans)))
        return candidates.join(self._terms.toDF(name), name, "left_semi").select(
            candidates.columns
        )
