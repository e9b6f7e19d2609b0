"""Tests for term matching with both the inlined-expression and join strategies."""

import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skillsift.operators.matching import TermMatcher
from skillsift.operators.taxonomy import Taxonomy
from skillsift.sources.dataset import read_table
from tests.builders import make_df, taxonomy
from tests.compare import rows

PARAMETRIZE_MATCH_STRATEGIES = pytest.mark.parametrize(
    "max_inline", [1000, 0], ids=["compiled", "joined"]
)
WORD_CHARACTERS = set(string.ascii_lowercase + string.digits)


def match_skills(spark, skill_taxonomy: Taxonomy, tool_lists: list) -> list[list[str]]:
    jobs_df = make_df(
        spark, "no INT, technical_tools ARRAY<STRING>", list(enumerate(tool_lists))
    )
    return [
        row.skills
        for row in skill_taxonomy.in_order(skill_taxonomy.tag(jobs_df))
        .orderBy("no")
        .collect()
    ]


def test_built_in_taxonomy_matches_skill_terms_table(spark, market_dir):
    expected_df = read_table(spark, market_dir, "skill_terms")
    assert rows(Taxonomy.from_mapping(spark).terms, *expected_df.columns) == rows(
        expected_df
    )


def test_duplicate_term_keeps_first_category(spark):
    terms_df = Taxonomy.from_mapping(
        spark, {"code": [" SQL", "", "C#"], "data": ["sql", "dbt"]}
    ).terms
    assert rows(terms_df) == [("c#", "code", 1), ("dbt", "data", 2), ("sql", "code", 0)]


@PARAMETRIZE_MATCH_STRATEGIES
def test_matches_standard_skills_in_tool_lists(spark, market_dir, max_inline):
    cases = [
        (None, []),
        ([], []),
        (["SQL", None, "Python", "sql"], ["python", "sql"]),
        (["PySpark", "PostgreSQL", "MySQL"], ["pyspark", "postgresql", "mysql"]),
        (["JavaScript", "NoSQL", "GitHub", "Golang", "Python3"], []),
        (["PowerBI", "Power  BI", "Data Modelling"], []),
        (["Power", "BI"], []),
        (["T-SQL"], ["sql"]),
        (["my_sql"], ["sql"]),
        (["R&D", "Go-to-market"], ["r", "go"]),
        (["Résumé"], ["r"]),
        (["CI/CD", "A/B Testing"], ["a/b testing", "ci/cd"]),
        (["Google Cloud Platform", "GCP"], ["gcp", "google cloud"]),
    ]
    skill_taxonomy = Taxonomy(read_table(spark, market_dir, "skill_terms"), max_inline)
    tool_lists, expected = zip(*cases)
    assert match_skills(spark, skill_taxonomy, tool_lists) == list(expected)


@PARAMETRIZE_MATCH_STRATEGIES
def test_overlapping_terms_match_within_but_not_across_tools(spark, max_inline):
    skill_taxonomy = taxonomy(
        spark, "c", "c++", "c++ 17", "17", "a | b", max_inline=max_inline
    )
    actual = match_skills(
        spark, skill_taxonomy, [["C++ 17"], ["C++17"], ["a", "b"], ["a | b"]]
    )
    assert actual == [["c", "c++", "c++ 17", "17"], ["c", "17"], [], ["a | b"]]


def test_large_taxonomy_returns_matches_in_taxonomy_order(spark):
    skill_taxonomy = taxonomy(spark, *(f"t{number}" for number in range(400, 0, -1)))
    assert match_skills(spark, skill_taxonomy, [["t1", "t300", "t20"], None]) == [
        ["t300", "t20", "t1"],
        [],
    ]


def test_empty_taxonomy_matches_nothing(spark):
    assert match_skills(spark, taxonomy(spark), [["SQL"]]) == [[]]


def test_long_term_is_not_inlined(spark):
    term = "a " * 500 + "b"
    matcher = TermMatcher(make_df(spark, "term STRING", [(term,)]))
    texts_df = make_df(spark, "text STRING", [(f"a {term}.",), (f"{term}b",)])
    assert not matcher.is_small
    assert rows(matcher.explode(texts_df, col("text"), "found")) == [
        (f"a {term}.", term)
    ]


@pytest.mark.parametrize("whole_words", [True, False])
def test_short_terms_stay_inlined_when_mixed_with_long_term(spark, whole_words):
    long_term = "x" * 300
    matcher = TermMatcher(
        make_df(spark, "term STRING", [("sql",), ("c++",), (long_term,)]), whole_words
    )
    texts_df = make_df(
        spark,
        "no INT, text STRING",
        [(1, f"SQL, {long_term}"), (2, "c++ sql"), (3, None)],
    )
    matches_df = matcher.explode(texts_df, col("text"), "found")
    assert rows(matches_df, "no", "found") == [
        (1, "sql"),
        (1, long_term),
        (2, "c++"),
        (2, "sql"),
    ]
    assert "|sql)" in matches_df._jdf.queryExecution().analyzed().toString()


def term_occurs_in(term: str, text: str, whole_words: bool) -> bool:
    for start in range(len(text) + 1):
        adjacent_chars = {text[:start][-1:], text[start + len(term) :][:1]}
        if text.startswith(term, start) and not (
            whole_words and adjacent_chars & WORD_CHARACTERS
        ):
            return True
    return False


@PARAMETRIZE_MATCH_STRATEGIES
@pytest.mark.parametrize("whole_words", [True, False])
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    terms=st.sets(
        st.text("ab1 +&^]\\-é🙂", min_size=1, max_size=3), min_size=30, max_size=60
    ),
    texts=st.sets(st.text("aAb1 +&^]\\-É🙂\n", max_size=14), min_size=30, max_size=60),
)
def test_matcher_agrees_with_brute_force_scan(
    spark, max_inline, whole_words, terms, texts
):
    terms |= {text.lower()[1:] for text in texts if len(text) > 1}
    terms_df = make_df(spark, "term STRING", [(term,) for term in terms])
    matcher = TermMatcher(terms_df, whole_words, max_inline)
    matches_df = matcher.explode(
        make_df(spark, "t STRING", [(t,) for t in texts]), col("t"), "term"
    )
    expected = [
        (t, term)
        for t in texts
        for term in terms
        if term_occurs_in(term, t.lower(), whole_words)
    ]
    assert rows(matches_df) == sorted(expected)
