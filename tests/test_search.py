"""Tests for saved search filtering, pagination and ranking on handwritten job data."""

from datetime import date

import pytest
from pyspark.sql.functions import array, col, format_string, lit, posexplode

from skillsift.operators.relevance import rank_by_relevance
from skillsift.operators.search import count_filter_matches, paginate, find_search_hits
from tests.builders import make_df, jobs, posting
from tests.compare import rows

TODAY = date(2026, 3, 31)


@pytest.fixture
def listed(spark):
    postings = [
        posting(
            "a",
            title="C++ Dev",
            workplace_countries=["NL"],
            posted_date_raw="2026-03-31",
        ),
        posting("b", title="Senior c++ dev (100%)", posted_date_raw="2026-03-01"),
        posting("c", title="Dev", commitment=["Contract", "Part Time"]),
        posting(None, title="DEV", posted_date_raw="2026-03-01"),
        posting("untitled", workplace_countries=["NL", "NL"]),
    ]
    return jobs(spark, postings)


@pytest.mark.parametrize(
    "unmatched", ["c__", "too long to compile " * 20], ids=["inline", "join"]
)
def test_search_hits_and_match_counts_per_filter(spark, listed, unmatched):
    searches = [
        {"search_id": 1, "phrase": "c++ DEV", "country": "NL"},
        {"search_id": 2, "phrase": "0%)", "past_days": 30},
        {"search_id": 3, "phrase": "", "commitment_types": ["Contract", "Part Time"]},
        {"search_id": 4, "phrase": unmatched, "workplace_types": []},
    ]
    searches_df = make_df(spark, "searches", searches)
    today = lit(TODAY)
    hits_df = find_search_hits(listed, searches_df, today)
    assert rows(hits_df, "search_id", "id") == [(1, "a"), (2, "b"), (3, "c")]
    assert rows(count_filter_matches(listed, searches_df, today)) == [
        (1, 5, 2, 2, 5, 5, 5, 1),
        (2, 5, 1, 5, 3, 5, 5, 1),
        (3, 5, 4, 5, 5, 5, 1, 1),
        (4, 5, 0, 5, 5, 0, 5, 0),
    ]


def test_paginate_sorts_by_date_desc_nulls_last_and_respects_max_pages(spark, listed):
    searches = [
        {"search_id": 1, "phrase": "dev"},
        {"search_id": 2, "phrase": "dev", "max_pages": 1},
    ]
    hits_df = find_search_hits(listed, make_df(spark, "searches", searches), lit(TODAY))
    assert rows(paginate(hits_df, page_size=2), "search_id", "page", "pos", "id") == [
        (1, 0, 0, "a"),
        (1, 0, 1, "b"),
        (1, 1, 2, None),
        (1, 1, 3, "c"),
        (2, 0, 0, "a"),
        (2, 0, 1, "b"),
    ]


def test_paginate_fills_all_pages_up_to_max_pages_for_large_results(spark):
    page_limits = array(*(lit(limit).cast("int") for limit in (0, 25, 26, None)))
    hits_df = spark.range(2500).select(
        posexplode(page_limits).alias("search_id", "max_pages"),
        format_string("%04d", "id").alias("id"),
        lit(TODAY).alias("posted_date"),
    )
    correct_pos_df = paginate(hits_df).filter(col("pos") == col("id").cast("long"))
    assert rows(correct_pos_df.groupBy("search_id").count()) == [
        (1, 1000),
        (2, 1040),
        (3, 2500),
    ]


def test_relevance_prefers_rare_terms_and_short_texts_without_truncating(spark):
    texts = [
        ("rare", "Rust"),
        ("common", "dev"),
        (None, "DEV"),
        ("long", "word " * 50_000 + "dev"),
        ("other", "developer"),
        ("blank", None),
    ]
    searches_df = make_df(
        spark, "searches", [{"search_id": 1, "phrase": "rust dev, dev"}]
    )
    ranked_df = rank_by_relevance(
        make_df(spark, "id STRING, text STRING", texts), searches_df
    )
    assert rows(ranked_df, "hit_rank", "id") == [
        (1, "rare"),
        (2, "common"),
        (3, None),
        (4, "long"),
    ]
