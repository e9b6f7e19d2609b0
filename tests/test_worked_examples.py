"""Tests for reports, using inputs small enough to verify by hand."""

import random
from datetime import date, datetime

from skillsift.analytics import demand, employers, listings, salaries
from skillsift.analytics.feed import compute_arrival_delays, compute_page_yield
from skillsift.analytics.phrase_plan import plan_phrases
from skillsift.jobs.employers import write_employers
from skillsift.jobs.salvage import recover_postings
from skillsift.models.forecast import forecast_demand
from tests.builders import (
    RUN,
    make_feed_df,
    make_df,
    jobs,
    page,
    posting,
    sighting,
    taxonomy,
)
from tests.compare import assert_same_rows, rows


def run_timestamp(day: int) -> str:
    return f"202603{day:02}_080000"


def march_date(day: int) -> date:
    return date(2026, 3, day)


def make_sightings_df(spark, days_by_id: dict[str, list[int]], **fields):
    entries = enumerate(days_by_id.items())
    return make_feed_df(
        spark,
        [
            sighting(id, run_timestamp(d), n, **fields)
            for n, (id, days) in entries
            for d in days
        ],
    )


def test_survival_right_censors_open_postings(spark):
    sightings = make_sightings_df(
        spark, {"a": [1], "b": [1, 3], "c": [1, 6], "open": [28, 31]}, tools=["R"]
    )
    assert rows(
        listings.estimate_survival_by_skill(
            sightings, taxonomy(spark, "r"), march_date(31)
        )
    )[2:] == [
        ("r", 3, 2, 0, 0.75 * (1 - 1 / 3)),
        ("r", 5, 1, 1, 0.0),
    ]


def test_daily_listing_counts_fill_date_gaps(spark):
    assert rows(
        listings.compute_daily_listing_counts(
            make_sightings_df(spark, {"a": [1, 3], "b": [1], "c": [3]})
        )
    ) == [
        (march_date(1), 2, 1, 2),
        (march_date(2), 0, 0, 1),
        (march_date(3), 1, 2, 2),
    ]


def test_page_yield_attributes_posting_to_its_lowest_page(spark):
    positions = [("a", 1, 0), ("b", 1, 40), ("c", 1, 41), ("b", 2, 0), ("d", 2, 1)]
    sightings = make_feed_df(
        spark, [sighting(id, run_timestamp(day), pos) for id, day, pos in positions]
    )
    assert rows(compute_page_yield(sightings)) == [
        ("analyst", 0, 3, 3, 0.75),
        ("analyst", 1, 2, 1, 1.0),
    ]


def test_arrival_delays(spark):
    arrivals = [
        {**sighting("a"), "arrived_at": datetime(2026, 3, day, 23)}
        for day in (1, 1, 1, 4)
    ]
    delays = compute_arrival_delays(make_df(spark, "raw_postings", arrivals))
    assert rows(delays) == [(0, 3, 0.75), (3, 1, 1)]


def test_reverted_title_starts_new_version(spark):
    sightings = [
        sighting("a", run_timestamp(day), title=title)
        for day, title in enumerate("XXYX", 1)
    ]
    history = listings.build_change_history(make_feed_df(spark, sightings * 2))
    assert rows(
        history, "version_no", "title", "valid_from", "valid_to", "n_sightings"
    ) == [
        (1, "X", run_timestamp(1), run_timestamp(3), 2),
        (2, "Y", run_timestamp(3), run_timestamp(4), 1),
        (3, "X", run_timestamp(4), None, 1),
    ]


def test_reposts(spark):
    records = [
        ("a", "Dev", 1),
        ("b", " dev", 11),
        ("c", "DEV", 14),
        ("d", "Tester", 20),
    ]
    postings = [
        posting(
            id,
            title=title,
            company_name="X",
            location="Y",
            posted_date_raw=str(march_date(day)),
        )
        for id, title, day in records
    ]
    assert rows(listings.find_reposts(jobs(spark, postings))) == [
        ("b", march_date(11), "a", 10, 1),
        ("c", march_date(14), "b", 3, 2),
    ]


def test_rolling_employer_count_excludes_companies_outside_lookback(spark):
    company_days = [("X", 1), ("X", 2), ("Y", 4), ("Z", 5)]
    sightings = [
        sighting(str(day), run_timestamp(day), company_name=name, tools=["R"])
        for name, day in company_days
    ]
    counts = employers.count_rolling_employers(
        make_feed_df(spark, sightings), taxonomy(spark, "r"), look_back=2
    )
    assert rows(counts) == [
        (march_date(day), "r", n) for day, n in ((1, 1), (2, 1), (4, 2), (5, 2))
    ]


def test_hiring_profile(spark):
    common_fields = {"company_name": "X", "core_job_title": "Dev"}
    postings = [
        posting(
            "a",
            tools=["R", "SQL"],
            company_size=10,
            posted_date_raw="2026-03-05",
            **common_fields,
        ),
        posting(
            "b", tools=["SQL"], company_size=12, visa_sponsorship=True, **common_fields
        ),
        posting(
            "c", company_name="X", core_job_title="Tester", posted_date_raw="2026-03-02"
        ),
        posting("d", tools=["R"]),
    ]
    profiles = employers.build_hiring_profiles(
        taxonomy(spark, "r", "sql").tag(jobs(spark, postings))
    )
    assert rows(profiles) == [("X", 3, 2, 1, march_date(2), march_date(5), 12, "sql")]


def test_rollup_counts_each_job_once_per_level(spark):
    postings = [
        posting("a", tools=["SQL", "Scala"], workplace_type="Remote"),
        posting("b", tools=["SQL", "R"]),
        posting("c", workplace_type="Onsite"),
    ]
    terms = taxonomy(spark, "sql", "scala", "r")
    assert rows(demand.build_category_rollup(jobs(spark, postings), terms)) == [
        ("all", None, None, 2, 1, 0, 0, 1),
        ("category", "r", None, 1, 0, 0, 0, 1),
        ("category", "s", None, 2, 1, 0, 0, 1),
        ("skill", "r", "r", 1, 0, 0, 0, 1),
        ("skill", "s", "scala", 1, 1, 0, 0, 0),
        ("skill", "s", "sql", 2, 1, 0, 0, 1),
    ]


def test_forecast_extrapolates_weekly_linear_trend(spark):
    days = [9, 10, 16, 17, 18, 22]
    postings = [
        posting(str(day), tools=["R"], posted_date_raw=str(march_date(day)))
        for day in days
    ]
    forecast = forecast_demand(
        jobs(spark, postings), taxonomy(spark, "r"), march_date(22), 20, n_ahead=2
    )
    assert rows(forecast) == [
        ("r", march_date(23), 6.0, 6),
        ("r", march_date(30), 8.0, 6),
    ]


def test_salary_outliers(spark):
    bounds = {"a": (0, 4), "b": (0, 50), "c": (70, 60), "d": (0, 180), "e": (0, 181)}
    postings = [
        posting(id, salary_min=str(low), salary_max=str(high), salary_currency="EUR")
        for id, (low, high) in bounds.items()
    ]
    outliers = rows(
        salaries.find_salary_outliers(jobs(spark, postings)),
        "id",
        "median_salary",
        "reason",
    )
    assert outliers == [("a", 60, "low"), ("c", 60, "swapped"), ("e", 60, "high")]


def test_employer_name_variants_map_to_canonical_name(spark, tmp_path):
    names = ["Acme B.V.", " ACME  n.v.", "Acme B.V.", "B.V.", "\t"]
    jobs_df = jobs(
        spark, [posting(str(n), company_name=name) for n, name in enumerate(names)]
    )
    assert rows(write_employers(jobs_df, str(tmp_path)).drop("company_name")) == [
        *((id, "acme", "Acme B.V.", 2, 3) for id in "012"),
        ("3", "b.v.", "B.V.", 1, 1),
        ("4", None, None, None, None),
    ]


def test_recovers_only_postings_missing_from_all_batches(spark, tmp_path):
    successful_page = {**page("ok", 0, 0), "results": [posting("q-1-0")]}
    pages = make_df(
        spark,
        "result_pages",
        [page("q", 0, 1, "timeout"), page("q", 1, 2), successful_page],
    )
    recovered = recover_postings(pages, str(tmp_path))
    assert rows(recovered, "id", "page", "failure") == [("q-1-1", 1, "timeout")]
    assert rows(spark.read.parquet(f"{tmp_path}/failures.parquet")) == [
        (RUN, "q", "timeout")
    ]


def test_phrase_plan_matches_greedy_set_cover(spark):
    rng = random.Random(2)
    ids_by_query = {
        f"q{n:02}": set(rng.sample(range(300), rng.randint(1, 25))) for n in range(45)
    }
    sightings = [
        sighting(str(id), pos=id, query=query)
        for query, ids in ids_by_query.items()
        for id in ids
    ]
    covered, n_total, expected = (
        set(ids_by_query["q00"]),
        len(set().union(*ids_by_query.values())),
        [],
    )
    while len(covered) < n_total:
        neg_gain, query = min(
            (-len(ids - covered), query) for query, ids in ids_by_query.items()
        )
        covered |= ids_by_query[query]
        step = (
            query,
            len(ids_by_query[query]),
            -neg_gain,
            len(covered),
            len(covered) / n_total,
        )
        expected.append((len(expected) + 1, *step))
    assert_same_rows(
        plan_phrases(make_feed_df(spark, sightings), ["q00", "unused"]).collect(),
        expected,
    )
