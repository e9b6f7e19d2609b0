"""End-to-end tests for the full rebuild, from three small raw files to the published tables."""

import logging
from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from skillsift.analytics.schema_drift import profile_fields
from skillsift.jobs.inspection import (
    inspect_folder,
    profile_folder,
    scan_folder,
    validate_postings,
)
from skillsift.jobs.rebuild import JobTables, rebuild
from skillsift.schema import JOB_SUMMARY_COLUMNS
from skillsift.sources.raw_folder import parse_batches
from tests.builders import (
    batch,
    make_df,
    jobs,
    posting,
    write_raw_file,
    sighting,
    taxonomy,
)
from tests.compare import rows

RUN_DATE = date(2026, 3, 2)


@pytest.fixture
def raw(tmp_path):
    analyst_postings = [
        posting(
            "j1", title="Analyst", tools=["SQL", "Power BI", "Python"], salary_max=55000
        ),
        posting(
            "j2",
            tools=["PostgreSQL", "R&D"],
            posted_date_raw="2026-02-28T23:30:00-05:00",
        ),
        posting(
            "j3", tools=[], salary_max=0, workplace_countries=["NL"], objectID="j3"
        ),
        posting(None, title="No id A", tools=["Excel"]),
    ]
    developer_postings = [
        posting("j1", title="Analyst (repost)", tools=["Tableau"]),
        posting(
            "j4", tools=["Python", "PySpark", "CI/CD", "python"], salary_max="80000.5"
        ),
        posting("j5", salary_min=50000),
        posting(None, title="No id B", tools=["Git"]),
    ]
    folder = tmp_path / "raw folder"
    write_raw_file(folder, "1.json", batch("business analyst", []))
    write_raw_file(folder, "2.json", batch("data analyst", analyst_postings))
    write_raw_file(folder, "3.json", batch("python developer", developer_postings))
    return folder


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


def test_rebuild_is_idempotent(spark, raw, out_dir):
    for _ in range(2):
        tables = rebuild(spark, str(raw), out_dir, RUN_DATE)
        assert len(tables.jobs().columns) == 26
        assert dict(tables.jobs().dtypes)["technical_tools"] == "array<string>"
        assert set(rows(tables.jobs(), "ingestion_date")) == {(RUN_DATE,)}
        assert rows(tables.jobs(), "id", "title", "posted_date", "salary_max") == [
            (None, "No id A", None, None),
            ("j1", "Analyst", None, 55000.0),
            ("j2", None, date(2026, 2, 28), None),
            ("j3", None, None, 0.0),
            ("j4", None, None, 80000.5),
            ("j5", None, None, None),
        ]
        single_job_skills = [
            "ci/cd",
            "excel",
            "postgresql",
            "power bi",
            "pyspark",
            "r",
            "sql",
        ]
        assert rows(tables.top_skills()) == [
            (1, "python", 2, 6),
            *((rank, skill, 1, 6) for rank, skill in enumerate(single_job_skills, 2)),
        ]


def test_rebuild_raises_when_folder_has_no_json_files(spark, tmp_path, out_dir):
    write_raw_file(tmp_path, "old/1.json", batch("analyst", []))
    for folder in (tmp_path, tmp_path / "missing"):
        with pytest.raises(FileNotFoundError):
            rebuild(spark, str(folder), out_dir, taxonomy=taxonomy(spark))


def test_strict_mode_failure_preserves_published_tables(spark, raw, out_dir):
    terms = taxonomy(spark, "sql")
    tables = rebuild(spark, str(raw), out_dir, taxonomy=terms, strict=True)
    write_raw_file(raw, "4.json", batch("tester", [posting("j6", salary_max="50k")]))
    with pytest.raises(PySparkException, match="Unreadable salary: '50k'"):
        rebuild(spark, str(raw), out_dir, taxonomy=terms, strict=True)
    assert tables.in_step()
    assert tables.jobs().count() == 6


def test_failed_write_leaves_published_tables_readable(spark, raw, out_dir):
    tables = rebuild(spark, str(raw), out_dir, taxonomy=taxonomy(spark, "sql"))
    failing_df = jobs(spark, [posting("a")]).withColumn(
        "title", raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException):
        tables.write_jobs(failing_df)
    assert tables.in_step()
    assert rows(tables.top_skills()) == [(1, "sql", 1, 6)]


def test_run_date_defaults_to_today(spark):
    session_tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    start_date = datetime.now(session_tz).date()
    [(ingestion_date,)] = rows(jobs(spark, [posting("a")]), "ingestion_date")
    assert start_date <= ingestion_date <= datetime.now(session_tz).date()


def test_parsing_nulls_malformed_elements_and_rejects_files_with_trailing_text(spark):
    # These malformed files are synthetic test data.
    valid_json = '{"jobs":[{"id":"a"}]}'
    suffixes = [',"x":1', f',"batch":{valid_json}', f",{valid_json}", "]}", " x", ","]
    bodies = {
        "mixed.json": '{"total_results":5,"jobs":[{"id":"a"},1,"b",[{"id":"x"}],{"id":"c"}]}',
        **{
            f"trailing {i}.json": valid_json + suffix
            for i, suffix in enumerate(suffixes)
        },
    }
    files_df = make_df(spark, "file_path STRING, body STRING", list(bodies.items()))
    assert rows(
        parse_batches(files_df), "file_path", "readable", "total_results", "jobs.id"
    ) == [
        ("mixed.json", True, 5, ["a", None, None, None, "c"]),
        *((name, False, None, None) for name in list(bodies)[1:]),
    ]
    assert ("id", "string", 2, 1, "mixed.json") in rows(profile_fields(files_df))


def test_inspect_folder_reports_raw_values_of_first_posting(spark, tmp_path, caplog):
    first_posting = {"_geoloc": [{"lat": 52}], "a/b~": True, "id": "7", "gone": None}
    write_raw_file(tmp_path, "1.json", batch("q", [first_posting, posting("other")]))
    write_raw_file(tmp_path, "2.json", batch("q", []))
    with caplog.at_level(logging.INFO, "skillsift"):
        values_df = inspect_folder(spark, str(tmp_path))
    assert rows(values_df.drop("file_path")) == [
        ("", "object", None, None),
        ("/_geoloc", "array", None, None),
        ("/_geoloc/0", "object", None, None),
        ("/_geoloc/0/lat", "number", None, 52.0),
        ("/a~1b~0", "boolean", "true", None),
        ("/gone", "null", None, None),
        ("/id", "string", "7", None),
    ]
    assert '"lat": 52\n' in caplog.text


def test_resume_completes_interrupted_build_from_stored_jobs(spark, out_dir):
    terms = taxonomy(spark, "sql", "r")
    tables = JobTables(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        tables.resume(terms)
    tables.write(jobs(spark, [posting("a", title="Old", tools=["SQL"])]), terms)
    assert not tables.resume(terms)

    tables.write_jobs(jobs(spark, [posting("a", title="New", tools=["R"])]))
    assert not tables.in_step()
    assert rows(tables.job_skills(), "title", "skill") == [("Old", "sql")]
    assert JobTables(spark, out_dir).resume(terms)
    assert rows(tables.job_skills(), *JOB_SUMMARY_COLUMNS) == rows(
        tables.jobs(), *JOB_SUMMARY_COLUMNS
    )
    assert tables.in_step()


def test_retag_does_not_rewrite_jobs_table(spark, tmp_path):
    tables = JobTables(spark, str(tmp_path))
    jobs_df = jobs(spark, [posting(None, tools=["SQL", "R", "Go"])])
    tables.write(jobs_df, taxonomy(spark, "sql", "r"))
    files_before = sorted((tmp_path / "jobs.parquet").iterdir())
    changes_df = tables.retag(taxonomy(spark, "r", "go"))
    assert rows(changes_df) == [
        (None, "go", "added", None, "g"),
        (None, "sql", "removed", "s", None),
    ]
    assert sorted((tmp_path / "jobs.parquet").iterdir()) == files_before


def test_unreadable_files_are_quarantined(spark, raw, out_dir):
    # These malformed files are synthetic test data.
    corrupt = {
        "cut.json": '{"jobs": [{"id": "x"}',
        "empty.json": "",
        "page.json": "<html></html>",
    }
    for name, body in corrupt.items():
        write_raw_file(raw, name, body)
    write_raw_file(
        raw, "odd_type.json", {"total_results": "many", "jobs": [posting("y", tools=7)]}
    )
    report_df = scan_folder(spark, str(raw), out_dir)
    assert rows(spark.read.parquet(out_dir), "file_path") == [
        (name,) for name in corrupt
    ]
    assert ("odd_type.json", True, 1) in rows(
        report_df, "file_path", "readable", "n_postings"
    )


def test_profile_reports_counts_and_first_posting_per_file(spark, raw, caplog):
    with caplog.at_level(logging.INFO, "skillsift"):
        profile_df = profile_folder(spark, str(raw))
    assert rows(profile_df) == [
        ("1.json", 0, 0, 0, 0, None, None, None, None, None),
        ("2.json", 4, 3, 1, 1, 0.75, 0.25, 0.25, "j1", "Analyst"),
        ("3.json", 4, 3, 1, 0, 0.75, 0.25, 0.0, "j1", "Analyst (repost)"),
    ]
    assert "2.json" in caplog.text
    assert "technical_tools" in caplog.text


def test_validation_routes_each_posting_to_exactly_one_table(spark, tmp_path):
    valid = sighting("good", pos=0)
    invalid = sighting("bad", pos=1, salary_min="", posted_date_raw="x")
    postings_df = make_df(
        spark, "raw_postings", [valid, valid, invalid, invalid, sighting(None, pos=2)]
    )
    with pytest.raises(ValueError, match="bad_date"):
        validate_postings(postings_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())

    validate_postings(postings_df, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/accepted.parquet"), "id") == [("good",)]
    assert rows(
        spark.read.parquet(f"{tmp_path}/quarantine.parquet"), "id", "problems.problem"
    ) == [
        (None, ["missing_id"]),
        ("bad", ["bad_date", "bad_salary_min"]),
    ]
