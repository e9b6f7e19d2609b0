"""Tests that splitting large batch files across tasks gives the same result as whole-file reads."""

import json

import pytest

from skillsift.jobs import collect
from skillsift.plans import collection
from skillsift.sources import raw_folder
from tests.builders import batch, make_df, page, write_raw_file, sighting, write_dataset
from tests.compare import rows


@pytest.fixture
def small_tasks(settings):
    settings(
        {
            "spark.skillsift.wholeFileBytes": "90",
            "spark.sql.files.maxPartitionBytes": "4000",
        }
    )


@pytest.mark.usefixtures("small_tasks")
def test_search_results_can_exceed_whole_file_read_limit(spark, tmp_path, settings):
    settings({"spark.sql.sources.binaryFile.maxLength": "4000"})
    matching_fields = {
        "title": "Data Analyst",
        "posted_date_raw": "2026-03-01",
        "workplace_countries": ["NL"],
        "workplace_type": "Remote",
        "commitment": ["Contract"],
        "description_html": 'é\r\n]}\n,"jobs":[\n',
    }
    postings = [sighting(f"j{n:02}", pos=n, **matching_fields) for n in range(50)]
    searches = [{"search_id": 1, "phrase": "analyst"}]
    data_dir = write_dataset(tmp_path, raw_postings=postings, searches=searches)
    hits_df = collection.export_search_batches(spark, data_dir)
    assert rows(hits_df, "pos", "id", "total_results") == [
        (n, f"j{n:02}", 50) for n in range(50)
    ]
    runs_df = collection.run_default_search(
        spark, data_dir, starts=[collection.inputs.RUN_STARTED]
    )
    assert rows(runs_df, "total_results", "n_new") == [(0, 0), (0, 0), (50, 50)]


@pytest.mark.usefixtures("small_tasks", "spread_out")
def test_split_reads_match_whole_file_reads_for_any_layout(spark, tmp_path):
    pages = [*(page("c++ é", page_no, 40) for page_no in range(9)), page("c++ é", 9, 1)]
    collect.collect_batches(make_df(spark, "result_pages", pages), str(tmp_path))

    # Synthetic test files, most of them intentionally malformed.
    records = [{"id": "a"}, None, {"id": None}, {"id": "b"}]
    header = json.dumps(
        {**batch("PHRASE", records), "jobs": []}, separators=(",", ":")
    )[:-2]
    text = "\n".join([header, ",\n".join(map(json.dumps, records)), "]}\n"])
    variants = {
        "odd name: 100% é+": text,
        "indented": json.dumps(batch("PHRASE", records), indent=2),
        "cut off": text[:-3],
        "doubled": text * 2,
        "marked": "\ufeff" + text,
        "miscounted": text.replace(":4,", ":5,"),
        "no comma": text.replace("null,", "null"),
        "last comma": text.replace('"b"}', '"b"},'),
        "broken line": text.replace('"a"}', '"a"'),
        "wrapped": text.replace('"b"', '\n"b"'),
        "old/nested": text,
    }
    for name, variant in variants.items():
        write_raw_file(tmp_path, f"{name}.json", variant.replace("PHRASE", name))

    splits_df = raw_folder.read_saved_ids(spark, str(tmp_path))
    whole_files_df = raw_folder.read_batches(spark, str(tmp_path))
    split_queries_df = splits_df.filter("first_pos > 0").select("query").distinct()
    assert rows(split_queries_df) == [("c++ é",), ("odd name: 100% é+",)]
    for build_report in (collect.list_saved_hits, collect.describe_runs):
        assert rows(build_report(splits_df)) == rows(build_report(whole_files_df))
