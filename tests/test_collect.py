"""Tests for writing raw batches, checking the files on disk with a standard JSON parser."""

import json
from datetime import datetime

import pytest

from skillsift.jobs import archive, collect
from skillsift.operators.postings import unnest_records
from skillsift.sources.dataset import read_table
from skillsift.sources.raw_folder import read_batches, restore_folder
from tests.builders import RUN, batch, make_df, page, write_raw_file, sighting
from tests.compare import rows


def read_saved_files(directory) -> dict[str, dict]:
    return {
        path.name: json.loads(path.read_bytes()) for path in sorted(directory.iterdir())
    }


def ids(payload: dict) -> list[str]:
    return [job["id"] for job in payload["jobs"]]


def test_only_complete_fetches_are_saved(spark, tmp_path, caplog):
    complete_pages = [page("a b", 0, 40), page("a b", 1, 2)]
    other_pages = [
        page("a b", 2, 5),
        page("none", 0, None),
        page("failed", 0, None, error="timeout"),
    ]
    pages_df = make_df(
        spark,
        "result_pages",
        [*other_pages, *complete_pages[::-1], *complete_pages, page("open", 0, 40)],
    )
    write_raw_file(tmp_path, "earlier.json", batch("earlier", []))
    for _ in range(2):
        assert collect.collect_batches(pages_df, str(tmp_path)) == 2
        assert read_saved_files(tmp_path) == {
            f"{RUN}_a_b.json": batch(
                "a b", complete_pages[0]["results"] + complete_pages[1]["results"]
            ),
            f"{RUN}_none.json": batch("none", []),
            "earlier.json": batch("earlier", []),
        }
    assert f"{RUN} (42)" in caplog.text
    assert (
        f"2 phrases failed and were not saved. Latest: 'failed' in {RUN}: timeout"
        in caplog.text
    )


def test_no_warning_when_run_reaches_target(spark, tmp_path, caplog):
    pages = [*(page("q", page_no, 40) for page_no in range(12)), page("q", 12, 20)]
    collect.collect_batches(make_df(spark, "result_pages", pages), str(tmp_path))
    assert "too few" not in caplog.text


def test_max_pages_ends_fetch_before_failed_page(spark, tmp_path):
    pages_df = make_df(
        spark,
        "result_pages",
        [page("q", 0, 40), page("q", 1, 40), page("q", 2, 0, "x")],
    )
    collect.collect_batches(pages_df, str(tmp_path), max_pages=2)
    assert [
        payload["total_results"] for payload in read_saved_files(tmp_path).values()
    ] == [80]
    with pytest.raises(ValueError):
        collect.collect_batches(pages_df, str(tmp_path), max_pages=0)


def test_large_batch_writes_single_file_and_smaller_batch_overwrites_it(
    spark, tmp_path
):
    pages = [*(page("q", page_no, 40) for page_no in range(800)), page("q", 800, 1)]
    assert (
        collect.collect_batches(
            make_df(spark, "result_pages", pages[::-1]), str(tmp_path)
        )
        == 1
    )
    expected = batch("q", [job for row in pages for job in row["results"]])
    assert read_saved_files(tmp_path) == {f"{RUN}_q.json": expected}
    collect.collect_batches(
        make_df(spark, "result_pages", [page("q", 0, 0)]), str(tmp_path)
    )
    assert read_saved_files(tmp_path) == {f"{RUN}_q.json": batch("q", [])}


def test_pages_per_file_splits_batch_across_files(spark, tmp_path):
    pages = [*(page("q", page_no, 40) for page_no in range(4)), page("q", 4, 0)]
    collect.collect_batches(
        make_df(spark, "result_pages", pages), str(tmp_path), pages_per_file=2
    )
    expected_ids = [job["id"] for row in pages for job in row["results"]]
    assert [ids(payload) for payload in read_saved_files(tmp_path).values()] == [
        expected_ids[:80],
        expected_ids[80:],
    ]
    summary_df = collect.describe_batches(read_batches(spark, str(tmp_path)))
    assert rows(summary_df, "total_results", "first_id", "last_id") == [
        (160, "q-0-0", "q-3-39")
    ]


@pytest.mark.usefixtures("spread_out")
def test_export_preserves_hit_order_across_files(spark, tmp_path):
    postings = [
        sighting(
            f"j{day:02}", pos=day, title="Dev", posted_date_raw=f"2026-03-{day:02}"
        )
        for day in range(1, 26)
    ]
    searches_df = make_df(spark, "searches", [{"phrase": "dev"}])
    postings_df = make_df(spark, "raw_postings", postings)
    started_at = datetime(2026, 3, 31)
    assert (
        collect.export_searches(
            postings_df, searches_df, str(tmp_path), started_at, piece_size=10
        )
        == 3
    )
    hits_df = collect.list_saved_hits(read_batches(spark, str(tmp_path)), piece_size=10)
    newest_first = [(pos, f"j{25 - pos:02}", 25) for pos in range(25)]
    assert rows(hits_df, "pos", "id", "total_results") == newest_first


def test_split_and_archive_round_trip_preserves_postings(spark, awkward_dir, tmp_path):
    raw_dir = str(tmp_path / "raw")
    archive_dir = str(tmp_path / "archive")
    batches_df = read_table(spark, awkward_dir, "raw_batches")
    collect.split_batches(batches_df, raw_dir, piece_size=7)
    assert (
        max(
            len(payload["jobs"])
            for payload in read_saved_files(tmp_path / "raw").values()
        )
        == 7
    )
    archive.write_archive(read_batches(spark, raw_dir), archive_dir)

    key_cols = ["fetched_at", "query"]
    original_df = unnest_records(batches_df.distinct(), key_cols).orderBy(
        *key_cols, "pos"
    )
    restored_df = archive.read_archive(spark, archive_dir).orderBy(
        *key_cols, "file_path", "pos"
    )
    assert (
        restored_df.select(*key_cols, "posting").collect()
        == original_df.select(*key_cols, "posting").collect()
    )


def test_restore_rejects_path_traversal(spark, tmp_path):
    files_df = make_df(
        spark, "file_path STRING, body STRING", [("../escaped.json", "{}")]
    )
    with pytest.raises(Exception, match="does not lie below the folder"):
        restore_folder(files_df, str(tmp_path / "raw"))
    assert not (tmp_path / "escaped.json").exists()
