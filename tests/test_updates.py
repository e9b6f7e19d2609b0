"""Tests for merges, idempotency and failure recovery in stored tables."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from skillsift.jobs import merge, retention
from skillsift.jobs.ingest import FileLoader
from skillsift.jobs.rebuild import JobTables
from skillsift.operators.cleaning import clean_jobs
from skillsift.operators.postings import stringify_array_columns
from skillsift.plans import inputs
from skillsift.plans.inputs import RUN_DATE
from skillsift.sources.keyed_table import BUCKET_BYTES, KeyedTable
from tests.awkward import make_edge_case_tables
from tests.builders import (
    make_arrow_table,
    batch,
    make_feed_df,
    make_df,
    posting,
    write_raw_file,
    sighting,
    taxonomy,
)
from tests.compare import rows
from tests.work import capture_stages

MONDAY = "20260302_080000"
TUESDAY = "20260303_080000"
WEDNESDAY = "20260304_080000"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), ["id"])


def values(spark, *pairs):
    return make_df(spark, "id STRING, value INT", list(pairs))


def test_appends_replaces_and_deletes_rows_by_key(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(values(spark, ("a", 1), ("a", 2), (None, 3), ("b", 4), ("c", 5)))
    initial_df = table.read()
    table.replace(
        values(spark, ("a", 6), (None, 7), ("b", None)), deleted=col("value").isNull()
    )
    table.append(values(spark, ("a", 8)))
    expected = [(None, 7), ("a", 6), ("a", 8), ("c", 5)]
    assert rows(table.read()) == expected
    assert initial_df.count() == 5

    table.compact()
    assert rows(table.read()) == expected
    assert all("snapshot" in file for file in table.read().inputFiles())


@pytest.mark.parametrize("n_stored, n_folders_read", [(1, 1), (50_000, 2)])
def test_compaction_does_not_rewrite_large_base_for_small_changes(
    spark, table, n_stored, n_folders_read
):
    table.append(values(spark, *((str(i), i) for i in range(n_stored))))
    for value in range(2):
        table.replace(values(spark, ("0", value)))
        table.compact_if_due(every=2)
    assert (
        len({Path(file).parent for file in table.read().inputFiles()}) == n_folders_read
    )
    assert table.read().count() == n_stored


@pytest.mark.parametrize("job", ["merge", "rebuild"])
def test_large_postings_file_is_split_across_tasks(
    spark, table, tmp_path, settings, job
):
    settings({"spark.sql.files.minPartitionNum": "1"})
    records = [
        sighting(str(n), pos=n, description_html=f"{n:06}" * 4000) for n in range(1700)
    ]
    file = tmp_path / "raw_postings.parquet"
    sightings = make_arrow_table(records, "raw_postings")
    pq.write_table(sightings, file, row_group_size=100, compression="none")
    tables = JobTables(spark, str(tmp_path))
    actions = {
        "merge": lambda: merge.merge_first_sightings(
            table, inputs.read_feed(spark, str(tmp_path))
        ),
        "rebuild": lambda: tables.write_jobs(inputs.jobs(spark, str(tmp_path))),
    }
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    scans = [
        stage for stage in capture_stages(spark, actions[job]) if stage.inputRecords()
    ]
    assert [stage.numTasks() for stage in scans] == [3]
    assert (table.read() if job == "merge" else tables.jobs()).count() == len(records)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_bytes


def test_small_merge_prunes_unaffected_buckets(spark, table, settings):
    settings({BUCKET_BYTES: "8000"})
    existing = [sighting(f"job {i}", TUESDAY, i) for i in range(5000)]
    merge.merge_first_sightings(table, make_feed_df(spark, existing))
    table.compact_if_due()
    settings({BUCKET_BYTES: str(1 << 30)})
    assert table.read().count() == 5000

    # Corrupt every file except the one holding the incoming id, so scanning any other would fail.
    bucket_files = list(Path(table.path).glob("*/key_bucket=*/*.parquet"))
    for file in Path(table.path).rglob("*.parquet"):
        if (
            file not in bucket_files
            or "job 7" not in pq.ParquetFile(file).read()["id"].to_pylist()
        ):
            footer_size = 8 + int.from_bytes(file.read_bytes()[-8:-4], "little")
            with file.open("r+b") as handle:
                handle.write(bytes(file.stat().st_size - footer_size))
            file.with_name(f".{file.name}.crc").unlink()
    incoming_df = make_feed_df(spark, [sighting("job 7", MONDAY)])
    merge.merge_first_sightings(table, incoming_df)
    assert len(bucket_files) >= 8
    assert rows(table.entries(of=incoming_df), "fetched_at", "replaced_a_row") == [
        (MONDAY, True)
    ]


def test_old_folders_expire_and_latest_label_is_retained(spark, table):
    for i in range(70):
        table.overwrite(values(spark, ("a", i)), label=f"batch-{i}")
        table.compact_if_due()
    table.overwrite(values(spark, ("a", -1)), label="batch-69")
    assert rows(table.read()) == [("a", 69)]
    assert len(list(Path(table.path).iterdir())) <= 2 * 16


def test_interrupted_expiry_completes_on_retry(spark, tmp_path, monkeypatch):
    live, archive = (
        retention.JobStore(spark, str(tmp_path / name)) for name in ("live", "old")
    )
    feed_df = make_feed_df(
        spark,
        [sighting(None, MONDAY, tools=["R"]), sighting("new", TUESDAY, tools=["R"])],
    )
    live.overwrite(clean_jobs(feed_df), taxonomy(spark, "r"))
    with monkeypatch.context() as patch:
        patch.setattr(live.jobs, "replace", lambda *_, **__: None)
        retention.expire_jobs(live, archive, feed_df, date(2026, 3, 4), look_back=1)
    for _ in range(2):
        retention.expire_jobs(live, archive, feed_df, date(2026, 3, 4), look_back=1)
    assert rows(live.contents()) == [("new", None, 1)]
    assert rows(archive.contents()) == [(None, None, 1)]


def test_labelled_append_is_idempotent(spark, table):
    for _ in range(2):
        table.append(values(spark, ("a", 1)), label="batch-0")
    assert rows(table.read()) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(values(spark, ("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'a' AS id", "IF(id < 7, 2, raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert rows(table.read()) == [("a", 1)]
    table.replace(values(spark, ("a", 3)))
    assert rows(table.read()) == [("a", 3)]


def test_incremental_merges_match_full_rebuild(spark, table):
    sightings = make_edge_case_tables()["raw_postings"]
    for records in (sightings[2::3], sightings[::3], sightings[1::3], sightings[::3]):
        merge.merge_first_sightings(
            table, make_feed_df(spark, records), run_date=RUN_DATE
        )
    rebuilt = stringify_array_columns(
        clean_jobs(make_feed_df(spark, sightings), run_date=RUN_DATE)
    )
    assert rows(stringify_array_columns(table.read()), *rebuilt.columns) == rows(
        rebuilt
    )
    assert set(rows(merge.build_merge_report(table, since=3), "merge_action")) == {
        ("kept",)
    }


def test_upsert_replaces_row_only_for_strictly_later_run(spark, table):
    existing = [sighting(id, TUESDAY, pos, title="old") for pos, id in enumerate("abc")]
    updates = [
        sighting("a", MONDAY, 7, title="stale"),
        sighting("b", TUESDAY, 7, title="same run"),
        sighting("c", WEDNESDAY, 7),
        sighting("d", MONDAY, 8, title="new"),
        sighting(None, MONDAY, 9),
    ]
    for records in (existing, updates, updates):
        merge.upsert_latest(table, make_feed_df(spark, records))
    assert rows(
        merge.build_merge_report(table, since=1), "id", "title", "merge_action"
    ) == [
        ("a", "old", "kept"),
        ("b", "old", "kept"),
        ("c", None, "replaced"),
        ("d", "new", "inserted"),
    ]


def test_late_arriving_row_does_not_restore_deleted_skills(spark, table):
    terms = taxonomy(spark, "sql", "r")
    for run, tools in ((MONDAY, ["SQL", "R"]), (WEDNESDAY, None), (TUESDAY, ["R"])):
        merge.sync_job_skills(
            table, make_feed_df(spark, [sighting("a", run, tools=tools)]), terms
        )
        table.compact()
    assert rows(table.read()) == []


def test_load_skips_already_ingested_files(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    loader = FileLoader(spark, str(tmp_path / "out"))
    write_raw_file(raw_dir, "b.json", batch("q", [posting("x")]))
    assert loader.load(str(raw_dir)) == 1
    write_raw_file(raw_dir, "b.json", batch("q", [posting("edited")]))
    assert loader.load(str(raw_dir)) == 0
    assert rows(loader.jobs.read(), "id") == [("x",)]
    assert loader.ledger.version() == 1


def test_compaction_after_interrupted_load_keeps_ledger_consistent(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    loader = FileLoader(spark, str(tmp_path / "out"))
    assert loader.load(str(raw_dir)) == 0
    write_raw_file(raw_dir, "a.json", batch("q", [posting("x"), posting("y")]))
    with monkeypatch.context() as patch:
        patch.setattr(loader.ledger, "append", lambda df: None)
        loader.load(str(raw_dir))
    loader.jobs.compact()
    loader.ledger.compact()
    assert loader.load(str(raw_dir)) == 1
    assert rows(loader.ledger.read(), "file_path", "n_new_jobs") == [("a.json", 2)]


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    out_dir = str(tmp_path / "out")
    write_raw_file(raw_dir, "b.json", batch("q", [posting("x"), posting(None)]))

    def raise_interrupted(*_):
        raise InterruptedError

    interrupted_loader = FileLoader(spark, out_dir)
    monkeypatch.setattr(interrupted_loader.ledger, "append", raise_interrupted)
    with pytest.raises(InterruptedError):
        interrupted_loader.load(str(raw_dir))

    write_raw_file(raw_dir, "a.json", batch("q", [posting("x"), posting("y"), None]))
    restarted_loader = FileLoader(spark, out_dir)
    assert restarted_loader.load(str(raw_dir)) == 2
    stored = rows(restarted_loader.jobs.read(), "id", "file_path")
    assert stored == [(None, "b.json"), ("x", "b.json"), ("y", "a.json")]
    assert rows(restarted_loader.ledger.read()) == [
        ("a.json", 1, True, 3, 1),
        ("b.json", 1, True, 2, 2),
    ]
