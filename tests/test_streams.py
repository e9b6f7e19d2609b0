"""Check that streaming output matches batch output regardless of input splits and restarts."""

import os
import random
import re
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from skillsift.operators.postings import flatten
from skillsift.plans import inputs
from skillsift.plans.sql import get_plan_sql
from skillsift.schema import FEED_SORT_COLUMNS
from skillsift.sources.dataset import TABLES, read_table, stream_table
from skillsift.sources.keyed_table import KeyedTable
from skillsift.sources.raw_folder import stream_batches
from skillsift.streaming import demand, listings, monitoring, tables
from skillsift.streaming.runner import first_arrivals
from tests.awkward import make_edge_case_tables
from tests.builders import append_table_file, write_raw_file, sighting, taxonomy
from tests.compare import assert_same_rows, connect, rows
from tests.work import capture_stages


@pytest.fixture
def replay(monkeypatch, tmp_path):
    """Feed randomly ordered rows to a stream in three batches, restarting between batches.

    The second run crashes right after its first write, before Spark commits the micro-batch,
    forcing the restart to reprocess it. That micro-batch's timestamp in the offset log is also
    set to decades before the first batch to simulate the clock moving backwards.
    """
    original_commit = KeyedTable._commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise InterruptedError

    def run(records, write_batch, start_stream):
        shuffled = random.Random(3).sample(records, len(records))
        for batch_index in range(3):
            write_batch(shuffled[batch_index::3])
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(KeyedTable, "_commit", commit_and_crash)
                    start_stream().result()
                offset_log = tmp_path / "table/_checkpoint/offsets/1"
                offset_log.write_text(
                    re.sub(
                        r'(?<="batchTimestampMs":)\d+', "1000", offset_log.read_text()
                    )
                )
                offset_log.with_name(".1.crc").unlink(missing_ok=True)
            else:
                result_df = start_stream().result()
        return result_df

    return run


def assert_equals_batch_result(df, plan_name, data_dir, ignore_column=None):
    with connect(data_dir) as connection:
        expected = connection.sql(get_plan_sql(plan_name))
        columns = [name for name in expected.columns if name != ignore_column]
        assert_same_rows(rows(df, *columns), expected.select(*columns).fetchall())


def test_page_stream_matches_batch_result(spark, awkward_dir, tmp_path, replay):
    def start_stream():
        pages_df = stream_table(spark, str(tmp_path), "result_pages")
        return monitoring.live_run_progress(pages_df, f"{tmp_path}/table")

    pages = make_edge_case_tables()["result_pages"]
    result_df = replay(
        pages,
        lambda records: append_table_file(tmp_path, "result_pages", records),
        start_stream,
    )
    assert_equals_batch_result(result_df, "stream_fetch_progress", awkward_dir)


def test_file_stream_ingests_files_regardless_of_mtime(
    spark, awkward_dir, tmp_path, replay
):
    raw_dir = tmp_path / "raw"
    decreasing_mtimes = iter(range(1_700_000_000, 0, -10_000_000))

    def write_files(files):
        for file in files:
            write_raw_file(raw_dir, file["file_path"], file["body"])
            os.utime(raw_dir / file["file_path"], (0, next(decreasing_mtimes)))

    def start_stream():
        return tables.live_jobs(
            stream_batches(spark, str(raw_dir)), f"{tmp_path}/table"
        )

    result_df = replay(make_edge_case_tables()["raw_files"], write_files, start_stream)
    assert_equals_batch_result(result_df, "stream_raw_files_to_jobs", awkward_dir)


def test_file_stream_without_json_files_produces_empty_table(spark, tmp_path):
    write_raw_file(tmp_path / "raw", "draft.json.tmp", "{")
    stream = tables.live_jobs(
        stream_batches(spark, f"{tmp_path}/raw"), f"{tmp_path}/table"
    )
    assert rows(stream.result(), "id", "title") == []


def test_late_record_merges_two_listing_periods_in_running_stream(spark, tmp_path):
    first, middle, last = (
        sighting("a", f"202603{day}_080000") for day in ("01", "15", "29")
    )
    append_table_file(tmp_path, "raw_postings", [first, last])
    feed_df = inputs.read_feed_stream(spark, str(tmp_path))
    stream = listings.live_listing_spells(
        feed_df, f"{tmp_path}/table", interval="1 second"
    )
    table, query = stream.table, stream.query
    try:
        query.processAllAvailable()
        assert rows(table.read(), "n_sightings") == [(1,), (1,)]
        append_table_file(tmp_path, "raw_postings", [middle, last])
        query.processAllAvailable()
        assert rows(table.read(), "n_sightings") == [(3,)]
    finally:
        query.stop()


def run_window_demand(spark, folder, **options):
    feed_df = inputs.read_feed_stream(spark, str(folder))
    terms = taxonomy(spark, "sql")
    return demand.live_window_demand(
        feed_df, terms, f"{folder}/table", **options
    ).result()


def test_duplicates_within_a_week_are_not_shuffled_once_per_window(spark, tmp_path):
    records = [
        sighting("a", f"2026030{2 + n % 7}_080000", n, tools=["SQL"])
        for n in range(100)
    ]
    append_table_file(tmp_path, "raw_postings", records)
    stages = capture_stages(spark, lambda: run_window_demand(spark, tmp_path))
    assert (
        len(records)
        <= sum(stage.shuffleWriteRecords() for stage in stages)
        < 2 * len(records)
    )


def test_window_demand_handles_missing_values_and_week_boundaries(spark, tmp_path):
    sunday = sighting("a", "20260301_235959", tools=["SQL", None, "T-SQL"])
    monday = sighting("b", "20260302_000000", tools=["SQL"])
    undated = {**sunday, "fetched_at": None}
    excluded = [sighting(None, tools=["SQL"]), sighting("c", tools=[]), sighting("d")]
    append_table_file(
        tmp_path, "raw_postings", [sunday, monday, undated, *excluded] * 2
    )
    counts = (
        run_window_demand(spark, tmp_path, n_weeks=2)
        .select("window_start", "n_jobs")
        .collect()
    )
    expected = {
        None: 1,
        date(2026, 2, 16): 1,
        date(2026, 2, 23): 2,
        date(2026, 3, 2): 1,
    }
    assert dict(counts) == expected


def test_checkpoint_with_per_window_state_accepts_late_records(
    spark, tmp_path, monkeypatch
):
    append_table_file(
        tmp_path, "raw_postings", [sighting("a", "20260309_080000", tools=["SQL"])]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            demand,
            "first_arrivals",
            lambda weeks, expand: first_arrivals(expand(weeks)),
        )
        run_window_demand(spark, tmp_path)
    append_table_file(
        tmp_path, "raw_postings", [sighting("a", "20260302_080000", tools=["SQL"])]
    )
    expected = [(date(2026, 2, 9) + timedelta(weeks=n), "sql", 1) for n in range(5)]
    assert sorted(run_window_demand(spark, tmp_path).collect()) == expected


def test_stream_compacts_output_table_and_preserves_counts(spark, tmp_path):
    for pos in range(19):
        append_table_file(
            tmp_path, "raw_postings", [sighting("a", pos=pos), sighting("a", pos=0)]
        )
    reader = spark.readStream.schema(TABLES["raw_postings"]).option(
        "maxFilesPerTrigger", 1
    )
    feed_df = flatten(
        reader.parquet(f"{tmp_path}/raw_postings.parquet"), FEED_SORT_COLUMNS
    )
    coverage_df = monitoring.live_daily_coverage(feed_df, f"{tmp_path}/table").result()
    assert rows(coverage_df, "n_postings") == [(19,)]
    assert len({os.path.dirname(file) for file in coverage_df.inputFiles()}) == 3


def test_stream_supports_taxonomy_too_large_to_inline(spark, tmp_path):
    append_table_file(
        tmp_path, "raw_postings", [sighting("a", tools=["T-SQL", "SQL", "Rust"])]
    )
    feed_df = inputs.read_feed_stream(spark, str(tmp_path))
    terms = taxonomy(spark, "sql", "r", max_inline=0)
    assert rows(demand.live_top_skills(feed_df, terms, f"{tmp_path}/top").result()) == [
        (1, "sql", 1)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
