"""Tests that jobs writing raw files send text to Python workers in small Arrow batches."""

import json
from datetime import datetime

import pytest
from pyspark import AccumulatorParam

from skillsift.plans import get_all_plans
from skillsift.sources.raw_folder import restore_folder
from tests.builders import batch, make_df, page, posting, write_dataset

PLANS = [
    "build_jobs_table",
    "rebuild_from_archive",
    "archive_as_json_lines",
    "collect_and_rebuild",
]


@pytest.fixture(scope="module")
def wordy_dir(spark, tmp_path_factory):
    """Write a dataset with 8 MB of postings, as both raw files and result pages."""
    postings_by_query = {
        f"q{n}": [posting(str(n), tools=["SQL"], description_html="word " * 40_000)]
        for n in range(40)
    }
    modified_at = datetime(2026, 3, 1)
    return write_dataset(
        tmp_path_factory.mktemp("wordy"),
        raw_files=[
            {
                "file_path": f"{q}.json",
                "modified_at": modified_at,
                "body": json.dumps(batch(q, jobs)),
            }
            for q, jobs in postings_by_query.items()
        ],
        result_pages=[
            {**page(q, 0, 0), "results": jobs} for q, jobs in postings_by_query.items()
        ],
        skill_terms=[{"skill": "sql", "skill_category": "languages", "term_no": 0}],
    )


@pytest.mark.parametrize("name", PLANS)
def test_plans_limit_arrow_batch_size(spark, wordy_dir, settings, monkeypatch, name):
    settings({"spark.sql.shuffle.partitions": "1"})
    n_bytes = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def record_size(arrow_batch):
        n_bytes.add(arrow_batch.nbytes)
        n_oversized.add(int(arrow_batch.nbytes > 2_000_000))
        return arrow_batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(record_size, batches)), schema)

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    assert get_all_plans()[name](spark, wordy_dir).collect()
    assert n_bytes.value > 8_000_000
    assert n_oversized.value == 0


@pytest.fixture(scope="module")
def one_batch_dir(spark, tmp_path_factory):
    """Write a dataset with a single 6 MB batch, as both a raw file and a result page."""
    jobs = [
        posting(str(n), tools=["SQL"], description_html="10 € " * 30_000)
        for n in range(30)
    ]
    body = json.dumps(batch("analyst", jobs), ensure_ascii=False)
    return write_dataset(
        tmp_path_factory.mktemp("one_batch"),
        raw_files=[
            {"file_path": "a.json", "modified_at": datetime(2026, 3, 1), "body": body}
        ],
        result_pages=[{**page("analyst", 0, 0), "results": jobs}],
        skill_terms=[{"skill": "sql", "skill_category": "languages", "term_no": 0}],
    )


@pytest.fixture
def largest_chunk(spark, monkeypatch):
    """Return an accumulator tracking the largest Arrow batch sent to a Python worker, in bytes."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        addInPlace = staticmethod(max)

    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def record_size(arrow_batch):
        max_batch_bytes.add(arrow_batch.nbytes)
        return arrow_batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(record_size, batches)), schema)

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    return max_batch_bytes


def test_large_files_are_restored_byte_for_byte(spark, tmp_path, largest_chunk):
    bodies = {
        "empty.json": "",
        "wide.json": "".join(f"{n}é€😀" for n in range(400_000)),
        "old/small.json": "{}",
        **{f"{n}.json": "x" * n for n in ((1 << 20) - 1, 1 << 20, (1 << 20) + 1)},
    }
    files_df = make_df(
        spark, "file_path STRING, body STRING", list(bodies.items())
    ).coalesce(1)
    assert restore_folder(files_df, str(tmp_path)) == len(bodies)
    for name, body in bodies.items():
        assert (tmp_path / name).read_bytes() == body.encode()
    assert 0 < largest_chunk.value < 2_000_000


def test_rebuild_processes_large_file_in_chunks(spark, one_batch_dir, largest_chunk):
    skills_df = get_all_plans()["rebuild_from_archive"](spark, one_batch_dir)
    assert skills_df.select("skill", "n_jobs", "total_jobs").collect() == [
        ("sql", 30, 30)
    ]
    assert 0 < largest_chunk.value < 2_000_000


def test_archive_processes_large_file_in_chunks(spark, one_batch_dir, largest_chunk):
    totals_df = get_all_plans()["archive_as_json_lines"](spark, one_batch_dir)
    assert totals_df.collect() == [("20260301", 1, 30, 30, 30 * 150_000)]
    assert 0 < largest_chunk.value < 2_000_000


def test_collect_processes_large_page_in_chunks(spark, one_batch_dir, largest_chunk):
    counts_df = get_all_plans()["collect_and_rebuild"](spark, one_batch_dir)
    assert counts_df.collect() == [("sql", "languages", 30)]
    assert 0 < largest_chunk.value < 2_000_000
