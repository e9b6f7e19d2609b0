"""End-to-end CLI tests, from collecting result pages to reporting."""

import pytest

from skillsift.cli import main
from skillsift.sources.keyed_table import KeyedTable
from tests.builders import page, posting, write_raw_file, write_dataset


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_pipeline_commands_end_to_end(spark, tmp_path, run):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    live_dir = tmp_path / "live"
    postings = [posting("a", tools=["SQL", "Rust"]), posting("b", tools=["T-SQL"])]
    data_dir = write_dataset(
        tmp_path, result_pages=[{**page("analyst", 0, 0), "results": postings}]
    )
    write_raw_file(tmp_path, "terms.json", {"systems": ["Rust"]})

    assert run("collect", data_dir, raw_dir) == "1filessaved\n"
    assert "|true|analyst|" in run("scan", raw_dir, output_dir / "unreadable")
    assert "_analyst.json|2|2|0|0|" in run("profile", raw_dir)
    assert "|1|sql|2|2|" in run(
        "rebuild", raw_dir, output_dir, "--run-date", "2026-03-02"
    )
    assert run("resume", output_dir) == "Nothingtofinish\n"
    assert "|added|1|" in run(
        "retag", output_dir, "--taxonomy", tmp_path / "terms.json"
    )
    assert run("ingest", raw_dir, output_dir) == "1filesloaded\n"
    assert "|20260301|1|2|2|" in run("archive", raw_dir, output_dir / "archive")
    run("watch", raw_dir, live_dir)
    run("compact", live_dir)
    assert KeyedTable(spark, str(live_dir), ["id"]).read().count() == 2


def test_plans_can_be_listed_and_run(spark, market_dir, tmp_path, run):
    assert "top_skills" in run("plans")
    run("run", "top_skills", market_dir, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 20
    assert "|3|" not in run("run", "top_skills", market_dir, "--set", "k=2")
    output = run("run", "clean_postings", market_dir, "--set", "run_date=2030-01-02")
    assert "|2030-01-02|" in output


def test_default_search_writes_to_given_directory(market_dir, tmp_path, run):
    assert (
        run("search", market_dir, tmp_path, "--started", "2026-03-31T08:00")
        == "3filessaved\n"
    )
    assert (tmp_path / "20260331_080000_data_analyst.json").stat().st_size > 1000


def test_invalid_arguments_exit_with_error_message(tmp_path, run):
    with pytest.raises(SystemExit, match="no plan 'nothing'"):
        run("run", "nothing", tmp_path)
    with pytest.raises(SystemExit, match="top_skills takes k"):
        run("run", "top_skills", tmp_path, "--set", "n=1")
    with pytest.raises(SystemExit, match="holds no .json file"):
        run("profile", tmp_path)
