"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path

import pytest

from skillsift.workspace import (
    drop_materialised,
    cleanup_temp_folders,
    materialise,
    get_shared_folder,
)


def test_local_warehouse_fallback_requires_local_session(spark, monkeypatch):
    warehouse_conf = {
        "spark.sql.warehouse.dir": spark.conf.get("spark.sql.warehouse.dir")
    }
    monkeypatch.setattr(spark.conf, "get", warehouse_conf.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert get_shared_folder(spark).startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_only_materialised_dataframes_can_be_dropped(spark):
    materialised_df = materialise(spark.range(3))
    file = Path(materialised_df.inputFiles()[0].removeprefix("file:"))
    with pytest.raises(KeyError):
        drop_materialised(spark.read.parquet(materialised_df.inputFiles()[0]))
    assert file.exists()
    drop_materialised(materialised_df)
    assert not file.exists()


def test_materialise_uses_shared_folder_and_cleanup_preserves_other_runs(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialised_df = materialise(spark.range(3))
    assert all(str(shared_dir) in file for file in materialised_df.inputFiles())

    other_run_dir = shared_dir / "skillsift-another-run"
    other_run_dir.mkdir()
    cleanup_temp_folders(spark)
    assert list(shared_dir.glob("skillsift-*")) == [other_run_dir]
