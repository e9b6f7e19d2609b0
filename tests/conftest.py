import os

import pytest
from pyspark.sql import SparkSession

from skillsift.operators.ordering import MAX_GROUP_ROWS_KEY
from tests.awkward import make_edge_case_tables
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession in a time zone far from UTC, to catch time zone dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def spread_out(settings):
    """Simulate large inputs: disable partition coalescing and auto-broadcast, and split groups."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            MAX_GROUP_ROWS_KEY: "4",
        }
    )


@pytest.fixture(scope="session")
def market_dir():
    """Path to a dataset of 4,000 posting feed rows with realistic distributions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_market_dir():
    """Path to the job market dataset scaled to ten times as many feed rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Path to a small edge-case dataset."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def idle_dir(spark, tmp_path_factory):
    """Path to a dataset with searches and taxonomies but no postings."""
    tables = make_edge_case_tables()
    reference_tables = {
        name: tables[name] for name in ("searches", "skill_terms", "skill_lists")
    }
    blank_files = [file for file in tables["raw_files"] if file["body"] in ("", "{}")]
    return write_dataset(
        tmp_path_factory.mktemp("idle"), raw_files=blank_files, **reference_tables
    )


@pytest.fixture(params=["market_dir", "awkward_dir", "idle_dir"])
def data_dir(request):
    """Path to each of the three datasets. The edge-case dataset also enables ``spread_out``."""
    if request.param == "awkward_dir":
        request.getfixturevalue("spread_out")
    return request.getfixturevalue(request.param)
