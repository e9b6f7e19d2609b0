"""Builders for small test inputs. All postings, companies and URLs in the tests are synthetic."""

import json
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillsift.operators.cleaning import clean_jobs
from skillsift.operators.postings import flatten
from skillsift.operators.taxonomy import Taxonomy
from skillsift.schema import FEED_SORT_COLUMNS, FIELD_PATHS
from skillsift.sources.dataset import TABLES

RUN = "20260301_080000"


def posting(id: str | None, **fields) -> dict:
    """Build a nested posting from flat field names. ``tools`` aliases ``technical_tools``."""
    record = {"id": id}
    for name, value in fields.items():
        path = FIELD_PATHS.get("technical_tools" if name == "tools" else name, name)
        *parents, leaf = path.split(".")
        (record.setdefault(parents[0], {}) if parents else record)[leaf] = value
    return record


def sighting(
    id: str | None, run: str = RUN, pos: int = 0, query: str = "analyst", **fields
) -> dict:
    """Build a posting feed row with ``arrived_at`` set to the run's start time."""
    metadata = {"fetched_at": run, "query": query, "pos": pos}
    arrived_at = datetime.strptime(run, "%Y%m%d_%H%M%S")
    return {**posting(id, **fields), **metadata, "arrived_at": arrived_at}


def batch(query: str, jobs: list | None, run: str = RUN) -> dict:
    """Build a raw batch record."""
    return {
        "query": query,
        "fetched_at": run,
        "total_results": len(jobs or []),
        "jobs": jobs,
    }


def page(
    query: str,
    page_number: int,
    size: int | None,
    error: str | None = None,
    run: str = RUN,
) -> dict:
    """Build a result page with posting IDs derived from the query, page number and position."""
    results = (
        None
        if size is None
        else [posting(f"{query}-{page_number}-{i}") for i in range(size)]
    )
    request = {"fetched_at": run, "query": query, "page": page_number}
    return {**request, "error_text": error, "results": results}


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or a dataset table name."""
    spark_schema = StructType.fromDDL(TABLES.get(schema, schema))
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from dicts or tuples. ``schema`` is a DDL string or dataset table name."""
    columns = StructType.fromDDL(TABLES.get(schema, schema)).names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema))


def make_feed_df(spark: SparkSession, feed_rows: list[dict]) -> DataFrame:
    """Build a flattened DataFrame from posting feed rows."""
    return flatten(
        make_df(spark, "raw_postings", feed_rows),
        [*FEED_SORT_COLUMNS, "requisition_id"],
    )


def jobs(spark: SparkSession, postings: list[dict]) -> DataFrame:
    """Build a cleaned jobs DataFrame from postings."""
    return clean_jobs(
        make_feed_df(
            spark, [{**sighting(None, pos=i), **p} for i, p in enumerate(postings)]
        )
    )


def taxonomy(spark: SparkSession, *skills: str, **options) -> Taxonomy:
    """Build a taxonomy in the given order, using each skill's first character as its category."""
    terms = [(skill, skill[0], term_no) for term_no, skill in enumerate(skills)]
    return Taxonomy(make_df(spark, "skill_terms", terms), **options)


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write every dataset table as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a dataset table stored as a directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, name), table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_raw_file(directory: Path, name: str, content: dict | str) -> None:
    """Write a raw file under ``directory``, serialising dict content as JSON."""
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    body = content if isinstance(content, str) else json.dumps(content, indent=2)
    path.write_text(body, encoding="utf-8")
