"""Shared streaming utilities: a restartable sink and stateful deduplication.

Postings can arrive weeks late and must not be dropped, so no stream has a watermark. State
therefore grows with the number of keys, and is kept in RocksDB rather than on the executor heap.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from skillsift.sources.keyed_table import KeyedTable
from skillsift.workspace import new_temp_path

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark lists the files of a micro-batch with one task per file.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LANES = 64


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming query that maintains it."""

    table: KeyedTable
    query: StreamingQuery
    _create_empty: Callable[[], None]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table, empty if no data arrived."""
        self.query.awaitTermination()
        if not self.table.version():
            self._create_empty()
        return self.table.read()


def start_table_stream(
    table: KeyedTable,
    changes: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> LiveTable:
    """Start a stream that calls ``apply_batch`` with each micro-batch of ``changes`` and a label.

    A micro-batch replayed after a restart has the same rows and label, so table writes that use
    the label are idempotent. The checkpoint is stored in the table's folder, because neither is
    valid without the other. The stream triggers every ``interval`` (such as '5 minutes'); without
    one, it processes all available data and stops.
    """
    spark = changes.sparkSession
    staging_path = new_temp_path(spark, "micro-batch")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage the batch so it is computed, and state is updated, once however often it is read.
        batch.write.parquet(staging_path, mode="overwrite")
        apply_batch(
            spark.read.schema(batch.schema).parquet(staging_path), f"batch-{batch_id}"
        )
        table.compact_if_due()

    def create_empty() -> None:
        apply_batch(spark.createDataFrame([], changes.schema), "empty")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    listing_conf = {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
    }
    with _with_default_conf(spark, _STATE_STORE_CONF | listing_conf):
        query = writer.start(checkpointLocation=f"{table.path}/_checkpoint")
    return LiveTable(table, query, create_empty)


def first_arrivals(
    stream: DataFrame, expand: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first arrives.

    Deduplication uses keyed state and does not depend on time. Rows are first salted and
    deduplicated per salt value, to avoid sending every duplicate of a row to one task.

    ``expand`` optionally maps each row to several, which are also deduplicated. It is applied
    after the salted pass, so its output goes through one shuffle instead of two.
    """
    salted = stream.withColumn("_lane", spark_partition_id() % _LANES)
    partially_deduped = salted.dropDuplicates(salted.columns).drop("_lane")
    rows = expand(partially_deduped) if expand else partially_deduped
    return rows.dropDuplicates(rows.columns)


def increment_counts(table: KeyedTable, increments: DataFrame, label: str) -> None:
    """Add ``increments`` (one row per key) to the stored counts. Other keys are not rewritten."""
    if table.version():
        existing = table.entries(of=increments).select(*increments.columns)
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in table.keys
        ]
        increments = increments.union(existing).groupBy(*table.keys).agg(*sums)
    table.replace(increments, label)


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a stream copies them on start."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
