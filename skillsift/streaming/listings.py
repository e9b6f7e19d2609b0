"""Streams that track individual postings: search alerts, version history and listing spells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff

from skillsift.analytics.listings import VERSIONED_FIELDS
from skillsift.defaults import MAX_GAP_DAYS
from skillsift.functions.stamps import fetch_day
from skillsift.jobs.history import build_history_rows
from skillsift.operators.cleaning import standardise
from skillsift.operators.dedup import drop_missing_ids
from skillsift.operators.search import find_search_hits
from skillsift.schema import FEED_SORT_COLUMNS
from skillsift.sources.keyed_table import KeyedTable
from skillsift.streaming.runner import LiveTable, first_arrivals, start_table_stream


def live_search_alerts(
    sightings: DataFrame, searches: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Maintain one alert per search and posting, with the run in which the match was first found.

    Search phrases are read when the stream starts, so new ones take effect after a restart.
    """
    table = KeyedTable(sightings.sparkSession, path, ["search_id", "id"])
    hits = find_search_hits(
        standardise(drop_missing_ids(sightings)), searches, fetch_day()
    )

    def append_new_alerts(new_hits: DataFrame, label: str) -> None:
        alerts = new_hits.groupBy(*table.keys, "phrase").agg(
            F.min("fetched_at").alias("fetched_at")
        )
        if table.version():
            alerts = alerts.join(table.entries(of=new_hits), table.keys, "left_anti")
        table.append(alerts, label)

    return start_table_stream(
        table,
        hits.select(*table.keys, "phrase", "fetched_at"),
        append_new_alerts,
        interval,
    )


def live_listing_spells(
    sightings: DataFrame,
    path: str,
    max_gap: int = MAX_GAP_DAYS,
    interval: str | None = None,
) -> LiveTable:
    """Sessionise each posting's sightings into spells with gaps of at most ``max_gap`` days.

    Session windows would need a watermark and drop late rows. Instead, a posting's new days are
    merged with its stored spells, so a late sighting can still extend a spell or merge two.
    """
    table = KeyedTable(sightings.sparkSession, path, ["id"])

    def update_spells(new_rows: DataFrame, label: str) -> None:
        by_day = new_rows.groupBy(
            "id", fetch_day().alias("first_day"), fetch_day().alias("last_day")
        )
        spells = by_day.agg(count("*").alias("n_sightings"))
        if table.version():
            spells = spells.union(table.entries(of=new_rows).select(*spells.columns))
        table.replace(merge_spells(spells, max_gap), label)

    sighting_keys = drop_missing_ids(sightings).select("id", *FEED_SORT_COLUMNS)
    return start_table_stream(
        table, first_arrivals(sighting_keys), update_spells, interval
    )


def live_history(
    sightings: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Maintain every version of each posting with its validity period (SCD Type 2).

    A late sighting can split a version or renumber later ones, so the versioned fields of every
    sighting are stored and used to recompute the postings affected by each micro-batch.
    """
    spark = sightings.sparkSession
    history_table = KeyedTable(spark, path, ["id"])
    sightings_table = KeyedTable(spark, f"{path}/_seen", ["id"])

    def update_history(new_rows: DataFrame, label: str) -> None:
        sightings_table.append(new_rows, label)
        history_table.replace(
            build_history_rows(sightings_table.entries(of=new_rows)), label
        )
        sightings_table.compact_if_due()

    history_inputs = drop_missing_ids(sightings).select(
        "id", *FEED_SORT_COLUMNS, *VERSIONED_FIELDS
    )
    return start_table_stream(history_table, history_inputs, update_history, interval)


def merge_spells(spells: DataFrame, max_gap: int = MAX_GAP_DAYS) -> DataFrame:
    """Merge spells of the same id that overlap or are at most ``max_gap`` days apart.

    Sightings are pre-aggregated by day, so the number of days bounds each window partition.
    """
    id_window = Window.partitionBy("id").orderBy("first_day", "last_day")
    previous_end = F.max("last_day").over(
        id_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spells.withColumn(
        "after_gap", datediff("first_day", previous_end) > max_gap
    )
    numbered = flagged.withColumn("spell_no", count_if("after_gap").over(id_window))
    merged = numbered.groupBy("id", "spell_no").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("n_sightings").alias("n_sightings"),
    )
    return merged.drop("spell_no")
