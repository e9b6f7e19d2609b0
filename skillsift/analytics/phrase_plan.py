"""Recommend search phrases to add, ordered by marginal gain in posting coverage."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    collect_set,
    desc,
    explode,
    lit,
    sort_array,
    try_divide,
)

from skillsift.defaults import PHRASES
from skillsift.operators.dedup import drop_missing_ids
from skillsift.workspace import materialise

_MAX_CANDIDATES = 20
_STEP_SCHEMA = "step_no INT, query STRING, n_gained BIGINT"


def plan_phrases(
    sightings: DataFrame, active_phrases: Sequence[str] = PHRASES
) -> DataFrame:
    """Compute a greedy set cover: each step adds the ``query`` with the most uncovered ids.

    Each row has the phrase's total ``n_ids``, its marginal gain ``n_gained``, and the cumulative
    ``n_covered`` and ``share``, including ids covered by ``active_phrases``. Ids are pre-aggregated
    by phrase set, and one pass over those counts resolves several steps. The plan itself, one row
    per selected phrase, is built on the driver.
    """
    phrases = sort_array(collect_set("query")).alias("queries")
    set_counts = (
        drop_missing_ids(sightings)
        .groupBy("id")
        .agg(phrases)
        .groupBy("queries")
        .count()
    )
    set_counts = materialise(set_counts)
    uncovered, steps = _exclude_covered(set_counts, active_phrases), []
    while (
        top_phrases := _count_ids_by_phrase(uncovered)
        .orderBy(desc("n_ids"), "query")
        .take(_MAX_CANDIDATES + 1)
    ):
        selected = list(_iter_greedy_steps(uncovered, top_phrases))
        uncovered = materialise(
            _exclude_covered(uncovered, [query for query, _ in selected])
        )
        steps += selected

    n_total = set_counts.agg(F.sum("count")).first()[0] or 0
    rows = [(step_no, *step) for step_no, step in enumerate(steps, 1)]
    plan = set_counts.sparkSession.createDataFrame(rows, _STEP_SCHEMA)
    initial_coverage = n_total - sum(gain for _, gain in steps)
    cumulative_gain = F.sum("n_gained").over(Window.orderBy("step_no"))
    plan = plan.withColumn("n_covered", initial_coverage + cumulative_gain)
    share = try_divide("n_covered", lit(n_total)).alias("share")
    with_id_counts = plan.join(_count_ids_by_phrase(set_counts), "query")
    return with_id_counts.select(
        "step_no", "query", "n_ids", "n_gained", "n_covered", share
    )


def _iter_greedy_steps(
    uncovered: DataFrame, top_phrases: list[Row]
) -> Iterator[tuple[str, int]]:
    """Yield (phrase, gain) steps while a candidate beats the best non-candidate's initial gain.

    Marginal gains never increase, so that gain is an upper bound for all non-candidates. The driver
    only collects one count per observed combination of the 20 candidates.
    """
    candidates = [row.query for row in top_phrases[:_MAX_CANDIDATES]]
    cutoff = min(
        [(-row.n_ids, row.query) for row in top_phrases[_MAX_CANDIDATES:]],
        default=(0, ""),
    )
    flags = (array_contains("queries", phrase).cast("int") for phrase in candidates)
    bitmask = sum(flag * 2**bit for bit, flag in enumerate(flags))
    mask_counts = uncovered.groupBy(bitmask).sum("count").toArrow()
    masks, counts = (column.to_numpy() for column in mask_counts.columns)
    while True:
        gains = [int(counts @ (masks >> bit & 1)) for bit in range(len(candidates))]
        neg_gain, phrase = min(
            (-gain, phrase) for gain, phrase in zip(gains, candidates)
        )
        if (neg_gain, phrase) >= cutoff:
            return
        yield phrase, -neg_gain
        counts = np.where(masks >> candidates.index(phrase) & 1, 0, counts)


def _count_ids_by_phrase(set_counts: DataFrame) -> DataFrame:
    exploded = set_counts.withColumn("query", explode("queries"))
    return exploded.groupBy("query").agg(F.sum("count").alias("n_ids"))


def _exclude_covered(set_counts: DataFrame, phrases: Sequence[str]) -> DataFrame:
    return set_counts.filter(
        ~arrays_overlap("queries", lit(list(phrases)).cast("array<string>"))
    )
