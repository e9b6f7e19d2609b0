"""Tests that operators splitting skewed groups across tasks match their naive equivalents."""

import random
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, row_number

from skillsift.operators.cooccurrence import count_cooccurrences
from skillsift.operators.dedup import first_sightings
from skillsift.operators.ordering import SlicedWindow
from skillsift.operators.quantiles import describe_values
from tests.builders import make_feed_df, make_df, sighting
from tests.compare import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where the 'hot' key and null keys each cover about a third of the rows."""
    rng = random.Random(1)
    keys = (rng.choice(["hot", None, f"key {rng.randrange(60)}"]) for _ in range(600))
    records = [(key, index, float(rng.randrange(40))) for index, key in enumerate(keys)]
    return make_df(spark, "key STRING, place INT, value DOUBLE", records)


def test_hot_key_is_split_across_tasks(skewed):
    sliced_df = SlicedWindow(["key"], ["place"]).slice(skewed)
    slice_sizes = Counter(rows(sliced_df.filter(col("key") == "hot"), "_slice"))
    assert len(slice_sizes) >= 3
    assert max(slice_sizes.values()) < slice_sizes.total() / 2


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_native_window(skewed, keys):
    window = SlicedWindow(keys, [desc("place")])
    value = col("value")
    result_df = window.position(window.slice(skewed), "position")
    result_df = window.total(
        window.total_before(result_df, value, "before"), value, "total"
    )
    result_df = window.previous(result_df, ["place"], "previous")

    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy(desc("place"))
    expected_df = skewed.select(
        "place",
        row_number().over(ordered_window) - 1,
        F.sum(value).over(ordered_window) - value,
        F.sum(value).over(partition_window),
        lag("place").over(ordered_window),
    )
    assert rows(
        result_df, "place", "position", "before", "total", "previous.place"
    ) == rows(expected_df)


def test_quantiles_match_numpy(skewed):
    probabilities = {"p0": 0.0, "p33": 0.33, "p50": 0.5, "p100": 1.0}
    values_by_key = {}
    for key, _, value in skewed.collect():
        values_by_key.setdefault(key, []).append(value)
    expected = [
        (
            key,
            len(v),
            min(v),
            np.mean(v),
            max(v),
            *np.quantile(v, list(probabilities.values())),
        )
        for key, v in values_by_key.items()
    ]
    assert_same_rows(
        describe_values(skewed, ["key"], "value", probabilities).collect(), expected
    )


def test_blockwise_cooccurrence_counts_match_brute_force(spark):
    rng = random.Random(2)
    item_lists = [rng.sample("abcdefghijkl", rng.randrange(13)) for _ in range(60)]
    expected = Counter(
        pair
        for items in item_lists
        for pair in combinations_with_replacement(sorted(items), 2)
    )
    items_df = make_df(
        spark, "items ARRAY<STRING>", [(items,) for items in [*item_lists, None]]
    )
    assert {
        (a, b): n
        for a, b, n in count_cooccurrences(items_df, "items", block=3).collect()
    } == expected


def test_deduplication_is_idempotent_and_independent_of_partitioning(spark):
    feed_df = make_feed_df(
        spark, [sighting([None, "a", "A"][n % 3], pos=50 - n) for n in range(30)] * 2
    )
    for input_df in (
        feed_df.coalesce(1),
        feed_df.repartition(7),
        first_sightings(feed_df),
    ):
        assert rows(first_sightings(input_df), "id", "pos") == [
            (None, 23),
            ("A", 21),
            ("a", 22),
        ]
