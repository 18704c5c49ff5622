"""Test grouping, deduplication and order-dependent operators."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators.groups import (
    concat_by,
    count_by,
    deduplicate_with_counts,
    keep_first,
    keep_greatest,
)
from starforge.operators.ordering import RangedWindow, number_rows, preview
from starforge.session import scoped_settings
from tests.support import assert_rows, frame, physical_plan, collect_row_counts


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that keys span multiple range partitions."""
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_count_by_drops_rows_with_a_null_key(spark):
    df = frame(
        spark, "a string, b string", [("x", "y"), ("x", "y"), ("x", None), (None, "y")]
    )
    assert_rows(count_by(df, ["a", "b"]), [("x", "y", 2)])


def test_deduplicate_with_counts_distinguishes_null_from_empty_string(spark):
    df = frame(spark, "a string", [[None], [None], [""], ["a"], ["A"]])
    assert_rows(deduplicate_with_counts(df), [(None, 2), ("", 1), ("a", 1), ("A", 1)])


def test_keep_first_returns_whole_row_and_limits_before_shuffle(spark):
    df = frame(
        spark,
        "k long, place long, v string",
        [(1, 2, "b"), (1, 1, None), (None, 3, "c")],
    )
    first_rows = keep_first(df, ["k"], ["place"])
    assert_rows(first_rows, [(1, 1, None), (None, 3, "c")])
    assert "row_number(), 1, Partial" in physical_plan(first_rows)


def test_keep_greatest_takes_all_values_from_same_row(spark):
    df = frame(
        spark, "k long, a long, b string", [(1, 2, None), (1, 1, "z"), (1, None, "zz")]
    )
    assert_rows(keep_greatest(df, ["k"], ["a", "b"]), [(1, 2, None)])


def test_concat_by_keeps_lists_aligned_across_partitions(spark, many_ranges):
    hot_rows = [("hot", pos, None if pos % 7 == 0 else f"v{pos}") for pos in range(300)]
    rows = random.Random(1).sample([*hot_rows, ("cold", 1, "")], 301)
    actual = concat_by(
        frame(spark, "k string, n long, v string", rows), ["k"], ["n", "v"], ["n"]
    )
    positions = ", ".join(str(pos) for _, pos, _ in hot_rows)
    values = ", ".join(value or "" for _, _, value in hot_rows)
    assert_rows(actual, [("hot", 300, positions, values), ("cold", 1, "1", "")])


def test_preview_sorts_nulls_last_and_keeps_duplicates(spark):
    df = frame(spark, "a long, b string", [(None, "a"), (1, None), (1, "b"), (1, "b")])
    assert_rows(preview(df, 3), [(1, 1, "b"), (2, 1, "b"), (3, 1, None)])


def test_number_rows_has_no_gaps_across_partitions(spark, many_ranges):
    words = ["".join(letters) for letters in itertools.product("aZé🧱\uffee", repeat=3)]
    numbered = number_rows(frame(spark, "word string", zip(words)), ["word"], "number")
    assert_rows(numbered, zip(sorted(words), itertools.count(1)))


def test_ranged_window_matches_native_window(spark, many_ranges):
    rng = random.Random(2)
    keys = [None, "a", "hot", "hot", "hot", "hot", "z"]
    rows = [(rng.choice(keys), t, rng.choice([None, 1, 5])) for t in range(400)]
    window = RangedWindow(["k"], ["t"])
    partitioned = window.split(frame(spark, "k string, t long, v long", rows))
    assert partitioned.filter("k = 'hot'").select("_range").distinct().count() > 2

    # The filter empties entire range partitions in the middle of the hot key.
    filtered = partitioned.filter("t < 90 OR t > 310")
    value = F.col("v")
    spec = Window.partitionBy("k").orderBy("t")
    expected = filtered.select(
        "*",
        F.zeroifnull(F.sum("v").over(spec)),
        F.lag("v").over(spec),
        F.lead("v").over(spec),
    )
    actual = window.annotate(
        filtered,
        totals={"sum": value},
        previous={"lag": value},
        following={"lead": value},
    )
    assert collect_row_counts(actual) == collect_row_counts(expected)
