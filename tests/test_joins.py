"""Tests for lookup joins and skew-tolerant joins."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.operators.frames import rename_columns
from starforge.operators.joins import lookup_join, split_join
from starforge.session import scoped_settings
from tests.support import assert_rows, frame, physical_plan, collect_row_counts

KEYED_ROWS = st.lists(
    st.tuples(st.none() | st.integers(0, 3), st.integers(0, 9)), max_size=8
)


@pytest.fixture
def left(spark):
    return frame(spark, "k long, name string", [(1, "a"), (2, "b"), (None, "c")])


@pytest.fixture
def right(spark):
    return frame(spark, "k long, Name string", [(1, "x"), (1, "y"), (None, "z")])


def test_lookup_join_fans_out_duplicates_keeps_unmatched_rows_and_matches_nulls(
    left, right
):
    result = lookup_join(left, right, "k")
    assert result.columns == ["k", "name_x", "Name_y"]
    assert_rows(
        result, [(1, "a", "x"), (1, "a", "y"), (2, "b", None), (None, "c", "z")]
    )


def test_lookup_join_leaves_null_keys_unmatched_when_not_null_safe(left, right):
    assert_rows(
        lookup_join(left, right, "k", null_safe=False).filter("k IS NULL"),
        [(None, "c", None)],
    )


def test_lookup_join_keeps_both_keys_when_names_differ(left, right):
    result = lookup_join(left, right.toDF("id", "label"), "k", "id")
    assert result.columns == ["k", "name", "id", "label"]
    assert_rows(result.filter("k = 2"), [(2, "b", None, None)])


def test_lookup_join_supports_self_join(left):
    assert_rows(
        lookup_join(left, left, "k"), [(1, "a", "a"), (2, "b", "b"), (None, "c", "c")]
    )


def test_rename_columns_swaps_names_and_ignores_missing_columns(left):
    assert rename_columns(left, {"k": "name", "name": "k", "absent": "x"}).columns == [
        "name",
        "k",
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@given(lhs=KEYED_ROWS, rhs=KEYED_ROWS, key_type=st.sampled_from(["long", "string"]))
def test_split_join_matches_standard_join(spark, how, lhs, rhs, key_type):
    key = F.col("k").cast(key_type)
    lhs = frame(spark, "k long, a long", lhs).withColumn("k", key)
    rhs = frame(spark, "k long, b long", rhs).withColumn("k", key)
    assert collect_row_counts(split_join(lhs, rhs, "k", how)) == collect_row_counts(
        lhs.join(rhs, "k", how)
    )


@pytest.mark.parametrize("key_type", ["long", "string"])
def test_split_join_handles_skew_between_aggregations_on_join_key(spark, key_type):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    key = F.when(F.rand(1) < 0.6, 0).otherwise(F.col("id")).cast(key_type)
    facts = spark.range(0, 60_000, 1, 8).select(
        key.alias("k"), F.xxhash64("id").alias("v")
    )

    def get_executed_plan(join_fn) -> str:
        result = (
            join_fn(facts, facts.groupBy("k").count(), "k")
            .groupBy("k")
            .max("v", "count")
        )
        result.collect()
        return physical_plan(result)

    with scoped_settings(spark, skew_settings):
        assert "skew=true" in get_executed_plan(split_join)
        assert "skew=true" not in get_executed_plan(
            lambda lhs, rhs, on: lhs.join(rhs, on)
        )
