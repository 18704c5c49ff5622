"""Tests for star schema rules that a naive Spark implementation would get wrong."""

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from starforge.plans import jobs, model
from starforge.session import scoped_settings
from tests.support import assert_rows, frame, physical_plan, write_tables

IDS = st.none() | st.integers(0, 2)
KEYS = st.none() | st.sampled_from(["a", "A", "0a"])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@example(
    lines=[("a", 1), (None, 2)], parts=[("a", 1)], categories=[None, None], colors=[]
)
@given(
    lines=st.lists(st.tuples(KEYS, IDS), min_size=4, max_size=8),
    parts=st.lists(st.tuples(KEYS, IDS), max_size=5),
    categories=st.lists(IDS, max_size=5),
    colors=st.lists(IDS, max_size=5),
)
def test_part_facts_match_nested_loop_join(
    spark, broadcast_limit, lines, parts, categories, colors
):
    expected = [
        (1, part, color, None, None, None)
        for part, color in lines
        for category in [category for key, category in parts if key == part] or [None]
        for _ in range((categories.count(category) or 1) * (colors.count(color) or 1))
    ]
    tables = (
        frame(spark, "inventory_parts", [(1, *line) for line in lines]),
        frame(
            spark, "brick_parts", [(key, "name", category) for key, category in parts]
        ),
        frame(spark, "part_categories", zip(categories)),
        frame(spark, "colors", enumerate(colors)),
    )
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_rows(model.ft_inv_parts(*tables), expected)


def test_part_facts_avoid_shuffle_when_catalog_exceeds_broadcast_threshold(
    spark, tmp_path
):
    parts = [(f"{i * 7919:x}", "name", 1) for i in range(30_000)]
    lines = [(1, key, 1) for key, _, _ in parts]
    data_dir = write_tables(
        tmp_path, brick_parts=parts + parts[:2], inventory_parts=lines
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        facts = jobs.ft_inv_parts(spark, data_dir)
        assert "SortMergeJoin" not in physical_plan(facts)
        assert facts.count() == len(lines) + 2


def test_parts_dimension_prunes_inventory_parts_to_one_column(spark, data_folders):
    plan = physical_plan(jobs.dimension_parts(spark, data_folders["supplied"]))
    assert "ReadSchema: struct<part_num:string>" in plan


def test_nulls_from_unmatched_lookup_match_null_join_keys(spark):
    lines = model.build_sets_master(
        frame(spark, "inventory_sets", [(1, "unknown", 2)]),
        frame(spark, "brick_sets", []),
        frame(spark, "themes", [(None, "A"), (None, "B")]),
    )
    assert_rows(
        lines.select("setnum", "themes_name"), [("unknown", "A"), ("unknown", "B")]
    )


def test_minifig_line_without_inventory_does_not_match_null_join_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        inventory_minifigs=[(1, "known"), (2, "unknown")],
        inventories=[(1, 1, None)],
        themes=[(None, "A"), (None, "B")],
    )
    lines = jobs.minifigs_master(spark, data_dir).select("fig_num", "themes_name")
    assert_rows(lines, [("known", "A"), ("known", "B"), ("unknown", None)])


def test_malformed_timestamp_raises_only_for_referenced_minifigs(spark, tmp_path):
    figures = [("good",), ("bad", None, None, None, None, "31/12/2020")]

    def collect_facts(fig_num: str):
        data_dir = write_tables(
            tmp_path / fig_num, minifigs=figures, inventory_minifigs=[(1, fig_num)]
        )
        return jobs.ft_inv_minifigs(spark, data_dir).collect()

    assert len(collect_facts("good")) == 1
    with pytest.raises(Exception, match="31/12/2020"):
        collect_facts("bad")
