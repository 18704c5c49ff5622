"""Traverse and aggregate the theme hierarchy, which may have missing parents and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null, rename_columns
from starforge.operators.joins import split_join
from starforge.operators.paths import shortest_paths
from starforge.plans.entities import distinct_sets, join_lines_to_sets


def find_theme_ancestors(themes: DataFrame) -> DataFrame:
    """Pair each ``theme_id`` with itself and every ``ancestor_id``, with the distance in ``hops``.

    Themes are deduplicated by taking the minimum parent ID and name. ``is_root`` marks an ancestor
    whose parent is null or missing from ``themes``; a theme in a cycle has no root.
    """
    nodes = (
        filter_not_null(themes, "id")
        .groupBy("id")
        .agg(
            F.min("parent_id").alias("parent_id"), F.min("name").alias("ancestor_name")
        )
    )
    ids = nodes.select("id")
    paths = shortest_paths(nodes.select("id", "parent_id").toDF("source", "target"))
    self_paths = ids.select(
        F.col("id").alias("source"), F.col("id").alias("target"), F.lit(0)
    )
    parents = ids.toDF("parent_id").withColumn("is_root", F.lit(False))
    ancestors = split_join(nodes, parents, "parent_id", "left").fillna(
        {"is_root": True}
    )
    return split_join(
        paths.union(self_paths).toDF("theme_id", "ancestor_id", "hops"),
        rename_columns(ancestors, {"id": "ancestor_id"}).drop("parent_id"),
        "ancestor_id",
    )


def set_theme_paths(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Return each set's root theme, depth and ``/``-separated path, or nulls if it has no root."""
    root_first = F.sort_array(
        F.collect_list(F.struct("hops", "ancestor_id")), asc=False
    )
    top_ancestor = F.max(F.struct("hops", "is_root", "ancestor_id", "ancestor_name"))
    paths = (
        find_theme_ancestors(themes)
        .groupBy("theme_id")
        .agg(
            top_ancestor.alias("top"),
            root_first["ancestor_id"].cast("array<string>").alias("steps"),
        )
        .filter("top.is_root")
        .select(
            "theme_id",
            F.col("top.ancestor_id").alias("root_id"),
            F.col("top.ancestor_name").alias("root_name"),
            F.col("top.hops").alias("depth"),
            F.array_join("steps", "/").alias("path"),
        )
    )
    return split_join(
        distinct_sets(sets).select("set_num", "theme_id"), paths, "theme_id", "left"
    )


def theme_subtree_totals(
    themes: DataFrame, sets: DataFrame, inventories: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count the themes, sets and distinct parts in each theme's subtree.

    Sets and lines are pre-aggregated by theme, so only the aggregates fan out to ancestors.
    """
    ancestors = find_theme_ancestors(themes).select("theme_id", "ancestor_id", "hops")
    set_counts = distinct_sets(sets).groupBy("theme_id").count()
    theme_parts = filter_not_null(
        join_lines_to_sets(sets, inventories, lines), "theme_id", "part_num"
    )
    set_totals = (
        split_join(ancestors, set_counts, "theme_id", "left")
        .groupBy("ancestor_id")
        .agg(
            F.count("*").alias("theme_count"),
            F.sum(F.when(F.col("hops") == 0, F.col("count"))).alias("own_sets"),
            F.sum("count").alias("set_count"),
        )
    )
    part_totals = (
        split_join(
            theme_parts.select("theme_id", "part_num").distinct(), ancestors, "theme_id"
        )
        .groupBy("ancestor_id")
        .agg(F.count_distinct("part_num").alias("part_kinds"))
    )
    totals = set_totals.join(part_totals, "ancestor_id", "left").fillna(0)
    return rename_columns(totals, {"ancestor_id": "theme_id"})
