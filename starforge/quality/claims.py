"""Reconcile the catalog's declared totals with totals computed from the part lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import split_join
from starforge.plans.entities import (
    distinct_colors,
    sum_pieces_by_inventory_color,
    sum_pieces_by_inventory,
    with_current_inventory,
)


def reconcile_set_sizes(
    sets: DataFrame, inventories: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compare each set's ``declared`` pieces with those ``counted`` in its current inventory."""
    current_sets = with_current_inventory(sets, inventories)
    has_inventory = F.col("inventory_id").isNotNull()
    counted = F.when(has_inventory, F.zeroifnull("pieces"))
    difference = counted - F.col("declared")
    status = (
        F.when(~has_inventory, "no_inventory")
        .when(F.col("declared").isNull(), "undeclared")
        .when(difference == 0, "match")
        .when(difference < 0, "short")
        .otherwise("over")
    )
    return split_join(
        current_sets, sum_pieces_by_inventory(lines), "inventory_id", "left"
    ).select(
        "set_num",
        "inventory_id",
        "declared",
        counted.alias("counted"),
        difference.alias("difference"),
        status.alias("verdict"),
    )


def reconcile_color_stats(
    colors: DataFrame, sets: DataFrame, inventories: DataFrame, lines: DataFrame
) -> DataFrame:
    """Recompute each color's pieces, sets and year range, with differences from declared counts."""
    current_sets = with_current_inventory(sets, inventories)
    actual_stats = (
        split_join(sum_pieces_by_inventory_color(lines), current_sets, "inventory_id")
        .groupBy("color_id")
        .agg(
            F.sum("pieces").alias("pieces"),
            F.count("*").alias("sets"),
            F.min("year").alias("y1"),
            F.max("year").alias("y2"),
        )
    )
    declared_stats = distinct_colors(colors).select("color_id", "num_parts", "num_sets")
    piece_count = F.zeroifnull("pieces")
    set_count = F.zeroifnull("sets")
    return declared_stats.join(actual_stats, "color_id", "left").select(
        "color_id",
        piece_count.alias("num_parts"),
        set_count.alias("num_sets"),
        "y1",
        "y2",
        (piece_count - F.col("num_parts")).alias("parts_gap"),
        (set_count - F.col("num_sets")).alias("sets_gap"),
    )
