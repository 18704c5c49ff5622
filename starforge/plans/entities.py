"""Canonical entity views over the raw catalog tables, shared across jobs.

The source has duplicate keys with conflicting values and retains every inventory version. These
views provide a single definition of a set, its current inventory and its piece count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null
from starforge.operators.groups import keep_first, keep_greatest
from starforge.operators.joins import split_join
from starforge.operators.ordering import sorted_distinct
from starforge.storage.scratch import ensure_size_stats

ELEMENT_KEY = ("part_num", "color_id")


def has_positive_quantity() -> Column:
    """Return whether a line's quantity is positive. The source also contains 0, -1 and null."""
    return F.col("quantity") > 0


def is_non_spare() -> Column:
    """Return whether a part line is not a spare, treating a null flag as non-spare."""
    return ~F.col("is_spare").eqNullSafe(True)


def total_quantity(condition: Column) -> Column:
    """Sum the quantity of lines matching ``condition``, returning 0 if there are none."""
    return F.zeroifnull(F.sum(F.when(condition, F.col("quantity"))))


def distinct_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate sets by ``set_num``.

    Conflicts resolve to the minimum positive ``year``, the minimum ``theme_id`` and the maximum
    ``num_parts`` (returned as ``declared``).
    """
    return (
        filter_not_null(sets, "set_num")
        .groupBy("set_num")
        .agg(
            F.min(F.when(F.col("year") > 0, F.col("year"))).alias("year"),
            F.min("theme_id").alias("theme_id"),
            F.max("num_parts").alias("declared"),
        )
    )


def distinct_colors(colors: DataFrame) -> DataFrame:
    """Deduplicate colors by ``color_id``, keeping the first row in file order."""
    return keep_first(
        filter_not_null(colors, "id"), ["id"], ["row_pos"]
    ).withColumnRenamed("id", "color_id")


def filter_owned_inventories(inventories: DataFrame) -> DataFrame:
    """Return inventory rows whose owner (``set_num``) and ``inventory_id`` are both non-null."""
    return filter_not_null(inventories, "id", "set_num").select(
        "set_num", "version", F.col("id").alias("inventory_id")
    )


def get_inventory_revisions(inventories: DataFrame) -> DataFrame:
    """Return the highest ``version`` for each owner and ``inventory_id``."""
    return (
        filter_owned_inventories(inventories)
        .groupBy("set_num", "inventory_id")
        .agg(F.max("version").alias("version"))
    )


def get_current_inventories(inventories: DataFrame) -> DataFrame:
    """Return each owner's latest inventory by version (nulls lowest), then by highest id."""
    return keep_greatest(
        filter_owned_inventories(inventories), ["set_num"], ["version", "inventory_id"]
    )


def with_current_inventory(sets: DataFrame, inventories: DataFrame) -> DataFrame:
    """Return each distinct set with its current ``inventory_id``, or null if it has none."""
    current_inventories = get_current_inventories(inventories).drop("version")
    return distinct_sets(sets).join(current_inventories, "set_num", "left")


def with_all_inventories(sets: DataFrame, inventories: DataFrame) -> DataFrame:
    """Return one row per distinct set and ``inventory_id`` it owns, across all versions."""
    revisions = get_inventory_revisions(inventories).drop("version")
    return split_join(revisions, distinct_sets(sets), "set_num")


def join_lines_to_sets(
    sets: DataFrame, inventories: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join each line to every set that owns it, adding ``set_num``, ``year`` and ``theme_id``."""
    set_inventories = with_all_inventories(sets, inventories).drop("declared")
    return split_join(lines, ensure_size_stats(set_inventories), "inventory_id")


def sum_pieces_by_inventory(lines: DataFrame) -> DataFrame:
    """Sum positive quantities per inventory as ``pieces``, excluding spares."""
    required_lines = lines.filter(has_positive_quantity() & is_non_spare())
    return required_lines.groupBy("inventory_id").agg(F.sum("quantity").alias("pieces"))


def sum_pieces_by_inventory_color(lines: DataFrame) -> DataFrame:
    """Sum positive quantities per inventory and color as ``pieces``, including spares."""
    valid_lines = filter_not_null(lines, "inventory_id", "color_id").filter(
        has_positive_quantity()
    )
    return valid_lines.groupBy("inventory_id", "color_id").agg(
        F.sum("quantity").alias("pieces")
    )


def element_lines(lines: DataFrame) -> DataFrame:
    """Return part lines with a non-null inventory id and element key (part and color)."""
    return filter_not_null(lines, "inventory_id", *ELEMENT_KEY)


def baskets(lines: DataFrame) -> DataFrame:
    """Return the distinct parts in each inventory, ignoring color, quantity and spare flag."""
    inventory_parts = filter_not_null(lines, "inventory_id", "part_num").select(
        "inventory_id", "part_num"
    )
    return sorted_distinct(inventory_parts)
