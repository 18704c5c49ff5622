"""Reports on color usage over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null
from starforge.operators.joins import split_join
from starforge.plans.entities import (
    distinct_colors,
    has_positive_quantity,
    with_current_inventory,
)


def color_share_by_year(
    colors: DataFrame, sets: DataFrame, inventories: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute each color's share of pieces per year and its share in the previous calendar year."""
    sets_with_year = filter_not_null(with_current_inventory(sets, inventories), "year")
    valid_lines = filter_not_null(lines, "color_id").filter(has_positive_quantity())
    previous_year_window = (
        Window.partitionBy("color_id").orderBy("year").rangeBetween(-1, -1)
    )
    shares = (
        split_join(valid_lines, sets_with_year, "inventory_id")
        .groupBy("year", "color_id")
        .agg(F.sum("quantity").alias("pieces"))
        .withColumn(
            "share", F.col("pieces") / F.sum("pieces").over(Window.partitionBy("year"))
        )
        .withColumn("previous_share", F.first("share").over(previous_year_window))
    )
    color_names = distinct_colors(colors).select(
        "color_id", F.col("name").alias("color_name")
    )
    return shares.join(color_names, "color_id", "left").select(
        "year", "color_id", "color_name", "pieces", "share", "previous_share"
    )
