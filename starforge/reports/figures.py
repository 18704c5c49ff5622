"""Reports on figure reuse across sets and themes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null
from starforge.plans.entities import join_lines_to_sets


def figure_reuse(
    sets: DataFrame, inventories: DataFrame, figure_lines: DataFrame
) -> DataFrame:
    """Count each figure's sets and themes, and find the earliest set that contains it."""
    sort_key = F.struct(F.col("year").isNull().alias("undated"), "year", "set_num")
    per_theme = (
        filter_not_null(join_lines_to_sets(sets, inventories, figure_lines), "fig_num")
        .select("fig_num", "theme_id", "year", "set_num")
        .distinct()
        .groupBy("fig_num", "theme_id")
        .agg(
            F.count("*").alias("sets"),
            F.min(sort_key).alias("debut"),
            F.max("year").alias("last_year"),
        )
    )
    return per_theme.groupBy("fig_num").agg(
        F.sum("sets").alias("set_count"),
        F.count("theme_id").alias("theme_count"),
        F.min("debut")["year"].alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.min("debut")["set_num"].alias("debut_set"),
    )
