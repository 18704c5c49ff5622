"""Reports on part usage by theme, category, year and volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.text import fold_text
from starforge.operators.frames import filter_not_null
from starforge.operators.groups import top_per_group
from starforge.operators.ordering import RangedWindow
from starforge.plans.entities import (
    has_positive_quantity,
    join_lines_to_sets,
    total_quantity,
)
from starforge.storage.scratch import materialize
from starforge.storage.tasks import limit_task_size

MATERIALS = ("plastic", "rubber", "cloth", "metal")

# A part gets the first class whose limit exceeds the cumulative share (%) of higher-ranked parts.
ABC_LIMITS = {"A": 80, "B": 95, "C": 100}


def top_parts_per_theme(
    sets: DataFrame, inventories: DataFrame, lines: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` parts per theme by set count, breaking ties by part number."""
    counts = (
        filter_not_null(
            join_lines_to_sets(sets, inventories, lines), "theme_id", "part_num"
        )
        .groupBy("theme_id", "part_num")
        .agg(F.count_distinct("set_num").alias("set_count"))
    )
    ranked = top_per_group(counts, ["theme_id"], [F.desc("set_count"), "part_num"], n)
    with limit_task_size(ranked):
        return materialize(ranked.select("theme_id", "rank", "part_num", "set_count"))


def category_material_matrix(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Cross-tabulate quantities by category and material, aggregating per part before the join."""
    valid_lines = lines.filter(has_positive_quantity())
    quantities = valid_lines.groupBy("part_num").agg(
        F.sum("quantity").alias("quantity")
    )
    catalog = parts.groupBy("part_num").agg(
        F.min("part_cat_id").alias("part_cat_id"),
        fold_text(F.min("part_material")).alias("material"),
    )
    material = F.col("material")
    return (
        quantities.join(catalog, "part_num", "left")
        .groupBy("part_cat_id")
        .agg(
            *[total_quantity(material == name).alias(name) for name in MATERIALS],
            total_quantity(~material.isin(*MATERIALS)).alias("other"),
            total_quantity(material.isNull()).alias("no_material"),
            F.sum("quantity").alias("total"),
        )
    )


def part_lifespans(
    parts: DataFrame, sets: DataFrame, inventories: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each catalog part's set count, first and last year, and longest gap in years."""
    previous_year = F.lag("year").over(Window.partitionBy("part_num").orderBy("year"))
    lifespans = (
        filter_not_null(join_lines_to_sets(sets, inventories, lines), "part_num")
        .groupBy("part_num", "year")
        .agg(F.count_distinct("set_num").alias("sets"))
        .withColumn("gap", F.col("year") - F.coalesce(previous_year + 1, F.col("year")))
        .groupBy("part_num")
        .agg(
            F.sum("sets").alias("set_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("year").alias("active_years"),
            F.max("gap").alias("longest_gap"),
        )
    )
    catalog = filter_not_null(parts, "part_num").select("part_num").distinct()
    return catalog.join(lifespans, "part_num", "left").fillna(
        0, ["set_count", "active_years"]
    )


def part_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank parts by piece count and assign ABC classes by cumulative share of preceding parts."""
    window = RangedWindow([], ["fewer_pieces", "part_num"])
    part_totals = window.split(
        filter_not_null(lines, "part_num")
        .filter(has_positive_quantity())
        .groupBy("part_num")
        .agg(F.sum("quantity").alias("pieces"))
        .withColumn("fewer_pieces", -F.col("pieces"))
    )
    ranked = window.annotate(
        part_totals, totals={"rank": F.lit(1), "so_far": F.col("pieces")}
    )
    ranked = ranked.withColumn("all_pieces", part_totals.agg(F.sum("pieces")).scalar())

    decimal_type = "decimal(20, 0)"
    preceding_total = (F.col("so_far") - F.col("pieces")).cast(decimal_type)
    grand_total = F.col("all_pieces").cast(decimal_type)
    class_exprs = [
        F.when(preceding_total * 100 < grand_total * limit, name)
        for name, limit in ABC_LIMITS.items()
    ]
    return ranked.select(
        "part_num",
        "pieces",
        "rank",
        (F.col("so_far") / F.col("all_pieces")).alias("cumulative_share"),
        F.coalesce(*class_exprs).alias("abc_class"),
    )
