"""Reporting jobs over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from starforge.reports import colors, figures, parts, sets
from starforge.sources.tables import read_table, read_tables

_SET_LINE_TABLES = ("brick_sets", "inventories", "inventory_parts")


def set_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each set's pieces, spares, part variety, figures and nested sets."""
    tables = read_tables(
        spark, data_dir, *_SET_LINE_TABLES, "inventory_minifigs", "inventory_sets"
    )
    return sets.set_contents(*tables)


def theme_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sets and pieces by theme and year, with subtotals for each and a grand total."""
    return sets.theme_year_totals(*read_tables(spark, data_dir, *_SET_LINE_TABLES))


def exclusive_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets containing a part and color combination that appears in no other set."""
    return sets.exclusive_elements(*read_tables(spark, data_dir, *_SET_LINE_TABLES))


def set_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact yearly percentiles and a five-year mean of declared set sizes."""
    return sets.set_size_trend(read_table(spark, data_dir, "brick_sets"))


def top_parts_per_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten parts per theme by set count."""
    return parts.top_parts_per_theme(*read_tables(spark, data_dir, *_SET_LINE_TABLES))


def category_material_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum piece quantities by part category and material."""
    tables = read_tables(spark, data_dir, "inventory_parts", "brick_parts")
    return parts.category_material_matrix(*tables)


def part_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog part's first and last year of use and its longest gap in use."""
    return parts.part_lifespans(
        *read_tables(spark, data_dir, "brick_parts", *_SET_LINE_TABLES)
    )


def part_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign parts to ABC classes by cumulative share of pieces."""
    return parts.part_abc_classes(read_table(spark, data_dir, "inventory_parts"))


def color_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each color's share of the pieces released per year."""
    return colors.color_share_by_year(
        *read_tables(spark, data_dir, "colors", *_SET_LINE_TABLES)
    )


def figure_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each figure's sets and themes, and find the earliest set that contains it."""
    tables = read_tables(
        spark, data_dir, "brick_sets", "inventories", "inventory_minifigs"
    )
    return figures.figure_reuse(*tables)
