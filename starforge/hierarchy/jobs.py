"""Hierarchy jobs over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from starforge.hierarchy import parts, themes
from starforge.hierarchy.bills import explode_bills_of_materials
from starforge.sources.tables import read_table, read_tables
from starforge.storage.scratch import resolve_output_folder


def set_theme_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the theme hierarchy into each set's root theme, depth and full path."""
    return themes.set_theme_paths(*read_tables(spark, data_dir, "brick_sets", "themes"))


def theme_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up set and distinct part counts through the theme hierarchy."""
    tables = read_tables(
        spark, data_dir, "themes", "brick_sets", "inventories", "inventory_parts"
    )
    return themes.theme_subtree_totals(*tables)


def explode_set_parts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand nested sets and figures into full bills of materials, and report any cycles."""
    table_names = (
        "inventories",
        "inventory_parts",
        "inventory_sets",
        "inventory_minifigs",
    )
    report_path = resolve_output_folder(spark, out_dir, "cyclic_owners")
    return explode_bills_of_materials(
        *read_tables(spark, data_dir, *table_names), report_path
    )


def part_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group interchangeable parts into families."""
    return parts.part_families(read_table(spark, data_dir, "part_relationships"))


def part_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all ancestors of each printed, patterned or component part."""
    return parts.find_part_ancestors(read_table(spark, data_dir, "part_relationships"))
