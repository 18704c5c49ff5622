"""Jobs that build the star schema and related views from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.groups import deduplicate_with_counts
from starforge.operators.ordering import preview
from starforge.plans import model, views
from starforge.plans.refresh import RefreshSettings, refresh
from starforge.sources.catalog import CatalogDatabase
from starforge.sources.tables import (
    ParquetDatabase,
    read_responses,
    read_table,
    read_tables,
)
from starforge.storage.files import join_path
from starforge.storage.scratch import create_scratch_folder

_PART_TABLES = ("inventory_parts", "brick_parts", "part_categories")
_SET_TABLES = ("brick_sets", "themes")
_FIGURE_TABLES = ("inventory_minifigs", "minifigs", "inventories", *_SET_TABLES)


def daily_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage table exports and logged API responses, build the star schema and load the warehouse.

    The raw zone, transformed zone and catalog warehouse files are written under ``out_dir``.
    Returns the control totals of the six warehouse tables.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    settings = RefreshSettings(
        source=ParquetDatabase(spark, data_dir),
        fetch_responses=lambda: read_responses(spark, data_dir),
        raw_root=join_path(out_dir, "raw"),
        transformed_root=join_path(out_dir, "transformed"),
        warehouse=CatalogDatabase.at(spark, join_path(out_dir, "warehouse")),
        retry_seconds=1.0,
    )
    return refresh(spark, settings)


def dimension_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sets dimension."""
    return model.dimension_sets(read_table(spark, data_dir, "brick_sets"))


def dimension_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the colors dimension, keeping the first row per color id."""
    return model.dimension_colors(read_table(spark, data_dir, "colors"))


def dimension_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of parts in use, with category, material and relationships."""
    return model.dimension_parts(
        *read_tables(spark, data_dir, *_PART_TABLES, "part_relationships")
    )


def ft_inv_minifigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minifig fact table, with API attributes and a parsed last-modified timestamp."""
    return model.ft_inv_minifigs(*read_tables(spark, data_dir, *_FIGURE_TABLES))


def ft_inv_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of sets contained in inventories."""
    return model.ft_inv_sets(
        *read_tables(spark, data_dir, "inventory_sets", *_SET_TABLES)
    )


def ft_inv_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the part fact table, the largest table in the warehouse."""
    return model.ft_inv_parts(*read_tables(spark, data_dir, *_PART_TABLES, "colors"))


def relationship_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each parent part's relationship types as aligned lists of codes and labels."""
    return model.build_relationship_summary(
        read_table(spark, data_dir, "part_relationships")
    )


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inventory to its set and theme."""
    return model.build_inventory_summary(
        *read_tables(spark, data_dir, "inventories", *_SET_TABLES)
    )


def parts_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize part lines with part, category, color and relationship attributes."""
    tables = read_tables(spark, data_dir, *_PART_TABLES, "colors", "part_relationships")
    return model.parts_master(*tables)


def minifigs_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize minifig lines with minifig attributes and the owning set and theme."""
    return model.build_minifigs_master(*read_tables(spark, data_dir, *_FIGURE_TABLES))


def sets_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize inventory set lines with each contained set's attributes and theme."""
    return model.build_sets_master(
        *read_tables(spark, data_dir, "inventory_sets", *_SET_TABLES)
    )


def relationship_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relationships by parent part and relationship type."""
    return views.count_relationships(read_table(spark, data_dir, "part_relationships"))


def related_part_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each parent part's children and relationship codes as aligned strings of any length."""
    return views.related_part_lists(read_table(spark, data_dir, "part_relationships"))


def current_inventories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inventory for each set or minifig."""
    return views.summarize_inventory_versions(
        read_table(spark, data_dir, "inventories")
    )


def lookup_inventory_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each inventory's owner in both the sets and minifigs tables."""
    tables = read_tables(spark, data_dir, "inventories", "brick_sets", "minifigs")
    return views.join_inventory_owners(*tables)


def element_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each part and color combination in use, with totals and its most common image URL."""
    return views.element_catalog(read_table(spark, data_dir, "inventory_parts"))


def distinct_part_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate part lines on all columns and count the occurrences of each."""
    return deduplicate_with_counts(read_table(spark, data_dir, "inventory_parts"))


def preview_part_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the part lines."""
    return preview(read_table(spark, data_dir, "inventory_parts"))
