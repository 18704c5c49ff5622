"""Data quality jobs over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from starforge.quality import claims, cleaning, keys, lines
from starforge.quality.profile import profile_tables
from starforge.schemas import STAGED_TABLES
from starforge.sources.tables import read_tables_by_name, read_table, read_tables
from starforge.storage.scratch import resolve_output_folder

_SET_LINE_TABLES = ("brick_sets", "inventories", "inventory_parts")


def clean_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enforce unique keys and referential integrity, quarantining rejected rows with reasons."""
    tables = read_tables_by_name(spark, data_dir, STAGED_TABLES)
    folder = resolve_output_folder(spark, out_dir, "clean_catalog")
    return cleaning.build_cleaning_report(cleaning.clean_tables(tables, folder))


def quarantine_part_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the part lines and write accepted and quarantined rows to separate partitions."""
    tables = read_tables(
        spark, data_dir, "inventory_parts", "inventories", "brick_parts", "colors"
    )
    folder = resolve_output_folder(spark, out_dir, "checked_part_lines")
    return lines.write_quarantine(lines.check_part_lines(*tables), folder)


def check_figure_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag figures whose last-modified timestamp would fail a load."""
    return lines.check_timestamps(read_table(spark, data_dir, "minifigs"))


def fact_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inventories whose part facts are inflated by duplicate lookup keys."""
    table_names = ("inventory_parts", "brick_parts", "part_categories", "colors")
    return lines.fact_inflation(*read_tables(spark, data_dir, *table_names))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values for every foreign key in the model."""
    return keys.count_orphans(read_tables_by_name(spark, data_dir, STAGED_TABLES))


def duplicate_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null lookup keys that cause join fan-out or mismatched fact rows."""
    return keys.find_duplicate_keys(
        read_tables_by_name(spark, data_dir, keys.LOOKUP_KEYS)
    )


def repair_part_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog keys for part numbers that differ only by spaces, case or leading zeros."""
    return keys.suggest_part_key_repairs(
        *read_tables(spark, data_dir, "inventory_parts", "brick_parts")
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the star schema's eleven source tables."""
    return profile_tables(read_tables_by_name(spark, data_dir, STAGED_TABLES))


def reconcile_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each set's declared piece count with the total in its current inventory."""
    return claims.reconcile_set_sizes(*read_tables(spark, data_dir, *_SET_LINE_TABLES))


def recount_color_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each color's piece count, set count and first and last year from the part lines."""
    return claims.reconcile_color_stats(
        *read_tables(spark, data_dir, "colors", *_SET_LINE_TABLES)
    )
