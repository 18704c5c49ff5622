"""Machine learning jobs that read from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from starforge.learning import attributes, palettes, suggestions
from starforge.sources.tables import read_table, read_tables

_SET_LINE_TABLES = ("brick_sets", "inventories", "inventory_parts")


def predict_part_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on part names and materials, and predict each part's category."""
    return attributes.predict_part_category(read_table(spark, data_dir, "brick_parts"))


def predict_set_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the parts and colors in sets, and predict each set's theme."""
    return attributes.predict_set_theme(
        *read_tables(spark, data_dir, *_SET_LINE_TABLES)
    )


def estimate_set_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regressor on the parts and colors in sets, and estimate each set's release year."""
    return attributes.estimate_set_year(
        *read_tables(spark, data_dir, *_SET_LINE_TABLES)
    )


def cluster_palettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group inventories into twelve clusters by color distribution."""
    return palettes.cluster_palettes(read_table(spark, data_dir, "inventory_parts"))


def suggest_missing_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten recommended parts per inventory, along with one held-out part for evaluation."""
    return suggestions.evaluate_suggestions(
        read_table(spark, data_dir, "inventory_parts")
    )
