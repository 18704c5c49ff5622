"""Mining jobs over the ``inventory_parts`` table in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from starforge.mining import baskets, containment, similarity
from starforge.sources.tables import read_table


def frequent_part_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find part itemsets of any size with support of at least 20 inventories and at least 5%."""
    return baskets.find_frequent_bundles(read_table(spark, data_dir, "inventory_parts"))


def part_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for part pairs that co-occur in at least ten inventories."""
    return baskets.compute_pair_lift(read_table(spark, data_dir, "inventory_parts"))


def identical_inventories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inventories with identical contents, such as reissues and duplicate entries."""
    return similarity.identical_inventories(
        read_table(spark, data_dir, "inventory_parts")
    )


def similar_inventories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate inventories, with Jaccard similarity >= 0.8 on (part, color)."""
    return similarity.similar_inventories(
        read_table(spark, data_dir, "inventory_parts")
    )


def buildable_inventories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every inventory that can be built entirely from the parts of another."""
    return containment.buildable_inventories(
        read_table(spark, data_dir, "inventory_parts")
    )
