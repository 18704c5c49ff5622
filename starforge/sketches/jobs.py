"""Estimation and sampling jobs over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from starforge.sketches import estimates, sampling
from starforge.sources.tables import read_tables_by_name, read_table, read_tables
from starforge.storage.scratch import resolve_output_folder, write_and_reload


def approx_theme_variety(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write per-theme sketches and use them to estimate distinct elements per theme and overall."""
    tables = read_tables(
        spark, data_dir, "brick_sets", "inventories", "inventory_parts"
    )
    path = resolve_output_folder(spark, out_dir, "theme_sketches")
    return estimates.estimate_distinct_elements(
        write_and_reload(estimates.theme_sketches(*tables), path)
    )


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line quantity quantiles per color, as thresholds for detecting data entry errors."""
    return estimates.estimate_quantity_quantiles(
        read_table(spark, data_dir, "inventory_parts")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent inventory, part and color keys in the part lines."""
    lines = read_table(spark, data_dir, "inventory_parts")
    return estimates.find_heavy_hitters(lines, ["inventory_id", "part_num", "color_id"])


def sample_inventories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of complete inventories and return their line counts."""
    sample = sampling.sample_tables(
        read_tables_by_name(spark, data_dir, sampling.SAMPLED_TABLES)
    )
    reloaded = sampling.write_sample(
        sample, resolve_output_folder(spark, out_dir, "sample")
    )
    return sampling.count_inventory_lines(reloaded)
