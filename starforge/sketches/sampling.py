"""Deterministic, hash-based sampling of complete inventories."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import split_join
from starforge.session import run_concurrently
from starforge.storage.files import join_path
from starforge.storage.scratch import write_and_reload

LINE_COUNT_COLUMNS = {
    "inventory_parts": "part_lines",
    "inventory_minifigs": "figure_lines",
    "inventory_sets": "set_lines",
}
SAMPLED_TABLES = ("inventories", *LINE_COUNT_COLUMNS)

_HASH_BUCKETS = 1_000_000


def sample_tables(
    tables: Mapping[str, DataFrame], fraction: float = 0.1, seed: int = 0
) -> dict[str, DataFrame]:
    """Sample inventories by a hash of their id, keeping all their rows in all four tables.

    Membership depends only on the hash, so it is stable as the tables grow, and each table can
    be filtered before any shuffle.
    """

    def is_sampled(id_column: str) -> Column:
        bucket = F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(_HASH_BUCKETS))
        return F.col(id_column).isNotNull() & (bucket < fraction * _HASH_BUCKETS)

    sample = {"inventories": tables["inventories"].filter(is_sampled("id"))}
    sampled_ids = _inventory_ids(sample["inventories"])
    for name in LINE_COUNT_COLUMNS:
        lines = tables[name].filter(is_sampled("inventory_id"))
        sample[name] = split_join(lines, sampled_ids, "inventory_id", "semi")
    return sample


def write_sample(sample: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the sampled tables to a standalone data folder and read them back."""
    return run_concurrently(
        sample["inventories"].sparkSession,
        lambda name: write_and_reload(
            sample[name], join_path(folder, f"{name}.parquet")
        ),
        sample,
    )


def count_inventory_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows per inventory in each of the three line tables."""
    counts = _inventory_ids(tables["inventories"])
    for name, count_column in LINE_COUNT_COLUMNS.items():
        line_counts = (
            tables[name].groupBy("inventory_id").agg(F.count("*").alias(count_column))
        )
        counts = counts.join(line_counts, "inventory_id", "left")
    return counts.fillna(0, list(LINE_COUNT_COLUMNS.values()))


def _inventory_ids(inventories: DataFrame) -> DataFrame:
    return inventories.select(F.col("id").alias("inventory_id")).distinct()
