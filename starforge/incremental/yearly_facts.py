"""Part lines partitioned by release year, so that each year can be reloaded independently."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starforge.operators.joins import split_join
from starforge.plans.entities import has_positive_quantity, with_all_inventories
from starforge.schemas import BIGINT, TABLES
from starforge.sources.tables import create_small_df, write_partitioned
from starforge.storage.files import Storage, join_path
from starforge.storage.scratch import ensure_size_stats

_LINE_SCHEMA = TABLES["inventory_parts"]
_YEARLY_LINE_SCHEMA = StructType([*_LINE_SCHEMA, StructField("year", BIGINT)])


def clean_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and drop those without a positive quantity."""
    return lines.filter(has_positive_quantity()).distinct()


class YearlyFacts:
    """A Parquet table of part lines partitioned by release year."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def build(self, sets: DataFrame, inventories: DataFrame, lines: DataFrame) -> None:
        """Write each line once, partitioned by its inventory's earliest set year (null if none)."""
        years = (
            with_all_inventories(sets, inventories)
            .groupBy("inventory_id")
            .agg(F.min("year").alias("year"))
        )
        facts = split_join(lines, ensure_size_stats(years), "inventory_id", "left")
        # Rebalance so small partitions get a single file and large ones are split across tasks.
        write_partitioned(
            facts.select(*_YEARLY_LINE_SCHEMA.names).hint("rebalance", "year"),
            self.path,
            "year",
        )

    def years(self) -> list[int]:
        """Return the years that have a partition, in ascending order."""
        folders = Storage(self.spark).list_folder(self.path)
        partition_values = [folder.name.removeprefix("year=") for folder in folders]
        return sorted(int(value) for value in partition_values if value.isdigit())

    def read(self) -> DataFrame:
        """Read all lines, including the ``year`` partition column."""
        return self.spark.read.schema(_YEARLY_LINE_SCHEMA).parquet(self.path)

    def read_year(self, year: int) -> DataFrame:
        """Read the partition for ``year``."""
        return self.spark.read.schema(_LINE_SCHEMA).parquet(self._folder(year))

    def replace_year(self, year: int, lines: DataFrame) -> None:
        """Overwrite the ``year`` partition. ``lines`` may be derived from that same partition."""
        observation = Observation()
        facts = lines.select(*_LINE_SCHEMA.names, F.lit(year).alias("year"))
        writer = facts.observe(observation, F.count("*").alias("rows")).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(
            self.path
        )
        if not observation.get["rows"]:
            # Dynamic overwrite skips partitions with no input rows, so clear this one explicitly.
            create_small_df(self.spark, [], _LINE_SCHEMA).write.mode(
                "overwrite"
            ).parquet(self._folder(year))

    def totals(self) -> DataFrame:
        """Return the row count and total quantity for each year."""
        return (
            self.read()
            .groupBy("year")
            .agg(
                F.count("*").alias("row_count"),
                F.zeroifnull(F.sum("quantity")).alias("quantity_sum"),
            )
        )

    def _folder(self, year: int) -> str:
        return join_path(self.path, f"year={year}")
