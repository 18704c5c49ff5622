"""Read and write Parquet tables stored in one folder as ``<name>.parquet``."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge.manifest import DATABASE_NAMES
from starforge.schemas import STRING, TABLES, schema_of
from starforge.session import scoped_settings
from starforge.storage.files import Storage, join_path

_FOLDER_NAMES = {name: table for table, name in DATABASE_NAMES.items()}

# Concurrent writers let a task write a few partitions without buffering and sorting its rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    reader = spark.read.schema(TABLES[table]) if table in TABLES else spark.read
    return reader.parquet(join_path(data_dir, f"{table}.parquet"))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_tables_by_name(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in tables}


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the figure endpoint's response log."""
    return read_table(spark, data_dir, "api_responses")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows without starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_partitioned(
    df: DataFrame, folder: str, partition_col: str, required_values: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``folder`` with ``df`` partitioned by ``partition_col``, and read it back.

    Partitions are written to ``<folder>/<partition_col>=<value>`` in a single pass and committed
    together, replacing all existing partitions. Each of ``required_values`` gets a partition
    even if it has no rows.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    spark = df.sparkSession
    with scoped_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        writer.partitionBy(partition_col).parquet(folder)
    for path in (
        join_path(folder, f"{partition_col}={value}") for value in required_values
    ):
        if not Storage(spark).exists(path):
            create_small_df(spark, [], df.drop(partition_col).schema).write.parquet(
                path
            )
    return spark.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class ParquetDatabase:
    """A drop-in replacement for the source database, backed by a Parquet export."""

    spark: SparkSession
    data_dir: str
    secrets = ()

    def list_tables(self) -> DataFrame:
        """Return the ``table_name`` of every exported table, as named in the source database."""
        files = [entry.name for entry in Storage(self.spark).list_folder(self.data_dir)]
        tables = [
            name.removesuffix(".parquet") for name in files if name.endswith(".parquet")
        ]
        rows = [(DATABASE_NAMES.get(table, table),) for table in tables]
        return create_small_df(self.spark, rows, schema_of(table_name=STRING))

    def read(self, table: str) -> DataFrame:
        """Read a full table, including columns that are not in its declared schema."""
        name = _FOLDER_NAMES.get(table, table)
        return self.spark.read.parquet(join_path(self.data_dir, f"{name}.parquet"))
