"""A file-based warehouse of Parquet tables, for data volumes too large for a SQL server.

Each load writes to new folders without modifying live data, then commits all its tables
atomically with a single versioned marker file. Readers can therefore resolve the current version
from the folder alone, and an interrupted load leaves either the old tables or the new ones.
"""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.functions.columns import quote_identifier
from starforge.schemas import STRING, schema_of
from starforge.sources.tables import create_small_df
from starforge.storage.files import Storage, join_path

_LOAD_MARKERS_DIR = "_loads"


@dataclass(frozen=True)
class CatalogDatabase:
    """Tables stored under ``location`` and exposed to SQL as the catalog database ``name``."""

    spark: SparkSession
    name: str
    location: str
    secrets = ()

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Return a database named by a hash of ``location``, so two folders never share tables."""
        digest = hashlib.sha256(str(location).encode()).hexdigest()
        return cls(spark, f"warehouse_{digest[:12]}", location)

    def list_tables(self) -> DataFrame:
        """Return the lower-case ``table_name`` of every table."""
        names = [(table.lower(),) for table in self._current()]
        return create_small_df(self.spark, names, schema_of(table_name=STRING))

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        snapshot = self._current()
        if table not in snapshot:
            raise LookupError(
                f"No finished load under {self.location} has the table {table}"
            )
        return self._scan(snapshot[table])

    def open(self) -> dict[str, DataFrame]:
        """Register the latest committed tables in the catalog and return them as DataFrames.

        This writes nothing to the warehouse folder.
        """
        snapshot = self._current()
        self._register(snapshot)
        return {table: self._scan(metadata) for table, metadata in snapshot.items()}

    def prepare(self, table: str, df: DataFrame) -> dict:
        """Stage ``df`` in a new folder that is not visible to readers until committed."""
        folder = join_path(table, uuid4().hex)
        df.write.parquet(join_path(self.location, folder), compression="zstd")
        return {"folder": folder, "schema": df.schema.toNullable().jsonValue()}

    def commit(self, prepared: Mapping[str, dict]) -> None:
        """Atomically commit all prepared tables."""
        markers = self._markers()
        version = int(markers[-1].removesuffix(".json")) + 1 if markers else 1
        snapshot = {**self._current(), **prepared}
        marker_path = join_path(
            self.location, _LOAD_MARKERS_DIR, f"{version:012d}.json"
        )
        Storage(self.spark).write_marker(marker_path, json.dumps(snapshot))
        self._register(snapshot)

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded and failed loads, which a retention policy may delete."""
        storage = Storage(self.spark)
        return [
            join_path(self.location, table, entry.name)
            for table, metadata in self._current().items()
            for entry in storage.list_folder(join_path(self.location, table))
            if join_path(table, entry.name) != metadata["folder"]
        ]

    def _markers(self) -> list[str]:
        entries = Storage(self.spark).list_folder(
            join_path(self.location, _LOAD_MARKERS_DIR)
        )
        return [entry.name for entry in entries]

    def _current(self) -> dict[str, dict]:
        """Return the table metadata from the latest fully written marker."""
        storage = Storage(self.spark)
        for name in reversed(self._markers()):
            if tables := storage.read_json_marker(
                join_path(self.location, _LOAD_MARKERS_DIR, name)
            ):
                return tables
        return {}

    def _scan(self, metadata: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(join_path(self.location, metadata["folder"]))

    def _register(self, tables: Mapping[str, dict]) -> None:
        """Register the tables in the catalog. Idempotent: the catalog only mirrors the marker."""
        spark = self.spark
        # The catalog would resolve a relative path against Spark's own warehouse directory.
        location = Storage(spark).qualify(self.location)
        if tables:
            create_sql = (
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {location}"
            )
            spark.sql(create_sql, name=self.name, location=location)
        for table, metadata in tables.items():
            name = f"{quote_identifier(self.name)}.{quote_identifier(table)}"
            folder = join_path(location, metadata["folder"])
            schema = metadata["schema"]
            if spark.catalog.tableExists(name):
                if spark.table(name).schema == StructType.fromJson(schema):
                    alter_sql = "ALTER TABLE IDENTIFIER({name}) SET LOCATION {folder}"
                    spark.sql(alter_sql, name=name, folder=folder)
                    continue
                spark.sql("DROP TABLE IDENTIFIER({name})", name=name)
            spark.catalog.createTable(
                name, folder, "parquet", StructType.fromJson(schema)
            )
