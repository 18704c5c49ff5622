"""Build the transformed zone from the raw zone and load it into the warehouse."""

import json
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from starforge import __version__
from starforge.plans.model import build_star_schema
from starforge.plans.staging import (
    MissingDatasetError,
    locate_staged_tables,
    read_staged_tables,
)
from starforge.schemas import STAR_SCHEMA
from starforge.session import run_concurrently
from starforge.sources.csv_files import read_csv, write_csv
from starforge.sources.databases import Warehouse, replace_tables
from starforge.storage.files import Storage, join_path

logger = logging.getLogger(__name__)

# Maps each output to its target warehouse table, in load order.
WAREHOUSE_TABLES = {
    "dimension_sets": "sets_dim",
    "dimension_colors": "colors_dim",
    "dimension_parts": "parts_dim",
    "ft_inv_minifigs": "inventory_minifigs_ft",
    "ft_inv_sets": "inventory_sets_ft",
    "ft_inv_parts": "inventory_parts_ft",
}

_SOURCES_MARKER = "_SOURCES"


def output_path(transformed_root: str, output: str) -> str:
    """Return the path of a dimension or fact table in the transformed zone."""
    return join_path(transformed_root, f"{output}.csv")


def transform(
    spark: SparkSession,
    raw_root: str,
    transformed_root: str,
    single_line_tables: Collection[str] = (),
    *,
    reuse: bool = False,
) -> list[str]:
    """Build the six outputs from the raw zone, write them as CSV and return the names written.

    Nothing is written if a dataset or column is missing. Each output records the versions of its
    staged inputs; with ``reuse``, outputs that are complete and up to date are skipped.
    """
    storage = Storage(spark)
    staged_paths = locate_staged_tables(spark, raw_root)
    input_versions = {
        path: storage.finished_stamp(path) for path in staged_paths.values()
    }
    lineage = json.dumps({"version": __version__, "staged": input_versions})
    paths = {output: output_path(transformed_root, output) for output in STAR_SCHEMA}

    def is_up_to_date(path: str) -> bool:
        stored_lineage = storage.read_marker(join_path(path, _SOURCES_MARKER))
        return storage.is_finished(path) and stored_lineage == lineage

    pending = [
        output for output, path in paths.items() if not (reuse and is_up_to_date(path))
    ]
    if not pending:
        return []
    star_tables = build_star_schema(
        read_staged_tables(spark, staged_paths, single_line_tables)
    )
    for output in pending:
        storage.mark_outdated(paths[output])

    def write_output(output: str) -> None:
        write_csv(star_tables[output], paths[output])
        storage.write_marker(join_path(paths[output], _SOURCES_MARKER), lineage)

    run_concurrently(spark, write_output, pending)
    logger.info("Built %s", ", ".join(pending))
    return pending


def read_transformed(
    spark: SparkSession, transformed_root: str
) -> dict[str, DataFrame]:
    """Read the six outputs with their schemas. Raise if any is missing or incomplete."""
    storage = Storage(spark)
    paths = {output: output_path(transformed_root, output) for output in STAR_SCHEMA}
    missing = [
        output for output, path in paths.items() if not storage.is_finished(path)
    ]
    if missing:
        raise MissingDatasetError(f"{transformed_root} lacks {', '.join(missing)}")
    return run_concurrently(
        spark, lambda output: read_csv(spark, paths[output], STAR_SCHEMA[output]), paths
    )


def load(transformed_root: str, warehouse: Warehouse) -> None:
    """Replace the six warehouse tables. No table is modified unless all six outputs can be read."""
    outputs = read_transformed(warehouse.spark, transformed_root)
    replace_tables(
        warehouse, {table: outputs[name] for name, table in WAREHOUSE_TABLES.items()}
    )
    logger.info("Replaced %s", ", ".join(WAREHOUSE_TABLES.values()))


def read_warehouse(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the six tables as stored in the warehouse."""
    return {table: warehouse.read(table) for table in WAREHOUSE_TABLES.values()}
