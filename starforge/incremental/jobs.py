"""Incremental maintenance jobs. Output tables are stored under ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.incremental import figures
from starforge.incremental.figure_facts import FigureFacts
from starforge.incremental.inventories import diff_revisions
from starforge.incremental.part_keys import PartKeys
from starforge.incremental.yearly_facts import YearlyFacts, clean_lines
from starforge.sources.pages import read_records
from starforge.sources.tables import read_responses, read_table, read_tables
from starforge.storage.scratch import resolve_output_folder, write_and_reload


def upsert_figures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed the figure table from staging, then upsert the API records."""
    table = figures.FigureTable(spark, resolve_output_folder(spark, out_dir, "figures"))
    table.merge(read_table(spark, data_dir, "minifigs"))
    return table.merge(_read_api_records(spark, data_dir))


def figure_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the figures added, removed or edited in the API since the staged snapshot."""
    staged = read_table(spark, data_dir, "minifigs")
    return figures.figure_changes(staged, _read_api_records(spark, data_dir))


def figure_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write SCD Type 2 figure history, preserving the versions that a full refresh would lose."""
    records = read_table(spark, data_dir, "minifigs").unionByName(
        _read_api_records(spark, data_dir)
    )
    return write_and_reload(
        figures.figure_history(records),
        resolve_output_folder(spark, out_dir, "figure_history"),
    )


def refresh_figure_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the figure fact table from the API records, building it on the first run."""
    facts = FigureFacts(spark, resolve_output_folder(spark, out_dir, "figure_facts"))
    if not facts.table.version():
        facts.build(*read_tables(spark, data_dir, "inventory_minifigs", "minifigs"))
    return facts.patch(_read_api_records(spark, data_dir))


def inventory_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions, removals and quantity changes in each inventory revision."""
    return diff_revisions(
        *read_tables(spark, data_dir, "inventories", "inventory_parts")
    )


def surrogate_key_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to catalog parts, then to inferred parts, and rekey the lines."""
    parts, lines = read_tables(spark, data_dir, "brick_parts", "inventory_parts")
    keys = PartKeys(spark, resolve_output_folder(spark, out_dir, "part_keys"))
    keys.extend(parts)
    keys.extend(lines, inferred=True)
    return keys.rekey(lines)


def reload_year_partition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write part lines partitioned by year, then clean and overwrite only the latest partition."""
    facts = YearlyFacts(
        spark, resolve_output_folder(spark, out_dir, "part_lines_by_year")
    )
    facts.build(
        *read_tables(spark, data_dir, "brick_sets", "inventories", "inventory_parts")
    )
    reload_years = facts.years()[-1:]
    for year in reload_years:
        facts.replace_year(year, clean_lines(facts.read_year(year)))
    return facts.totals().withColumn(
        "reloaded", F.col("year").isin(reload_years).eqNullSafe(True)
    )


def _read_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(read_responses(spark, data_dir))
