"""Enforce key uniqueness and referential integrity across all tables."""

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null, union_all
from starforge.operators.groups import deduplicate_with_counts, keep_first
from starforge.operators.joins import split_join
from starforge.quality.keys import FOREIGN_KEYS, LOOKUP_KEYS
from starforge.quality.lines import with_foreign_key_check
from starforge.session import run_concurrently
from starforge.sources.tables import write_partitioned
from starforge.storage.files import join_path

KEPT = "kept"
NULL_KEY = "null_key"
ORPHAN = "orphan"
DUPLICATE_KEY = "duplicate_key"

_COPIES_PER_BLOCK = 10_000


def clean_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Classify rows, write them to ``<folder>/<table>/outcome=...`` and read them back.

    ``outcome=kept`` is the clean table; the other partitions hold quarantined rows. Foreign keys
    are validated against the kept rows of the parent tables, so rejections cascade. Independent
    tables are cleaned concurrently. No values are modified.
    """
    cleaned: dict[str, DataFrame] = {}

    def get_valid_keys(table: str) -> DataFrame:
        valid_rows = cleaned[table].filter(F.col("outcome") == KEPT)
        return valid_rows.select(F.col(LOOKUP_KEYS[table]).alias("key"))

    def clean_table(table: str) -> DataFrame:
        parent_keys = {
            name: union_all(map(get_valid_keys, parents))
            for name, parents in _get_foreign_keys(table).items()
        }
        classified = classify_rows(tables[table], LOOKUP_KEYS.get(table), parent_keys)
        return write_partitioned(
            classified, join_path(folder, table), "outcome", [KEPT]
        )

    sorter = TopologicalSorter(
        {table: sum(_get_foreign_keys(table).values(), ()) for table in tables}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        cleaned |= run_concurrently(tables[ready[0]].sparkSession, clean_table, ready)
        sorter.done(*ready)
    return cleaned


def classify_rows(
    rows: DataFrame, key: str | None, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the first matching ``outcome``: null key, orphan, duplicate key or kept.

    ``parent_keys`` maps each foreign key column to its valid values. Null foreign keys are allowed.
    """
    checked, is_orphan = rows, F.lit(False)
    for name, valid_keys in parent_keys.items():
        checked = with_foreign_key_check(
            checked, rows, valid_keys.toDF(name), f"_bad_{name}"
        )
        is_orphan |= F.col(f"_bad_{name}") & F.col(name).isNotNull()
    has_null_key = F.col(key).isNull() if key else F.lit(False)
    outcome = F.when(has_null_key, NULL_KEY).when(is_orphan, ORPHAN).otherwise(KEPT)
    classified = checked.select(*rows.columns, outcome.alias("outcome"))
    return _flag_duplicates(classified, key) if key else classified


def build_cleaning_report(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Report each table's row count, distinct key count and total quantity by outcome."""

    def summarize_table(table: str, rows: DataFrame) -> DataFrame:
        key = LOOKUP_KEYS.get(table)
        null_long = F.lit(None).cast("long")
        quantity = (
            F.zeroifnull(F.sum("quantity")) if "quantity" in rows.columns else null_long
        )
        return rows.groupBy(F.lit(table).alias("table_name"), "outcome").agg(
            F.count("*").alias("row_count"),
            (F.count_distinct(key) if key else null_long).alias("key_count"),
            quantity.alias("quantity_sum"),
        )

    return union_all(summarize_table(table, rows) for table, rows in cleaned.items())


def _get_foreign_keys(table: str) -> dict[str, tuple[str, ...]]:
    prefix = f"{table}."
    return {
        fk.removeprefix(prefix): parents
        for fk, parents in FOREIGN_KEYS.items()
        if fk.startswith(prefix)
    }


def _flag_duplicates(classified: DataFrame, key: str) -> DataFrame:
    """Flag all but the first kept row per key as duplicates, ordering by all columns, nulls last.

    For colors, the first column is the row's position in the file. Identical rows are counted and
    exploded again instead of being ranked, so a hot key is never sorted in a single task.
    """
    distinct_rows = deduplicate_with_counts(classified, "_copies")
    sort_cols = [F.col(name).asc_nulls_last() for name in classified.columns]
    first_rows = keep_first(
        filter_not_null(classified, key).filter(F.col("outcome") == KEPT),
        [key],
        sort_cols,
    )
    flagged = split_join(
        distinct_rows,
        first_rows.withColumn("_wins", F.lit(True)),
        classified.columns,
        "left",
        null_safe=True,
    )

    def explode_copy_indices(start: Column, stop: Column, step: int) -> Column:
        return F.explode(F.sequence(start, F.least(stop, "_copies"), F.lit(step)))

    blocks = flagged.withColumn(
        "_from", explode_copy_indices(F.lit(1), F.col("_copies"), _COPIES_PER_BLOCK)
    )
    rows = blocks.withColumn(
        "_copy",
        explode_copy_indices(F.col("_from"), F.col("_from") + _COPIES_PER_BLOCK - 1, 1),
    )
    keeps_outcome = (F.col("outcome") != KEPT) | (
        F.col("_wins") & (F.col("_copy") == 1)
    )
    outcome = F.when(keeps_outcome, F.col("outcome")).otherwise(DUPLICATE_KEY)
    return rows.withColumn("outcome", outcome).select(*classified.columns)
