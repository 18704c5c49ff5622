"""Checks for key uniqueness and referential integrity, which the source does not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import loose_key
from starforge.operators.frames import filter_not_null, union_all
from starforge.operators.groups import count_by, deduplicate_with_counts
from starforge.operators.joins import split_join
from starforge.schemas import STRING, schema_of
from starforge.sources.tables import create_small_df

LOOKUP_KEYS = {
    "inventories": "id",
    "brick_sets": "set_num",
    "themes": "id",
    "brick_parts": "part_num",
    "part_categories": "id",
    "colors": "id",
    "minifigs": "set_num",
}

# Maps each foreign key column to its parent tables. Each value must exist in at least one of them.
FOREIGN_KEYS = {
    "inventory_parts.inventory_id": ("inventories",),
    "inventory_parts.part_num": ("brick_parts",),
    "inventory_parts.color_id": ("colors",),
    "inventory_minifigs.inventory_id": ("inventories",),
    "inventory_minifigs.fig_num": ("minifigs",),
    "inventory_sets.inventory_id": ("inventories",),
    "inventory_sets.set_num": ("brick_sets",),
    "inventories.set_num": ("brick_sets", "minifigs"),
    "brick_sets.theme_id": ("themes",),
    "brick_parts.part_cat_id": ("part_categories",),
    "part_relationships.child_part_num": ("brick_parts",),
    "part_relationships.parent_part_num": ("brick_parts",),
}


def count_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, null rows, orphan rows and distinct orphan values per foreign key.

    Foreign and parent keys are unioned and aggregated instead of running twelve joins, so hot keys
    are partially aggregated before the shuffle and duplicate lookup keys do not affect the counts.
    """

    def select_key_values(
        fk: str, table: str, column: str, is_target: bool
    ) -> DataFrame:
        return tables[table].select(
            F.lit(fk).alias("link"),
            F.col(column).cast("string").alias("value"),
            F.lit(is_target).alias("is_target"),
        )

    child_keys = [select_key_values(fk, *fk.split("."), False) for fk in FOREIGN_KEYS]
    parent_keys = [
        select_key_values(fk, table, LOOKUP_KEYS[table], True)
        for fk, parents in FOREIGN_KEYS.items()
        for table in parents
    ]
    value_counts = (
        union_all(child_keys + parent_keys)
        .groupBy("link", "value")
        .agg(
            F.count_if(~F.col("is_target")).alias("rows"),
            F.max("is_target").alias("is_known"),
        )
    )
    all_fks = create_small_df(
        value_counts.sparkSession, zip(FOREIGN_KEYS), schema_of(link=STRING)
    )
    is_null = F.col("value").isNull()
    row_count = F.col("rows")
    is_orphan = ~is_null & ~F.col("is_known")
    return (
        union_all([value_counts, all_fks])
        .groupBy("link")
        .agg(
            F.zeroifnull(F.sum(row_count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(is_null, row_count))).alias("null_rows"),
            F.zeroifnull(F.sum(F.when(is_orphan, row_count))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List null and duplicate lookup keys. ``variants`` above 1 indicates conflicting rows."""

    def count_row_copies(table: str, key: str) -> DataFrame:
        return deduplicate_with_counts(tables[table].drop("row_pos")).select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "copies",
        )

    return (
        union_all(count_row_copies(table, key) for table, key in LOOKUP_KEYS.items())
        .groupBy("table_name", "key_value")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
    )


def suggest_part_key_repairs(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Suggest a catalog key for each orphan part number if exactly one matches when normalized."""
    catalog = filter_not_null(parts, "part_num").select("part_num").distinct()
    orphans = count_by(lines, ["part_num"], "line_count").join(
        catalog, "part_num", "anti"
    )
    normalized_key = loose_key(F.col("part_num")).alias("loose")
    candidates = catalog.groupBy(normalized_key).agg(
        F.count("*").alias("candidates"), F.min("part_num").alias("candidate")
    )
    return split_join(
        orphans.select("*", normalized_key), candidates, "loose", "left"
    ).select(
        "part_num",
        "line_count",
        F.zeroifnull("candidates").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("repaired"),
    )
