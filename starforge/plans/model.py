"""The star schema: three dimensions, three facts and the denormalized tables they derive from.

All lookups are exact-match, null-safe left joins. Null keys match each other, including nulls
produced by an earlier unmatched lookup. Duplicate lookup keys cause fan-out, and unmatched rows
are retained. A fact table can therefore have more rows than its source, even from a lookup that
contributes no columns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.labels import decode
from starforge.functions.parsing import parse_instant
from starforge.operators.frames import filter_not_null, rename_columns
from starforge.operators.groups import keep_first
from starforge.operators.joins import lookup_join
from starforge.storage.scratch import (
    fits_broadcast,
    with_hash_join_hint,
    ensure_size_stats,
)

# Maps each part relationship type code to its label.
RELATIONSHIP_LABELS = {
    "A": "Alternative",
    "B": "Sub-Part",
    "M": "Mold",
    "P": "Print",
    "R": "Pair",
    "T": "Pattern",
}


def build_star_schema(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the six output DataFrames from the eleven staged tables."""
    lines = tables["inventory_parts"]
    parts = tables["brick_parts"]
    categories = tables["part_categories"]
    colors = tables["colors"]
    sets = tables["brick_sets"]
    themes = tables["themes"]
    return {
        "dimension_sets": dimension_sets(sets),
        "dimension_colors": dimension_colors(colors),
        "dimension_parts": dimension_parts(
            lines, parts, categories, tables["part_relationships"]
        ),
        "ft_inv_minifigs": ft_inv_minifigs(
            tables["inventory_minifigs"],
            tables["minifigs"],
            tables["inventories"],
            sets,
            themes,
        ),
        "ft_inv_sets": ft_inv_sets(tables["inventory_sets"], sets, themes),
        "ft_inv_parts": ft_inv_parts(lines, parts, categories, colors),
    }


def dimension_sets(sets: DataFrame) -> DataFrame:
    """Build the sets dimension: one row per source row, with no cleaning or deduplication."""
    return sets.select(
        F.col("set_num").alias("setNum"),
        F.col("name").alias("setName"),
        "year",
        F.col("theme_id").alias("themeId"),
        F.col("num_parts").alias("numParts"),
        F.col("img_url").alias("imageUrl"),
    )


def dimension_colors(colors: DataFrame) -> DataFrame:
    """Build the colors dimension, keeping the first row in file order per id (including null)."""
    return keep_first(colors, ["id"], ["row_pos"]).select(
        F.col("id").alias("colorId"),
        F.col("name").alias("colorName"),
        "rgb",
        F.col("is_trans").alias("isTransparent"),
        F.col("num_parts").alias("numParts"),
        F.col("num_sets").alias("numSets"),
        F.col("y1").alias("year1"),
        F.col("y2").alias("year2"),
    )


def dimension_parts(
    lines: DataFrame, parts: DataFrame, categories: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Build the dimension of all parts in ``lines``, including those missing from the catalog.

    The lines are first reduced to distinct part numbers, so the joins are catalog-sized.
    Conflicting catalog rows produce multiple rows for the same part.
    """
    # Both sides are already partitioned by part number, so this join adds no shuffle.
    used_parts = _join_relationships(
        lines.select("part_num").distinct(), relationships, "left"
    )
    enriched_df = _join_part_and_category(
        used_parts, _select_part_attributes(parts), categories
    )
    return enriched_df.select(
        F.col("part_name").alias("partName"),
        F.col("part_num_id").alias("partNumber"),
        F.col("part_cat_id").alias("partCategoryId"),
        F.col("part_category_name").alias("partCategoryName"),
        F.col("part_material").alias("partMaterial"),
        F.col("rel_type").alias("relationshipType"),
        F.col("rel_type_desc").alias("relationshipTypeDesc"),
    ).distinct()


def ft_inv_minifigs(
    lines: DataFrame,
    minifigs: DataFrame,
    inventories: DataFrame,
    sets: DataFrame,
    themes: DataFrame,
) -> DataFrame:
    """Build the minifig fact table. ``set_num`` equals ``fig_num``, or is null if unmatched."""
    return build_minifigs_master(lines, minifigs, inventories, sets, themes).select(
        "inventory_id",
        "fig_num",
        "quantity",
        "set_num",
        "set_url",
        F.col("last_modified_dt").alias("last_modified"),
    )


def ft_inv_sets(lines: DataFrame, sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Build the fact table of sets contained in inventories."""
    return build_sets_master(lines, sets, themes).select(
        "inventory_id",
        "setnum",
        F.col("numparts").alias("num_parts"),
        "set_img_url",
        "quantity",
    )


def ft_inv_parts(
    lines: DataFrame, parts: DataFrame, categories: DataFrame, colors: DataFrame
) -> DataFrame:
    """Build the part fact table, preserving lookup fan-out. ``lines`` may be a stream."""
    if fits_broadcast(parts):
        facts = lookup_join(lines, parts.select("part_num", "part_cat_id"), "part_num")
        facts = lookup_join(
            facts, categories.select(F.col("id").alias("part_cat_id")), "part_cat_id"
        )
        facts = lookup_join(
            facts, colors.select(F.col("id").alias("color_id")), "color_id"
        )
    else:
        fanout_array = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
        facts = with_join_fanout(lines, parts, categories, colors).select(
            "*", F.explode(fanout_array)
        )
    return rename_columns(_select_part_line_columns(facts), {"part_num": "part_num_id"})


def with_join_fanout(
    lines: DataFrame, parts: DataFrame, categories: DataFrame, colors: DataFrame
) -> DataFrame:
    """Add ``copies``, each line's fan-out across the part, category and color lookups.

    Only keys whose fan-out differs from that of an unmatched key are joined. A clean catalog has
    few of these, so the lines are not shuffled even when the catalog is too large to broadcast.
    """
    # An unmatched part has a null category, which in turn matches every null category id.
    null_categories = categories.filter(F.col("id").isNull())
    unmatched_fanout = null_categories.agg(F.greatest(F.count("*"), F.lit(1))).scalar()
    category_counts = categories.groupBy(F.col("id").alias("part_cat_id")).count()
    part_overrides = (
        lookup_join(parts, category_counts, "part_cat_id")
        .groupBy("part_num")
        .agg(F.sum(F.coalesce("count", F.lit(1))).alias("part_rows"))
        .filter(F.col("part_rows") != unmatched_fanout)
    )
    color_overrides = (
        colors.groupBy(F.col("id").alias("color_id"))
        .agg(F.count("*").alias("color_rows"))
        .filter(F.col("color_rows") > 1)
    )
    fanout = F.coalesce("part_rows", unmatched_fanout) * F.coalesce(
        "color_rows", F.lit(1)
    )
    joined_df = lookup_join(
        lookup_join(lines, ensure_size_stats(part_overrides), "part_num"),
        color_overrides,
        "color_id",
    )
    return joined_df.select(*lines.columns, fanout.alias("copies"))


def label_relationships(relationships: DataFrame) -> DataFrame:
    """Filter to relationships with a parent and a known type code, and add ``rel_type_desc``."""
    valid_df = filter_not_null(relationships, "parent_part_num").filter(
        F.col("rel_type").isin(*RELATIONSHIP_LABELS)
    )
    return valid_df.withColumn(
        "rel_type_desc", decode(F.col("rel_type"), RELATIONSHIP_LABELS)
    )


def build_relationship_summary(relationships: DataFrame) -> DataFrame:
    """List each parent part's distinct type codes in ascending order, with matching labels.

    Uses one flag per code instead of collecting a list, so the aggregation state per parent has
    a fixed size regardless of the number of children.
    """
    codes = sorted(RELATIONSHIP_LABELS)
    flags_df = (
        label_relationships(relationships)
        .groupBy("parent_part_num")
        .agg(*[F.bool_or(F.col("rel_type") == code).alias(code) for code in codes])
    )
    code_cols = [F.when(F.col(code), code) for code in codes]
    label_cols = [F.when(F.col(code), RELATIONSHIP_LABELS[code]) for code in codes]
    return flags_df.select(
        "parent_part_num",
        F.concat_ws(", ", *code_cols).alias("rel_type"),
        F.concat_ws(", ", *label_cols).alias("rel_type_desc"),
    )


def build_inventory_summary(
    inventories: DataFrame, sets: DataFrame, themes: DataFrame
) -> DataFrame:
    """Join each inventory to its owning set and that set's theme."""
    return _join_set_and_theme(_select_inventory_columns(inventories), sets, themes)


def parts_master(
    lines: DataFrame,
    parts: DataFrame,
    categories: DataFrame,
    colors: DataFrame,
    relationships: DataFrame,
) -> DataFrame:
    """Denormalize part lines with part, category, color and relationship attributes."""
    color_attributes = colors.select(
        F.col("id").alias("color_id"), "name", "rgb", "is_trans"
    )
    # Join the two catalog-sized tables first to avoid shuffling the lines twice.
    part_attributes = with_hash_join_hint(
        _join_relationships(_select_part_attributes(parts), relationships, "full")
    )
    enriched_df = _join_part_and_category(
        _select_part_line_columns(lines), part_attributes, categories
    )
    master_df = lookup_join(enriched_df, color_attributes, "color_id")
    trailing_cols = ["rel_type", "rel_type_desc"]
    return master_df.select(
        *[name for name in master_df.columns if name not in trailing_cols],
        *trailing_cols
    )


def build_minifigs_master(
    lines: DataFrame,
    minifigs: DataFrame,
    inventories: DataFrame,
    sets: DataFrame,
    themes: DataFrame,
) -> DataFrame:
    """Denormalize minifig lines with minifig attributes and the owning inventory, set and theme.

    A line with no matching inventory gets no set or theme, not even one with a null key. Timestamps
    are parsed after the join, so an invalid one fails the job only if its minifig is referenced.
    """
    lines = lines.select("inventory_id", "fig_num", "quantity")
    minifigs = minifigs.select(
        "set_num", "name", "num_parts", "set_url", "last_modified_dt"
    )
    inventory_summary = build_inventory_summary(inventories, sets, themes)
    enriched_df = lookup_join(
        lines,
        inventory_summary.drop("set_img_url", "themesid", "parent_id"),
        "inventory_id",
    )
    # Join minifigs last so their long strings are shuffled once per minifig, not once per line.
    master_df = lookup_join(enriched_df, minifigs, "fig_num", "set_num")
    master_df = master_df.withColumn(
        "last_modified_dt", parse_instant("last_modified_dt")
    )
    leading_cols = [*lines.columns, *minifigs.columns]
    return master_df.select(
        *leading_cols, *[name for name in master_df.columns if name not in leading_cols]
    )


def build_sets_master(
    lines: DataFrame, sets: DataFrame, themes: DataFrame
) -> DataFrame:
    """Denormalize inventory set lines with each contained set's attributes and theme."""
    set_lines = lines.select(
        "inventory_id", F.col("set_num").alias("setnum"), "quantity"
    )
    return _join_set_and_theme(set_lines, sets, themes)


def _select_inventory_columns(inventories: DataFrame) -> DataFrame:
    return inventories.select(
        F.col("id").alias("inventory_id"), "version", F.col("set_num").alias("setnum")
    )


def _select_part_line_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "inventory_id", "part_num", "color_id", "quantity", "is_spare", "img_url"
    )


def _join_set_and_theme(df: DataFrame, sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Join set attributes on ``setnum``, then theme attributes on ``theme_id``."""
    set_attributes = sets.select(
        F.col("set_num").alias("setnum"),
        F.col("name").alias("set_name"),
        "year",
        "theme_id",
        F.col("num_parts").alias("numparts"),
        F.col("img_url").alias("set_img_url"),
    )
    theme_attributes = themes.select(
        F.col("id").alias("themesid"), F.col("name").alias("themes_name"), "parent_id"
    )
    return lookup_join(
        lookup_join(df, set_attributes, "setnum"),
        theme_attributes,
        "theme_id",
        "themesid",
    )


def _select_part_attributes(parts: DataFrame) -> DataFrame:
    """Select ``part_num`` and its catalog attributes."""
    return parts.select(
        "part_num", F.col("name").alias("part_name"), "part_cat_id", "part_material"
    )


def _join_relationships(df: DataFrame, relationships: DataFrame, how: str) -> DataFrame:
    """Join the relationship summary, matching ``part_num`` to the parent part."""
    summary_df = rename_columns(
        build_relationship_summary(relationships), {"parent_part_num": "part_num"}
    )
    return df.join(summary_df, "part_num", how)


def _join_part_and_category(
    df: DataFrame, part_attributes: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join ``part_attributes`` on ``part_num``, then category attributes on ``part_cat_id``."""
    category_attributes = categories.select(
        F.col("id").alias("part_categories_id"),
        F.col("name").alias("part_category_name"),
    )
    joined_df = rename_columns(
        lookup_join(df, part_attributes, "part_num"), {"part_num": "part_num_id"}
    )
    return lookup_join(
        joined_df, category_attributes, "part_cat_id", "part_categories_id"
    )
