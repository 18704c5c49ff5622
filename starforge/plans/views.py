"""Catalog views that complement the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null, rename_columns
from starforge.operators.groups import concat_by, count_by
from starforge.operators.joins import lookup_join
from starforge.plans.entities import (
    ELEMENT_KEY,
    get_inventory_revisions,
    has_positive_quantity,
    total_quantity,
)
from starforge.plans.model import label_relationships


def count_relationships(relationships: DataFrame) -> DataFrame:
    """Count relationships by parent part and known relationship type, including duplicates."""
    keys = ["parent_part_num", "rel_type", "rel_type_desc"]
    return count_by(label_relationships(relationships), keys)


def related_part_lists(relationships: DataFrame) -> DataFrame:
    """List each parent's distinct (child, type) pairs by type and child, keeping unknown types."""
    sort_cols = ["rel_type", "child_part_num"]
    valid_relationships = filter_not_null(relationships, "parent_part_num", *sort_cols)
    child_lists = concat_by(
        valid_relationships.select("parent_part_num", *sort_cols).distinct(),
        keys=["parent_part_num"],
        values=["child_part_num", "rel_type"],
        order_by=sort_cols,
        count_name="links",
    )
    return rename_columns(
        child_lists, {"child_part_num": "children", "rel_type": "rel_types"}
    )


def summarize_inventory_versions(inventories: DataFrame) -> DataFrame:
    """Return each owner's latest inventory and its count of ``superseded`` inventories."""
    return (
        get_inventory_revisions(inventories)
        .groupBy("set_num")
        .agg(
            F.max(F.struct("version", "inventory_id")).alias("newest"),
            (F.count("*") - 1).alias("superseded"),
        )
        .select("set_num", "newest.inventory_id", "newest.version", "superseded")
    )


def join_inventory_owners(
    inventories: DataFrame, sets: DataFrame, figures: DataFrame
) -> DataFrame:
    """Join each inventory to its owner in sets (suffix ``_x``) and figures (suffix ``_y``)."""
    return lookup_join(lookup_join(inventories, sets, "set_num"), figures, "set_num")


def element_catalog(lines: DataFrame) -> DataFrame:
    """Return the line count, piece count and most frequent image URL per part and color in use.

    ``pictures`` counts distinct image URLs; more than one means the lines have conflicting values.
    """
    img_url = F.nullif(F.col("img_url"), F.lit("")).alias("img_url")
    image_counts = (
        filter_not_null(lines, *ELEMENT_KEY)
        .groupBy(*ELEMENT_KEY, img_url)
        .agg(
            F.count("*").alias("lines"),
            total_quantity(has_positive_quantity()).alias("pieces"),
        )
    )
    most_frequent = F.min(
        F.struct(F.col("img_url").isNull(), -F.col("lines"), "img_url")
    )
    return image_counts.groupBy(*ELEMENT_KEY).agg(
        F.sum("lines").alias("line_count"),
        F.sum("pieces").alias("pieces"),
        most_frequent["img_url"].alias("img_url"),
        F.count("img_url").alias("pictures"),
    )
