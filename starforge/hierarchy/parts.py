"""Graph traversals over part relationships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.operators.joins import split_join
from starforge.operators.paths import shortest_paths

INTERCHANGEABLE_REL_TYPES = ("M", "A")
DERIVED_REL_TYPES = ("P", "T", "B")


def part_families(relationships: DataFrame) -> DataFrame:
    """Find connected components over mold and alternative edges, labeled by minimum part number."""
    members = connected_components(
        _build_edges(relationships, INTERCHANGEABLE_REL_TYPES)
    )
    families = members.groupBy("component").agg(
        F.min("node").alias("family"), F.count("*").alias("family_size")
    )
    return split_join(members, families, "component").select(
        F.col("node").alias("part_num"), "family", "family_size"
    )


def find_part_ancestors(relationships: DataFrame) -> DataFrame:
    """Pair each printed, patterned or component part with every part it derives from."""
    paths = shortest_paths(_build_edges(relationships, DERIVED_REL_TYPES))
    derived_parts = paths.filter(F.col("hops") == 1).select(
        F.col("source").alias("target"), F.lit(True).alias("is_derived")
    )
    return split_join(paths, derived_parts.distinct(), "target", "left").select(
        F.col("source").alias("part_num"),
        F.col("target").alias("ancestor"),
        "hops",
        F.col("is_derived").isNull().alias("is_base"),
    )


def _build_edges(relationships: DataFrame, rel_types: tuple[str, ...]) -> DataFrame:
    return relationships.filter(F.col("rel_type").isin(*rel_types)).select(
        F.col("child_part_num").alias("source"),
        F.col("parent_part_num").alias("target"),
    )
