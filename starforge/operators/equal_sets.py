"""Deduplicate sets with identical members, so each distinct set is processed only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import split_join

COPIES_PER_BLOCK = 1_000


def group_equal_sets(
    members: DataFrame, value_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return each ``set_id`` with its ``size``, ``group_id``, ``group_size`` and any ``aggs``.

    ``members`` has one row per set and distinct combination of non-null ``value_cols``. A group's
    ID is its smallest set ID. Sets are compared by size and a 128-bit fingerprint that is
    XOR-aggregated over their members, so no set is ever collected into a single row.
    """
    hashes = {
        f"_half_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), *value_cols))
        for seed in (1, 2)
    }
    sets = members.groupBy("set_id").agg(
        F.count("*").alias("size"),
        *[expr.alias(name) for name, expr in hashes.items()],
        *aggs,
    )
    groups = sets.groupBy("size", *hashes).agg(
        F.min("set_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return split_join(sets, groups, ["size", *hashes]).drop(*hashes)


def select_representatives(groups: DataFrame) -> DataFrame:
    """Keep one representative set per group."""
    return groups.filter(F.col("set_id") == F.col("group_id")).drop("group_id")


def expand_representative_pairs(
    pairs: DataFrame,
    groups: DataFrame,
    left_col: str,
    right_col: str,
    block: int = COPIES_PER_BLOCK,
) -> DataFrame:
    """Expand pairs of representatives to all pairs of sets in their groups, except self-pairs.

    The right group is hashed into bounded-size blocks and joined per block, so the output for one
    very large group is spread across many tasks.
    """
    num_blocks = F.ceil(F.col("group_size") / block)
    left_sets = groups.select(
        F.col("group_id").alias(left_col), F.col("set_id").alias("_first")
    )
    right_sets = groups.select(
        F.col("group_id").alias(right_col),
        F.pmod(F.xxhash64("set_id"), num_blocks).alias("_block"),
        F.col("set_id").alias("_second"),
    )
    pair_blocks = split_join(pairs, right_sets.drop("_second").distinct(), right_col)
    left_expanded = split_join(pair_blocks, left_sets, left_col).repartition(
        "_first", "_block"
    )
    return (
        split_join(left_expanded, right_sets, [right_col, "_block"])
        .filter(F.col("_first") != F.col("_second"))
        .withColumns({left_col: F.col("_first"), right_col: F.col("_second")})
        .select(*pairs.columns)
    )
