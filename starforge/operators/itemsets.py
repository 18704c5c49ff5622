"""Level-wise frequent itemset mining, extending itemsets by one item per iteration.

Spark's FP-growth builds the tree for all baskets containing a frequent item in a single task.
Here baskets are not shuffled by item: each iteration counts the extensions of the itemsets found
so far, and only those counts are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import union_all
from starforge.operators.joins import split_join
from starforge.storage.scratch import Workspace, materialize, materialize_with_metric


def frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_count`` baskets.

    ``basket_items`` has non-null ``basket`` and ``item`` and may contain duplicates. Returns the
    sorted ``items`` and their support as ``baskets``. Infrequent items are dropped before baskets
    are collected, so no basket is larger than the row count divided by ``min_count``.
    """
    frequent = basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    items = materialize(
        frequent.select("item", F.monotonically_increasing_id().alias("code"))
    )
    workspace = Workspace(basket_items.sparkSession)
    materialized = baskets = workspace.hold(
        split_join(basket_items, items, "item")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("code")).alias("tail"))
        .filter(F.size("tail") > 1)
        .select("tail")
    )

    # Each row is an occurrence of a frequent itemset in a basket, plus that basket's later items.
    occurrences = _explode_tail(baskets).select(F.col("code").alias("prefix"), "tail")
    prefixes = items.select(
        F.col("code").alias("prefix"), F.array("item").alias("items")
    )
    levels = []
    while True:
        counts = (
            occurrences.select("prefix", F.explode("tail").alias("code"))
            .groupBy("prefix", "code")
            .agg(F.count("*").alias("baskets"))
            .filter(F.col("baskets") >= min_count)
        )
        level, num_itemsets = materialize_with_metric(
            split_join(
                split_join(counts, prefixes, "prefix"), items, "code"
            ).withColumns(
                {
                    "items": F.sort_array(F.array_append("items", F.col("item"))),
                    "id": F.monotonically_increasing_id(),
                }
            ),
            F.count("*"),
        )
        levels.append(level.select("items", "baskets"))
        # Apriori property: a frequent (k + 1)-itemset requires k + 1 frequent k-itemsets.
        if num_itemsets < len(levels) + 2:
            workspace.release(materialized)
            return union_all(levels)
        occurrences = workspace.hold(_extend_itemsets(occurrences, level))
        workspace.release(materialized)
        materialized = occurrences
        prefixes = level.select(F.col("id").alias("prefix"), "items")


def _extend_itemsets(occurrences: DataFrame, level: DataFrame) -> DataFrame:
    """Extend occurrences to the itemsets in ``level``, pruning tails to frequent extensions."""
    extensions = level.groupBy("prefix").agg(
        F.map_from_entries(F.collect_list(F.struct("code", "id"))).alias("ids")
    )
    pruned = split_join(occurrences, extensions, "prefix").select(
        "ids", F.array_intersect("tail", F.map_keys("ids")).alias("tail")
    )
    return _explode_tail(pruned).select(
        F.element_at("ids", F.col("code")).alias("prefix"), "tail"
    )


def _explode_tail(df: DataFrame) -> DataFrame:
    """Emit a row per ``code`` in ``tail`` except the last, with the suffix after it as ``tail``."""
    exploded = df.select("*", F.posexplode("tail").alias("index", "code"))
    suffix = F.slice("tail", F.col("index") + 2, F.size("tail"))
    return exploded.filter(F.col("index") + 1 < F.size("tail")).withColumn(
        "tail", suffix
    )
