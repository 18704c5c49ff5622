"""Market basket analysis of parts. A basket is the set of distinct parts in one inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.cooccurrence import count_pairs
from starforge.operators.frames import filter_not_null, rename_columns
from starforge.operators.itemsets import frequent_itemsets
from starforge.plans.entities import baskets
from starforge.storage.scratch import materialize
from starforge.storage.tasks import limit_task_size


def find_frequent_bundles(
    lines: DataFrame, min_baskets: int = 20, min_percent: int = 5
) -> DataFrame:
    """Find itemsets of two or more parts that meet the minimum support count and percentage."""
    basket_items = filter_not_null(lines, "inventory_id", "part_num").select(
        "inventory_id", "part_num"
    )
    basket_count = basket_items.select("inventory_id").distinct().count()
    min_support = max(min_baskets, (basket_count * min_percent + 99) // 100)
    return frequent_itemsets(basket_items.toDF("basket", "item"), min_support).select(
        F.col("items").alias("bundle"), F.size("items").alias("bundle_size"), "baskets"
    )


def compute_pair_lift(lines: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Compute ``lift`` for pairs of parts that share at least ``min_baskets`` baskets.

    Lift is the ratio of observed co-occurrences to those expected by chance.
    """
    with limit_task_size(lines):
        basket_items = materialize(baskets(lines).toDF("basket", "item"))
        basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
        support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
        lift = F.col("together").cast("double") * basket_count / support_product
        pairs = rename_columns(
            count_pairs(basket_items, min_baskets),
            {"item_a": "part_a", "item_b": "part_b"},
        )
        return materialize(pairs.withColumn("lift", lift))
