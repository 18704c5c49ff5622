"""Single-pass approximate aggregations that shuffle only mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null
from starforge.plans.entities import (
    ELEMENT_KEY,
    element_lines,
    has_positive_quantity,
    join_lines_to_sets,
)

# 2**14 buckets: at most 16 KiB per sketch and a standard error of 0.8%.
DISTINCT_PRECISION = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Enough counters to keep each value's count error below 0.05% of the total row count.
TRACKED_VALUES = 6_000
HEAVY_HITTER_SHARE = 0.0075
_MERGE_TASKS = 256


def theme_sketches(
    sets: DataFrame, inventories: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each theme's distinct elements."""
    return (
        filter_not_null(
            join_lines_to_sets(sets, inventories, element_lines(lines)), "theme_id"
        )
        .groupBy("theme_id")
        .agg(
            F.hll_sketch_agg(F.xxhash64(*ELEMENT_KEY), DISTINCT_PRECISION).alias(
                "sketch"
            )
        )
    )


def estimate_distinct_elements(sketches: DataFrame) -> DataFrame:
    """Estimate distinct elements per theme, plus an overall row with a null ``theme_id``."""
    overall = sketches.groupBy(F.lit(None).cast("long").alias("theme_id")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(overall).select(
        "theme_id", F.hll_sketch_estimate("sketch").alias("element_estimate")
    )


def estimate_quantity_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each color's line quantities."""
    estimates = F.percentile_approx(
        "quantity", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lines.filter(has_positive_quantity())
        .groupBy("color_id")
        .agg(
            F.count("*").alias("line_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find each column's non-null values with an estimated row share of at least ``min_share``.

    Partial sketches are merged in two stages, so no single task receives all of them.
    """
    max_tracked = F.lit(TRACKED_VALUES)
    partial_sketches = (
        df.withColumn("_merger", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("_merger")
        .agg(
            F.count("*").alias("_rows"),
            *[
                F.call_function("approx_top_k_accumulate", name, max_tracked).alias(
                    name
                )
                for name in columns
            ],
        )
    )

    def estimate_top_k(name: str) -> Column:
        merged = F.call_function("approx_top_k_combine", name, max_tracked)
        # At most 1 / min_share values can reach the threshold; reserve one extra slot for null.
        top_k = F.call_function(
            "approx_top_k_estimate", merged, F.lit(int(1 / min_share) + 1)
        )
        values = top_k.cast("array<struct<key_value: string, row_estimate: bigint>>")
        return F.struct(F.lit(name).alias("column_name"), values.alias("values"))

    # Combining zero sketches raises an error; with a grouping key, an empty task emits no rows.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.sum("_rows").alias("rows"),
            F.array(*map(estimate_top_k, columns)).alias("columns"),
        )
        .select("rows", F.inline("columns"))
        .select("rows", "column_name", F.inline("values"))
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("row_estimate") >= F.col("rows") * min_share)
        )
        .drop("rows")
    )
