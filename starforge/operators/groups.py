"""Grouping and deduplication. Each operator pre-aggregates hot keys before they reach one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.columns import column
from starforge.operators.frames import filter_not_null
from starforge.storage.scratch import materialize
from starforge.storage.tasks import limit_task_size, fits_single_task


def count_by(
    df: DataFrame, keys: Sequence[str], count_name: str = "counting"
) -> DataFrame:
    """Count rows per key, excluding rows where any key column is null."""
    return filter_not_null(df, *keys).groupBy(*keys).agg(F.count("*").alias(count_name))


def deduplicate_with_counts(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Return distinct rows with their occurrence counts. Nulls compare as equal.

    A task keeps every distinct row it sees in memory, so input too large for a single task is
    aggregated eagerly with a limit on task size.
    """
    counts = df.groupBy(*map(column, df.columns)).agg(F.count("*").alias(count_name))
    if fits_single_task(df):
        return counts
    with limit_task_size(df):
        return materialize(counts)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the top ``n`` rows per key by ``order_by``, with a 1-based row number in ``rank_name``.

    Spark applies the limit within each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_name, row_number).filter(F.col(rank_name) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the entire first row per key. Unlike ``dropDuplicates``, this is deterministic."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def keep_greatest(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Keep the greatest ``values`` per key, compared lexicographically with nulls lowest.

    All values come from the same row. This is a plain aggregation, so it also works on streams.
    """
    greatest = df.groupBy(*keys).agg(F.max(F.struct(*values)).alias("_greatest"))
    return greatest.select(*keys, "_greatest.*")


def concat_by(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order_by: Sequence[str],
    separator: str = ", ",
    count_name: str = "row_count",
) -> DataFrame:
    """Concatenate each ``values`` column into one string per key, all in the same row order.

    Nulls become empty strings to keep the lists aligned. Rows are first sorted and concatenated
    per range partition, so the final task for a hot key only merges partial results.
    """
    sort_cols = list(dict.fromkeys([*order_by, *values]))
    partitioned = df.repartitionByRange(*keys, *sort_cols).withColumn(
        "_range", F.spark_partition_id()
    )

    def concat_values(array_col: str) -> list[Column]:
        arrays = {name: F.col(array_col)[name].cast("array<string>") for name in values}
        return [
            F.array_join(items, separator, "").alias(name)
            for name, items in arrays.items()
        ]

    partials = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("_rows"))
        .select(
            *keys, "_range", F.size("_rows").alias(count_name), *concat_values("_rows")
        )
    )
    return (
        partials.groupBy(*keys)
        .agg(
            F.sum(count_name).alias(count_name),
            F.sort_array(F.collect_list(F.struct("_range", *values))).alias("_pieces"),
        )
        .select(*keys, count_name, *concat_values("_pieces"))
    )
