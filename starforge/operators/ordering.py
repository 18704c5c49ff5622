"""Ordered operations that avoid sorting an entire table or skewed key in a single task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.columns import column
from starforge.operators.joins import split_join
from starforge.storage.scratch import materialize

_RANGE = "_range"
_WHOLE_TABLE = "_whole_table"


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows with their ``position``, independent of partitioning.

    Rows are sorted ascending by ``order_by`` (all columns by default), with nulls last.
    """
    sort_cols = [column(name).asc_nulls_last() for name in order_by or df.columns]
    # Each task computes a local top N; the results are merged into one sorted partition.
    position = (F.monotonically_increasing_id() + 1).cast("int").alias("position")
    return df.orderBy(*sort_cols).limit(n).select(position, "*")


@dataclass(frozen=True)
class RangedWindow:
    """A skew-tolerant window, partitioned by ``keys`` and sorted ascending by ``order_by``.

    :meth:`split` creates range partitions of similar size, so a skewed key (or the whole table
    if there are no keys) is spread over many ranges. :meth:`annotate` evaluates the window within
    each range, then applies carry-over values from the key's other ranges. ``order_by`` must be
    unique within a key; nulls sort first.
    """

    keys: Sequence[str]
    order_by: Sequence[str]

    def split(
        self,
        df: DataFrame,
        materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """Range-partition ``df`` and materialize it, since the boundaries come from sampling."""
        partitioned_df = df.repartitionByRange(*self.keys, *self.order_by)
        partition_cols = {_WHOLE_TABLE: F.lit(True), _RANGE: F.spark_partition_id()}
        return materialize_fn(partitioned_df.withColumns(partition_cols))

    def annotate(
        self,
        partitioned_df: DataFrame,
        *,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sum (``totals``), lag (``previous``) and lead (``following``) columns.

        ``partitioned_df`` is the output of :meth:`split`, or any subset of its rows.
        """
        totals, previous, following = totals or {}, previous or {}, following or {}
        carryover_df = self._carried(partitioned_df, totals, previous, following)
        local_window = Window.partitionBy(*self.keys, _RANGE).orderBy(*self.order_by)
        running_window = local_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        window_cols = {
            name: F.zeroifnull(F.sum(value).over(running_window))
            + F.zeroifnull(F.col("_carried")[name])
            for name, value in totals.items()
        }
        for offset_fn, values in ((F.lag, previous), (F.lead, following)):
            for name, value in values.items():
                local_value = F.when(
                    offset_fn(F.lit(True)).over(local_window),
                    offset_fn(value).over(local_window),
                )
                window_cols[name] = local_value.otherwise(F.col("_carried")[name])

        # Only a range's first and last keys can cross a boundary, so the broadcast has at most
        # two rows per range.
        joined_df = split_join(
            partitioned_df,
            F.broadcast(carryover_df),
            [*self.keys, _RANGE],
            "left",
            null_safe=True,
        )
        return joined_df.withColumns(window_cols).drop("_carried")

    def _carried(
        self,
        partitioned_df: DataFrame,
        totals: Mapping[str, Column],
        previous: Mapping[str, Column],
        following: Mapping[str, Column],
    ) -> DataFrame:
        """Compute each range's carry-over values for keys that span multiple ranges."""
        keys = self.keys or [_WHOLE_TABLE]
        sort_key = F.struct(*self.order_by)
        range_summary_df = partitioned_df.groupBy(*keys, _RANGE).agg(
            *[F.sum(value).alias(name) for name, value in totals.items()],
            *[
                F.max_by(value, sort_key).alias(name)
                for name, value in previous.items()
            ],
            *[
                F.min_by(value, sort_key).alias(name)
                for name, value in following.items()
            ],
        )
        # Each window partition has at most one row per range, so it is small even for skewed keys.
        key_window = Window.partitionBy(*keys).orderBy(_RANGE)
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        carryover = F.struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in totals],
            *[F.lag(name).over(key_window).alias(name) for name in previous],
            *[F.lead(name).over(key_window).alias(name) for name in following],
        )
        adjacent_range = F.coalesce(
            F.lag(_RANGE).over(key_window), F.lead(_RANGE).over(key_window)
        )
        return range_summary_df.select(
            *self.keys,
            _RANGE,
            F.when(adjacent_range.isNotNull(), carryover).alias("_carried"),
        ).filter(F.col("_carried").isNotNull())


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted ascending by ``order_by``."""
    window = RangedWindow([], order_by)
    return window.annotate(window.split(df), totals={output_col: F.lit(1)}).drop(
        _RANGE, _WHOLE_TABLE
    )


def sorted_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate, range-partition and sort the rows using a single shuffle.

    This clusters rows by the first column, so they compress well and benefit from map-side
    aggregation on that column. A skewed value is still spread over many partitions.
    """
    sort_cols = [column(name) for name in df.columns]
    return df.repartitionByRange(*sort_cols).distinct().sortWithinPartitions(*sort_cols)
