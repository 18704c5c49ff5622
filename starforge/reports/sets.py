"""Set-level reports: contents, size statistics and exclusive elements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null, union_all
from starforge.operators.joins import split_join
from starforge.plans.entities import (
    ELEMENT_KEY,
    get_current_inventories,
    distinct_sets,
    element_lines,
    sum_pieces_by_inventory,
    get_inventory_revisions,
    is_non_spare,
    has_positive_quantity,
    total_quantity,
    with_current_inventory,
)
from starforge.storage.scratch import fits_broadcast, materialize, ensure_size_stats

TRAILING_YEARS = 5

# Aggregation levels of the theme/year cube, indexed by grouping id.
_GROUPING_LEVELS = ["theme_year", "theme", "year", "all"]


def set_contents(
    sets: DataFrame,
    inventories: DataFrame,
    part_lines: DataFrame,
    figure_lines: DataFrame,
    set_lines: DataFrame,
) -> DataFrame:
    """Aggregate the part, figure and set lines of each set's current inventory.

    The line tables are pre-aggregated to one row per inventory to avoid join fan-out.
    """
    current = with_current_inventory(sets, inventories).select(
        "set_num", "inventory_id"
    )
    part_lines = part_lines.filter(has_positive_quantity())
    if fits_broadcast(inventories):
        current_ids = F.broadcast(
            get_current_inventories(inventories).select("inventory_id")
        )
        part_lines = part_lines.join(current_ids, "inventory_id", "semi")
    grouped_figures, grouped_sets = (
        lines.filter(has_positive_quantity()).groupBy("inventory_id")
        for lines in (figure_lines, set_lines)
    )
    partial_aggs = [
        _part_measures(part_lines),
        grouped_figures.agg(F.sum("quantity").alias("figures")),
        grouped_sets.agg(F.sum("quantity").alias("contained_sets")),
    ]
    measures = _sum_by_key(union_all(partial_aggs), "inventory_id")
    return split_join(current, measures, "inventory_id", "left").fillna(
        0, measures.columns[1:]
    )


def theme_year_totals(
    sets: DataFrame, inventories: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count sets and pieces by theme and year; ``level`` distinguishes subtotals from null keys."""
    current = with_current_inventory(sets, inventories)
    piece_count = F.zeroifnull("pieces")
    return (
        split_join(current, sum_pieces_by_inventory(lines), "inventory_id", "left")
        .cube("theme_id", "year")
        .agg(
            F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.count("*").alias("set_count"),
            F.sum(piece_count).alias("pieces"),
            F.avg(piece_count).alias("mean_pieces"),
            F.max(piece_count).alias("max_pieces"),
        )
        .select(
            "level",
            "theme_id",
            "year",
            "set_count",
            "pieces",
            "mean_pieces",
            "max_pieces",
        )
    )


def exclusive_elements(
    sets: DataFrame, inventories: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count exclusive and total elements for each set that has an element no other set uses."""
    # Use a numeric surrogate key, because min() on a string forces a sort-based aggregation.
    set_ids = distinct_sets(sets).select(
        "set_num", F.monotonically_increasing_id().alias("set")
    )
    set_ids = materialize(set_ids)
    revisions = ensure_size_stats(
        split_join(get_inventory_revisions(inventories), set_ids, "set_num")
    )
    set_elements = split_join(element_lines(lines), revisions, "inventory_id").select(
        "set", *ELEMENT_KEY
    )
    set_elements = set_elements.distinct()
    element_counts = set_elements.groupBy("set").agg(
        F.count("*").alias("element_count")
    )
    exclusive = (
        set_elements.groupBy(*ELEMENT_KEY)
        .agg(F.count("*").alias("exclusive_count"), F.min("set").alias("set"))
        .filter(F.col("exclusive_count") == 1)
    )
    counts = _sum_by_key(
        union_all([element_counts, exclusive.drop(*ELEMENT_KEY)]), "set"
    )
    share = (F.col("exclusive_count") / F.col("element_count")).alias("exclusive_share")
    with_set_num = filter_not_null(counts, "exclusive_count").join(
        set_ids, "set", "left"
    )
    return with_set_num.select("set_num", "element_count", "exclusive_count", share)


def set_size_trend(sets: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and trailing mean of declared set sizes per year.

    Percentiles are computed from a size histogram to avoid buffering all of a year's sets.
    """
    valid_sets = filter_not_null(distinct_sets(sets), "year").filter(
        F.col("declared") > 0
    )
    year_window = Window.partitionBy("year")
    histogram = (
        valid_sets.groupBy("year", F.col("declared").alias("size"))
        .count()
        .withColumn("end", F.sum("count").over(year_window.orderBy("size")))
        .withColumn("total", F.sum("count").over(year_window))
    )
    yearly_stats = histogram.groupBy("year").agg(
        F.sum("count").alias("set_count"),
        _percentile(50).alias("median_size"),
        _percentile(90).alias("p90_size"),
        F.sum(F.col("size").cast("double") * F.col("count")).alias("pieces"),
    )
    window_end_years = F.sequence(F.col("year"), F.col("year") + (TRAILING_YEARS - 1))
    trailing_means = (
        yearly_stats.withColumn("year", F.explode(window_end_years))
        .groupBy("year")
        .agg((F.sum("pieces") / F.sum("set_count")).alias("five_year_mean"))
    )
    return yearly_stats.join(trailing_means, "year").drop("pieces")


def _sum_by_key(df: DataFrame, key: str) -> DataFrame:
    """Group by ``key`` and sum all other columns."""
    measures = [name for name in df.columns if name != key]
    return df.groupBy(key).agg(*[F.sum(name).alias(name) for name in measures])


def _part_measures(lines: DataFrame) -> DataFrame:
    """Pre-aggregate each inventory by part and by bitmap bucket of 64 color ids, in one pass.

    Summing an inventory's rows gives its pieces, spares, and distinct part and color counts.
    """
    is_part = F.col("is_part")
    color_bit = F.when(~is_part, F.expr("shiftleft(1L, int(color_id & 63))"))
    return (
        lines.withColumn("is_part", F.explode(F.lit([True, False])))
        .groupBy(
            "inventory_id",
            F.when(is_part, F.col("part_num")).alias("part"),
            F.when(~is_part, F.shiftright("color_id", 6)).alias("word"),
        )
        .agg(
            total_quantity(is_part & is_non_spare()).alias("pieces"),
            total_quantity(is_part & ~is_non_spare()).alias("spares"),
            F.bit_count(F.bit_or(color_bit)).cast("long").alias("color_kinds"),
        )
        .withColumn("part_kinds", F.col("part").isNotNull().cast("long"))
        .select("inventory_id", "pieces", "spares", "part_kinds", "color_kinds")
    )


def _percentile(percent: int) -> Column:
    """Compute a size percentile from a cumulative histogram using linear interpolation."""
    scaled_index = (F.col("total") - 1) * percent
    lower_index = F.call_function("div", scaled_index, F.lit(100))

    def size_at(index: Column) -> Column:
        return F.min(F.when(F.col("end") > index, F.col("size")))

    low = size_at(lower_index)
    high = F.coalesce(size_at(lower_index + 1), low)
    return low + (high - low) * (F.max(scaled_index % 100) / 100)
