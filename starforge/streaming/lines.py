"""Streaming jobs that consume inventory part lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null
from starforge.plans.entities import is_non_spare, has_positive_quantity, total_quantity
from starforge.plans.model import dimension_parts, ft_inv_parts
from starforge.schemas import STAR_SCHEMA
from starforge.sources.versioned import AppendLog
from starforge.storage.files import join_path
from starforge.streaming.runner import (
    StreamJob,
    commit_batch,
    deduplicate_stream,
    create_upsert_job,
)


def part_facts_job(
    lines: DataFrame,
    parts: DataFrame,
    categories: DataFrame,
    colors: DataFrame,
    folder: str,
) -> StreamJob:
    """Create a job that appends fact rows for new lines, using the batch fact table's plan."""
    spark = lines.sparkSession
    path = join_path(folder, "table")
    facts = ft_inv_parts(lines, parts, categories, colors)
    writer = facts.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, folder, writer, lambda: spark.read.schema(facts.schema).parquet(path)
    )


def dimension_parts_job(
    lines: DataFrame,
    parts: DataFrame,
    categories: DataFrame,
    relationships: DataFrame,
    folder: str,
) -> StreamJob:
    """Create a job that appends a part's dimension rows when it first appears in the stream."""
    spark = lines.sparkSession
    dimension = AppendLog(
        spark, join_path(folder, "table"), STAR_SCHEMA["dimension_parts"]
    )

    def write_batch(new_parts: DataFrame, batch_id: int) -> None:
        dimension_df = dimension_parts(new_parts, parts, categories, relationships)
        commit_batch(dimension, dimension_df, batch_id)

    writer = deduplicate_stream(lines, ["part_num"]).writeStream.outputMode("update")
    return StreamJob(spark, folder, writer.foreachBatch(write_batch), dimension.read)


def inventory_totals_job(lines: DataFrame, folder: str) -> StreamJob:
    """Create a job that maintains line, piece, spare and distinct color counts per inventory.

    The state for each inventory is three counters and a set of color IDs, so it is bounded by the
    number of colors rather than the number of lines.
    """
    totals = (
        filter_not_null(lines, "inventory_id")
        .groupBy("inventory_id")
        .agg(
            F.count("*").alias("line_count"),
            total_quantity(has_positive_quantity() & is_non_spare()).alias("pieces"),
            total_quantity(has_positive_quantity() & ~is_non_spare()).alias("spares"),
            F.size(F.collect_set("color_id")).cast("long").alias("color_kinds"),
        )
    )
    return create_upsert_job(totals, folder, ["inventory_id"])
