"""Apply and compare inventory revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null, union_all
from starforge.operators.joins import split_join
from starforge.operators.ordering import RangedWindow
from starforge.plans.entities import (
    ELEMENT_KEY,
    get_current_inventories,
    element_lines,
    get_inventory_revisions,
    has_positive_quantity,
    total_quantity,
)
from starforge.schemas import BIGINT, BOOLEAN, STRING, schema_of
from starforge.sources.versioned import KeyedTable
from starforge.storage.scratch import materialize_with_metric, ensure_size_stats

_STORED_LINE_SCHEMA = schema_of(
    set_num=STRING,
    version=BIGINT,
    inventory_id=BIGINT,
    part_num=STRING,
    color_id=BIGINT,
    quantity=BIGINT,
    is_spare=BOOLEAN,
    is_line=BOOLEAN,
)


class CurrentLines:
    """A persisted table with the part lines of the latest inventory for each ``set_num``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _STORED_LINE_SCHEMA, ["set_num"])

    def apply(self, inventories: DataFrame, lines: DataFrame) -> None:
        """Apply a batch, replacing all lines for each ``set_num`` that has a newer inventory.

        Inventories are ordered by version, then ID, so replayed or stale batches are no-ops. Each
        applied inventory also gets a header row that records its revision even if it has no lines.
        """
        revision = F.struct("version", "inventory_id")
        headers = self.table.read().filter(~F.col("is_line"))
        updates, update_count = materialize_with_metric(
            get_current_inventories(inventories)
            .join(
                headers.select("set_num", revision.alias("accepted")), "set_num", "left"
            )
            .filter(F.col("accepted").isNull() | (revision > F.col("accepted")))
            .drop("accepted"),
            F.count("*"),
        )
        if not update_count:
            return
        new_lines = split_join(lines, updates, "inventory_id").withColumn(
            "is_line", F.lit(True)
        )
        self.table.commit(
            union_all([new_lines, updates.withColumn("is_line", F.lit(False))])
        )

    def read(self) -> DataFrame:
        """Read the current lines, excluding header rows."""
        return self.table.read().filter("is_line").drop("is_line")


def diff_revisions(inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the elements whose total quantity changed between consecutive inventory revisions."""
    window = RangedWindow(["set_num"], ["version", "inventory_id"])
    ordered = window.split(get_inventory_revisions(inventories))
    revisions = window.annotate(ordered, previous={"old_id": F.col("inventory_id")})
    # Explode each revision into both inventory IDs so one join fetches the old and new lines.
    exploded = filter_not_null(revisions, "old_id").select(
        "set_num",
        "old_id",
        F.col("inventory_id").alias("new_id"),
        F.explode(F.array("old_id", "inventory_id")).alias("inventory_id"),
    )

    is_new = F.col("inventory_id") == F.col("new_id")
    old_qty = F.col("old_quantity")
    new_qty = F.col("new_quantity")
    change_type = (
        F.when(old_qty == 0, "added")
        .when(new_qty == 0, "removed")
        .otherwise("recounted")
    )
    return (
        split_join(
            element_lines(lines).filter(has_positive_quantity()),
            ensure_size_stats(exploded),
            "inventory_id",
        )
        .groupBy("set_num", "old_id", "new_id", *ELEMENT_KEY)
        .agg(
            total_quantity(~is_new).alias("old_quantity"),
            total_quantity(is_new).alias("new_quantity"),
        )
        .filter(old_qty != new_qty)
        .withColumn("change", change_type)
    )
