"""Stable integer surrogate keys for parts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null
from starforge.operators.joins import split_join
from starforge.operators.ordering import number_rows
from starforge.schemas import BIGINT, BOOLEAN, STRING, schema_of
from starforge.sources.versioned import AppendLog
from starforge.storage.scratch import with_hash_join_hint

UNKNOWN_PART_KEY = 0

_PART_KEY_SCHEMA = schema_of(part_num=STRING, part_key=BIGINT, inferred=BOOLEAN)


class PartKeys:
    """A persisted mapping from part numbers to immutable surrogate keys, starting at 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendLog(spark, path, _PART_KEY_SCHEMA)

    def extend(self, df: DataFrame, *, inferred: bool = False) -> None:
        """Assign consecutive keys to the new ``part_num`` values in ``df``, in sorted order.

        Set ``inferred`` for parts that appear in the facts before they arrive in the catalog.
        """
        existing = self.table.read()
        part_nums = filter_not_null(df, "part_num").select("part_num").distinct()
        new_keys = number_rows(
            part_nums.join(existing, "part_num", "anti"), ["part_num"], "part_key"
        )
        max_key = F.zeroifnull(existing.agg(F.max("part_key")).scalar())
        self.table.commit(
            new_keys.withColumns(
                {"part_key": F.col("part_key") + max_key, "inferred": F.lit(inferred)}
            )
        )

    def rekey(self, lines: DataFrame) -> DataFrame:
        """Replace part numbers with surrogate keys, mapping nulls to ``UNKNOWN_PART_KEY``."""
        part_key = F.when(F.col("part_num").isNull(), UNKNOWN_PART_KEY).otherwise(
            F.col("part_key")
        )
        return split_join(
            lines, with_hash_join_hint(self.table.read()), "part_num", "left"
        ).select(
            "inventory_id",
            part_key.alias("part_key"),
            "color_id",
            "quantity",
            F.col("inferred").eqNullSafe(True).alias("inferred"),
        )
