"""Track changes to API figure records with upserts, snapshot diffs and SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.parsing import try_parse_instant
from starforge.operators.frames import filter_not_null
from starforge.operators.groups import keep_greatest
from starforge.operators.ordering import RangedWindow
from starforge.schemas import BIGINT, STRING, TIMESTAMP, schema_of
from starforge.sources.versioned import KeyedTable

ATTRIBUTE_COLUMNS = ("name", "num_parts", "set_img_url", "set_url")

# Sort key for recency. Attributes break ties, so results do not depend on arrival order.
RECENCY_COLUMNS = ("last_modified", *ATTRIBUTE_COLUMNS)

FIGURE_SCHEMA = schema_of(
    set_num=STRING,
    name=STRING,
    num_parts=BIGINT,
    set_img_url=STRING,
    set_url=STRING,
    last_modified=TIMESTAMP,
)


def parse_record_timestamps(records: DataFrame) -> DataFrame:
    """Drop records with a null key and parse ``last_modified``, using null for invalid values."""
    parsed = try_parse_instant("last_modified_dt").alias("last_modified")
    return filter_not_null(records, "set_num").select(
        "set_num", *ATTRIBUTE_COLUMNS, parsed
    )


def get_latest_records(
    records: DataFrame, order_by: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Return the latest full record for each figure. Supports streaming DataFrames."""
    return keep_greatest(parse_record_timestamps(records), ["set_num"], order_by)


class FigureTable:
    """A persisted table with the latest record for each figure."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, FIGURE_SCHEMA, ["set_num"])

    def merge(self, records: DataFrame) -> DataFrame:
        """Upsert figures, updating existing rows only if the incoming record is strictly newer.

        Writes only changed rows and never deletes. Returns the full merged table with an
        ``action`` column: inserted, updated or kept.
        """
        version = self.table.version()
        changes = get_latest_records(records)
        existing = self.table.read().select(
            "set_num", F.struct(*RECENCY_COLUMNS).alias("stored")
        )
        is_new = F.col("stored").isNull()
        is_newer = F.struct(*RECENCY_COLUMNS) > F.col("stored")
        if version:
            changes = changes.join(existing, "set_num", "left").filter(
                is_new | is_newer
            )
        self.table.commit(changes)

        action = F.when(is_new, "inserted").when(is_newer, "updated").otherwise("kept")
        merged = self.table.read().join(existing, "set_num", "left")
        return merged.select(*FIGURE_SCHEMA.names, action.alias("action"))


def figure_changes(old_records: DataFrame, new_records: DataFrame) -> DataFrame:
    """Return the added, removed and edited figures, ignoring timestamp-only changes."""

    def build_snapshot(records: DataFrame, alias: str) -> DataFrame:
        return get_latest_records(records).select(
            "set_num", F.struct(*RECENCY_COLUMNS).alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    field_diffs = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in ATTRIBUTE_COLUMNS
    ]
    changed_fields = F.when(
        old.isNotNull() & new.isNotNull(), F.concat_ws(",", *field_diffs)
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("edited")
    )
    joined = build_snapshot(old_records, "old").join(
        build_snapshot(new_records, "new"), "set_num", "full"
    )
    return joined.select(
        "set_num",
        change_type.alias("change"),
        changed_fields.alias("changed_fields"),
        old["last_modified"].alias("old_modified"),
        new["last_modified"].alias("new_modified"),
    ).filter(~F.col("changed_fields").eqNullSafe(""))


def figure_history(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per figure version, valid until the next version starts.

    Records without a valid timestamp are ignored. Consecutive records with identical attributes
    collapse into one version that starts at their earliest timestamp.
    """
    timestamped = filter_not_null(parse_record_timestamps(records), "last_modified")
    window = RangedWindow(["set_num"], ["last_modified"])
    deduped = window.split(
        keep_greatest(timestamped, ["set_num", "last_modified"], ATTRIBUTE_COLUMNS)
    )

    attributes = F.struct(*ATTRIBUTE_COLUMNS)
    changes = window.annotate(deduped, previous={"earlier": attributes}).filter(
        ~attributes.eqNullSafe(F.col("earlier"))
    )
    versions = window.annotate(
        changes,
        totals={"version": F.lit(1)},
        following={"valid_to": F.col("last_modified")},
    )
    return versions.select(
        "set_num",
        F.col("version").cast("int").alias("version"),
        *ATTRIBUTE_COLUMNS,
        F.col("last_modified").alias("valid_from"),
        "valid_to",
    )
