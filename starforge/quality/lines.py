"""Row-level validation of data before it is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.parsing import try_parse_instant
from starforge.operators.joins import split_join
from starforge.plans.entities import has_positive_quantity
from starforge.plans.model import with_join_fanout
from starforge.sources.tables import write_partitioned
from starforge.storage.scratch import (
    fits_broadcast,
    with_hash_join_hint,
    ensure_size_stats,
)


def check_part_lines(
    lines: DataFrame, inventories: DataFrame, parts: DataFrame, colors: DataFrame
) -> DataFrame:
    """Add ``reasons``: a comma-separated list of each line's failed checks, or null if all pass.

    Lookup keys are deduplicated first to prevent join fan-out.
    """
    fk_checks = {
        "inventory": ("inventory_id", inventories.select("id")),
        "part": ("part_num", parts.select("part_num")),
        "color": ("color_id", colors.select("id")),
    }
    checked = lines
    for check, (key, parent_keys) in fk_checks.items():
        checked = with_foreign_key_check(
            checked, lines, parent_keys.toDF(key), f"bad_{check}"
        )

    failures = {
        **{check: F.col(f"bad_{check}") for check in fk_checks},
        "quantity": ~has_positive_quantity().eqNullSafe(True),
        "spare": F.col("is_spare").isNull(),
    }
    reasons = F.concat_ws(
        ",", *[F.when(failed, check) for check, failed in failures.items()]
    )
    return checked.select(*lines.columns, F.nullif(reasons, F.lit("")).alias("reasons"))


def with_foreign_key_check(
    df: DataFrame, source_df: DataFrame, parent_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the key is null or missing from the single-column ``parent_keys``.

    If ``parent_keys`` is too large to broadcast, orphan keys are computed first from the key column
    of ``source_df``. There are usually few, so the full rows still do not need to be shuffled.
    """
    (key,) = parent_keys.columns
    parent_keys = parent_keys.distinct()
    has_match = F.col(flag_col).isNotNull()
    if fits_broadcast(parent_keys):
        keys, is_invalid = parent_keys, ~has_match
    else:
        keys = ensure_size_stats(
            source_df.select(key).distinct().join(parent_keys, key, "anti")
        )
        is_invalid = has_match | F.col(key).isNull()
    joined = split_join(
        df, with_hash_join_hint(keys.withColumn(flag_col, F.lit(True))), key, "left"
    )
    return joined.withColumn(flag_col, is_invalid)


def write_quarantine(checked: DataFrame, folder: str) -> DataFrame:
    """Replace the datasets ``verdict=accepted`` and ``verdict=quarantined``, and scan both."""
    status = F.when(F.col("reasons").isNull(), "accepted").otherwise("quarantined")
    labeled = checked.withColumn("verdict", status)
    return write_partitioned(
        labeled, folder, "verdict", ["accepted", "quarantined"]
    ).drop("verdict")


def check_timestamps(figures: DataFrame) -> DataFrame:
    """Parse each figure's last-modified timestamp and set ``verdict`` to ok, missing or bad."""
    parsed = figures.select(
        "set_num",
        "last_modified_dt",
        try_parse_instant("last_modified_dt").alias("last_modified"),
    )
    status = (
        F.when(F.col("last_modified_dt").isNull(), "missing")
        .when(F.col("last_modified").isNull(), "bad")
        .otherwise("ok")
    )
    return parsed.withColumn("verdict", status)


def fact_inflation(
    lines: DataFrame, parts: DataFrame, categories: DataFrame, colors: DataFrame
) -> DataFrame:
    """Measure how much duplicate lookup keys inflate the part facts of each affected inventory.

    Each line's join fan-out is computed from per-key counts, without building the fact table.
    """
    return (
        with_join_fanout(lines, parts, categories, colors)
        .groupBy("inventory_id")
        .agg(
            F.count("*").alias("source_rows"),
            F.sum("copies").alias("fact_rows"),
            F.max("copies").alias("max_copies"),
            F.sum(F.zeroifnull("quantity") * (F.col("copies") - 1)).alias(
                "extra_quantity"
            ),
        )
        .filter(F.col("max_copies") > 1)
    )
