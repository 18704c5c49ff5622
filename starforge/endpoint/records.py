"""Flatten records and detect schema drift across all landed pages, regardless of listing or run."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starforge.schemas import FIGURE_RECORD_SCHEMA
from starforge.sources.pages import OK, parse_responses, read_field_types
from starforge.sources.tables import write_partitioned
from starforge.storage.files import join_path
from starforge.storage.scratch import materialize_with_metric

logger = logging.getLogger(__name__)


def land_records(responses: DataFrame, folder: str) -> DataFrame:
    """Write one row per record to ``<folder>/kind=record`` and return those rows.

    The ids of HTTP 200 responses whose body cannot be parsed are written to
    ``<folder>/kind=unreadable`` in the same pass.
    """
    pages = parse_responses(responses.filter(F.col("status") == OK))
    exploded = pages.select(
        "response_id",
        "readable",
        F.posexplode_outer("records").alias("index", "record"),
    )
    rows = exploded.filter(F.col("record").isNotNull() | ~F.col("readable")).select(
        "response_id",
        (F.col("index") + 1).alias("position"),
        "record.*",
        F.when(F.col("readable"), "record").otherwise("unreadable").alias("kind"),
    )
    observation = Observation()
    unreadable_metric = F.count_if(F.col("kind") == "unreadable").alias("unreadable")
    landed = write_partitioned(
        rows.observe(observation, unreadable_metric),
        folder,
        "kind",
        ["record", "unreadable"],
    )
    if unreadable_count := observation.get["unreadable"]:
        report_path = join_path(folder, "kind=unreadable")
        logger.warning(
            "%d pages could not be read; see %s", unreadable_count, report_path
        )
    return landed.filter(F.col("kind") == "record").drop("kind")


def detect_field_drift(responses: DataFrame) -> DataFrame:
    """Count records per field and JSON type, with first-seen and last-seen timestamps.

    ``known`` is false for fields that are not in the staged figure table's schema.
    """
    fields = read_field_types(responses, "fetched_at").select(
        "fetched_at", F.posexplode_outer("fields").alias("index", "field", "json_type")
    )
    field_stats = fields.groupBy("field", "json_type").agg(
        F.count("*").alias("records"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        # Each record, even an empty one, has exactly one first row, so these sum to the total.
        F.count_if(F.zeroifnull("index") == 0).alias("first_rows"),
    )
    field_stats, total_records = materialize_with_metric(
        field_stats, F.sum("first_rows")
    )
    return field_stats.filter(F.col("field").isNotNull()).select(
        "field",
        "json_type",
        "records",
        (F.col("records") / F.lit(total_records)).alias("share"),
        "first_seen",
        "last_seen",
        F.col("field").isin(FIGURE_RECORD_SCHEMA.names).alias("known"),
    )
