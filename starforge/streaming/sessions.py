"""Sessionize each listing's responses into extraction runs, separated by an inactivity gap.

Spark's session windows either need a watermark, which drops late rows, or rewrite every session
in every batch. This job uses the stored sessions as state: each batch is merged into the sessions
of the affected listings, so a late response can still extend or merge existing sessions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import split_join
from starforge.schemas import BIGINT, INT, TIMESTAMP, schema_of
from starforge.sources.pages import TOO_MANY_REQUESTS
from starforge.sources.versioned import KeyedTable
from starforge.storage.files import join_path
from starforge.streaming.runner import StreamJob

SESSION_GAP = timedelta(minutes=30)

_SESSION_SCHEMA = schema_of(
    listing_id=BIGINT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    responses=BIGINT,
    throttled=BIGINT,
    last_status=INT,
    last_response_id=BIGINT,
)


def fetch_sessions_job(
    responses: DataFrame, folder: str, max_pause: timedelta = SESSION_GAP
) -> StreamJob:
    """Maintain one row per session, open or closed. A gap over `max_pause` starts a new session."""
    spark = responses.sparkSession
    table = KeyedTable(
        spark, join_path(folder, "table"), _SESSION_SCHEMA, ["listing_id"]
    )
    gap_micros = max_pause // timedelta(microseconds=1)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans = _aggregate_into_spans(batch_df, gap_micros)
        affected_listings = spans.select("listing_id").distinct()
        stored_sessions = split_join(
            table.read(), affected_listings, "listing_id", "semi"
        )
        table.commit(
            _sessionize_spans(spans.unionByName(stored_sessions), gap_micros),
            batch_id + 1,
        )

    writer = responses.writeStream.foreachBatch(merge_batch)
    return StreamJob(
        spark, folder, writer, lambda: table.read().drop("last_response_id")
    )


def _aggregate_into_spans(responses: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate responses into tumbling windows as long as the session gap.

    A listing's responses in one window always share a session, so even a hot key needs at most
    one row per window.
    """
    response_spans = responses.select(
        "listing_id",
        F.col("fetched_at").alias("started_at"),
        F.col("fetched_at").alias("ended_at"),
        F.lit(1).alias("responses"),
        (F.col("status") == TOO_MANY_REQUESTS).cast("long").alias("throttled"),
        F.col("status").alias("last_status"),
        F.col("response_id").alias("last_response_id"),
    )
    start_micros = F.unix_micros("started_at")
    return _merge_spans(
        response_spans, start_micros - F.pmod(start_micros, F.lit(gap_micros))
    )


def _sessionize_spans(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each listing's spans that overlap or are at most `gap_micros` apart."""
    window = Window.partitionBy("listing_id").orderBy("started_at", "last_response_id")
    latest_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = F.unix_micros("started_at") - F.unix_micros(latest_end) > gap_micros
    return _merge_spans(
        spans.withColumn("is_start", is_start), F.count_if("is_start").over(window)
    )


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    last_response = F.max(F.struct("ended_at", "last_response_id", "last_status"))
    return (
        spans.withColumn("group", group_key)
        .groupBy("listing_id", "group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("responses").alias("responses"),
            F.sum("throttled").alias("throttled"),
            last_response.alias("last"),
        )
        .select("listing_id", "started_at", "responses", "throttled", "last.*")
    )
