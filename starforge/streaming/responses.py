"""Streaming jobs that consume the figure endpoint's responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.incremental.figures import FIGURE_SCHEMA, get_latest_records
from starforge.operators.frames import filter_not_null
from starforge.schemas import BIGINT, FIGURE_RECORD_SCHEMA, STRING, TIMESTAMP, schema_of
from starforge.sources.pages import OK, TOO_MANY_REQUESTS, parse_responses, read_records
from starforge.sources.versioned import AppendLog
from starforge.storage.files import join_path
from starforge.streaming.runner import (
    StreamJob,
    commit_batch,
    deduplicate_stream,
    create_upsert_job,
)

UNREADABLE_PAGE_SCHEMA = schema_of(
    response_id=BIGINT, listing_id=BIGINT, url=STRING, fetched_at=TIMESTAMP, text=STRING
)

DEFAULT_WAIT_SECONDS = 1


def page_records_job(responses: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends deduplicated figure records and quarantines malformed pages."""
    spark = responses.sparkSession
    record_log = AppendLog(spark, join_path(folder, "table"), FIGURE_RECORD_SCHEMA)
    quarantine = AppendLog(
        spark, join_path(folder, "quarantine"), UNREADABLE_PAGE_SCHEMA
    )

    successful_df = responses.filter(F.col("status") == OK)
    pages = parse_responses(successful_df.withColumn("text", F.col("body")))
    parsed_df = pages.select(
        F.when(~F.col("readable"), F.struct(*UNREADABLE_PAGE_SCHEMA.names)).alias(
            "unreadable"
        ),
        F.explode_outer("records").alias("record"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Persist so that both writes share one evaluation and the state is updated only once.
        batch_df.persist()
        try:
            for table, column in ((record_log, "record"), (quarantine, "unreadable")):
                commit_batch(
                    table,
                    filter_not_null(batch_df, column).select(f"{column}.*"),
                    batch_id,
                )
        finally:
            batch_df.unpersist()

    writer = deduplicate_stream(parsed_df, parsed_df.columns).writeStream.outputMode(
        "update"
    )
    return StreamJob(spark, folder, writer.foreachBatch(write_batch), record_log.read)


def latest_figures_job(responses: DataFrame, folder: str) -> StreamJob:
    """Create a job that upserts the latest record per figure, ignoring stale late arrivals."""
    latest_df = get_latest_records(read_records(responses)).select(*FIGURE_SCHEMA.names)
    return create_upsert_job(latest_df, folder, ["set_num"])


def api_health_job(responses: DataFrame, folder: str) -> StreamJob:
    """Create a job that totals successes, 429s, failures, bytes and wait time per UTC hour."""
    status = F.col("status")
    retry_after = F.col("retry_after")
    is_throttled = status == TOO_MANY_REQUESTS
    wait_seconds = F.when(
        retry_after.rlike(r"\A\d{1,9}\z"), retry_after.cast("long")
    ).otherwise(DEFAULT_WAIT_SECONDS)
    hourly_df = responses.groupBy(
        F.window("fetched_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        F.count("*").alias("responses"),
        F.count_if(status == OK).alias("succeeded"),
        F.count_if(is_throttled).alias("throttled"),
        F.count_if(~status.isin(OK, TOO_MANY_REQUESTS)).alias("failed"),
        F.zeroifnull(F.sum(F.octet_length("body"))).alias("body_bytes"),
        F.zeroifnull(F.sum(F.when(is_throttled, wait_seconds))).alias("wait_seconds"),
    )
    return create_upsert_job(hourly_df, folder, ["hour_start"])
