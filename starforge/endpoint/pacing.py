"""Audit the response log for compliance with the endpoint's rate limits.

A client that sends requests too early is throttled further and may have its API key suspended.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.ordering import RangedWindow
from starforge.sources.pages import OK, TOO_MANY_REQUESTS

MIN_REQUEST_INTERVAL_SECONDS = 1

_MICROS_PER_SECOND = 1_000_000


def audit_pacing(responses: DataFrame) -> DataFrame:
    """Count each listing's requests that were sent earlier than allowed.

    ``early_retries`` counts requests sent before a 429's ``Retry-After`` elapsed, and
    ``hasty_pages`` those sent less than a second after a 200 response. ``worst_seconds`` is the
    maximum time by which a request was early.
    """
    window = RangedWindow(["listing_id"], ["response_id"])
    timeline = responses.select(
        "listing_id",
        "response_id",
        "status",
        F.unix_micros("fetched_at").alias("sent"),
        _next_allowed_request_time().alias("next_due"),
    )
    requests = window.annotate(
        window.split(timeline), following={"next_sent": F.col("sent")}
    )

    is_throttled = F.col("status") == TOO_MANY_REQUESTS
    is_ok = F.col("status") == OK
    early_micros = F.when(is_throttled | is_ok, F.col("next_due") - F.col("next_sent"))
    return requests.groupBy("listing_id").agg(
        F.count("*").alias("requests"),
        F.count_if(is_throttled).alias("throttled"),
        F.count_if(is_throttled & (early_micros > 0)).alias("early_retries"),
        F.count_if(is_ok & (early_micros > 0)).alias("hasty_pages"),
        (F.greatest(F.max(early_micros), F.lit(0)) / _MICROS_PER_SECOND).alias(
            "worst_seconds"
        ),
    )


def _next_allowed_request_time() -> Column:
    """Return the earliest allowed time for the next request, in microseconds since the epoch."""
    header = F.when(F.col("status") == TOO_MANY_REQUESTS, F.col("retry_after"))
    seconds = F.when(
        header.rlike(r"\A\d{1,9}(\.\d{1,6})?\z"), header.cast("decimal(15, 6)")
    )
    # Strip the leading day of the week from the HTTP date, since Spark cannot parse it.
    date = F.regexp_extract(
        header, r"\A\w{3}, (\d\d \w{3} \d{4} \d\d:\d\d:\d\d GMT)\z", 1
    )
    retry_at = F.try_to_timestamp(
        F.nullif(date, F.lit("")), F.lit("dd MMM yyyy HH:mm:ss z")
    )
    delay_micros = (
        F.coalesce(seconds, F.lit(MIN_REQUEST_INTERVAL_SECONDS)) * _MICROS_PER_SECOND
    ).cast("long")
    return F.coalesce(
        F.unix_micros(retry_at), F.unix_micros("fetched_at") + delay_micros
    )
