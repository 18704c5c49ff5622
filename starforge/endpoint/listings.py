"""Reconstruct each listing's pagination from the response log.

The log includes rate-limited attempts, duplicate fetches and later runs. Following the ``next``
links selects the one response per page that a client starting from page 1 would have used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.chains import traverse_chains
from starforge.operators.frames import rename_columns, union_all
from starforge.operators.groups import keep_greatest
from starforge.operators.joins import split_join
from starforge.sources.pages import (
    OK,
    TOO_MANY_REQUESTS,
    flatten_records,
    parse_responses,
)
from starforge.storage.scratch import materialize

# Request outcomes. A listing's outcome is determined by its last request.
FOLLOWED = "followed"
COMPLETE = "complete"
LOOP = "loop"
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
FAILURES = (NO_RESPONSE, HTTP_ERROR, BAD_BODY)

_TO_CHAIN_COLUMNS = {"listing_id": "chain", "url": "node", "page": "step"}
_FROM_CHAIN_COLUMNS = {
    chain_name: name for name, chain_name in _TO_CHAIN_COLUMNS.items()
}


class ResponseLog:
    """A response log that parses each body once, so traversals read only narrow columns.

    ``starts`` holds each listing's first ``url``, with ``page`` set to 1 and ``size`` set to the
    listing's response count.
    """

    def __init__(self, responses: DataFrame):
        outcome = (
            F.when(F.col("status") != OK, HTTP_ERROR)
            .when(~F.col("readable"), BAD_BODY)
            .when(F.col("next").isNull(), COMPLETE)
            .otherwise(FOLLOWED)
        )
        parsed = parse_responses(responses.filter(F.col("status") != TOO_MANY_REQUESTS))
        self._answers = materialize(
            parsed.withColumn("outcome", outcome).drop(
                "status", "retry_after", "readable"
            )
        )
        self.starts = materialize(
            responses.groupBy("listing_id").agg(
                F.min_by("url", "response_id").alias("url"),
                F.lit(1).alias("page"),
                F.count("*").alias("size"),
            )
        )

    def walk(
        self, starts: DataFrame | None = None, earlier: DataFrame | None = None
    ) -> DataFrame:
        """Follow ``next`` links and return one row per URL, using its first non-429 response.

        Each row has ``listing_id``, ``url``, ``page`` and ``outcome``, plus the response's
        ``response_id``, ``fetched_at`` and ``declared`` count. To resume, pass the rows from
        previous traversals as ``earlier`` and the resume points as ``starts``. Responses already
        consumed and pages already read are skipped.
        """
        responses = self._answers.drop("records")
        if earlier is not None:
            unconsumed = responses.join(
                earlier, ["listing_id", "response_id", "fetched_at"], "anti"
            )
            visited = earlier.filter(~F.col("outcome").isin(*FAILURES)).select(
                "listing_id", "url", F.lit(LOOP).alias("outcome")
            )
            # These terminal rows have a null response_id, so they sort first for their URL.
            responses = union_all([unconsumed, visited])

        starts = self.starts if starts is None else starts
        steps = traverse_chains(
            rename_columns(responses, _TO_CHAIN_COLUMNS),
            rename_columns(starts, _TO_CHAIN_COLUMNS),
            "response_id",
        )
        requests = (
            rename_columns(steps, _FROM_CHAIN_COLUMNS)
            .drop("next")
            .fillna({"outcome": NO_RESPONSE})
        )
        return requests.filter(F.col("outcome") != LOOP)

    def with_records(self, requests: DataFrame) -> DataFrame:
        """Join each response's ``records`` array onto the requests returned by ``walk``."""
        records = self._answers.select("response_id", "records")
        return split_join(requests, records, "response_id", "left")


def get_last_requests(requests: DataFrame) -> DataFrame:
    """Return the ``page``, ``url`` and ``outcome`` of each listing's last request."""
    last_requests = keep_greatest(requests, ["listing_id"], ["page", "url", "outcome"])
    # If the last page still has a next link, it must point to an already visited page.
    return last_requests.replace(FOLLOWED, LOOP, "outcome")


def audit_listings(responses: DataFrame) -> DataFrame:
    """Report the outcome and ``missing`` record count of each listing's first extraction."""
    response_log = ResponseLog(responses)
    requests = materialize(response_log.walk())
    first_pages = requests.filter(F.col("page") == 1).select("listing_id", "declared")
    record_counts = (
        flatten_records(response_log.with_records(requests), "listing_id")
        .groupBy("listing_id")
        .agg(
            F.count("*").alias("records"), F.count_distinct("set_num").alias("figures")
        )
    )
    listings = get_last_requests(requests).join(first_pages, "listing_id")
    return listings.join(record_counts, "listing_id", "left").select(
        "listing_id",
        "outcome",
        F.col("url").alias("last_url"),
        (F.col("page") - F.col("outcome").isin(*FAILURES).cast("long")).alias(
            "pages_read"
        ),
        F.zeroifnull("records").alias("records"),
        "declared",
        (F.col("declared") - F.zeroifnull("figures")).alias("missing"),
    )
