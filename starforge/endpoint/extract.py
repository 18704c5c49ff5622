"""Stage the figure records of every listing, in a single run or as a resumable extract."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starforge.endpoint.listings import (
    COMPLETE,
    FAILURES,
    ResponseLog,
    get_last_requests,
)
from starforge.manifest import MANIFEST
from starforge.operators.groups import keep_greatest
from starforge.operators.joins import split_join
from starforge.schemas import (
    BIGINT,
    FIGURE_RECORD_SCHEMA,
    INT,
    STRING,
    TIMESTAMP,
    schema_of,
)
from starforge.sources.csv_files import write_csv
from starforge.sources.pages import flatten_records
from starforge.sources.versioned import AppendLog
from starforge.storage.files import join_path
from starforge.storage.scratch import (
    materialize,
    materialize_with_metric,
    write_and_reload_with_metric,
)

logger = logging.getLogger(__name__)

LISTING_REPORT = "reports/api_listings"
MAX_RUNS = 4

_REQUEST_SCHEMA = schema_of(
    listing_id=BIGINT,
    page=INT,
    run=INT,
    url=STRING,
    response_id=BIGINT,
    fetched_at=TIMESTAMP,
    outcome=STRING,
    records=ArrayType(FIGURE_RECORD_SCHEMA),
)


class StagedFigures(NamedTuple):
    """Staging result. Records include their listing, page, position and ``complete`` flag."""

    records: DataFrame
    incomplete_listings: int
    written: bool


def stage_figures(responses: DataFrame, raw_root: str) -> StagedFigures:
    """Paginate through every listing once and stage its records as CSV in the raw folder.

    Incomplete listings keep the records extracted so far. Each listing's outcome is written to
    ``reports/api_listings``. If there are no records, any existing dataset is left unchanged.
    """
    response_log = ResponseLog(responses)
    requests = materialize(response_log.walk())

    report_path = join_path(raw_root, LISTING_REPORT)
    outcomes = get_last_requests(requests).withColumn(
        "complete", F.col("outcome") == COMPLETE
    )
    outcomes, incomplete_count = write_and_reload_with_metric(
        outcomes, report_path, F.count_if(~F.col("complete"))
    )
    if incomplete_count:
        logger.warning(
            "%d listings are incomplete; see %s", incomplete_count, report_path
        )

    records = flatten_records(response_log.with_records(requests), "listing_id", "page")
    dataset_path = join_path(raw_root, MANIFEST["minifigs"])
    written = write_csv(
        records.select(*FIGURE_RECORD_SCHEMA.names), dataset_path, skip_empty=True
    )
    if not written:
        logger.warning("The endpoint gave no records; %s was not written", dataset_path)
    flagged_records = split_join(
        records, outcomes.select("listing_id", "complete"), "listing_id"
    )
    return StagedFigures(flagged_records, incomplete_count, written)


class ResumableExtract:
    """An extract that can be rerun to resume each failed listing from the page that failed.

    Each run commits its requests and their records in a single atomic write under ``folder``,
    so progress and staged records stay consistent even if the run is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._requests = AppendLog(
            spark, join_path(folder, "requests"), _REQUEST_SCHEMA
        )

    def runs(self) -> int:
        """Return the number of completed runs."""
        return self._requests.version()

    def records(self) -> DataFrame:
        """Return all staged records with their listing, page, position and run number."""
        records = flatten_records(self._requests.read(), "listing_id", "page", "run")
        return records.select(
            "listing_id", "page", "position", "run", *FIGURE_RECORD_SCHEMA.names
        )

    def unfinished(self) -> DataFrame:
        """Return the ``page`` and ``url`` from which the next run resumes each failed listing."""
        return self._progress().filter(F.col("outcome").isin(*FAILURES))

    def run(self, response_log: ResponseLog) -> bool:
        """Extract new and failed listings from ``response_log``; return whether there were any.

        Responses consumed by previous runs are ignored, so it is safe to pass either a new log
        or the same one again.
        """
        run_number = self.runs() + 1
        if run_number == 1:
            requests = response_log.walk()
        else:
            starts, pending_count = materialize_with_metric(
                self._resumed(response_log.starts), F.count("*")
            )
            if not pending_count:
                return False
            requests = response_log.walk(starts, earlier=self._requests.read())
        return self._requests.commit(
            response_log.with_records(requests).withColumn("run", F.lit(run_number)),
            run_number,
        )

    def run_with_retries(
        self, responses: DataFrame, max_runs: int = MAX_RUNS
    ) -> DataFrame:
        """Run until every listing has finished or ``max_runs`` is reached, and return the records.

        Listings that are still failing are written to ``<folder>/unfinished``.
        """
        response_log = ResponseLog(responses)
        for _ in range(self.runs(), max_runs):
            if not self.run(response_log):
                break
        report_path = join_path(self.folder, "unfinished")
        _, unfinished_count = write_and_reload_with_metric(
            self.unfinished(), report_path, F.count("*")
        )
        if unfinished_count:
            logger.warning(
                "%d listings are still unfinished; see %s",
                unfinished_count,
                report_path,
            )
        return self.records()

    def _progress(self) -> DataFrame:
        order_columns = ["run", "page", "url", "outcome"]
        return keep_greatest(self._requests.read(), ["listing_id"], order_columns)

    def _resumed(self, starts: DataFrame) -> DataFrame:
        """Drop finished listings and set each failed listing's start to the page that failed."""
        progress = self._progress().withColumnsRenamed(
            {"page": "failed_page", "url": "failed_url"}
        )
        is_pending = F.col("outcome").isNull() | F.col("outcome").isin(*FAILURES)
        return (
            starts.join(progress, "listing_id", "left")
            .filter(is_pending)
            .select(
                "listing_id",
                F.coalesce("failed_url", "url").alias("url"),
                F.coalesce("failed_page", "page").alias("page"),
                "size",
            )
        )
