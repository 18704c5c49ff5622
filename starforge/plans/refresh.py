"""The daily refresh: check staging, extract, transform and load, in one Spark application.

Every stage is idempotent, so an interrupted refresh can be recovered by rerunning it.
"""

import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starforge.endpoint.extract import stage_figures
from starforge.manifest import DATABASE_NAMES, MODEL_DATASETS
from starforge.plans.staging import missing_datasets, stage_tables
from starforge.plans.totals import table_totals
from starforge.plans.warehouse import load, read_warehouse, transform
from starforge.redaction import describe_failure
from starforge.schemas import SQL_TABLES
from starforge.session import run_concurrently
from starforge.sources.databases import Database, Warehouse

logger = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when a stage exhausts its retries. Secrets are redacted from the message."""


@dataclass(frozen=True)
class RefreshSettings:
    """Source, destination and retry settings for the refresh.

    ``fetch_responses`` returns the minifig API response log. It is called only during extraction,
    which runs when a staged dataset is missing or ``force_extract`` is set.
    ``secrets`` and both databases' passwords are redacted from logs and errors. For
    ``single_line_tables``, see :func:`starforge.plans.staging.read_staged_tables`.
    """

    source: Database
    fetch_responses: Callable[[], DataFrame]
    raw_root: str
    transformed_root: str
    warehouse: Warehouse
    force_extract: bool = False
    single_line_tables: Collection[str] = ()
    retries: int = 3
    retry_seconds: float = 120.0
    secrets: Sequence[str] = field(default=(), repr=False)


def refresh(spark: SparkSession, settings: RefreshSettings) -> DataFrame:
    """Refresh the warehouse and return the control totals of its six tables."""
    missing = missing_datasets(spark, settings.raw_root, MODEL_DATASETS.values())
    if missing or settings.force_extract:
        logger.info("Extracting both sources; %d datasets are missing", len(missing))
        staged_tables: set[str] = set()
        extract_tasks = {
            "SQL extract": lambda: _extract_tables(settings, staged_tables),
            "API extract": lambda: _extract_figures(settings),
        }
        run_concurrently(
            spark,
            lambda name: _run_with_retries(name, extract_tasks[name], settings),
            extract_tasks,
        )
    else:
        logger.info("Staging is complete; skipping both extracts")

    roots = settings.raw_root, settings.transformed_root
    _run_with_retries(
        "Transform",
        lambda: transform(spark, *roots, settings.single_line_tables, reuse=True),
        settings,
    )
    _run_with_retries(
        "Load", lambda: load(settings.transformed_root, settings.warehouse), settings
    )
    return table_totals(read_warehouse(settings.warehouse))


def _extract_tables(settings: RefreshSettings, staged_tables: set[str]) -> None:
    """Stage pending tables, update ``staged_tables`` and raise if a required table is missing."""
    results = stage_tables(settings.source, settings.raw_root, skip=staged_tables)
    staged_tables.update(result.table for result in results if not result.failure)
    if (
        missing_tables := {DATABASE_NAMES.get(table, table) for table in SQL_TABLES}
        - staged_tables
    ):
        failures = {result.table: result.failure for result in results}
        reasons = [
            f"{table} ({failures.get(table, 'not in the source')})"
            for table in missing_tables
        ]
        raise RuntimeError(f"Could not stage {'; '.join(sorted(reasons))}")


def _extract_figures(settings: RefreshSettings) -> None:
    """Stage the minifig API records and raise if none were written, regardless of the cause."""
    result = stage_figures(settings.fetch_responses(), settings.raw_root)
    if not result.written:
        raise RuntimeError(
            f"No record came; {result.incomplete_listings} listings broke off"
        )


def _run_with_retries(
    stage_name: str, stage_fn: Callable[[], object], settings: RefreshSettings
) -> None:
    secrets = (*settings.secrets, *settings.source.secrets, *settings.warehouse.secrets)
    for retries_left in range(settings.retries, -1, -1):
        try:
            stage_fn()
            return
        except Exception as error:
            error_message = describe_failure(error, secrets)
        if not retries_left:
            # Raise outside the except block so exception chaining cannot leak unredacted secrets.
            raise StageError(f"{stage_name} failed: {error_message}")
        logger.warning(
            "%s failed, %d retries left: %s", stage_name, retries_left, error_message
        )
        time.sleep(settings.retry_seconds)
