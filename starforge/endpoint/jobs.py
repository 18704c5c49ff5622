"""Jobs over ``api_responses``, the log of all responses from the figure endpoint."""

from pyspark.sql import DataFrame, SparkSession

from starforge.endpoint.extract import ResumableExtract, stage_figures
from starforge.endpoint.listings import audit_listings
from starforge.endpoint.pacing import audit_pacing
from starforge.endpoint.records import detect_field_drift, land_records
from starforge.sources.tables import read_responses
from starforge.storage.scratch import resolve_output_folder


def page_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten all landed pages into one row per record, and report pages that fail to parse."""
    folder = resolve_output_folder(spark, out_dir, "page_records")
    return land_records(read_responses(spark, data_dir), folder)


def stage_api_figures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Paginate each listing, skipping rate-limited responses, and stage the records as CSV."""
    raw_root = resolve_output_folder(spark, out_dir, "raw")
    return stage_figures(read_responses(spark, data_dir), raw_root).records


def resume_api_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract in up to four runs, resuming each failed listing from the page that failed."""
    extract = ResumableExtract(
        spark, resolve_output_folder(spark, out_dir, "api_extract")
    )
    return extract.run_with_retries(read_responses(spark, data_dir))


def audit_api_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listing's first extraction completed, or why it stopped early."""
    return audit_listings(read_responses(spark, data_dir))


def audit_api_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listing's requests that violated Retry-After or the minimum request interval."""
    return audit_pacing(read_responses(spark, data_dir))


def api_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift (new fields and type changes) in the endpoint's records."""
    return detect_field_drift(read_responses(spark, data_dir))
