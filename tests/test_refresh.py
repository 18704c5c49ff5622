"""Tests for the staging, transform and load steps, individually and as a full refresh."""

from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import pytest
from starforge.plans import warehouse
from starforge.plans.refresh import RefreshSettings, StageError, refresh
from starforge.sources.catalog import CatalogDatabase
from starforge.sources.tables import ParquetDatabase
from tests.support import frame, page, build_response_log, write_tables


@pytest.fixture
def cold(spark, tmp_path):
    """Return cold-start settings: empty outputs, and sources with one set and one minifig line."""
    data_dir = write_tables(
        tmp_path / "db", brick_sets=[["1-1"]], inventory_minifigs=[(1, "f", 3)]
    )
    responses = frame(
        spark, "api_responses", build_response_log((1, "a", 200, page("f")))
    )
    return RefreshSettings(
        source=ParquetDatabase(spark, data_dir),
        fetch_responses=Mock(return_value=responses),
        raw_root=str(tmp_path / "raw"),
        transformed_root=str(tmp_path / "transformed"),
        warehouse=CatalogDatabase.at(spark, str(tmp_path / "warehouse")),
        retry_seconds=0,
    )


def test_stage_tolerates_three_failures_and_retries_only_failed_tables(spark, cold):
    read_counts = Counter()

    def flaky_read(table: str):
        read_counts[table] += 1
        if table == "themes" and read_counts[table] <= 3:
            raise ConnectionError
        return cold.source.read(table)

    source = Mock(
        spark=spark, secrets=(), list_tables=cold.source.list_tables, read=flaky_read
    )
    cold.fetch_responses.side_effect = [
        *[ConnectionError] * 3,
        cold.fetch_responses.return_value,
    ]
    assert refresh(spark, replace(cold, source=source)).count() == 6
    assert read_counts.pop("themes") == 4 and set(read_counts.values()) == {1}


def test_refresh_raises_when_all_requests_are_unauthorized(spark, cold):
    unauthorized_log = build_response_log((1, "a", 401, None))
    cold.fetch_responses.return_value = frame(spark, "api_responses", unauthorized_log)
    with pytest.raises(StageError, match="1 listings broke off"):
        refresh(spark, replace(cold, retries=0))
