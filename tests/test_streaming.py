"""Tests that streaming jobs produce correct output regardless of batch boundaries and restarts."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from starforge.plans import sql
from starforge.sources.tables import read_tables
from starforge.sources.versioned import AppendLog
from starforge.streaming import lines, responses, sessions
from starforge.streaming.runner import read_parquet_stream
from tests.support import (
    LOG_START,
    assert_matches_sql,
    assert_rows,
    page,
    sql_rows,
    write_table,
)


def delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after the batch was written."""
    last_commit = max((job_dir / "checkpoint" / "commits").glob("[0-9]*"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    """Return a runner that restarts a job for each input batch and replays the second batch."""

    def run(build, table, batches, *lookups):
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        for i, rows in enumerate(batches):
            write_table(input_dir / f"{i}.parquet", table, rows)
            job = build(
                read_parquet_stream(spark, str(input_dir), table),
                *lookups,
                str(job_dir),
            )
            job.catch_up(partitions=2)
            if i == 1:
                delete_last_commit(job_dir)
        return job.read()

    return run


def response(
    response_id, minutes=0.0, status=200, body=None, retry_after=None, listing=1
):
    return (
        response_id,
        listing,
        "url",
        LOG_START + timedelta(minutes=minutes),
        status,
        retry_after,
        body,
    )


@pytest.mark.parametrize(
    ("build", "last_lookup", "statement"),
    [
        (lines.part_facts_job, "colors", sql.FT_INV_PARTS_SQL),
        (lines.dimension_parts_job, "part_relationships", sql.DIMENSION_PARTS_SQL),
    ],
    ids=["facts", "dimension"],
)
def test_streaming_output_matches_batch_output(
    spark, feed, data_folders, build, last_lookup, statement
):
    data_dir = data_folders["untidy"]
    rows = sql_rows("FROM inventory_parts", data_dir)
    lookups = read_tables(
        spark, data_dir, "brick_parts", "part_categories", last_lookup
    )
    result = feed(
        build, "inventory_parts", [rows[:50], rows[50:400], [], rows[400:]], *lookups
    )
    assert_matches_sql(result, statement, data_dir)


def test_late_lines_update_totals_without_double_counting_colors(feed):
    batches = [
        [(1, "a", 4, 2, False), (2, "a", None, 0), (None, "a", 4, 1)],
        [(1, "b", 4, 3, None), (1, "b", 5, 1, True)],
        [(1, "c", 5, -1, False)],
    ]
    totals = feed(lines.inventory_totals_job, "inventory_parts", batches)
    assert_rows(totals, [(1, 4, 5, 1, 2), (2, 1, 0, 0, 0)])


def test_deduplicates_records_and_quarantines_malformed_pages(spark, feed, tmp_path):
    # The truncated response body is synthetic test data.
    batches = [
        [response(1, body=page("a", "a")), response(2, body=page())],
        [
            response(3, body=page("a", "A")),
            response(4, body='{"results": ['),
            response(5),
        ],
        [
            response(6, body=page(None, "A", None)),
            response(7, status=500, body="<html>"),
        ],
    ]
    log = feed(responses.page_records_job, "api_responses", batches)
    assert_rows(log.select("set_num"), [["a"], ["A"], [None]])
    quarantine = AppendLog(
        spark, str(tmp_path / "job" / "quarantine"), responses.UNREADABLE_PAGE_SCHEMA
    )
    assert_rows(
        quarantine.read().select("response_id", "text"),
        [(4, '{"results": ['), (5, None)],
    )


def test_stale_record_does_not_overwrite_newer_record(feed):
    def build_figure_response(response_id, set_num, name, last_modified):
        record = {"set_num": set_num, "name": name, "last_modified_dt": last_modified}
        return response(response_id, body=json.dumps({"results": [record]}))

    batches = [
        [
            build_figure_response(1, "a", "old", "2025-01-01T12:00:00+02:00"),
            build_figure_response(2, "b", "only", None),
        ],
        [build_figure_response(3, "a", None, "2025-01-01T11:00:00Z")],
        [
            build_figure_response(4, "a", "stale", "2025-01-01T10:59:59.9Z"),
            build_figure_response(5, "a", "undated", "unknown"),
        ],
    ]
    figures = feed(responses.latest_figures_job, "api_responses", batches)
    assert_rows(figures.select("set_num", "name"), [("a", None), ("b", "only")])


def test_late_responses_are_aggregated_by_utc_event_hour(feed):
    batches = [
        [response(1, 0, body="é🧱"), response(2, 60, 429, retry_after="30")],
        [response(3, 9000, 500), response(4, 61, 429, retry_after="1.5")],
        [
            response(5, 59.99, 429, retry_after="1234567890"),
            response(6, 1, 503, retry_after="9"),
        ],
    ]
    expected = [
        (LOG_START, 3, 1, 1, 1, 6, 1),
        (LOG_START + timedelta(hours=1), 2, 0, 2, 0, 0, 31),
        (LOG_START + timedelta(hours=150), 1, 0, 0, 1, 0, 0),
    ]
    assert_rows(feed(responses.api_health_job, "api_responses", batches), expected)


def test_late_response_merges_two_sessions(feed):
    batches = [
        [response(1, 0, 429), response(4, 60, 500), response(9, 5, listing=2)],
        [response(5, 90.001), response(3, 60)],
        [response(2, 30)],
    ]
    result = feed(sessions.fetch_sessions_job, "api_responses", batches)
    expected = [
        (1, 0, 60, 4, 1, 500),
        (1, 90.001, 90.001, 1, 0, 200),
        (2, 5, 5, 1, 0, 200),
    ]
    assert_rows(
        result,
        [
            (
                listing,
                *[LOG_START + timedelta(minutes=offset) for offset in (start, end)],
                *counts,
            )
            for listing, start, end, *counts in expected
        ],
    )


def test_running_job_processes_files_in_micro_batches_and_restores_settings(
    spark, tmp_path
):
    for i in range(3):
        write_table(
            tmp_path / "inbox" / f"{i}.parquet", "inventory_parts", [(1, "a", i)]
        )
    stream = read_parquet_stream(
        spark, str(tmp_path / "inbox"), "inventory_parts", files_per_batch=1
    )
    job = lines.inventory_totals_job(stream, str(tmp_path / "job"))
    original_settings = spark.conf.getAll
    query = job.start("1 second", partitions=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert_rows(job.read(), [(1, 3, 0, 0, 3)])
    assert spark.conf.getAll == original_settings
