"""Test jobs under data skew: one key holds a third of the rows and auto-broadcast is disabled."""

import pytest

from starforge.schemas import TABLES
from starforge.session import run_concurrently, scoped_settings
from tests.exact_jobs import compare_with_sql
from tests.support import sql_rows, write_tables

# Force large-table plans on small data: shuffle joins, no coalescing and skewed partition splits.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

JOBS = [
    "parts_master",
    "quarantine_part_lines",
    "related_part_lists",
    "audit_api_pacing",
    "figure_history",
    "inventory_revision_diff",
    "surrogate_key_facts",
    "set_contents",
    "exclusive_elements",
    "part_abc_classes",
    "part_families",
    "buildable_inventories",
]


@pytest.fixture
def skewed_tables(data_folders, tmp_path):
    source = data_folders["untidy"]
    set_inventory_sql = """SELECT id, set_num FROM inventories SEMI JOIN brick_sets USING (set_num)
        ORDER BY ALL LIMIT 1"""
    ((inventory_id, set_num),) = sql_rows(set_inventory_sql, source)
    hot_keys = {
        "inventory_parts": ("inventory_id", inventory_id),
        "inventories": ("set_num", set_num),
        "part_relationships": ("parent_part_num", "hub"),
        "minifigs": ("set_num", "busy"),
        "api_responses": ("listing_id", 1),
    }
    tables = {
        table: [list(row) for row in sql_rows(f"FROM {table}", source)]
        for table in TABLES
    }
    for table, (column, value) in hot_keys.items():
        for row in tables[table][::3]:
            row[TABLES[table].names.index(column)] = value
    return write_tables(tmp_path, **tables)


def test_jobs_match_sql_with_hot_keys(spark, skewed_tables):
    with scoped_settings(spark, LARGE_CLUSTER_SETTINGS):
        run_concurrently(
            spark, lambda job: compare_with_sql(spark, job, skewed_tables), JOBS
        )
