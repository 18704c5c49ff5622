"""Test reporting and data quality jobs against hand-computed results for a synthetic catalog.

The catalog includes ties, nulls and duplicate keys. Sets A to D have current inventories 2 to 5,
which require 10, 3, 6 and 2 pieces respectively; set E has no inventory.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starforge.jobs import run_job
from tests.support import LOG_START, assert_rows, write_tables

RECORDS = [
    {
        "set_num": "f1",
        "name": "new",
        "num_parts": 1,
        "last_modified_dt": "2021-01-01T00:00:00",
    },
    {"set_num": "same", "name": "s", "last_modified_dt": "2021-01-01T00:00:00Z"},
    {"set_num": "born"},
]
CATALOG = {
    "themes": [
        *[(1, "Town", None), (2, "Fire", 1), (2, "Blaze", 7)],
        *[(3, "Loop", 4), (4, "Back", 3), (5, "Lost", 99), (None, "None", 1)],
    ],
    "brick_sets": [
        *[("A", "a", 2000, 2, 10), ("A", "a2", 0, 3, 7), ("B", "b", 2000, 2, 4)],
        *[("C", "c", 2001, 1, None), ("D", "d", 2004, 3, 1), ("E", "e", None, None, 5)],
        (None, "n", 2000, 1, 3),
    ],
    "inventories": [
        *[(1, 1, "A"), (2, 2, "A"), (2, 2, "A"), (3, None, "B"), (None, 9, "B")],
        *[(4, 1, "C"), (5, 1, "D"), (6, 1, "f1"), (7, 1, "unknown")],
    ],
    "inventory_parts": [
        *[(1, "p", 1, 5, False, "u1"), (1, "q", 1, 1, False)],
        *[(2, "p", 1, 4, False, "u2"), (2, "p", 1, 4, None, "")],
        *[(2, "r", 2, 2, False), (2, "r", 2, 1, True)],
        *[(3, "p", 2, 3, False), (3, "q", None, 0, False)],
        *[
            (4, "r", 2, 6, False),
            (5, "p", 1, 2, False),
            (6, " 0P", 9, 1, False),
            (None,),
        ],
    ],
    "brick_parts": [
        *[("p", "P", 1, " Plastic"), ("p", "P2", 2, "Rubber")],
        *[("q", "Q", 1, "Wood"), ("r", "R", None, "CLOTH"), ("s", "S", 9, None)],
    ],
    "part_categories": [(1, "One"), (2, "Two")],
    "part_relationships": [("P", "s", "p"), ("M", "x", None)],
    "colors": [
        *[(2, 1, "Late", None, None, 0, 0), (1, 1, "Red", None, None, 12, 2)],
        *[(3, 2, "Blue"), (4, 3, "Unused", None, None, 1, 1)],
    ],
    "inventory_minifigs": [
        *[(1, "f1", 1), (2, "f1", 2), (3, "f1", 1), (5, "f1", 0)],
        *[(7, "f2", 1), (4, None, 1)],
    ],
    "inventory_sets": [(2, "B", 2), (2, "B", -1)],
    "minifigs": [
        ("f1", "old", 1, None, None, "2020-01-01T00:00:00Z"),
        ("f1", "older", 1, None, None, "2020-01-01T01:00:00+02:00"),
        *[("gone",), ("same", "s")],
    ],
    "api_responses": [
        (1, 1, "a", LOG_START, 429, "5"),
        (
            2,
            1,
            "a",
            LOG_START + timedelta(seconds=2),
            200,
            None,
            json.dumps({"results": RECORDS}),
        ),
        (3, 1, "b", LOG_START + timedelta(seconds=2.5), 500),
    ],
}

GROUPS = [
    (2, 2000, (2, 13, 6.5, 10)),
    (1, 2001, (1, 6, 6.0, 6)),
    (3, 2004, (1, 2, 2.0, 2)),
    (None, None, (1, 0, 0.0, 0)),
]
EXPECTED = {
    "set_contents": [
        ("A", 2, 10, 1, 2, 2, 2, 2),
        ("B", 3, 3, 0, 1, 1, 1, 0),
        ("C", 4, 6, 0, 1, 1, 1, 0),
        ("D", 5, 2, 0, 1, 1, 0, 0),
        ("E", None, 0, 0, 0, 0, 0, 0),
    ],
    "theme_year_totals": [
        *[("theme_year", theme, year, *totals) for theme, year, totals in GROUPS],
        *[("theme", theme, None, *totals) for theme, _, totals in GROUPS],
        *[("year", None, year, *totals) for _, year, totals in GROUPS],
        ("all", None, None, 5, 21, 4.2, 10),
    ],
    "exclusive_elements": [("A", 3, 1, 0.333), ("B", 1, 1, 1.0)],
    "set_size_trend": [(2000, 2, 7.0, 9.4, 7.0), (2004, 1, 1.0, 1.0, 5.0)],
    "top_parts_per_theme": [
        *[(2, 1, "p", 2), (2, 2, "q", 2), (2, 3, "r", 1)],
        *[(1, 1, "r", 1), (3, 1, "p", 1)],
    ],
    "category_material_matrix": [
        (1, 18, 0, 0, 0, 1, 0, 19),
        (None, 0, 0, 9, 0, 0, 1, 10),
    ],
    "part_lifespans": [
        ("p", 3, 2000, 2004, 2, 3),
        ("q", 2, 2000, 2000, 1, 0),
        ("r", 2, 2000, 2001, 2, 0),
        ("s", 0, None, None, 0, None),
    ],
    "part_abc_classes": [
        ("p", 18, 1, 0.621, "A"),
        ("r", 9, 2, 0.931, "A"),
        (" 0P", 1, 3, 0.966, "B"),
        ("q", 1, 4, 1.0, "C"),
    ],
    "color_share_by_year": [
        (2000, 1, "Red", 8, 0.571, None),
        (2000, 2, "Blue", 6, 0.429, None),
        (2001, 2, "Blue", 6, 1.0, 0.429),
        (2004, 1, "Red", 2, 1.0, None),
    ],
    "figure_reuse": [("f1", 3, 2, 2000, 2004, "A")],
    "element_catalog": [
        ("p", 1, 4, 15, "u1", 2),
        ("p", 2, 1, 3, None, 0),
        ("q", 1, 1, 1, None, 0),
        ("r", 2, 3, 9, None, 0),
        (" 0P", 9, 1, 1, None, 0),
    ],
    "audit_api_pacing": [(1, 3, 1, 1, 1, 3.0)],
    "fact_inflation": [
        (1, 2, 6, 4, 16),
        (2, 4, 10, 4, 24),
        (3, 2, 3, 2, 3),
        (5, 1, 4, 4, 6),
    ],
    "orphan_references": [
        ("inventory_parts.inventory_id", 12, 1, 0, 0),
        ("inventory_parts.part_num", 12, 1, 1, 1),
        ("inventory_parts.color_id", 12, 2, 1, 1),
        ("inventory_minifigs.inventory_id", 6, 0, 0, 0),
        ("inventory_minifigs.fig_num", 6, 1, 1, 1),
        ("inventory_sets.inventory_id", 2, 0, 0, 0),
        ("inventory_sets.set_num", 2, 0, 0, 0),
        ("inventories.set_num", 9, 0, 1, 1),
        ("brick_sets.theme_id", 7, 1, 0, 0),
        ("brick_parts.part_cat_id", 5, 1, 1, 1),
        ("part_relationships.child_part_num", 2, 0, 1, 1),
        ("part_relationships.parent_part_num", 2, 1, 0, 0),
    ],
    "duplicate_lookup_keys": [
        *[("inventories", "2", 2, 1), ("brick_sets", "A", 2, 2), ("themes", "2", 2, 2)],
        *[("brick_parts", "p", 2, 2), ("colors", "1", 2, 2), ("minifigs", "f1", 2, 2)],
        *[(table, None, 1, 1) for table in ("inventories", "brick_sets", "themes")],
    ],
    "repair_part_keys": [(" 0P", 1, 1, "p")],
    "profile_columns": [
        ("themes", "id", 7, 1, 5, 1, 5, None),
        ("themes", "name", 7, 0, 7, None, None, 5),
        ("themes", "parent_id", 7, 1, 5, 1, 99, None),
        ("inventory_parts", "is_spare", 12, 2, 2, None, None, None),
        ("inventory_parts", "img_url", 12, 9, 3, None, None, 2),
        ("brick_sets", "img_url", 7, 7, 0, None, None, None),
    ],
    "reconcile_set_sizes": [
        ("A", 2, 10, 10, 0, "match"),
        ("B", 3, 4, 3, -1, "short"),
        ("C", 4, None, 6, None, "undeclared"),
        ("D", 5, 1, 2, 1, "over"),
        ("E", None, 5, None, None, "no_inventory"),
    ],
    "recount_color_stats": [
        (1, 10, 2, 2000, 2004, -2, 0),
        (2, 12, 3, 2000, 2001, None, None),
        (3, 0, 0, None, None, -1, -1),
    ],
    "figure_changes": [
        (
            "f1",
            "edited",
            "name",
            *[datetime(year, 1, 1, tzinfo=UTC) for year in (2020, 2021)],
        ),
        ("gone", "removed", None, None, None),
        ("born", "added", None, None, None),
    ],
    "inventory_revision_diff": [
        ("A", 1, 2, "p", 1, 5, 8, "recounted"),
        ("A", 1, 2, "q", 1, 1, 0, "removed"),
        ("A", 1, 2, "r", 2, 0, 3, "added"),
    ],
    "set_theme_paths": [
        *[(name, 2, 1, "Town", 1, "1/2") for name in "AB"],
        ("C", 1, 1, "Town", 0, "1"),
        ("D", 3, None, None, None, None),
        ("E", None, None, None, None, None),
    ],
    "theme_subtree_totals": [
        *[(1, 2, 1, 3, 3), (2, 1, 2, 2, 3)],
        *[(3, 2, 1, 1, 1), (4, 2, 0, 1, 1), (5, 1, 0, 0, 0)],
    ],
    # Part s has an unknown category, and its removal cascades to the relationship referencing it.
    "clean_catalog": [
        ("brick_parts", "kept", 3, 3, None),
        ("brick_parts", "duplicate_key", 1, 1, None),
        ("brick_parts", "orphan", 1, 1, None),
        ("part_relationships", "orphan", 2, None, None),
        ("inventories", "kept", 6, 6, None),
        ("inventories", "duplicate_key", 1, 1, None),
        ("inventories", "null_key", 1, 0, None),
        ("inventories", "orphan", 1, 1, None),
        ("inventory_parts", "kept", 11, None, 28),
        ("inventory_parts", "orphan", 1, None, 1),
    ],
}
EXCERPT_FILTERS = {
    "profile_columns": "table_name = 'themes' OR column_name IN ('is_spare', 'img_url')",
    "clean_catalog": "table_name RLIKE '_parts|relationships|inventories'",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **CATALOG)

    def assert_job_output(job: str) -> None:
        result_df = run_job(spark, job, data_dir).filter(
            EXCERPT_FILTERS.get(job, "true")
        )
        rounded = {
            name: F.round(name, 3)
            for name, dtype in result_df.dtypes
            if dtype == "double"
        }
        assert_rows(result_df.withColumns(rounded), EXPECTED[job])

    selected = [item for item in request.session.items if item.module is request.module]
    jobs = [item.callspec.params["job"] for item in selected]
    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(assert_job_output, job) for job in jobs}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(comparisons, job):
    comparisons[job].result()
