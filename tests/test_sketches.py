"""Tests that sketch estimates stay within their error bounds and sampling is deterministic."""

import math
from collections import Counter

from starforge.plans.sql import ENTITY_CTES
from starforge.sketches import jobs, sampling
from starforge.sketches.estimates import QUANTILES, TRACKED_VALUES, find_heavy_hitters
from starforge.sources.tables import read_tables_by_name
from tests.support import assert_rows, sql_rows


def test_theme_variety_approximates_exact_distinct_count(spark, data_dir):
    exact_sql = f"""
        WITH {ENTITY_CTES}
        SELECT theme_id, count(DISTINCT (part_num, color_id))
        FROM set_inventories JOIN inventory_parts USING (inventory_id)
        WHERE theme_id IS NOT NULL AND part_num IS NOT NULL AND color_id IS NOT NULL
        GROUP BY ROLLUP (theme_id) HAVING count(*) > 0"""
    counts = dict(sql_rows(exact_sql, data_dir))
    estimates = jobs.approx_theme_variety(spark, data_dir).collect()
    assert Counter(theme for theme, _ in estimates) == Counter(list(counts))
    for theme, estimate in estimates:
        assert abs(estimate - counts[theme]) <= max(2, 0.05 * counts[theme])


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = "SELECT color_id, list(quantity) FROM inventory_parts WHERE quantity > 0 GROUP BY ALL"
    quantities = dict(sql_rows(exact_sql, data_dir))
    estimates = jobs.approx_quantity_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(quantities)
    for row in estimates:
        values = quantities[row.color_id]
        assert row.line_count == len(values)
        for name, p in QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (p + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (p - 0.005) * len(values) - 1
            )


def test_finds_all_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    lines = sql_rows(
        "SELECT inventory_id, part_num, color_id FROM inventory_parts", data_dir
    )
    counts = Counter(
        (name, str(value))
        for line in lines
        for name, value in zip(
            ("inventory_id", "part_num", "color_id"), line, strict=True
        )
        if value is not None
    )
    hot_keys = {
        (name, value): n
        for name, value, n in jobs.approx_hot_keys(spark, data_dir).collect()
    }
    assert {key for key, n in counts.items() if n >= 0.01 * len(lines)} <= set(hot_keys)
    for key, estimate in hot_keys.items():
        assert counts[key] >= 0.005 * len(lines)
        assert abs(estimate - counts[key]) <= 0.0025 * len(lines)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 100 * TRACKED_VALUES
    value_expr = "CASE WHEN id % 100 < 60 THEN id % 100 WHEN id % 100 < 90 THEN 100 + id END AS v"
    heavy_hitters = find_heavy_hitters(
        spark.range(0, num_rows, 1, 5).selectExpr(value_expr), ["v"]
    ).collect()
    assert sorted(int(row.key_value) for row in heavy_hitters) == list(range(60))
    assert all(
        abs(row.row_estimate - num_rows / 100) <= 0.0025 * num_rows
        for row in heavy_hitters
    )


def test_samples_ten_percent_of_inventories_with_all_their_lines(
    spark, data_dir, tmp_path
):
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {table} WHERE inventory_id = id)"
        for table in sampling.LINE_COUNT_COLUMNS
    )
    all_rows = sql_rows(
        f"SELECT DISTINCT id, {count_subqueries} FROM inventories WHERE id NOTNULL",
        data_dir,
    )
    sampled_rows = [
        tuple(row)
        for row in jobs.sample_inventories(spark, data_dir, tmp_path).collect()
    ]
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        all_rows
    )
    assert (
        abs(len(sampled_rows) - len(all_rows) / 10)
        <= 1.2 * math.sqrt(len(all_rows)) + 1
    )

    # Sampling depends only on the inventory ID, so it is idempotent.
    sampled_tables = read_tables_by_name(
        spark, str(tmp_path / "sample"), sampling.SAMPLED_TABLES
    )
    assert_rows(
        sampling.count_inventory_lines(sampling.sample_tables(sampled_tables)),
        sampled_rows,
    )
