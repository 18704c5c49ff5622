"""Test incremental table writes and their idempotency."""

from datetime import UTC, datetime

import pytest

from starforge.incremental.figure_facts import FigureFacts
from starforge.incremental.figures import FigureTable, figure_history
from starforge.incremental.inventories import CurrentLines
from starforge.incremental.part_keys import PartKeys
from starforge.incremental.yearly_facts import YearlyFacts, clean_lines
from starforge.session import scoped_settings
from tests.support import assert_rows, file_mtimes, frame


def utc_timestamp(day: int) -> datetime:
    return datetime(2025, 1, day, tzinfo=UTC)


@pytest.fixture
def records(spark):
    """Build figure records from (key, text for both name and URL, day of January)."""

    def build_record(key, text, day):
        return key, text, 1, None, text, day and utc_timestamp(day).isoformat()

    return lambda *rows: frame(spark, "minifigs", [build_record(*row) for row in rows])


def test_merge_writes_only_inserted_and_updated_figures(spark, tmp_path, records):
    table = FigureTable(spark, str(tmp_path))
    table.merge(
        records(("a", "old", 2), ("b", "old", 2), ("c", "old", 2), ("d", "old", 2))
    )
    updates = records(
        ("a", "new", 3), ("b", "stale", 1), ("c", "old", 2), ("e", "new", None)
    )

    expected = {"a": "new", "b": "old", "c": "old", "d": "old", "e": "new"}
    actions = ["updated", "kept", "kept", "kept", "inserted"]
    merged = table.merge(updates).select("set_num", "name", "action")
    assert_rows(merged, zip(expected, expected.values(), actions, strict=True))
    assert spark.read.parquet(str(max(tmp_path.glob("*.changes")))).count() == 2

    rerun_result = table.merge(updates).select("set_num", "name", "action")
    assert_rows(rerun_result, [(*figure, "kept") for figure in expected.items()])


def test_patch_rewrites_only_affected_lines(spark, tmp_path, records):
    facts = FigureFacts(spark, str(tmp_path))
    lines = [
        (1, "changed"),
        (1, "changed"),
        (2, "late"),
        (3, "same"),
        (4, "never"),
        (5, None),
    ]
    staged = records(("changed", "old", 1), ("same", "old", 5), (None, "no key", 1))
    facts.build(frame(spark, "inventory_minifigs", lines), staged)
    updates = records(("changed", "new", 2), ("late", None, None), ("same", "stale", 4))

    expected = [(1, "new"), (1, "new"), (2, None), (3, "old"), (4, None), (5, None)]
    actions = ["updated", "updated", "filled", "kept", "kept", "kept"]
    patched = facts.patch(updates).select("inventory_id", "set_url", "action")
    assert_rows(
        patched,
        [(*line, action) for line, action in zip(expected, actions, strict=True)],
    )
    assert spark.read.parquet(str(max(tmp_path.glob("*.changes")))).count() == 3

    rerun_result = facts.patch(updates).select("inventory_id", "set_url", "action")
    assert_rows(rerun_result, [(*line, "kept") for line in expected])


def test_figure_history_across_range_partitions(spark, records):
    snapshots = [
        ("a", "red" if day < 12 or day > 20 else "blue", day) for day in range(1, 29)
    ]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history = figure_history(
            records(*snapshots, ("a", None, 5), ("a", "undated", None))
        )
        expected = [
            (1, "red", utc_timestamp(1), utc_timestamp(12)),
            (2, "blue", utc_timestamp(12), utc_timestamp(21)),
            (3, "red", utc_timestamp(21), None),
        ]
        assert_rows(
            history.select("version", "name", "valid_from", "valid_to"), expected
        )


@pytest.mark.parametrize(
    "order", [("first", "revised", "first"), ("revised", "first", "revised")]
)
def test_keeps_latest_inventory_version_in_any_batch_order_even_if_empty(
    spark, tmp_path, order
):
    batches = {
        "first": [(1, None, "a"), (2, 1, "b"), (3, 1, "c")],
        "revised": [(4, 2, "a"), (4, 2, "a"), (5, 2, "b")],
    }
    parts = [(1, "old"), (2, "old"), (3, "kept"), (4, "new"), (4, "new")]
    lines = frame(spark, "inventory_parts", parts)
    current = CurrentLines(spark, str(tmp_path))
    for name in order:
        current.apply(frame(spark, "inventories", batches[name]), lines)
    expected = [("a", "new"), ("a", "new"), ("c", "kept")]
    assert_rows(current.read().select("set_num", "part_num"), expected)


def test_surrogate_keys_are_stable_once_assigned(spark, tmp_path):
    keys = PartKeys(spark, str(tmp_path))
    catalog = frame(spark, "brick_parts", zip(["m", "M", "m", None]))
    lines = frame(spark, "inventory_parts", enumerate(["a", "m", None, "0m"]))
    for _ in range(2):
        keys.extend(catalog)
        keys.extend(lines, inferred=True)
    assert keys.table.read().count() == 4
    rekeyed = keys.rekey(lines).select("inventory_id", "part_key", "inferred")
    assert_rows(rekeyed, [(0, 4, True), (1, 2, False), (2, 0, False), (3, 3, True)])


@pytest.mark.parametrize(("quantity", "corrected"), [(5, [(2021, 1, 5)]), (0, [])])
def test_replace_year_does_not_rewrite_other_partitions(
    spark, tmp_path, quantity, corrected
):
    def get_other_partition_mtimes() -> dict:
        folders = [path for path in tmp_path.glob("year=*") if path.name != "year=2021"]
        return {folder: file_mtimes(folder) for folder in folders}

    facts = YearlyFacts(spark, str(tmp_path))
    facts.build(
        frame(
            spark, "brick_sets", [("a", None, 2020), ("b", None, 2021), ("b", None, 0)]
        ),
        frame(spark, "inventories", [(1, 1, "a"), (1, 1, "b"), (2, 1, "b")]),
        frame(
            spark,
            "inventory_parts",
            [(1, "p", 1, -1), (9, "p"), *[(2, "p", 1, quantity)] * 2],
        ),
    )
    mtimes_before = get_other_partition_mtimes()
    facts.replace_year(2021, clean_lines(facts.read_year(2021)))
    assert_rows(facts.totals(), [(2020, 1, -1), (None, 1, 0), *corrected])
    assert len(mtimes_before) == 2 and get_other_partition_mtimes() == mtimes_before
