"""Tests for the side outputs that jobs write in addition to their main result."""

from starforge.hierarchy.jobs import explode_set_parts
from starforge.quality.jobs import quarantine_part_lines
from tests.support import assert_rows, write_tables


def test_rerun_overwrites_accepted_and_quarantined_partitions(spark, tmp_path):
    valid = (1, "p", 4, 1, False)
    invalid = (2, "P", 4, 0)
    lookups = {"inventories": [[1], [1]], "brick_parts": [["p"]], "colors": [(0, 4)]}
    folder = tmp_path / "checked_part_lines"

    data_dir = write_tables(
        tmp_path / "before", inventory_parts=[valid, invalid], **lookups
    )
    quarantine_part_lines(spark, data_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(folder / "verdict=quarantined"))
    assert_rows(quarantined_df.select("reasons"), [["inventory,part,quantity,spare"]])

    data_dir = write_tables(tmp_path / "after", inventory_parts=[valid], **lookups)
    quarantine_part_lines(spark, data_dir, str(tmp_path))
    assert_rows(
        spark.read.parquet(str(folder)).select("part_num", "verdict"),
        [("p", "accepted")],
    )
    assert_rows(spark.read.parquet(str(folder / "verdict=quarantined")), [])


def test_reports_owners_that_reach_containment_cycle(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path / "data",
        inventories=[
            (1, 1, "box"),
            (2, 1, "set"),
            (3, 1, "figure"),
            (4, 1, "loop"),
            (5, 1, "top"),
        ],
        inventory_sets=[
            (1, "set", 2),
            (1, "unknown", 1),
            (4, "loop", 1),
            (5, "loop", 1),
        ],
        inventory_minifigs=[(2, "figure", 3), (1, "figure", 1)],
        inventory_parts=[(3, "leg", 1, 2), (3, "leg", 1, 9, True), (5, "brick", 1, 1)],
    )
    bom_df = explode_set_parts(spark, data_dir, str(tmp_path))
    assert_rows(
        bom_df, [("figure", "leg", 1, 2), ("set", "leg", 1, 6), ("box", "leg", 1, 14)]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "cyclic_owners")), [["loop"], ["top"]]
    )
    assert "2 owners lead into a containment cycle" in caplog.text
