"""Test that cleaning preserves every input row and is idempotent."""

from pyspark.sql import functions as F

from starforge.quality import cleaning
from starforge.schemas import STAGED_TABLES
from starforge.sources.tables import read_tables_by_name
from tests.support import assert_rows, frame, collect_row_counts


def test_cleaning_preserves_all_rows_and_is_idempotent(spark, data_folders, tmp_path):
    tables = read_tables_by_name(spark, data_folders["untidy"], STAGED_TABLES)
    cleaned = cleaning.clean_tables(tables, str(tmp_path / "first"))
    for table, df in tables.items():
        assert collect_row_counts(cleaned[table].drop("outcome")) == collect_row_counts(
            df
        )

    is_valid = F.col("outcome") == cleaning.KEPT
    valid_tables = {
        table: df.filter(is_valid).drop("outcome") for table, df in cleaned.items()
    }
    rerun_report = cleaning.build_cleaning_report(
        cleaning.clean_tables(valid_tables, str(tmp_path / "second"))
    )
    assert_rows(rerun_report.select("outcome"), [[cleaning.KEPT]] * len(tables))


def test_deduplication_keeps_one_row_per_key_and_excludes_orphans(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "_COPIES_PER_BLOCK", 3)
    df = frame(
        spark, "id long, link long", [(1, 0), *[(1, 5)] * 7, (1, None), (None, 0)]
    )
    classified = cleaning.classify_rows(
        df, "id", {"link": frame(spark, "key long", [(5,)])}
    )
    expected = [(1, 0, "orphan"), (1, 5, "kept"), *[(1, 5, "duplicate_key")] * 6]
    assert_rows(
        classified, [*expected, (1, None, "duplicate_key"), (None, 0, "null_key")]
    )
