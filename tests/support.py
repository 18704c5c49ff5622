"""Helpers for building small tables and comparing results."""

import json
import os
import random
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge.schemas import TABLES
from starforge.sources.tables import create_small_df

LOG_START = datetime(2025, 3, 3, tzinfo=UTC)

# The only columns that the source guarantees are non-null.
_NON_NULLABLE_COLUMNS = {
    "row_pos",
    "response_id",
    "listing_id",
    "url",
    "fetched_at",
    "status",
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def frame(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame with a known table's schema or a DDL schema, null-padding short rows."""
    schema = TABLES.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return create_small_df(spark, _pad_rows(rows, schema), schema)


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows to one Parquet file with a known table's schema, null-padding short rows."""
    schema = TABLES[table]
    records = [
        dict(zip(schema.names, row, strict=True)) for row in _pad_rows(rows, schema)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write every known table to ``folder``. Tables not given in ``rows`` are written empty."""
    for table in TABLES:
        write_table(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def write_dirty_copy(source_dir: str, folder: Path, seed: int = 1) -> str:
    """Copy tables in random row order, injecting nulls, duplicate rows and duplicate keys."""
    rng = random.Random(seed)
    dirty_tables = {}
    for table, schema in TABLES.items():
        records = pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
        rows = [list(record.values()) for record in records]
        if schema.names[0] not in _NON_NULLABLE_COLUMNS:
            rows += [list(row) for row in rng.sample(rows, len(rows) // 10)]
        for row in rows:
            for index, name in enumerate(schema.names):
                if name not in _NON_NULLABLE_COLUMNS and rng.random() < 0.06:
                    row[index] = rng.choice([None, rng.choice(rows)[index]])
        rng.shuffle(rows)
        dirty_tables[table] = rows
    # An unparseable timestamp fails the figure facts job by design; that is tested separately.
    for row in dirty_tables["minifigs"]:
        row[-1] = row[-1] if row[-1] and "T" in row[-1] else None
    return write_tables(folder, **dirty_tables)


def page(*keys: str, next: str | None = None, **fields) -> str:
    """Build the JSON body of a mock API page with one record per key."""
    return json.dumps(
        {"next": next, "results": [{"set_num": key} for key in keys], **fields}
    )


def build_response_log(*responses: tuple[int, str, int, str | None]) -> list[tuple]:
    """Convert (listing, url, status, body) tuples to log rows with sequential IDs and timestamps."""
    return [
        (
            response_id,
            listing,
            url,
            LOG_START + timedelta(seconds=response_id),
            status,
            None,
            body,
        )
        for response_id, (listing, url, status, body) in enumerate(responses, start=1)
    ]


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples, with timestamps in UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return Counter(zip(*columns, strict=True))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    assert collect_row_counts(df) == Counter(map(tuple, expected))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def forbidding_in_writes(*operators: str) -> Iterator[None]:
    """Fail any Parquet write whose plan uses one of ``operators``, including intermediate writes."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        plan = physical_plan(writer._df)
        assert not [name for name in operators if name in plan]
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield


def file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as a list of tuples."""
    columns = [column.to_pylist() for column in run_sql(sql, data_dir).columns]
    return list(zip(*columns, strict=True))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    actual = _normalize_for_comparison(df.toArrow())
    expected = _normalize_for_comparison(run_sql(sql, data_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"Column {name} differs: {actual_row} should be {expected_row}"
            )


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    """Convert lists to strings and timestamps to microseconds, then sort by non-float columns."""

    def normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_list(column.type):
            return pc.binary_join(column, "\x1f")
        return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column

    table = pa.table(
        [normalize_column(column) for column in table.columns], table.schema.names
    )
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _pad_rows(rows: Iterable[Sequence], schema: StructType) -> list[tuple]:
    return [(*row, *[None] * (len(schema) - len(row))) for row in rows]
