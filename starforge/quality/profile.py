"""Exact column-level profiling for a set of tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StringType, StructField

from starforge.functions.columns import quote_identifier
from starforge.operators.frames import union_all
from starforge.schemas import BOOLEAN, INT, STRING, schema_of
from starforge.sources.tables import create_small_df

_COLUMN_METADATA_SCHEMA = schema_of(
    column_id=INT,
    table_name=STRING,
    column_name=STRING,
    is_integer=BOOLEAN,
    is_text=BOOLEAN,
)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and distinct counts, integer range and max string length.

    Each table is scanned once. Value counts are partially aggregated before the only large shuffle,
    and all metrics are derived from those counts.
    """
    fields = [(name, field) for name, table in tables.items() for field in table.schema]

    def unpivot_table(table: str) -> DataFrame:
        cell_exprs = [
            _cell_sql(index, field)
            for index, (name, field) in enumerate(fields)
            if name == table
        ]
        return tables[table].selectExpr(f"inline(array({', '.join(cell_exprs)}))")

    is_null = F.col("number").isNull() & F.col("text").isNull()
    metrics = (
        union_all(map(unpivot_table, tables))
        .groupBy("column_id", "number", "text")
        .count()
        .groupBy("column_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max(F.length("text")).cast("long").alias("max_length"),
        )
    )
    metadata_rows = [
        (
            index,
            name,
            field.name,
            _has_type(field, IntegralType),
            _has_type(field, StringType),
        )
        for index, (name, field) in enumerate(fields)
    ]
    column_metadata = create_small_df(
        metrics.sparkSession, metadata_rows, _COLUMN_METADATA_SCHEMA
    )
    return column_metadata.join(metrics, "column_id", "left").select(
        "table_name",
        "column_name",
        *[
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        F.when(F.col("is_integer"), F.col("min_value")).alias("min_value"),
        F.when(F.col("is_integer"), F.col("max_value")).alias("max_value"),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def _cell_sql(column_id: int, field: StructField) -> str:
    """Build SQL for a uniform struct: integers and booleans as ``number``, others as ``text``."""
    value = quote_identifier(field.name)
    number, text = (
        (value, "NULL")
        if _has_type(field, IntegralType, BooleanType)
        else ("NULL", value)
    )
    return f"struct({column_id} AS column_id, bigint({number}) AS number, string({text}) AS text)"


def _has_type(field: StructField, *types: type) -> bool:
    return isinstance(field.dataType, types)
