"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from starforge.functions.columns import quote_identifier


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single projection, ignoring names that are not in ``df``.

    Unlike ``withColumnsRenamed``, which applies renames sequentially, this can swap two names.
    """
    quoted = [
        (quote_identifier(name), quote_identifier(mapping.get(name, name)))
        for name in df.columns
    ]
    return df.selectExpr(
        *[old if old == new else f"{old} AS {new}" for old, new in quoted]
    )


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where all ``cols`` are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in cols)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
