"""Document keys, and helpers for joining operator results back to the input rows.

Ids may be null or duplicated, so documents use a composite key of the id and a hash of the text.
Operators shuffle only this key, rather than the full document, when computing their results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import split_join

DOCUMENT = ("doc_id", "text_hash")

BROADCAST_ROWS = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def document_key_columns() -> list[Column]:
    """Return the expressions for the key columns in :data:`DOCUMENT`."""
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the document key and a non-null ``text`` column."""
    return docs.select(*document_key_columns(), text_or_empty().alias("text"))


def join_documents(
    left: DataFrame, right: DataFrame, *extra_keys: str, how: str = "inner"
) -> DataFrame:
    """Join on the document key and ``extra_keys``, using null-safe equality."""
    return split_join(left, right, [*DOCUMENT, *extra_keys], how, null_safe=True)


def with_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` to the documents, nesting the input columns in a ``row`` struct."""
    keyed_docs = docs.select(F.struct("*").alias("row"), *document_key_columns())
    return join_documents(keyed_docs, findings, how="left")


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is at most :data:`BROADCAST_ROWS`. Assumes narrow rows."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df
