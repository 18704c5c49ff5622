"""Quote and escape SQL identifiers and string literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a top-level column name for use in SQL, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column called ``name``."""
    return F.col(quote_identifier(name))
