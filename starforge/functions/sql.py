"""DuckDB equivalents of the column expressions, used by the reference queries in tests."""

_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def utc_sql(instant: str) -> str:
    """Return SQL that converts an instant to a UTC timestamp without a time zone."""
    return f"make_timestamp(epoch_us({instant}))"


def instant_sql(input_sql: str) -> str:
    """Return SQL that parses an ISO 8601 string as a UTC timestamp, or null if invalid."""
    return rf"""CASE
        WHEN {input_sql} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({input_sql}, '{_LOCAL_TIME_PATTERN}') THEN TRY_CAST({input_sql} AS TIMESTAMP)
        WHEN regexp_full_match({input_sql}, '{_LOCAL_TIME_PATTERN}(Z|[+-]\d\d:\d\d)')
            THEN {utc_sql(f"TRY_CAST({input_sql} AS TIMESTAMPTZ)")}
    END"""


def normalize_text_sql(input_sql: str) -> str:
    """Return SQL that trims surrounding spaces and lowercases ASCII letters."""
    return f"translate(trim({input_sql}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
