"""Parse strings into typed values, independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampType

from starforge.functions.columns import quote_identifier

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-](0\d|1[0-7]):\d\d)"
_LARGE_UTC_OFFSET_PATTERN = r"[+-](1[89]|2[0-3]):[0-5]\d"


def try_parse_instant(name: str) -> Column:
    """Parse the string column ``name`` as an ISO 8601 instant, returning null if invalid.

    The accepted format is a valid ``YYYY-MM-DDTHH:MM:SS`` date and time, an optional fraction
    of up to six digits, and then ``Z``, an offset such as ``+02:00``, or no suffix for UTC.
    """
    return F.expr(_parse_instant_sql(quote_identifier(name)))


def parse_instant(name: str) -> Column:
    """Parse an ISO 8601 instant. Nulls are preserved, and invalid values fail the job."""
    return _parse_or_raise(
        _parse_instant_sql(quote_identifier(name)),
        quote_identifier(name),
        "an ISO 8601 instant",
    )


def parse_field(name: str, data_type: DataType) -> Column:
    """Parse a CSV column, accepting formats from loosely typed writers and failing on others.

    Integers may look like ``4.0`` or ``1e+16`` and keep full 64-bit precision. Booleans may look
    like ``True`` or ``t``, and timestamps may use a space in place of the ``T``.
    """
    input_sql = quote_identifier(name)
    type_name = data_type.simpleString()
    if isinstance(data_type, StringType):
        return F.expr(input_sql)
    if isinstance(data_type, IntegralType):
        parsed_sql = _parse_integer_sql(input_sql, type_name)
    elif isinstance(data_type, TimestampType):
        parsed_sql = _parse_instant_sql(f"replace({input_sql}, ' ', 'T')")
    else:
        parsed_sql = f"try_cast({input_sql} AS {type_name})"
    return _parse_or_raise(parsed_sql, input_sql, type_name)


def _parse_instant_sql(input_sql: str) -> str:
    # Spark's cast only supports offsets up to 18 hours, so subtract larger ones manually.
    local_time = (
        f"try_cast(left({input_sql}, length({input_sql}) - 6) || 'Z' AS TIMESTAMP_LTZ)"
    )
    offset = f"CAST(right({input_sql}, 6) AS INTERVAL HOUR TO MINUTE)"
    return rf"""CASE
        WHEN {input_sql} RLIKE r'{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN try_cast({input_sql} AS TIMESTAMP_LTZ)
        WHEN {input_sql} RLIKE r'{_LOCAL_TIME_PATTERN}\z' THEN try_cast({input_sql} || 'Z' AS TIMESTAMP_LTZ)
        WHEN {input_sql} RLIKE r'{_LOCAL_TIME_PATTERN}{_LARGE_UTC_OFFSET_PATTERN}\z'
            THEN timestamp_micros(unix_micros({local_time}) - bigint({offset}) * 60000000)
    END"""


def _parse_integer_sql(input_sql: str, type_name: str) -> str:
    digits = f"if(endswith({input_sql}, '.0'), left({input_sql}, length({input_sql}) - 2), {input_sql})"
    # Parse less common formats as a decimal, because a double loses precision above 2**53.
    decimal = f"try_cast({input_sql} AS DECIMAL(38, 18))"
    integral = f"if({decimal} % 1 = 0, {decimal}, NULL)"
    return f"coalesce(try_cast({digits} AS {type_name}), try_cast({integral} AS {type_name}))"


def _parse_or_raise(parsed_sql: str, input_sql: str, expected_type: str) -> Column:
    """Evaluate ``parsed_sql``, failing the job if a non-null ``input_sql`` value does not parse."""
    error_sql = f"raise_error('Cannot read [' || {input_sql} || '] as {expected_type}')"
    return F.expr(f"coalesce({parsed_sql}, if({input_sql} IS NULL, NULL, {error_sql}))")
