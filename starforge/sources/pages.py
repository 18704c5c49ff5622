"""Parse the JSON pages of a paginated endpoint from its response log.

A page is an object with ``count``, a ``next`` URL and an array of ``results``. It is readable
if its status is 200 and its body is one complete, valid JSON object. Spark's parsers stop after
the first value, so each body is wrapped in an array ending in a sentinel to detect trailing data.

All values go through the same parser, regardless of other page content or session settings.
When parsed as strings, ``"7"`` and ``7`` are indistinguishable. Where the type matters, a second
copy of the JSON is parsed with a marker prefixed to every string.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from starforge.functions.columns import quote_identifier
from starforge.schemas import FIGURE_RECORD_SCHEMA

OK = 200
TOO_MANY_REQUESTS = 429

_END_OF_BODY = "end of body"
_STRING_MARKER = "~"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def parse_responses(
    responses: DataFrame, schema: StructType = FIGURE_RECORD_SCHEMA
) -> DataFrame:
    """Replace ``body`` with ``readable``, ``declared``, ``next`` and typed ``records`` columns.

    ``next`` is null if missing or empty. In ``records``, non-object items, missing fields and
    non-integer values in integer fields become null. Non-string values in string fields are
    returned as JSON text.
    """
    # Nearly all pages match the schema. The rest fall back to slower, field-by-field parsing.
    page_type = (
        f"struct<count: bigint, next: string, results: array<{_record_type(schema)}>>"
    )
    page = F.coalesce(
        _parse_body(page_type), _parse_page_leniently(schema).cast(page_type)
    )
    pages = responses.withColumn("page", _evaluate_once(page))
    return pages.selectExpr(
        "* EXCEPT (page, body)",
        "page IS NOT NULL AS readable",
        "page.count AS declared",
        "nullif(page.next, '') AS next",
        "page.results AS records",
    )


def flatten_records(pages: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode pages to one row per record, with ``keep_columns``, ``position`` and its fields."""
    items = pages.select(
        *keep_columns, F.posexplode("records").alias("index", "record")
    )
    return items.filter(F.col("record").isNotNull()).select(
        *keep_columns, (F.col("index") + 1).alias("position"), "record.*"
    )


def read_records(
    responses: DataFrame, schema: StructType = FIGURE_RECORD_SCHEMA
) -> DataFrame:
    """Return all records from readable responses, including duplicates. Supports streaming."""
    pages = parse_responses(responses.filter(F.col("status") == OK), schema)
    return flatten_records(pages).drop("position")


def read_field_types(responses: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per record, with ``keep_columns`` and a ``fields`` map of name to JSON type.

    For duplicate field names, the last value is used.
    """

    def build_type_map(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            position_from_end = F.array_position(
                F.reverse(entries["key"]), entry["key"]
            )
            return position_from_end + index == F.size(entries)

        deduped = F.filter(entries, is_last_occurrence)
        type_entries = F.transform(
            deduped,
            lambda e: F.struct(_strip_string_marker(e["key"]), _json_type(e["value"])),
        )
        return F.map_from_entries(type_entries)

    results = _parse_body("struct<next: string, results: string>")["results"]
    is_array = _extract_marked_field(F.col("body"), "results").startswith("[")
    items = responses.filter(F.col("status") == OK).select(
        *keep_columns,
        F.explode(
            _parse_json_array(_add_string_markers(F.when(is_array, results)))
        ).alias("item"),
    )
    entries = F.map_entries(F.from_json("item", "map<string, string>"))
    objects = items.filter(F.col("item").startswith("{"))
    return objects.select(
        *keep_columns, _bind_value(entries, build_type_map).alias("fields")
    )


def _parse_body(page_type: str) -> Column:
    """Parse the body, returning null unless it is a readable page matching ``page_type``."""
    suffix = f',{{"next":"{_END_OF_BODY}"}}]}}'
    wrapped = F.when(
        F.col("status") == OK, F.concat(F.lit('{"frame":['), "body", F.lit(suffix))
    )

    def extract_page(parsed: Column) -> Column:
        has_sentinel = F.get(parsed["frame"], 1)["next"] == _END_OF_BODY
        return F.when(
            parsed["flawed"].isNull() & has_sentinel, F.get(parsed["frame"], 0)
        )

    wrapper_type = f"frame array<{page_type}>, flawed string"
    return _bind_value(
        F.from_json(wrapped, wrapper_type, _STRICT_JSON_OPTIONS), extract_page
    )


def _parse_page_leniently(schema: StructType) -> Column:
    """Parse a page's values as strings first, so a type mismatch affects only that value."""

    def parse_record(item: Column, marked_item: Column) -> Column:
        def build_record(raw_fields: Column) -> Column:
            return F.struct(
                *[
                    (
                        _extract_integer_field(item, f.name)
                        if _is_integer(f)
                        else raw_fields[f.name]
                    )
                    for f in schema
                ]
            )

        raw_fields = F.from_json(item, _record_type(schema, integers_as="string"))
        return F.when(
            marked_item.startswith("{"), _bind_value(raw_fields, build_record)
        )

    def build_page(raw_page: Column) -> Column:
        records = F.zip_with(
            _parse_json_array(raw_page["results"]),
            _parse_json_array(_add_string_markers(raw_page["results"])),
            parse_record,
        )
        is_array = _extract_marked_field(F.col("body"), "results").startswith("[")
        page = F.struct(
            _extract_integer_field(F.col("body"), "count"),
            raw_page["next"],
            F.when(is_array, records),
        )
        return F.when(raw_page.isNotNull(), page)

    return _bind_value(_parse_body("struct<next: string, results: string>"), build_page)


def _add_string_markers(json: Column) -> Column:
    """Prefix every JSON string, including field names, with the string marker."""
    return F.regexp_replace(json, r'"((?:[^"\\]++|\\.)*+)"', f'"{_STRING_MARKER}$1"')


def _strip_string_marker(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_MARKER) + 1))


def _extract_marked_field(json: Column, name: str) -> Column:
    return F.from_json(
        _add_string_markers(json), f"{quote_identifier(_STRING_MARKER + name)} string"
    )[_STRING_MARKER + name]


def _extract_integer_field(json: Column, name: str) -> Column:
    return _extract_marked_field(json, name).try_cast("bigint")


def _parse_json_array(json: Column) -> Column:
    return F.from_json(json, "array<string>")


def _json_type(marked_value: Column) -> Column:
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_STRING_MARKER), "string")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row. Spark inlines a plain projection into downstream filters."""
    return F.explode(F.array(value))


def _record_type(schema: StructType, integers_as: str = "bigint") -> str:
    types = [
        integers_as if _is_integer(f) else f.dataType.simpleString() for f in schema
    ]
    fields = [
        f"{quote_identifier(name)}: {dtype}"
        for name, dtype in zip(schema.names, types, strict=True)
    ]
    return f"struct<{', '.join(fields)}>"


def _is_integer(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)
