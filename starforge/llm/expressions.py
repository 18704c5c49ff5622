"""Native column expressions for per-row text processing, without Python UDFs or shuffles."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark otherwise re-evaluates an expression used inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_non_inlined_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that the optimizer must not inline into later filters and lambdas."""
    fields = [value.alias(name) for name, value in columns.items()]
    return df.drop(*columns).select("*", F.inline(F.array(F.struct(*fields))))


def index_array(size: Column) -> Column:
    """Return the array 0, 1, ... ``size`` - 1, or an empty array if ``size`` is not positive."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n). ``combine`` must be associative."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def get_levels(array: Column) -> Column:
        return index_array(F.length(F.bin(F.size(array))))

    return bind(values, lambda array: F.aggregate(get_levels(array), array, scan_step))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, scanning left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return each match as a struct of its ``text`` and exclusive ``end`` offset in code points."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        matches_with_offsets = F.zip_with(
            matches,
            prefix_scan(offset_deltas, lambda acc, delta: acc + delta),
            lambda match, end: F.struct(match.alias("text"), end.alias("end")),
        )
        return F.when(F.size(matches) > 0, matches_with_offsets).otherwise(F.array())

    return bind(find_matches(text, pattern), add_offsets)


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains a non-whitespace character."""
    return text.rlike(WORD_PATTERN)


def non_blank_lines(text: Column) -> Column:
    """Split ``text`` into lines and drop the blank ones."""
    return F.filter(F.split(text, "\n"), has_word)
