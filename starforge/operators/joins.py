"""Equi-joins that stay eligible for automatic broadcasting and skew-join optimization.

Neither join uses a hint, so Spark broadcasts a side only after checking its size.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starforge.functions.columns import quote_identifier
from starforge.operators.frames import filter_not_null, rename_columns

Keys = str | Sequence[str]


def split_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared column names so that adaptive query execution can split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join next to an aggregation on the same
    key meets neither condition and sends a hot key to one task. This join matches on
    derived keys, so it always gets its own shuffles.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Null keys match only if ``null_safe``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unsupported join type: {how}")
    join_keys = _as_list(on)
    if not null_safe:
        right = filter_not_null(right, *join_keys)
        if how in ("inner", "semi"):
            left = filter_not_null(left, *join_keys)
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(join_keys)}
    right = rename_columns(right, key_aliases)
    condition = _build_join_condition(right, key_aliases.items(), null_safe)
    return left.join(right, condition, how).drop(*key_aliases.values())


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    right_on: Keys | None = None,
    *,
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Enrich ``left`` with the columns of every matching ``right`` row, using a left join.

    Unmatched rows are kept with nulls, and duplicate right keys fan out rows. Null keys match each
    other unless ``null_safe`` is false. A join key with the same name on both sides appears once;
    if ``right_on`` names different columns, both keys are kept. Any other column names that
    collide (case-insensitively) are disambiguated with ``suffixes``.
    """
    key_pairs = list(zip(_as_list(on), _as_list(right_on or on), strict=True))
    key_aliases = {
        right_key: f"_right_key_{index}"
        for index, (left_key, right_key) in enumerate(key_pairs)
        if left_key == right_key
    }
    collisions = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns if name not in key_aliases
    }
    left_names = _build_suffix_mapping(left, collisions, suffixes[0])
    right_names = _build_suffix_mapping(right, collisions, suffixes[1]) | key_aliases
    key_pairs = [
        (left_names[left_key], right_names[right_key])
        for left_key, right_key in key_pairs
    ]

    right = rename_columns(right, right_names)
    if not null_safe:
        right = filter_not_null(right, *[right_key for _, right_key in key_pairs])
    condition = _build_join_condition(right, key_pairs, null_safe)
    return (
        rename_columns(left, left_names)
        .join(right, condition, "left")
        .drop(*key_aliases.values())
    )


def _build_join_condition(
    right: DataFrame, key_pairs: Iterable[tuple[str, str]], null_safe: bool
) -> Column:
    """Build an equi-join condition that keeps Spark from reusing the keys' existing partitioning.

    Null-safe equality has this effect. So does comparing the bitwise complements of integers,
    which also preserves Spark's fast hashing and sorting for single integer keys.
    """
    predicates = [
        (
            f"~{quote_identifier(left_key)} = ~{quote_identifier(right_key)}"
            if not null_safe
            and isinstance(right.schema[right_key].dataType, IntegralType)
            else f"{quote_identifier(left_key)} <=> {quote_identifier(right_key)}"
        )
        for left_key, right_key in key_pairs
    ]
    return F.expr(" AND ".join(predicates))


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _build_suffix_mapping(
    df: DataFrame, collisions: set[str], suffix: str
) -> dict[str, str]:
    return {
        name: name + suffix if name.lower() in collisions else name
        for name in df.columns
    }
