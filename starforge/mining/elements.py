"""Prune inventory comparisons with element hashes and signatures, then verify them exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import split_join
from starforge.plans.entities import ELEMENT_KEY
from starforge.storage.scratch import materialize

SIGNATURE_WORDS = 4

# Elements in at most this many sets are treated as equally rare. One shared rare element can form
# a candidate pair, as it yields a bounded number of pairs. Frequent elements require three matches.
RARE_HOLDERS = 16


def token() -> Column:
    """Hash the element to 64 bits. Collisions can cause false positives, never false negatives."""
    return F.xxhash64(*ELEMENT_KEY)


def with_token_frequency(members: DataFrame) -> DataFrame:
    """Add each member's ``token`` and its frequency as ``holders`` (0 for rare tokens).

    Most elements are rare, so joining only the frequent ones keeps the lookup table small.
    """
    tokens = members.withColumn("token", token())
    token_counts = tokens.groupBy("token").agg(F.count("*").alias("holders"))
    frequent_tokens = materialize(token_counts.filter(F.col("holders") > RARE_HOLDERS))
    return split_join(tokens, frequent_tokens, "token", "left").fillna({"holders": 0})


def is_rare() -> Column:
    """Return whether a row from :func:`with_token_frequency` has a rare token."""
    return F.col("holders") == 0


def with_triple_keys(groups: DataFrame) -> DataFrame:
    """Explode the ``tokens`` array into one row per 3-combination, hashed as ``key``."""
    df = groups.filter(F.size("tokens") >= 3).withColumn(
        "tokens", F.sort_array("tokens")
    )
    index_cols = ("_first", "_second", "_third")
    prev_index = F.lit(-1)
    for remaining, index_col in zip((3, 2, 1), index_cols, strict=True):
        indices = F.sequence(prev_index + 1, F.size("tokens") - remaining)
        df = df.withColumn(index_col, F.explode(indices))
        prev_index = F.col(index_col)
    key = F.xxhash64(*[F.col("tokens")[F.col(index_col)] for index_col in index_cols])
    return df.withColumn("key", key).drop("tokens", *index_cols)


def generate_candidate_pairs(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Join sets on the blocking ``key``. Only these candidate pairs are checked downstream."""
    return split_join(ours, theirs, "key")


def signature(condition: str = "true") -> Column:
    """Aggregate elements matching a SQL condition into a bitmap, hashing each to one bit."""
    bit_index = f"pmod(hash({', '.join(ELEMENT_KEY)}), {64 * SIGNATURE_WORDS})"
    word_exprs = [
        f"bit_or(if({condition} AND {bit_index} div 64 = {i}, shiftleft(1L, {bit_index} % 64), 0L))"
        for i in range(SIGNATURE_WORDS)
    ]
    return F.expr(f"array({', '.join(word_exprs)})")


def count_missing_bits(ours: str, theirs: str) -> Column:
    """Count bits set in ``ours`` but not ``theirs``, a lower bound on the set difference size."""
    bit_counts = [
        f"bit_count({ours}[{i}] & ~{theirs}[{i}])" for i in range(SIGNATURE_WORDS)
    ]
    return F.expr(" + ".join(bit_counts))


def join_common_members(
    pairs: DataFrame, ours: DataFrame, theirs: DataFrame, our_id: str, their_id: str
) -> DataFrame:
    """Return one row per candidate pair and element in the intersection of its two sets."""
    their_members = split_join(
        theirs, pairs.select(their_id).distinct(), their_id, "semi"
    )
    return split_join(
        split_join(ours, pairs, our_id), their_members, [their_id, *ELEMENT_KEY]
    )
