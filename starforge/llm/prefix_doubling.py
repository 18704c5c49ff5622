"""Build a suffix array with longest common prefixes (LCP) over line id sequences in Spark.

Each row represents one suffix: its document, its starting ``line``, the ``end`` of the segment of
lines that contains it, and the ``symbol`` of its first line. Suffixes never extend past their
segment. Identical rank pairs are aggregated before sorting and the array itself is
range-partitioned, so frequent lines do not cause task skew.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starforge.llm.documents import DOCUMENT, broadcast_if_small, join_documents
from starforge.operators.frames import union_all
from starforge.operators.joins import split_join
from starforge.operators.ordering import RangedWindow
from starforge.storage.scratch import Workspace

# Suffixes with different first lines have no common prefix, so the window can partition by symbol.
SUFFIX_ORDER = RangedWindow(["symbol"], ["ranks", *DOCUMENT, "line"])

_END_SENTINEL = -1


def rank_pairs(
    df: DataFrame, workspace: Workspace, min_count: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Add an order-preserving ``rank`` and a ``count`` for each (``first``, ``second``) pair.

    Rows whose pair occurs fewer than ``min_count`` times are dropped. Also returns the rank table,
    which the caller must release.
    """
    pair_counts = (
        df.groupBy("first", "second").count().filter(F.col("count") >= min_count)
    )
    ranked_pairs = pair_counts.orderBy("first", "second").withColumn(
        "rank", F.monotonically_increasing_id()
    )
    ranks, n_ranks = workspace.hold_counted(ranked_pairs)
    ranked = split_join(df, broadcast_if_small(ranks, n_ranks), ["first", "second"])
    return ranked.drop("first", "second"), ranks


def build_suffix_array(suffixes: DataFrame, workspace: Workspace) -> DataFrame:
    """Sort the suffixes and add ``lcp``, the number of leading lines shared with the previous one.

    The result is split for :data:`SUFFIX_ORDER`, whose ``annotate`` processes it in suffix order.
    """
    with_previous = suffixes.withColumn(
        "before", F.lag("symbol").over(_segment_window().orderBy("line"))
    )
    sorted_suffixes = SUFFIX_ORDER.split(
        _rank_suffixes(with_previous, workspace), workspace.hold
    )
    return _with_lcp(sorted_suffixes, workspace)


def _segment_window() -> WindowSpec:
    return Window.partitionBy(*DOCUMENT, "end")


def _rank_suffixes(suffixes: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``ranks`` for each suffix's first 1, 2, 4, ... lines, until it is unique or exhausted.

    A segment exits the loop once all its suffixes are resolved, so the iterations shrink quickly.
    """
    df = suffixes.withColumns(
        {"rank": F.col("symbol"), "ranks": F.array("symbol"), "tied": F.lit(True)}
    )
    prefix_length, resolved, ranks = 1, [], None
    while True:
        df = df.withColumn(
            "tied", F.col("tied") & (F.col("end") - F.col("line") >= prefix_length)
        )
        paired = df.withColumnRenamed("rank", "first").withColumns(
            {
                "second": F.lead("first", prefix_length, _END_SENTINEL).over(
                    _segment_window().orderBy("line")
                ),
                "busy": F.bool_or("tied").over(_segment_window()),
            }
        )
        paired, has_ties = workspace.hold_measured(paired, F.bool_or("tied"))
        workspace.release(ranks)
        resolved.append(
            paired.filter(~F.col("busy")).select(*suffixes.columns, "ranks")
        )
        if not has_ties:
            return union_all(resolved)

        df, ranks = rank_pairs(paired.filter("busy"), workspace)
        extended_ranks = F.when(F.col("tied"), F.array_append("ranks", F.col("rank")))
        df = df.withColumns(
            {
                "ranks": extended_ranks.otherwise(F.col("ranks")),
                "tied": F.col("tied") & (F.col("count") > 1),
            }
        ).drop("count")
        prefix_length *= 2


def _with_lcp(sorted_suffixes: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``lcp``, using ranks to bound it within a factor of two and then comparing lines.

    If two adjacent suffixes are preceded by the same line, their common prefix ends where that of
    the suffix one line earlier does. Only the remaining pairs are compared, in O(n log n) total.
    """
    neighbor = F.struct(*DOCUMENT, "line", "end", "before", "ranks")
    pairs = SUFFIX_ORDER.annotate(sorted_suffixes, previous={"other": neighbor})
    other = F.col("other")
    rank_matches = F.zip_with(
        "ranks", other["ranks"], lambda left, right: left == right
    )
    exclusive_bound = F.pow(
        2, F.size(F.filter(rank_matches, lambda is_match: is_match))
    ).cast("int")
    max_lcp = F.least(
        exclusive_bound - 1, F.col("end") - F.col("line"), other["end"] - other["line"]
    )
    bounded = workspace.hold(
        pairs.withColumn(
            "at_most", F.when(other.isNull(), 0).otherwise(max_lcp)
        ).withColumns(
            {
                "at_least": F.least(F.shiftright(exclusive_bound, 1), "at_most"),
                "inherits": F.coalesce(
                    F.col("before") == other["before"], F.lit(False)
                ),
                "other": other.dropFields("ranks", "before", "end"),
            }
        )
    )

    is_exact = F.col("at_least") == F.col("at_most")
    mismatches = _find_first_mismatches(
        bounded.filter(~is_exact & ~F.col("inherits")), sorted_suffixes
    )
    direct_lcp = F.when(
        is_exact | ~F.col("inherits"), F.coalesce("mismatch", "at_most")
    )
    prefix_end = F.last(F.col("line") + direct_lcp, ignorenulls=True).over(
        _segment_window().orderBy("line")
    )
    joined = join_documents(bounded, mismatches, "line", how="left")
    return workspace.hold(
        joined.select(
            *sorted_suffixes.columns, (prefix_end - F.col("line")).alias("lcp")
        )
    )


def _find_first_mismatches(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return the first mismatch offset for each pair that differs within its LCP bounds."""
    offsets = F.explode(F.sequence("at_least", F.col("at_most") - 1)).alias("offset")
    suffix_key = F.struct(*DOCUMENT, "line")
    sides = pairs.select(suffix_key.alias("pair"), "other", offsets).select(
        "pair", "offset", F.inline(F.array("pair", "other"))
    )
    probes = sides.withColumn("line", F.col("line") + F.col("offset"))
    return (
        join_documents(probes, suffixes.select(*DOCUMENT, "line", "symbol"), "line")
        .repartition("pair")
        .groupBy("pair", "offset")
        .agg((F.min("symbol") != F.max("symbol")).alias("differs"))
        .filter("differs")
        .groupBy("pair")
        .agg(F.min("offset").alias("mismatch"))
        .select("pair.*", "mismatch")
    )
