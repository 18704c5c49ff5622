"""Suggest the parts that an inventory is most likely to be missing.

Similar baskets are grouped into LSH buckets by MinHash signature, with one bucket per band. A
part's score is its mean support across the basket's buckets plus its support across all baskets
(based on Das et al., "Google News personalization", 2007). Only per-bucket counts are needed, so
the cost stays linear: baskets and parts are never compared pairwise.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import union_all
from starforge.operators.groups import top_per_group
from starforge.operators.joins import split_join
from starforge.operators.ordering import number_rows
from starforge.plans.entities import baskets
from starforge.storage.scratch import materialize, materialize_with_metric
from starforge.storage.tasks import limit_task_size

_TOP_RANKS = 64
_RANKS_PER_ROW = 1_000
_VOTE_SCALE = 1_000_000


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings: ``count`` bands of ``hashes`` MinHash values each.

    A bucket recommends the parts that appear in at least ``min_share`` of its baskets.
    """

    count: int = 4
    hashes: int = 3
    min_share: float = 0.25


def suggest_parts(
    basket_items: DataFrame, n: int = 10, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return the top ``n`` parts missing from each basket, ranked from 1.

    ``basket_items`` must have distinct (``inventory_id``, ``part_num``) rows and is scanned twice.
    A basket gets fewer than ``n`` suggestions only if it already contains nearly every part.
    """
    # From here on, parts are keyed by their popularity rank (``place``).
    part_counts = basket_items.groupBy("part_num").agg((-F.count("*")).alias("rarity"))
    part_ranks = materialize(number_rows(part_counts, ["rarity", "part_num"], "place"))
    basket_ranks = split_join(basket_items, part_ranks, "part_num").select(
        "inventory_id", "place"
    )
    # Co-locate each basket's rows so its wide profile is shuffled once instead of once per task.
    basket_ranks = materialize(
        basket_ranks.hint("rebalance", "inventory_id").sortWithinPartitions(
            *basket_ranks.columns
        )
    )
    profiles, basket_count = materialize_with_metric(
        basket_ranks.groupBy("inventory_id").agg(
            F.count("*").alias("size"),
            F.expr(
                f"bit_or(if(place < {_TOP_RANKS}, shiftleft(1L, int(place)), 0L)) AS top"
            ),
            F.array(
                *[_band_signature(i, config.hashes) for i in range(config.count)]
            ).alias("circles"),
        ),
        F.count("*"),
    )

    popular = _get_popular_candidates(profiles, n)
    is_prefiltered = F.col("place") < _TOP_RANKS
    bucket_votes = _compute_bucket_votes(basket_ranks, profiles, config.min_share)
    unfiltered = bucket_votes.unionByName(popular.filter(~is_prefiltered))
    votes = unfiltered.join(basket_ranks, basket_ranks.columns, "anti").unionByName(
        popular.filter(is_prefiltered)
    )
    vote_totals = votes.groupBy("inventory_id", "place").agg(
        F.sum("vote").alias("vote")
    )

    score = F.col("vote") / (config.count * _VOTE_SCALE) - F.col("rarity") / max(
        basket_count, 1
    )
    candidates = split_join(vote_totals, part_ranks, "place").withColumn("score", score)
    ranked = top_per_group(candidates, ["inventory_id"], [F.desc("score"), "place"], n)
    return ranked.select("inventory_id", "rank", "part_num")


def evaluate_suggestions(
    lines: DataFrame, n: int = 10, min_parts: int = 5, config: LshConfig = LshConfig()
) -> DataFrame:
    """Run a leave-one-out evaluation on baskets with at least ``min_parts`` parts.

    Each suggestion includes the ``held_out`` part, so the hit rate can be computed from the result.
    """
    with limit_task_size(lines):
        train_items, held_out = _hold_out_one_part(
            materialize(baskets(lines)), min_parts
        )
        return materialize(
            suggest_parts(train_items, n, config).join(held_out, "inventory_id")
        )


def validate_suggestions(
    lines: DataFrame, n: int = 10, min_parts: int = 5, config: LshConfig = LshConfig()
) -> DataFrame:
    """Run :func:`evaluate_suggestions` on a validation split that excludes the test holdout.

    Tune hyperparameters on this result so the test holdout stays unbiased for the final evaluation.
    """
    with limit_task_size(lines):
        train_items, _ = _hold_out_one_part(materialize(baskets(lines)), min_parts)
        return evaluate_suggestions(train_items, n, min_parts, config)


def _hold_out_one_part(
    basket_items: DataFrame, min_parts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the training items and one ``held_out`` part per basket of size >= ``min_parts``."""
    sampling_hash = F.md5(F.concat_ws(":", "inventory_id", "part_num"))
    held_out = materialize(
        basket_items.groupBy("inventory_id")
        .agg(
            F.count("*").alias("size"),
            F.min_by("part_num", sampling_hash).alias("held_out"),
        )
        .filter(F.col("size") >= min_parts)
        .drop("size")
    )
    joined = split_join(basket_items, held_out, "inventory_id", "left")
    return (
        joined.filter(~F.col("part_num").eqNullSafe(F.col("held_out"))).drop(
            "held_out"
        ),
        held_out,
    )


def _band_signature(band_index: int, n_hashes: int) -> Column:
    """Return an aggregate expression for a basket's MinHash signature in one LSH band."""
    seeds = range(band_index * n_hashes, (band_index + 1) * n_hashes)
    return F.xxhash64(*[F.min(F.xxhash64(F.lit(seed), "place")) for seed in seeds])


def _compute_bucket_votes(
    basket_ranks: DataFrame, profiles: DataFrame, min_support: float
) -> DataFrame:
    """Emit votes to each basket in a bucket for parts with support in [``min_support``, 1)."""
    memberships = profiles.select("inventory_id", F.explode("circles").alias("circle"))
    bucket_sizes = (
        memberships.groupBy("circle")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") > 1)
    )
    memberships = materialize(split_join(memberships, bucket_sizes, "circle"))
    support = F.col("count") / F.col("baskets")
    votes = (
        split_join(basket_ranks, memberships, "inventory_id")
        .groupBy("circle", "baskets", "place")
        .count()
        .filter((support >= min_support) & (support < 1))
        .select("circle", "place", F.ceil(support * _VOTE_SCALE).alias("vote"))
    )
    return split_join(votes, memberships, "circle").select(
        "inventory_id", "place", "vote"
    )


def _get_popular_candidates(profiles: DataFrame, n: int) -> DataFrame:
    """Generate enough candidates by popularity to cover ``n`` missing parts per basket.

    ``top`` is a bitmask of the top-ranked parts in a basket and almost always has ``n`` unset
    bits. Otherwise, the missing parts are within the first ``size + n`` ranks.
    """
    missing_ranks_sql = (
        f"filter(sequence(1L, {_TOP_RANKS - 1}), place -> getbit(top, int(place)) = 0)"
    )
    profiles = profiles.withColumn(
        "free", F.expr(f"slice({missing_ranks_sql}, 1, {n})")
    )
    max_rank = F.greatest(F.col("size") + n, F.lit(_TOP_RANKS))
    starts = F.sequence(F.lit(_TOP_RANKS), max_rank, F.lit(_RANKS_PER_ROW))
    end = F.least(max_rank, F.col("start") + (_RANKS_PER_ROW - 1))
    fallback_candidates = (
        profiles.filter(F.bit_count("top") >= _TOP_RANKS - n)
        .withColumn("start", F.explode(starts))
        .withColumn("free", F.sequence("start", end))
    )
    candidates = union_all([profiles, fallback_candidates])
    return candidates.select(
        "inventory_id", F.explode("free").alias("place"), F.lit(0).alias("vote")
    )
