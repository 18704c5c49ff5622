"""Exact co-occurrence counts for all item pairs that meet a minimum support.

This is a row-wise sparse matrix product using the stripes pattern. Each pair is keyed by its less
frequent item, the anchor. Each basket emits one stripe per anchor: the array of its more frequent
items. Stripes are aggregated within the task, so only pairs that can meet the threshold become
rows. Items are encoded by rank in descending order of support. This keeps a stripe's codes close
together, so they delta-encode to one or two bytes each and are shuffled in compressed batches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import rename_columns
from starforge.operators.gaps import unpack, with_packed
from starforge.operators.joins import split_join
from starforge.operators.ordering import number_rows
from starforge.operators.parcels import repartition_compressed
from starforge.session import pickle_module_by_value
from starforge.storage.scratch import (
    materialize,
    materialize_with_metric,
    ensure_size_stats,
)

pickle_module_by_value(__name__)

MAX_STRIPE_ITEMS = 2_048
STRIPES_PER_SALT = 100_000

_FREQUENCY_ORDER = ("rarity", "item")


def count_pairs(
    basket_items: DataFrame,
    min_count: int,
    max_stripe_items: int = MAX_STRIPE_ITEMS,
    stripes_per_salt: int = STRIPES_PER_SALT,
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_count`` baskets.

    ``basket_items`` holds distinct (``basket``, ``item``) rows and is scanned several times. Each
    pair appears once, as ``item_a`` < ``item_b``, with its co-occurrence count (``together``) and
    each item's support (``baskets_a``, ``baskets_b``).
    """
    supports = basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    ranked = number_rows(
        supports.withColumn("rarity", -F.col("count")), _FREQUENCY_ORDER, "anchor"
    )
    items = materialize(ranked.drop("rarity"))
    encoded = split_join(basket_items, items, "item").select("basket", "anchor")
    encoded = materialize(
        encoded.hint("rebalance", "basket").sortWithinPartitions("basket", "anchor")
    )
    hot_keys = items.filter(F.col("count") > stripes_per_salt).select(
        "anchor", F.ceil(F.col("count") / stripes_per_salt).alias("salts")
    )

    basket_sizes = encoded.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets, num_large_baskets = materialize_with_metric(
        basket_sizes.filter(F.col("size") > max_stripe_items), F.count("*")
    )
    if num_large_baskets:
        counts = _count_pairs_with_large_baskets(
            encoded, large_baskets, min_count, max_stripe_items, hot_keys
        )
    else:
        counts = _aggregate_stripes(
            _build_stripes(encoded).withColumn("needed", F.lit(min_count)), hot_keys
        )

    pairs = counts.filter(F.col("together") >= min_count)
    for side in ("anchor", "partner"):
        lookup = items.select(
            F.col("anchor").alias(side), F.struct("item", "count").alias("item")
        )
        pairs = (
            split_join(pairs, lookup, side).drop(side).withColumnRenamed("item", side)
        )
    first = F.least("anchor", "partner")
    second = F.greatest("anchor", "partner")
    return pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "together",
        first["count"].alias("baskets_a"),
        second["count"].alias("baskets_b"),
    )


def _build_stripes(encoded: DataFrame) -> DataFrame:
    """Build one stripe per basket item. Baskets must be small enough to collect into a row."""
    baskets = encoded.groupBy("basket").agg(
        F.sort_array(F.collect_list("anchor")).alias("codes")
    )
    basket_items = with_packed(baskets, "codes").select(
        "basket",
        "packed",
        F.inline(F.arrays_zip("codes", "starts")).alias("anchor", "start"),
    )
    partners = F.substring("packed", 1, F.col("start")).alias("partners")
    return basket_items.filter(F.col("start") > 0).select("basket", "anchor", partners)


def _count_pairs_with_large_baskets(
    encoded: DataFrame,
    large_baskets: DataFrame,
    min_count: int,
    chunk_size: int,
    hot_keys: DataFrame,
) -> DataFrame:
    """Count pairs while avoiding a quadratic blowup on large baskets.

    An anchor in fewer than ``min_count`` large baskets must also co-occur with its partners in
    small ones. Its large baskets are probed afterwards, only for partners that can still reach
    the threshold. All other anchors receive their large baskets in bounded-size chunks.
    """
    large_items = materialize(split_join(encoded, large_baskets, "basket"))
    thresholds = large_items.groupBy("anchor").agg(
        (min_count - F.count("*")).alias("needed")
    )
    probe_anchors = materialize(thresholds.filter(F.col("needed") > 0))

    chunk_anchors = split_join(large_items, probe_anchors, "anchor", "anti")
    stripes = _build_stripes(
        split_join(encoded, large_baskets, "basket", "anti")
    ).unionByName(_chunk_stripes(large_items, chunk_anchors, chunk_size))
    stripes = split_join(stripes, probe_anchors, "anchor", "left").fillna(
        {"needed": min_count}
    )
    candidates = materialize(_aggregate_stripes(stripes, hot_keys))

    probe_baskets = split_join(large_items, probe_anchors, "anchor", "semi").drop(
        "size"
    )
    probes = split_join(candidates, probe_baskets, "anchor").withColumn(
        "together", F.lit(1)
    )
    matches = probes.join(
        rename_columns(large_items, {"anchor": "partner"}),
        ["basket", "partner"],
        "semi",
    )
    return _sum_pair_counts(candidates.unionByName(matches.drop("basket")))


def _chunk_stripes(
    basket_items: DataFrame, anchors: DataFrame, chunk_size: int
) -> DataFrame:
    """Join each anchor to every chunk of its basket, spreading chunks across all partitions."""
    num_chunks = F.ceil(F.col("size") / chunk_size)
    # Chunks are small but compute-heavy, so set the partition count explicitly, not by data size.
    num_partitions = basket_items.sparkSession.sparkContext.defaultParallelism
    chunks = (
        basket_items.withColumn("chunk", F.pmod(F.xxhash64("anchor"), num_chunks))
        .repartition(num_partitions, "basket", "chunk")
        .groupBy("basket", "chunk")
        .agg(F.sort_array(F.collect_list("anchor")).alias("codes"))
    )
    chunks = with_packed(chunks, "codes").withColumnRenamed("packed", "partners")
    replicated = anchors.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), num_chunks - 1))
    )
    stripes = replicated.repartition(num_partitions, "basket", "chunk").join(
        chunks, ["basket", "chunk"]
    )
    return stripes.select("basket", "anchor", "partners")


def _aggregate_stripes(stripes: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Count each anchor's partners, pruning those with a count below ``needed`` early.

    The few anchors in ``hot_keys`` are salted across tasks, so their counts are partial and
    cannot be pruned.
    """
    num_salts = F.coalesce("salts", F.lit(1))
    salted = split_join(
        stripes, ensure_size_stats(hot_keys), "anchor", "left"
    ).withColumns(
        {
            "salt": F.pmod(F.xxhash64("basket"), num_salts),
            "needed": F.when(num_salts > 1, 1).otherwise(F.col("needed")).cast("long"),
        }
    )
    projected = salted.select("anchor", "salt", "needed", "partners")
    by_anchor = repartition_compressed(
        projected, "anchor", "salt"
    ).sortWithinPartitions("anchor")
    counts = by_anchor.mapInArrow(
        _count_partners, "anchor long, partner long, together long"
    )
    return _sum_pair_counts(counts)


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("anchor", "partner").agg(F.sum("together").alias("together"))


def _count_partners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate stripes into pair counts one batch at a time. Input must be sorted by anchor.

    A batch's first and last anchors may span adjacent batches, so their partial counts are
    emitted without pruning and summed downstream.
    """
    for batch in batches:
        anchors, first_rows, row_anchor_idx = np.unique(
            batch["anchor"].to_numpy(), return_index=True, return_inverse=True
        )
        min_counts = batch["needed"].to_numpy()[first_rows]
        min_counts[[0, -1]] = 1
        codes, lengths = unpack(batch["partners"])
        dict_encoded = pa.array(codes).dictionary_encode()
        partners = dict_encoded.dictionary.to_numpy()

        offsets = np.repeat(row_anchor_idx * len(partners), lengths)
        pair_idx, counts = np.unique(
            offsets + dict_encoded.indices.to_numpy(), return_counts=True
        )
        anchor_idx, partner_idx = np.divmod(pair_idx, max(len(partners), 1))
        mask = (counts >= min_counts[anchor_idx]) & (
            partners[partner_idx] < anchors[anchor_idx]
        )
        yield pa.record_batch(
            {
                "anchor": anchors[anchor_idx[mask]],
                "partner": partners[partner_idx[mask]],
                "together": counts[mask],
            }
        )
