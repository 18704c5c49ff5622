"""Set containment join: find inventories that can be built entirely from another's pieces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.mining import elements
from starforge.operators.equal_sets import (
    expand_representative_pairs,
    group_equal_sets,
    select_representatives,
)
from starforge.operators.frames import rename_columns, union_all
from starforge.operators.groups import keep_first, top_per_group
from starforge.operators.joins import split_join
from starforge.plans.entities import (
    ELEMENT_KEY,
    element_lines,
    is_non_spare,
    has_positive_quantity,
    total_quantity,
)
from starforge.storage.scratch import materialize


def buildable_inventories(lines: DataFrame, min_elements: int = 10) -> DataFrame:
    """Pair each target requiring at least ``min_elements`` with every donor that contains it.

    A donor's stock includes spares; a target's requirements do not. There are no false negatives:
    a donor must contain the target's rarest element, or three of its rarest if even those are
    common, so only those donors are filtered by signature and then verified element by element.
    Inventories with identical contents are searched once, through a single representative.
    """
    if min_elements < 3:
        raise ValueError("A target must need at least three elements")
    quantities = materialize(
        element_lines(lines)
        .filter(has_positive_quantity())
        .groupBy(F.col("inventory_id").alias("set_id"), *ELEMENT_KEY)
        .agg(
            F.sum("quantity").alias("stock"),
            total_quantity(is_non_spare()).alias("need"),
        )
    )
    is_required = F.col("need") > 0
    groups = materialize(
        group_equal_sets(
            quantities,
            [*ELEMENT_KEY, "stock", "need"],
            F.sum("stock").alias("stocked"),
            F.sum("need").alias("needed"),
            F.count_if(is_required).alias("kinds"),
            elements.signature().alias("stock_bits"),
            elements.signature("need > 0").alias("need_bits"),
        )
    )
    representatives = select_representatives(groups)
    targets = rename_columns(
        representatives.filter(F.col("kinds") >= min_elements), {"set_id": "target_id"}
    )
    donors = rename_columns(representatives, {"set_id": "donor_id"}).select(
        "donor_id", "stocked", "stock_bits"
    )
    requirements = quantities.filter(is_required).select(
        F.col("set_id").alias("target_id"), *ELEMENT_KEY, "need"
    )
    donor_stock = quantities.select(
        F.col("set_id").alias("donor_id"), *ELEMENT_KEY, "stock"
    )

    # By the pigeonhole principle, every target has at least three elements in one of these classes.
    token_class = F.pmod("token", (min_elements - 1) // 2)
    tokens = elements.with_token_frequency(quantities).withColumn("class", token_class)
    probes = materialize(
        _select_probe_tokens(
            tokens.filter(is_required), targets.drop("stocked", "stock_bits")
        )
    )
    candidates = materialize(
        _find_candidate_pairs(probes, _build_donor_index(tokens, probes, donors))
    )
    verified_pairs = (
        elements.join_common_members(
            candidates, requirements, donor_stock, "target_id", "donor_id"
        )
        .filter(F.col("stock") >= F.col("need"))
        .groupBy(*candidates.columns)
        .count()
        .filter(F.col("count") == F.col("kinds"))
    )
    identical_pairs = targets.filter(F.col("group_size") > 1).withColumn(
        "donor_id", F.col("target_id")
    )
    pairs = verified_pairs.unionByName(
        identical_pairs, allowMissingColumns=True
    ).select(
        "target_id",
        "donor_id",
        "needed",
        (F.col("stocked") - F.col("needed")).alias("left_over"),
    )
    return expand_representative_pairs(pairs, groups, "target_id", "donor_id")


def _select_probe_tokens(required_tokens: DataFrame, targets: DataFrame) -> DataFrame:
    """Select a rare ``token`` per target, falling back to three common ``tokens`` of one class."""
    rarest_tokens = top_per_group(
        required_tokens, ["set_id", "class"], ["holders", "token"], 3
    )
    candidate_probes = rarest_tokens.groupBy(
        F.col("set_id").alias("target_id"), "class"
    ).agg(
        F.min_by("token", "rank").alias("token"),
        F.bool_or(elements.is_rare()).alias("is_rare"),
        F.collect_list("token").alias("tokens"),
        F.sum("holders").alias("holders"),
    )
    valid_probes = candidate_probes.filter(F.col("is_rare") | (F.size("tokens") == 3))
    best_probes = keep_first(
        valid_probes, ["target_id"], [F.desc("is_rare"), "holders", "class"]
    )
    return best_probes.drop("class", "holders").join(targets, "target_id")


def _build_donor_index(
    tokens: DataFrame, probes: DataFrame, donors: DataFrame
) -> DataFrame:
    """Build an inverted index from join keys to donors.

    For the common tokens of a class, a donor is indexed by either all their triples or the single
    tokens, whichever produces fewer rows. A very large donor therefore joins to targets directly,
    and the cost for any other donor does not grow with the number of targets.
    """
    probe_tokens = F.when(F.col("is_rare"), F.array("token")).otherwise(F.col("tokens"))
    target_counts = (
        probes.select(
            F.col("token").alias("leading"), F.explode(probe_tokens).alias("token")
        )
        .groupBy("token")
        .agg(F.count_if(F.col("token") == F.col("leading")).alias("targets"))
    )
    donor_tokens = materialize(
        split_join(tokens, target_counts, "token").select(
            F.col("set_id").alias("donor_id"), "class", "token", "holders", "targets"
        )
    )
    common_tokens = donor_tokens.filter(~elements.is_rare())
    n = F.count("*").cast("double")
    strategies = common_tokens.groupBy("donor_id", "class").agg(
        (n * (n - 1) * (n - 2) / 6 < F.sum("targets")).alias("by_triples")
    )
    tokens_with_strategy = split_join(common_tokens, strategies, ["donor_id", "class"])
    classes = tokens_with_strategy.filter("by_triples").groupBy("donor_id", "class")
    triples = elements.with_triple_keys(
        classes.agg(F.collect_list("token").alias("tokens"))
    )
    triple_keys = _build_triple_probes(probes).select("key").distinct()
    matched_triples = split_join(triples, triple_keys, "key", "semi")
    single_tokens = union_all(
        [
            donor_tokens.filter(elements.is_rare()),
            tokens_with_strategy.filter(~F.col("by_triples")),
        ]
    )
    keys = matched_triples.select("donor_id", "key").union(
        single_tokens.select("donor_id", "token")
    )
    return split_join(keys, donors, "donor_id")


def _build_triple_probes(probes: DataFrame) -> DataFrame:
    return elements.with_triple_keys(probes.filter(~F.col("is_rare")))


def _find_candidate_pairs(probes: DataFrame, donor_index: DataFrame) -> DataFrame:
    """Pair each target with the donors that share a join key and have all its signature bits."""
    probe_keys = union_all(
        [probes.withColumn("key", F.col("token")), _build_triple_probes(probes)]
    )
    return (
        elements.generate_candidate_pairs(donor_index, probe_keys)
        .filter(F.col("target_id") != F.col("donor_id"))
        .filter(F.col("stocked") >= F.col("needed"))
        .filter(elements.count_missing_bits("need_bits", "stock_bits") == 0)
        .select("target_id", "donor_id", "kinds", "needed", "stocked")
        .distinct()
    )
