"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

Identical sets are first deduplicated into one node. Nodes whose MinHash sketches match in a band
share an LSH bucket, and each is compared only with the bucket's hub, so a bucket of n nodes yields
n - 1 candidate pairs. Every edge is verified against the full sets.

Two members can be similar to each other but not to the hub. Buckets that still span multiple
components therefore get an exact similarity search: similar sets must share one of their rarest
shingles (prefix filtering), and only nodes outside a shingle's largest component are star centers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.documents import (
    DOCUMENT,
    broadcast_if_small,
    select_key_and_text,
    join_documents,
    with_findings,
)
from starforge.llm.expressions import with_non_inlined_columns
from starforge.llm.minhash import (
    PARITY_WORDS,
    MinHashConfig,
    with_shingles,
    with_sketches,
)
from starforge.operators.components import connected_components
from starforge.operators.joins import split_join
from starforge.storage.scratch import Workspace, materialize, materialize_with_metric

MIN_PERCENT = 75

_HOLDERS_PER_SALT = 256


def group_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    config: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Return each row's document key, ``n_shingles``, ``component_id`` and ``is_first``.

    Documents are linked if their Jaccard similarity is at least ``min_percent`` percent. Each
    component is identified by its smallest document id. ``is_first`` marks its canonical document:
    the one with the smallest id (nulls last), with ties broken by the smallest text hash.

    Null, empty or blank text has no shingles and is never linked. Rows with the same id and text
    get the same result. Other columns are ignored.
    """
    texts = select_key_and_text(docs)
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.hold(with_sketches(texts, config))
        nodes = workspace.hold(_deduplicate_shingle_sets(sketches))
        members = workspace.hold(_find_shared_buckets(nodes))
        candidates = split_join(
            nodes, members.select("node").distinct(), "node", "semi"
        )
        candidates = broadcast_if_small(
            *workspace.hold_counted(candidates.select("node", "first.*"))
        )
        candidate_texts = (
            join_documents(texts, candidates).select("node", "text").distinct()
        )
        sets = workspace.hold(with_shingles(candidate_texts, config))
        components = _find_bucket_components(members, sets, min_percent, workspace)

        labeled_nodes = _with_components(
            nodes.select("node", "fingerprint", "first"), components
        )
        canonical_docs = labeled_nodes.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        canonical_lookup = split_join(
            labeled_nodes, canonical_docs, "component"
        ).select("fingerprint", "leader")
        canonical_key = F.coalesce("leader", _canonical_sort_key())
        return materialize(
            split_join(sketches, canonical_lookup, "fingerprint", "left").select(
                *DOCUMENT,
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                (canonical_key == _canonical_sort_key()).alias("is_first"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    config: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Keep one row per group from :func:`group_near_duplicates`, preserving the input columns."""
    grouped = group_near_duplicates(docs, min_percent, config).groupBy(
        *DOCUMENT, "is_first"
    )
    duplicates = grouped.count().filter(~F.col("is_first") | (F.col("count") > 1))
    rows = with_findings(
        docs, broadcast_if_small(*materialize_with_metric(duplicates, F.count("*")))
    )
    deduped_canonical = rows.filter("is_first").dropDuplicates(list(DOCUMENT))
    return (
        rows.filter(F.col("is_first").isNull()).union(deduped_canonical).select("row.*")
    )


def build_star_edges(members: DataFrame) -> DataFrame:
    """Pair each bucket member with its hub as ``other``, excluding the hubs themselves.

    The hub is the member with the highest ``centrality``, the total size of its shared buckets.
    Among edited copies, that is the one closest to the original.
    """
    most_central = F.max(F.struct("centrality", "node"))["node"]
    hubs = members.groupBy("bucket").agg(most_central.alias("other"))
    return split_join(members, hubs, "bucket").filter(F.col("node") != F.col("other"))


def _canonical_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("is_nameless"), *DOCUMENT)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct set. Sorting keeps ids stable across task retries."""
    distinct_sets = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min(_canonical_sort_key()).alias("first"),
            F.first("buckets").alias("buckets"),
        )
    )
    sorted_sets = distinct_sets.sortWithinPartitions("fingerprint")
    return sorted_sets.withColumn("node", F.monotonically_increasing_id())


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return split_join(members, shared_buckets, "bucket").select(
        "node", "bucket", centrality
    )


def _find_bucket_components(
    members: DataFrame, sets: DataFrame, min_percent: int, workspace: Workspace
) -> DataFrame:
    """Return the connected components that verifying all pairs within each bucket would yield."""
    star_edges = workspace.hold(build_star_edges(members))
    verified_edges = workspace.hold(_verify_edges(star_edges, sets, min_percent))
    components = connected_components(verified_edges)

    unresolved = _filter_cross_component_keys(
        _with_components(star_edges, components), "bucket"
    )
    unresolved_sets = split_join(
        sets, workspace.hold(unresolved.select("node", "component").distinct()), "node"
    )
    prefixes, n_prefixes = workspace.hold_counted(
        _select_prefix_shingles(unresolved_sets, min_percent)
    )
    if not n_prefixes:
        return components
    candidate_edges = _find_cross_component_edges(
        prefixes, sets, min_percent, workspace
    )
    extra_edges, n_extra = workspace.hold_counted(
        _verify_edges(candidate_edges, sets, min_percent)
    )
    return (
        connected_components(verified_edges.union(extra_edges))
        if n_extra
        else components
    )


def _verify_edges(edges: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Keep the edges (``node``, ``other``) whose exact Jaccard similarity meets the threshold."""
    sets = sets.select("node", "shingles")
    distinct_edges = edges.select("node", "other").distinct()
    pairs = split_join(distinct_edges, sets.toDF("other", "theirs"), "other")
    pairs = with_non_inlined_columns(
        split_join(pairs, sets, "node"),
        common=F.size(F.array_intersect("shingles", "theirs")),
    )
    total_size = F.size("shingles").cast("long") + F.size("theirs")
    similar_pairs = pairs.filter(
        _is_similar(F.col("common").cast("long"), total_size, min_percent)
    )
    return similar_pairs.select(
        F.col("node").alias("source"), F.col("other").alias("target")
    )


def _is_similar(common: Column, total_size: Column, min_percent: int) -> Column:
    return (100 + min_percent) * common >= min_percent * total_size


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = split_join(rows, components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` spans multiple components, adding its row count as ``holders``."""
    key_stats = rows.groupBy(key).agg(
        F.count("*").alias("holders"),
        (F.min("component") != F.max("component")).alias("is_mixed"),
    )
    return split_join(rows, key_stats.filter("is_mixed").drop("is_mixed"), key)


def _select_prefix_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Select shingles that could be the rarest one shared with a similar set in another component.

    ``rest`` counts a set's shingles from the current one to the most frequent, an upper bound on
    the intersection size. Documents that share only a passage or boilerplate are pruned here,
    regardless of how many there are.
    """
    shingles = sets.select(
        "node",
        "component",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    ranked = _filter_cross_component_keys(shingles, "shingle").withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    return ranked.filter(100 * F.col("rest") >= min_percent * F.col("size")).drop(
        "holders"
    )


def _find_cross_component_edges(
    prefixes: DataFrame, sets: DataFrame, min_percent: int, workspace: Workspace
) -> DataFrame:
    """Generate candidate edges from the nodes outside each shingle's largest component.

    Pairs are pruned using exact upper bounds on their intersection size.
    """
    size = F.col("size")
    rest = F.col("rest")
    center = F.col("center")
    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("n"), F.min(size).alias("smallest")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        F.min("smallest").alias("smallest"),
        F.ceil(F.sum("n") / _HOLDERS_PER_SALT).alias("n_salts"),
    )
    candidates = (
        split_join(prefixes, shingle_stats, "shingle")
        .filter(_is_similar(rest, size + F.col("smallest"), min_percent))
        .withColumn("is_outsider", F.col("component") != F.col("largest"))
    )
    postings = workspace.hold(
        split_join(candidates, sets.select("node", "parity"), "node")
    )

    centers = postings.filter("is_outsider").select(
        "shingle",
        F.struct("node", "component", size, rest, "parity").alias("center"),
        F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt"),
    )
    salted = postings.withColumn("salt", F.pmod(F.xxhash64("node"), "n_salts"))
    total_size = size + center["size"]
    bit_diffs = [
        F.expr(f"bit_count(parity[{i}] ^ center.parity[{i}])")
        for i in range(PARITY_WORDS)
    ]
    max_overlap = F.least(
        rest, center["rest"], F.shiftright(total_size - sum(bit_diffs), 1)
    )
    return (
        split_join(salted, centers, ["shingle", "salt"])
        .filter(center["component"] != F.col("component"))
        .filter(~F.col("is_outsider") | (center["node"] < F.col("node")))
        .filter(_is_similar(max_overlap, total_size, min_percent))
        .select("node", center["node"].alias("other"))
    )
