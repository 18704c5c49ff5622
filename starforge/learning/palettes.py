"""Cluster inventories by color palette: the fraction of their pieces in each color."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import split_join
from starforge.operators.ordering import number_rows
from starforge.plans.entities import sum_pieces_by_inventory_color
from starforge.schemas import schema_of
from starforge.storage.scratch import materialize, materialize_with_metric

_ROWS_PER_TASK = 4_000_000
_MIN_TASKS = 8


def cluster_palettes(
    lines: DataFrame, n_clusters: int = 12, seed: int = 7
) -> DataFrame:
    """Return each inventory's ``pieces``, ``cluster`` and squared ``distance`` to its centroid.

    Centroids and distances are computed from the final cluster assignments, across all colors.
    """
    color_counts, n_rows = materialize_with_metric(
        sum_pieces_by_inventory_color(lines), F.count("*")
    )
    # K-means samples initial centroids per partition, so reproducibility needs fixed partitioning.
    n_partitions = max(_MIN_TASKS, math.ceil(n_rows / _ROWS_PER_TASK))
    palettes = (
        _build_palette_features(color_counts, n_partitions)
        .sortWithinPartitions("inventory_id")
        .persist()
    )
    try:
        if n_rows:
            k_means = KMeans(
                k=n_clusters, seed=seed, maxIter=60, tol=0.005, predictionCol="cluster"
            )
            # Spark's block solver fails when there are fewer distinct palettes than clusters.
            assignments = k_means.setSolver("row").fit(palettes).transform(palettes)
        else:
            assignments = palettes.withColumn("cluster", F.lit(0))
        return _with_distances(materialize(assignments.drop("features")), color_counts)
    finally:
        palettes.unpersist()


def _build_palette_features(color_counts: DataFrame, n_partitions: int) -> DataFrame:
    """Return each inventory's ``total`` piece count and a ``features`` vector of color shares."""
    numbered_colors = number_rows(
        color_counts.select("color_id").distinct(), ["color_id"], "axis"
    )
    color_index, n_features = materialize_with_metric(
        numbered_colors.withColumn("axis", (F.col("axis") - 1).cast("int")),
        F.count("*"),
    )
    indexed_counts = split_join(color_counts, color_index, "color_id")
    entries = (
        indexed_counts.repartition(n_partitions, "inventory_id")
        .groupBy("inventory_id")
        .agg(
            F.sum("pieces").alias("total"),
            F.sort_array(F.collect_list(F.struct("axis", "pieces"))).alias("entries"),
        )
    )
    shares = F.transform("entries.pieces", lambda pieces: pieces / F.col("total"))
    features = _sparse_vector(n_features, F.col("entries.axis"), shares)
    return entries.select("inventory_id", "total", features.alias("features"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector through a JSON round trip to avoid a Python UDF."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return F.from_json(F.to_json(F.struct(vector)), schema_of(vector=VectorUDT()))[
        "vector"
    ]


def _with_distances(assignments: DataFrame, color_counts: DataFrame) -> DataFrame:
    """Compute squared distances sparsely; the centroid's squared norm covers absent colors."""
    shares = split_join(color_counts, assignments, "inventory_id").withColumn(
        "share", F.col("pieces") / F.col("total")
    )
    share_sums = shares.groupBy("cluster", "color_id").agg(F.sum("share").alias("sum"))
    centroids = materialize(
        split_join(
            share_sums, assignments.groupBy("cluster").count(), "cluster"
        ).select("cluster", "color_id", (F.col("sum") / F.col("count")).alias("mean"))
    )
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(F.col("mean") ** 2).alias("length")
    )
    distance_offsets = (
        split_join(shares, centroids, ["cluster", "color_id"])
        .groupBy("inventory_id", "total", "cluster")
        .agg(
            F.sum(F.col("share") * (F.col("share") - 2 * F.col("mean"))).alias("offset")
        )
    )
    distance = F.greatest(F.round(F.col("length") + F.col("offset"), 9), F.lit(0.0))
    return split_join(distance_offsets, squared_norms, "cluster").select(
        "inventory_id",
        F.col("total").alias("pieces"),
        "cluster",
        distance.alias("distance"),
    )
