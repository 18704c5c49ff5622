"""Traverse a directed graph of (``source``, ``target``) edges to any depth.

Each iteration self-joins the known paths, doubling the depth covered, and is materialized to shared
storage. Iteration continues until convergence; there is no fixed depth limit.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null, rename_columns, union_all
from starforge.operators.joins import split_join
from starforge.storage.scratch import Workspace, materialize


class ExpansionResult(NamedTuple):
    """The result of :func:`expand_quantities`."""

    totals: DataFrame
    cyclic: DataFrame


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every reachable ``target`` but itself."""
    is_not_self_loop = F.col("source") != F.col("target")
    paths = (
        edges.filter(is_not_self_loop)
        .select("source", "target", F.lit(1).alias("hops"))
        .distinct()
    )
    workspace = Workspace(edges.sparkSession)
    depth = max_hops = 1
    while max_hops == depth:
        # Each new path is a prefix of exactly `depth` hops followed by a known path.
        prefixes = paths.filter(F.col("hops") == depth).select(
            "source", F.col("target").alias("via")
        )
        extended_paths = split_join(
            prefixes, rename_columns(paths, {"source": "via"}), "via"
        ).select("source", "target", (F.col("hops") + depth).alias("hops"))
        min_hop_paths = (
            paths.unionByName(extended_paths.filter(is_not_self_loop))
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        paths, max_hops = workspace.hold_next(min_hop_paths, F.max("hops"))
        depth *= 2
    return paths


def expand_quantities(edges: DataFrame) -> ExpansionResult:
    """Compute the total quantity of every direct or nested ``target`` in each ``source``.

    Edge ``quantity`` is multiplied along each path and summed across paths. Sources that can
    reach a cycle have no finite total and are returned separately as ``cyclic``.
    """
    edges = materialize(
        filter_not_null(edges, "source", "target").select(
            "source", "target", "quantity"
        )
    )
    non_leaf_nodes = edges.select(F.col("source").alias("target")).distinct()
    # Only edges between non-leaf nodes need iteration. A path is open until the non-leaf nodes
    # under its target have been counted for its source.
    paths = split_join(edges, non_leaf_nodes, "target", "semi").withColumn(
        "open", F.lit(True)
    )
    workspace = Workspace(edges.sparkSession)
    while True:
        paths, has_open_paths = workspace.hold_next(
            _aggregate_paths(paths), F.bool_or("open")
        )
        cyclic_sources = (
            paths.filter(F.col("target").isNull()).select("source").distinct()
        )
        acyclic_paths = split_join(paths, cyclic_sources, "source", "anti")
        if not has_open_paths:
            break
        closed_paths = union_all([acyclic_paths, cyclic_sources]).withColumn(
            "open", F.lit(False)
        )
        paths = closed_paths.unionByName(
            _extend_paths(acyclic_paths.filter("open"), paths)
        )

    acyclic_edges = split_join(edges, cyclic_sources, "source", "anti")
    grouped_paths = acyclic_edges.unionByName(
        _extend_paths(acyclic_paths, edges)
    ).groupBy("source", "target")
    overflow_error = F.raise_error("A nested quantity exceeds 64 bits")
    return ExpansionResult(
        grouped_paths.agg(
            F.coalesce(_try_sum_quantity(), overflow_error).alias("quantity")
        ),
        cyclic_sources,
    )


def _extend_paths(paths: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each path with every row of ``suffixes`` that starts at its target."""
    prefixes = paths.select(
        "source", F.col("target").alias("via"), F.col("quantity").alias("times")
    )
    extended_paths = split_join(
        prefixes, rename_columns(suffixes, {"source": "via"}), "via"
    )
    return extended_paths.withColumn(
        "quantity", F.try_multiply("times", "quantity")
    ).drop("via", "times")


def _aggregate_paths(paths: DataFrame) -> DataFrame:
    """Sum quantities over parallel paths. A null target marks a source known to reach a cycle."""
    target = F.nullif(F.col("target"), F.col("source")).alias("target")
    return paths.groupBy("source", target, "open").agg(
        _try_sum_quantity().alias("quantity")
    )


def _try_sum_quantity() -> Column:
    """Sum quantities, returning null on overflow or if any input is null.

    Quantities grow without bound inside a cycle, so overflow must not raise here.
    """
    return F.when(F.count("quantity") == F.count("*"), F.try_sum("quantity"))
