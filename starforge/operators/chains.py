"""Traverse many linked lists in parallel, such as the pages of paginated listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null, union_all
from starforge.operators.groups import keep_first
from starforge.operators.joins import split_join
from starforge.storage.scratch import Workspace, materialize

MAX_ENTRIES_IN_ROW = 256


def traverse_chains(
    entries: DataFrame,
    starts: DataFrame,
    order_by: str,
    max_in_row: int = MAX_ENTRIES_IN_ROW,
) -> DataFrame:
    """Traverse each chain from its start node until it ends or would revisit a node.

    ``entries`` has ``chain``, ``node``, ``next`` and any other columns; duplicate entries for a
    node resolve to the first by ``order_by``. ``starts`` has one row per ``chain``, with the start
    ``node``, its ``step`` number and ``size``, an upper bound on the chain's entry count. Returns
    one row per visited node, with its ``step`` and entry columns (null if it has no entry).

    Short chains are collected and traversed within a single row. Long chains are never collected:
    they use pointer doubling via joins, so a million links take twenty iterations.
    """
    is_long = F.col("size") > max_in_row
    traversals = [_traverse_in_row(entries, starts.filter(~is_long), order_by)]
    if not starts.filter(is_long).isEmpty():
        traversals.append(
            _traverse_by_pointer_doubling(entries, starts.filter(is_long), order_by)
        )
    return union_all(traversals)


def _traverse_in_row(entries: DataFrame, starts: DataFrame, order_by: str) -> DataFrame:
    entry_cols = [name for name in entries.columns if name not in ("chain", order_by)]
    chains = (
        split_join(entries, starts.select("chain"), "chain", "semi")
        .groupBy("chain")
        .agg(
            F.sort_array(F.collect_list(F.struct(order_by, *entry_cols))).alias(
                "entries"
            )
        )
        .withColumn("nodes", F.col("entries.node"))
    )

    def get_entry(node: Column) -> Column:
        return F.get("entries", F.array_position("nodes", node).cast("int") - 1)

    def extend_path(path: Column, _: Column) -> Column:
        next_node = get_entry(F.element_at(path, -1))["next"]
        is_unvisited = ~F.array_contains(path, next_node)
        return F.when(is_unvisited, F.array_append(path, next_node)).otherwise(path)

    initial_path = F.array("node").cast(
        f"array<{starts.schema['node'].dataType.simpleString()}>"
    )
    path = F.coalesce(F.aggregate("nodes", initial_path, extend_path), initial_path)
    visited = starts.join(chains, "chain", "left").select(
        "chain", "step", "entries", "nodes", F.posexplode(path).alias("index", "node")
    )
    entry = get_entry(F.col("node")).dropFields("node").alias("entry")
    step = (F.col("step") + F.col("index")).alias("step")
    return visited.select("chain", "node", step, entry).select(
        "chain", "node", "step", "entry.*"
    )


def _traverse_by_pointer_doubling(
    entries: DataFrame, starts: DataFrame, order_by: str
) -> DataFrame:
    """Traverse long chains by doubling the jump distance on each iteration.

    Loop invariant: the first ``stride`` nodes have a position in ``place``, and ``jump`` points
    ``stride`` nodes ahead.
    """
    entries = split_join(entries, starts.select("chain"), "chain", "semi")
    entries = materialize(keep_first(entries, ["chain", "node"], [order_by]))
    nodes = _merge_node_states(
        entries.select("chain", "node", F.col("next").alias("jump")),
        starts.select("chain", "node", "step", F.lit(1).alias("place")),
    )
    workspace = Workspace(entries.sparkSession)
    stride = max_pos = 1
    while max_pos == stride:
        jumps = filter_not_null(nodes, "jump")
        reached = filter_not_null(jumps, "place").withColumns(
            {
                "node": F.col("jump"),
                "step": F.col("step") + stride,
                "place": F.col("place") + stride,
            }
        )
        next_jumps = jumps.select(
            "chain", F.col("node").alias("jump"), F.col("jump").alias("far")
        )
        doubled = split_join(jumps, next_jumps, ["chain", "jump"]).select(
            "chain", "node", F.col("far").alias("jump")
        )
        ranked = filter_not_null(nodes, "place").unionByName(reached).drop("jump")
        nodes, max_pos = workspace.hold_next(
            _merge_node_states(ranked, doubled), F.max("place")
        )
        stride *= 2
    visited = filter_not_null(nodes, "place").select("chain", "node", "step")
    return visited.join(entries, ["chain", "node"], "left")


def _merge_node_states(*states: DataFrame) -> DataFrame:
    agg_exprs = [F.min(name).alias(name) for name in ("step", "place", "jump")]
    return union_all(states).groupBy("chain", "node").agg(*agg_exprs)
