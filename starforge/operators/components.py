"""Connected components of an undirected graph, using iterative graph contraction."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import filter_not_null
from starforge.operators.joins import split_join
from starforge.session import pickle_module_by_value
from starforge.storage.scratch import Workspace

pickle_module_by_value(__name__)

EDGES_PER_BLOCK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` in the (``source``, ``target``) edge list with its ``component``.

    A component is identified by one of its nodes. In each iteration, tasks find local components
    in their edge blocks, each node picks its lowest-ranked candidate leader, and edge endpoints
    are replaced by their leaders. Any partitioning works, so high-degree nodes cause no skew, and
    re-randomizing the ranks each iteration shrinks even a long chain by a constant factor.
    """
    edges = filter_not_null(edges, "source", "target").select("source", "target")
    workspace = Workspace(edges.sparkSession)
    contractions: list[DataFrame] = []
    while True:
        edges, num_edges = workspace.hold_next(edges, F.count("*"))
        # Fuller blocks merge more nodes, so use fewer partitions as the graph shrinks.
        blocks = edges.coalesce(num_edges // edges_per_block + 1)
        assignments = _elect_leaders(blocks, len(contractions), edges_per_block)
        leaders, has_conflicts = workspace.hold_measured(
            assignments, F.bool_or("disputed")
        )
        contractions.append(leaders)
        if not has_conflicts:
            workspace.release(edges)
            break
        edges = _replace_with_leaders(
            _replace_with_leaders(edges, "source", leaders), "target", leaders
        )
        edges = edges.filter(F.col("source") != F.col("target")).distinct()

    components = contractions.pop()
    for leaders in reversed(contractions):
        previous = components
        components = workspace.hold(
            _replace_with_leaders(leaders, "leader", components)
        )
        workspace.release(leaders, previous)
    return components.select("node", F.col("leader").alias("component"))


def _elect_leaders(edges: DataFrame, seed: int, edges_per_block: int) -> DataFrame:
    """Pick each node's lowest-ranked ``leader``, flagged ``disputed`` if its candidates differ."""
    ranked_edges = edges.select(
        "*",
        *[
            F.xxhash64(F.lit(seed), name).alias(f"{name}_rank")
            for name in ("source", "target")
        ],
    )
    node_type = edges.schema["source"].dataType.simpleString()
    # Sort for determinism: a retried task must produce the same blocks and candidate leaders.
    candidates = ranked_edges.sortWithinPartitions("source", "target").mapInArrow(
        lambda batches: map(_merge_block, _blocks(batches, edges_per_block)),
        f"node {node_type}, leader {node_type}, rank long",
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("rank", "leader"))["leader"].alias("leader"),
        (F.min("leader") != F.max("leader")).alias("disputed"),
    )


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined = split_join(
        df, leaders.select("node", "leader").toDF(node_col, "_leader"), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def _blocks(batches: Iterable[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Rechunk a partition's record batches into tables of at most ``max_rows`` rows."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= max_rows:
            yield buffer.slice(0, max_rows)
            buffer = buffer.slice(max_rows)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _merge_block(block: pa.Table) -> pa.RecordBatch:
    """Run union-find on a block, mapping each node to its local component's lowest-ranked node."""
    endpoints = pa.concat_arrays(
        block["source"].chunks + block["target"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[codes] = np.concatenate([block["source_rank"], block["target_rank"]])

    rank_order = np.argsort(ranks)
    source, target = np.argsort(rank_order)[codes].reshape(2, -1)
    parent = np.arange(len(nodes))
    while not np.array_equal(source, target):
        np.minimum.at(parent, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        source, target = parent[source], parent[target]

    leaders = rank_order[parent]
    return pa.record_batch(
        {
            "node": nodes.take(rank_order),
            "leader": nodes.take(leaders),
            "rank": ranks[leaders],
        }
    )
