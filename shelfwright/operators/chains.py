"""Resolve terminal nodes in graphs with at most one outgoing edge per node."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.scratch import materialize


def resolve_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Follow `edges_df` (one non-null `target` per `node`) to the first ID with no outgoing edge.

    Returns each `node` with its terminal ID as `end` and the distance to it as `hops`. Both are null
    for nodes that lead into a cycle.

    Uses pointer jumping: each iteration advances every unresolved node to its target's target, doubling
    the distance covered, so a million-edge chain takes about twenty iterations. A chain has a node at
    every distance from its end, so once an iteration resolves nothing, all remaining nodes lead into cycles.
    """
    pending_df = materialize(
        edges_df.withColumn("hops", F.lit(1).cast("bigint")), "chain-links"
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        updated_df = materialize(_jump_pointers(pending_df, resolved_dfs), "chain-pass")
        num_resolved, num_pending = updated_df.agg(
            F.count_if("done"), F.count_if(~F.col("done"))
        ).first()
        resolved_dfs.append(updated_df.where("done"))
        pending_df = updated_df.where(~F.col("done")).drop("done")
        if not num_resolved or not num_pending:
            break
    terminals_df = reduce(DataFrame.unionByName, resolved_dfs).select(
        "node", F.col("target").alias("end"), "hops"
    )
    return terminals_df.unionByName(pending_df.select("node"), allowMissingColumns=True)


def _jump_pointers(pending_df: DataFrame, resolved_dfs: list[DataFrame]) -> DataFrame:
    nodes_df = reduce(
        DataFrame.unionByName, resolved_dfs, pending_df.withColumn("done", F.lit(False))
    )
    next_hop_df = nodes_df.select(
        F.col("node").alias("target"),
        F.struct("target", "hops", "done").alias("onward"),
    )
    return lookup_join(pending_df, next_hop_df, "target", spread_by="node").select(
        "node",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.done", F.lit(True)).alias("done"),
    )
