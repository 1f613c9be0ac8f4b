"""Connected components by randomised contraction, using only DataFrame operations.

In each round, every node selects as its leader the node with the smallest hash among itself and
its neighbours. Nodes with the same leader are merged. Rehashing in each round removes a constant
fraction of the nodes regardless of graph topology, so even a long chain takes a logarithmic
number of rounds, each on a smaller table (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Every round is written to the shared checkpoint directory.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from lakemart.operators.joins import lookup_join
from lakemart.sources.scratch import Scratch

_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge ``(a, b)`` to another node.

    Each component is labelled deterministically with one of its node ids. Edge direction,
    duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    spark = edges.sparkSession
    with Scratch(spark) as scratch:
        edges, rounds = scratch.store(_normalize_edges(edges)), []
        while edge_count := edges.count():
            num_partitions = math.ceil(edge_count / _EDGES_PER_TASK)
            leaders = scratch.store(
                _find_leaders(edges, len(rounds)).coalesce(num_partitions)
            )
            edges = scratch.store(
                _contract_edges(edges, leaders).coalesce(num_partitions)
            )
            rounds.append((leaders, num_partitions))
        labels = edges.toDF("node", "leader")
        for leaders, num_partitions in reversed(rounds):
            labels = scratch.store(
                _replace_with_leaders(leaders, "leader", labels).coalesce(
                    num_partitions
                )
            )
        return Scratch(spark).store(labels.toDF("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_df = edges.filter(col("a") != col("b"))
    return valid_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_leaders(edges: DataFrame, round_number: int) -> DataFrame:
    """Select the leader of each node.

    Map-side aggregation reduces a high-degree node's edges to one row per task before the shuffle.
    """
    endpoints = array("a", "b")
    candidates = edges.select(explode(endpoints).alias("node"), "a", "b").select(
        "node", explode(endpoints).alias("choice")
    )
    candidate_hash = xxhash64(lit(round_number), "choice")
    return candidates.groupBy("node").agg(
        min_by("choice", candidate_hash).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return _normalize_edges(
        _replace_with_leaders(
            _replace_with_leaders(edges, "a", leaders), "b", leaders, profile=edges
        )
    )


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df, leaders.toDF(node_col, "next"), [node_col], profile=profile
    )
    return joined.withColumn(node_col, coalesce("next", node_col)).drop("next")
