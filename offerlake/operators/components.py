"""Connected components by iterative contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.lookup import Lookup
from offerlake.scratch import materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``a, b``, label each ``node`` with a representative node of its ``component``.

    Each iteration draws a new pseudo-random ordering and merges every node into the minimum of itself
    and its neighbours, until no edges remain. This removes a constant fraction of the nodes on average,
    so even a long chain takes only O(log n) iterations, each on a smaller graph.
    The result is exact. Nodes that have only self-loops are excluded.
    """
    graph = materialize_table(_deduplicate_edges(edges))
    mappings: list[Lookup] = []
    while graph.count:
        mapping = Lookup(_assign_min_neighbour(graph.rows, len(mappings)), ["node"])
        mappings.append(mapping)
        a_mapped = mapping.attach(graph.rows, ["a"]).select(
            F.col("component").alias("a"), "b"
        )
        contracted = materialize_table(
            _deduplicate_edges(
                mapping.attach(a_mapped, ["b"]).select(
                    "a", F.col("component").alias("b")
                )
            )
        )
        graph.discard()
        graph = contracted
    if not mappings:
        return graph.rows.toDF("node", "component")

    # Compose the mappings in reverse, smallest graph first, so the largest is joined only once.
    later_mapping = mappings.pop()
    components = later_mapping.rows
    while mappings:
        earlier_mapping = mappings.pop().rows.withColumnRenamed("component", "via")
        components = later_mapping.attach(earlier_mapping, ["via"], "left").select(
            "node", F.coalesce("component", "via").alias("component")
        )
        if mappings:
            later_mapping = Lookup(components, ["node"])
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _assign_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
        )
        for column in "ab"
    ]
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))
