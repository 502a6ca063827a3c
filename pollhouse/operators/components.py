"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into a nearby node with a low hash, so the graph shrinks by a constant
factor in expectation and even a long chain takes a logarithmic number of iterations. An iteration
uses only aggregations and joins; a node's neighbours are never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.joins import lookup
from pollhouse.session import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` linked to another by an edge (``a``, ``b``) to its ``component``, identified by a member node."""
    with scratch_tables(edges.sparkSession, "contraction") as materializer:
        contractions = []
        edges = materializer(_canonicalize_edges(edges))
        while not edges.isEmpty():
            contractions.append(
                materializer(_choose_leaders(edges, seed=len(contractions)))
            )
            for node_column in ("a", "b"):
                leaders = contractions[-1].withColumnRenamed("node", node_column)
                edges = (
                    lookup(edges, leaders, [node_column])
                    .drop(node_column)
                    .withColumnRenamed("leader", node_column)
                )
            edges = materializer(_canonicalize_edges(edges))

        labels = edges.selectExpr("a AS node", "b AS component")
        for contraction in reversed(contractions):
            labels = lookup(
                contraction,
                labels.withColumnRenamed("node", "leader"),
                ["leader"],
                "left",
            ).selectExpr("node", "coalesce(component, leader) AS component")
        return materialize(labels, "components")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader: its lowest-hash neighbour or that node's lowest-hash neighbour, whichever hashes lower.

    Looking two hops ahead lets a hub and all its leaves merge in a single iteration.
    """

    def hash_node(node: str) -> str:
        return f"xxhash64({seed}, {node})"

    first_hop = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min_by(neighbour, {hash_node('neighbour')}) AS near"))
    )
    second_hop = first_hop.selectExpr("node AS near", "near AS far")
    return lookup(first_hop, second_hop, ["near"]).selectExpr(
        "node", f"if({hash_node('far')} < {hash_node('near')}, far, near) AS leader"
    )
