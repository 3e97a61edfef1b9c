"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration relabels every node with the minimum of itself and its neighbors under some ordering,
then drops self-loops. Re-randomising the ordering keeps the number of iterations logarithmic even on a
long chain. Each iteration is staged in the shared workspace, and joins on high-degree nodes are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.operators.joins import lookup_join
from cellarflow.workspace import stage

# An iteration leaves star subgraphs around the minimum nodes, which later iterations collapse only under the same ordering.
_STEPS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges (``node``, ``other``) with its component's representative node as ``label``."""
    edges, label_mappings = stage(edges), []
    while not edges.isEmpty():
        label_mappings.append(
            stage(_find_min_neighbors(edges, len(label_mappings) // _STEPS_PER_ORDER))
        )
        edges = stage(_contract_edges(edges, label_mappings[-1]))
    if not label_mappings:
        return edges.select("node", F.col("other").alias("label"))
    labels = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        joined = lookup_join(
            label_mapping, labels.toDF("label", "final"), "label", spread_by="node"
        )
        labels = stage(
            joined.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def _find_min_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = F.array("node", "other")
    neighbors = edges.select(
        F.explode(endpoints).alias("center"), F.explode(endpoints).alias("neighbor")
    )
    sort_key = F.xxhash64(F.lit(seed), "neighbor") if seed else F.col("neighbor")
    return neighbors.groupBy(F.col("center").alias("node")).agg(
        F.min_by("neighbor", sort_key).alias("label")
    )


def _contract_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        labeled = lookup_join(df, label_mapping, "node", spread_by="other", how="inner")
        return labeled.select("other", "label").toDF("node", "other")

    contracted = relabel_and_reverse(relabel_and_reverse(edges)).filter("node <> other")
    return contracted.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).distinct()
