"""Community detection in bipartite graphs (e.g. listeners and artists) without one-mode projection.

Label propagation alternates between the two sides. Each node joins the community where its edge
weight most exceeds the weight expected by chance. This never decreases modularity and prevents a
hub from merging the graph into one community (Barber and Clark, "Detecting Network Communities by
Propagating Labels under Constraints", 2009).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import total
from playlake.operators.joins import lookup_join
from playlake.storage.workspace import RollingWorkTables, materialize

# Convergence tolerance that allows for floating-point error in the modularity sum.
_TOLERANCE = 1e-12


def bipartite_communities(
    edges: DataFrame, left: str, right: str
) -> tuple[DataFrame, DataFrame]:
    """Assign the nodes on both sides of `edges` to communities. Edges need an integer `weight`.

    Returns one DataFrame per side with the node, its `community`, its `strength` (total edge
    weight) and `inside` (intra-community edge weight). Each `right` node starts in its own
    community, and iteration stops when modularity no longer improves.
    """
    edges = materialize(edges, "edges")
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    strengths = {
        side: edges.groupBy(side).agg(F.sum("weight").alias("strength"))
        for side in (left, right)
    }
    for side, strength in strengths.items():
        edges = lookup_join(
            edges, strength.withColumnRenamed("strength", f"{side}_strength"), [side]
        )
    edges = materialize(edges, "edges")

    nodes = {right: strengths[right].withColumn("community", F.xxhash64(right))}
    active_side = left
    fixed_side = right
    modularity = float("-inf")
    checkpoints = RollingWorkTables("choices", keep=2)
    while True:
        assignments = _assign_best_communities(
            edges, active_side, fixed_side, nodes[fixed_side], total_weight
        )
        nodes[active_side] = checkpoints.materialize(assignments)
        new_modularity = nodes[active_side].agg(total("gain")).first()[0] / total_weight
        if new_modularity <= modularity + _TOLERANCE:
            return nodes[left].drop("gain"), nodes[right].drop("gain")
        active_side, fixed_side, modularity = fixed_side, active_side, new_modularity


def _assign_best_communities(
    edges: DataFrame,
    active_side: str,
    fixed_side: str,
    fixed_nodes: DataFrame,
    total_weight: int,
) -> DataFrame:
    shares = fixed_nodes.groupBy("community").agg(
        (F.sum("strength") / total_weight).alias("share")
    )
    community_weights = (
        lookup_join(edges, fixed_nodes.select(fixed_side, "community"), [fixed_side])
        .groupBy(
            active_side, F.col(f"{active_side}_strength").alias("strength"), "community"
        )
        .agg(F.sum("weight").alias("inside"))
    )
    gain = (F.col("inside") - F.col("strength") * F.col("share")).alias("gain")
    return (
        lookup_join(community_weights, shares, ["community"])
        .groupBy(active_side, "strength")
        .agg(F.max(F.struct(gain, "community", "inside")).alias("best"))
        .select(active_side, "strength", "best.*")
    )
