"""Iterative graph algorithms as joins and aggregations. Adjacency lists are never collected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import lookup_join
from playlake.storage.workspace import RollingWorkTables, materialize

CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` for an undirected graph of `source`-`target` edges.

    A component's ID is its smallest node, which is omitted from the output. Large-star and
    small-star steps converge in a logarithmic number of iterations, even on long chains (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    oriented_edges = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("parent"),
    )
    checkpoints = RollingWorkTables("links")
    links = checkpoints.materialize(oriented_edges.distinct())
    while not _has_converged(links):
        links = checkpoints.materialize(_small_star(_large_star(links)))
    return links.withColumnRenamed("parent", "component")


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    joined = lookup_join(links, grandparents, ["parent"], "left")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(links, _min_parents(links), ["node"])
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return True if every node with a parent appears in exactly one link."""
    endpoints = links.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("n_links")
    )
    return nodes.filter((F.col("end") == 0) & (F.col("n_links") > 1)).isEmpty()


def page_rank(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return `node` and `score` after `steps` iterations of weighted PageRank from uniform scores.

    `edges` has `source`, `target` and `weight`, and every node must appear as a source; a null
    target declares a node without adding an edge. Dangling nodes distribute their score over all
    nodes. Their combined score is tracked in a virtual node with a null ID, so each iteration is
    one join and one aggregation, with no total to collect to the driver.
    """
    edges = materialize(edges, "edges")
    out_weight = F.when(F.isnotnull("target"), F.col("weight"))
    nodes = edges.groupBy("source").agg(F.sum(out_weight).alias("outflow"))
    n_nodes, n_dangling = nodes.agg(
        F.count("*"), F.count_if(F.isnull("outflow"))
    ).first()
    uniform_share = 1 / max(n_nodes, 1)
    transitions = materialize(
        _build_transition_weights(edges, nodes, uniform_share), "links"
    )

    initial_score = F.when(F.isnull("source"), n_dangling * uniform_share).otherwise(
        uniform_share
    )
    scores = (
        transitions.select(F.col("target").alias("source"))
        .distinct()
        .withColumn("score", initial_score)
    )
    checkpoints = RollingWorkTables("scores")
    for step in range(steps):
        if step and step % CHECKPOINT_INTERVAL == 0:
            scores = checkpoints.materialize(scores)
        scores = (
            lookup_join(transitions, scores, ["source"], nulls_match=True)
            .groupBy(F.col("target").alias("source"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("received"))
            .select(
                "source",
                (damping * F.col("received") + (1 - damping) * initial_score).alias(
                    "score"
                ),
            )
        )
    return scores.filter(F.isnotnull("source")).withColumnRenamed("source", "node")


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, uniform_share: float
) -> DataFrame:
    """Compute the `share` of its score that each `source` passes to each `target` per iteration."""
    virtual_node = F.lit(None)
    share = (F.col("weight") / F.col("outflow")).alias("share")
    direct_edges = lookup_join(edges.filter(F.isnotnull("target")), nodes, ["source"])
    virtual_edges = nodes.select(virtual_node, "source", F.lit(uniform_share))
    transitions = direct_edges.select("source", "target", share).union(virtual_edges)
    dangling_nodes = nodes.filter(F.isnull("outflow")).select(
        F.col("source").alias("target")
    )
    edges_to_dangling = lookup_join(
        transitions, dangling_nodes, ["target"], "left_semi"
    )
    return transitions.union(
        edges_to_dangling.groupBy("source").agg(virtual_node, F.sum("share"))
    )
