"""Iterative graph algorithms.

State is checkpointed to shared storage to truncate lineage and recover cheaply from executor loss.
Joins on a node use the skew-aware `operators.joins`, as a hub may be incident to most edges.
The weighted algorithms scan their edges more than once, so pass them a materialized DataFrame.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import Grids, hot_keys, lookup_join, salted_join
from playlake.operators.ranking import max_row_per_key
from playlake.scratch import materialize, release, materialize_and_release
from playlake.session import run_concurrently

CHECKPOINT_INTERVAL = 5

_TELEPORT_NODE_ID = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges `a`-`b`, label each `node` with the minimum node of its `component`.

    The minimum node itself has no row. Alternating large-star and small-star steps collapse even
    long chains in a logarithmic number of iterations (Kiveris et al.: Connected Components in
    MapReduce and Beyond, SoCC 2014).
    """
    links = edges.select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    links = materialize(links.filter(F.col("child") != F.col("parent")).distinct())
    while not _is_star_forest(links):
        links = _small_star(_large_star(links))
    return links.toDF("node", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    min_parents = (
        links.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    relinked = lookup_join(links, min_parents, ["parent"], "left")
    parent = F.coalesce("grandparent", "parent").alias("parent")
    return materialize_and_release(links, relinked.select("child", parent).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    min_parents = links.groupBy("child").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    relinked = lookup_join(links, min_parents, ["child"]).select(child, "least")
    return materialize_and_release(links, relinked.toDF("child", "parent").distinct())


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank per unique `node` over edges (`source`, `target`, `weight`), summing to 1.

    Teleportation and dangling nodes distribute rank uniformly over all nodes. That mass is held by
    a virtual teleport node, whose transitions are the average of all nodes' transitions. Each
    iteration is then one join and one sum, with no global aggregate to wait for, and several
    iterations reuse one shuffle of the transition edges.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    nodes = nodes.join(out_weights, "node", "left")
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    uniform_prob = 1 / max(nodes.count(), 1)
    transitions = _build_transition_edges(nodes, edges, damping, uniform_prob)
    hot_nodes = hot_keys(transitions, ["id"])

    teleport_node = nodes.sparkSession.range(
        _TELEPORT_NODE_ID, _TELEPORT_NODE_ID + 1, numPartitions=1
    )
    ranks = checkpoint = teleport_node.withColumn("held", F.lit(1.0))
    for iteration in range(1, iterations + 1):
        ranks = (
            salted_join(transitions, ranks, ["id"], "inner", hot_nodes)
            .groupBy(F.col("target_id").alias("id"))
            .agg(F.sum(F.col("share") * F.col("held")).alias("held"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            ranks = checkpoint = materialize_and_release(checkpoint, ranks)
    release(transitions)
    teleport_mass = (
        ranks.filter(F.col("id") == _TELEPORT_NODE_ID).select("held").scalar()
    )
    score = F.zeroifnull("held") + uniform_prob * teleport_mass
    return nodes.join(ranks, "id", "left").select("node", score.alias("score"))


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Return transition probabilities (`share`) from `id` to `target_id`, including teleports."""
    sources = nodes.withColumnRenamed("node", "source")
    targets = nodes.select("node", "id").toDF("target", "target_id")
    indexed_edges = lookup_join(edges, sources, ["source"])
    indexed_edges = lookup_join(indexed_edges, targets, ["target"], key_source=edges)
    edge_prob = (damping * F.col("weight") / F.col("outflow")).alias("share")
    teleport_prob = F.when(F.col("outflow").isNull(), 1.0).otherwise(1 - damping)
    teleport_id = F.lit(_TELEPORT_NODE_ID)
    transitions = indexed_edges.select("id", "target_id", edge_prob).union(
        nodes.select("id", teleport_id, teleport_prob)
    )
    teleport_out_edges = transitions.groupBy(teleport_id.alias("id"), "target_id").agg(
        F.sum("share") * uniform_prob
    )
    return materialize(transitions.union(teleport_out_edges))


def bipartite_communities(edges: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Cluster items by shared members and return each `item` with its community `label`.

    Edges are unique (`member`, `item`) pairs with an integer `weight`. Members and items
    alternately adopt the neighbouring label whose weight most exceeds its expected value, which
    keeps popular items from dominating (Barber and Clark: Detecting Network Communities by
    Propagating Labels under Constraints, 2009). Item pairs are never generated. Iteration stops
    when a step improves modularity by less than `min_gain`. Modularity never decreases, so
    termination is guaranteed.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, not {min_gain}")
    edges_with_degrees = edges
    for side in ("member", "item"):
        degrees = edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_degree"))
        edges_with_degrees = lookup_join(
            edges_with_degrees, degrees, [side], key_source=edges
        )
    edges_with_degrees = materialize(edges_with_degrees)
    total_weight = edges.agg(F.sum("weight")).first()[0]
    items = edges_with_degrees.select(
        "item", "item_degree", F.col("item").alias("label")
    ).distinct()
    if not total_weight:
        return items.select("item", "label")

    hot_members, hot_items = run_concurrently(
        edges.sparkSession,
        *(partial(hot_keys, edges, [side]) for side in ("member", "item")),
    )
    propagate = partial(
        _propagate_labels, edges_with_degrees, F.lit(float(total_weight))
    )
    gain = min_gain
    while gain >= min_gain:
        members = propagate("member", "item", items, hot_items)
        release(items)
        items = propagate("item", "member", members, hot_members)
        gains = items.select("gain").union(members.select(-F.col("gain")))
        gain = gains.agg(F.sum("gain")).first()[0]
        release(members)
    release(edges_with_degrees)
    return items.select("item", "label")


def _propagate_labels(
    edges: DataFrame,
    total_weight: Column,
    side: str,
    other: str,
    labels: DataFrame,
    grids: Grids,
) -> DataFrame:
    """Assign each `side` node its highest-gain neighbouring label. Gains sum to the modularity."""
    degree_col = f"{side}_degree"
    label_degrees = labels.groupBy("label").agg(
        F.sum(f"{other}_degree").alias("label_degree")
    )
    neighbour_labels = lookup_join(
        labels.select(other, "label"), label_degrees, ["label"]
    )
    expected_weight = F.col(degree_col) / total_weight * F.col("label_degree")
    label_gains = (
        salted_join(edges, neighbour_labels, [other], "inner", grids)
        .groupBy(side, degree_col, "label", "label_degree")
        .agg(((F.sum("weight") - expected_weight) / total_weight).alias("gain"))
    )
    return materialize(max_row_per_key(label_gains, [side], ["gain", "label"]))
