"""Graph algorithms implemented as joins and aggregations over an edge table with `source` and `target` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.measures import sum_if, sum_columns
from shoplake.operators.skew import SALTS_PER_TASK, find_hot_keys, skew_join
from shoplake.session import (
    cached,
    shuffle_partitions,
    run_jobs_concurrently,
    estimate_task_count,
)
from shoplake.sources.scratch import checkpoint, materialize_with_metrics, materialize

# Approximate number of edges per salt bucket when spreading a node's outgoing edges across tasks.
LINKS_PER_LANE = 20_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving its other columns."""
    reversed_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_columns = edges.drop("source", "target").columns
    return edges.select(
        F.inline(F.array(F.struct("source", "target"), reversed_edge)), *other_columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` connected to another. A component is identified by one of its members.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the neighbor with the
    lowest hash, and the process repeats on the contracted graph. The graph shrinks by a constant fraction each time,
    so even a long chain takes a logarithmic number of iterations. On alternate iterations a node may not choose
    itself, which merges all the leaves of a star at once. Edges are never collected to the driver.
    """
    remaining = _materialize_simple_edges(
        symmetrize_edges(edges.select("source", "target"))
    )
    contractions = []
    while not contractions or not remaining.isEmpty():
        contractions.append(
            materialize(_min_hash_neighbors(remaining, turn=len(contractions)))
        )
        remaining = _materialize_simple_edges(
            _contract_edges(remaining, contractions[-1])
        )

    components = contractions.pop()
    for assignments in reversed(contractions):
        component_mapping = components.select(
            F.col("node").alias("component"), F.col("component").alias("merged")
        )
        merged = skew_join(assignments, component_mapping, "component", "left")
        components = materialize(
            merged.select("node", F.coalesce("merged", "component").alias("component"))
        )
    return components


def communities(
    edges: DataFrame, passes: int = 6, resolution: float = 2.0
) -> DataFrame:
    """Return each `node` with its `strength` (weighted degree) and `community`, given symmetric edges with a `weight`.

    Uses modularity-based label propagation (Barber and Clark, 2009): in each iteration, half of the nodes join the
    community whose edge weight to them most exceeds `resolution` times the weight expected from its volume.

    An iteration shuffles those nodes' edges twice: by target to look up candidate communities, then by node to aggregate.
    Hub nodes are salted to avoid skew.
    """
    strengths = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    nodes, metrics = materialize_with_metrics(
        strengths.withColumn("community", F.col("node")), total=F.sum("strength")
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("offer") == F.col("community"), F.col("strength")
    ).otherwise(0)
    gain = F.col("weight") - resolution * F.col(
        "strength"
    ) * volume_without_node / F.lit(metrics["total"])
    outgoing = edges.select(F.col("source").alias("node"), "target", "weight")
    is_hub = find_hot_keys(outgoing, "node")
    num_hub_salts = SALTS_PER_TASK * shuffle_partitions(edges.sparkSession)
    num_salts = (
        F.lit(1) if is_hub is None else F.when(is_hub, num_hub_salts).otherwise(1)
    )
    for iteration in range(passes):
        is_active = F.pmod(F.xxhash64("node"), F.lit(2)) == iteration % 2
        candidates = skew_join(
            outgoing.filter(is_active), _candidate_communities(nodes), "target"
        )
        salted_candidates = candidates.withColumn(
            "lane", F.pmod(F.hash("offer"), num_salts)
        ).repartition("node", "lane")
        salted_nodes = nodes.filter(is_active).withColumn(
            "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = salted_candidates.join(salted_nodes, ["node", "lane"])
        candidate_weights = joined.groupBy(
            *salted_nodes.columns, "offer", "volume"
        ).agg(*sum_columns("weight"))
        best = candidate_weights.groupBy("node").agg(
            F.max(F.struct(gain, "offer")).alias("best")
        )
        reassigned = nodes.join(best, "node", "left").withColumn(
            "community", F.coalesce("best.offer", "community")
        )
        nodes = materialize(reassigned.drop("best"))
    return nodes


def ancestors(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the distinct (`node_col`, `ancestor`) pairs of a hierarchy. Every node is its own ancestor.

    Supports arbitrary depth and cycles. Each iteration doubles the path length covered.
    """
    self_path = F.struct(F.col(node_col).alias("ancestor"), F.lit(0).alias("steps"))
    parent_path = F.struct(F.col(parent_col).alias("ancestor"), F.lit(1).alias("steps"))
    paths = nodes.select(node_col, F.inline(F.array(self_path, parent_path))).filter(
        F.col("ancestor").isNotNull()
    )
    covered_depth = max_depth = 1
    while max_depth == covered_depth:
        frontier = paths.filter(F.col("steps") == covered_depth).select(
            node_col, F.col("ancestor").alias("via")
        )
        extensions = paths.select(
            F.col(node_col).alias("via"),
            "ancestor",
            (F.col("steps") + covered_depth).alias("steps"),
        )
        extended = paths.unionByName(skew_join(frontier, extensions, "via").drop("via"))
        shortest_paths = extended.groupBy(node_col, "ancestor").agg(
            F.min("steps").alias("steps")
        )
        paths, metrics = materialize_with_metrics(
            shortest_paths, longest=F.max("steps")
        )
        covered_depth = 2 * covered_depth
        max_depth = metrics["longest"]
    return paths.drop("steps")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return `node`, `in_weight` and `score` after `iterations` rounds of PageRank over edges with a `weight`.

    Scores start uniform and always sum to 1: the score of dangling nodes is redistributed evenly across all nodes.
    """
    edges = materialize(edges)
    nodes = materialize(_compute_node_degrees(edges))
    num_nodes = max(nodes.count(), 1)
    scores = nodes.select("node", "out_links", F.lit(1 / num_nodes).alias("score"))
    with cached(_salted_edge_shares(edges, nodes)) as edge_shares:
        for _ in range(iterations):
            received, dangling_mass = _propagate_scores(scores, edge_shares)
            scores = received.withColumn(
                "score",
                (1 - damping) / num_nodes
                + damping * (F.col("score") + dangling_mass / num_nodes),
            )
    return nodes.select("node", "in_weight").join(scores.drop("out_links"), "node")


def _materialize_simple_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(F.col("source") != F.col("target")).distinct())


def _min_hash_neighbors(edges: DataFrame, turn: int) -> DataFrame:
    candidates = F.col("target") if turn % 2 else F.explode(F.array("source", "target"))
    neighborhood = edges.select(F.col("source").alias("node"), candidates.alias("near"))
    return neighborhood.groupBy("node").agg(
        F.min_by("near", F.xxhash64(F.lit(turn), "near")).alias("component")
    )


def _contract_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    contracted = edges
    for endpoint in ("source", "target"):
        joined = skew_join(
            contracted,
            assignments.withColumnRenamed("node", endpoint),
            endpoint,
            profile=edges,
        )
        contracted = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return contracted


def _candidate_communities(nodes: DataFrame) -> DataFrame:
    """Return each node as `target`, with its community as `offer` and that community's total strength as `volume`."""
    volumes = nodes.groupBy("community").agg(F.sum("strength").alias("volume"))
    with_volumes = skew_join(nodes, volumes, "community")
    return materialize(
        with_volumes.select(
            F.col("node").alias("target"), F.col("community").alias("offer"), "volume"
        )
    )


def _compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Compute each node's total incoming and outgoing edge weight, and its out-degree (`out_links`)."""
    outgoing = edges.select(
        F.col("source").alias("node"), F.col("weight").alias("out_weight")
    )
    incoming = edges.select(
        F.col("target").alias("node"), F.col("weight").alias("in_weight")
    )
    return (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("out_weight").alias("out_weight"),
            F.coalesce(F.sum("in_weight"), F.lit(0)).alias("in_weight"),
            F.count("out_weight").alias("out_links"),
        )
    )


def _max_salt() -> Column:
    return F.floor(F.col("out_links") / LINKS_PER_LANE)


def _salted_edge_shares(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each edge's `share` of its source's score, salted and partitioned once so iterations don't shuffle edges.

    Each edge carries its target's `out_links`, which avoids joining the scores back to the nodes. Every node also
    gets a self-loop with a zero share, so that nodes without incoming edges stay in the scores.
    """
    sources = nodes.select(
        F.col("node").alias("source"), (_max_salt() + 1).alias("lanes"), "out_weight"
    )
    targets = nodes.select(F.col("node").alias("target"), "out_links")
    edge_shares = skew_join(
        skew_join(edges, sources, "source"), targets, "target", profile=edges
    ).select(
        F.col("source").alias("node"),
        F.pmod(F.xxhash64("target"), F.col("lanes")).alias("lane"),
        "target",
        "out_links",
        (F.col("weight") / F.col("out_weight")).alias("share"),
    )
    self_loops = nodes.select("node", F.lit(0), "node", "out_links", F.lit(0.0))
    return edge_shares.union(self_loops).repartition(
        estimate_task_count(edges), "node", "lane"
    )


def _propagate_scores(
    scores: DataFrame, edge_shares: DataFrame
) -> tuple[DataFrame, float]:
    """Return the `score` each node receives over its incoming edges, and the total score of dangling nodes."""
    salted_scores = scores.select(
        "node", "score", F.explode(F.sequence(F.lit(0), _max_salt())).alias("lane")
    )
    received = (
        edge_shares.join(salted_scores.hint("shuffle_hash"), ["node", "lane"])
        .groupBy(F.col("target").alias("node"), "out_links")
        .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
    )
    dangling_mass = scores.agg(
        sum_if(F.col("out_links") == 0, F.col("score"), "double")
    )
    return run_jobs_concurrently(
        scores.sparkSession,
        lambda: checkpoint(received),
        lambda: dangling_mass.first()[0],
    )
