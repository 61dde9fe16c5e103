"""Solve an absorbing Markov chain exactly from its sparse transition table.

States are eliminated iteratively, lowest degree first, replacing every path through them with a direct transition.
Back substitution then yields only the fundamental matrix entries that correspond to a transition (Takahashi,
Fagan and Chen, 1973), so no dense matrix is ever built. Non-adjacent states are eliminated in the same iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.measures import sum_columns
from shoplake.operators.graph import symmetrize_edges
from shoplake.operators.skew import skew_join
from shoplake.sources.scratch import materialize


def expected_visits(transitions: DataFrame) -> DataFrame:
    """For each transition from `source` to `target`, return the expected `visits` to `source` starting from `target`.

    `transitions` has one row per pair, with its probability in `chance`. Every state needs a self-loop and a path to
    absorption. To request any other pair, add it with probability 0. The result may include pairs that weren't requested.
    """
    transitions = materialize(transitions)
    eliminations = []
    while not transitions.isEmpty():
        pivots = materialize(_select_pivot_states(transitions))
        eliminations.append((pivots, _paths_through_pivots(transitions, pivots)))
        transitions = materialize(_eliminate_states(transitions, *eliminations[-1]))
    visits = transitions.withColumnRenamed("chance", "visits")
    for pivots, paths in reversed(eliminations):
        visits = materialize(_back_substitute(visits, pivots, paths))
    return visits


def _select_pivot_states(transitions: DataFrame) -> DataFrame:
    """Select each state (`via`) of lowest degree in its neighborhood, with its expected visits per arrival (`stays`)."""
    edges = symmetrize_edges(transitions)
    sort_key = F.struct(
        F.count("*"), F.xxhash64("target"), F.col("target").alias("state")
    )
    neighbors = skew_join(
        edges, edges.groupBy("target").agg(sort_key.alias("order")), "target"
    )
    self_loop_prob = F.max(F.when(F.col("source") == F.col("target"), F.col("chance")))
    minima = neighbors.groupBy("source").agg(
        F.min("order")["state"].alias("via"), (1 / (1 - self_loop_prob)).alias("stays")
    )
    return minima.filter(F.col("source") == F.col("via")).drop("source")


def _paths_through_pivots(transitions: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return two-hop paths from `source` through a pivot to `target`, with the probabilities to `enter` and `leave` it."""
    non_loops = transitions.filter(F.col("source") != F.col("target"))
    incoming = non_loops.select(
        "source", F.col("target").alias("via"), F.col("chance").alias("enter")
    )
    outgoing = non_loops.select(
        F.col("source").alias("via"), "target", F.col("chance").alias("leave")
    )
    return skew_join(incoming, pivots, "via").join(outgoing, "via")


def _eliminate_states(
    transitions: DataFrame, pivots: DataFrame, paths: DataFrame
) -> DataFrame:
    remaining = transitions
    for endpoint in ("source", "target"):
        remaining = skew_join(
            remaining,
            pivots.select(F.col("via").alias(endpoint)),
            endpoint,
            "left_anti",
            profile=transitions,
        )
    shortcuts = paths.select(
        "source",
        "target",
        (F.col("enter") * F.col("stays") * F.col("leave")).alias("chance"),
    )
    return (
        remaining.unionByName(shortcuts)
        .groupBy("source", "target")
        .agg(*sum_columns("chance"))
    )


def _back_substitute(
    visits: DataFrame, pivots: DataFrame, paths: DataFrame
) -> DataFrame:
    def make_term(source: str, target: str, factor: Column) -> Column:
        weighted_visits = (factor * F.col("visits")).alias("visits")
        return F.struct(
            F.col(source).alias("source"),
            F.col(target).alias("target"),
            weighted_visits,
        )

    enter = F.col("enter") * F.col("stays")
    leave = F.col("leave") * F.col("stays")
    terms = F.array(
        make_term("source", "via", leave),
        make_term("via", "target", enter),
        make_term("via", "via", enter * leave),
    )
    contributions = skew_join(paths, visits, ["source", "target"]).select(
        F.inline(terms)
    )
    pivot_visits = (
        contributions.union(pivots.select("via", "via", "stays"))
        .groupBy("source", "target")
        .agg(*sum_columns("visits"))
    )
    return visits.unionByName(pivot_visits)
