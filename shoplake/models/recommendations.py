"""Recommend products that are new to a user, based on other users' product-to-product transitions.

The model uses every observed transition between two products, and also clusters the transition graph into communities.
A product's affinity to another (`pull`) is based on the transition probability, and a community's affinity to a member
on that member's share of the community's transitions. A candidate's score is the maximum, over all origins (products or
communities), of affinity times the user's interest in the origin. Products without any affinity fall back to popularity.

The top k is exact without joining each user to every neighbor of their products. Each origin's affinities are scanned
in descending order until they can no longer enter the user's top k (Fagin, Lotem and Naor, 2003). The top k is seeded
with popular products, so from the first iteration on, candidates below the threshold are filtered before any shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.traffic.browsing import build_browsing_edges
from shoplake.functions.measures import sum_columns
from shoplake.functions.nulls import has
from shoplake.functions.times import timestamp_ntz_literal
from shoplake.operators.graph import symmetrize_edges, communities
from shoplake.operators.ordered import (
    RunningAggregate,
    hot_key_slices,
    with_running_aggregates,
)
from shoplake.operators.ranking import top_k_per_group, with_cumulative_sums
from shoplake.operators.skew import skew_join
from shoplake.operators.unions import union_all
from shoplake.schemas import ADD_TO_CART, PURCHASE, VIEW
from shoplake.session import run_jobs_concurrently
from shoplake.sources.scratch import materialize

# Implicit feedback weight of each action.
ACTION_WEIGHTS = {VIEW: 1.0, ADD_TO_CART: 2.0, PURCHASE: 3.0}
# Smoothing term added to a product's total edge weight when normalizing, to downweight rarely seen products.
LINK_PRIOR = 5.0
# Subtracted from every edge weight, because a transition observed only once is mostly noise.
LINK_DISCOUNT = 0.75
# Weight of the target product's popularity (1 / rank), which is added to every transition probability.
POPULARITY_SHARE = 0.3
# Factor by which the scan depth into each origin's ranked affinities grows per iteration.
DEPTH_GROWTH_FACTOR = 4

_ORIGIN_KEYS = ["source", "is_community"]


def product_recommendations(
    events: DataFrame, cutoff: date, k: int = 5, skip_top: int = 10
) -> DataFrame:
    """Return the top `k` unseen products for each user with interactions before `cutoff`.

    The `skip_top` most popular products are excluded, since every user is exposed to them anyway.
    """
    interactions = events.filter(
        has("user_id", "product_id")
        & (F.col("timestamp") < timestamp_ntz_literal(cutoff))
        & F.col("action").isin(list(ACTION_WEIGHTS))
    )
    interests = materialize(_compute_interest_scores(interactions))
    ranks, edges = run_jobs_concurrently(
        events.sparkSession,
        lambda: _popularity_ranks(interests),
        lambda: materialize(_build_undirected_edges(interactions)),
    )
    seen = materialize(skew_join(interests, ranks, "product_id"))
    memberships = communities(edges).withColumnRenamed("node", "product_id")
    affinities = materialize(
        _rank_affinities(edges, memberships, ranks.filter(F.col("rank") > skip_top))
    )
    popular_candidates = _popular_candidate_ranks(
        interests, seen, k, skip_top
    ).withColumn("score", 1 / F.col("rank"))
    top_k = materialize(_best_unknown(popular_candidates, seen, k))
    origins = materialize(
        _with_score_thresholds(
            _compute_origin_interests(interests, memberships),
            top_k,
            k,
            profile=interests,
        )
    )
    recommendations = _refine_top_k(affinities, origins, top_k, seen, k)
    return skew_join(recommendations, ranks, "rank", profile=seen).select(
        "user_id", "place", "product_id", "score"
    )


def _compute_interest_scores(interactions: DataFrame) -> DataFrame:
    weight = F.coalesce(
        *(
            F.when(F.col("action") == action, value)
            for action, value in ACTION_WEIGHTS.items()
        )
    )
    return interactions.groupBy("user_id", "product_id").agg(
        F.log1p(F.sum(weight)).alias("interest")
    )


def _popularity_ranks(interests: DataFrame) -> DataFrame:
    """Assign each product a 1-based `rank` by descending user count, breaking ties by lowest id."""
    user_counts = interests.groupBy("product_id").count()
    ranked, _ = with_cumulative_sums(
        user_counts, [F.desc("count"), "product_id"], rank=F.lit(1)
    )
    return ranked.select("product_id", "rank")


def _build_undirected_edges(interactions: DataFrame) -> DataFrame:
    """Build edges whose `weight` counts the direct transitions between two products in either direction."""
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    pairs = build_browsing_edges(interactions, within="user_id").select(
        *endpoints, "weight"
    )
    return symmetrize_edges(
        pairs.groupBy("source", "target").agg(*sum_columns("weight"))
    )


def _compute_origin_interests(
    interests: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return each user's `interest` per product and per community, the latter being their product count in it."""
    community_counts = (
        skew_join(interests, memberships, "product_id")
        .groupBy("user_id", "community")
        .count()
    )
    origins = interests.select("user_id", "product_id", F.lit(False), "interest").toDF(
        "user_id", *_ORIGIN_KEYS, "interest"
    )
    return origins.union(
        community_counts.select("user_id", "community", F.lit(True), "count")
    )


def _rank_affinities(
    edges: DataFrame, memberships: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Compute the affinity (`pull`) per origin and product `rank`, and its 1-based position within the origin (`depth`)."""
    community_edges = memberships.select(
        "community", F.lit(True), "product_id", "strength"
    )
    all_edges = edges.select(
        "source", F.lit(False).alias("is_community"), "target", "weight"
    ).union(community_edges)
    with_totals = skew_join(
        all_edges,
        all_edges.groupBy(*_ORIGIN_KEYS).agg(F.sum("weight").alias("total")),
        _ORIGIN_KEYS,
    )
    ranked = skew_join(
        with_totals,
        ranks.withColumnRenamed("product_id", "target"),
        "target",
        profile=edges,
    )
    affinity = (F.col("weight") - LINK_DISCOUNT) / (
        F.col("total") + LINK_PRIOR
    ) + POPULARITY_SHARE / F.col("rank")
    scored = ranked.select(*_ORIGIN_KEYS, "rank", (-affinity).alias("weakness"))
    slices = hot_key_slices(
        all_edges, _ORIGIN_KEYS, F.floor(-1000 * F.log(-F.col("weakness")))
    )
    ordered = with_running_aggregates(
        scored,
        _ORIGIN_KEYS,
        ["weakness", "rank"],
        slices,
        depth=RunningAggregate(F.sum, F.lit(1)),
    )
    return ordered.select(
        *_ORIGIN_KEYS, "rank", (-F.col("weakness")).alias("pull"), "depth"
    )


def _refine_top_k(
    affinities: DataFrame,
    active_interests: DataFrame,
    top_k: DataFrame,
    seen: DataFrame,
    k: int,
) -> DataFrame:
    """Refine `top_k` until no unscanned affinity can improve it. Users who have converged skip later iterations."""
    converged, active_seen, depth = [], seen, 0
    while not active_interests.isEmpty():
        prev_depth = depth
        depth = DEPTH_GROWTH_FACTOR * max(depth, k)
        batch = affinities.filter(F.col("depth").between(prev_depth + 1, depth))
        top_k = materialize(
            _best_unknown(
                union_all([top_k, _score_candidates(active_interests, batch)]),
                active_seen,
                k,
            )
        )
        active_interests = materialize(
            _prune_interests(
                active_interests,
                affinities.filter(F.col("depth") == depth + 1),
                top_k,
                k,
            )
        )
        active_users = materialize(active_interests.select("user_id").distinct())
        converged.append(top_k.join(active_users, "user_id", "left_anti"))
        top_k = top_k.join(active_users, "user_id", "left_semi")
        active_seen = skew_join(seen, active_users, "user_id", "left_semi")
    return union_all([*converged, top_k])


def _score_candidates(interests: DataFrame, affinities: DataFrame) -> DataFrame:
    """Score the candidates from each user's origins and keep those that meet the user's threshold."""
    scored = skew_join(interests, affinities, _ORIGIN_KEYS).withColumn(
        "score", F.col("interest") * F.col("pull")
    )
    return scored.filter(_meets_threshold())


def _best_unknown(candidates: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    scored = (
        union_all(
            [
                candidates.select("user_id", "rank", "score"),
                seen.select("user_id", "rank", "interest"),
            ]
        )
        .groupBy("user_id", "rank")
        .agg(F.max("score").alias("score"), F.count("interest").alias("times_known"))
    )
    return top_k_per_group(
        scored.filter(F.col("times_known") == 0),
        "user_id",
        k,
        [F.desc("score"), "rank"],
    )


def _prune_interests(
    interests: DataFrame, next_affinities: DataFrame, top_k: DataFrame, k: int
) -> DataFrame:
    """Keep the interests whose best unscanned candidate meets the user's updated threshold. Thresholds never decrease."""
    candidates = _with_score_thresholds(
        _score_candidates(interests, next_affinities).drop("bar"),
        top_k,
        k,
        profile=interests,
    )
    return candidates.filter(_meets_threshold()).select(*interests.columns)


def _with_score_thresholds(
    df: DataFrame, top_k: DataFrame, k: int, profile: DataFrame
) -> DataFrame:
    """Add each user's score threshold (`bar`): the score of their k-th best candidate."""
    thresholds = top_k.filter(F.col("place") == k).select(
        "user_id", F.col("score").alias("bar")
    )
    return skew_join(df, thresholds, "user_id", "left", profile)


def _meets_threshold() -> Column:
    """Check whether a score could enter the top k. Ties may win, and users with fewer than k candidates have no threshold."""
    return ~has("bar") | (F.col("score") >= F.col("bar"))


def _popular_candidate_ranks(
    interests: DataFrame, seen: DataFrame, k: int, skip_top: int
) -> DataFrame:
    """Return candidate ranks guaranteed to include each user's `k` most popular unseen products.

    Each such product is at most `k` ranks after either `skip_top` or a product the user has seen, and its rank
    is at most `skip_top + k` plus the user's number of seen products.
    """
    seen_counts = interests.groupBy("user_id").count()
    is_near_top = F.col("rank").between(skip_top + 1, skip_top + k + F.col("count"))
    seen_near_top = skew_join(seen, seen_counts, "user_id", profile=interests).filter(
        is_near_top
    )
    start_ranks = seen_near_top.select("user_id", "rank").union(
        seen_counts.select("user_id", F.lit(skip_top))
    )
    return start_ranks.select(
        "user_id",
        F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + k)).alias("rank"),
    )
