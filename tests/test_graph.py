"""Tests for graph algorithms and the set similarity join against brute-force results."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shoplake.analytics.traffic.browsing import product_browse_rank
from shoplake.operators import graph, pairs
from shoplake.operators.pairs import OverlapRule, overlapping_pairs
from shoplake.session import create_local_dataframe
from tests.support import at, to_multiset, collect_by_key, make_raw_table


@pytest.mark.usefixtures("large_scale")
def test_communities_match_brute_force_when_hub_node_spans_partitions(spark):
    rng = random.Random(3)
    undirected_edges = {(0, node) for node in range(1, 40)} | {
        tuple(sorted(rng.sample(range(40), 2))) for _ in range(60)
    }
    edges = [
        (*endpoints, 1 + sum(edge) % 3)
        for edge in undirected_edges
        for endpoints in (edge, edge[::-1])
    ]
    hash_parities = collect_by_key(
        spark.range(40).withColumn("half", F.pmod(F.xxhash64("id"), F.lit(2))),
        "id",
        "half",
    )
    weighted_degrees = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in hash_parities
    }
    expected = {node: node for node in hash_parities}
    for iteration in range(3):
        volumes, label_weights = Counter(), defaultdict(Counter)
        for source, target, weight in edges:
            volumes[expected[source]] += weight
            label_weights[source][expected[target]] += weight
        for node in (
            node for node, parity in hash_parities.items() if parity == iteration % 2
        ):
            volumes_without_node = volumes - Counter(
                {expected[node]: weighted_degrees[node]}
            )
            expected[node] = max(
                (
                    weight
                    - 2.0
                    * weighted_degrees[node]
                    * volumes_without_node[label]
                    / volumes.total(),
                    label,
                )
                for label, weight in label_weights[node].items()
            )[1]
    actual = graph.communities(
        create_local_dataframe(
            spark, edges, "source bigint, target bigint, weight bigint"
        ),
        passes=3,
    )
    assert collect_by_key(actual, "node", "community") == expected


def test_connected_components_handles_chain_star_and_cycle_without_collecting(
    spark, monkeypatch
):
    chain = list(itertools.pairwise(range(40)))
    star = [(100, leaf) for leaf in range(101, 160)]
    special_cases = [
        (200, 201),
        (201, 202),
        (202, 200),
        (201, 200),
        (200, 201),
        (300, 300),
        (400, None),
    ]
    edges = create_local_dataframe(
        spark, chain + star + special_cases, "source bigint, target bigint"
    )
    with monkeypatch.context() as patch:
        for method in ("collect", "toArrow", "toLocalIterator"):
            patch.setattr(type(edges), method, None)
        components = graph.connected_components(edges)
    members = defaultdict(set)
    for node, component in collect_by_key(components, "node", "component").items():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(40)),
        set(range(100, 160)),
        {200, 201, 202},
    ]


def test_ancestors_traverses_deep_chains_and_terminates_on_cycles(spark):
    parents = {n: n - 1 for n in range(1, 20)} | {
        0: None,
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        40: 40,
    }
    expected = Counter()
    for node in parents:
        ancestor = node
        while ancestor is not None and (node, ancestor) not in expected:
            expected[node, ancestor] = 1
            ancestor = parents[ancestor]
    nodes = create_local_dataframe(spark, parents.items(), "node bigint, parent bigint")
    assert to_multiset(graph.ancestors(nodes, "node", "parent")) == expected


def test_browse_rank_matches_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_LANE", 3)
    rng = random.Random(2)
    views = [
        (f"s{rng.randrange(12)}", at(minutes=rng.randrange(200)), rng.randrange(15))
        for _ in range(150)
    ]
    views += views[:20] + [
        ("source", at(), 90),
        ("source", at(), 91),
        ("alone", at(), 92),
    ]
    rows = [
        {"session_id": s, "timestamp": t, "product_id": p, "action": "view"}
        for s, t, p in views
    ]
    invalid_overrides = [
        {"action": "View", "product_id": 93},
        {"timestamp": None},
        {"product_id": None},
    ]
    rows += [rows[0] | override for override in invalid_overrides]

    weights = Counter(
        (a[2], b[2])
        for a, b in itertools.pairwise(sorted(views))
        if a[0] == b[0] and a[2] != b[2]
    )
    nodes = {node for edge in weights for node in edge}
    out_weights, in_weights = (
        Counter(edge[endpoint] for edge in weights.elements()) for endpoint in (0, 1)
    )
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        base_score = (
            0.15 + 0.85 * sum(scores[node] for node in nodes - out_weights.keys())
        ) / len(nodes)
        scores = {
            node: base_score
            + 0.85
            * sum(
                scores[a] * w / out_weights[a]
                for (a, b), w in weights.items()
                if b == node
            )
            for node in nodes
        }

    ranked = product_browse_rank(make_raw_table(spark, "clickstream", rows))
    assert collect_by_key(ranked, "product_id", "score") == pytest.approx(
        scores, rel=1e-10
    )
    assert collect_by_key(ranked, "product_id", "in_weight") == {
        node: in_weights[node] for node in nodes
    }


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize(
    "rule",
    [
        OverlapRule(),
        OverlapRule(min_shared=3),
        OverlapRule(min_similarity=Fraction(3, 10), min_size=5),
        OverlapRule(min_shared=2, min_similarity=Fraction(1, 2)),
    ],
)
def test_overlapping_pairs_match_brute_force(spark, monkeypatch, rule):
    monkeypatch.setattr(pairs, "ITEMS_PER_TILE", 7)
    monkeypatch.setattr(pairs, "GROUPS_PER_LANE", 2)
    rng = random.Random(3)
    zipf_weights = [1 / rank for rank in range(1, 61)]
    sets = {
        item: set(rng.choices(range(60), zipf_weights, k=rng.randint(1, 20)))
        for item in range(70)
    }
    sets |= {70: set(range(60)), 71: set(range(18))}
    expected = Counter(
        (a, b, len(sets[a]), len(sets[b]), intersection_size)
        for a, b in itertools.combinations(sets, 2)
        if (intersection_size := len(sets[a] & sets[b])) >= rule.min_shared
        and Fraction(intersection_size, len(sets[a] | sets[b])) >= rule.min_similarity
        and min(len(sets[a]), len(sets[b])) >= rule.min_size
    )
    memberships = create_local_dataframe(
        spark,
        [(item, group) for item in sets for group in sets[item]],
        "item int, owner int",
    )
    assert (
        expected
        and to_multiset(overlapping_pairs(memberships, "item", "owner", rule))
        == expected
    )


def test_overlapping_pairs_avoids_self_join_of_group_containing_all_items(spark):
    # Self-joining the group that contains every item would take five billion comparisons.
    items = spark.range(100_000)
    memberships = items.withColumn(
        "owner", F.explode(F.array(F.lit(-1), F.floor(F.col("id") / 2)))
    )
    actual = overlapping_pairs(memberships, "id", "owner", OverlapRule(min_shared=2))
    assert to_multiset(
        actual.groupBy(F.col("item_b") - F.col("item_a"), "shared").count()
    ) == {(1, 2, 50_000): 1}


def test_overlapping_pairs_applies_similarity_threshold_when_three_users_view_all_products(
    spark,
):
    # Products with 8 viewers need 4 in common, which only adjacent products have. Product 0 has 5 viewers,
    # so the 3 users who view every product are enough to meet the threshold.
    product_id = F.col("id")
    exclusive_viewers = F.when(product_id == 0, F.array(product_id)).otherwise(
        F.sequence(4 * product_id, 4 * product_id + 3)
    )
    viewers = F.concat(
        F.lit([-1, -2, -3]), F.array(-10 - F.floor(product_id / 2)), exclusive_viewers
    )
    memberships = spark.range(100_000).withColumn("owner", F.explode(viewers))
    actual = overlapping_pairs(
        memberships,
        "id",
        "owner",
        OverlapRule(min_similarity=Fraction(3, 10), min_size=5),
    )
    pair_counts = actual.groupBy(F.col("item_a") == 0, "shared").count()
    assert set(to_multiset(pair_counts)) == {
        (False, 4, 49_999),
        (True, 4, 1),
        (True, 3, 99_998),
    }
