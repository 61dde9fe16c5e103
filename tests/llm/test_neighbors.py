"""Tests for vantage-point tree nearest-neighbor search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import neighbors
from shoplake.session import create_local_dataframe
from tests.llm import brute_force


def table(spark, rows):
    vectors = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    )
    return vectors.withColumns(
        dict.fromkeys(("vector", "shard", "rank", "score"), F.lit("clash"))
    )


def collect_ranked_neighbors(df):
    neighbors_by_query = {}
    for row in sorted(df.collect()):
        neighbors_by_query.setdefault(row.query_id, []).append(row.vec_id)
    return neighbors_by_query


@pytest.mark.parametrize("dimensions", [3, 64])
def test_search_is_exact_without_relaxation_and_reaches_90_percent_recall_by_default(
    spark, dimensions
):
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(3000, dimensions)) * rng.uniform(0.5, 1.5, size=(3000, 1))
    points[::3] = points[0]
    points[1] *= 100
    vectors = dict(enumerate(points.tolist()))
    embeddings = table(spark, vectors.items())
    index = neighbors.build_index(embeddings, 1000 * dimensions, leaf_size=32)
    queries = embeddings.filter("vec_id % 20 = 0")
    exact = neighbors.search(index, queries, 20, relaxation=1, query_block=60)
    assert collect_ranked_neighbors(exact) == brute_force.nearest_neighbors(
        vectors, list(range(0, 3000, 20)), 20
    )
    assert neighbors.recall(neighbors.search(index, queries, 20), exact) >= 0.9
    assert (
        neighbors.recall(neighbors.search(index, queries, 20, relaxation=1e6), exact)
        < 1
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_rows = enumerate(
        [None, [], [0, 0], [1, None], [1, float("nan")], [float("-inf"), 1]], start=10
    )
    valid_rows = [
        (1, [1, 0]),
        (3, [2, 1]),
        (2, [2, -1]),
        (4, [-1, 0]),
        (4, [-1, 0]),
        (4, [-5, 0]),
        (5, [1, 1, 1]),
    ]
    embeddings = table(spark, [*invalid_rows, *valid_rows, (None, [9, 9])])
    actual = neighbors.search(
        neighbors.build_index(embeddings, leaf_size=2), embeddings, 20
    )
    assert collect_ranked_neighbors(actual) == {
        1: [2, 3, 4],
        2: [3, 1, 4],
        3: [2, 1, 4],
        4: [1, 2, 3],
    }


def test_empty_index_returns_no_rows(spark):
    index = neighbors.build_index(table(spark, []))
    assert all(
        neighbors.search(index, table(spark, queries), 5).isEmpty()
        for queries in ([], [(1, [1])])
    )
