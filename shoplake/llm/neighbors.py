"""Maximum inner product search using per-shard vantage-point trees (Yianilos, 1993).

The inner product is not a metric, so each tree's vectors are divided by their maximum norm and augmented with one
coordinate that gives them unit norm. The largest inner product with a query then corresponds to the smallest Euclidean
distance from the normalized query (Bachrach et al., 2014), and the triangle inequality applies. One very large norm
would collapse the other vectors to a point, so a shard has one tree per `band` of similar norms, or a single tree if
the vectors are normalized.

Trees use an implicit layout without pointers. A subtree is a range of `slot`s: its vantage point, then the half of the
remaining points within the vantage point's `radius`, then the half outside it. Identical vectors share a slot, so they
are retrieved together. The index is therefore a plain table that can be persisted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.ranking import top_k_per_group
from shoplake.sources.scratch import materialize

# Approximate number of index vector components and of queries per task.
SHARD_COMPONENTS = 1 << 20
QUERY_BLOCK = 1024
LEAF_SIZE = 128
BANDS_PER_DOUBLING = 4
RELAXATION = 2.0

# Distances are derived from inner products, so they lose half of their significant digits near zero.
_ROUNDING_TOLERANCE = 1e-6
_INDEX_SCHEMA = (
    "shard int, band long, slot long, vec_id long, vector array<double>, radius double"
)


def build_index(
    vectors: DataFrame,
    shard_components: int = SHARD_COMPONENTS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Build an index over `vec_id` and `embedding`, sharded by id so that identical vectors are evenly distributed.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or non-finite component.
    Duplicates by id and dimension resolve to the lexicographically greatest vector. Other columns are ignored.
    """
    if leaf_size < 2:
        raise ValueError("A leaf must hold at least two vectors")
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = math.ceil(
        (valid_vectors.agg(F.sum(F.size("vector"))).first()[0] or 1) / shard_components
    )
    sharded = valid_vectors.withColumn("shard", _hash_partition_id(num_shards)).groupBy(
        "shard", F.size("vector")
    )
    return materialize(
        sharded.applyInArrow(
            lambda shard: _build_trees(_deduplicate_by_vec_id(shard), leaf_size),
            _INDEX_SCHEMA,
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the `k` largest inner products found for each query.

    A subtree is pruned when `relaxation` times its distance lower bound exceeds the current k-th best distance: 1 is
    exact, and higher values are faster. Ties go to the smaller id. Vectors with the query's own id or a different
    dimension are excluded. `queries` has the same format as the input to `build_index`. If either input is empty, so
    is the result.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("The relaxation and k must be at least 1")
    valid_queries = _filter_valid_vectors(queries)
    n_blocks = max(1, math.ceil(valid_queries.count() / query_block))
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    trees = index.withColumn("block", _explode_partition_ids(n_blocks))
    probes = valid_queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    keys = "shard", "block", F.size("vector")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _build_hits_table(
                np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            )
        return pa.concat_tables(
            _TreeSearch(tree, block, k, relaxation).run()
            for tree in _split_by_band(shard)
        )

    cogrouped = trees.groupBy(*keys).cogroup(probes.groupBy(*keys))
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    top_k = top_k_per_group(candidates, "query_id", k, [F.desc("score"), "vec_id"])
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours in `retrieved`, or 1 if `exact` is empty. Use it to tune `relaxation`."""
    hits = exact.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.where(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _deduplicate_by_vec_id(table: pa.Table) -> pa.Table:
    ids, first_indices = np.unique(table["vec_id"], return_index=True)
    if len(ids) == len(table):
        return table.take(first_indices)
    sorted_desc = table.take(np.lexsort(-_to_matrix(table).T[::-1]))
    return sorted_desc.take(np.unique(sorted_desc["vec_id"], return_index=True)[1])


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _build_trees(shard: pa.Table, leaf_size: int) -> pa.Table:
    bands = np.rint(
        np.log2(np.linalg.norm(_to_matrix(shard), axis=1)) * BANDS_PER_DOUBLING
    ).astype(np.int64)
    return pa.concat_tables(
        _build_tree(band, leaf_size)
        for band in _split_by_band(shard.append_column("band", [bands]))
    )


def _split_by_band(shard: pa.Table) -> list[pa.Table]:
    bands = shard["band"].to_numpy()
    return [shard.filter(bands == band) for band in np.unique(bands)]


def _build_tree(table: pa.Table, leaf_size: int) -> pa.Table:
    unique_vectors, row_to_point = np.unique(
        _to_matrix(table), axis=0, return_inverse=True
    )
    norms = np.linalg.norm(unique_vectors, axis=1)
    points = np.column_stack(
        (unique_vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2))
    )
    order = np.arange(len(points))
    radii = np.full(len(points), np.nan)
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start > leaf_size:
            # Use the last point: it is farthest from the parent's vantage point, and outliers give the best splits.
            vantage = order[end - 1]
            others = order[start : end - 1]
            distances = np.linalg.norm(points[others] - points[vantage], axis=1)
            distance_order = np.argsort(distances, kind="stable")
            middle = _split_index(start, end)
            order[start:end] = np.append(vantage, others[distance_order])
            radii[start] = distances[distance_order[middle - start - 1]]
            stack += [(start + 1, middle), (middle, end)]
    slots = np.argsort(order)[row_to_point]
    return table.append_column("slot", [slots]).append_column(
        "radius", pa.array(radii[slots], from_pandas=True)
    )


def _prune_duplicate_vectors(tree: pa.Table, k: int) -> pa.Table:
    """Sort a tree by slot and keep the `k + 1` smallest ids per slot.

    Identical vectors always tie, so only `k` ids are needed, plus one in case the query's own id is among them.
    """
    tree = tree.sort_by([("slot", "ascending"), ("vec_id", "ascending")])
    slots = tree["slot"].to_numpy()
    return tree.filter(np.arange(len(slots)) - np.searchsorted(slots, slots) <= k)


def _build_hits_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


class _TreeSearch:
    """Vectorized search of one tree for a block of queries, tracking the top `k` results of each."""

    def __init__(self, tree: pa.Table, block: pa.Table, k: int, relaxation: float):
        block = _deduplicate_by_vec_id(block)
        tree = _prune_duplicate_vectors(tree, k)
        self._ids = tree["vec_id"].to_numpy()
        self._vectors = _to_matrix(tree)
        self._first_rows = np.flatnonzero(np.diff(tree["slot"], prepend=-1, append=-1))
        self._radii = tree["radius"].to_numpy()[self._first_rows[:-1]]
        self._query_ids = block["vec_id"].to_numpy()
        self._queries = _to_matrix(block)
        self._scales = (
            np.linalg.norm(self._queries, axis=1)
            * np.linalg.norm(self._vectors, axis=1).max()
        )
        self._relaxation = relaxation
        self._best_scores = np.full((len(block), k), -np.inf)
        self._best_ids = np.zeros((len(block), k), np.int64)

    def run(self) -> pa.Table:
        """Descend to each query's leaf to get an initial pruning distance, then backtrack through the other subtrees."""
        deferred = []
        self._descend(0, len(self._radii), np.arange(len(self._queries)), deferred)
        for subtree in reversed(deferred):
            self._explore(*subtree)
        queries, ranks = np.nonzero(self._best_scores > -np.inf)
        return _build_hits_table(
            self._query_ids[queries],
            self._best_ids[queries, ranks],
            self._best_scores[queries, ranks],
        )

    def _descend(
        self, start: int, end: int, active: np.ndarray, deferred: list
    ) -> None:
        for child_start, child_end, child_bounds, in_child in self._visit(
            start, end, active
        ):
            deferred.append(
                (child_start, child_end, active[~in_child], child_bounds[~in_child])
            )
            self._descend(child_start, child_end, active[in_child], deferred)

    def _explore(
        self, start: int, end: int, active: np.ndarray, bounds: np.ndarray
    ) -> None:
        in_range = (bounds - _ROUNDING_TOLERANCE) * self._relaxation <= self._distances(
            active, self._best_scores[active, -1]
        )
        active = active[in_range]
        bounds = bounds[in_range]
        for child_start, child_end, child_bounds, _ in self._visit(start, end, active):
            self._explore(
                child_start, child_end, active, np.maximum(bounds, child_bounds)
            )

    def _visit(self, start: int, end: int, active: np.ndarray) -> list[tuple]:
        """Score a leaf or vantage point. Return each child's range, distance lower bounds and mask of queries inside it."""
        if not len(active):
            return []
        if np.isnan(self._radii[start]):
            self._offer(start, end, active)
            return []
        margins = (
            self._distances(active, self._offer(start, start + 1, active)[:, 0])
            - self._radii[start]
        )
        middle = _split_index(start, end)
        return [
            (start + 1, middle, margins, margins <= 0),
            (middle, end, -margins, margins > 0),
        ]

    def _distances(self, active: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * scores / self._scales[active]))

    def _offer(self, start: int, end: int, active: np.ndarray) -> np.ndarray:
        start, end = self._first_rows[[start, end]]
        # Unlike a matrix product, einsum sums every pair in the same order, so identical vectors tie exactly.
        scores = np.einsum("qd,vd->qv", self._queries[active], self._vectors[start:end])
        ids = self._ids[start:end]
        masked_scores = np.where(self._query_ids[active, None] == ids, -np.inf, scores)
        can_improve = masked_scores.max(axis=1) >= self._best_scores[active, -1]
        rows = active[can_improve]
        all_scores = np.hstack((self._best_scores[rows], masked_scores[can_improve]))
        all_ids = np.hstack(
            (self._best_ids[rows], np.broadcast_to(ids, (len(rows), len(ids))))
        )
        top_k = np.lexsort((all_ids, -all_scores))[:, : self._best_ids.shape[1]]
        self._best_scores[rows] = np.take_along_axis(all_scores, top_k, axis=1)
        self._best_ids[rows] = np.take_along_axis(all_ids, top_k, axis=1)
        return scores
