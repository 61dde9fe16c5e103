"""Packing of documents into training sequences of several allowed lengths, using variable-sized bin packing.

A document is split only if it exceeds the largest capacity. Pieces are hash-partitioned into groups of bounded size,
and each group is packed independently by best-fit decreasing (after Friesen and Langston, 1986):

1. Place each piece in the open sequence where it leaves the least free space, regardless of that sequence's capacity.
2. If none has room, open a sequence with the lowest cost per token, counting only the tokens still available to fill it.
3. Finally, shrink every sequence to the cheapest capacity that holds its contents.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096, 8192)
# Best fit wastes about one sequence per group, so larger groups have negligible benefit.
PIECES_PER_GROUP = 25_000
# Rows with the same id and length are distributed in chunks, sized so that this many fill a group.
CHUNKS_PER_GROUP = 25

_PLACEMENTS_SCHEMA = "doc_id long, piece int, token_start long, n_tokens int, sequence_id long, capacity int, offset int"


def training_costs(
    capacities: Sequence[int] = CAPACITIES,
    overhead: int = 128,
    crossover_length: int = 32_768,
) -> dict:
    """Return the cost of a sequence of each capacity, in tokens: a fixed `overhead` plus its tokens plus attention.

    Attention cost is quadratic in the sequence length, and equals the linear cost at `crossover_length`.
    """
    return {
        capacity: overhead + capacity + capacity**2 / crossover_length
        for capacity in capacities
    }


def pack_sequences(
    docs: DataFrame,
    n_tokens: Column,
    costs: Mapping[int, float] | None = None,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token range and placement.

    The columns are `doc_id`, `piece`, `token_start`, `n_tokens`, `sequence_id`, `capacity` and `offset`. `costs` maps
    each allowed capacity to its cost and defaults to `training_costs()`. All rows are packed, including those with null
    or duplicate ids. A null, zero or negative token count produces one empty, unassigned piece. Ties go to the smaller
    id, so the result doesn't depend on partitioning. Other columns are ignored, and empty input returns no rows.
    """
    costs = dict(sorted((training_costs() if costs is None else costs).items()))
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one length must be permitted, and all must be positive"
        )
    num_groups = max(1, math.ceil(docs.count() / pieces_per_group))
    sizes = docs.select(
        F.col("doc_id").cast("long"),
        F.greatest(n_tokens.cast("long"), F.lit(0)).alias("total"),
    )
    pieces = _split_into_pieces(
        _salt_duplicate_rows(sizes, math.ceil(pieces_per_group / CHUNKS_PER_GROUP)),
        max(costs),
    )
    partitioned = pieces.withColumn(
        "group", F.pmod(F.xxhash64("draw", "piece"), F.lit(num_groups))
    ).drop("draw")
    return partitioned.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, costs), _PLACEMENTS_SCHEMA
    )


def assemble_sequences(
    placements: DataFrame, encoded: DataFrame, padding_id: int
) -> DataFrame:
    """Build one row per sequence with `sequence_id`, the padded `token_ids` and the start `offsets` of its pieces.

    `encoded` must have one row of `token_ids` per `doc_id`, matching the token counts passed to `pack_sequences`.
    """
    joined = placements.filter(F.isnotnull("sequence_id")).join(
        encoded.select("doc_id", "token_ids"), "doc_id"
    )
    piece = F.struct(
        "offset",
        F.slice("token_ids", F.col("token_start") + 1, F.col("n_tokens")).alias("ids"),
    )
    sequences = joined.groupBy("sequence_id", "capacity").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    ids = F.flatten("pieces.ids")
    padded = F.concat(
        ids, F.array_repeat(F.lit(padding_id), F.col("capacity") - F.size(ids))
    )
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _salt_duplicate_rows(sizes: DataFrame, max_copies: int) -> DataFrame:
    """Group duplicate rows into chunks of at most `max_copies`, each with its own salt (`draw`), to avoid hot-key skew."""
    remaining = F.explode(F.sequence("count", F.lit(1), F.lit(-max_copies)))
    chunks = sizes.groupBy("doc_id", "total").count().withColumn("left", remaining)
    salt = F.xxhash64("doc_id", "total", "left")
    return chunks.select(
        "doc_id",
        "total",
        F.least("left", F.lit(max_copies)).alias("copies"),
        salt.alias("draw"),
    )


def _split_into_pieces(sizes: DataFrame, max_capacity: int) -> DataFrame:
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_capacity)
    )
    pieces = sizes.select("*", F.posexplode(starts).alias("piece", "token_start"))
    size = F.least(F.col("total") - F.col("token_start"), F.lit(max_capacity))
    return pieces.withColumn("n_tokens", size.cast("int")).drop("total")


def _pack_group(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    pieces = pieces.take(
        np.repeat(np.arange(len(pieces)), pieces["copies"].to_numpy())
    ).drop_columns("copies")
    sizes = pieces["n_tokens"].to_numpy()
    placements = np.zeros((len(sizes), 3), np.int32)
    placements[sizes > 0] = np.reshape(
        _best_fit_decreasing(sizes[sizes > 0].tolist(), costs), (-1, 3)
    )
    bin_ids, capacities, offsets = placements.T
    sequence_ids = bin_ids.astype(np.int64) | pieces["group"][0].as_py() << 32
    for name, values in (
        ("sequence_id", sequence_ids),
        ("capacity", capacities),
        ("offset", offsets),
    ):
        pieces = pieces.append_column(name, pa.array(values, mask=sizes == 0))
    return pieces.drop_columns("group")


def _best_fit_decreasing(
    sizes: list[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return the bin (sequence) id, final capacity and offset of each piece. `sizes` must be in descending order."""
    bin_loads = []
    placements = []
    remaining_tokens = sum(sizes)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for size in sizes:
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            free_space, bin_id = _choose_cheapest_capacity(
                costs, size, remaining_tokens
            ), len(bin_loads)
            bin_loads.append(0)
        placements.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    capacities = [_choose_cheapest_capacity(costs, load, load) for load in bin_loads]
    return [(bin_id, capacities[bin_id], offset) for bin_id, offset in placements]


def _choose_cheapest_capacity(
    costs: Mapping[int, float], min_capacity: int, available_tokens: int
) -> int:
    """Return the capacity of at least `min_capacity` with the lowest cost per token, given `available_tokens` to fill it."""
    candidates = (capacity for capacity in costs if capacity >= min_capacity)
    return min(
        candidates,
        key=lambda capacity: costs[capacity] / min(capacity, available_tokens),
    )
