"""Tests for packing documents into sequences and shuffling them into shards."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplake.llm import packing, sharding
from shoplake.session import create_local_dataframe
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents
from tests.support import to_multiset, collect_by_key, get_physical_plan, setting


def run_pack_sequences(spark, doc_sizes, **options):
    docs = create_local_dataframe(
        spark, doc_sizes, "doc_id long, total long"
    ).withColumn("group", F.lit("clash"))
    return packing.pack_sequences(docs, F.col("total"), **options)


def test_packing_uses_best_fit_and_shrinks_sequence_capacity(spark):
    # Capacity 10 has the lowest cost per token. The 14-token piece opens a sequence of 20, but the 3-token piece fits best with the 7-token one.
    placements = run_pack_sequences(
        spark, enumerate([14, 7, 3, 9]), costs={5: 6, 10: 10, 14: 19, 20: 24}
    )
    assert collect_by_key(
        placements, "n_tokens", "sequence_id", "capacity", "offset"
    ) == {
        14: (0, 14, 0),
        9: (1, 10, 0),
        7: (2, 10, 0),
        3: (2, 10, 7),
    }


def test_packs_every_token_once_with_high_utilization(spark):
    rng = random.Random(1)
    doc_sizes = [
        (n, 700 if n % 3 == 0 else int(rng.lognormvariate(6, 1.2)) + 1)
        for n in range(6000)
    ]
    edge_cases = [(None, 5), (1, 8192), (-1, None), (-2, 0), (-3, -4), (-4, 1_000_000)]
    pieces = run_pack_sequences(
        spark, doc_sizes + edge_cases, pieces_per_group=2000
    ).collect()
    sequences = defaultdict(list)
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset or 0):
        sequences[piece.sequence_id].append(piece)
        token_counts[piece.doc_id] += piece.n_tokens
    assert token_counts == Counter(dict(doc_sizes)) + Counter(
        {None: 5, 1: 8192, -4: 1_000_000}
    )
    assert sorted(piece.doc_id for piece in sequences.pop(None)) == [-3, -2, -1]
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.n_tokens for piece in sequence), initial=0
        )
        assert [piece.offset for piece in sequence] == offsets
        assert {piece.capacity for piece in sequence} == {
            min(size for size in packing.CAPACITIES if size >= total_tokens)
        }
    assert token_counts.total() > 0.98 * sum(
        sequence[0].capacity for sequence in sequences.values()
    )
    assert Counter(map(tuple, pieces)) == to_multiset(
        run_pack_sequences(spark, edge_cases + doc_sizes[::-1], pieces_per_group=2000)
    )


def test_assemble_sequences_concatenates_and_pads_pieces(spark):
    encoded = create_local_dataframe(
        spark,
        [(1, [1, 2, 3, 4, 5, 6]), (2, [7]), (3, [])],
        "doc_id long, token_ids array<int>",
    )
    placements = packing.pack_sequences(encoded, F.size("token_ids"), costs={4: 4})
    actual = collect_by_key(
        packing.assemble_sequences(placements, encoded, padding_id=0),
        "sequence_id",
        "token_ids",
        "offsets",
    )
    assert actual == {0: ([1, 2, 3, 4], [0]), 1: ([5, 6, 7, 0], [0, 2])}


def test_shard_files_contain_every_row_once_in_slot_order(spark, tmp_path):
    texts = (
        dict.fromkeys(range(500), "copy") | EDGE_CASE_TEXTS | {500: "long " * 20_000}
    )
    docs = documents(spark, texts, (None, None), (1, "copy")).withColumn(
        "slot", F.create_map(F.lit(1), F.lit(2))
    )
    written = sharding.write_shards(docs, str(tmp_path / "out"), 7, bucket_bytes=10_000)
    assert to_multiset(written, "doc_id", "text", *CONFLICTING_COLUMNS) == to_multiset(
        docs, "doc_id", "text", *CONFLICTING_COLUMNS
    )
    for shard in range(7):
        files = sorted((tmp_path / "out").glob(f"shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots in (list(range(72)), list(range(73)))


def test_shuffle_order_is_random_seeded_and_independent_of_partitioning(spark):
    def get_shuffled_slots(n_partitions, seed):
        docs = spark.range(0, 3000, numPartitions=n_partitions).selectExpr(
            "id AS doc_id", "'same' AS text"
        )
        with setting(spark, "spark.sql.shuffle.partitions", str(n_partitions)):
            sharded = sharding.shuffle_into_shards(docs, 1, seed, bucket_bytes=10_000)
            assert re.findall("Exchange|Python|Arrow", get_physical_plan(sharded)) == [
                "Exchange"
            ]
            return [row.slot for row in sorted(sharded.collect())]

    slots = get_shuffled_slots(2, 0)
    assert slots == get_shuffled_slots(7, 0)
    assert (
        abs(
            np.corrcoef(
                [slots, range(3000), get_shuffled_slots(7, 1), np.roll(slots, 1)]
            )[0, 1:]
        ).max()
        < 0.06
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pack_sequences(spark, []).collect() == []
    assert (
        sharding.write_shards(documents(spark, {}), str(tmp_path / "out"), 24).collect()
        == []
    )


def test_duplicate_and_null_ids_do_not_skew_packing_groups(spark):
    doc_id = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id"))
    placements = packing.pack_sequences(
        spark.range(3_003).select(doc_id.alias("doc_id")), F.lit(700), None, 100
    ).collect()
    ids = [row.doc_id for row in placements]
    assert (len(ids), ids.count(-1), ids.count(None)) == (3_003, 1_001, 1_001)
    assert len({(row.sequence_id, row.offset) for row in placements}) == 3_003
    group_ids = [row.sequence_id >> 32 for row in placements]
    assert max(map(group_ids.count, set(group_ids))) < 200
