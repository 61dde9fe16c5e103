"""Shuffle a corpus into equal-sized training shards with a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of all records (Rao, 1961;
Sandelius, 1962), which is split into shards by row number. Each text is sent over the network only once.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.literals import number_array
from shoplake.llm.corpus import text_or_empty

BUCKET_BYTES = 16 * 1024 * 1024
ID_BYTES = 8


def record_size() -> Column:
    """Return the size in bytes of a row's UTF-8 text plus its id."""
    return F.octet_length(text_or_empty()).cast("long") + ID_BYTES


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` in it, both zero-based. Shards differ by at most one row.

    Each task holds a few copies of one bucket of about `bucket_bytes`, so scale it with executor memory. The order
    depends on the rows, `seed` and `bucket_bytes`, not on partitioning or retries. All rows are assigned, including
    those with null, empty or very long text or a null or duplicate id; only rows with the same id and text may swap
    positions. Existing `shard` and `slot` columns are replaced, others are preserved. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    num_buckets = math.ceil(
        (docs.agg(F.sum(record_size())).first()[0] or 1) / bucket_bytes
    )
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    bucketed = docs.select(
        F.pmod(shuffle_key, F.lit(num_buckets)).cast("int").alias("bucket"),
        F.struct(shuffle_key.alias("draw"), F.struct("*").alias("row")).alias("record"),
    )
    counts = dict(bucketed.groupBy("bucket").count().collect())
    *bucket_offsets, total_rows = accumulate(
        (counts.get(bucket, 0) for bucket in range(num_buckets)), initial=0
    )

    # Spark seeds its Fisher-Yates shuffle with the partition id, so pin each bucket to the partition with the same id.
    grouped = (
        bucketed.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("all"))
    )
    shuffled = F.shuffle(F.array_sort("all", _compare_by_shuffle_key), seed)
    indexed = grouped.select(
        "bucket", F.posexplode(shuffled).alias("place", "record")
    ).select(
        "record.row",
        (number_array(bucket_offsets, "long")[F.col("bucket")] + F.col("place")).alias(
            "position"
        ),
    )
    shard_sql = f"(position * {num_shards} div {max(total_rows, 1)})"
    slot = F.expr(
        f"position - ({shard_sql} * {total_rows} + {num_shards - 1}) div {num_shards}"
    )
    row = (
        F.col("row")
        .withField("shard", F.expr(shard_sql).cast("int"))
        .withField("slot", slot)
    )
    return indexed.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write `shuffle_into_shards` output to the new directory `path` as Parquet partitioned by shard, and read it back.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _compare_by_shuffle_key(left: Column, right: Column) -> Column:
    """Compare records by shuffle key, so the pre-shuffle order doesn't depend on arrival order."""
    return (left["draw"] > right["draw"]).cast("int") - (
        left["draw"] < right["draw"]
    ).cast("int")
