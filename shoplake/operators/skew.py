"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import fits_broadcast, shuffle_partitions

# Sampling fraction for estimating key frequencies. The estimate affects only partitioning, not results.
PROFILE_FRACTION = 0.01
# A key with fewer rows than this can't overload a task, regardless of its share of the data.
MIN_HOT_ROWS = 30_000
# Use more salts than tasks so that the load stays balanced when salts hash to the same partition.
SALTS_PER_TASK = 4

_SALT = "_salt"


def as_key_list(keys: str | Sequence) -> list:
    """Normalize a column name or a sequence of columns to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def find_hot_keys(rows: DataFrame, keys: str | Sequence[Column | str]) -> Column | None:
    """Return a predicate for keys that would each fill half a shuffle partition, or None if there are none.

    Scans the key columns once. There are at most two hot keys per partition, which bounds the rows collected.
    """
    return find_hot_levels(rows, as_key_list(keys))[0]


def find_hot_levels(
    rows: DataFrame, *levels: Sequence[Column | str]
) -> list[Column | None]:
    """Like `find_hot_keys`, but in a single job for several key lists, each a refinement of the previous one."""
    key_hashes = {f"level{i}": F.xxhash64(*keys) for i, keys in enumerate(levels)}
    max_hot_keys = 2 * shuffle_partitions(rows.sparkSession)
    hashed = rows.select(*key_hashes.values()).toDF(*key_hashes)
    counts = hashed.sample(PROFILE_FRACTION, seed=0).rollup(*key_hashes).count()
    top_counts = counts.orderBy(F.desc("count")).take(max_hot_keys * len(levels) + 1)
    threshold = max(
        top_counts[0]["count"] / max_hot_keys if top_counts else 0,
        MIN_HOT_ROWS * PROFILE_FRACTION,
    )
    rollup_paths = [
        [key for key in row[:-1] if key is not None]
        for row in top_counts
        if row["count"] >= threshold
    ]
    hot_hashes_by_level = (
        [path[-1] for path in rollup_paths if len(path) == depth]
        for depth in range(1, len(levels) + 1)
    )
    return [
        key_hash.isin(hot_hashes) if hot_hashes else None
        for key_hash, hot_hashes in zip(
            key_hashes.values(), hot_hashes_by_level, strict=True
        )
    ]


def row_salt(rows: DataFrame) -> Column:
    """Hash each row with its partition ID, so that duplicates in different partitions get different salts.

    Unlike a random salt, it is deterministic across task retries, so it is safe to use as a shuffle key.
    """
    return F.hash(*rows.columns, F.spark_partition_id())


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join `table` to `rows`, which may be skewed on the join key. The result matches that of a plain join.

    A table within the session's broadcast threshold is left for Spark to broadcast. Otherwise, hot keys in
    `rows` are salted across many tasks, and the table's rows for just those keys are replicated for every salt.
    Adaptive query execution isn't reliable here: it doesn't split a join that reads directly from an aggregate.

    `profile` is a cheaper DataFrame with the same hot keys as `rows`, usually its upstream table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup keeps rows of its left side only, so it can't be a {how!r} join"
        )
    join_keys = as_key_list(on)
    is_hot = (
        None
        if fits_broadcast(table)
        else find_hot_keys(rows if profile is None else profile, join_keys)
    )
    if is_hot is None:
        return rows.join(table, join_keys, how)

    num_salts = SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    salt_values = F.when(is_hot, F.sequence(F.lit(0), F.lit(num_salts - 1))).otherwise(
        F.array(F.lit(0))
    )
    # Align the join key types, since equal values only hash identically if their types match.
    table = table.withColumns(
        {key: F.col(key).try_cast(rows.schema[key].dataType) for key in join_keys}
    )
    salted = rows.withColumn(
        _SALT, F.when(is_hot, F.pmod(row_salt(rows), F.lit(num_salts))).otherwise(0)
    )
    return salted.join(
        table.withColumn(_SALT, F.explode(salt_values)), [*join_keys, _SALT], how
    ).drop(_SALT)
