"""Exact Jaccard self-join on word shingles, using the grouped prefix join of Bouros, Ge and Mamoulis (2012).

Shingles are sorted by ascending document frequency. Two sets can only be similar if their prefixes (their first few
shingles) overlap. Sets with the same size and prefix are equivalent under all filters, so the filters run on pairs
of groups, and only members of the passing pairs are verified. Three optimizations avoid quadratic growth:

- Shingles exclusive to one set are omitted from prefixes. This leaves most documents without a prefix, and
  near-duplicates, which differ only in such shingles, fall into a few groups.
- Documents with identical shingle sets are verified once.
- For clustering, each set is first compared with a few hub sets, and sets connected through a hub are never paired.

Shingles are 64-bit hashes, which only need to be collision-free within the two documents being verified.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shoplake.llm.batches import (
    estimate_bucket_count,
    chunk_by_weight,
    map_buckets,
    map_documents,
    records,
)
from shoplake.llm.corpus import join_on_doc_id, deduplicate_by_doc_id, select_utf8_texts
from shoplake.llm.sequences import (
    hash_ngrams,
    hash_pieces,
    is_run_start,
    hash_to_32_bits,
)
from shoplake.operators.graph import connected_components
from shoplake.operators.skew import skew_join
from shoplake.sources.scratch import Workspace, materialize

# Shingles are shuffled as arrays and counted per bucket. Each bucket holds the shingles of about this much text.
TEXT_BYTES_PER_BUCKET = 8 * 1024 * 1024
SHINGLES_PER_CHUNK = 1_000_000

_CELL_KEYS = ["shingle", "other_size", "other_room"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (`words`) and the minimum Jaccard similarity (`percent`) for two documents to match.

    Only A-Z are lowercased. A text with fewer than `words` words is one shingle; a text with no words never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of a text as sorted hashes."""
        word_hashes = hash_pieces(text.lower().split())
        hashes = np.sort(
            hash_ngrams(word_hashes, min(self.words, len(word_hashes))).view(np.int64)
        )
        return hashes[is_run_start(hashes)]

    def spare(self, size: int) -> int:
        """Return how many of a set's shingles can be missing from a similar set. The prefix length is this plus one."""
        return size * (100 - self.percent) // 100


NEAR_DUPLICATE_CONFIG = SimilarityConfig()


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the smallest ID in its connected component).

    Null and empty texts form singleton clusters, long texts are not truncated, and the threshold is inclusive. Other
    columns are ignored, and empty input gives empty output. For null and duplicate IDs, see `deduplicate_by_doc_id`.
    """
    return _cluster_documents(deduplicate_by_doc_id(docs), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Keep the document with the smallest ID in each `similarity_classes` cluster, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    canonical_ids = (
        _cluster_documents(docs, similarity)
        .filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
    )
    return join_on_doc_id(
        docs.select("doc_id", F.struct("*").alias("row")), canonical_ids, "left_semi"
    ).select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (`source`, `target`, `jaccard`) and a `doc_id` to `set_id` mapping.

    A `set_id` is the smallest `doc_id` with that shingle set. Pairs grow quadratically with near-duplicates, so prefer
    `similarity_classes` when only the clusters are needed. It handles edge cases the same way.
    """
    with Workspace(docs.sparkSession) as workspace:
        documents, sets = _deduplicate_shingle_sets(
            select_utf8_texts(deduplicate_by_doc_id(docs)), similarity, workspace
        )
        members, postings = _build_prefix_index(sets, similarity, workspace)
        group_pairs = workspace.save(
            _probe_postings(postings, postings, workspace)
            .select("group_id", "other_group_id")
            .distinct()
        )
        candidates = _expand_group_pairs(
            group_pairs, members, ["group_id"], workspace
        ).filter(F.col("source") < F.col("target"))
        similar_pairs = _verify_candidate_pairs(
            candidates, sets, similarity, workspace
        ).select("source", "target", "jaccard")
        return materialize(similar_pairs), materialize(
            documents.select("doc_id", "set_id")
        )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        documents, sets = _deduplicate_shingle_sets(
            select_utf8_texts(docs), similarity, workspace
        )
        members, postings = _build_prefix_index(sets, similarity, workspace)

        member_hubs = skew_join(
            members, workspace.save(_find_hub_pairs(postings, workspace)), "group_id"
        )
        hub_candidates = member_hubs.select(
            F.col("set_id").alias("source"), F.col("other_group_id").alias("target")
        )
        hub_components = connected_components(
            _verify_candidate_pairs(hub_candidates, sets, similarity, workspace)
        )

        members = workspace.save(
            _relabel(members.withColumn("label", F.col("set_id")), hub_components)
        )
        group_pairs = workspace.save(
            _find_unconnected_group_pairs(postings, members, workspace)
        )
        remaining_candidates = _expand_group_pairs(
            group_pairs, members, ["group_id", "label"], workspace
        )
        component_edges = _verify_candidate_pairs(
            remaining_candidates, sets, similarity, workspace
        ).select("label", "other_label")
        merged_components = connected_components(
            component_edges.toDF("source", "target")
        )

        labelled = workspace.save(
            _relabel(
                workspace.save(
                    _relabel(
                        documents.withColumnRenamed("set_id", "label"), hub_components
                    )
                ),
                merged_components,
            )
        )
        component_ids = workspace.save(
            labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
        )
        clusters = skew_join(labelled, component_ids, "label")
        return materialize(
            clusters.select("doc_id", F.col("size").alias("n_shingles"), "component_id")
        )


def _deduplicate_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `size` and `set_id`, and the distinct sets with enough shared `shingles` to be candidates."""

    def build_shingle_set(text: bytes, exclusive_count: int | None) -> tuple:
        shingles = similarity.shingles(text)
        if not len(shingles) or (exclusive_count or 0) > similarity.spare(
            len(shingles)
        ):
            return len(shingles), None, None
        return len(shingles), xxh3_128_digest(shingles), shingles

    with Workspace(texts.sparkSession) as temp_workspace:
        texts_with_counts = join_on_doc_id(
            texts,
            temp_workspace.save(_count_exclusive_shingles(texts, similarity)),
            "left",
        )
        shingled = temp_workspace.save(
            map_documents(
                texts_with_counts,
                build_shingle_set,
                "size long, digest binary, shingles array<long>",
            )
        )
        singletons = shingled.filter(F.isnull("digest")).select(
            "doc_id", "size", F.col("doc_id").alias("set_id")
        )
        candidates = shingled.filter(F.isnotnull("digest"))
        set_ids = temp_workspace.save(
            candidates.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
        )
        documents = (
            skew_join(candidates.drop("shingles"), set_ids, "digest")
            .drop("digest")
            .unionByName(singletons)
        )
        sets = candidates.select(
            F.col("doc_id").alias("set_id"), "size", "shingles"
        ).join(set_ids, "set_id", "left_semi")
        return workspace.save(documents), workspace.save(sets)


def _count_exclusive_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the shingles exclusive to each document. Shuffling them as arrays is much cheaper than as rows."""
    buckets = estimate_bucket_count(texts, TEXT_BYTES_PER_BUCKET)

    def shingle_and_bucket(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sets = (
            (doc_id, similarity.shingles(text)) for doc_id, text in records(batches)
        )
        return (
            _bucket_shingles(chunk, buckets)
            for chunk in chunk_by_weight(
                sets, lambda item: len(item[1]), SHINGLES_PER_CHUNK
            )
        )

    bucketed_shingles = texts.mapInArrow(
        shingle_and_bucket,
        "bucket int, once array<long>, owners array<long>, repeated array<long>",
    )
    counts_schema = "bucket int, owners array<long>, counts array<long>"
    partial_counts = map_buckets(
        bucketed_shingles,
        lambda table: _count_exclusive_in_bucket(table, buckets),
        counts_schema,
    )
    return map_buckets(
        partial_counts, _sum_exclusive_counts, "doc_id long, private long"
    )


def _bucket_shingles(
    sets: list[tuple[int, np.ndarray]], buckets: int
) -> pa.RecordBatch:
    """Bucket a chunk's shingles: those seen `once`, their document IDs (`owners`), and the distinct `repeated` ones."""
    doc_ids, shingle_arrays = zip(*sets, strict=True)
    shingles = np.concatenate(shingle_arrays)
    owners = np.repeat(doc_ids, list(map(len, shingle_arrays)))
    unique_indices, repeated_indices = map(
        np.sort, _split_unique_and_repeated(shingles)
    )
    bucket_ids = shingles % buckets
    nonempty_buckets = np.unique(bucket_ids).astype(np.int32)
    unique_columns = _partition_by_bucket(
        bucket_ids[unique_indices],
        nonempty_buckets,
        shingles[unique_indices],
        owners[unique_indices],
    )
    columns = [
        nonempty_buckets,
        *unique_columns,
        *_partition_by_bucket(
            bucket_ids[repeated_indices], nonempty_buckets, shingles[repeated_indices]
        ),
    ]
    return pa.record_batch(columns, names=["bucket", "once", "owners", "repeated"])


def _count_exclusive_in_bucket(table: pa.Table, buckets: int) -> pa.Table:
    """Count one bucket's exclusive shingles per document, as `owners` and `counts` arrays rebucketed by document ID."""
    unique_shingles, owners, repeated_shingles = _flatten_columns(
        table, "once", "owners", "repeated"
    )
    unique_indices, _ = _split_unique_and_repeated(
        np.append(unique_shingles, repeated_shingles)
    )
    owners, counts = np.unique(
        owners[unique_indices[unique_indices < len(unique_shingles)]],
        return_counts=True,
    )
    bucket_ids = hash_to_32_bits(owners) % buckets
    nonempty_buckets = np.unique(bucket_ids).astype(np.int32)
    return pa.table(
        [
            nonempty_buckets,
            *_partition_by_bucket(bucket_ids, nonempty_buckets, owners, counts),
        ],
        ["bucket", "owners", "counts"],
    )


def _sum_exclusive_counts(table: pa.Table) -> pa.Table:
    counts = pa.table(
        _flatten_columns(table, "owners", "counts"), ["doc_id", "private"]
    )
    totals = counts.group_by("doc_id", use_threads=False).aggregate(
        [("private", "sum")]
    )
    return totals.rename_columns({"private_sum": "private"})


def _partition_by_bucket(
    bucket_ids: np.ndarray, output_buckets: np.ndarray, *columns: np.ndarray
) -> list[pa.Array]:
    """Group each column's values by `bucket_ids`, producing one list per bucket in `output_buckets`."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(output_buckets.max(initial=0))),
        kind="stable",
    )
    offsets = np.append(np.searchsorted(bucket_ids[order], output_buckets), len(order))
    return [pa.ListArray.from_arrays(offsets, column[order]) for column in columns]


def _flatten_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].combine_chunks().flatten().to_numpy() for name in names]


def _split_unique_and_repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of values that occur exactly once, and one index for each repeated value."""
    order = np.argsort(values)
    is_first = is_run_start(values[order])
    is_last = np.roll(is_first, -1)
    return order[is_first & is_last], order[is_first & ~is_last]


def _build_prefix_index(
    sets: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the `group_id` of each set that has a prefix, and one posting per group and prefix shingle.

    A `group_id` is the group's smallest `set_id`. A posting's `room` is the largest set size that can still match using
    only the shingles from this position on. Comparing `size` with `room` applies both the length and positional filters.
    """
    percent = similarity.percent
    with Workspace(sets.sparkSession) as temp_workspace:
        exploded = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
        shared = skew_join(
            exploded,
            temp_workspace.save(
                exploded.groupBy("shingle").count().filter(F.col("count") > 1)
            ),
            "shingle",
        )
        sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        sorted_sets = (
            shared.repartition("set_id")
            .groupBy("set_id", "size")
            .agg(sorted_shingles.alias("shared"))
        )
        prefix_length = (
            F.size("shared") - F.expr(f"(size * {percent} + 99) div 100") + 1
        )
        prefixes = sorted_sets.filter(prefix_length > 0).select(
            "set_id",
            "size",
            F.size("shared").alias("n_shared"),
            F.slice("shared", 1, prefix_length).alias("prefix"),
        )
        prefixes = temp_workspace.save(
            prefixes.withColumn("key", F.md5(F.to_json(F.struct("size", "prefix"))))
        )
        group_ids = temp_workspace.save(
            prefixes.groupBy("key").agg(F.min("set_id").alias("group_id"))
        )
        members = skew_join(prefixes.select("key", "set_id"), group_ids, "key").drop(
            "key"
        )
        groups = prefixes.withColumnRenamed("set_id", "group_id").join(
            group_ids, "group_id", "left_semi"
        )
        postings = groups.select(
            "group_id",
            "size",
            "n_shared",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        max_match_size = F.expr(
            f"(n_shared - place) * {100 + percent}L div {percent} - size"
        )
        return workspace.save(members), workspace.save(
            postings.select("shingle", "group_id", "size", max_match_size.alias("room"))
        )


def _passes_positional_filter() -> Column:
    return (F.col("other_size") <= F.col("room")) & (
        F.col("size") <= F.col("other_room")
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name != "shingle"}
    )


def _find_hub_pairs(postings: DataFrame, workspace: Workspace) -> DataFrame:
    """Pair each group with the hubs that pass the filters: per shingle, the most central group of its size and overall.

    The fewer rarer shingles precede a shingle in a set, the closer the set is to the content its near-duplicates share.
    """
    scoped = postings.withColumn("scope", F.explode(F.array("size", F.lit(0))))
    centrality = F.struct(
        F.col("room") / F.col("size"), "size", F.bitwise_not("group_id")
    )
    hub = F.max_by(F.struct("group_id", "size", "room"), centrality).alias("hub")
    hubs = _with_other_prefix(
        scoped.groupBy("shingle", "scope").agg(hub).select("shingle", "scope", "hub.*")
    )
    hubs = workspace.save(hubs.withColumnRenamed("other_scope", "scope"))
    return (
        skew_join(scoped, hubs, ["shingle", "scope"])
        .filter(_passes_positional_filter())
        .select("group_id", "other_group_id")
        .distinct()
    )


def _probe_postings(
    probes: DataFrame, postings: DataFrame, workspace: Workspace
) -> DataFrame:
    """Join each probe to the postings for its shingle that pass the length and positional filters.

    Filters run once per cell (postings with the same `shingle`, `size` and `room`), so failing pairs are never generated.
    """
    other_postings = _with_other_prefix(postings)
    cells = workspace.save(other_postings.select(*_CELL_KEYS).distinct())
    return skew_join(
        workspace.save(
            skew_join(probes, cells, "shingle").filter(_passes_positional_filter())
        ),
        other_postings,
        _CELL_KEYS,
    )


def _find_unconnected_group_pairs(
    postings: DataFrame, members: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the group pairs, split by member `label`, that pass the filters and have different labels.

    At least one side of such a pair lacks its shingle's most frequent label, so postings with that label need not probe.
    """
    labelled = workspace.save(
        postings.join(
            workspace.save(members.select("group_id", "label").distinct()), "group_id"
        )
    )
    label_counts = labelled.groupBy("shingle", "label").count()
    top_labels = workspace.save(
        label_counts.groupBy("shingle").agg(
            F.max(F.struct("count", "label"))["label"].alias("label")
        )
    )
    probes = workspace.save(
        skew_join(labelled, top_labels, ["shingle", "label"], "left_anti")
    )
    matches = _probe_postings(probes, labelled, workspace).filter(
        F.col("label") != F.col("other_label")
    )
    left = F.struct("group_id", "label")
    right = F.struct(
        F.col("other_group_id").alias("group_id"), F.col("other_label").alias("label")
    )
    pairs = matches.select(
        F.least(left, right).alias("low"), F.greatest(left, right).alias("high")
    )
    return (
        pairs.select("low.*", "high.*")
        .toDF("group_id", "label", "other_group_id", "other_label")
        .distinct()
    )


def _expand_group_pairs(
    group_pairs: DataFrame,
    members: DataFrame,
    join_keys: list[str],
    workspace: Workspace,
) -> DataFrame:
    """Expand group pairs into pairs of their member sets."""
    source_expanded = workspace.save(skew_join(members, group_pairs, join_keys))
    pairs = skew_join(
        source_expanded,
        _with_other_prefix(members),
        [f"other_{key}" for key in join_keys],
    )
    return pairs.withColumnsRenamed({"set_id": "source", "other_set_id": "target"})


def _verify_candidate_pairs(
    pairs: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the (`source`, `target`) pairs that meet the similarity threshold, with their `jaccard` score."""
    joined = pairs = workspace.save(pairs.filter(F.col("source") != F.col("target")))
    for side in ("source", "target"):
        shingles = sets.select(
            F.col("set_id").alias(side), F.col("shingles").alias(f"{side}_set")
        )
        joined = skew_join(joined, shingles, side, profile=pairs)
    intersection_size = F.size(F.array_intersect("source_set", "target_set")).cast(
        "long"
    )
    total_size = F.size("source_set").cast("long") + F.size("target_set")
    similar_pairs = joined.filter(
        intersection_size * (100 + similarity.percent)
        >= total_size * similarity.percent
    )
    return workspace.save(
        similar_pairs.select(
            *pairs.columns,
            (intersection_size / (total_size - intersection_size)).alias("jaccard"),
        )
    )


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(
        df, components.withColumnRenamed("node", "label"), "label", "left"
    )
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )
