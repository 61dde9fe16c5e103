"""Remove long byte strings that occur more than once, using prefix doubling over a sparse suffix array.

1. Texts are split into phrases at content-defined anchors, so identical strings split the same way. Only suffixes
   that start at an anchor are sorted, and a suffix's initial rank is the hash of its first phrase. Most are already
   unique and are filtered out in rank buckets before being materialized as rows.
2. Each pass pairs a suffix's rank with the rank 1, 2, 4, ... phrases ahead, then sorts and re-ranks the pairs. A
   suffix is resolved once its rank is unique, or once it is still tied at the target length (a confirmed duplicate).
3. This confirms duplicates from anchor to anchor. The few strings that extend past their boundaries are then compared
   with those at the same offset from an anchor of equal rank, which makes the spans byte-exact.

Pairs are pre-aggregated before the sort and joined back with salted keys to handle skew, so a string may occur any
number of times. 64-bit hashes are only used to distinguish strings that also match on another phrase.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.batches import (
    estimate_bucket_count,
    chunk_by_weight,
    map_buckets,
    flat_map_documents,
    map_documents,
    records,
)
from shoplake.llm.corpus import (
    SPANS,
    join_on_doc_id,
    deduplicate_by_doc_id,
    select_utf8_texts,
)
from shoplake.llm.sequences import (
    hash_bytes,
    hash_ngrams,
    is_run_start,
    expand_spans,
    find_run_ends,
    split_at_anchors,
    hash_slices,
    merge_spans_as_pairs,
    hash_to_32_bits,
)
from shoplake.operators.skew import skew_join
from shoplake.sources.scratch import Workspace, materialize

MIN_REPEAT_BYTES = 200
# Approximate text size per bucket when comparing initial ranks. Phrases are shuffled to buckets in packed batches.
TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024
PHRASES_PER_CHUNK = 500_000

_PHRASE_SCHEMA = "doc_id long, place int, start int, size int, first int, last int, reach int, rank long"
_PHRASE_FIELDS = {
    name: {"int": "<i4", "long": "<i8"}[sql_type]
    for name, sql_type in map(str.split, _PHRASE_SCHEMA.split(","))
}
_PACKED_PHRASE_DTYPE = np.dtype([*_PHRASE_FIELDS.items(), ("tied", bool)])
_ANCHOR_SCHEMA = (
    "rank long, start int, first int, last int, first_open int, last_open int"
)
_FINGERPRINT_SCHEMA = "start int, rank long, fingerprint long"
_RANK_PAIR_COLUMNS = ["rank", "next_rank"]


def remove_repeated_bytes(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove every substring of `length` bytes that occurs at more than one position in the UTF-8 texts.

    Returns `doc_id`, `removed_spans` (merged byte spans, end-exclusive) and the `kept` bytes, which may contain partial
    characters. All occurrences are removed, including overlapping ones and those within one document; matches never
    span documents. Null text is treated as empty, long texts are processed in full, other columns are ignored, and
    empty input gives empty output. See `deduplicate_by_doc_id` for the handling of null and duplicate ids.
    """
    if length < 2:
        raise ValueError("A repeat must have at least two bytes")
    texts = select_utf8_texts(deduplicate_by_doc_id(docs))
    with Workspace(docs.sparkSession) as workspace:
        phrases = workspace.save(_find_duplicate_phrases(texts, length))
        confirmed_spans = _run_prefix_doubling(
            phrases.select("doc_id", "place", "start", "size", "rank"),
            length,
            workspace,
        )
        spans = materialize(
            _extend_spans_to_bytes(texts, phrases, confirmed_spans, length, workspace)
        )
    texts_with_spans = join_on_doc_id(texts, spans, "left").select(
        "doc_id", "text", _coalesce_to_empty_array("spans")
    )
    return map_documents(
        texts_with_spans, _remove_byte_spans, f"removed_spans {SPANS}, kept binary"
    )


def _find_duplicate_phrases(texts: DataFrame, length: int) -> DataFrame:
    """Return the phrases that occur more than once, with `first`, `last` and `reach` relative to `start`."""
    # A smaller `length` splits the same text into more phrases.
    buckets = estimate_bucket_count(
        texts,
        max(
            1, TEXT_BYTES_PER_BUCKET * min(length, MIN_REPEAT_BYTES) // MIN_REPEAT_BYTES
        ),
    )

    def bucket_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_phrases = (
            (doc_id, *_extract_phrases(text, length))
            for doc_id, text in records(batches)
        )
        return (
            _pack_phrases_by_bucket(chunk, buckets)
            for chunk in chunk_by_weight(
                doc_phrases, lambda row: len(row[1]), PHRASES_PER_CHUNK
            )
        )

    return map_buckets(
        texts.mapInArrow(bucket_phrases, "bucket int, phrases binary"),
        _find_duplicates_in_bucket,
        _PHRASE_SCHEMA,
    )


def _extract_phrases(text: bytes, length: int) -> tuple:
    start, *bounds = split_at_anchors(
        hash_bytes(text), k=max(1, length // 8), frame=max(1, length // 3)
    )
    return (
        np.arange(len(start)),
        start,
        *(bound - start for bound in bounds),
        hash_slices(text, start, bounds[0]),
    )


def _pack_phrases_by_bucket(documents: list[tuple], buckets: int) -> pa.RecordBatch:
    """Serialize the phrases of `documents` into one binary payload per bucket.

    Duplicate phrases are flagged as `tied` here, and only one copy is sent to the bucket for their rank. The rest
    are spread across all buckets, so a frequent phrase doesn't cause skew.
    """
    ids, *fields = zip(*documents, strict=True)
    columns = [np.repeat(ids, list(map(len, fields[0]))), *map(np.concatenate, fields)]
    doc_ids, positions, *_, ranks = columns
    is_duplicate, is_extra_copy = _duplicate_masks(ranks)
    bucket_ids = (
        np.where(is_extra_copy, hash_to_32_bits(doc_ids) + positions, ranks) % buckets
    )
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    phrases = np.asarray(
        np.rec.fromarrays(
            [column[order] for column in (*columns, is_duplicate)], _PACKED_PHRASE_DTYPE
        )
    )
    payloads = pa.array(
        [group.tobytes() for group in np.split(phrases, starts)[1:]], pa.binary()
    )
    return pa.record_batch(
        [bucket_ids[order[starts]].astype(np.int32), payloads],
        names=["bucket", "phrases"],
    )


def _find_duplicates_in_bucket(payloads: pa.Table) -> pa.Table:
    phrases = np.frombuffer(
        b"".join(payloads["phrases"].to_pylist()), _PACKED_PHRASE_DTYPE
    )
    is_duplicate = phrases["tied"] | _duplicate_masks(phrases["rank"].copy())[0]
    return pa.table({name: phrases[name][is_duplicate] for name in _PHRASE_FIELDS})


def _duplicate_masks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated ranks, and all but one occurrence of each."""
    order = np.argsort(ranks)
    equals_previous = ~is_run_start(ranks[order])
    is_duplicate, is_extra_copy = np.empty((2, len(ranks)), bool)
    is_duplicate[order], is_extra_copy[order] = (
        equals_previous | np.roll(equals_previous, -1),
        equals_previous,
    )
    return is_duplicate, is_extra_copy


def _find_duplicate_keys(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    return suffixes.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)


def _run_prefix_doubling(
    tied_suffixes: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return each document's `spans` of suffix prefixes that are still duplicated at `length` bytes or more."""
    is_long = F.col("size") >= length
    duplicates = []
    with Workspace(tied_suffixes.sparkSession) as loop_workspace:
        for iteration in count():
            paired = loop_workspace.save(
                _with_next_rank(tied_suffixes, 2**iteration).filter(
                    is_long | F.col("next_rank").isNotNull()
                )
            )
            duplicates.append(paired.filter(is_long))
            unresolved = paired.filter(~is_long)
            if unresolved.isEmpty():
                break
            ranks = (
                _find_duplicate_keys(unresolved, _RANK_PAIR_COLUMNS)
                .orderBy(*_RANK_PAIR_COLUMNS)
                .withColumn("new_rank", F.monotonically_increasing_id())
            )
            tied_suffixes = skew_join(
                unresolved, loop_workspace.save(ranks), _RANK_PAIR_COLUMNS
            ).select(
                "doc_id",
                "place",
                "start",
                F.col("paired_size").alias("size"),
                F.col("new_rank").alias("rank"),
            )
        span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
        spans_by_doc = (
            reduce(DataFrame.union, duplicates)
            .groupBy("doc_id")
            .agg(F.collect_list(span))
        )
        return workspace.save(
            map_documents(
                spans_by_doc,
                lambda doc_spans: [
                    merge_spans_as_pairs(doc_spans.start, doc_spans.end)
                ],
                f"spans {SPANS}",
            )
        )


def _with_next_rank(suffixes: DataFrame, offset: int) -> DataFrame:
    """Add the rank of the suffix `offset` phrases ahead, if still present, and the byte length both ranks cover."""
    offset_window = (
        Window.partitionBy("doc_id").orderBy("place").rangeBetween(offset, offset)
    )
    paired_size = F.first(F.col("start") + F.col("size")).over(offset_window) - F.col(
        "start"
    )
    return suffixes.withColumns(
        {"next_rank": F.first("rank").over(offset_window), "paired_size": paired_size}
    )


def _extend_spans_to_bytes(
    texts: DataFrame,
    phrases: DataFrame,
    confirmed_spans: DataFrame,
    length: int,
    workspace: Workspace,
) -> DataFrame:
    """Merge the confirmed `spans` with the duplicate substrings that they don't fully cover."""
    ranges = _ranges_to_compare(phrases, confirmed_spans, length, workspace)
    # Materialize the candidate texts to release the full corpus shuffle before the fingerprint shuffle starts.
    candidate_texts = workspace.save(join_on_doc_id(texts, ranges))
    fingerprints = flat_map_documents(
        candidate_texts,
        partial(_compute_fingerprints, length=length),
        _FINGERPRINT_SCHEMA,
    )
    # Finding the unique substrings takes one aggregation and no join, however frequent the duplicates are.
    counts = fingerprints.groupBy("rank", "fingerprint").agg(
        F.count("*").alias("count"),
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
    )
    unique = (
        counts.filter(F.col("count") == 1)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start")).alias("unique"))
    )
    joined = ranges.join(unique, "doc_id", "left").join(
        confirmed_spans, "doc_id", "full"
    )
    span_inputs = joined.select(
        "doc_id", *map(_coalesce_to_empty_array, ("spans", "ranges", "unique"))
    )
    return map_documents(
        span_inputs, partial(_combine_spans, length=length), f"spans {SPANS}"
    )


def _ranges_to_compare(
    phrases: DataFrame, confirmed_spans: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return each document's `ranges` of start offsets for unresolved substrings and their potential matches."""
    phrase = F.struct("place", "start", "first", "last", "reach", "rank")
    phrases_by_doc = phrases.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(phrase)).alias("phrases")
    )
    phrases_with_spans = phrases_by_doc.join(confirmed_spans, "doc_id", "left").select(
        "doc_id", "phrases", _coalesce_to_empty_array("spans")
    )
    with Workspace(phrases.sparkSession) as anchor_workspace:
        anchors = anchor_workspace.save(
            flat_map_documents(
                phrases_with_spans,
                partial(_find_unresolved_ranges, length=length),
                _ANCHOR_SCHEMA,
            )
        )
        unresolved_bounds = (
            anchors.filter(F.col("first_open") <= F.col("last_open"))
            .groupBy("rank")
            .agg(
                F.min("first_open").alias("lowest"), F.max("last_open").alias("highest")
            )
        )
        ranges = skew_join(
            anchors, anchor_workspace.save(unresolved_bounds), "rank"
        ).select(
            "doc_id",
            "rank",
            (F.col("start") + F.greatest("first", "lowest")).alias("start"),
            (F.col("start") + F.least("last", "highest") + 1).alias("end"),
        )
        nonempty_ranges = ranges.filter(F.col("start") < F.col("end"))
        return workspace.save(
            nonempty_ranges.groupBy("doc_id").agg(
                F.collect_list(F.struct("start", "end", "rank")).alias("ranges")
            )
        )


def _find_unresolved_ranges(
    phrases: SimpleNamespace, confirmed_spans: SimpleNamespace, length: int
) -> tuple:
    """Return each anchor's start offset bounds for candidate substrings and for the unresolved ones among them.

    A candidate contains only duplicate phrases. It is unresolved if no confirmed span contains it.
    """
    max_end = (phrases.start + phrases.reach)[
        find_run_ends(np.diff(phrases.place) == 1)
    ]
    first = phrases.start + phrases.first
    last = np.minimum(phrases.start + phrases.last, max_end - length)
    span_first = np.append(-1, confirmed_spans.start)
    span_last = np.append(-1, confirmed_spans.end - length)
    first_index, last_index = np.searchsorted(
        confirmed_spans.start, (first, last), "right"
    )
    first_unresolved = np.maximum(first, span_last[first_index] + 1)
    last_unresolved = np.where(
        last <= span_last[last_index], span_first[last_index] - 1, last
    )
    has_candidates = first <= last
    offsets = np.stack((first, last, first_unresolved, last_unresolved)) - phrases.start
    return (
        phrases.rank[has_candidates],
        phrases.start[has_candidates],
        *offsets[:, has_candidates],
    )


def _compute_fingerprints(text: bytes, ranges: SimpleNamespace, length: int) -> tuple:
    starts = expand_spans(ranges.start, ranges.end)
    min_start = ranges.start.min()
    fingerprints = hash_ngrams(
        hash_bytes(text[min_start : ranges.end.max() + length]), length
    )
    return (
        starts,
        np.repeat(ranges.rank, ranges.end - ranges.start),
        fingerprints[starts - min_start].view(np.int64),
    )


def _combine_spans(
    confirmed_spans: SimpleNamespace,
    ranges: SimpleNamespace,
    unique: SimpleNamespace,
    length: int,
) -> list:
    duplicate_starts = np.setdiff1d(
        expand_spans(ranges.start, ranges.end), unique.start, assume_unique=True
    )
    return [
        merge_spans_as_pairs(
            np.append(confirmed_spans.start, duplicate_starts),
            np.append(confirmed_spans.end, duplicate_starts + length),
        )
    ]


def _remove_byte_spans(text: bytes, spans: SimpleNamespace) -> tuple:
    starts = spans.start.tolist()
    ends = spans.end.tolist()
    remaining_bytes = b"".join(
        text[end:start]
        for end, start in zip([0, *ends], [*starts, len(text)], strict=True)
    )
    return list(zip(starts, ends, strict=True)), remaining_bytes


def _coalesce_to_empty_array(name: str) -> Column:
    return F.coalesce(name, F.array()).alias(name)
