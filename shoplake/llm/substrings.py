"""Remove passages that appear in an earlier document, using a compacted de Bruijn graph of the corpus.

1. Each document is a walk through a sparse de Bruijn graph. Nodes are the word k-mers selected as anchors, and
   an edge is the longer k-mer from one anchor through the next. Identical windows traverse identical edges.
2. Only edges shared by multiple documents are kept. Two edges are merged where the graph doesn't branch: every
   walk through one also goes through the other. The resulting paths (unitigs) are always traversed end to end.
3. Path coordinates map back to the words in each source document. A path at least one window long is verified as a
   single span, regardless of length. Only windows that cross a path boundary must be verified individually.

Spans are compared by a 128-bit digest of their words. Edges are pre-aggregated before the shuffle and joined back
with salted keys to handle skew, so a passage may appear in any number of documents.
"""

import re
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shoplake.llm.batches import flat_map_documents, map_documents
from shoplake.llm.corpus import (
    SPANS,
    WORD,
    join_on_doc_id,
    apply_span_edits,
    deduplicate_by_doc_id,
    select_utf8_texts,
)
from shoplake.llm.sequences import (
    Segments,
    hash_pieces,
    merge_spans,
    expand_spans,
    find_run_ends,
    split_at_anchors,
    hash_slices,
    merge_spans_as_pairs,
)
from shoplake.operators.skew import skew_join
from shoplake.sources.scratch import Workspace, materialize

WINDOW_WORDS = 50


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, spans_as: str | None = None
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also appears in a document with a smaller id.

    All columns are preserved. `spans_as` names a column to add or replace with the merged spans of removed words
    (zero-based, end-exclusive). Words are removed with their trailing whitespace; the rest of the text is unchanged.
    Windows are matched on the original input, and repeats within one document are kept. Null, empty and short texts
    are unchanged, long texts are processed in full, and empty input gives empty output. See `deduplicate_by_doc_id`
    for the handling of null and duplicate ids.
    """
    if window < 2:
        raise ValueError("A window must have at least two words")
    docs = deduplicate_by_doc_id(docs)
    spans = _find_repeated_spans(select_utf8_texts(docs), window)
    return apply_span_edits(
        docs, spans, F.udf(_remove_word_spans, "string", useArrow=True), spans_as
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    with Workspace(texts.sparkSession) as workspace:
        with Workspace(texts.sparkSession) as graph_workspace:
            walks = graph_workspace.save(
                flat_map_documents(
                    texts, partial(_hash_edges, window=window), "step int, edge long"
                )
            )
            paths = workspace.save(
                _compact_paths(
                    graph_workspace.save(
                        _find_shared_edge_steps(walks, graph_workspace)
                    ),
                    graph_workspace,
                )
            )
        hash_spans = partial(_hash_candidate_spans, window=window)
        spans = workspace.save(
            flat_map_documents(
                join_on_doc_id(texts, paths),
                hash_spans,
                "start int, end int, digest binary",
            )
        )
        sources = workspace.save(
            _find_shared_keys(spans, "digest").select("digest", "source_id")
        )
        duplicates = skew_join(spans, sources, "digest").filter(
            F.col("doc_id") > F.col("source_id")
        )
        spans_by_doc = duplicates.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end"))
        )
        return materialize(
            map_documents(
                spans_by_doc,
                lambda doc_spans: [
                    merge_spans_as_pairs(doc_spans.start, doc_spans.end)
                ],
                f"spans {SPANS}",
            )
        )


def _edge_segments(word_hashes: np.ndarray, window: int) -> Segments:
    frame = max(1, window // 3)
    return split_at_anchors(word_hashes, window + 1 - 2 * frame, frame)


def _hash_edges(text: bytes, window: int) -> tuple:
    hashes = hash_pieces(text.split())
    edges = _edge_segments(hashes, window)
    return np.arange(len(edges.start)), hash_slices(hashes, edges.start, edges.end)


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys found in multiple documents, with the smallest doc id (`source_id`) and row count (`visits`)."""
    key_stats = df.groupBy(key).agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("visits"),
    )
    return key_stats.filter(F.col("source_id") < F.col("last_id"))


def _find_shared_edge_steps(walks: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the steps on shared edges, setting `next_edge` if it is also shared and has the same visit count."""
    steps = skew_join(
        walks,
        workspace.save(_find_shared_keys(walks, "edge").select("edge", "visits")),
        "edge",
    )
    step_window = Window.partitionBy("doc_id").orderBy("step")
    can_extend = (F.lead("step").over(step_window) == F.col("step") + 1) & (
        F.lead("visits").over(step_window) == F.col("visits")
    )
    return steps.withColumn(
        "next_edge", F.when(can_extend, F.lead("edge").over(step_window))
    )


def _compact_paths(steps: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the non-branching `paths` of each document, in traversal order."""
    transitions = (
        steps.filter(F.col("next_edge").isNotNull())
        .groupBy("edge", "next_edge", "visits")
        .count()
    )
    mergeable_edges = workspace.save(
        transitions.filter(F.col("count") == F.col("visits")).select(
            "edge", F.lit(True).alias("joined")
        )
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    path_steps = skew_join(steps, mergeable_edges, "edge", "left").withColumn(
        "path", F.count_if(F.isnull("joined")).over(preceding_window)
    )
    extent = F.struct(
        F.min("step").alias("first_step"), F.max("step").alias("last_step")
    )
    paths = path_steps.groupBy("doc_id", "path").agg(extent.alias("extent"))
    return paths.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("extent")).alias("paths")
    )


def _hash_candidate_spans(text: bytes, paths: SimpleNamespace, window: int) -> tuple:
    """Hash paths of at least `window` words, plus windows that use only shared edges but cross a path boundary."""
    words = text.split()
    edges = _edge_segments(hash_pieces(words), window)
    first = edges.first[paths.first_step]
    start = edges.start[paths.first_step]
    end = edges.end[paths.last_step]
    max_end = edges.reach[paths.last_step][
        find_run_ends(paths.first_step[1:] == paths.last_step[:-1] + 1)
    ]
    fits_window = max_end - first >= window
    is_long = end - start >= window
    candidate_starts = expand_spans(
        *merge_spans(first[fits_window], max_end[fits_window] - window + 1)
    )
    crossing_starts = np.setdiff1d(
        candidate_starts, expand_spans(start, end - window + 1), assume_unique=True
    )
    starts = np.append(start[is_long], crossing_starts)
    ends = np.append(end[is_long], crossing_starts + window)

    normalized_text = b" ".join(words)
    offsets = np.append(
        0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    )
    bounds = zip(offsets[starts].tolist(), offsets[ends].tolist(), strict=True)
    return (
        starts,
        ends,
        [xxh3_128_digest(normalized_text[low : high - 1]) for low, high in bounds],
    )


def _remove_word_spans(text: str | None, spans: list[Row] | None) -> str | None:
    if text is None:
        return None
    offsets = [*(word.start() for word in re.finditer(WORD, text)), len(text)]
    split_points = [
        0,
        *(offsets[span[bound]] for span in spans for bound in ("start", "end")),
        len(text),
    ]
    return "".join(
        text[start:end]
        for start, end in zip(split_points[::2], split_points[1::2], strict=True)
    )
