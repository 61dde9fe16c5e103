"""Tests for passage, byte and document deduplication against brute force, with edge cases and hot-key splitting."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.llm import jaccard, suffixes
from shoplake.llm.jaccard import SimilarityConfig
from shoplake.llm.sequences import hash_bytes, split_at_anchors
from shoplake.llm.substrings import remove_repeated_passages
from shoplake.llm.suffixes import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_overlapping_sequences,
    random_words,
    documents_with_invalid_ids,
)
from tests.support import to_multiset, collect_by_key


@settings(deadline=None, database=None)
@given(
    st.text("ab", max_size=30),
    st.text("ab", min_size=12, max_size=12),
    st.text("ab", max_size=30),
)
def test_window_segments_are_independent_of_position(prefix, window, suffix):
    standalone = split_at_anchors(hash_bytes(window.encode()), k=3, frame=5)
    embedded = split_at_anchors(
        hash_bytes((prefix + window + suffix).encode()), k=3, frame=5
    )
    first = np.searchsorted(embedded.last, len(prefix))
    last = np.searchsorted(embedded.reach, len(prefix) + 12)
    assert embedded.first[first] <= len(prefix)
    assert (
        list(embedded.start[first : last + 1] - len(prefix))
        == list(standalone.start)
        != []
    )


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize(("window", "symbols"), [(7, "abc"), (50, "abcdefgh")])
def test_remove_repeated_passages_matches_brute_force(spark, window, symbols):
    texts = (
        dict(
            enumerate(
                map(
                    " ".join,
                    generate_overlapping_sequences(window, 150, window, symbols),
                )
            )
        )
        | EDGE_CASE_TEXTS
    )
    texts |= dict.fromkeys((500, 501), " ".join(random_words(random.Random(1), 60_000)))
    deduplicated = remove_repeated_passages(
        documents_with_invalid_ids(spark, texts), window
    )
    actual = collect_by_key(deduplicated, "doc_id", "text", *CONFLICTING_COLUMNS)
    assert {
        doc_id: brute_force.words(row[0]) for doc_id, row in actual.items()
    } == brute_force.kept_words(texts, window)
    assert {doc_id: actual[doc_id][0] for doc_id in EDGE_CASE_TEXTS} == EDGE_CASE_TEXTS
    assert {row[1:] for row in actual.values()} == {CONFLICTING_COLUMNS}


def test_removes_only_full_windows_seen_in_earlier_documents_and_preserves_whitespace(
    spark,
):
    texts = {
        1: "a b c",
        2: "b c d",
        3: "a b c d",
        4: "p q r s p q r s",
        5: "x\tp\nq  r s\n\ny\nz ",
    }
    actual = collect_by_key(
        remove_repeated_passages(documents(spark, texts), 4, spans_as="spans"),
        "doc_id",
        "text",
        "spans",
    )
    assert actual == {doc_id: (text, []) for doc_id, text in texts.items()} | {
        5: ("x\ty\nz ", [(1, 5)])
    }


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize(("length", "symbols"), [(13, "ab"), (200, "abc é")])
def test_remove_repeated_bytes_matches_brute_force(spark, length, symbols, monkeypatch):
    monkeypatch.setattr(suffixes, "PHRASES_PER_CHUNK", 300)
    long_text = " ".join(random_words(random.Random(2), 30_000))
    texts = (
        dict(
            enumerate(
                map(
                    "".join, generate_overlapping_sequences(length, 60, length, symbols)
                )
            )
        )
        | EDGE_CASE_TEXTS
    )
    texts |= {
        500: long_text + long_text[70_000:90_000],
        501: "y" * length,
        502: "z" * (length + 1),
    }
    actual = collect_by_key(
        remove_repeated_bytes(documents_with_invalid_ids(spark, texts), length),
        "doc_id",
        "removed_spans",
        "kept",
    )
    assert actual == brute_force.removed_bytes(texts, length)
    assert [actual[501][0], actual[502][0]] == [[], [(0, length + 1)]]


def test_duplicate_short_texts_do_not_skew_phrase_buckets():
    phrases = suffixes._extract_phrases(random.Random(5).randbytes(250), 200)
    packed = suffixes._pack_phrases_by_bucket(
        [(doc_id, *phrases) for doc_id in range(5_000)], buckets=50
    )
    bucket_sizes = list(map(len, packed["phrases"].to_pylist()))
    assert max(bucket_sizes) < 2 * sum(bucket_sizes) / 50


def test_texts_too_short_for_a_phrase_produce_no_packed_rows():
    assert (
        len(
            suffixes._pack_phrases_by_bucket(
                [
                    (1, *suffixes._extract_phrases(b"", 200)),
                    (2, *suffixes._extract_phrases(b"ab", 200)),
                ],
                8,
            )
        )
        == 0
    )


@pytest.fixture(scope="module")
def near_copies():
    """Return near-duplicate groups with and without their originals, a chain of edits, exact duplicates and short texts."""
    rng = random.Random(3)
    originals = [
        random_words(rng, size, vocabulary=300) for size in (12, 40, 60, 90, 20_000)
    ]
    variants = [
        apply_random_edits(rng, words, rng.randint(1, 3))
        for words in originals[:4]
        for _ in range(40)
    ]
    edit_chain = [random_words(rng, 80)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *originals[2:],
        apply_random_edits(rng, originals[4], 9),
        *variants,
        *edit_chain,
        *[originals[2]] * 30,
    ]
    rng.shuffle(texts)
    boundary_cases = {
        900: "a b c d e f g h i j k",
        901: "a b c d e f g h i j k l",
        902: "WORD",
        903: "",
        904: "CAFÉ",
    }
    return (
        dict(enumerate(map(" ".join, texts)))
        | boundary_cases
        | {905: "café"}
        | EDGE_CASE_TEXTS
    )


@pytest.mark.usefixtures("large_scale")
def test_similarity_classes_match_brute_force(spark, near_copies, monkeypatch):
    monkeypatch.setattr(jaccard, "SHINGLES_PER_CHUNK", 500)
    clusters = jaccard.similarity_classes(
        documents_with_invalid_ids(spark, near_copies), SimilarityConfig(3, 90)
    )
    actual = collect_by_key(clusters, "doc_id", "n_shingles", "component_id")
    assert actual == brute_force.duplicate_clusters(near_copies, 3, 90)
    assert [actual[doc_id] for doc_id in range(901, 906)] == [
        (10, 900),
        (1, -4),
        (0, 903),
        (1, 904),
        (1, 905),
    ]


def test_find_similar_pairs_returns_all_pairs_and_set_membership(spark, near_copies):
    pairs, membership = jaccard.find_similar_pairs(
        documents(spark, near_copies), SimilarityConfig(2, 80)
    )
    shingles = brute_force.shingle_sets(near_copies, 2)
    set_ids = collect_by_key(membership, "doc_id", "set_id")
    assert all(shingles[doc_id] == shingles[set_ids[doc_id]] for doc_id in shingles)
    expected = brute_force.similar_pairs(
        {set_id: shingles[set_id] for set_id in set_ids.values()}, 80
    )
    assert to_multiset(pairs) == {
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])): 1
        for a, b in expected
    }


def test_deduplicates_large_cluster_without_enumerating_pairs(spark):
    # These 30,000 near-duplicates form about 450 million similar pairs.
    text = F.concat(
        F.lit(" ".join(random_words(random.Random(4), 30))), F.lit(" tag"), "id"
    )
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        text.alias("text"),
        F.lit("x").alias("component_id"),
    )
    assert to_multiset(
        jaccard.drop_near_duplicates(docs), "doc_id", "component_id"
    ) == {(0, "x"): 1}


@pytest.mark.parametrize(
    "operator",
    [remove_repeated_passages, remove_repeated_bytes, jaccard.similarity_classes],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, {})).collect() == []
