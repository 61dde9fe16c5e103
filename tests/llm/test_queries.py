"""Tests for the built-in corpus queries on the sample tables, checked against brute force."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from shoplake.llm import licenses, queries
from shoplake.llm.bpe import Vocabulary
from tests.llm import brute_force
from tests.llm.brute_force import digest, words
from tests.support import data_dir, collect_by_key


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_id(folder, "documents", "text")


def collect_rows_by_id(df, schema):
    """Assert that the leading columns of `df` match `schema`, then collect them keyed by the first column."""
    expected_dtypes = [tuple(column.split()) for column in schema.split(", ")]
    assert df.dtypes[: len(expected_dtypes)] == expected_dtypes
    return collect_by_key(df, *(name for name, _ in expected_dtypes))


def test_nearest_neighbors_reach_90_percent_recall(spark, folder):
    vectors = read_column_by_id(folder, "embeddings", "embedding")
    exact = brute_force.nearest_neighbors(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    df = queries.nearest_neighbors(spark, folder)
    assert df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = sorted(df.collect())
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in sorted(exact) for rank in range(1, 21)
    ]
    assert [row.score for row in actual] == pytest.approx(
        [np.dot(vectors[row[0]], vectors[row[2]]) for row in actual]
    )
    assert np.mean([row.vec_id in exact[row.query_id] for row in actual]) >= 0.9


def test_repeated_passages(spark, folder, texts):
    df = queries.repeated_passages(spark, folder)
    assert collect_rows_by_id(
        df, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    ) == {
        doc_id: (
            len(words(texts[doc_id])),
            len(words(texts[doc_id])) - len(remaining),
            digest(" ".join(remaining)),
        )
        for doc_id, remaining in brute_force.kept_words(texts, 50).items()
    }


def test_token_round_trip(spark, folder, texts):
    vocabulary = Vocabulary.load()
    tokenizer = tiktoken.Encoding(
        "model",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    tokens = {doc_id: tokenizer.encode_ordinary(text) for doc_id, text in texts.items()}
    df = queries.token_round_trip(spark, folder)
    assert collect_rows_by_id(
        df, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    ) == {
        doc_id: (len(ids), digest(" ".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in tokens.items()
    }


def test_license_labels(spark, folder, texts):
    schema = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string"
    actual = collect_rows_by_id(
        queries.license_labels(spark, folder), f"{schema}, labels string, score double"
    )
    for doc_id, text in texts.items():
        mentions = brute_force.mentions(text, licenses.LICENSE_PHRASES)
        matches = brute_force.template_matches(
            text, licenses.LICENSE_TEMPLATES, licenses.CONTAINMENT_PERCENT
        )
        positions = [pos for pos, _ in mentions]
        assert actual.pop(doc_id) == (
            len(brute_force.license_words(text)),
            len(mentions),
            min(positions, default=None),
            max(positions, default=None),
            ",".join(sorted({mention[1] for mention in mentions})),
            ",".join(sorted({item[1] for item in mentions + matches})),
            max((match[2] for match in matches), default=0),
        )
    assert not actual


def test_near_duplicate_clusters(spark, folder, texts):
    df = queries.close_copy_classes(spark, folder)
    assert collect_rows_by_id(
        df, "doc_id bigint, n_shingles bigint, component_id bigint"
    ) == brute_force.duplicate_clusters(texts, 3, 90)


def test_packed_sequences_contain_every_word_with_little_padding(spark, folder, texts):
    pieces = queries.packed_sequences(spark, folder).collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.n_tokens
    assert token_counts == {doc_id: len(words(text)) for doc_id, text in texts.items()}
    assert token_counts.total() > 0.99 * sum(
        {piece.sequence_id: piece.capacity for piece in pieces}.values()
    )


def test_repeated_bytes(spark, folder, texts):
    df = queries.repeated_bytes(spark, folder)
    assert collect_rows_by_id(
        df,
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    ) == {
        doc_id: (
            len(texts[doc_id].encode()),
            len(texts[doc_id].encode()) - len(remaining),
            len(spans),
            digest(remaining),
        )
        for doc_id, (spans, remaining) in brute_force.removed_bytes(texts, 200).items()
    }


def test_quality_verdicts_match_labels(spark, folder, texts):
    counts_schema = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    df = queries.quality_verdicts(spark, folder)
    actual = collect_rows_by_id(
        df, f"doc_id bigint, {counts_schema}, base_failed boolean, kept boolean"
    )
    assert {doc_id: row[:5] for doc_id, row in actual.items()} == {
        doc_id: brute_force.text_counts(text) for doc_id, text in texts.items()
    }
    labels = read_column_by_id(folder, "labels", "quality")
    assert (
        np.mean(
            [
                actual[doc_id][-1] == label
                for doc_id, label in labels.items()
                if not actual[doc_id][-2]
            ]
        )
        > 0.95
    )


def test_shuffled_shards(spark, folder, texts):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    actual = collect_rows_by_id(queries.shuffled_shards(spark, folder), schema)
    slots_by_shard = defaultdict(list)
    assert {doc_id: (*row[:3], row[-1]) for doc_id, row in actual.items()} == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    }
    for *_, shard, slot, _ in actual.values():
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(24))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert np.ptp([len(slots) for slots in slots_by_shard.values()]) <= 1


def test_secret_spans(spark, folder, texts):
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    actual = collect_rows_by_id(queries.secret_spans(spark, folder), schema)
    for doc_id, text in texts.items():
        spans = brute_force.strong_secrets(text)
        kind_counts = Counter(span[0] for span in spans)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        *summary, actual_spans = actual.pop(doc_id)
        assert summary == [
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest(",".join(serialized_spans)),
        ]
        assert set(serialized_spans) <= set(actual_spans.split(","))
    assert not actual
