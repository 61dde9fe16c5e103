"""Tests for the corpus pipeline on documents with injected defects. The texts and the password are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.session import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    documents_with_invalid_ids,
)
from tests.support import to_multiset, collect_by_key


@pytest.fixture
def folder(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id in (*range(10, 30), *range(100, 115))
    ]
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_its_target_defect_and_preserves_clean_documents(
    spark, folder
):
    rng = random.Random(1)
    clean = {
        doc_id: " ".join(random_words(rng, 100))
        + "\n"
        + " ".join(random_words(rng, 100))
        for doc_id in range(30)
    }
    low_quality = {
        doc_id: "### ".join(random_words(rng, 200)) for doc_id in range(100, 120)
    }
    unique_text = " ".join(random_words(rng, 80))
    passage = clean[2].splitlines()[0]
    injected = {
        200: clean[0],
        201: clean[1] + " more",
        202: f"{passage} {unique_text} password=madeUpForThisTest",
    }
    docs = documents_with_invalid_ids(
        spark, clean | low_quality | injected | EDGE_CASE_TEXTS
    ).withColumn("n_chars", F.length("text").cast("long"))

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    expected_by_stage = [
        injected,
        {202: injected[202]},
        {202: f"{unique_text} password=madeUpForThisTest"},
        {202: f"{unique_text} [REDACTED]"},
    ]
    for (name, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        input_dtypes = docs.dtypes
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == input_dtypes
        actual = collect_by_key(docs, "doc_id", "text", "n_chars")
        assert actual == {
            doc_id: (text, len(text)) for doc_id, text in (clean | expected).items()
        }
    assert collect_by_key(
        pack(spark, docs, folder), "doc_id", "n_tokens"
    ) == dict.fromkeys(clean, 200) | {202: 81}


@pytest.mark.parametrize(
    "name", ["ngram_jaccard_join", "substring_dedup", "secret_scans"]
)
def test_downstream_stage_leaves_edge_case_rows_unchanged(spark, folder, name):
    texts = EDGE_CASE_TEXTS | {1: " ".join(random_words(random.Random(2), 50_000))}
    cleaned = dict(corpus_pipeline.STAGES)[name](
        spark, documents_with_invalid_ids(spark, texts), folder
    )
    assert to_multiset(cleaned) == to_multiset(documents(spark, texts))


def test_packing_includes_edge_case_rows(spark, folder):
    pieces = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_TEXTS, (None, "x " * 9000)), folder
    )
    assert sorted(piece.n_tokens for piece in pieces.collect()) == [
        0,
        0,
        0,
        1,
        3,
        808,
        8192,
    ]


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, {}).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
