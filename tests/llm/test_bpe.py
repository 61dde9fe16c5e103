"""Tests for the DuckDB BPE tokenizer: parity with tiktoken and encode/decode round trips."""

import random

import pytest
import tiktoken

from shoplake.llm import bpe
from shoplake.session import create_local_dataframe
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "BYTES_PER_CHUNK", 3000)
    monkeypatch.setattr(bpe, "CACHED_WORDS", 50)
    rng = random.Random(1)
    fragments = [
        *"aeist 0'\n\t.\x00\x1c\x85\xa0 é中\U0001f600\u0301²",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    texts = (
        dict(
            enumerate(
                "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)
            )
        )
        | EDGE_CASE_TEXTS
    )
    texts |= {
        500: "a" * 20_001,
        501: "".join(rng.choices("etaoin", k=9000)),
        502: " ".join(random_words(rng, 30_000)),
    }
    texts |= {503: "=" * 127 + " " + "ab" * 63}
    texts[504] = "".join(
        f"{chr(code)}'s" for code in (*range(0x80, 0xD800), *range(0xE000, 0x40000, 7))
    )
    docs = documents(spark, texts, (None, "no id"), (1, "twice"), (1, "twice"))
    rows = bpe.decode(
        bpe.encode(docs.withColumnRenamed("size", "token_ids"), vocabulary), vocabulary
    ).collect()
    tokenizer = tiktoken.Encoding(
        "model",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    assert (
        len(rows) == len(texts) + 3
        and rows[0][CONFLICTING_COLUMNS[0]] == CONFLICTING_COLUMNS[0]
    )
    for row in rows:
        assert (
            row.token_ids == tokenizer.encode_ordinary(row.text or "")
            and row.decoded == (row.text or "").encode()
        )


def test_leftmost_pair_merges_first_on_rank_tie(spark):
    ranks = {bytes([value]): value for value in range(256)} | {
        b"aa": 256,
        b"ab": 257,
        b"xyz": 258,
    }
    encoded = bpe.encode(
        documents(spark, {1: "aaab", 2: "xyz", 3: "xyzx"}), bpe.Vocabulary(ranks)
    )
    assert sorted(row.token_ids for row in encoded.collect()) == [
        list(b"xyzx"),
        [256, 257],
        [258],
    ]


def test_decode_skips_unknown_and_null_token_ids(spark, vocabulary):
    df = create_local_dataframe(
        spark, [(None,), ([64, None, -1, 10**6, 65],)], "token_ids array<int>"
    )
    assert to_multiset(bpe.decode(df, vocabulary), "decoded") == {
        (b"",): 1,
        (b"ab",): 1,
    }


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, {}), vocabulary), vocabulary).collect()
        == []
    )
