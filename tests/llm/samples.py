"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import create_local_dataframe

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "spans",
    "counts",
    "size",
    "rank",
    "start",
    "count",
    "bucket",
    "group",
    "label",
    "word",
    "vector",
)
EDGE_CASE_TEXTS = {
    -1: None,
    -2: "",
    -3: " \t\n",
    -4: "word",
    2**62: "\u00a0café\x1c\U0001f600 x\x0by\x00",
}


def documents(spark: SparkSession, texts: dict, *extra_rows: tuple) -> DataFrame:
    """Build a DataFrame from `texts` and extra (ID, text) rows, with each conflicting column set to its own name."""
    df = create_local_dataframe(
        spark, [*texts.items(), *extra_rows], "doc_id long, text string"
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents_with_invalid_ids(spark: SparkSession, texts: dict) -> DataFrame:
    """Build `documents` plus rows that document-level operators must drop: a null ID, a duplicate row and a duplicate ID with null text."""
    doc_id, text = max(texts.items(), key=lambda item: len(item[1] or ""))
    return documents(spark, texts, (None, text), (doc_id, text), (doc_id, None))


def random_words(rng: random.Random, size: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(size)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(
            rng, rng.choice([0, 1, 1]), vocabulary=5
        )
    return words


def generate_overlapping_sequences(
    seed: int, count: int, segment_length: int, alphabet: str
) -> list[list[str]]:
    """Generate sequences by concatenating overlapping slices of a shared source, single-symbol runs and noise."""
    rng = random.Random(seed)
    source = rng.choices(alphabet, k=12 * segment_length)

    def generate_segment() -> list[str]:
        size = rng.randrange(2 * segment_length)
        start = rng.randrange(len(source))
        candidates = (
            source[start : start + size],
            rng.choices(alphabet, k=size),
            [alphabet[0]] * size,
        )
        return rng.choices(candidates, weights=[6, 3, 1])[0]

    return [
        [symbol for _ in range(rng.randint(1, 4)) for symbol in generate_segment()]
        for _ in range(count)
    ]
