"""Queries that run the corpus operators on a directory of tables and return counts and digests for comparing runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    bpe,
    jaccard,
    licenses,
    neighbors,
    packing,
    quality,
    secrets,
    sharding,
    substrings,
    suffixes,
)
from shoplake.llm.corpus import total_span_length, text_or_empty, split_words
from shoplake.sources.raw import read_table, read_tables
from shoplake.sources.scratch import scratch_folder

QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBORS = 20
CLOSE_COPY_CONFIG = jaccard.SimilarityConfig(words=3, percent=90)
NUM_SHARDS = 24


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbors.search(neighbors.build_index(embeddings), queries, NUM_NEIGHBORS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, and return word counts and a digest of each remaining text."""
    cleaned = substrings.remove_repeated_passages(
        _read_texts(spark, data_dir), spans_as="removed_spans"
    )
    tokenized = cleaned.select(
        "doc_id", "removed_spans", split_words(text_or_empty()).alias("words")
    )
    n_removed = total_span_length(F.col("removed_spans"))
    return tokenized.select(
        "doc_id",
        (F.size("words") + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    vocabulary = bpe.Vocabulary.load()
    return bpe.decode(
        bpe.encode(_read_texts(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions or quotes. `score` is its highest template containment, or 0."""
    return licenses.scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        _concat_distinct_labels(F.col("mentions.label")).alias("base_labels"),
        _concat_distinct_labels(F.concat("mentions.label", "matches.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def close_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components at 90% Jaccard similarity of three-word shingles."""
    return jaccard.similarity_classes(_read_texts(spark, data_dir), CLOSE_COPY_CONFIG)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in training sequences of 512 to 8,192 tokens, counting a word as a token."""
    return packing.pack_sequences(
        _read_texts(spark, data_dir), F.size(split_words(text_or_empty()))
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings, and return byte and span counts and a digest of each remaining text."""
    n_removed = total_span_length(F.col("removed_spans"))
    return suffixes.remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base checks and the rules learned from `labels`, with rejection reasons."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality.evaluate_quality(
        docs.select("doc_id", "text"), quality.learn_rejection_rules(docs, labels)
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rule"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in random order to 24 shards with equal row counts, and return each document's location."""
    written = sharding.write_shards(
        read_table(spark, data_dir, "documents"),
        f"{scratch_folder(spark)}/shards",
        NUM_SHARDS,
    )
    return written.select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's credentials: counts and a digest of the strong findings, and a list of all findings."""
    strong_spans = F.filter("spans", lambda span: span["strong"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return secrets.find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
