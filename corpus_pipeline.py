"""Corpus pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns and
keep `n_chars` in sync with the text. From the second stage on, `doc_id` is unique: null ids are dropped, and duplicate
ids resolve to the row with the maximum text value. Text is never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import jaccard, packing, quality, secrets, substrings
from shoplake.llm.corpus import text_or_empty, split_words
from shoplake.session import build_session
from shoplake.sources.raw import read_table
from shoplake.sources.scratch import Workspace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or rejected by rules learned from the labels."""
    return quality.filter_by_rules(
        docs, quality.learn_rejection_rules(docs, read_table(spark, data_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Documents with no words are retained.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages of 50+ words from all but the first document containing them. No document is dropped."""
    return _update_char_count(substrings.remove_repeated_passages(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials and credential fragments with a placeholder. No document is dropped."""
    return _update_char_count(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, counting one token per word. Documents with no words get no sequence."""
    return packing.pack_sequences(docs, F.size(split_words(text_or_empty())))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.save(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir))


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="new folder, which gets one folder of Parquet files per stage"
    )
    args, spark = parser.parse_args(), build_session()
    docs = read_table(spark, args.data, "documents")
    for name, stage in STAGES:
        stage(spark, docs, args.data).write.parquet(f"{args.output}/{name}")
        docs = spark.read.parquet(f"{args.output}/{name}")


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
