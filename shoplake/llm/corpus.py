"""Shared helpers for document operators: ID deduplication, word splitting and span-based text edits."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, exactly as in `bytes.split`.
WORD = r"[^\x20\x09-\x0D]+"
SPANS = "array<struct<start: int, end: int>>"


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that use it as a key.

    Rows with a null ID are dropped. Among duplicates, a row with the maximum `text` is kept. The duplicate
    check reads only the IDs, so texts are not shuffled when the IDs are already unique.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    return (
        docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), F.struct("text")).alias("row"))
        .select("row.*")
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the UTF-8 bytes of `text`, treating null text as empty."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans in an array."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def join_on_doc_id(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `results` to `docs` on `doc_id`. `results` is the smaller side, so a hash join avoids sorting the texts."""
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


def apply_span_edits(
    docs: DataFrame,
    doc_spans: DataFrame,
    edit: Callable[..., Column],
    spans_col: str | None,
) -> DataFrame:
    """Replace `text` with `edit(text, spans)` for documents whose `doc_id` has `spans` in `doc_spans`.

    If `spans_col` is set, that column is added or replaced with the spans. Unmatched documents get an empty array.
    """
    joined = join_on_doc_id(
        docs.select("doc_id", F.struct("*").alias("row")), doc_spans, "left"
    )
    spans, text = F.col("spans"), F.col("row.text")
    edited = F.when(spans.isNull(), text).otherwise(
        edit(F.when(spans.isNotNull(), text), spans)
    )
    row = F.col("row").withField("text", edited)
    if spans_col:
        row = row.withField(spans_col, F.coalesce(spans, F.array()))
    return joined.select(row.alias("row")).select("row.*")
