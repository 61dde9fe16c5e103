"""A quality filter whose rules are learned from labelled documents and can be read by a person.

The rules become one conditional expression, so filtering is a scan without any shuffle or Python.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.corpus import text_or_empty
from shoplake.llm.decision_lists import MIN_PRECISION, Rule, first_match, learn_rules
from shoplake.llm.text_statistics import text_counts, text_features

SAMPLE_SIZE = 20_000
# Whatever was learned, a document fails with fewer words, or with more of them in repeated windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def learn_rejection_rules(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    min_precision: float = MIN_PRECISION,
) -> list[Rule]:
    """Rules that reject documents like those whose `quality` in `labels` is 0, and which the fixed limits let pass.

    They are fitted on the statistics of at most `sample_size` labelled documents, chosen by a hash of `doc_id`; that
    bounds what is broadcast and collected. Labels with a null id or quality, or without a document, are ignored, and
    of several for one id the lowest counts. Without examples of both kinds there are no rules.
    """
    known = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("poor"))
    )
    chosen = (
        known.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    sample = _with_text_counts(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    )
    features = text_features(F.col("counts"))
    undecided = sample.filter(~_fails_base_checks(F.col("counts")))
    values = undecided.select(
        "row.doc_id", "row.poor", F.array(*features.values()).alias("values")
    )
    rows = sorted(
        values.groupBy("doc_id", "poor").agg(F.max("values").alias("values")).collect()
    )
    matrix = np.array([row["values"] for row in rows], float).reshape(-1, len(features))
    poor = np.array([row["poor"] for row in rows], bool)
    return learn_rules(dict(zip(features, matrix.T, strict=True)), poor, min_precision)


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per row `doc_id`, the `text_counts`, `base_failed`, `kept`, and the text of the first rule that it breaks.

    `base_failed` tells whether a fixed limit is broken, and `kept` that neither these nor a rule are. Every row is
    judged by itself, whatever its id and however long. A null text counts as empty, and so fails. A value exactly at a
    limit passes it. Other columns are ignored, and no rows give no rows.
    """
    verdicts = _quality_result_columns(F.col("counts"), rules)
    return _with_text_counts(docs).select(
        "row.doc_id",
        "counts.*",
        *(value.alias(name) for name, value in verdicts.items()),
    )


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that `judge` keeps, with all their columns."""
    return (
        _with_text_counts(docs)
        .filter(_quality_result_columns(F.col("counts"), rules)["kept"])
        .select("row.*")
    )


def _with_text_counts(docs: DataFrame) -> DataFrame:
    """Each `row` with its `counts`. Coming from a generator, they aren't computed again by every test on them."""
    counts = F.inline_outer(
        F.array(F.struct(text_counts(text_or_empty()).alias("counts")))
    )
    return docs.select(F.struct("*").alias("row"), counts)


def _fails_base_checks(counts: Column) -> Column:
    repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | repetitive


def _quality_result_columns(counts: Column, rules: Sequence[Rule]) -> dict[str, Column]:
    base_failed = _fails_base_checks(counts)
    broken_rule = first_match(rules, text_features(counts))
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & broken_rule.isNull(),
        "broken_rule": broken_rule,
    }
