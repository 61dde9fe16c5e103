"""Tests for text statistics against brute force, and for learned quality rules on held-out data."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import quality
from shoplake.llm.decision_lists import Condition, Rule, learn_rules
from shoplake.session import create_local_dataframe
from shoplake.sources.raw import read_tables
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
)
from tests.support import to_multiset, data_dir, collect_by_key, get_physical_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "ab ", "\n", "\r\n", "\x0b", "#", "<\U0001f600", "\xa0"]
    texts = (
        dict(
            enumerate(
                "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
            )
        )
        | EDGE_CASE_TEXTS
    )
    texts[500] = " ".join(random_words(rng, 100_000, vocabulary=60))
    actual = collect_by_key(
        quality.evaluate_quality(documents(spark, texts), []), "doc_id", *COUNT_COLUMNS
    )
    assert actual == {
        doc_id: brute_force.text_counts(text) for doc_id, text in texts.items()
    }


def test_values_at_thresholds_pass_and_first_violated_rule_is_reported(spark):
    words = [f"w{i}" for i in range(50)]
    texts = [
        words,
        words[1:],
        ["x"] * 25 + words[:25],
        ["x"] * 26 + words[:25],
        [*words, "#!"],
        [*words, "!"],
    ]
    docs = documents(
        spark,
        dict(enumerate(map(" ".join, texts))),
        (None, " ".join(words)),
        (0, " ".join(words)),
    )
    rules = [
        Rule((Condition(name, True, 0),))
        for name in ("symbols_per_word", "exclamations_per_word")
    ]
    evaluated = quality.evaluate_quality(docs.filter("doc_id > 0"), rules)
    assert to_multiset(
        evaluated, "doc_id", "base_failed", "kept", "broken_rule"
    ).keys() == {
        (1, True, False, None),
        (2, False, True, None),
        (3, True, False, None),
        (4, False, False, "symbols_per_word > 0"),
        (5, False, False, "exclamations_per_word > 0"),
    }
    filtered = quality.filter_by_rules(docs, rules)
    assert to_multiset(filtered, "doc_id", *CONFLICTING_COLUMNS) == {
        (0, *CONFLICTING_COLUMNS): 2,
        (2, *CONFLICTING_COLUMNS): 1,
        (None, *CONFLICTING_COLUMNS): 1,
    }
    assert (
        not re.search("Exchange|Python|Arrow", plan := get_physical_plan(filtered))
        and plan.count("sort_array") == 1
    )


def test_learn_rules_recovers_conjunction_and_threshold_despite_label_noise():
    rng = np.random.default_rng(2)
    train_features, test_features = (
        {name: rng.random(4000) for name in "abcd"} for _ in range(2)
    )

    def get_true_labels(features):
        return (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    rules = learn_rules(
        train_features, get_true_labels(train_features) ^ (rng.random(4000) < 0.03)
    )
    predicted = np.any([rule.holds(test_features) for rule in rules], axis=0)
    assert (predicted == get_true_labels(test_features)).mean() > 0.99 and len(
        rules
    ) <= 4


def test_learned_rules_generalize_to_held_out_documents(spark):
    docs, labels = read_tables(spark, data_dir("sf0.1"), "documents", "labels")
    is_train = F.col("doc_id") % 2 == 0
    rules = quality.learn_rejection_rules(
        docs, labels.filter(is_train), sample_size=1500
    )
    test_docs = docs.join(labels.filter(~is_train), "doc_id")
    filtered_counts = to_multiset(quality.filter_by_rules(test_docs, rules), "quality")
    total_counts = to_multiset(test_docs, "quality")
    baseline_counts = to_multiset(quality.filter_by_rules(test_docs, []), "quality")
    assert (
        filtered_counts[(1,)] >= 0.99 * baseline_counts[(1,)]
        and filtered_counts[(0,)] <= 0.05 * total_counts[(0,)] < baseline_counts[(0,)]
    )


def test_learns_no_rules_without_examples_of_both_classes(spark):
    labels = create_local_dataframe(
        spark,
        [(None, 0), (-1, None), (-2, 0), (-2, 1), (7, 1)],
        "doc_id long, quality int",
    )
    assert (
        quality.learn_rejection_rules(documents(spark, EDGE_CASE_TEXTS), labels) == []
    )
    assert (
        quality.evaluate_quality(
            documents(spark, {}),
            quality.learn_rejection_rules(documents(spark, {}), labels),
        ).collect()
        == []
    )
