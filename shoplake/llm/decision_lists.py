"""Decision lists: ordered rules of threshold conditions, learned by sequential covering (IREP*; Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every third example is held out from rule growing and used for pruning and validation.
FOLDS = 3
MIN_PRECISION = 0.8
MIN_COVERAGE = 5

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column] | Examples) -> Column | np.ndarray:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Column] | Examples) -> Column | np.ndarray:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE WHEN expression that returns the first matching rule as a string, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples, labels: np.ndarray, min_precision: float = MIN_PRECISION
) -> list[Rule]:
    """Learn rules that identify positive examples, fitting each on the examples not covered by earlier rules.

    Learning stops at the first rule with insufficient coverage or precision.
    """
    rules, uncovered = [], np.ones(len(labels), bool)
    holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % FOLDS == 0
    while conditions := _grow_rule(examples, labels, uncovered & ~holdout):
        rule = _prune_rule(conditions, examples, labels, uncovered & holdout)
        covered = uncovered & rule.holds(examples)
        holdout_labels = labels[covered & holdout]
        if (
            covered.sum() < MIN_COVERAGE
            or not len(holdout_labels)
            or min(holdout_labels.mean(), labels[covered].mean()) < min_precision
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    examples: Examples, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positive examples are covered or no condition has any gain."""
    conditions = []
    while 0 < labels[covered].sum() < covered.sum():
        candidate_splits = (
            _find_best_split(feature, above, values[covered], labels[covered])
            for feature, values in examples.items()
            for above in (True, False)
        )
        gain, _, condition = max(candidate_splits)
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the FOIL gain, relative margin and condition of the best split for one feature and direction."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    if not len(splits):
        return 0.0, 0.0, Condition(feature, above, 0.0)
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / labels.mean()
    )
    last_included, first_excluded = values[
        splits[gains.argmax()] + np.array([0, 1])
    ].tolist()
    margin = abs(last_included - first_excluded) / (
        abs(last_included) + abs(first_excluded)
    )
    return (
        gains.max(),
        margin,
        Condition(feature, above, (last_included + first_excluded) / 2),
    )


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    labels: np.ndarray,
    holdout: np.ndarray,
) -> Rule:
    """Keep the prefix of `conditions` with the highest Laplace-smoothed precision on the holdout set."""

    def precision(rule: Rule) -> float:
        covered_labels = labels[holdout & rule.holds(examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (Rule(tuple(conditions[:size])) for size in range(1, len(conditions) + 1)),
        key=precision,
    )
