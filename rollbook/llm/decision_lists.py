"""Ordered threshold rules, learned by sequential covering and applied as a Spark expression.

This is incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995). A rule is grown
on two thirds of the examples and pruned on the rest, and the examples that it covers are removed
before the next rule is learned.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from math import sqrt
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    """A predicate: `feature > threshold` if `above` is set, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(features: Mapping[str, np.ndarray], labels: np.ndarray) -> list[Rule]:
    """Learn rules that cover the positive examples. The input should be in random order.

    Learning stops at the first rule with no positive margin on its holdout examples, or whose margin
    over all its examples is not significant. Returns no rules unless both classes are present.
    """
    holdout = np.arange(len(labels)) % 3 == 2
    remaining = np.ones(len(labels), np.bool_)
    rules: list[Rule] = []
    while conditions := _grow_rule(features, labels, remaining & ~holdout):
        # Prefixes are ordered by length, so ties go to the shortest rule.
        prefixes = [Rule(conditions[:size]) for size in range(1, len(conditions) + 1)]
        rule = max(
            prefixes,
            key=lambda r: _positive_margin(
                labels[r.holds(features) & remaining & holdout]
            ),
        )
        covered = rule.holds(features) & remaining
        if _positive_margin(labels[covered & holdout]) <= 0:
            break
        if _positive_margin(labels[covered]) < 2 * sqrt(covered.sum()):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _positive_margin(labels: np.ndarray) -> int:
    """Return the number of positive examples minus the number of negative ones."""
    return 2 * int(labels.sum()) - len(labels)


def _grow_rule(
    features: Features, labels: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only positives are covered or there is no gain."""
    conditions: list[Condition] = []
    while labels[covered].any() and not labels[covered].all():
        candidates = (
            _best_threshold(name, above, values[covered], labels[covered])
            for name, values in features.items()
            for above in (True, False)
        )
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return tuple(conditions)


def _best_threshold(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Condition]:
    """Return the gain and condition of the midpoint split with the highest FOIL information gain."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = (
        true_positives
        * np.log2(precision / labels.mean())
        * (values[:-1] != values[1:])
    )
    best_index = gains.argmax()
    return float(gains[best_index]), Condition(
        feature, above, float(values[best_index : best_index + 2].mean())
    )
