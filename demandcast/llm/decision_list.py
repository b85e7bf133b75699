"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning.

Implements IREP (Fürnkranz and Widmer, ICML 1994): grow a rule on two thirds of the examples, prune it on the
rest, remove the examples it covers, and repeat.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.llm.labels import wilson_lower_bound

Values = TypeVar("Values", Column, np.ndarray)
Examples = Mapping[str, np.ndarray]

# A rule can fail because of an unlucky grow/prune split, so stop only after this many consecutive failures.
_MAX_ATTEMPTS = 3

# Z-score for a one-sided 95% confidence bound.
_CONFIDENCE_Z_SCORE = 1.645


@dataclass(frozen=True)
class Threshold:
    """A rule condition: ``statistic > limit`` if ``above`` is true, otherwise ``statistic <= limit``."""

    statistic: str
    above: bool
    limit: float

    def holds(self, values: Values) -> Values:
        """Return whether each value of the statistic satisfies the condition."""
        return values > self.limit if self.above else values <= self.limit

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:.6g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of thresholds. The first match rejects a row; unmatched rows are kept."""

    rules: tuple[Rule, ...] = ()

    def describe(self) -> list[str]:
        """Return a readable description of each rule, in order."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the description of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule, description in zip(self.rules, self.describe(), strict=True):
            case_expr = case_expr.when(
                reduce(
                    operator.and_,
                    (cond.holds(statistics[cond.statistic]) for cond in rule),
                ),
                description,
            )
        return case_expr


def learn_decision_list(
    examples: Examples,
    is_positive: np.ndarray,
    *,
    min_precision: float = 0.5,
    max_conditions: int = 4,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that match the positive examples (those to reject). Single-class input yields no rules.

    A rule is accepted if it is right at least as often as it is wrong on the pruning set, and its precision exceeds
    ``min_precision`` with 95% confidence. The confidence bound keeps a few noisy labels from producing a rule.
    """
    rng = np.random.default_rng(seed)
    rules: list[Rule] = []
    failures = 0
    while failures < _MAX_ATTEMPTS and is_positive.any():
        grow_mask = rng.random(len(is_positive)) < 2 / 3
        unpruned_rule = _grow_rule(
            _subset(examples, grow_mask), is_positive[grow_mask], max_conditions
        )
        rule = _prune_rule(
            unpruned_rule, _subset(examples, ~grow_mask), is_positive[~grow_mask]
        )
        covered = (
            _coverage_masks(rule, examples)[-1] if rule else np.zeros_like(is_positive)
        )
        if (
            wilson_lower_bound(
                is_positive[covered].sum(), covered.sum(), _CONFIDENCE_Z_SCORE
            )
            > min_precision
        ):
            rules.append(rule)
            examples = _subset(examples, ~covered)
            is_positive = is_positive[~covered]
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _subset(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _coverage_masks(rule: Sequence[Threshold], examples: Examples) -> list[np.ndarray]:
    """Return a boolean mask of the examples covered by each prefix of ``rule``."""
    return list(
        accumulate(
            (cond.holds(examples[cond.statistic]) for cond in rule), operator.and_
        )
    )


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, max_conditions: int
) -> Rule:
    rule: list[Threshold] = []
    while (
        len(rule) < max_conditions
        and is_positive.any()
        and (cond := _find_best_threshold(examples, is_positive))
    ):
        rule.append(cond)
        covered = cond.holds(examples[cond.statistic])
        examples = _subset(examples, covered)
        is_positive = is_positive[covered]
    return tuple(rule)


def _find_best_threshold(
    examples: Examples, is_positive: np.ndarray
) -> Threshold | None:
    """Return the threshold with the highest positive FOIL gain, or None. Ties go to the widest normalized margin."""
    best, best_score = None, (1e-9, 0.0)
    for name, values in examples.items():
        unique_values, inverse = np.unique(values, return_inverse=True)
        if len(unique_values) < 2:
            continue
        cum_rows = np.cumsum(np.bincount(inverse))[:-1]
        cum_pos = np.cumsum(np.bincount(inverse, is_positive))[:-1]
        splits = {
            False: (cum_rows, cum_pos),
            True: (len(is_positive) - cum_rows, is_positive.sum() - cum_pos),
        }
        for above, (n_rows, n_pos) in splits.items():
            gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_rows / is_positive.mean())
            low, high = unique_values[gains.argmax() :][:2]
            score = (gains.max(), (high - low) / values.std())
            if score > best_score:
                best = Threshold(name, above, float(low + high) / 2)
                best_score = score
    return best


def _prune_rule(rule: Rule, examples: Examples, is_positive: np.ndarray) -> Rule:
    """Return the shortest prefix maximizing true minus false positives, or an empty rule if that is negative."""
    scores = [
        2 * is_positive[covered].sum() - covered.sum()
        for covered in _coverage_masks(rule, examples)
    ]
    return rule[: int(np.argmax(scores)) + 1] if scores and max(scores) >= 0 else ()
