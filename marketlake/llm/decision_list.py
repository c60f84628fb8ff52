"""Learning an ordered list of threshold rules by sequential covering.

Rules are grown by information gain and pruned on a holdout set, as in Cohen, "Fast Effective
Rule Induction" (1995).
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from marketlake.functions.sql import first_matching_label

FeatureColumns = Mapping[str, np.ndarray]

# Every third example of each class is held out from rule growing and used for pruning.
HOLDOUT_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: FeatureColumns) -> np.ndarray:
        return (features[self.statistic] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of conjunctive rules. The first matching rule rejects a row; unmatched rows are kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def conditions(self) -> list[str]:
        """Return each rule as a human-readable SQL condition."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def rejecting_rule(self) -> str:
        """Return a SQL expression for the text of the first matching rule, or null if none matches."""
        return (
            first_matching_label({rule_sql: rule_sql for rule_sql in self.conditions()})
            if self.rules
            else "string(NULL)"
        )


def fit_decision_list(
    features: FeatureColumns,
    is_bad: np.ndarray,
    min_precision: float = 0.6,
    min_support: float = 0.001,
) -> DecisionList:
    """Learn rules one at a time on the uncovered examples, stopping when a rule lacks precision or support.

    A rule must reach ``min_precision`` on both the remaining examples and the holdout set. The bad
    examples it covers must number at least two and at least a ``min_support`` fraction of all examples.
    """
    rules, remaining = [], np.ones(len(is_bad), bool)
    while (remaining & is_bad).any():
        holdout = np.zeros(len(is_bad), bool)
        for class_mask in (remaining & is_bad, remaining & ~is_bad):
            holdout[
                np.flatnonzero(class_mask)[HOLDOUT_STRIDE - 1 :: HOLDOUT_STRIDE]
            ] = True
        rule = _prune_rule(
            _grow_rule(features, is_bad, remaining & ~holdout),
            features,
            is_bad,
            holdout,
        )
        covered = _coverage_mask(rule, features, remaining)
        meets_precision = all(
            is_bad[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & holdout)
        )
        if (
            not rule
            or not meets_precision
            or is_bad[covered].sum() < max(2, min_support * len(is_bad))
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _coverage_mask(
    rule: tuple[Condition, ...], features: FeatureColumns, mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.holds(features) for condition in rule)]
    )


def _grow_rule(
    features: FeatureColumns, is_bad: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add conditions until the rule covers only bad examples or no condition has positive gain."""
    rule = ()
    while (covered & ~is_bad).any():
        candidates = [
            candidate
            for name, values in features.items()
            for above in (True, False)
            if (
                candidate := _find_best_split(
                    name, above, values[covered], is_bad[covered]
                )
            )
        ]
        if not candidates:
            break
        _, condition = max(candidates, key=lambda candidate: candidate[0])
        rule += (condition,)
        covered = covered & condition.holds(features)
    return rule


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[tuple, Condition] | None:
    """Return a (gain, margin) sort key and the highest-gain condition on one statistic, or None if there is no gain."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(is_bad[order])
    split_points = np.flatnonzero(
        (values[1:] != values[:-1]) & (true_positives[:-1] > 0)
    )
    gains = true_positives[split_points] * np.log2(
        true_positives[split_points] / (split_points + 1) / is_bad.mean()
    )
    if gains.max(initial=0) <= 1e-9:
        return None
    low, high = sorted(values[split_points[gains.argmax()] :][:2].tolist())
    return (gains.max(), (high - low) / values.std()), Condition(
        name, above, _round_number_between(low, high)
    )


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval, or else ``low``."""
    midpoint = (low + high) / 2
    rounded_values = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            value
            for value in rounded_values
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    rule: tuple[Condition, ...],
    features: FeatureColumns,
    is_bad: np.ndarray,
    holdout: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix with the best Laplace-smoothed precision on the holdout set."""

    def smoothed_precision(length: int) -> float:
        covered = _coverage_mask(rule[:length], features, holdout)
        return (is_bad[covered].sum() + 1) / (covered.sum() + 2)

    return rule[: max(range(1, len(rule) + 1), key=smoothed_precision, default=0)]
