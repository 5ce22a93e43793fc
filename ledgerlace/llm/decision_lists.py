"""Decision list learning by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995).

Each rule is grown one threshold condition at a time on two thirds of the examples, then pruned on
the other third. The examples it covers are removed, and the next rule is learned from the rest.

Examples are neither sampled nor collected to the driver: each step runs one aggregation that builds
a histogram per feature over fixed logarithmic bins, so its size is independent of the example count.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Adjacent grid thresholds differ by about 4%. Values below the minimum are treated as zero.
STEPS_PER_DOUBLING = 16
MIN_GRID_VALUE = 2.0**-12


class Condition(NamedTuple):
    """A threshold predicate: ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Coverage(NamedTuple):
    """Counts of positive and negative examples in the growing and pruning sets."""

    grow_positive: int = 0
    grow_negative: int = 0
    prune_positive: int = 0
    prune_negative: int = 0

    def plus(self, other: "Coverage", factor: int = 1) -> "Coverage":
        """Return ``self + factor * other``, computed element-wise."""
        return Coverage(*(a + factor * b for a, b in zip(self, other)))

    @property
    def positive(self) -> int:
        """The number of positive examples across both sets."""
        return self.grow_positive + self.prune_positive


class Rule(NamedTuple):
    """A conjunction of conditions, with counts of the examples for which it is the first match."""

    conditions: tuple[Condition, ...]
    coverage: Coverage = Coverage()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that predict the positive class from named, non-negative numeric features."""

    features: Mapping[str, Column]
    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null."""
        case_expr = F.when(F.lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(self.meets(rule), str(rule))
        return case_expr

    def meets(self, rule: Rule) -> Column:
        """Build a predicate for rows meeting all conditions of ``rule``, treating null features as zero."""
        predicate = F.lit(True)
        for feature, above, threshold in rule.conditions:
            value = F.coalesce(self.features[feature], F.lit(0))
            predicate &= value > threshold if above else value <= threshold
        return predicate


def learn_decision_list(
    examples: DataFrame,
    features: Mapping[str, Column],
    is_positive: Column,
    split_key: Column,
    max_rules: int = 10,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_positives: int = 2,
) -> DecisionList:
    """Learn rules that identify the positive class, scanning ``examples`` once per condition.

    A hash of ``split_key`` assigns each example to the growing or pruning set. Training stops at the
    first rule that fails validation on the pruning set or falls below ``min_precision`` or
    ``min_positives``. No rules are learned unless both classes are present. Ties between conditions
    are broken by widest margin, then feature order; ties between rules go to the shortest.
    """
    model = DecisionList(features)
    in_prune_set = F.pmod(F.xxhash64(split_key), F.lit(3)) == 0
    coverage_index = 2 * in_prune_set.cast("int") + (~is_positive).cast("int")
    while len(model.rules) < max_rules:
        uncovered = examples.filter(model.first_match().isNull())
        candidates = list(_grow_rule(uncovered, model, coverage_index, max_conditions))
        if not candidates:
            break
        rule = max(
            candidates,
            key=lambda r: r.coverage.prune_positive - r.coverage.prune_negative,
        )
        if not _is_acceptable_rule(rule, min_precision, min_positives):
            break
        model = replace(model, rules=(*model.rules, rule))
    return model


def _grow_rule(
    examples: DataFrame,
    model: DecisionList,
    coverage_index: Column,
    max_conditions: int,
) -> Iterator[Rule]:
    """Yield the rule after each added condition, stopping once it covers no negatives in the growing set."""
    rule = Rule(())
    while len(rule.conditions) < max_conditions:
        histograms = _compute_histograms(
            examples.filter(model.meets(rule)), model.features, coverage_index
        )
        splits = [
            split
            for name in model.features
            for split in _candidate_splits(name, histograms[name])
        ]
        best_split = max(
            splits, key=lambda split: (split.gain, split.margin), default=None
        )
        if best_split is None or best_split.gain <= 0:
            return
        rule = Rule((*rule.conditions, best_split.condition), best_split.coverage)
        yield rule
        if not rule.coverage.grow_negative:
            return


def _is_acceptable_rule(rule: Rule, min_precision: float, min_positives: int) -> bool:
    coverage = rule.coverage
    # With few labels, a rule may match nothing in the pruning set. If so, accept only single-condition rules.
    is_untested = coverage.prune_positive == coverage.prune_negative == 0
    is_validated = coverage.prune_positive > coverage.prune_negative
    meets_thresholds = coverage.positive >= max(
        min_positives, min_precision * sum(coverage)
    )
    return meets_thresholds and (
        is_validated or is_untested and len(rule.conditions) == 1
    )


def _compute_histograms(
    examples: DataFrame, features: Mapping[str, Column], coverage_index: Column
) -> dict[str, list[tuple[int, Coverage]]]:
    """Return each feature's non-empty bins in ascending order, with their example counts."""
    feature_bins = [
        F.struct(
            F.lit(name).alias("feature"),
            F.rint(
                STEPS_PER_DOUBLING * F.log2(F.greatest(value, F.lit(MIN_GRID_VALUE)))
            ).alias("step"),
        )
        for name, value in features.items()
    ]
    count_exprs = [
        F.count_if(F.col("kind") == index) for index in range(len(Coverage._fields))
    ]
    binned = examples.select(
        coverage_index.alias("kind"), F.inline(F.array(*feature_bins))
    )
    histograms = defaultdict(list)
    for name, bin_id, *counts in sorted(
        binned.groupBy("feature", "step").agg(*count_exprs).collect()
    ):
        histograms[name].append((int(bin_id), Coverage(*counts)))
    return histograms


class _Split(NamedTuple):
    condition: Condition
    coverage: Coverage
    gain: float
    margin: int


def _candidate_splits(
    feature: str, histogram: list[tuple[int, Coverage]]
) -> Iterator[_Split]:
    """Yield the ``>`` and ``<=`` splits at the midpoint between each pair of consecutive non-empty bins."""
    total = Coverage(*map(sum, zip(*(coverage for _, coverage in histogram))))
    below = Coverage()
    for (bin_id, coverage), (next_bin_id, _) in zip(histogram, histogram[1:]):
        below = below.plus(coverage)
        threshold = fmean(
            2 ** (edge / STEPS_PER_DOUBLING)
            for edge in (bin_id + 0.5, next_bin_id - 0.5)
        )
        for above, covered in ((True, total.plus(below, -1)), (False, below)):
            yield _Split(
                Condition(feature, above, threshold),
                covered,
                _foil_gain(total, covered),
                next_bin_id - bin_id,
            )


def _foil_gain(before: Coverage, after: Coverage) -> float:
    """Compute the FOIL information gain of adding a condition, measured on the growing set."""
    if not after.grow_positive:
        return 0.0
    old_precision, new_precision = (
        c.grow_positive / (c.grow_positive + c.grow_negative) for c in (before, after)
    )
    return after.grow_positive * math.log2(new_precision / old_precision)
