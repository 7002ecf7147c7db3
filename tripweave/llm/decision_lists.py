"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown one condition at a time by information gain on two thirds of the examples, then pruned to the
prefix that scores best on the held-out third (Cohen, "Fast effective rule induction", 1995). The examples it covers
are removed and the next rule is learned from the rest. Each step is a single Spark aggregation over all remaining
examples, and only a histogram is collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    lit,
    log2,
    pmod,
    posexplode,
    when,
    xxhash64,
)

_BINS_PER_DOUBLING = 8
_FOLDS = 3


class Condition(NamedTuple):
    """A predicate on one feature: `feature > threshold` if `above` is true, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        feature = col(self.feature)
        return feature > self.threshold if self.above else feature <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


class DecisionList(NamedTuple):
    """An ordered list of rules, each a conjunction of conditions. The first matching rule applies."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(_covers(rule), " AND ".join(map(str, rule)))
        return case_expr


class _RuleCoverage(NamedTuple):
    positives: int
    negatives: int

    @property
    def precision(self) -> float:
        return self.positives / max(1, self.positives + self.negatives)


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that predict when the boolean `label_col` is true. `features` must be finite and non-negative.

    Training stops when the best next rule has a precision below `min_precision` or fewer than `min_support` true
    positives. The result is independent of row order and partitioning.
    """
    is_positive = col(label_col)
    is_holdout = pmod(xxhash64(*features), lit(_FOLDS)) == 0
    rules = []
    while unpruned_rule := _grow_rule(
        examples.where(~is_holdout), features, is_positive
    ):
        rule, coverage = _prune_rule(examples, unpruned_rule, is_positive, is_holdout)
        if coverage.positives < min_support or coverage.precision < min_precision:
            break
        rules.append(rule)
        examples = examples.where(~_covers(rule))
    return DecisionList(tuple(rules))


def _covers(rule: Rule) -> Column:
    return reduce(and_, (condition.holds() for condition in rule), lit(True))


def _grow_rule(
    examples: DataFrame, features: Sequence[str], is_positive: Column
) -> Rule:
    """Greedily add the highest-gain condition until no negatives are covered or no condition improves precision."""
    rule = ()
    while True:
        histograms = _histograms(examples.where(_covers(rule)), features, is_positive)
        candidates = [
            split
            for feature, bins in histograms.items()
            for split in _candidate_splits(feature, bins)
        ]
        if not candidates:
            return rule
        _, _, condition, coverage = max(candidates)
        rule += (condition,)
        if not coverage.negatives:
            return rule


def _histograms(
    examples: DataFrame, features: Sequence[str], is_positive: Column
) -> dict[str, list[Row]]:
    """Return each feature's sorted non-empty bins. Log-scale binning keeps the bin count independent of row count."""
    values = examples.select(
        is_positive.alias("is_positive"),
        posexplode(array(*(col(feature).cast("double") for feature in features))).alias(
            "feature", "value"
        ),
    )
    bins = values.groupBy("feature", floor(log2("value") * _BINS_PER_DOUBLING)).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count_if("is_positive").alias("positives"),
        count_if(~col("is_positive")).alias("negatives"),
    )
    histograms = defaultdict(list)
    for row in sorted(bins.collect(), key=lambda row: row.low):
        histograms[features[row.feature]].append(row)
    return histograms


def _candidate_splits(
    feature: str, bins: list[Row]
) -> Iterator[tuple[float, float, Condition, _RuleCoverage]]:
    """Yield (gain, relative gap between bins, condition, coverage) for each split that improves precision."""
    total = _RuleCoverage(
        sum(row.positives for row in bins), sum(row.negatives for row in bins)
    )
    left = _RuleCoverage(0, 0)
    for lower, upper in pairwise(bins):
        left = _RuleCoverage(
            left.positives + lower.positives, left.negatives + lower.negatives
        )
        right = _RuleCoverage(
            total.positives - left.positives, total.negatives - left.negatives
        )
        for above, coverage in ((False, left), (True, right)):
            if coverage.precision > total.precision:
                gain = coverage.positives * math.log2(
                    coverage.precision / total.precision
                )
                condition = Condition(
                    feature, above, _round_number_between(lower.high, upper.low)
                )
                yield gain, 1 - lower.high / upper.low, condition, coverage


def _round_number_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits (at least two) that keep it in [low, high)."""
    candidates = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(2, 18))
    return next((candidate for candidate in candidates if low <= candidate < high), low)


def _prune_rule(
    examples: DataFrame, rule: Rule, is_positive: Column, is_holdout: Column
) -> tuple[Rule, _RuleCoverage]:
    """Return the prefix with the best holdout accuracy and its overall coverage, breaking ties by overall accuracy."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]

    def count_labels(covered: Column) -> Column:
        return array(count_if(covered & is_positive), count_if(covered & ~is_positive))

    counts = (
        array(count_labels(_covers(prefix) & is_holdout), count_labels(_covers(prefix)))
        for prefix in prefixes
    )
    coverages = dict(
        zip(prefixes, examples.agg(array(*counts)).collect()[0][0], strict=True)
    )
    best = max(
        prefixes,
        key=lambda prefix: [
            positives - negatives for positives, negatives in coverages[prefix]
        ],
    )
    return best, _RuleCoverage(*coverages[best][-1])
