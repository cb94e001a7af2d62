"""A quality classifier that is a short list of weighted, readable rules.

It follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008): every path from
the root of a boosted tree is a candidate rule, and a lasso keeps the few that matter. Those are
compiled into one column expression over the statistics of a text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm import lasso, text_statistics, trees
from moodwire.llm.text_statistics import FEATURES, MAX_TRAINING_ROWS
from moodwire.llm.texts import unique_column_name

MIN_SCORE = 0.7
PENALTY = 0.002
RULE_TREES = trees.BoostingParams(trees=30)


class Condition(NamedTuple):
    """A feature is above a threshold, or else at most that."""

    feature: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """The log-odds of good quality: ``intercept`` plus the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def compile(self, features: Column) -> Column:
        """The chance of good quality, as built-in expressions over a struct of features."""
        terms = (
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        strongest_first = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{w:+.2f} if {' and '.join(map(str, rule))}" for rule, w in strongest_first
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = PENALTY,
    settings: trees.BoostingParams = RULE_TREES,
) -> RuleEnsemble:
    """Learn rules from the ``quality`` labels of a sample of at most ``max_rows`` documents.

    A higher ``penalty`` leaves fewer rules. Without any usable label there are none, and every
    text with a word scores 0.9.
    """
    return fit(
        *text_statistics.sample_training_data(docs, labels, max_rows), penalty, settings
    )


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float = PENALTY,
    settings: trees.BoostingParams = RULE_TREES,
) -> RuleEnsemble:
    """Like :func:`train`, for a sample that has been measured already."""
    forest = trees.fit(features, labels, [0] * len(FEATURES), settings)
    columns = dict(zip(FEATURES, features.T))
    # Of the rules that divide the sample in the same way, the shortest stands for all.
    candidates: dict[bytes, Rule] = {}
    for rule in sorted(
        (path for root in forest.roots for path in _paths(forest, root)), key=len
    ):
        rows = _evaluate_rule(rule, columns)
        candidates.setdefault(np.packbits(rows ^ rows[0]).tobytes(), rule)
    rules = list(candidates.values())
    inputs = np.array([_evaluate_rule(rule, columns) for rule in rules]).reshape(
        len(rules), len(labels)
    )
    intercept, weights = lasso.fit(inputs.T, labels, penalty)
    return RuleEnsemble(
        float(intercept), {r: w for r, w in zip(rules, weights.tolist()) if w}
    )


def score(docs: DataFrame, model: RuleEnsemble, column: str = "score") -> DataFrame:
    """Add or replace ``column``: the chance from 0 to 1 that a whole text is of good quality.

    Nothing but the text is looked at, and nothing is shuffled. A text that is null or has no word
    scores 0. Every row is kept, with its other columns.
    """
    working = unique_column_name(docs, f"_{column}_features")
    features = F.col(working)
    chance = F.when(features["words"] > 0, model.compile(features)).otherwise(0.0)
    measured = docs.withColumn(working, text_statistics.extract_features())
    return measured.withColumn(column, chance).drop(working)


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """The rows, unchanged, whose :func:`score` is ``min_score`` or more."""
    working = unique_column_name(docs, "_score")
    return score(docs, model, working).filter(F.col(working) >= min_score).drop(working)


def _evaluate_rule[Values: (Column, np.ndarray)](
    rule: Rule, features: Column | dict[str, Values]
) -> Values:
    """Evaluate a rule on named arrays, or compile it over a struct column."""
    tests = (
        features[name] > threshold if is_above else features[name] <= threshold
        for name, is_above, threshold in rule
    )
    return reduce(and_, tests)


def _paths(forest: trees.Forest, node: int, path: Rule = ()) -> Iterator[Rule]:
    """The rule of each node below ``node``, without conditions that a later one makes idle."""
    if forest.left[node] == node:
        return
    name = list(FEATURES)[forest.feature[node]]
    for is_above, child in ((False, forest.left[node]), (True, forest.right[node])):
        earlier = (
            old for old in path if (old.feature, old.is_above) != (name, is_above)
        )
        rule = (*earlier, Condition(name, is_above, float(forest.threshold[node])))
        yield rule
        yield from _paths(forest, child, rule)
