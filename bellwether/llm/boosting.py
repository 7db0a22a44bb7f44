"""Gradient-boosted trees for binary classification, trained by aggregation and scored as one SQL expression.

Trees are grown level-wise from gradient and Hessian histograms of the logistic loss, as in Chen and Guestrin,
"XGBoost" (2016). Spark aggregates the histograms over all rows, so the data collected to the driver is bounded by
the number of nodes, features and bins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bellwether.functions.expressions import evaluated_once
from bellwether.runtime import stored

MAX_BIN = 255
# Derivatives are summed as fixed-point integers so that summation order cannot affect ties between splits.
_FIXED_POINT_SCALE = 2**20


@dataclass
class Tree:
    """A decision tree rooted at node 1. Rows go from node n to 2n if feature <= threshold, otherwise to 2n + 1."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql: Callable[[int], str], node: int = 1) -> str:
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        return f"if({feature} <= {threshold}, {self.sql(leaf_sql, 2 * node)}, {self.sql(leaf_sql, 2 * node + 1)})"

    def value_sql(self) -> str:
        return self.sql(lambda node: f"{self.values[node]!r}D")


class _Split(NamedTuple):
    gain: float
    feature: int
    bound: int
    steps: tuple[float, float]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose outputs are added to the initial log-odds."""

    start: float
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        trees: int = 10,
        depth: int = 3,
        learning_rate: float = 0.5,
        l2: float = 1.0,
        min_gain: float = 1.0,
    ) -> BoostedTrees:
        """Train on all rows. Features must be non-null integer bins from 0 to ``MAX_BIN``, and the label boolean.

        Training stops early when no split reaches ``min_gain``. A model trained on empty input always predicts 0.5.
        """
        bins = (
            F.expr(f"greatest(least({name}, {MAX_BIN}), 0) AS {name}")
            for name in features
        )
        counts_df = stored(
            df.groupBy(*bins).agg(
                F.expr("count(*) AS _rows"), F.count_if(label).alias("_positives")
            )
        )
        total, positives = counts_df.selectExpr(
            "coalesce(sum(_rows), 0)", "coalesce(sum(_positives), 0)"
        ).first()
        model = cls(math.log((positives + 1) / (total - positives + 1)), [])
        while len(model.trees) < trees:
            tree = Tree()
            for level in range(depth):
                histograms = model._histograms(counts_df, features, tree, level)
                best_splits = {
                    node: _find_best_split(list(rows), l2)
                    for node, rows in groupby(histograms, lambda row: row.node)
                }
                valid_splits = {
                    node: split
                    for node, split in best_splits.items()
                    if split and split.gain >= min_gain
                }
                for node, split in valid_splits.items():
                    tree.splits[node] = features[split.feature], split.bound
                    tree.values[2 * node], tree.values[2 * node + 1] = (
                        learning_rate * step for step in split.steps
                    )
                if not valid_splits:
                    break
            if not tree.splits:
                break
            model.trees.append(tree)
        return model

    def probability(self) -> Column:
        """Return the predicted probability of the positive class, computed from the feature columns."""
        log_odds = " + ".join(
            [f"{self.start!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({log_odds})))")

    def _histograms(
        self, counts_df: DataFrame, features: Sequence[str], tree: Tree, level: int
    ) -> list[Row]:
        scored_df = evaluated_once(
            counts_df, _chance=self.probability(), _node=F.expr(tree.sql(str))
        )
        derivatives_df = scored_df.filter(f"_node >= {2**level}").selectExpr(
            "_node AS node",
            f"posexplode(array({', '.join(features)})) AS (feature, bin)",
            f"bigint({_FIXED_POINT_SCALE} * (_positives - _rows * _chance)) AS residual",
            f"bigint({_FIXED_POINT_SCALE} * _rows * _chance * (1 - _chance)) AS weight",
        )
        agg_exprs = (
            F.expr(f"sum({name}) / {_FIXED_POINT_SCALE} AS {name}")
            for name in ("residual", "weight")
        )
        return sorted(
            derivatives_df.groupBy("node", "feature", "bin").agg(*agg_exprs).collect()
        )


def _find_best_split(histograms: list[Row], l2: float) -> _Split | None:
    """Return a node's highest-gain split, breaking ties by first feature and then lowest threshold."""
    splits = []
    for feature, group in groupby(histograms, lambda row: row.feature):
        bins = list(group)
        residual = sum(row.residual for row in bins)
        weight = sum(row.weight for row in bins)
        left_residual = left_weight = 0.0
        for row in bins[:-1]:
            left_residual = left_residual + row.residual
            left_weight = left_weight + row.weight
            left_step = left_residual / (left_weight + l2)
            right_step = (residual - left_residual) / (weight - left_weight + l2)
            gain = (
                left_step * left_residual
                + right_step * (residual - left_residual)
                - residual**2 / (weight + l2)
            )
            splits.append(_Split(gain, feature, row.bin, (left_step, right_step)))
    return max(splits, key=lambda split: split.gain, default=None)
