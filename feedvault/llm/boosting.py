"""Small gradient-boosted trees: fitted on counted feature combinations, applied as SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tree:
    """``low`` applies where the feature is at most ``limit``, else ``high``; a leaf is a number."""

    feature: int
    limit: int
    low: Tree | float
    high: Tree | float


@dataclass(frozen=True)
class Model:
    start: float
    trees: tuple[Tree, ...]
    threshold: float


def _tree(x: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, depth: int, rate: float) -> Tree | float:
    value = lambda g, h: g.sum() ** 2 / (h.sum() + 1.0)
    best = (value(gradient, curvature) + 1e-6, None)
    for f in range(x.shape[1]) if depth else ():
        for limit in np.unique(x[:, f])[:-1].tolist():
            low = x[:, f] <= limit
            gain = value(gradient[low], curvature[low]) + value(gradient[~low], curvature[~low])
            best = max(best, (gain, (f, limit)), key=lambda b: b[0])
    if best[1] is None:
        return float(rate * gradient.sum() / (curvature.sum() + 1.0))
    f, limit = best[1]
    low = x[:, f] <= limit
    return Tree(f, limit, *(_tree(x[k], gradient[k], curvature[k], depth - 1, rate) for k in (low, ~low)))


def _apply(tree: Tree | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Tree):
        return np.full(len(x), tree)
    return np.where(x[:, tree.feature] <= tree.limit, _apply(tree.low, x), _apply(tree.high, x))


def fit(features: np.ndarray, good: np.ndarray, bad: np.ndarray, precision: float, rounds: int = 20, depth: int = 2, rate: float = 0.4) -> Model:
    """Trees for the log-odds of ``good`` against ``bad``, two counts for each row of ``features``,
    and the lowest threshold at which ``precision`` of what is selected is good (smoothed by a fifth of a
    bad case, so that 20 good ones can reach 0.99).  Without good or without bad cases nothing can be told apart and nothing is selected."""
    if not good.sum() or not bad.sum():
        return Model(0.0, (), float("inf"))
    start = float(np.log(good.sum() / bad.sum()))
    score, trees = np.full(len(features), start), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        tree = _tree(features, good * (1 - p) - bad * p, (good + bad) * p * (1 - p), depth, rate)
        if not isinstance(tree, Tree):
            break
        trees.append(tree)
        score += _apply(tree, features)
    threshold = float("inf")
    for s in np.unique(score)[::-1]:
        chosen = score >= s
        if good[chosen].sum() >= precision * (good[chosen].sum() + bad[chosen].sum() + 0.2):
            threshold = float(s) - 1e-9
    return Model(start, tuple(trees), threshold)


def selected(model: Model, features: list[Column]) -> Column:
    """Whether the model selects a row with these features."""
    if model.threshold == float("inf"):
        return F.lit(False)

    def column(tree: Tree | float) -> Column:
        if not isinstance(tree, Tree):
            return F.lit(tree)
        return F.when(features[tree.feature] <= tree.limit, column(tree.low)).otherwise(column(tree.high))

    return sum((column(t) for t in model.trees), F.lit(model.start)) >= model.threshold
