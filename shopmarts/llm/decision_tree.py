"""A small binary decision tree over numeric columns, fitted and applied with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Leaf:
    share: float  # of positive examples


@dataclass
class Split:
    column: int
    limit: float
    low: Leaf | Split  # values up to the limit
    high: Leaf | Split


def fit_tree(examples: np.ndarray, labels: np.ndarray, depth: int = 6, least: int = 2) -> Leaf | Split:
    """Splits where the Gini impurity falls most, until leaves are pure, small or `depth` deep."""
    best: tuple[float, int, float] | None = None
    if depth and 0 < labels.mean() < 1:
        for column in range(examples.shape[1]):
            values = np.unique(examples[:, column])
            for limit in (values[:-1] + values[1:]) / 2:
                low = examples[:, column] <= limit
                if min(low.sum(), (~low).sum()) >= least:
                    impurity = sum(part.sum() * labels[part].var() for part in (low, ~low))
                    if best is None or impurity < best[0] - 1e-12:
                        best = (impurity, column, float(limit))
    if best is None:
        return Leaf(float(labels.mean()))
    low = examples[:, best[1]] <= best[2]
    return Split(best[1], best[2], fit_tree(examples[low], labels[low], depth - 1, least), fit_tree(examples[~low], labels[~low], depth - 1, least))


def predict(tree: Leaf | Split, rows: np.ndarray) -> np.ndarray:
    """The share of positive examples in each row's leaf."""
    if isinstance(tree, Leaf):
        return np.full(len(rows), tree.share)
    low = rows[:, tree.column] <= tree.limit
    out = np.empty(len(rows))
    out[low], out[~low] = predict(tree.low, rows[low]), predict(tree.high, rows[~low])
    return out
