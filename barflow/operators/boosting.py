"""Boosted trees on logistic loss, grown by one task from one group of events.

Trees are complete: a node that doesn't split sends all its events to the left. So a tree is a few arrays of fixed
length, which fit in a table row. A missing value goes to the side that fits better.
"""

from __future__ import annotations

import numpy as np

DEPTH = 4
RATE = 0.01
SAMPLED = 0.7
# Feature values are compared by bin; the last bin holds missing values.
BINS = 256
# Added to the curvature of every node, and the least curvature a split leaves on either side.
REGULAR = 1.0
LEAST_CURVATURE = 1.0


def best_tree_count(losses, patience: int) -> tuple[int, bool]:
    """Trees to keep, and whether the search is over: ``patience`` rounds have passed without a lower validation loss."""
    best, best_i = float("inf"), 0
    for i, loss in enumerate(losses):
        if loss < best:
            best, best_i = loss, i
        elif i - best_i >= patience:
            return best_i + 1, True
    return best_i + 1, False


def bin_borders(values: np.ndarray) -> np.ndarray:
    """Upper borders of the bins of one feature: between all its values, or at quantiles if there are too many."""
    known = np.unique(values[np.isfinite(values)])
    if len(known) < BINS:
        return known[:-1] + np.diff(known) / 2
    return np.unique(np.quantile(values[np.isfinite(values)], np.linspace(0, 1, BINS)[1:-1]))


def _binned(x: np.ndarray, borders: list) -> np.ndarray:
    columns = [np.where(np.isfinite(v), np.searchsorted(b, v), BINS - 1) for v, b in zip(x.T, borders)]
    return np.stack(columns, axis=1)


def _sums(cells: np.ndarray, values: np.ndarray, shape: tuple) -> np.ndarray:
    return np.bincount(cells.ravel(), np.repeat(values, shape[1]), int(np.prod(shape))).reshape(shape)


def _fit(slope, curvature):
    return slope**2 / (curvature + REGULAR)


def empty_tree() -> dict:
    """A tree without splits that leaves the odds as they are."""
    splits = 2**DEPTH - 1
    return {
        "feature": np.full(splits, -1), "border": np.full(splits, np.inf), "missing_left": np.ones(splits, bool),
        "gain": np.zeros(splits), "leaf": np.zeros(splits + 1),
    }


def grow_tree(x: np.ndarray, bins: np.ndarray, borders: list, slope: np.ndarray, curvature: np.ndarray, features: np.ndarray) -> dict:
    """The tree that lowers the loss most, split by split, from the loss's slope and curvature at each event."""
    tree = empty_tree()
    nodes = np.zeros(len(x), int)
    for level in range(DEPTH):
        shape = (2**level, len(features), BINS)
        cells = ((nodes - 2**level + 1)[:, None] * shape[1] + np.arange(shape[1])) * BINS + bins[:, features]
        g, h = _sums(cells, slope, shape), _sums(cells, curvature, shape)
        all_g, all_h = (s.sum(axis=2)[:, :1, None, None] for s in (g, h))
        # Last axis: events with a missing value go right, or left.
        left_g, left_h = (np.stack([s[..., :-1].cumsum(2), s[..., :-1].cumsum(2) + s[..., -1:]], axis=3) for s in (g, h))
        gain = _fit(left_g, left_h) + _fit(all_g - left_g, all_h - left_h) - _fit(all_g, all_h)
        gain[np.minimum(left_h, all_h - left_h) < LEAST_CURVATURE] = 0
        for i, gains in enumerate(gain):
            column, cut, is_left = np.unravel_index(gains.argmax(), gains.shape)
            feature, node = features[column], 2**level - 1 + i
            if gains[column, cut, is_left] > 1e-9:
                # Behind the last border only missing values are left to part from the others.
                border = borders[feature][cut] if cut < len(borders[feature]) else np.finfo(float).max
                tree["feature"][node], tree["border"][node] = feature, border
                tree["gain"][node], tree["missing_left"][node] = gains[column, cut, is_left], bool(is_left)
        nodes = _next_node(tree, nodes, x)
    g, h = (np.bincount(nodes - 2**DEPTH + 1, s, 2**DEPTH) for s in (slope, curvature))
    return tree | {"leaf": -RATE * g / (h + REGULAR)}


def _next_node(tree: dict, node: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Where each event goes from its node. Infinite feature values count as missing."""
    value = x[np.arange(len(x)), tree["feature"][node]]
    return 2 * node + 1 + np.where(np.isfinite(value), value > tree["border"][node], ~tree["missing_left"][node])


def tree_values(tree: dict, x: np.ndarray) -> np.ndarray:
    """What one tree adds to the log-odds of each event."""
    node = np.zeros(len(x), int)
    for _ in range(DEPTH):
        node = _next_node(tree, node, x)
    return tree["leaf"][node - (2**DEPTH - 1)]


def boost(x, label, weight, validation_x, validation_label, max_trees: int, patience: int, seed) -> list[dict]:
    """Trees of one model, each grown on a random part of events and features.

    Weights only count against each other. With validation events, growth ends after ``patience`` trees without a lower loss, and the trees behind the lowest are dropped.
    """
    noise, borders = np.random.default_rng(seed), [bin_borders(v) for v in x.T]
    bins, odds, validation_odds = _binned(x, borders), np.zeros(len(x)), np.zeros(len(validation_x))
    trees, losses, keep, weight = [], [], max_trees, weight / np.mean(weight)
    for _ in range(max_trees):
        prob = 1 / (1 + np.exp(-odds))
        rows = np.flatnonzero(noise.random(len(x)) < SAMPLED)
        features = np.sort(noise.permutation(x.shape[1])[: max(1, int(SAMPLED * x.shape[1]))])
        tree = grow_tree(x[rows], bins[rows], borders, (weight * (prob - label))[rows], (weight * prob * (1 - prob))[rows], features)
        trees.append(tree)
        odds += tree_values(tree, x)
        if len(validation_x):
            validation_odds += tree_values(tree, validation_x)
            losses.append(np.logaddexp(0, np.where(validation_label == 1, -validation_odds, validation_odds)).mean())
            keep, is_over = best_tree_count(losses, patience)
            if is_over:
                break
    return trees[:keep]
