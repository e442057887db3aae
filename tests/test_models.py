"""Model portfolio: training guards, store and reload, scoring laws, evaluation."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.operators.boosting import best_tree_count, boost, tree_values
from barflow.operators.evaluate import evaluation_window, pnl_report, threshold_sweep
from barflow.operators.zones import FEATURE_COLUMNS
from barflow.sources import tables as T


def test_best_tree_count_stops_after_patience():
    losses = [5, 4, 3, 3.5, 3.6, 3.7, 3.8]
    assert best_tree_count(losses, patience=3) == (3, True)
    assert best_tree_count(losses, patience=5) == (3, False)
    assert best_tree_count([3, 2, 1], patience=50) == (3, False)


@pytest.fixture(scope="module")
def one_sided(spark):
    """Made-up events: only wins for one multiple, both outcomes for another, none for the others."""
    rows = [(f"S{i % 3}", i % 2, i, m, i % 2 if m == 0.5 else 1, *[float((i * k) % 7) for k in range(1, 13)]) for i in range(60) for m in (0.33, 0.5)]
    schema = "series_id string, side int, break_idx long, m double, outcome int, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def made_up_events(n):
    """Features of noise, of which three matter; a missing one means a win."""
    noise = np.random.default_rng(5)
    x = noise.normal(size=(n, 6))
    x[:, 5] = 1
    x[noise.random(n) < 0.2, 1] = np.nan
    return x, np.where(np.isnan(x[:, 1]), 1, x[:, 0] + x[:, 2] > 0.3).astype(int)


def test_first_split_is_the_best_of_all():
    """Against trying every border of every feature, with missing values on either side."""
    x, label = made_up_events(80)
    tree = boost(x, label, np.ones(80), x[:0], label[:0], 1, 5, seed=3)[0]
    noise = np.random.default_rng(3)
    rows, features = noise.random(80) < 0.7, np.sort(noise.permutation(6)[:4])
    x, slope = x[rows], 0.5 - label[rows]
    fit = lambda chosen: slope[chosen].sum() ** 2 / (0.25 * chosen.sum() + 1)
    gains = {}
    for f in features:
        for border in np.append(x[:, f][~np.isnan(x[:, f])], np.inf):
            for left in (x[:, f] <= border, (x[:, f] <= border) | np.isnan(x[:, f])):
                if min(left.sum(), (~left).sum()) >= 4:
                    gains[f, border, left.sum()] = fit(left) + fit(~left) - fit(left | True)
    assert tree["gain"][0] == pytest.approx(max(gains.values()))
    assert tree["feature"][0] in {f for (f, *_), gain in gains.items() if gain == pytest.approx(tree["gain"][0])}


def test_trees_predict_unseen_events():
    x, label = made_up_events(3000)
    trees = boost(x[:1000], label[:1000], np.ones(1000), x[1000:2000], label[1000:2000], 300, 50, seed=1)
    odds = sum(tree_values(tree, x[2000:]) for tree in trees)
    assert ((odds > 0) == label[2000:]).mean() > 0.9
    assert 5 not in np.concatenate([tree["feature"] for tree in trees])


def test_reports_have_all_rows_without_events(one_sided):
    empty = one_sided.limit(0).withColumns({"prob": F.lit(0.5), "ts": F.lit(None).cast("timestamp")})
    rows = pnl_report(threshold_sweep(empty), evaluation_window(empty)).collect()
    assert len(rows) == 36 and all((r.trades, r.net_r, r.win_rate_pct) == (0, 0, 0) for r in rows)
