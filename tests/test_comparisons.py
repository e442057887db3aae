"""Comparisons of a series with itself: at coarser timeframes, and with its surrogates."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from barflow.operators.bars import drop_incomplete_bars, resample_bars
from barflow.operators.evaluate import auc
from barflow.operators.zones import FEATURE_COLUMNS
from barflow.plans.comparisons import augmentation_benefit, strategy_by_timeframe, walk_forward
from barflow.plans.datasets import surrogate_label_parity
from barflow.plans.trades import scan_bars
from barflow.sources import tables as T


def test_surrogate_parity_has_a_row_for_every_series_and_multiple(spark, data_dir):
    bars = T.bar_history(spark, os.path.join(data_dir, "sf0.001"))
    rows = surrogate_label_parity(bars, years=1, seed=2).collect()
    series = {r.series_id for r in bars.select("series_id").distinct().collect() if "-syn" not in r.series_id}
    assert {(r.series_id, r.m) for r in rows} == {(s, m) for s in series for m in (0.33, 0.5, 1.0, 3.0)} and len(rows) == 4 * len(series)
    for row in rows:
        assert row.paths > 0 and (row.real_trades == 0) == (row.real_win_rate_pct is None)
        assert (row.diff_pct is None) == (row.real_win_rate_pct is None or row.surrogate_win_rate_pct is None)


def test_auc_equals_comparing_all_pairs(spark):
    """Made-up scores with many ties, close to each other in one group; another group has no losses."""
    noise = random.Random(2)
    rows = [("near", 0.5 + noise.randrange(30) / 1e6, noise.randrange(2)) for _ in range(300)]
    rows += [("far", noise.randrange(40) / 40, noise.randrange(2)) for _ in range(300)] + [("won", 0.4, 1)]
    found = {r.name: r.auc for r in auc(spark.createDataFrame(rows, "name string, prob double, outcome int"), ["name"]).collect()}
    assert found.pop("won") is None and set(found) == {"near", "far"}
    for name, value in found.items():
        wins, losses = ([p for n, p, o in rows if n == name and o == outcome] for outcome in (1, 0))
        assert value == pytest.approx(sum((w > l) + (w == l) / 2 for w in wins for l in losses) / len(wins) / len(losses))


def test_strategy_by_timeframe_equals_each_timeframe_alone(spark, data_dir):
    bars = T.market_bars(spark, os.path.join(data_dir, "sf0.001"))
    rows = {(r.timeframe, r.m): r for r in strategy_by_timeframe(bars).collect()}
    assert all(r.net_r == pytest.approx(r.wins * r.m - (r.trades - r.wins)) for r in rows.values())
    assert sum(r.trades for r in rows.values()) > 0
    for timeframe in ("1h", "1d"):
        rolled = resample_bars(drop_incomplete_bars(bars), timeframe).cache()
        labels = scan_bars(rolled.drop("timeframe", "n_bars")).labels().groupBy("m").agg(F.count("*").alias("n"), F.sum("outcome").alias("wins"))
        alone = {r.m: (r.n, r.wins) for r in labels.collect()}
        for m in (0.33, 0.5, 1.0, 3.0):
            row = rows[timeframe, m]
            assert (row.trades, row.wins) == alone.get(m, (0, 0)) and row.bars == rolled.count()


def test_augmentation_benefit_has_every_multiple_and_training_set(spark, data_dir):
    rows = augmentation_benefit(T.bar_history(spark, os.path.join(data_dir, "sf0.01")), years=1, seed=3, max_trees=5).collect()
    assert len({(r.m, r.training_set) for r in rows}) == len(rows) == 12
    by_set = {(r.m, r.training_set): r for r in rows}
    for m in (0.33, 0.5, 1.0, 3.0):
        real, surrogate, both = (by_set[m, name] for name in ("real", "surrogate", "both"))
        assert real.surrogate_events == surrogate.real_events == 0 < real.real_events
        assert (both.real_events, both.surrogate_events) == (real.real_events, surrogate.surrogate_events)
        assert surrogate.surrogate_events > 0 and both.test_events > 0 and 0 <= both.accuracy <= 1


def test_walk_forward_learns_only_from_closed_trades(spark):
    """Made-up trades, one a day for a year but none in the third quarter: wins are those with a high first feature, from April on a low one."""
    rows, start = [], dt.datetime(2023, 1, 1)
    for day in range(365):
        opened, high = start + dt.timedelta(days=day), day % 2
        if not 7 <= opened.month <= 9:
            features = [float(high), *[1.0] * 11]
            rows.append(("S", 1, day, 1.0, high if opened.month < 4 else 1 - high, opened, opened + dt.timedelta(days=3), *features))
    schema = "series_id string, side int, break_idx long, m double, outcome int, opened_at timestamp, closed_at timestamp, "
    events = spark.createDataFrame(rows, schema + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))
    found = {r.period_start: r for r in walk_forward(events, multiples=(1.0,), months=3, max_trees=20).collect()}
    assert sorted(found) == [dt.date(2023, m, 1) for m in (1, 4, 7, 10)]
    assert tuple(found[dt.date(2023, 1, 1)])[2:] == (0, 90, 45, None, None, None)
    second, third, last = (found[dt.date(2023, m, 1)] for m in (4, 7, 10))
    assert (second.train_events, second.test_events, second.auc) == (87, 91, 0.0) and second.net_r == -second.trades < 0
    assert (third.train_events, third.test_events, third.wins, third.auc, third.trades) == (178, 0, 0, None, 0)
    assert (last.train_events, last.test_events) == (181, 92)
    assert walk_forward(events.limit(0)).count() == 0
