"""Portfolio risk against a plain loop over all trades, and trades against their bars."""

import datetime as dt
import os
import random

import pytest

from barflow.operators.risk import funded_challenges, portfolio_risk
from barflow.plans.trades import scan_bars
from barflow.sources import tables as T

THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
SCHEMA = "m double, prob double, outcome int, opened_at timestamp, closed_at timestamp"


def plain_risk(trades, m, threshold):
    """Trades, net, deepest fall and most open trades."""
    taken = [t for t in trades if t[0] == m and t[1] >= threshold]
    booked = {}
    for _, _, outcome, _, closed in taken:
        booked[closed] = booked.get(closed, 0.0) + (m if outcome else -1)
    level = high = fall = 0.0
    for moment in sorted(booked):
        level += booked[moment]
        high, fall = max(high, level), max(fall, high - level)
    most = max((sum(o <= t[3] <= c for *_, o, c in taken) for t in taken), default=0)
    return len(taken), level, fall, most


def test_risk_equals_a_plain_loop(spark):
    """Made-up trades over 40 days, many opening, closing or both at the same hour; none for one multiple."""
    noise, start = random.Random(4), dt.datetime(2024, 1, 1)
    trades = []
    for _ in range(600):
        opened = start + dt.timedelta(hours=noise.randrange(900))
        closed = opened + dt.timedelta(hours=noise.choice([0, 1, 5, 30, 100]))
        trades.append((noise.choice([0.33, 1.0, 3.0]), noise.random(), noise.randrange(2), opened, closed))
    rows = portfolio_risk(spark.createDataFrame(trades, SCHEMA).repartition(5)).collect()
    assert sorted((r.m, r.threshold) for r in rows) == [(m, t) for m in (0.33, 0.5, 1.0, 3.0) for t in THRESHOLDS]
    for r in rows:
        found = (r.trades, r.net_r, r.max_drawdown_r, r.max_open_trades)
        assert found == pytest.approx(plain_risk(trades, r.m, r.threshold))
        opened = sorted(t[3] for t in trades if t[0] == r.m and t[1] >= r.threshold)
        if opened:
            hours = (opened[-1] - opened[0]).total_seconds() / 3600
            assert (r.trades_per_month, r.mean_gap_hours) == pytest.approx((len(opened) / (hours / 24 / 30.4), hours / (len(opened) - 1)))
        else:
            assert r.trades_per_month is None and r.mean_gap_hours is None


def test_no_trades_give_all_rows(spark):
    rows = portfolio_risk(spark.createDataFrame([], SCHEMA)).collect()
    assert len(rows) == 36 and {(r.trades, r.net_r, r.max_drawdown_r, r.max_open_trades, r.trades_per_month) for r in rows} == {(0, 0, 0, 0, None)}


def test_challenges_pass_two_phases_or_blow(spark):
    """Made-up trades, one a day. At 2 % risk four wins reach 8 %, three more 5 %, and six losses cost 10 %; at 1 % eight, five and eleven."""
    start = dt.datetime(2024, 1, 1)
    outcomes = [1] * 7 + [0] * 6 + [1] * 7 + [0]
    trades = [(1.0, 0.55, o, start, start + dt.timedelta(days=i)) for i, o in enumerate(outcomes)]
    # A win and a loss at one moment are one booking without a result.
    trades += [(3.0, 0.95, o, start, start) for o in (1, 0, 0, 0)]
    found = {(r.m, r.threshold, r.risk_pct): tuple(r)[3:] for r in funded_challenges(spark.createDataFrame(trades, SCHEMA).repartition(3)).collect()}
    assert len(found) == 72
    assert found[1.0, 0.5, 2] == (21, 2, 1, pytest.approx(200 / 3), 6.0)
    assert found[1.0, 0.5, 1] == (21, 0, 0, None, None)
    assert found[3.0, 0.9, 2] == (4, 0, 0, None, None) and found[1.0, 0.6, 1] == (0, 0, 0, None, None)


def test_trades_close_at_their_hit_or_last_bar(spark, data_dir):
    scan = scan_bars(T.market_bars(spark, os.path.join(data_dir, "sf0.001")))
    times = {(r.series_id, r.idx): r.ts for r in scan.frame.select("series_id", "idx", "ts").collect()}
    last = {r.series_id: r.n - 1 for r in scan.lengths.collect()}
    touched = {(r.series_id, r.side, r.break_idx): r.touch_idx for r in scan.setups.select("series_id", "side", "break_idx", "touch_idx").collect()}
    labels = {(r.series_id, r.side, r.break_idx, r.m): r for r in scan.labels().collect()}
    trades = scan.trades().collect()
    assert len(trades) == len(labels) > 0
    for r in trades:
        touch = touched[r.series_id, r.side, r.break_idx]
        hit = labels[r.series_id, r.side, r.break_idx, r.m].hit_idx
        assert r.opened_at == times[r.series_id, touch]
        assert r.closed_at == times[r.series_id, min(touch + 499, last[r.series_id]) if hit is None else hit]
