"""Order-block detection, touches, labels and features on hand-built bar series.

The base series is 27 flat bars (100, 101, 99, 100, volume 10) every 15
minutes with one origin bar, one swing high, a break, a touch and a run to
the targets and the stop. Variants move single bars to hit each boundary.
"""

import datetime as dt

import pytest

from barflow.plans.trades import scan_bars

BASE = (100.0, 101.0, 99.0, 100.0, 10.0)
T0 = dt.datetime(2024, 1, 1)


def base_bars():
    bars = [list(BASE) for _ in range(27)]
    bars[5] = [100, 101, 96, 100, 10]
    bars[10] = [100, 105, 99, 100, 10]
    bars[21] = [100, 107, 100, 106, 30]
    bars[22] = [106, 108, 104, 105, 10]
    bars[23] = [103, 103, 100, 102, 22]
    bars[24] = [102, 106, 101, 105, 10]
    bars[25] = [105, 111, 104, 110, 10]
    bars[26] = [110, 110, 90, 91, 10]
    return bars


def mirrored(bars):
    """Bearish twin: each price p becomes 200 - p, high and low swap."""
    return [[200 - o, 200 - lo, 200 - hi, 200 - c, v] for o, hi, lo, c, v in bars]


def frame(spark, bars, series="TESTUSDT-15m"):
    rows = [
        (series, T0 + dt.timedelta(minutes=15 * i), float(o), float(h), float(lo), float(c), float(v))
        for i, (o, h, lo, c, v) in enumerate(bars)
    ]
    return spark.createDataFrame(rows, "series_id string, ts timestamp, open double, high double, low double, close double, volume double")


def events(spark, bars):
    return scan_bars(frame(spark, bars)).events().orderBy("side", "break_idx", "m").collect()


def outcomes(rows):
    return [r.outcome for r in sorted(rows, key=lambda r: r.m)]


def test_worked_example_trade_and_features(spark):
    rows = events(spark, base_bars())
    assert len(rows) == 4
    assert {r.side for r in rows} == {1}
    assert outcomes(rows) == [1, 1, 1, 0]
    r = rows[0]
    expected = [3, 3.0, 85.714286, 1.666667, 2.727273, 0, 2.0, 1.525952, 1.630380, 1, 5, 1]
    got = [r.ob_age, r.atr, r.rsi, r.ob_width_atr, r.ob_bos_vol_surge, r.ob_has_fvg, r.mit_vol_surge,
           r.dist_ema_50, r.dist_ema_200, r.mtf_aligned, r.hour_of_day, r.ob_type]
    assert got == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_setup_prices(spark):
    scan = scan_bars(frame(spark, base_bars()))
    setups = {r.m: r for r in scan.labels().collect()}
    assert set(setups) == {0.33, 0.5, 1.0, 3.0}
    zones = scan.zones.collect()
    assert [(z.top, z.bot, z.origin_idx) for z in zones] == [(101.0, 96.0, 5)]


def test_bearish_mirror_gives_same_outcomes(spark):
    rows = events(spark, mirrored(base_bars()))
    assert {r.side for r in rows} == {-1}
    assert outcomes(rows) == [1, 1, 1, 0]
    assert rows[0].ob_type == 0


def test_touch_on_break_bar(spark):
    bars = base_bars()[:22]
    bars[21] = [102, 107, 100, 106, 30]
    rows = events(spark, bars)
    assert len(rows) == 4
    assert rows[0].ob_age == 1
    assert outcomes(rows) == [1, 1, 0, 0]
    assert [r.resolved for r in sorted(rows, key=lambda r: r.m)] == [True, True, False, False]


def test_stop_and_target_on_one_bar_is_a_loss(spark):
    bars = base_bars()[:25]
    bars[24] = [102, 140, 90, 105, 10]
    assert outcomes(events(spark, bars)) == [0, 0, 0, 0]


def _aged(low_at):
    bars = base_bars()[:22]
    for i in range(22, 172):
        bars.append([106, 107, 105, 106, 10])
    bars[low_at][2] = 101
    return bars


def test_last_eligible_age_trades(spark):
    rows = events(spark, _aged(170))
    assert len(rows) == 4 and rows[0].ob_age == 150


def test_expired_zone_gives_no_trade(spark):
    assert events(spark, _aged(171)) == []


def test_flat_market_extends_zone_life(spark):
    bars = base_bars()[:22]
    for i in range(22, 200):
        bars.append([106, 106, 106, 106, 10])
    bars.append([106, 107, 101, 106, 10])
    rows = events(spark, bars)
    assert len(rows) == 4 and rows[0].ob_age == 180


def test_series_do_not_affect_each_other(spark):
    one = scan_bars(frame(spark, base_bars(), "AAAUSDT-15m")).events()
    both = scan_bars(
        frame(spark, base_bars(), "AAAUSDT-15m").unionByName(frame(spark, mirrored(base_bars()), "BBBUSDT-15m"))
    ).events()
    key = lambda r: (r.series_id, r.side, r.break_idx, r.m)
    a = sorted(one.collect(), key=key)
    b = sorted([r for r in both.collect() if r.series_id == "AAAUSDT-15m"], key=key)
    assert a == b
