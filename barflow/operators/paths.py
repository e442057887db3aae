"""Trade events of many bar series that each fit in one task, such as surrogate paths.

The same rules as in ``indicators`` and ``zones``, which cut long series into blocks and store every bar with all its
indicators. Here each series is read once and only its events are kept, so that nothing is stored for a bar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barflow.operators.indicators import ATR_PERIOD, EMA_SPANS, ORIGIN_LOOKBACK, PIVOT_WING, RSI_PERIOD, VOLUME_PERIOD
from barflow.operators.zones import DEFAULT_MULTIPLES, FEATURE_COLUMNS, HORIZON, MAX_AGE, MIN_WIDTH_ATR, STOP_ATR

WHOLE_FEATURES = {"ob_age", "ob_has_fvg", "mtf_aligned", "hour_of_day", "ob_type"}
EVENT_COLUMNS = ["side", "break_idx", "m", "ts", *FEATURE_COLUMNS, "outcome", "resolved"]
EVENT_SCHEMA = "side int, break_idx long, m double, ts timestamp, " + ", ".join(
    f"{c} {'int' if c in WHOLE_FEATURES else 'double'}" for c in FEATURE_COLUMNS
) + ", outcome int, resolved boolean"
# Bars of an interval that are looked at together.
STEP = 64


def _rolling(values: np.ndarray, rows: int, merge=np.add) -> np.ndarray:
    """``merge`` over each value and the ``rows`` - 1 before it; missing until there are so many."""
    out = np.full(len(values), np.nan)
    if len(values) >= rows:
        merged = values[: len(values) - rows + 1].copy()
        for i in range(1, rows):
            merge(merged, values[i : len(values) - rows + 1 + i], out=merged)
        out[rows - 1 :] = merged
    return out


def _before(values: np.ndarray, bars: int = 1) -> np.ndarray:
    return np.concatenate([np.full(bars, np.nan), values])[: len(values)]


def _latest(is_set: np.ndarray) -> np.ndarray:
    """The last index up to each bar at which ``is_set`` holds, or -1."""
    return np.maximum.accumulate(np.where(is_set, np.arange(len(is_set)), -1))


def _first_bar(hits, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each interval the first bar from ``start`` to ``end`` at which ``hits(intervals, bars)`` holds, or -1."""
    found, left, offset = np.full(len(start), -1), np.arange(len(start)), 0
    while len(left):
        bars = start[left, None] + np.arange(offset, offset + STEP)
        hit = (bars <= end[left, None]) & hits(left[:, None], np.minimum(bars, end[left, None]))
        is_hit = hit.any(axis=1)
        found[left[is_hit]] = bars[is_hit, hit[is_hit].argmax(axis=1)]
        left, offset = left[~is_hit & (bars[:, -1] < end[left])], offset + STEP
    return found


def _breaks(close: np.ndarray, pivot: np.ndarray, side: int) -> np.ndarray:
    """Bars that are the first to close beyond the latest confirmed swing level."""
    confirmed = _latest(np.isfinite(pivot))
    crossed = (confirmed >= 0) & (side * close > side * pivot[confirmed])
    crossed_before = np.concatenate([[-1], _latest(crossed)[:-1]])
    return np.flatnonzero(crossed & (crossed_before < confirmed))


def series_events(bars: pd.DataFrame, multiples=DEFAULT_MULTIPLES) -> pd.DataFrame:
    """Labelled events of the complete bars of one series in time order, as by ``plans.trades``."""
    opened, high, low, close, volume = (bars[c].to_numpy(float) for c in ("open", "high", "low", "close", "volume"))
    n, close_before = len(bars), _before(close)
    at, hour = bars["ts"].to_numpy(), bars["ts"].dt.hour.to_numpy()
    gain = np.diff(close, prepend=close[:1])
    true_range = np.fmax(high - low, np.fmax(abs(high - close_before), abs(low - close_before)))
    atr, mean_volume = _rolling(true_range, ATR_PERIOD) / ATR_PERIOD, _rolling(volume, VOLUME_PERIOD) / VOLUME_PERIOD
    up, down = (_rolling(np.fmax(g, 0.0), RSI_PERIOD) / RSI_PERIOD for g in (gain, -gain))
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(down > 0, 100 - 100 / (1 + up / down), np.where(up > 0, 100.0, np.nan))
    fast, slow = (_before(bars["close"].ewm(span=s, adjust=False).mean().to_numpy()) for s in EMA_SPANS)
    tested = np.flatnonzero(atr > 0)

    found = []
    for side, extreme, other, merge in ((1, low, high, np.maximum), (-1, high, low, np.minimum)):
        # A break upwards starts from the lowest bar before it, and is confirmed against swing highs.
        centre = _before(other, PIVOT_WING)
        pivot = np.where(centre == _rolling(other, 2 * PIVOT_WING + 1, merge), centre, np.nan)
        broken = _breaks(close, pivot, side)
        earlier = broken[:, None] + np.arange(-ORIGIN_LOOKBACK, 0)
        origin = earlier[np.arange(len(broken)), np.where(earlier >= 0, side * extreme[earlier], np.inf).argmin(axis=1)]
        gap = _latest(side * extreme > side * _before(other, 2))[broken]
        top, bot = high[origin], low[origin]
        near, far = (top, bot) if side == 1 else (bot, top)

        # A zone ends at the first tested bar that is old enough.
        expiry = np.append(tested, n - 1)[np.searchsorted(tested, broken + MAX_AGE - 1)]
        touch = _first_bar(lambda z, i: (atr[i] > 0) & (side * extreme[i] <= side * near[z]) & (side * near[z] < side * opened[i]), broken, expiry)
        chosen = np.flatnonzero((touch >= 0) & ~(top - bot < MIN_WIDTH_ATR * atr[touch]))
        broken, touch, gap, origin, near, far, width = (v[chosen] for v in (broken, touch, gap, origin, near, far, top - bot))
        a, last = atr[touch], np.minimum(touch + HORIZON - 1, n - 1)
        stop = far - side * STOP_ATR * a
        stopped = _first_bar(lambda t, i: side * extreme[i] <= side * stop[t], touch, last)

        surge, touch_surge, volume_before = np.ones(len(broken)), volume[touch], _before(mean_volume)[touch]
        np.divide(volume[broken], mean_volume[broken], out=surge, where=mean_volume[broken] > 0)
        np.divide(volume[touch], volume_before, out=touch_surge, where=volume_before > 0)
        features = [
            touch - broken + 1, a, _before(rsi)[touch], width / a, surge, gap >= origin + 2, touch_surge,
            (close_before[touch] - fast[touch]) / a, (close_before[touch] - slow[touch]) / a,
            (fast[touch] > slow[touch]) == (side == 1), hour[touch], np.full(len(touch), side == 1),
        ]
        columns = {"side": np.full(len(touch), side), "break_idx": broken, "ts": at[touch]} | dict(zip(FEATURE_COLUMNS, features))
        for m in multiples:
            target = near + side * abs(near - stop) * m
            # Bars behind the stop can't make it a win.
            won = _first_bar(lambda t, i: side * other[i] >= side * target[t], touch, np.where(stopped >= 0, stopped - 1, last)) >= 0
            found.append(columns | {"m": np.full(len(touch), float(m)), "outcome": won.astype(int), "resolved": won | (stopped >= 0)})
    # One table at the end: many small ones would take longer than the search.
    return pd.DataFrame({c: np.concatenate([f[c] for f in found]) for c in EVENT_COLUMNS})


def path_events(paths: DataFrame, multiples=DEFAULT_MULTIPLES) -> DataFrame:
    """Labelled events of every (series_id, replicate), each a series of its own whose bars are numbered by ``idx``."""
    keys = ["series_id", "replicate"]

    def events(key, bars):
        found = series_events(bars.sort_values("idx", ignore_index=True), multiples)
        found.insert(0, "replicate", key[1])
        found.insert(0, "series_id", key[0])
        return found

    return paths.groupBy(*keys).applyInPandas(events, f"series_id string, replicate int, {EVENT_SCHEMA}")
