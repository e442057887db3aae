"""Timeframe codes of exchange klines and their lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve kline interval codes and their length in minutes.
TIMEFRAME_MINUTES = {
    "1m": 1,
    "3m": 3,
    "5m": 5,
    "15m": 15,
    "30m": 30,
    "1h": 60,
    "2h": 120,
    "4h": 240,
    "6h": 360,
    "8h": 480,
    "12h": 720,
    "1d": 1440,
}

# Minutes in an average year (365.25 days), used to size surrogate histories.
MINUTES_PER_YEAR = 525960


def bars_per_year(timeframe: str) -> int:
    return MINUTES_PER_YEAR // TIMEFRAME_MINUTES[timeframe]


def _minutes_map() -> Column:
    pairs = []
    for code, minutes in TIMEFRAME_MINUTES.items():
        pairs += [F.lit(code), F.lit(minutes)]
    return F.create_map(*pairs)


def timeframe_minutes(code: Column) -> Column:
    """Minutes of a timeframe code; null for anything but the 12 exact codes."""
    return F.try_element_at(_minutes_map(), code)


def series_timeframe(series_id: Column) -> Column:
    """The timeframe part of ``PAIR-TF`` or ``PAIR-TF-synNN`` series ids."""
    return F.get(F.split(series_id, "-"), 1)


def series_step_minutes(series_id: Column) -> Column:
    """Bar length in minutes named by a series id; null when it names none."""
    return timeframe_minutes(series_timeframe(series_id))


def series_pair(series_id: Column) -> Column:
    return F.get(F.split(series_id, "-"), 0)


def is_synthetic(series_id: Column) -> Column:
    return series_id.contains("-syn")
