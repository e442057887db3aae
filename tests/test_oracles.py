"""Each job against an independent DuckDB statement of what it returns.

The SQL constants live beside the code they check; DuckDB reads the same
Parquet tables as Spark, so the two engines share nothing but the input.
"""

import os

import pytest

from barflow import jobs

SCALES = ["sf0.001", "odd"]


def _folder(data_dir, scale):
    return os.path.join(data_dir, scale)


def test_all_timeframe_rollup_equals_one_target_at_a_time(spark, data_dir):
    from barflow.functions.timeframes import TIMEFRAME_MINUTES
    from barflow.operators import bars as B

    bars = jobs.complete_bars(spark, os.path.join(data_dir, "sf0.001"))
    together = B.resample_all_timeframes(bars)
    one_by_one = None
    for code in TIMEFRAME_MINUTES:
        part = B.resample_bars(bars, code)
        one_by_one = part if one_by_one is None else one_by_one.unionByName(part)
    assert together.exceptAll(one_by_one).count() == 0
    assert one_by_one.exceptAll(together).count() == 0
