"""Downloads as bytes against a plain reading of the same made-up bodies."""

import datetime as dt
import io
import json
import os
import zipfile

import pytest

from barflow.sources.downloads import downloaded_bars, opened, refetch_plan, unusable
from barflow.sources import tables as T

HOUR = 3_600_000
BASE = 482_000  # hours from 1970 to the start of the made-up data
SCHEMA = "download_id long, pair string, timeframe string, kind string, start_ms long, end_ms long, fetched_at timestamp, http_status int, body binary"


def kline(hour, close, micro=False):
    scale = 1000 if micro else 1
    return f"{(BASE + hour) * HOUR * scale},1,3,1,{close},5,{((BASE + hour + 1) * HOUR - 1) * scale},5,3,2,2,0"


def zipped(*members):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as archive:
        for number, lines in enumerate(members):
            archive.writestr(f"{number}.csv", "\r\n".join(lines))
    return data.getvalue()


def answer(first, count):
    return json.dumps([[(BASE + h) * HOUR, "1", "3", "1", "2.5", "5", (BASE + h + 1) * HOUR - 1, "5", 3, "2", "2", "0"] for h in range(first, first + count)]).encode()


def row(number, kind, start, end, body, status=200, pair="AAUSD"):
    return (number, pair, "1h", kind, (BASE + start) * HOUR, (BASE + end) * HOUR, dt.datetime(2025, 1, 1, number), status, body)


@pytest.fixture(scope="module")
def found(spark):
    month = zipped(["open_time,open", kline(0, 1.5), kline(1, "NaN"), kline(2, 1.7, micro=True), "junk"], ["notes"])
    rows = [
        row(1, "daily", 0, 4, zipped([kline(1, 9.9), kline(2, 9.9), kline(3, 1.8)])),
        row(2, "monthly", 0, 3, month),
        row(3, "api", 3, 6, answer(3, 2)),
        row(4, "monthly", 10, 20, month[:-30]),
        row(5, "daily", 18, 24, None, None),
        row(6, "api", 24, 26, b'{"code": -1, "msg": "slow down"}'),
        row(7, "api", 30, 31, b"<html>later</html>", 503),
        row(8, "daily", 12, 14, zipped([])),
        row(9, "daily", 40, 41, b""),
        row(10, "api", 50, 50, None, None),
        row(11, "api", 0, 1500, answer(0, 1000), pair="ZZUSD"),
        row(12, "api", 900, 1200, answer(900, 300)[:-20], pair="ZZUSD"),
    ]
    return opened(spark.createDataFrame(rows, SCHEMA)).cache()


def test_first_copies_stay_and_incomplete_bars_go(found):
    rows = downloaded_bars(found).filter("series_id = 'AAUSD-1h'").collect()
    bars = sorted((round(r.ts.timestamp() * 1000) // HOUR - BASE, r.close, r.kind, r.download_id) for r in rows)
    assert bars == [(0, 1.5, "monthly", 2), (2, 1.7, "monthly", 2), (3, 1.8, "daily", 1), (4, 2.5, "api", 3)]


def test_every_unusable_download_has_its_reason(found):
    assert {r.download_id: r.problem for r in unusable(found).collect()} == {
        4: "damaged_archive", 5: "no_answer", 6: "no_array", 7: "status_503", 9: "damaged_archive", 10: "no_answer", 12: "no_array"
    }


def test_uncovered_stretches_are_listed_once(found):
    hours = lambda ts: round(ts.timestamp() * 1000) / HOUR - BASE
    rows = sorted((r.series_id, hours(r.start_ts), hours(r.end_ts), r.failed_downloads, r.last_failed_at.hour if r.last_failed_at else None) for r in refetch_plan(found).collect())
    assert rows == [
        ("AAUSD-1h", 10, 12, 1, 4), ("AAUSD-1h", 14, 26, 3, 6), ("AAUSD-1h", 30, 31, 1, 7), ("AAUSD-1h", 40, 41, 1, 9),
        ("ZZUSD-1h", 1000, 1500, 1, 12),
    ]


def test_a_plan_is_empty_once_it_is_carried_out(spark, data_dir):
    stored = T.downloads(spark, os.path.join(data_dir, "odd"))
    found = opened(stored).cache()
    plan = refetch_plan(found).collect()
    assert plan and downloaded_bars(found).groupBy("series_id", "ts").count().filter("count > 1").isEmpty()
    names = [r.series_id.rsplit("-", 1) for r in plan]
    again = [(10**6 + i, *name, "daily", round(r.start_ts.timestamp() * 1000), round(r.end_ts.timestamp() * 1000), None, 200, zipped([])) for i, (r, name) in enumerate(zip(plan, names))]
    assert refetch_plan(opened(stored.unionByName(spark.createDataFrame(again, SCHEMA)))).count() == 0


def test_no_downloads(spark):
    found = opened(spark.createDataFrame([], SCHEMA))
    assert downloaded_bars(found).count() == refetch_plan(found).count() == unusable(found).count() == 0
