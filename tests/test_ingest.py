"""The ingest on a made-up exchange download whose right answer is known, and on the stored tables."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.plans.quarantine import ingest_quarantine

DAY = 86_400_000
START = 1_733_011_200_000  # 2024-12-01


def line(day, close, micro=False):
    opened = START + day * DAY
    scale = 1000 if micro else 1
    return f"{opened * scale},10,12,9,{close},5,{(opened + DAY) * scale - 1},50,3,2,20,0"


@pytest.fixture(scope="module")
def tables(spark):
    noon = dt.datetime(2025, 1, 9)
    requests = [(1, "AAUSD", "1d", "2024-12-02", "2025-01-04", noon), (2, "aausd ", "1d", "2024-12-02", "2025-01-04", noon),
                (3, "AAUSD", "7m", "2024-12-02", "2025-01-04", noon), (4, "ZZUSD", "1d", "2024-12-02", "2024-12-05", noon)]
    names = [("AAUSD-1d-2024-12.zip", "monthly", "2024-12", 200), ("AAUSD-1d-2025-01-01.zip", "daily", "2025-01-01", 200),
             ("AAUSD-1d-2025-01-02.zip", "daily", "2025-01-02", 404), ("AAUSD-1d-2024-11.zip", "monthly", "2024-11", 200)]
    files = [(name, "AAUSD", "1d", kind, period, status, noon) for name, kind, period, status in names]
    month = [line(0, 1.5), line(1, 2.5), line(1, 99), "junk", line(2, "NaN"), line(3, 4.5)]
    lines = [(names[0][0], number, text) for number, text in enumerate(month, 1)] * 2
    lines += [(names[1][0], 1, line(31, 5.5, micro=True)), (names[3][0], 1, "never wanted")]
    tail = [[START + day * DAY, "10", "12", "9", str(day), "5", START + (day + 1) * DAY - 1, "50", 3, "2", "20", "0"] for day in (31, 32, 33, 40)]
    pages = [(1, "AAUSD", "1d", 0, 0, noon, json.dumps(tail)), (2, "AAUSD", "1d", 0, 0, noon, json.dumps(tail[1:2])), (3, "AAUSD", "1d", 0, 0, noon, '{"code":-1003,"msg":"slow down"}')]
    return (
        spark.createDataFrame(requests, "request_id long, pair string, timeframe string, start_date string, end_date string, requested_at timestamp"),
        spark.createDataFrame(files, "file_name string, pair string, timeframe string, kind string, period string, http_status int, fetched_at timestamp"),
        spark.createDataFrame(lines, "file_name string, line_no int, line string"),
        spark.createDataFrame(pages, "page_id long, pair string, timeframe string, start_ms long, end_ms long, fetched_at timestamp, body string"),
    )


def days(rows):
    return sorted((r.open_time_ms - START) // DAY for r in rows.collect())


def plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_overlapping_requests_count_a_bar_once(spark, folder):
    loaded = jobs.build_bar_history(spark, folder).groupBy("series_id").agg(F.countDistinct("ts").alias("bars"))
    rows = jobs.ingest_with_fingerprint(spark, folder).filter("action = 'load'").join(loaded, "series_id").collect()
    assert rows and all(r.n_candles == r.bars for r in rows)


def test_bars_and_fingerprints_come_back_from_files(spark, folder):
    stored = spark.read.parquet(f"{folder}/bar_history.parquet")
    back = jobs.bars_csv_roundtrip(spark, folder).select(*stored.columns)
    assert back.count() == stored.count()
    key = lambda df: df.select("series_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("ts"), "open", "high", "low", "close", "volume")
    assert key(stored).exceptAll(key(back)).count() == 0
    found = {r.series_id: r for r in jobs.fingerprint_json_roundtrip(spark, folder).collect()}
    for row in jobs.fingerprint(spark, folder).collect():
        assert (row.n_returns, row.mean_return, row.acf_returns, row.error) == tuple(found[row.series_id][c] for c in ("n_returns", "mean_return", "acf_returns", "error"))
        assert (row.error is None) == (row.n_returns is not None)


def test_stages_too_large_to_compile_run_by_operator(spark, tmp_path):
    from barflow.sources.tables import fetch_requests

    spark.range(1).write.parquet(str(tmp_path / "fetch_requests.parquet"))
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    fetch_requests(spark, str(tmp_path))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_tasks_read_small_parts_of_shuffled_rows(spark, tmp_path):
    from barflow.sources.tables import fetch_requests

    spark.range(1).write.parquet(str(tmp_path / "fetch_requests.parquet"))
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.conf.unset(parts)
    fetch_requests(spark, str(tmp_path))
    assert int(spark.conf.get(parts)) >= 400
    assert int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")) <= 8 << 20
