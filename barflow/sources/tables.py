"""Loading the stored Parquet tables a barflow deployment works on.

Naive timestamps are read as wall-clock UTC (``TIMESTAMP_NTZ``) and turned
into session timestamps; the session zone is pinned to UTC, so values do not
shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from barflow.session import configure

# HotSpot only interprets generated methods of more bytecode than this, which takes several times as long. Stages that
# would need such a method run operator by operator instead.
METHOD_LIMIT = 8000
# Shuffled rows are cut into at least so many parts, and a task reads as many as come to about this size. With a few parts
# of any size, each task would take more memory as the tables grow.
LEAST_PARTS = 400
TASK_BYTES = 8 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark).conf.set("spark.sql.codegen.hugeMethodLimit", str(METHOD_LIMIT))
    parts = max(LEAST_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TASK_BYTES))
    df = spark.read.parquet(table_path(folder, name))
    casts = {
        f.name: F.col(f.name).cast("timestamp")
        for f in df.schema.fields
        if isinstance(f.dataType, TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def bar_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_history")


def market_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_bars")


def bar_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_feed")


def fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_requests")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_files")


def kline_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kline_lines")


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def downloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "downloads")
