"""How the rows of a long series are dealt over tasks."""

import datetime as dt

from pyspark.sql import functions as F

from barflow.operators.bars import chronological_split, index_bars, series_lengths
from barflow.operators.blocks import index_series, running_sum


def test_a_long_series_is_not_gathered_in_one_task(spark):
    """Made-up rows of one series, as long as 32 blocks, with the joins that large tables get."""
    made = [("AUSD-1m", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), i, 1.0) for i in range(32 * 64)]
    rows = spark.createDataFrame(made, "series_id string, ts timestamp, pos long, one double")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for numbered in (index_series(rows, block_rows=64), running_sum(rows, "series_id", "pos", "one", "idx", block_rows=64)):
            rows_of_tasks = numbered.rdd.glom().map(len).collect()
            assert sum(rows_of_tasks) == 32 * 64 and max(rows_of_tasks) < 32 * 64 / 2
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_lengths_join_a_long_series_where_its_bars_are(spark):
    """Made-up bars of one series, as long as 32 blocks, with the joins that large tables get."""
    n = 32 * 4096
    bars = spark.range(n).select(F.lit("AUSD-1m").alias("series_id"), F.timestamp_seconds(F.col("id") * 60).alias("ts"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for joined in (chronological_split(bars), index_bars(bars).join(series_lengths(bars), "series_id")):
            tasks = joined.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
            rows_of_tasks = [r["count"] for r in tasks]
            assert sum(rows_of_tasks) == n and max(rows_of_tasks) < n / 2
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
