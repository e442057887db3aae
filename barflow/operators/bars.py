"""Cleaning, numbering, splitting and rolling up stored bar series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.parsing import is_finite
from barflow.functions.timeframes import (
    TIMEFRAME_MINUTES,
    is_synthetic,
    series_step_minutes,
)
from barflow.operators.blocks import (
    CORE,
    block_window,
    index_series,
    rank_within,
    with_halo,
)

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["series_id", "ts"] + PRICE_COLUMNS


def drop_incomplete_bars(bars: DataFrame) -> DataFrame:
    """Keep bars whose five values are all present and not NaN."""
    keep = F.lit(True)
    for c in PRICE_COLUMNS:
        keep = keep & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return bars.filter(keep).select(*BAR_COLUMNS)


def index_bars(bars: DataFrame, key: str = "series_id") -> DataFrame:
    """Number each series' bars in time order from 0; gaps leave no hole."""
    return index_series(bars, order="ts", key=key)


def series_lengths(bars: DataFrame, key: str = "series_id") -> DataFrame:
    """(key, n): the number of bars of each series.

    The table is sent to every task that joins it. A join that deals rows by series would gather all bars of a long
    series in one task.
    """
    return F.broadcast(bars.groupBy(key).agg(F.count(F.lit(1)).alias("n")))


def chronological_split(
    bars: DataFrame, ratio: float = 0.8, key: str = "series_id"
) -> DataFrame:
    """Split each series by time: the first floor(n * ratio) bars are 'train'.

    Both parts are numbered from 0 again, so later indicators restart at the
    split, as if each part were a series of its own.
    """
    indexed = index_bars(bars, key)
    lengths = series_lengths(bars, key).withColumn(
        "_n_train", F.floor(F.col("n") * F.lit(float(ratio))).cast("bigint")
    )
    is_train = F.col("idx") < F.col("_n_train")
    return (
        indexed.join(lengths.select(key, "_n_train"), key)
        .withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("test")))
        .withColumn(
            "idx", F.when(is_train, F.col("idx")).otherwise(F.col("idx") - F.col("_n_train"))
        )
        .drop("_n_train")
    )


def resample_bars(bars: DataFrame, timeframe: str = "1h") -> DataFrame:
    """Roll bars up to ``timeframe`` buckets counted from 1970-01-01 00:00 UTC.

    Series whose own timeframe does not divide the target are skipped.
    """
    target = TIMEFRAME_MINUTES[timeframe]
    own = series_step_minutes(F.col("series_id"))
    step_s = target * 60
    bucket = F.timestamp_seconds(
        F.floor(F.unix_seconds(F.col("ts")) / F.lit(step_s)) * F.lit(step_s)
    )
    return (
        bars.filter(own.isNotNull() & (F.lit(target) % own == 0))
        .withColumn("_bucket", bucket)
        .groupBy("series_id", "_bucket")
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("n_bars"),
        )
        .select(
            "series_id",
            F.lit(timeframe).alias("timeframe"),
            F.col("_bucket").alias("ts"),
            "open",
            "high",
            "low",
            "close",
            "volume",
            "n_bars",
        )
    )


def resample_all_timeframes(bars: DataFrame) -> DataFrame:
    """Roll every series up to each of the 12 timeframes its own one divides, in one pass.

    Each bar is exploded into (target timeframe, bucket start) pairs and one
    aggregation builds all roll-ups, so the bars are read and shuffled once
    instead of once per timeframe. Same rows as ``resample_bars`` per target.
    """
    own = series_step_minutes(F.col("series_id"))
    targets = F.array(*[
        F.struct(F.lit(code).alias("timeframe"), F.lit(minutes).alias("minutes"))
        for code, minutes in TIMEFRAME_MINUTES.items()
    ])
    fitting = F.filter(targets, lambda t: t["minutes"] % own == 0)
    exploded = bars.filter(own.isNotNull()).select(
        "series_id", "ts", "open", "high", "low", "close", "volume", F.explode(fitting).alias("_t")
    )
    step_s = F.col("_t.minutes").cast("bigint") * F.lit(60)
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("ts")) / step_s) * step_s)
    return (
        exploded.withColumn("timeframe", F.col("_t.timeframe"))
        .withColumn("_bucket", bucket)
        .groupBy("series_id", "timeframe", "_bucket")
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("n_bars"),
        )
        .select("series_id", "timeframe", F.col("_bucket").alias("ts"), "open", "high", "low", "close", "volume", "n_bars")
    )


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Stretches of missing bars in real series, from consecutive open times."""
    real = bars.filter(~is_synthetic(F.col("series_id"))).select("series_id", "ts")
    step_us = series_step_minutes(F.col("series_id")).cast("bigint") * F.lit(60_000_000)
    indexed = index_series(real.filter(series_step_minutes(F.col("series_id")).isNotNull()))
    prev = F.lag("ts").over(block_window())
    diff = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("_prev"))
    return (
        with_halo(indexed, halo=1)
        .withColumn("_prev", prev)
        .filter(F.col(CORE) & F.col("_prev").isNotNull())
        .withColumn("_step", step_us)
        .filter(diff > F.col("_step"))
        .select(
            "series_id",
            F.timestamp_micros(F.unix_micros(F.col("_prev")) + F.col("_step")).alias("gap_start"),
            F.timestamp_micros(F.unix_micros(F.col("ts")) - F.col("_step")).alias("gap_end"),
            (F.floor(diff / F.col("_step")) - 1).cast("bigint").alias("missing"),
        )
    )


def log_returns(indexed: DataFrame, key: str = "series_id") -> DataFrame:
    """ln(close / previous close) per series; non-finite values are dropped.

    ``indexed`` carries ``idx``. The kept returns are numbered ``pos`` from 0.
    """
    prev = F.lag("close").over(block_window(key))
    ret = F.ln(F.try_divide(F.col("close"), F.col("_prev")))
    rets = (
        with_halo(indexed.select(key, "idx", "close"), halo=1)
        .withColumn("_prev", prev)
        .filter(F.col(CORE) & (F.col("idx") >= 1))
        .withColumn("ret", ret)
        .filter(is_finite(F.col("ret")))
        .select(key, "block", "idx", "ret")
    )
    return rank_within(rets, "idx", key, "block", "pos").select(key, "pos", "idx", "ret")


DROP_INCOMPLETE_BARS_SQL = """
SELECT series_id, ts, open, high, low, close, volume FROM bar_history
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low)
  AND NOT isnan(close) AND NOT isnan(volume)
"""

INDEX_BARS_SQL = f"""
SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS idx
FROM ({DROP_INCOMPLETE_BARS_SQL})
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH b AS (
  SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS i,
         floor(count(*) OVER (PARTITION BY series_id) * 0.8)::BIGINT AS ntr
  FROM ({DROP_INCOMPLETE_BARS_SQL})
)
SELECT series_id, ts, CASE WHEN i < ntr THEN 'train' ELSE 'test' END AS split,
       CASE WHEN i < ntr THEN i ELSE i - ntr END AS idx
FROM b
"""

RESAMPLE_BARS_SQL = f"""
WITH b AS (
  SELECT *, CASE split_part(series_id, '-', 2)
      WHEN '1m' THEN 1 WHEN '3m' THEN 3 WHEN '5m' THEN 5 WHEN '15m' THEN 15 WHEN '30m' THEN 30
      WHEN '1h' THEN 60 WHEN '2h' THEN 120 WHEN '4h' THEN 240 WHEN '6h' THEN 360
      WHEN '8h' THEN 480 WHEN '12h' THEN 720 WHEN '1d' THEN 1440 END AS own
  FROM ({DROP_INCOMPLETE_BARS_SQL})
)
SELECT series_id, '1h' AS timeframe,
       to_timestamp(floor(epoch(ts) / 3600) * 3600)::TIMESTAMP AS ts,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume) AS volume, count(*)::BIGINT AS n_bars
FROM b WHERE own IS NOT NULL AND 60 % own = 0
GROUP BY 1, 2, 3
"""

BAR_GAPS_SQL = """
WITH b AS (
  SELECT series_id, ts, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS prev,
         CASE split_part(series_id, '-', 2)
      WHEN '1m' THEN 1 WHEN '3m' THEN 3 WHEN '5m' THEN 5 WHEN '15m' THEN 15 WHEN '30m' THEN 30
      WHEN '1h' THEN 60 WHEN '2h' THEN 120 WHEN '4h' THEN 240 WHEN '6h' THEN 360
      WHEN '8h' THEN 480 WHEN '12h' THEN 720 WHEN '1d' THEN 1440 END::BIGINT AS m
  FROM bar_history WHERE series_id NOT LIKE '%-syn%'
)
SELECT series_id, prev + to_minutes(m) AS gap_start, ts - to_minutes(m) AS gap_end,
       (floor((epoch_us(ts) - epoch_us(prev)) / (m * 60000000)) - 1)::BIGINT AS missing
FROM b WHERE m IS NOT NULL AND prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) > m * 60000000
"""

LOG_RETURNS_SQL = f"""
WITH i AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS idx,
         lag(close) OVER (PARTITION BY series_id ORDER BY ts) AS prev
  FROM ({DROP_INCOMPLETE_BARS_SQL})
), b AS (
  SELECT series_id, idx,
         CASE WHEN prev <> 0 AND close / prev > 0 THEN ln(close / prev) END AS ret
  FROM i WHERE idx >= 1
)
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY idx) - 1 AS pos, idx, ret
FROM b WHERE ret IS NOT NULL AND isfinite(ret)
"""
