"""Per-series ordered computation without one task per series.

A bar series is ordered by time and every indicator counts rows, so the
natural plan is a window partitioned by ``series_id``. That puts a whole
series into one task, and a single hot pair can hold a large share of all
bars. Instead, bars are numbered and cut into blocks of ``BLOCK_ROWS``
consecutive rows:

* ``index_series`` numbers rows with a per-(series, time bucket) window plus
  offsets from a small count table, so no task sees more than one bucket.
* ``with_halo`` copies the last ``halo`` rows of every block into the next
  block. Trailing windows up to ``halo`` rows then give exactly the
  whole-series result inside ``Window.partitionBy(series_id, block)``.
* State that reaches further back (the latest pivot, a running EMA, the next
  bar with a valid ATR) is summarised per block in a table with one row per
  block, carried across blocks with a window over that small table, and
  joined back on ``(series_id, block)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.timeframes import series_step_minutes

BLOCK_ROWS = 4096
HALO_ROWS = 64
CORE = "_core"


def block_of(idx: Column, block_rows: int = BLOCK_ROWS) -> Column:
    return F.floor(idx / F.lit(block_rows)).cast("bigint")


def index_series(
    df: DataFrame,
    order: str = "ts",
    key: str = "series_id",
    block_rows: int = BLOCK_ROWS,
    idx: str = "idx",
    step_from: str = "series_id",
) -> DataFrame:
    """Add ``idx``: the 0-based rank of each row by ``order`` within ``key``.

    Rows are grouped into time buckets that hold at most ``block_rows`` bars of
    the series' timeframe (taken from ``step_from``; one minute if unknown).
    Ranks within a bucket plus the row count of all earlier buckets give the
    global rank. ``order`` must be unique within a series.
    """
    minutes = F.coalesce(series_step_minutes(F.col(step_from)), F.lit(1))
    span_us = minutes.cast("bigint") * F.lit(60_000_000 * block_rows)
    bucket = F.floor(F.unix_micros(F.col(order)) / span_us).cast("bigint")
    return rank_within(df.withColumn("_bucket", bucket), order, key, "_bucket", idx)


def dealt_by(carry: DataFrame, *keys: str) -> DataFrame:
    """A small table of carried values, dealt over tasks by all keys of the join with the bars.

    The window that carries values along a series leaves the table dealt by series. A join may reuse that, and then it
    gathers all bars of a series in one task.
    """
    return carry.repartition(*keys)


def rank_within(
    df: DataFrame, order, key, bucket: str, out: str
) -> DataFrame:
    """0-based rank by ``order`` within ``key`` for rows cut into ordered buckets.

    ``order`` and ``key`` are a column name or a list of names. ``bucket`` must
    be monotone in ``order``; each bucket is ranked in its own task and shifted
    by the row count of earlier buckets from a small count table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, (str, Column)) else list(order)
    bucketed = df if bucket == "_bucket" else df.withColumn("_bucket", F.col(bucket))
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(*orders)
    return (
        bucketed.join(dealt_by(offsets, *keys, "_bucket"), [*keys, "_bucket"])
        .withColumn(out, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("_bucket", "_offset")
    )


VALUE_BUCKETS = 1 << 16


def rank_by_value(df: DataFrame, keys, value: str, tiebreak: str, out: str, descending: bool = False) -> DataFrame:
    """0-based rank of ``value`` (then ``tiebreak``) within ``keys``, without a per-key sort.

    Values are cut into ``VALUE_BUCKETS`` buckets equal in asinh(value / scale),
    which spreads heavy-tailed data such as returns; bucket counts give each
    bucket's offset and only rows of one bucket are sorted together.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = -F.col(value) if descending else F.col(value)
    t = -F.col(tiebreak) if descending else F.col(tiebreak)
    staged = df.withColumns({"_v": v, "_t": t})
    stats = staged.groupBy(*keys).agg(
        F.stddev_pop("_v").alias("_s"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    scale = F.when(F.col("_s") > 0, F.col("_s")).otherwise(F.lit(1.0))
    lo = F.asinh(F.col("_lo") / scale)
    hi = F.asinh(F.col("_hi") / scale)
    pos = F.asinh(F.col("_v") / scale)
    width = F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
    bucket = F.least(F.floor((pos - lo) / width * VALUE_BUCKETS), F.lit(VALUE_BUCKETS - 1)).cast("bigint")
    ranked = rank_within(
        staged.join(stats, keys).withColumn("_bucket", bucket), ["_v", "_t"], keys, "_bucket", out
    )
    return ranked.drop("_v", "_t", "_s", "_lo", "_hi")


def with_halo(
    df: DataFrame,
    halo: int = HALO_ROWS,
    block_rows: int = BLOCK_ROWS,
    idx: str = "idx",
) -> DataFrame:
    """Add ``block`` and copy each block's last ``halo`` rows into the next one.

    Copies carry ``_core = false``; filter on ``_core`` after the windows.
    """
    if halo > block_rows:
        raise ValueError("halo must not exceed the block size")
    blocked = df.withColumn("block", block_of(F.col(idx), block_rows))
    core = blocked.withColumn(CORE, F.lit(True))
    copies = blocked.filter(
        F.pmod(F.col(idx), F.lit(block_rows)) >= F.lit(block_rows - halo)
    ).withColumns({"block": F.col("block") + 1, CORE: F.lit(False)})
    return core.unionByName(copies)


def block_window(key: str = "series_id") -> Window:
    return Window.partitionBy(key, "block").orderBy("idx")


def trailing(rows: int, key: str = "series_id", end: int = 0) -> Window:
    """Frame of the ``rows`` rows before the current one (plus it when end=0)."""
    return block_window(key).rowsBetween(-rows, end)


def running(key: str = "series_id") -> Window:
    return block_window(key).rowsBetween(Window.unboundedPreceding, 0)


def series_blocks(key: str = "series_id") -> Window:
    """Window over a one-row-per-block summary table of each series."""
    return Window.partitionBy(key).orderBy("block")


def running_sum(df: DataFrame, keys, idx: str, value: str, out: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Inclusive running sum of ``value`` in ``idx`` order within ``keys``.

    Sums per block of ``block_rows`` rows are prefixed over a one-row-per-block
    table and added to the running sum inside each block.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    staged = df.withColumn("_blk", F.floor(F.col(idx) / block_rows).cast("bigint"))
    totals = staged.groupBy(*keys, "_blk").agg(F.sum(value).alias("_bs"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", F.coalesce(F.sum("_bs").over(before), F.lit(0.0)).alias("_off"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(idx).rowsBetween(Window.unboundedPreceding, 0)
    return (
        staged.join(dealt_by(offsets, *keys, "_blk"), [*keys, "_blk"])
        .withColumn(out, F.col("_off") + F.sum(value).over(inside))
        .drop("_blk", "_off")
    )
