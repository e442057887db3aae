"""Per-bar indicators: true range, ATR, RSI, volume surge, EMA, pivots, gaps.

All of them run on indexed bars (``idx`` 0.. per series) inside
``Window.partitionBy(key, block)`` with a halo (see ``blocks``), so a single
exchange on ``(key, block)`` serves every trailing window, and no task holds
more than one block of a series. Warm-up rules are explicit: pandas-style
rolling means are null until the frame is full, so each mean is guarded by
``idx``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.blocks import (
    BLOCK_ROWS,
    CORE,
    block_window,
    dealt_by,
    series_blocks,
    trailing,
    with_halo,
)

ATR_PERIOD = 14
RSI_PERIOD = 14
VOLUME_PERIOD = 20
PIVOT_WING = 10
ORIGIN_LOOKBACK = 24
EMA_SPANS = (50, 200)
HALO = 64


def _mean_when_full(col: str, period: int, key: str) -> Column:
    return F.when(
        F.col("idx") >= period - 1, F.avg(col).over(trailing(period - 1, key))
    )


def indicator_bars(indexed: DataFrame, key: str = "series_id") -> DataFrame:
    """Every per-bar quantity the zone detector and the features read.

    Input columns: ``key, idx, ts, open, high, low, close, volume``.
    Output adds ``block`` and: ``close_prev, tr, atr, rsi, rsi_prev, vma,
    break_surge, touch_surge, piv_hi, piv_lo`` (pivot level on the bar that
    confirms it), ``gap_bull, gap_bear, last_gap_bull, last_gap_bear`` and the
    order-block origin candidates ``origin_bull`` (lowest low, earliest) and
    ``origin_bear`` (highest high, earliest) over the previous 24 bars.
    """
    w = block_window(key)
    k = PIVOT_WING
    s1 = with_halo(indexed, halo=HALO).select(
        "*",
        F.lag("close").over(w).alias("close_prev"),
        F.when(F.col("idx") >= VOLUME_PERIOD - 1, F.avg("volume").over(trailing(VOLUME_PERIOD - 1, key))).alias("vma"),
        F.max("high").over(trailing(2 * k, key)).alias("_hh"),
        F.min("low").over(trailing(2 * k, key)).alias("_ll"),
        F.lag("high", k).over(w).alias("_high_k"),
        F.lag("low", k).over(w).alias("_low_k"),
        F.lag("high", 2).over(w).alias("_high_2"),
        F.lag("low", 2).over(w).alias("_low_2"),
        F.min(F.struct(F.col("low").alias("price"), F.col("idx").alias("key"), F.col("high").alias("other")))
        .over(trailing(ORIGIN_LOOKBACK, key, end=-1))
        .alias("_ob_bull"),
        F.max(F.struct(F.col("high").alias("price"), (-F.col("idx")).alias("key"), F.col("low").alias("other")))
        .over(trailing(ORIGIN_LOOKBACK, key, end=-1))
        .alias("_ob_bear"),
    )
    diff = F.coalesce(F.col("close") - F.col("close_prev"), F.lit(0.0))
    confirmed = F.col("idx") >= 2 * k
    s2 = s1.select(
        "*",
        F.greatest(
            F.col("high") - F.col("low"),
            F.abs(F.col("high") - F.col("close_prev")),
            F.abs(F.col("low") - F.col("close_prev")),
        ).alias("tr"),
        F.greatest(diff, F.lit(0.0)).alias("_gain"),
        F.greatest(-diff, F.lit(0.0)).alias("_loss"),
        F.when(confirmed & (F.col("_high_k") == F.col("_hh")), F.col("_high_k")).alias("piv_hi"),
        F.when(confirmed & (F.col("_low_k") == F.col("_ll")), F.col("_low_k")).alias("piv_lo"),
        (F.col("low") > F.col("_high_2")).alias("gap_bull"),
        (F.col("high") < F.col("_low_2")).alias("gap_bear"),
        F.lag("vma").over(w).alias("_vma_prev"),
    )
    s3 = s2.select(
        "*",
        _mean_when_full("tr", ATR_PERIOD, key).alias("atr"),
        _mean_when_full("_gain", RSI_PERIOD, key).alias("_g"),
        _mean_when_full("_loss", RSI_PERIOD, key).alias("_l"),
        F.max(F.when(F.col("gap_bull"), F.col("idx"))).over(trailing(ORIGIN_LOOKBACK, key)).alias("last_gap_bull"),
        F.max(F.when(F.col("gap_bear"), F.col("idx"))).over(trailing(ORIGIN_LOOKBACK, key)).alias("last_gap_bear"),
    )
    rsi = (
        F.when(F.col("_l") > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_g") / F.col("_l")))
        .when(F.col("_g") > 0, F.lit(100.0))
    )
    s4 = s3.withColumns(
        {
            "rsi": rsi,
            "break_surge": F.when(F.col("vma") > 0, F.col("volume") / F.col("vma")).otherwise(F.lit(1.0)),
            "touch_surge": F.when(F.col("_vma_prev") > 0, F.col("volume") / F.col("_vma_prev")).otherwise(F.col("volume")),
            "origin_bull": F.struct(
                F.col("_ob_bull.key").alias("idx"),
                F.col("_ob_bull.other").alias("top"),
                F.col("_ob_bull.price").alias("bot"),
            ),
            "origin_bear": F.struct(
                (-F.col("_ob_bear.key")).alias("idx"),
                F.col("_ob_bear.price").alias("top"),
                F.col("_ob_bear.other").alias("bot"),
            ),
        }
    )
    s5 = s4.withColumn("rsi_prev", F.lag("rsi").over(w))
    return s5.filter(F.col(CORE)).drop(
        CORE, "_hh", "_ll", "_high_k", "_low_k", "_high_2", "_low_2", "_ob_bull",
        "_ob_bear", "_gain", "_loss", "_vma_prev", "_g", "_l",
    )


def ema_constants(span: float, block_rows: int = BLOCK_ROWS):
    """Decay, sub-block length and carried blocks for an EMA of ``span``.

    Inside a sub-block of ``sub`` rows the recursion is a weighted running sum
    scaled by q^k; ``sub`` is halved until q^-sub stays far from overflow.
    The carry into a sub-block sums the totals of earlier sub-blocks weighted
    by q^(sub*d); terms beyond ``lags`` sub-blocks weigh under 1e-30 and are
    below double precision of the result.
    """
    a = 2.0 / (span + 1.0)
    q = 1.0 - a
    decay = -math.log(q)
    sub = block_rows
    while sub > 1 and sub * decay > 600:
        sub //= 2
    lags = int(math.ceil(70.0 / (sub * decay))) + 1
    return a, q, decay, sub, lags


def with_ema(frame: DataFrame, spans=EMA_SPANS, col: str = "close", key: str = "series_id") -> DataFrame:
    """Add ``ema_<span>`` and ``ema_<span>_prev`` (the value one bar earlier).

    y[0] = x[0]; y[i] = a x[i] + (1 - a) y[i-1]; a = 2 / (span + 1).
    ``frame`` holds core rows with ``key, block, idx``; ``block`` must be
    ``idx div BLOCK_ROWS`` so the running sums reuse its partitioning.
    """
    out = frame
    for span in spans:
        name = f"ema_{span}"
        if span <= 1:
            out = out.withColumns({name: F.col(col), f"{name}_prev": F.lag(col).over(block_window(key))})
            continue
        a, q, decay, sub, lags = ema_constants(span)
        sb = F.floor(F.col("idx") / F.lit(sub)).cast("bigint")
        kk = F.col("idx") - F.col("_sb") * F.lit(sub)
        u = F.when(F.col("idx") == 0, F.col(col)).otherwise(F.lit(a) * F.col(col))
        staged = out.withColumns({"_sb": sb}).withColumns({"_k": kk, "_u": u})
        totals = staged.groupBy(key, "_sb").agg(
            F.sum(F.col("_u") * F.exp(F.lit(-decay) * (F.lit(sub - 1) - F.col("_k")))).alias("_t")
        )
        wb = Window.partitionBy(key).orderBy("_sb")
        carry = F.lit(0.0)
        for d in range(1, lags + 1):
            carry = carry + F.coalesce(F.lag("_t", d).over(wb), F.lit(0.0)) * F.lit(q ** (sub * (d - 1)))
        carries = totals.select(key, "_sb", carry.alias("_carry"))
        run = Window.partitionBy(key, "block", "_sb").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
        partial = F.sum(F.col("_u") * F.exp(F.lit(decay) * F.col("_k"))).over(run)
        value = F.exp(F.lit(-decay) * (F.col("_k") + 1)) * F.col("_carry") + F.exp(F.lit(-decay) * F.col("_k")) * partial
        within = Window.partitionBy(key, "block", "_sb").orderBy("idx")
        out = (
            staged.join(dealt_by(carries, key, "_sb"), [key, "_sb"], "left")
            .withColumn(name, value)
            .withColumn(
                f"{name}_prev",
                F.when(F.col("_k") == 0, F.when(F.col("idx") > 0, F.col("_carry"))).otherwise(F.lag(name).over(within)),
            )
            .drop("_sb", "_k", "_u", "_carry")
        )
    return out


def with_structure(frame: DataFrame, key: str = "series_id") -> DataFrame:
    """Add the live swing levels and the structure breaks per bar.

    Per side the candidate level at bar i is the pivot with the latest confirm
    bar <= i; it is broken by the first close beyond it, and stays spent until
    a newer pivot replaces it. Both the latest pivot and the latest crossing
    reach back over any number of bars, so each block gets them from the
    blocks before it through a one-row-per-block table.

    Adds, for side in (hi, lo): ``cand_<side>`` struct(confirm_idx, level),
    ``live_<side>`` and ``break_<side>`` booleans.
    """
    run_before = block_window(key).rowsBetween(Window.unboundedPreceding, -1)
    sides = {"hi": (F.col("close") > F.col("cand_hi.level")), "lo": (F.col("close") < F.col("cand_lo.level"))}
    pivot = {
        side: F.when(F.col(f"piv_{side}").isNotNull(), F.struct(F.col("idx").alias("confirm_idx"), F.col(f"piv_{side}").alias("level")))
        for side in sides
    }
    per_block = frame.groupBy(key, "block").agg(
        *[F.max(pivot[side]).alias(f"_bp_{side}") for side in sides]
    )
    prev_blocks = series_blocks(key).rowsBetween(Window.unboundedPreceding, -1)
    carry_piv = per_block.select(
        key, "block", *[F.max(f"_bp_{side}").over(prev_blocks).alias(f"_cp_{side}") for side in sides]
    )
    cand = frame.join(dealt_by(carry_piv, key, "block"), [key, "block"], "left").withColumns(
        {f"cand_{side}": F.coalesce(F.max(pivot[side]).over(block_window(key).rowsBetween(Window.unboundedPreceding, 0)), F.col(f"_cp_{side}")) for side in sides}
    )
    crossed = cand.withColumns({f"_x_{side}": sides[side] for side in sides})
    per_block_x = crossed.groupBy(key, "block").agg(
        *[F.max(F.when(F.col(f"_x_{side}"), F.col("idx"))).alias(f"_bx_{side}") for side in sides]
    )
    carry_x = per_block_x.select(
        key, "block", *[F.max(f"_bx_{side}").over(prev_blocks).alias(f"_cx_{side}") for side in sides]
    )
    last_x = {
        side: F.coalesce(F.max(F.when(F.col(f"_x_{side}"), F.col("idx"))).over(run_before), F.col(f"_cx_{side}"))
        for side in sides
    }
    with_last = crossed.join(dealt_by(carry_x, key, "block"), [key, "block"], "left").withColumns({f"_lx_{side}": last_x[side] for side in sides})
    live = {
        side: F.col(f"cand_{side}").isNotNull()
        & (F.col(f"_lx_{side}").isNull() | (F.col(f"_lx_{side}") < F.col(f"cand_{side}.confirm_idx")))
        for side in sides
    }
    return with_last.withColumns(
        {**{f"live_{side}": live[side] for side in sides}, **{f"break_{side}": F.coalesce(F.col(f"_x_{side}"), F.lit(False)) & live[side] for side in sides}}
    ).drop(*[f"_{p}_{side}" for p in ("cp", "cx", "x", "lx") for side in sides])


def with_next_tested(frame: DataFrame, key: str = "series_id") -> DataFrame:
    """Add ``next_tested``: the first idx >= this bar whose ATR is positive."""
    tested = F.when(F.col("atr") > 0, F.col("idx"))
    rev = Window.partitionBy(key, "block").orderBy(F.col("idx").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per_block = frame.groupBy(key, "block").agg(F.min(tested).alias("_bt"))
    later = Window.partitionBy(key).orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(key, "block", F.min("_bt").over(later).alias("_ct"))
    return (
        frame.join(dealt_by(carry, key, "block"), [key, "block"], "left")
        .withColumn("next_tested", F.coalesce(F.min(tested).over(rev), F.col("_ct")))
        .drop("_ct")
    )


# DuckDB statements of the same rules over the ``bar_history`` table, whole
# series at a time; used to check the block-partitioned plans.
BARS_CTE = """
b AS (
  SELECT series_id, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS idx
  FROM bar_history
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low)
    AND NOT isnan(close) AND NOT isnan(volume)
), p AS (
  SELECT *, lag(close) OVER (PARTITION BY series_id ORDER BY idx) AS pc FROM b
), t AS (
  SELECT *, CASE WHEN pc IS NULL THEN high - low
                 ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr,
         coalesce(close - pc, 0) AS d
  FROM p
), ind AS (
  SELECT *,
    CASE WHEN idx >= 13 THEN avg(tr) OVER w13 END AS atr,
    CASE WHEN idx >= 13 THEN avg(greatest(d, 0)) OVER w13 END AS g,
    CASE WHEN idx >= 13 THEN avg(greatest(-d, 0)) OVER w13 END AS l,
    CASE WHEN idx >= 19 THEN avg(volume) OVER w19 END AS vma
  FROM t
  WINDOW w13 AS (PARTITION BY series_id ORDER BY idx ROWS 13 PRECEDING),
         w19 AS (PARTITION BY series_id ORDER BY idx ROWS 19 PRECEDING)
), bars AS (
  SELECT *,
    CASE WHEN l > 0 THEN 100 - 100 / (1 + g / l) WHEN g > 0 THEN 100.0 END AS rsi,
    CASE WHEN vma > 0 THEN volume / vma ELSE 1.0 END AS break_surge,
    CASE WHEN lag(vma) OVER (PARTITION BY series_id ORDER BY idx) > 0
         THEN volume / lag(vma) OVER (PARTITION BY series_id ORDER BY idx) ELSE volume END AS touch_surge
  FROM ind
)"""

TRUE_RANGE_SQL = f"WITH {BARS_CTE} SELECT series_id, idx, tr FROM bars"
ATR_SQL = f"WITH {BARS_CTE} SELECT series_id, idx, atr FROM bars"
RSI_SQL = f"WITH {BARS_CTE} SELECT series_id, idx, rsi FROM bars"
VOLUME_SURGE_SQL = f"WITH {BARS_CTE} SELECT series_id, idx, vma, break_surge, touch_surge FROM bars"

EMA_SQL = f"""
WITH RECURSIVE {BARS_CTE}, e AS (
  SELECT series_id, idx, close AS ema_50, close AS ema_200 FROM bars WHERE idx = 0
  UNION ALL
  SELECT x.series_id, x.idx, (2.0 / 51) * x.close + (1 - 2.0 / 51) * e.ema_50,
         (2.0 / 201) * x.close + (1 - 2.0 / 201) * e.ema_200
  FROM e JOIN bars x ON x.series_id = e.series_id AND x.idx = e.idx + 1
)
SELECT series_id, idx, ema_50, ema_200 FROM e
"""

SWING_PIVOTS_SQL = f"""
WITH {BARS_CTE}, m AS (
  SELECT *, max(high) OVER w AS hh, min(low) OVER w AS ll,
         max(idx) OVER (PARTITION BY series_id) AS last
  FROM bars WINDOW w AS (PARTITION BY series_id ORDER BY idx ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
)
SELECT series_id, 1 AS side, idx AS pivot_idx, idx + 10 AS confirm_idx, high AS level
FROM m WHERE idx >= 10 AND idx <= last - 10 AND high = hh
UNION ALL
SELECT series_id, -1, idx, idx + 10, low FROM m WHERE idx >= 10 AND idx <= last - 10 AND low = ll
"""

FAIR_VALUE_GAPS_SQL = f"""
WITH {BARS_CTE}, g AS (
  SELECT *, lag(high, 2) OVER w AS h2, lag(low, 2) OVER w AS l2
  FROM bars WINDOW w AS (PARTITION BY series_id ORDER BY idx)
)
SELECT series_id, idx, 1 AS side FROM g WHERE low > h2
UNION ALL
SELECT series_id, idx, -1 FROM g WHERE high < l2
"""
