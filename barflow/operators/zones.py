"""Swing pivots, structure breaks, order-block zones and their first touch.

Rules are stated for the bullish side (+1); the bearish side (-1) mirrors them.
Zones never affect each other, so the bar-by-bar scan of a trading loop
separates into per-bar windows (``indicators``) and two bounded range joins:
zone to the bars of its life, and trade to the bars of its horizon. The range
joins attach each interval to the sub-buckets of 128 bars it covers and join
on ``(key, block, sub)``; the bar side is already partitioned by
``(key, block)``, so only the small interval side moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.blocks import BLOCK_ROWS
from barflow.operators.indicators import BARS_CTE, PIVOT_WING

MAX_AGE = 150
SUB_ROWS = 128


def swing_pivots(frame: DataFrame, key: str = "series_id") -> DataFrame:
    """One row per (series, side, pivot) from an indicator frame."""
    hi = frame.filter(F.col("piv_hi").isNotNull()).select(
        key, F.lit(1).alias("side"), (F.col("idx") - PIVOT_WING).alias("pivot_idx"),
        F.col("idx").alias("confirm_idx"), F.col("piv_hi").alias("level"),
    )
    lo = frame.filter(F.col("piv_lo").isNotNull()).select(
        key, F.lit(-1).alias("side"), (F.col("idx") - PIVOT_WING).alias("pivot_idx"),
        F.col("idx").alias("confirm_idx"), F.col("piv_lo").alias("level"),
    )
    return hi.unionByName(lo)


def fair_value_gaps(frame: DataFrame, key: str = "series_id") -> DataFrame:
    bull = frame.filter(F.col("gap_bull")).select(key, "idx", F.lit(1).alias("side"))
    bear = frame.filter(F.col("gap_bear")).select(key, "idx", F.lit(-1).alias("side"))
    return bull.unionByName(bear)


def swing_levels(structured: DataFrame, key: str = "series_id") -> DataFrame:
    live_hi, live_lo = F.col("live_hi"), F.col("live_lo")
    return structured.select(
        key, "idx",
        F.when(live_hi, F.col("cand_hi.level")).alias("high_level"),
        F.when(live_hi, F.col("cand_hi.confirm_idx")).alias("high_confirm_idx"),
        F.when(live_lo, F.col("cand_lo.level")).alias("low_level"),
        F.when(live_lo, F.col("cand_lo.confirm_idx")).alias("low_confirm_idx"),
    )


def structure_breaks(structured: DataFrame, key: str = "series_id") -> DataFrame:
    hi = structured.filter(F.col("break_hi")).select(
        key, F.lit(1).alias("side"), F.col("cand_hi.confirm_idx").alias("confirm_idx"),
        F.col("idx").alias("break_idx"), F.col("cand_hi.level").alias("level"),
    )
    lo = structured.filter(F.col("break_lo")).select(
        key, F.lit(-1).alias("side"), F.col("cand_lo.confirm_idx").alias("confirm_idx"),
        F.col("idx").alias("break_idx"), F.col("cand_lo.level").alias("level"),
    )
    return hi.unionByName(lo)


def order_blocks(structured: DataFrame, key: str = "series_id") -> DataFrame:
    """One zone per structure break: the extreme bar of the 24 before it.

    Carries ``block`` of the break bar for the range join that follows.
    """
    def side_rows(side: int, name: str, origin: str, last_gap: str) -> DataFrame:
        o = F.col(origin)
        return structured.filter(F.col(f"break_{name}")).select(
            key, F.lit(side).alias("side"), F.col("idx").alias("break_idx"),
            o["idx"].alias("origin_idx"), o["top"].alias("top"), o["bot"].alias("bot"),
            F.col("break_surge").alias("vol_surge"),
            F.when(F.col(last_gap) >= o["idx"] + 2, F.lit(1)).otherwise(F.lit(0)).alias("has_fvg"),
        )

    return side_rows(1, "hi", "origin_bull", "last_gap_bull").unionByName(
        side_rows(-1, "lo", "origin_bear", "last_gap_bear")
    )


def _covering_subs(lo: Column, hi: Column) -> Column:
    return F.explode(F.sequence(F.floor(lo / SUB_ROWS).cast("bigint"), F.floor(hi / SUB_ROWS).cast("bigint")))


def _range_join(intervals: DataFrame, bars: DataFrame, lo: str, hi: str, key: str) -> DataFrame:
    """Rows of ``bars`` with lo <= idx <= hi for each interval.

    Intervals are exploded to covering sub-buckets; bars carry ``block`` and
    the join keys line up with the bars' (key, block) partitioning.
    """
    per_sub = BLOCK_ROWS // SUB_ROWS
    exploded = intervals.withColumn("_sub", _covering_subs(F.col(lo), F.col(hi))).withColumn(
        "block", F.floor(F.col("_sub") / per_sub).cast("bigint")
    )
    bucketed = bars.withColumn("_sub", F.floor(F.col("idx") / SUB_ROWS).cast("bigint"))
    return exploded.join(bucketed, [key, "block", "_sub"]).filter(
        (F.col("idx") >= F.col(lo)) & (F.col("idx") <= F.col(hi))
    ).drop("_sub")


ZONE_KEY = ["side", "break_idx"]


def zone_first_touch(zones: DataFrame, frame: DataFrame, lengths: DataFrame, max_age: int = MAX_AGE, key: str = "series_id") -> DataFrame:
    """First bar returning into each zone before it expires.

    ``frame`` is an indicator frame with ``next_tested``; ``lengths`` holds
    ``(key, n)``. A bar is tested only when its ATR is positive. Expiry is the
    first tested bar of age >= ``max_age``; that bar can still touch. Returns
    the zone columns plus ``touch_idx``, ``ob_age``, ``status`` and ``touch``,
    a struct of the touch bar's values used by setups and features.
    """
    look = frame.select(key, "block", F.col("idx").alias("_eidx"), F.col("next_tested").alias("expiry_idx"))
    z = zones.withColumn("_eidx", F.col("break_idx") + (max_age - 1)).withColumn(
        "block", F.floor(F.col("_eidx") / BLOCK_ROWS).cast("bigint")
    )
    with_expiry = (
        z.join(look, [key, "block", "_eidx"], "left")
        .join(lengths, key)
        .withColumn("_end", F.coalesce(F.col("expiry_idx"), F.col("n") - 1))
        .drop("block", "_eidx")
    )
    tested = frame.filter(F.col("atr") > 0).select(
        key, "block", "idx", "ts", "open", "high", "low", "close_prev", "atr", "rsi_prev",
        "touch_surge", "ema_50_prev", "ema_200_prev",
    )
    bull = (F.col("side") == 1) & (F.col("low") <= F.col("top")) & (F.col("top") < F.col("open"))
    bear = (F.col("side") == -1) & (F.col("high") >= F.col("bot")) & (F.col("bot") > F.col("open"))
    hits = _range_join(with_expiry.select(key, *ZONE_KEY, "top", "bot", "_end"), tested, "break_idx", "_end", key).filter(bull | bear)
    first = hits.groupBy(key, *ZONE_KEY).agg(
        F.min(F.struct("idx", "ts", "atr", "rsi_prev", "close_prev", "touch_surge", "ema_50_prev", "ema_200_prev")).alias("touch")
    )
    status = (
        F.when(F.col("touch").isNotNull(), F.lit("touched"))
        .when(F.col("expiry_idx").isNotNull(), F.lit("expired"))
        .otherwise(F.lit("open"))
    )
    return (
        with_expiry.join(first, [key, *ZONE_KEY], "left")
        .withColumns({
            "touch_idx": F.col("touch.idx"),
            "ob_age": (F.col("touch.idx") - F.col("break_idx") + 1).cast("int"),
            "status": status,
        })
        .drop("_end", "n")
    )


DEFAULT_MULTIPLES = (0.33, 0.5, 1.0, 3.0)
MIN_WIDTH_ATR = 0.1
STOP_ATR = 1.5
HORIZON = 500


def touched_setups(touches: DataFrame) -> DataFrame:
    """Touched zones wide enough to trade, with entry, stop and risk (one row per zone)."""
    a = F.col("touch.atr")
    bull = F.col("side") == 1
    return (
        touches.filter(F.col("status") == "touched")
        .filter(~(F.col("top") - F.col("bot") < F.lit(MIN_WIDTH_ATR) * a))
        .withColumns({
            "entry": F.when(bull, F.col("top")).otherwise(F.col("bot")),
            "stop": F.when(bull, F.col("bot") - F.lit(STOP_ATR) * a).otherwise(F.col("top") + F.lit(STOP_ATR) * a),
        })
        .withColumn("r", F.abs(F.col("entry") - F.col("stop")))
    )


def _target(m: float) -> Column:
    return F.col("entry") + F.col("side") * F.col("r") * F.lit(float(m))


def trade_setups(setups: DataFrame, multiples=DEFAULT_MULTIPLES, key: str = "series_id") -> DataFrame:
    ms = F.array(*[F.lit(float(m)) for m in multiples])
    return setups.withColumn("m", F.explode(ms)).select(
        key, "side", "break_idx", "m", "touch_idx", "entry", "stop", "r",
        (F.col("entry") + F.col("side") * F.col("r") * F.col("m")).alias("target"),
    )


def barrier_labels(setups: DataFrame, frame: DataFrame, lengths: DataFrame, multiples=DEFAULT_MULTIPLES, horizon: int = HORIZON, key: str = "series_id") -> DataFrame:
    """Win (1) if the target is hit strictly before the stop within ``horizon`` bars.

    One forward range join serves every multiple: the aggregate takes the first
    stop bar and the first bar of each target in a single pass.
    """
    bars = frame.select(key, "block", "idx", "high", "low")
    spans = setups.join(lengths, key).withColumn(
        "_end", F.least(F.col("touch_idx") + (horizon - 1), F.col("n") - 1)
    ).select(key, *ZONE_KEY, "touch_idx", "_end", "stop", "entry", "r")
    joined = _range_join(spans, bars, "touch_idx", "_end", key)
    bull = F.col("side") == 1
    stop_hit = F.when(bull, F.col("low") <= F.col("stop")).otherwise(F.col("high") >= F.col("stop"))

    def target_hit(m: float) -> Column:
        t = _target(m)
        return F.when(bull, F.col("high") >= t).otherwise(F.col("low") <= t)

    firsts = joined.groupBy(key, *ZONE_KEY).agg(
        F.min(F.when(stop_hit, F.col("idx"))).alias("_stop_at"),
        F.array(*[F.min(F.when(target_hit(m), F.col("idx"))) for m in multiples]).alias("_target_at"),
    )
    per_m = firsts.select(
        key, *ZONE_KEY, "_stop_at",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(m)) for m in multiples]).alias("m"), F.col("_target_at").alias("t"))).alias("_z"),
    )
    t = F.col("_z.t")
    s = F.col("_stop_at")
    win = t.isNotNull() & (s.isNull() | (t < s))
    return per_m.select(
        key, *ZONE_KEY, F.col("_z.m").alias("m"),
        F.least(t, s).alias("hit_idx"),
        F.when(win, F.lit(1)).otherwise(F.lit(0)).alias("outcome"),
        F.least(t, s).isNotNull().alias("resolved"),
    )


FEATURE_COLUMNS = [
    "ob_age", "atr", "rsi", "ob_width_atr", "ob_bos_vol_surge", "ob_has_fvg", "mit_vol_surge",
    "dist_ema_50", "dist_ema_200", "mtf_aligned", "hour_of_day", "ob_type",
]


def trade_features(setups: DataFrame, key: str = "series_id") -> DataFrame:
    """The twelve model features of each setup, dated at its touch bar."""
    a = F.col("touch.atr")
    bull = F.col("side") == 1
    e50, e200 = F.col("touch.ema_50_prev"), F.col("touch.ema_200_prev")
    aligned = (bull & (e50 > e200)) | (~bull & (e50 <= e200))
    return setups.select(
        key, "side", "break_idx",
        F.col("touch.ts").alias("ts"),
        F.col("ob_age").cast("int").alias("ob_age"),
        a.alias("atr"),
        F.col("touch.rsi_prev").alias("rsi"),
        ((F.col("top") - F.col("bot")) / a).alias("ob_width_atr"),
        F.col("vol_surge").alias("ob_bos_vol_surge"),
        F.col("has_fvg").cast("int").alias("ob_has_fvg"),
        F.col("touch.touch_surge").alias("mit_vol_surge"),
        ((F.col("touch.close_prev") - e50) / a).alias("dist_ema_50"),
        ((F.col("touch.close_prev") - e200) / a).alias("dist_ema_200"),
        F.when(aligned, F.lit(1)).otherwise(F.lit(0)).alias("mtf_aligned"),
        F.hour(F.col("touch.ts")).cast("int").alias("hour_of_day"),
        F.when(bull, F.lit(1)).otherwise(F.lit(0)).alias("ob_type"),
    )


# DuckDB statements of the zone rules, written as range joins and correlated
# subqueries over whole series; used to check the windowed plans.

_PIVOTS_CTE = """
, m AS (
  SELECT *, max(high) OVER w AS hh, min(low) OVER w AS ll,
         max(idx) OVER (PARTITION BY series_id) AS last
  FROM bars WINDOW w AS (PARTITION BY series_id ORDER BY idx ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
), piv AS (
  SELECT series_id, 1 AS side, idx + 10 AS confirm_idx, high AS level FROM m
  WHERE idx >= 10 AND idx <= last - 10 AND high = hh
  UNION ALL
  SELECT series_id, -1, idx + 10, low FROM m WHERE idx >= 10 AND idx <= last - 10 AND low = ll
), pv AS (
  SELECT *, lead(confirm_idx) OVER (PARTITION BY series_id, side ORDER BY confirm_idx) AS next_c FROM piv
), brk AS (
  SELECT pv.series_id, pv.side, pv.confirm_idx, min(x.idx) AS break_idx, any_value(pv.level) AS level
  FROM pv JOIN bars x ON x.series_id = pv.series_id AND x.idx >= pv.confirm_idx
       AND (pv.next_c IS NULL OR x.idx < pv.next_c)
       AND ((pv.side = 1 AND x.close > pv.level) OR (pv.side = -1 AND x.close < pv.level))
  GROUP BY 1, 2, 3
), gaps AS (
  SELECT series_id, idx, side FROM (
    SELECT series_id, idx, CASE WHEN low > lag(high, 2) OVER w THEN 1 END AS s1,
           CASE WHEN high < lag(low, 2) OVER w THEN -1 END AS s2
    FROM bars WINDOW w AS (PARTITION BY series_id ORDER BY idx)
  ) UNPIVOT (side FOR kind IN (s1, s2))
), obo AS (
  SELECT k.series_id, k.side, k.break_idx,
    (SELECT first(x.idx ORDER BY CASE WHEN k.side = 1 THEN x.low ELSE -x.high END, x.idx)
     FROM bars x WHERE x.series_id = k.series_id
       AND x.idx BETWEEN greatest(0, k.break_idx - 24) AND k.break_idx - 1) AS origin_idx
  FROM brk k
), ob AS (
  SELECT o.series_id, o.side, o.break_idx, o.origin_idx, x.high AS top, x.low AS bot,
         y.break_surge AS vol_surge,
         CASE WHEN EXISTS (SELECT 1 FROM gaps g WHERE g.series_id = o.series_id AND g.side = o.side
                           AND g.idx BETWEEN o.origin_idx + 2 AND o.break_idx) THEN 1 ELSE 0 END AS has_fvg
  FROM obo o JOIN bars x ON x.series_id = o.series_id AND x.idx = o.origin_idx
       JOIN bars y ON y.series_id = o.series_id AND y.idx = o.break_idx
), ex AS (
  SELECT z.*, (SELECT min(x.idx) FROM bars x WHERE x.series_id = z.series_id AND x.atr > 0
               AND x.idx >= z.break_idx + 149) AS expiry
  FROM ob z
), tc AS (
  SELECT ex.*, (SELECT min(x.idx) FROM bars x WHERE x.series_id = ex.series_id AND x.atr > 0
                AND x.idx >= ex.break_idx AND (ex.expiry IS NULL OR x.idx <= ex.expiry)
                AND ((ex.side = 1 AND x.low <= ex.top AND ex.top < x.open)
                  OR (ex.side = -1 AND x.high >= ex.bot AND ex.bot > x.open))) AS touch_idx
  FROM ex
), su AS (
  SELECT tc.*, x.atr AS a,
         CASE WHEN tc.side = 1 THEN tc.top ELSE tc.bot END AS entry,
         CASE WHEN tc.side = 1 THEN tc.bot - 1.5 * x.atr ELSE tc.top + 1.5 * x.atr END AS stop
  FROM tc JOIN bars x ON x.series_id = tc.series_id AND x.idx = tc.touch_idx
  WHERE NOT (tc.top - tc.bot < 0.1 * x.atr)
), st AS (
  SELECT su.*, abs(entry - stop) AS r, ms.m, entry + side * abs(entry - stop) * ms.m AS target
  FROM su, (VALUES (0.33::DOUBLE), (0.5::DOUBLE), (1.0::DOUBLE), (3.0::DOUBLE)) ms(m)
)"""

STRUCTURE_BREAKS_SQL = f"WITH RECURSIVE {BARS_CTE} {_PIVOTS_CTE} SELECT series_id, side, confirm_idx, break_idx, level FROM brk"

SWING_LEVELS_SQL = f"""
WITH RECURSIVE {BARS_CTE} {_PIVOTS_CTE}, lv AS (
  SELECT x.series_id, x.idx, pv.side, pv.level, pv.confirm_idx
  FROM bars x JOIN pv ON pv.series_id = x.series_id AND pv.confirm_idx <= x.idx
       AND (pv.next_c IS NULL OR x.idx < pv.next_c)
  LEFT JOIN brk k ON k.series_id = pv.series_id AND k.side = pv.side AND k.confirm_idx = pv.confirm_idx
  WHERE k.break_idx IS NULL OR k.break_idx >= x.idx
)
SELECT x.series_id, x.idx, hi.level AS high_level, hi.confirm_idx AS high_confirm_idx,
       lo.level AS low_level, lo.confirm_idx AS low_confirm_idx
FROM bars x
LEFT JOIN lv hi ON hi.series_id = x.series_id AND hi.idx = x.idx AND hi.side = 1
LEFT JOIN lv lo ON lo.series_id = x.series_id AND lo.idx = x.idx AND lo.side = -1
"""

ORDER_BLOCKS_SQL = f"WITH RECURSIVE {BARS_CTE} {_PIVOTS_CTE} SELECT series_id, side, break_idx, origin_idx, top, bot, vol_surge, has_fvg FROM ob"

ZONE_FIRST_TOUCH_SQL = f"""
WITH RECURSIVE {BARS_CTE} {_PIVOTS_CTE}
SELECT series_id, side, break_idx, touch_idx, (touch_idx - break_idx + 1)::INT AS ob_age,
       CASE WHEN touch_idx IS NOT NULL THEN 'touched' WHEN expiry IS NOT NULL THEN 'expired' ELSE 'open' END AS status
FROM tc
"""

TRADE_SETUPS_SQL = f"""
WITH RECURSIVE {BARS_CTE} {_PIVOTS_CTE}
SELECT series_id, side, break_idx, m, touch_idx, entry, stop, r, target FROM st
"""

BARRIER_LABELS_SQL = f"""
WITH RECURSIVE {BARS_CTE} {_PIVOTS_CTE}, hits AS (
  SELECT st.*,
    (SELECT min(x.idx) FROM bars x WHERE x.series_id = st.series_id
       AND x.idx BETWEEN st.touch_idx AND st.touch_idx + 499
       AND ((st.side = 1 AND x.low <= st.stop) OR (st.side = -1 AND x.high >= st.stop))) AS sj,
    (SELECT min(x.idx) FROM bars x WHERE x.series_id = st.series_id
       AND x.idx BETWEEN st.touch_idx AND st.touch_idx + 499
       AND ((st.side = 1 AND x.high >= st.target) OR (st.side = -1 AND x.low <= st.target))) AS tj
  FROM st
)
SELECT series_id, side, break_idx, m, least(sj, tj) AS hit_idx,
       CASE WHEN tj IS NOT NULL AND (sj IS NULL OR tj < sj) THEN 1 ELSE 0 END AS outcome,
       least(sj, tj) IS NOT NULL AS resolved
FROM hits
"""

TRADE_FEATURES_SQL = f"""
WITH RECURSIVE {BARS_CTE} {_PIVOTS_CTE}, e AS (
  SELECT series_id, idx, close AS ema_50, close AS ema_200 FROM bars WHERE idx = 0
  UNION ALL
  SELECT x.series_id, x.idx, (2.0 / 51) * x.close + (1 - 2.0 / 51) * e.ema_50,
         (2.0 / 201) * x.close + (1 - 2.0 / 201) * e.ema_200
  FROM e JOIN bars x ON x.series_id = e.series_id AND x.idx = e.idx + 1
)
SELECT su.series_id, su.side, su.break_idx, t.ts, (su.touch_idx - su.break_idx + 1)::INT AS ob_age,
       su.a AS atr, p.rsi, (su.top - su.bot) / su.a AS ob_width_atr, su.vol_surge AS ob_bos_vol_surge,
       su.has_fvg AS ob_has_fvg, t.touch_surge AS mit_vol_surge,
       (p.close - e.ema_50) / su.a AS dist_ema_50, (p.close - e.ema_200) / su.a AS dist_ema_200,
       CASE WHEN (su.side = 1 AND e.ema_50 > e.ema_200) OR (su.side = -1 AND e.ema_50 <= e.ema_200)
            THEN 1 ELSE 0 END AS mtf_aligned,
       hour(t.ts)::INT AS hour_of_day, CASE WHEN su.side = 1 THEN 1 ELSE 0 END AS ob_type
FROM su JOIN bars t ON t.series_id = su.series_id AND t.idx = su.touch_idx
     JOIN bars p ON p.series_id = su.series_id AND p.idx = su.touch_idx - 1
     JOIN e ON e.series_id = su.series_id AND e.idx = su.touch_idx - 1
"""

LABEL_SUMMARY_SQL = f"""
SELECT series_id, m, count(*)::BIGINT AS trades, sum(outcome)::BIGINT AS wins,
       count(*) FILTER (NOT resolved)::BIGINT AS unresolved, 100.0 * sum(outcome) / count(*) AS win_rate_pct
FROM ({BARRIER_LABELS_SQL}) GROUP BY 1, 2
"""
