"""Class balance, accuracy and trading reports over scored trade events.

Scored events carry ``m``, ``prob``, ``outcome`` (and ``ts`` and the zone key
where a report needs them). Reports per confidence threshold are computed as
conditional aggregates in one pass and unpivoted, so events are never copied
once per threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.zones import DEFAULT_MULTIPLES, TRADE_FEATURES_SQL

# Confidence thresholds of the reports, as exact decimal literals.
THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
MONTH_DAYS = 30
CADENCE_MONTH_DAYS = 30.4


def class_weights(events: DataFrame) -> DataFrame:
    counts = events.groupBy("m").agg(
        F.count_if(F.col("outcome") == 1).alias("positives"),
        F.count_if(F.col("outcome") == 0).alias("negatives"),
    )
    return counts.select(
        "m", "positives", "negatives",
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).otherwise(F.lit(1.0)).alias("positive_weight"),
        F.lit(1.0).alias("negative_weight"),
    )


def with_class_weight(events: DataFrame, label: str = "outcome") -> DataFrame:
    """Add ``weight``: positives weigh negatives / positives of their m."""
    w = class_weights(events.withColumn("outcome", F.col(label))).select("m", "positive_weight")
    return events.join(F.broadcast(w), "m").withColumn(
        "weight", F.when(F.col(label) == 1, F.col("positive_weight")).otherwise(F.lit(1.0))
    ).drop("positive_weight")


def predicted_class(prob: F.Column) -> F.Column:
    return F.when(prob > 0.5, F.lit(1)).otherwise(F.lit(0))


def accuracy(scored: DataFrame) -> DataFrame:
    return scored.groupBy("m").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg((F.col("predicted") == F.col("outcome")).cast("double")).alias("accuracy"),
    )


def auc(scored: DataFrame, keys: list[str], bands: int = 10_000) -> DataFrame:
    """``auc`` per group: the chance that a random win has a higher ``prob`` than a random loss, ties counting half.

    Wins and losses are counted per score, and losses below a score summed up in two steps, over bands of scores and
    inside each band. So no pairs are formed and no task sorts a whole group. Groups without wins or losses give null.
    """
    counts = scored.groupBy(*keys, F.floor(F.col("prob") * bands).alias("band"), "prob").agg(
        F.count_if(F.col("outcome") == 1).alias("wins"), F.count_if(F.col("outcome") == 0).alias("losses")
    )
    before = lambda *parts: Window.partitionBy(*parts[:-1]).orderBy(parts[-1]).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("losses").over(before(*keys, "band")), F.lit(0))
    per_band = counts.groupBy(*keys, "band").agg(F.sum("losses").alias("losses")).select(*keys, "band", below.alias("_lower_bands"))
    beaten = F.coalesce(F.sum("losses").over(before(*keys, "band", "prob")), F.lit(0)) + F.col("losses") / 2.0
    ranked = counts.withColumn("_beaten", beaten).join(per_band, [*keys, "band"])
    won_pairs = F.sum(F.col("wins") * (F.col("_beaten") + F.col("_lower_bands")))
    return ranked.groupBy(*keys).agg(F.try_divide(won_pairs, F.sum("wins").cast("double") * F.sum("losses")).alias("auc"))


def evaluation_window(events: DataFrame) -> DataFrame:
    """Span of the distinct events in whole elapsed days and 30-day months."""
    distinct = events.select("series_id", "side", "break_idx", "ts").distinct()
    agg = distinct.agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    seconds = F.unix_micros("last_ts") - F.unix_micros("first_ts")
    days = F.greatest(F.coalesce(F.floor(seconds / F.lit(86400 * 1_000_000)), F.lit(1)), F.lit(1)).cast("bigint")
    return agg.select(
        "events", "first_ts", "last_ts", days.alias("days"),
        F.greatest(days / F.lit(float(MONTH_DAYS)), F.lit(1.0)).alias("months"),
    )


def _unpivot_thresholds(wide: DataFrame, keys, fields, thresholds) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, t in enumerate(thresholds)
    ])
    return wide.select(*keys, F.explode(rows).alias("_r")).select(*keys, "_r.*")


def threshold_sweep(scored: DataFrame, thresholds=THRESHOLDS, multiples=DEFAULT_MULTIPLES) -> DataFrame:
    """Trades (prob >= threshold), wins, losses, win rate and net R per (m, threshold).

    Every multiple and threshold has its row, also without any events.
    """
    aggs = []
    for i, t in enumerate(thresholds):
        sel = F.col("prob") >= F.lit(float(t))
        aggs += [F.count_if(sel).alias(f"trades_{i}"), F.count_if(sel & (F.col("outcome") == 1)).alias(f"wins_{i}")]
    counts = scored.groupBy("m").agg(*aggs)
    grid = scored.sparkSession.createDataFrame([(float(m),) for m in multiples], "m double")
    wide = grid.join(counts, "m", "left").fillna(0)
    long = _unpivot_thresholds(wide, ["m"], ["trades", "wins"], thresholds)
    losses = F.col("trades") - F.col("wins")
    return long.select(
        "m", "threshold", "trades", "wins", losses.alias("losses"),
        F.when(F.col("trades") > 0, F.lit(100.0) * F.col("wins") / F.col("trades")).otherwise(F.lit(0.0)).alias("win_rate_pct"),
        (F.col("wins") * F.col("m") - losses).alias("net_r"),
    )


def pnl_report(sweep: DataFrame, window: DataFrame) -> DataFrame:
    """PnL at one percent risk per trade, per month, and compounded all-in."""
    months = window.select("months")
    all_in = F.when(F.col("losses") > 0, F.lit(-100.0)).otherwise(
        (F.pow(F.lit(1.0) + F.col("m"), F.col("wins")) - F.lit(1.0)) * F.lit(100.0)
    )
    return sweep.crossJoin(F.broadcast(months)).select(
        "m", "threshold", "trades", "wins", "losses", "win_rate_pct", "net_r",
        F.col("net_r").alias("pnl_pct"),
        (F.col("net_r") / F.col("months")).alias("monthly_pnl_pct"),
        all_in.alias("all_in_pnl_pct"),
        (F.col("losses") > 0).alias("liquidated"),
    )


def signal_cadence(events: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Signals per threshold, per 30.4-day month of their span, and their mean gap."""
    distinct = events.select("series_id", "side", "break_idx", "ts", "prob").distinct()
    aggs = []
    for i, t in enumerate(thresholds):
        sel = F.col("prob") >= F.lit(float(t))
        aggs += [
            F.count_if(sel).alias(f"signals_{i}"),
            F.min(F.when(sel, F.col("ts"))).alias(f"first_{i}"),
            F.max(F.when(sel, F.col("ts"))).alias(f"last_{i}"),
        ]
    wide = distinct.agg(*aggs)
    long = _unpivot_thresholds(wide, [], ["signals", "first", "last"], thresholds)
    span = (F.unix_micros("last") - F.unix_micros("first")) / F.lit(86400.0 * 1_000_000)
    return long.withColumn("span_days", span).select(
        "threshold", "signals", "span_days",
        F.when(F.col("span_days") > 0, F.col("signals") / (F.col("span_days") / F.lit(CADENCE_MONTH_DAYS))).alias("trades_per_month"),
        F.when(F.col("signals") >= 2, F.col("span_days") * F.lit(24.0) / (F.col("signals") - 1)).alias("mean_gap_hours"),
    )


# Independent statement in DuckDB SQL of the evaluation window over the stored
# bars' events; tests compare the Spark job with it.
EVALUATION_WINDOW_SQL = f"""
WITH ev AS (SELECT DISTINCT series_id, side, break_idx, ts FROM ({TRADE_FEATURES_SQL})),
a AS (SELECT count(*)::BIGINT AS events, min(ts) AS first_ts, max(ts) AS last_ts FROM ev)
SELECT events, first_ts, last_ts,
       greatest(coalesce(floor((epoch_us(last_ts) - epoch_us(first_ts)) / 86400000000), 1), 1)::BIGINT AS days,
       greatest(greatest(coalesce(floor((epoch_us(last_ts) - epoch_us(first_ts)) / 86400000000), 1), 1) / 30.0, 1.0)
         AS months
FROM a
"""
