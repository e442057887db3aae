"""Risk of trading many series from one account: how far it falls, and how many trades are open at once.

Both depend on the order of all trades in time. Moments are cut into days: each day is summed up by where the account
ends, its highest and lowest point, its deepest fall and its most open trades, and these summaries are merged in order.
So no task sorts all trades, and what is merged in one place grows with the days of history, not with the trades.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.evaluate import CADENCE_MONTH_DAYS, THRESHOLDS
from barflow.operators.zones import DEFAULT_MULTIPLES

GROUP = ["m", "threshold"]
# A funded account is earned in two phases, each from a balance of 1: it must reach the phase's target before the floor.
TARGETS = (1.08, 1.05)
FLOOR = 0.9
RISKS = (1, 2)


def _booked(wins: Column, closed: Column) -> Column:
    """What trades bring in units of risk: the multiple for a win, -1 for a loss."""
    return F.col("m") * wins - (closed - wins)


def _day_summaries(trades: DataFrame) -> DataFrame:
    """One row per group and day. Levels count from the start of the day, which is itself a high and a low point."""
    opening = F.struct(F.col("opened_at").alias("ts"), F.lit(1).alias("opened"), F.lit(0).alias("closed"), F.lit(0).alias("won"))
    closing = F.struct(F.col("closed_at").alias("ts"), F.lit(0).alias("opened"), F.lit(1).alias("closed"), F.col("outcome").cast("int").alias("won"))
    moments = trades.select(*GROUP, F.explode(F.array(opening, closing)).alias("_e")).select(*GROUP, "_e.*")
    moments = moments.groupBy(*GROUP, "ts").agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "won")])
    so_far = Window.partitionBy(*GROUP, "day").orderBy("ts")
    level = _booked(F.sum("won").over(so_far), F.sum("closed").over(so_far))
    # A trade is still open at the moment it closes.
    open_ = F.sum("opened").over(so_far) - F.sum("closed").over(so_far) + F.col("closed")
    levels = moments.withColumn("day", F.to_date("ts")).withColumns({"level": level, "open": open_})
    levels = levels.withColumn("high", F.greatest(F.lit(0.0), F.max("level").over(so_far)))
    return levels.groupBy(*GROUP, "day").agg(
        _booked(F.sum("won"), F.sum("closed")).alias("end"),
        F.max("high").alias("high"),
        F.least(F.lit(0.0), F.min("level")).alias("low"),
        F.max(F.col("high") - F.col("level")).alias("fall"),
        F.sum(F.col("opened") - F.col("closed")).alias("still_open"),
        F.max("open").alias("most_open"),
    )


def _merged(days: Column) -> Column:
    """The summaries of consecutive days as that of all of them."""

    def add(before: Column, day: Column) -> Column:
        return F.struct(
            (before["end"] + day["end"]).alias("end"),
            F.greatest(before["high"], before["end"] + day["high"]).alias("high"),
            F.greatest(before["fall"], day["fall"], before["high"] - (before["end"] + day["low"])).alias("fall"),
            (before["still_open"] + day["still_open"]).alias("still_open"),
            F.greatest(before["most_open"], before["still_open"] + day["most_open"]).alias("most_open"),
        )

    zero, none = F.lit(0.0), F.lit(0).cast("bigint")
    start = F.struct(zero.alias("end"), zero.alias("high"), zero.alias("fall"), none.alias("still_open"), none.alias("most_open"))
    return F.aggregate(days, start, add)


def _chosen(trades: DataFrame, thresholds) -> DataFrame:
    """Every trade once for each threshold that its score reaches."""
    taken = F.filter(F.array(*[F.lit(float(t)) for t in thresholds]), lambda t: F.col("prob") >= t)
    return trades.select("m", F.explode(taken).alias("threshold"), "outcome", "opened_at", "closed_at")


def portfolio_risk(trades: DataFrame, thresholds=THRESHOLDS, multiples=DEFAULT_MULTIPLES) -> DataFrame:
    """Deepest drawdown, most open trades and cadence per reward multiple and threshold, all series together.

    ``trades`` has ``m``, ``prob``, ``outcome``, ``opened_at`` and ``closed_at``. Those with ``prob`` at or above the
    threshold are taken. Trades that close at one moment count together. Every multiple and threshold has a row.
    """
    chosen = _chosen(trades, thresholds)
    span = (F.unix_micros(F.max("opened_at")) - F.unix_micros(F.min("opened_at"))) / F.lit(86400.0 * 1_000_000)
    totals = chosen.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("trades"), F.sum("outcome").alias("wins"), span.alias("days"))
    merged = _day_summaries(chosen).groupBy(*GROUP).agg(_merged(F.sort_array(F.collect_list(F.struct("day", "end", "high", "low", "fall", "still_open", "most_open")))).alias("all"))
    grid = trades.sparkSession.createDataFrame([(float(m), float(t)) for m in multiples for t in thresholds], "m double, threshold double")
    rows = grid.join(totals, GROUP, "left").join(merged, GROUP, "left")
    count = F.coalesce("trades", F.lit(0)).cast("bigint")
    return rows.select(
        *GROUP,
        count.alias("trades"),
        F.coalesce(_booked(F.col("wins"), F.col("trades")), F.lit(0.0)).alias("net_r"),
        F.coalesce("all.fall", F.lit(0.0)).alias("max_drawdown_r"),
        F.coalesce("all.most_open", F.lit(0)).cast("bigint").alias("max_open_trades"),
        F.when(F.col("days") > 0, F.col("trades") / (F.col("days") / CADENCE_MONTH_DAYS)).alias("trades_per_month"),
        F.when(F.col("trades") >= 2, F.col("days") * 24.0 / (F.col("trades") - 1)).alias("mean_gap_hours"),
    )


def _attempts(bookings: pd.DataFrame, risk_pct: float, targets, floor: float) -> tuple[int, int, list[float]]:
    """Attempts that ended funded and blown, one after another, and how many days each funded one took."""
    blown, days, phase, balance, begun = 0, [], 0, 1.0, None
    for at, result in zip(bookings["at"].tolist(), bookings["result"].tolist()):
        begun = at if begun is None else begun
        balance *= 1 + risk_pct * result / 100
        reached = round(balance, 9)
        if reached <= floor:
            blown, phase, balance, begun = blown + 1, 0, 1.0, None
        elif reached >= targets[phase]:
            phase, balance = phase + 1, 1.0
            if phase == len(targets):
                days.append((at - begun) / 86_400_000_000)
                phase, begun = 0, None
    return len(days), blown, days


def funded_challenges(trades: DataFrame, thresholds=THRESHOLDS, multiples=DEFAULT_MULTIPLES, risks=RISKS, targets=TARGETS, floor: float = FLOOR) -> DataFrame:
    """Challenges for a funded account that are passed and failed per reward multiple, threshold and risk per trade.

    ``trades`` is as in ``portfolio_risk``. Those that close at one moment are one booking, and the next attempt starts
    with the next booking. An attempt depends on where the last one ended, so one task walks the bookings of a multiple
    and threshold; there is one for each moment of history at most, however many series are traded. Every combination has a row.
    """
    chosen = _chosen(trades, thresholds)
    moments = chosen.groupBy(*GROUP, F.unix_micros("closed_at").alias("at")).agg(F.count("*").alias("trades"), F.sum("outcome").alias("wins"))
    moments = moments.withColumn("result", _booked(F.col("wins"), F.col("trades")))

    def walk(key, bookings):
        bookings = bookings.sort_values("at")
        rows = []
        for risk in risks:
            funded, blown, days = _attempts(bookings, risk, targets, floor)
            rows.append((*key, risk, bookings["trades"].sum(), funded, blown, sum(days) / funded if funded else None))
        return pd.DataFrame(rows, columns=[*GROUP, "risk_pct", "trades", "funded", "blown", "mean_days"])

    schema = "m double, threshold double, risk_pct int, trades bigint, funded bigint, blown bigint, mean_days double"
    walked = moments.groupBy(*GROUP).applyInPandas(walk, schema)
    combinations = [(float(m), float(t), r) for m in multiples for t in thresholds for r in risks]
    grid = trades.sparkSession.createDataFrame(combinations, "m double, threshold double, risk_pct int")
    rows = grid.join(walked, [*GROUP, "risk_pct"], "left").fillna(0, ["trades", "funded", "blown"])
    success = F.try_divide(100.0 * F.col("funded"), F.col("funded") + F.col("blown"))
    return rows.select(*GROUP, "risk_pct", "trades", "funded", "blown", success.alias("success_pct"), "mean_days")
