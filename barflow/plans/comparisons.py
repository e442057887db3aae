"""The strategy compared with itself: at other timeframes, with models that learned from other events, and over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.timeframes import TIMEFRAME_MINUTES
from barflow.operators.augment import augment_history
from barflow.operators.bars import drop_incomplete_bars, index_bars, log_returns, resample_all_timeframes
from barflow.operators.evaluate import auc
from barflow.operators.paths import path_events
from barflow.operators.zones import DEFAULT_MULTIPLES
from barflow.plans.datasets import events_of_parts, model_splits
from barflow.plans.models import MAX_TREES, score_events, train_portfolio
from barflow.plans.trades import scan_bars, scan_indexed
from barflow.session import cut_lineage

PERIOD_MONTHS = 6
TRAINING_SETS = ("real", "surrogate", "both")


def strategy_by_timeframe(bars: DataFrame, multiples=DEFAULT_MULTIPLES) -> DataFrame:
    """Trades, wins and net result of all series together, at every timeframe that they can be rolled up to.

    Every rolled-up series is traded on its own. A timeframe that a series reaches has a row for each multiple, also
    without trades.
    """
    rolled = resample_all_timeframes(drop_incomplete_bars(bars)).withColumn("series_id", F.concat_ws("-", "series_id", "timeframe"))
    rolled = cut_lineage(rolled.drop("n_bars"))
    sizes = rolled.groupBy("timeframe").agg(F.count_distinct("series_id").alias("series"), F.count("*").alias("bars"))
    labels = scan_indexed(index_bars(rolled.drop("timeframe"))).labels(multiples)
    results = labels.groupBy(F.substring_index("series_id", "-", -1).alias("timeframe"), "m").agg(
        F.count("*").alias("trades"), F.sum("outcome").alias("wins"), F.count_if(~F.col("resolved")).alias("unresolved")
    )
    grid = sizes.withColumn("m", F.explode(F.array(*[F.lit(float(m)) for m in multiples])))
    rows = grid.join(results, ["timeframe", "m"], "left").fillna(0, ["trades", "wins", "unresolved"])
    return rows.select(
        "timeframe", "m", "series", "bars", "trades", "wins", "unresolved",
        F.coalesce(F.try_divide(100.0 * F.col("wins"), F.col("trades")), F.lit(0.0)).alias("win_rate_pct"),
        (F.col("wins") * F.col("m") - (F.col("trades") - F.col("wins"))).alias("net_r"),
    )


def augmentation_benefit(bars: DataFrame, multiples=DEFAULT_MULTIPLES, years: int = 60, seed: int = 0, max_trees: int = MAX_TREES) -> DataFrame:
    """How well models tell wins from losses on unseen real events, by what they learned from.

    They learn from real events, from events on surrogates of the same bars, or from both. The surrogates are made here
    from the part of each series that is learned from; stored ones are not used. Accuracy and AUC are null where there
    is nothing to learn from or to test.
    """
    real = cut_lineage(model_splits(bars).filter(F.col("split") != "synthetic"))
    returns = cut_lineage(log_returns(real.filter(F.col("split") == "fit")))
    paths = augment_history(returns, years=years, timeframe="15m", seed=seed, chunks_per_replicate=1)
    on_real = events_of_parts(real, multiples)
    on_paths = path_events(paths, multiples).withColumn("split", F.concat(F.lit("path-"), "replicate"))
    events = cut_lineage(on_real.unionByName(on_paths.select(*on_real.columns)))
    # Paths of a series are told apart by their id, as events are dealt and ordered by it.
    events = events.withColumn("series_id", F.concat_ws("#", "series_id", "split"))
    is_real, is_path = F.col("split") == "fit", F.startswith("split", F.lit("path-"))
    validation, test = events.filter(F.col("split") == "validation"), events.filter(F.col("split") == "test")
    scored = []
    for name, chosen in zip(TRAINING_SETS, (is_real, is_path, is_real | is_path)):
        models, _ = train_portfolio(events.filter(chosen), validation, multiples, max_trees)
        scored.append(score_events(test, models).withColumn("training_set", F.lit(name)))
    scored = cut_lineage(scored[0].unionByName(scored[1]).unionByName(scored[2]))
    keys = ["m", "training_set"]
    measures = scored.groupBy(*keys).agg(F.count("*").alias("test_events"), F.avg((F.col("predicted") == F.col("outcome")).cast("double")).alias("accuracy"))
    counts = events.groupBy("m").agg(F.count_if(is_real).alias("_real"), F.count_if(is_path).alias("_paths"))
    grid = events.sparkSession.createDataFrame([(float(m), name) for m in multiples for name in TRAINING_SETS], "m double, training_set string")
    rows = grid.join(counts, "m", "left").join(measures, keys, "left").join(auc(scored, keys), keys, "left")
    rows = rows.fillna(0, ["_real", "_paths", "test_events"]).withColumns({
        "real_events": F.when(F.col("training_set") != "surrogate", F.col("_real")).otherwise(F.lit(0).cast("bigint")),
        "surrogate_events": F.when(F.col("training_set") != "real", F.col("_paths")).otherwise(F.lit(0).cast("bigint")),
    })
    has_learned = F.col("real_events") + F.col("surrogate_events") > 0
    return rows.select(*keys, "real_events", "surrogate_events", "test_events", *[F.when(has_learned, F.col(c)).alias(c) for c in ("accuracy", "auc")])


def dated_events(bars: DataFrame, multiples=DEFAULT_MULTIPLES) -> DataFrame:
    """Labelled events of all series with the times their trades open and close."""
    scan = scan_bars(bars)
    trades = scan.trades(multiples).drop("ob_age")
    return scan.features().join(trades, ["series_id", "side", "break_idx"])


def walk_forward(events: DataFrame, multiples=DEFAULT_MULTIPLES, months: int = PERIOD_MONTHS, max_trees: int = MAX_TREES) -> DataFrame:
    """Results per period and multiple, of models that know only trades closed before the period.

    Models are trained anew for each period; the trades opened in the last fifth of the time before it tell when to
    stop. A trade is taken at even odds or better. Periods are counted from January, and none from the first to the last
    event is left out. Before anything has closed, ``auc``, ``trades`` and ``net_r`` are null.
    """
    events = cut_lineage(events)
    number = lambda at: F.floor((F.year(at) * 12 + F.month(at) - 1) / months)
    first, last = events.agg(F.min(number("opened_at")), F.max(number("opened_at"))).first()
    periods = [] if first is None else [dt.date(p * months // 12, p * months % 12 + 1, 1) for p in range(first, last + 1)]
    grid = events.sparkSession.createDataFrame([(p, float(m)) for p in periods for m in multiples], "period_start date, m double")
    keys, scored, known_counts = ["period_start", "m"], None, None
    for start in periods:
        at, period = F.lit(start).cast("timestamp"), F.lit(start).alias("period_start")
        known = events.filter(F.col("closed_at") < at)
        begun = F.unix_micros(F.min("opened_at"))
        border = known.agg((begun + (F.unix_micros(at) - begun) * 0.8).cast("bigint")).first()[0]
        if border is None:
            continue
        is_early = F.unix_micros("opened_at") < border
        models, _ = train_portfolio(known.filter(is_early), known.filter(~is_early), multiples, max_trees)
        tested = score_events(events.filter(number("opened_at") == number(at)), models).select(period, "m", "prob", "outcome")
        counts = known.groupBy(period, "m").agg(F.count("*").alias("train_events"))
        scored = tested if scored is None else scored.unionByName(tested)
        known_counts = counts if known_counts is None else known_counts.unionByName(counts)
    in_period = events.groupBy(F.make_date(F.floor(number("opened_at") * months / 12).cast("int"), (number("opened_at") * months % 12 + 1).cast("int"), F.lit(1)).alias("period_start"), "m")
    rows = grid.join(in_period.agg(F.count("*").alias("test_events"), F.sum("outcome").cast("bigint").alias("wins")), keys, "left")
    if scored is None:
        none = {"train_events": "bigint", "auc": "double", "trades": "bigint", "net_r": "double"}
        rows = rows.withColumns({c: F.lit(None).cast(t) for c, t in none.items()})
    else:
        scored = cut_lineage(scored)
        is_taken = F.col("prob") >= 0.5
        taken = scored.groupBy(*keys).agg(F.count_if(is_taken).alias("trades"), F.count_if(is_taken & (F.col("outcome") == 1)).alias("_won"))
        rows = rows.join(known_counts, keys, "left").join(taken, keys, "left").join(auc(scored, keys), keys, "left")
        rows = rows.fillna(0, ["train_events"]).withColumn("trades", F.when(F.col("train_events") > 0, F.coalesce("trades", F.lit(0))))
        won = F.coalesce("_won", F.lit(0))
        rows = rows.withColumn("net_r", won * F.col("m") - (F.col("trades") - won))
    return rows.fillna(0, ["train_events", "test_events", "wins"]).select(*keys, "train_events", "test_events", "wins", "auc", "trades", "net_r")
