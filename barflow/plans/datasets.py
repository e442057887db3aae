"""Training, validation, test and surrogate datasets, and their trade events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.timeframes import is_synthetic
from barflow.operators.augment import augment_history, surrogate_length
from barflow.operators.bars import chronological_split, drop_incomplete_bars, index_bars, log_returns
from barflow.operators.paths import path_events
from barflow.plans.trades import scan_indexed
from barflow.session import cut_lineage

PART_KEY = "series_part"
SPLIT_RATIO = 0.8


def split_real(bars: DataFrame, ratio: float = SPLIT_RATIO) -> DataFrame:
    """Complete bars of real series split by time into 'train' and 'test' parts."""
    real = drop_incomplete_bars(bars.filter(~is_synthetic(F.col("series_id"))))
    return chronological_split(real, ratio)


def train_returns(splits: DataFrame) -> DataFrame:
    """Finite log returns of each series' train part."""
    train = splits.filter(F.col("split") == "train")
    return log_returns(train)


def build_datasets(bars: DataFrame, replicates: int = 1, years: int = 60, seed: int = 0, timeframe: str = "15m") -> DataFrame:
    """Train and test bars of every real series plus surrogates of the train part."""
    splits = split_real(bars)
    real = splits.select(
        "series_id", "split", F.lit(None).cast("int").alias("replicate"), "idx", "ts",
        "open", "high", "low", "close", "volume",
    )
    syn = augment_history(train_returns(splits), years=years, timeframe=timeframe, replicates=replicates, seed=seed)
    return real.unionByName(syn.withColumn("split", F.lit("synthetic")).select(*real.columns))


def store_datasets(datasets: DataFrame, path: str) -> DataFrame:
    """Write train, test and synthetic bars, one folder per split."""
    datasets.write.mode("overwrite").partitionBy("split").parquet(path)
    return datasets.sparkSession.read.parquet(path)


def events_of_parts(parts: DataFrame, multiples) -> DataFrame:
    """Events of indexed parts keyed by (series_id, split); each part is its own series."""
    keyed = parts.withColumn(PART_KEY, F.concat_ws("#", "series_id", "split")).drop("series_id", "split")
    events = scan_indexed(keyed, PART_KEY).events(multiples)
    key = F.split(F.col(PART_KEY), "#")
    return events.select(F.get(key, 0).alias("series_id"), F.get(key, 1).alias("split"), *events.columns[1:])


def training_events(bars: DataFrame, multiples=(0.33, 0.5, 1.0, 3.0)) -> DataFrame:
    """Events of the real train parts and of the stored synthetic series, each alone."""
    train = split_real(bars).filter(F.col("split") == "train")
    syn = index_bars(drop_incomplete_bars(bars.filter(is_synthetic(F.col("series_id"))))).withColumn(
        "split", F.lit("synthetic")
    )
    cols = ["series_id", "split", "idx", "ts", "open", "high", "low", "close", "volume"]
    return events_of_parts(train.select(*cols).unionByName(syn.select(*cols)), multiples)


def model_splits(bars: DataFrame, ratio: float = SPLIT_RATIO) -> DataFrame:
    """Real series cut by time into 'fit', 'validation' and 'test' parts plus stored synthetic series.

    The test part is the last 1 - ratio of each series, as in ``chronological_split``;
    the validation part is the last 1 - ratio of the remaining train part.
    """
    first = split_real(bars, ratio)
    test = first.filter(F.col("split") == "test")
    train = first.filter(F.col("split") == "train").drop("split", "idx")
    second = chronological_split(train, ratio).withColumn(
        "split", F.when(F.col("split") == "train", F.lit("fit")).otherwise(F.lit("validation"))
    )
    syn = index_bars(drop_incomplete_bars(bars.filter(is_synthetic(F.col("series_id"))))).withColumn(
        "split", F.lit("synthetic")
    )
    cols = ["series_id", "split", "idx", "ts", "open", "high", "low", "close", "volume"]
    return test.select(*cols).unionByName(second.select(*cols)).unionByName(syn.select(*cols))


def model_events(bars: DataFrame, multiples=(0.33, 0.5, 1.0, 3.0)) -> DataFrame:
    """Labelled events of every model split, keyed by (series_id, split)."""
    return events_of_parts(model_splits(bars), multiples)


def surrogate_label_parity(bars: DataFrame, multiples=(0.33, 0.5, 1.0, 3.0), years: int = 60, seed: int = 0) -> DataFrame:
    """Win rates on each real series' train bars beside those on its surrogate bars, per reward multiple.

    Every chunk of surrogate returns is a path of its own, so that no path drifts further than the series did; there
    are as many as hold ``years`` of 15-minute bars. Rates are null without trades. Every series and multiple has a row.
    No surrogate bar is stored: each path is made and searched for trades in one go.
    """
    splits = cut_lineage(split_real(bars))
    train = splits.filter(F.col("split") == "train")
    returns = cut_lineage(train_returns(splits))
    paths = augment_history(returns, years=years, timeframe="15m", seed=seed, chunks_per_replicate=1)
    cols = ["series_id", "split", "idx", "ts", "open", "high", "low", "close", "volume"]
    found = ["series_id", "m", "outcome"]
    real = events_of_parts(train.select(*cols), multiples).select(*found, F.lit(True).alias("_is_real"))
    surrogate = path_events(paths, multiples).select(*found, F.lit(False).alias("_is_real"))
    is_real = F.col("_is_real")
    counts = real.unionByName(surrogate).groupBy("series_id", "m").agg(
        F.count_if(is_real).alias("real_trades"), F.count_if(is_real & (F.col("outcome") == 1)).alias("_real_wins"),
        F.count_if(~is_real).alias("surrogate_trades"), F.count_if(~is_real & (F.col("outcome") == 1)).alias("_wins"),
    )
    sizes = returns.groupBy("series_id").agg(F.ceil(surrogate_length(years, "15m") / F.count("*")).alias("paths"))
    series = bars.filter(~is_synthetic(F.col("series_id"))).select("series_id").distinct()
    grid = series.select("series_id", F.explode(F.array(*[F.lit(float(m)) for m in multiples])).alias("m"))
    rate = lambda wins, trades: F.try_divide(100.0 * F.col(wins), F.col(trades))
    joined = grid.join(sizes, "series_id", "left").join(counts, ["series_id", "m"], "left").fillna(0)
    rates = joined.withColumns({
        "real_win_rate_pct": rate("_real_wins", "real_trades"), "surrogate_win_rate_pct": rate("_wins", "surrogate_trades")
    })
    return rates.select(
        "series_id", "m", "paths", "real_trades", "real_win_rate_pct", "surrogate_trades", "surrogate_win_rate_pct",
        (F.col("surrogate_win_rate_pct") - F.col("real_win_rate_pct")).alias("diff_pct"),
    )
