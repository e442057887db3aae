"""Table-level jobs: each reads the stored tables under ``folder`` and returns a DataFrame.

These are the entry points a scheduler calls. They only wire readers to the
operators; all computation lives in ``operators``, ``sources``, ``plans`` and
``streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.timeframes import is_synthetic
from barflow.operators import bars as B
from barflow.operators import fingerprint as FP
from barflow.operators.indicators import indicator_bars, with_ema
from barflow.operators.zones import (
    fair_value_gaps,
    structure_breaks,
    swing_levels,
    swing_pivots,
    trade_setups,
)
from barflow.plans import ingest as I
from barflow.plans.trades import bar_frame, label_summary, scan_bars
from barflow.sources import archives as A
from barflow.sources import api as P
from barflow.sources import downloads as D
from barflow.sources import requests as R
from barflow.sources import tables as T


# ---- requests and raw sources -------------------------------------------

def validate_fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    return R.validate_fetch_requests(T.fetch_requests(spark, folder))


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return R.archive_manifest(R.validate_fetch_requests(T.fetch_requests(spark, folder)))


def scan_kline_archives(spark: SparkSession, folder: str) -> DataFrame:
    return A.scan_kline_archives(T.archive_files(spark, folder), T.kline_lines(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return A.coerce_numeric(scan_kline_archives(spark, folder))


def normalize_epoch(spark: SparkSession, folder: str) -> DataFrame:
    return A.normalize_epoch(coerce_numeric(spark, folder)).select(
        "file_name", "line_no", "series_id", "open_time_ms", "close_time_ms", "ts"
    )


def archive_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.archive_reject_report(T.archive_files(spark, folder), T.kline_lines(spark, folder))


def scan_kline_json(spark: SparkSession, folder: str) -> DataFrame:
    return P.scan_kline_json(T.api_pages(spark, folder))


def raw_sources(spark: SparkSession, folder: str) -> I.RawSources:
    return I.RawSources(
        T.fetch_requests(spark, folder), T.archive_files(spark, folder),
        T.kline_lines(spark, folder), T.api_pages(spark, folder),
    )


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    return I.union_sources(raw_sources(spark, folder))


def tail_topup(spark: SparkSession, folder: str) -> DataFrame:
    return I.tail_topup(raw_sources(spark, folder))


def dedup_bars(spark: SparkSession, folder: str) -> DataFrame:
    return I.dedup_bars(raw_sources(spark, folder))


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return I.filter_date_range(raw_sources(spark, folder))


def build_bar_history(spark: SparkSession, folder: str) -> DataFrame:
    """The bars of every accepted request, written as a table by series and read back."""
    from barflow.session import scratch_path

    bars = I.build_bar_history(raw_sources(spark, folder))
    return I.store_bar_history(bars, scratch_path(spark, "bar-history")).select(bars.columns)


def _raw_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, ...]:
    return T.archive_files(spark, folder), T.kline_lines(spark, folder), T.api_pages(spark, folder)


def ingest_missing(spark: SparkSession, folder: str) -> DataFrame:
    """What each accepted request needs; bars and fingerprints that have to be loaded are added to a store."""
    from barflow.plans.store import BarStore
    from barflow.session import cut_lineage, scratch_path

    actions = cut_lineage(I.ingest_missing(raw_sources(spark, folder), T.bar_history(spark, folder)))
    missing = T.fetch_requests(spark, folder).join(actions.filter("action = 'load'"), "request_id", "left_semi")
    BarStore(spark, scratch_path(spark, "store")).update(missing, *_raw_tables(spark, folder))
    return actions


def stored_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a new bar store up to date with the fetch requests and list what it holds per series."""
    from barflow.plans.store import BarStore
    from barflow.session import scratch_path

    store = BarStore(spark, scratch_path(spark, "store"))
    store.update(T.fetch_requests(spark, folder), *_raw_tables(spark, folder))
    return store.holdings()


def load_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bars of all usable downloads as a table, and the unusable downloads with their reason as another."""
    from barflow.session import cut_lineage, scratch_path

    found, store = cut_lineage(D.opened(T.downloads(spark, folder))), scratch_path(spark, "downloads")
    D.unusable(found).write.parquet(f"{store}/unusable")
    D.downloaded_bars(found).write.parquet(f"{store}/bars")
    return spark.read.parquet(f"{store}/bars")


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What has to be downloaded again, because nothing usable covers it."""
    from barflow.session import cut_lineage

    return D.refetch_plan(cut_lineage(D.opened(T.downloads(spark, folder))))


# ---- stored bars ---------------------------------------------------------

def complete_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.drop_incomplete_bars(T.bar_history(spark, folder))


def indexed_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.index_bars(complete_bars(spark, folder))


def drop_incomplete_bars(spark: SparkSession, folder: str) -> DataFrame:
    return complete_bars(spark, folder)


def index_bars(spark: SparkSession, folder: str) -> DataFrame:
    return indexed_bars(spark, folder).select("series_id", "ts", "idx")


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    return B.chronological_split(complete_bars(spark, folder)).select("series_id", "ts", "split", "idx")


def resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.resample_bars(complete_bars(spark, folder), "1h")


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return B.bar_gaps(T.bar_history(spark, folder))


def log_returns(spark: SparkSession, folder: str) -> DataFrame:
    return B.log_returns(indexed_bars(spark, folder))


# ---- indicators ----------------------------------------------------------

def _indicators(spark: SparkSession, folder: str) -> DataFrame:
    return indicator_bars(indexed_bars(spark, folder))


def true_range(spark: SparkSession, folder: str) -> DataFrame:
    return _indicators(spark, folder).select("series_id", "idx", "tr")


def atr(spark: SparkSession, folder: str) -> DataFrame:
    return _indicators(spark, folder).select("series_id", "idx", "atr")


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    return _indicators(spark, folder).select("series_id", "idx", "rsi")


def volume_surge(spark: SparkSession, folder: str) -> DataFrame:
    return _indicators(spark, folder).select("series_id", "idx", "vma", "break_surge", "touch_surge")


def ema(spark: SparkSession, folder: str) -> DataFrame:
    framed = indexed_bars(spark, folder).withColumn("block", F.floor(F.col("idx") / 4096).cast("bigint"))
    return with_ema(framed).select("series_id", "idx", "ema_50", "ema_200")


def swing_pivots_job(spark: SparkSession, folder: str) -> DataFrame:
    return swing_pivots(_indicators(spark, folder))


def fair_value_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return fair_value_gaps(_indicators(spark, folder))


def swing_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    return swing_levels(bar_frame(indexed_bars(spark, folder)))


def structure_breaks_job(spark: SparkSession, folder: str) -> DataFrame:
    return structure_breaks(bar_frame(indexed_bars(spark, folder)))


def order_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return scan_bars(T.bar_history(spark, folder)).zones


def zone_first_touch(spark: SparkSession, folder: str) -> DataFrame:
    return scan_bars(T.bar_history(spark, folder)).touches.select(
        "series_id", "side", "break_idx", "touch_idx", "ob_age", "status"
    )


def trade_setups_job(spark: SparkSession, folder: str) -> DataFrame:
    return trade_setups(scan_bars(T.bar_history(spark, folder)).setups)


def barrier_labels(spark: SparkSession, folder: str) -> DataFrame:
    return scan_bars(T.bar_history(spark, folder)).labels()


def trade_features(spark: SparkSession, folder: str) -> DataFrame:
    return scan_bars(T.bar_history(spark, folder)).features()


def label_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return label_summary(scan_bars(T.bar_history(spark, folder)).labels())


# ---- fingerprint ---------------------------------------------------------

def _returns(spark: SparkSession, folder: str) -> DataFrame:
    """Log returns of the stored series, stored once: every statistic reads them several times."""
    from barflow.session import cut_lineage

    return cut_lineage(B.log_returns(indexed_bars(spark, folder)))


def return_moments(spark: SparkSession, folder: str) -> DataFrame:
    return FP.return_moments(_returns(spark, folder))


def autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    return FP.autocorrelation(_returns(spark, folder))


def hill_tail_index(spark: SparkSession, folder: str) -> DataFrame:
    return FP.hill_tail_index(_returns(spark, folder))


def garch_fit(spark: SparkSession, folder: str) -> DataFrame:
    return FP.garch_fit(_returns(spark, folder))


def candle_stats(spark: SparkSession, folder: str) -> DataFrame:
    return FP.candle_stats(complete_bars(spark, folder))


def fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every stored series; also written as JSON with nulls kept, in the shared scratch folder."""
    from barflow.session import cut_lineage, scratch_path
    from barflow.sources.files import write_fingerprints

    stored = T.bar_history(spark, folder)
    found = cut_lineage(FP.fingerprint(stored, complete_bars(spark, folder), _returns(spark, folder)))
    write_fingerprints(found, scratch_path(spark, "fingerprints-json"))
    return found


def _fingerprints_by_timeframe(real: DataFrame) -> DataFrame:
    from barflow.session import cut_lineage

    rolled = B.resample_all_timeframes(real)
    keyed = rolled.withColumn("series_key", F.concat_ws("|", "series_id", "timeframe"))
    # Stored once: candle statistics, returns and their aggregates all read it.
    bars = cut_lineage(keyed.select(F.col("series_key").alias("series_id"), "ts", "open", "high", "low", "close", "volume"))
    indexed = B.index_bars(bars)
    fp = FP.fingerprint(bars.select("series_id"), bars, B.log_returns(indexed), with_garch=False)
    parts = F.split(F.col("series_id"), r"\|")
    return fp.select(
        F.get(parts, 0).alias("series_id"), F.get(parts, 1).alias("timeframe"),
        "n_candles", "n_returns", "mean_return", "std_return", "skewness", "kurtosis",
        "acf_abs_returns", "hill_tail_index", "mean_range_pct", "error",
    )


def fingerprint_by_timeframe(spark: SparkSession, folder: str) -> DataFrame:
    """Real series rolled up to every timeframe their own one divides, then fingerprinted."""
    return _fingerprints_by_timeframe(complete_bars(spark, folder).filter(~is_synthetic(F.col("series_id"))))


def fingerprint_by_timeframe_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the fingerprint of each market series moves between its own timeframe and each coarser one."""
    from barflow.session import cut_lineage

    found = _fingerprints_by_timeframe(B.drop_incomplete_bars(T.market_bars(spark, folder)))
    return FP.timeframe_drift(cut_lineage(found))


# ---- files ---------------------------------------------------------------

def bars_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.session import scratch_path
    from barflow.sources.files import read_bars, write_bars

    path = scratch_path(spark, "bars-csv")
    write_bars(T.bar_history(spark, folder), path)
    return read_bars(spark, path)


FINGERPRINT_JSON_COLUMNS = [
    "series_id", "pair", "timeframe", "n_candles", "n_returns", "mean_return", "std_return",
    "acf_returns", "hill_tail_index", "start_date", "error",
]


def fingerprint_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.session import scratch_path
    from barflow.sources.files import read_fingerprints, write_fingerprints

    path = scratch_path(spark, "fingerprints-json")
    stored = T.bar_history(spark, folder)
    fp = FP.fingerprint(stored, complete_bars(spark, folder), _returns(spark, folder), with_garch=False)
    write_fingerprints(fp, path)
    return read_fingerprints(spark, path).select(*FINGERPRINT_JSON_COLUMNS)


# ---- cached ingest ---------------------------------------------------------

def ingest_with_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted request: its action and the fingerprint of its series.

    Stored bars are reused where they cover the request; requests they do not
    cover are loaded from the raw archives and pages; fingerprints are computed
    only for series without a stored one (none are stored here).
    """
    src = raw_sources(spark, folder)
    stored = T.bar_history(spark, folder)
    actions = I.ingest_missing(src, stored)
    loaded = I.build_bar_history(src).join(actions.filter(F.col("action") == "load"), ["request_id", "series_id"], "left_semi")
    reused = stored.join(actions.filter(F.col("action") != "load").select("series_id").distinct(), "series_id", "left_semi")
    from barflow.session import cut_lineage

    # Requests overlap: a bar that several of them load, or that is stored too, counts once.
    bars = reused.select(*B.BAR_COLUMNS).unionByName(loaded.select(*B.BAR_COLUMNS))
    bars = cut_lineage(bars.dropDuplicates(["series_id", "ts"]))
    complete = B.drop_incomplete_bars(bars)
    fp = FP.fingerprint(bars, complete, B.log_returns(B.index_bars(complete)))
    return actions.join(fp, "series_id", "left")


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write all faulty inputs of the ingest with their reasons to a table, and read it back."""
    from barflow.plans.quarantine import ingest_quarantine as iq
    from barflow.session import scratch_path

    path = scratch_path(spark, "quarantine")
    tables = T.archive_files(spark, folder), T.kline_lines(spark, folder), T.api_pages(spark, folder)
    iq(raw_sources(spark, folder), *tables).write.parquet(path)
    return spark.read.parquet(path)


# ---- surrogates ------------------------------------------------------------

def _train_returns(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.plans.datasets import split_real, train_returns
    from barflow.session import cut_lineage

    return cut_lineage(train_returns(split_real(T.bar_history(spark, folder))))


def phase_randomize(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks for three full copies of each real series (length 3n, one replicate)."""
    from barflow.operators.augment import phase_randomize as pr
    from barflow.plans.datasets import split_real

    real = split_real(T.bar_history(spark, folder), ratio=1.0)
    x = B.log_returns(real)
    n = x.groupBy("series_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 1
    return pr(x, 3 * n, replicates=1, seed=7)


def augment_history(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.operators.augment import augment_history as ah

    return ah(_train_returns(spark, folder), years=60, timeframe="15m", replicates=1, seed=7)


def surrogate_fidelity(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.operators.augment import augment_history as ah
    from barflow.operators.augment import surrogate_fidelity as sf

    x = _train_returns(spark, folder)
    surrogates = ah(x, years=60, timeframe="15m", replicates=1, seed=7, chunks_per_replicate=4)
    return sf(surrogates, x)


def surrogate_label_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether trades win as often on surrogate bars as on the real train bars they were made from."""
    from barflow.plans.datasets import surrogate_label_parity as parity

    return parity(T.bar_history(spark, folder), years=60, seed=7)


def build_datasets(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.plans.datasets import build_datasets as bd
    from barflow.plans.datasets import store_datasets
    from barflow.session import scratch_path

    return store_datasets(bd(T.bar_history(spark, folder), replicates=1, years=60, seed=7), scratch_path(spark, "datasets"))


def training_events(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.plans.datasets import training_events as te

    return te(T.bar_history(spark, folder))


def extract_training_events_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Events of every stored series, written as a table and read back."""
    from barflow.session import scratch_path

    path = scratch_path(spark, "events")
    scan_bars(T.bar_history(spark, folder)).events().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- models ----------------------------------------------------------------

def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.operators.evaluate import class_weights as cw

    return cw(training_events(spark, folder))


def evaluation_window(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.operators.evaluate import evaluation_window as ew

    # Every touched setup is labelled, so the event set is that of the
    # features alone; the label range join is not needed for the span.
    return ew(scan_bars(T.bar_history(spark, folder)).features())


_TRAINED: dict = {}


def _version(spark: SparkSession, path: str) -> tuple:
    """What changes when a table does: the size of its files and the time of its last change."""
    from barflow.session import stored

    files, place = stored(spark, path)
    return files.getContentSummary(place).getLength(), files.getFileStatus(place).getModificationTime()


def _portfolio(spark: SparkSession, folder: str):
    """Events of every model split, the trained portfolio and its report.

    Finding and labelling the events is the expensive step, so a session
    trains once per version of the bars: the models are saved under the
    checkpoint folder, events and report are stored there too, and later jobs
    of the same session (store, score, evaluate) read them back.
    """
    from barflow.plans.datasets import model_events
    from barflow.plans.models import load_portfolio, save_portfolio
    from barflow.plans.models import train_portfolio as tp
    from barflow.session import cut_lineage, scratch_path

    key = (spark.sparkContext.applicationId, folder, _version(spark, T.table_path(folder, "bar_history")))
    if key not in _TRAINED:
        events = cut_lineage(model_events(T.bar_history(spark, folder)))
        train = events.filter(F.col("split").isin("fit", "synthetic"))
        validation = events.filter(F.col("split") == "validation")
        models, report = tp(train, validation)
        store = scratch_path(spark, "portfolio")
        save_portfolio(spark, models, store)
        _TRAINED[key] = (events, store, cut_lineage(report))
    events, store, report = _TRAINED[key]
    models, _ = load_portfolio(spark, store)
    return events, models, report


def train_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return _portfolio(spark, folder)[2]


def model_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """What each trade feature contributes to the stored model of each reward multiple."""
    from barflow.plans.models import feature_importance

    return feature_importance(spark, _portfolio(spark, folder)[1])


def portfolio_store(spark: SparkSession, folder: str) -> DataFrame:
    """Save the four models, remove the one of m = 1.0, load the folder back."""
    from barflow.plans.models import load_portfolio, remove_model, save_portfolio
    from barflow.session import scratch_path

    _, models, _ = _portfolio(spark, folder)
    store = scratch_path(spark, "portfolio")
    saved = save_portfolio(spark, models, store)
    removed = 1.0
    remove_model(spark, store, removed)
    loaded, notes = load_portfolio(spark, store)
    rows = [(m, bool(saved.get(m)), m in loaded, notes.get(m)) for m in sorted(saved)]
    return spark.createDataFrame(rows, "m double, saved boolean, loaded boolean, note string")


def score_events(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.plans.models import score_events as se

    events, models, _ = _portfolio(spark, folder)
    scored = se(events.filter(F.col("split") == "test"), models)
    return scored.select("series_id", "side", "break_idx", "m", "prob", "predicted")


def evaluate_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.operators.evaluate import evaluation_window as ew
    from barflow.operators.evaluate import pnl_report, threshold_sweep
    from barflow.plans.models import score_events as se

    events, models, _ = _portfolio(spark, folder)
    test = events.filter(F.col("split") == "test")
    scored = se(test, models)
    return pnl_report(threshold_sweep(scored), ew(test))


def augmentation_benefit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether models that also learn from surrogate bars do better on unseen real events."""
    from barflow.plans.comparisons import augmentation_benefit as ab

    return ab(T.bar_history(spark, folder), years=60, seed=7)


def strategy_by_timeframe(spark: SparkSession, folder: str) -> DataFrame:
    """What the strategy brings on all market pairs at each timeframe."""
    from barflow.plans.comparisons import strategy_by_timeframe as st

    return st(T.market_bars(spark, folder))


def walk_forward_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """How the win models of all market pairs do on later trades when they are trained again every half-year."""
    from barflow.plans.comparisons import dated_events, walk_forward

    return walk_forward(dated_events(T.market_bars(spark, folder)))


# ---- live feed -------------------------------------------------------------

_REPLAYS: dict = {}


def _replay(spark: SparkSession, folder: str, cut=None) -> str:
    """Output folder of the live feed replayed through the stream.

    One replay serves the kept bars, the hourly bars and the trade events of a
    session; a replay stopped and restarted at ``cut`` is kept apart.
    """
    from barflow.streaming.feed import replay_feed

    key = (spark.sparkContext.applicationId, folder, _version(spark, T.table_path(folder, "bar_feed")), cut)
    if key not in _REPLAYS:
        _REPLAYS[key] = replay_feed(spark, T.bar_feed(spark, folder), cut=cut)
    return _REPLAYS[key]


def stream_bar_dedup(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.streaming.feed import kept_bars

    return kept_bars(spark, _replay(spark, folder))


def stream_resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.streaming.feed import hourly_bars

    return hourly_bars(spark, _replay(spark, folder))


def stream_trade_events(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.streaming.feed import trade_events

    return trade_events(spark, _replay(spark, folder))


def resume_trade_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stream stopped at the median arrival time and restarted from its checkpoint."""
    from barflow.streaming.feed import trade_events

    cut = T.bar_feed(spark, folder).agg(F.percentile_approx("received_at", 0.5)).first()[0]
    return trade_events(spark, _replay(spark, folder, cut=cut))


def stream_trade_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How each live trade ended, as soon as a bar decided it."""
    from barflow.streaming.feed import trade_outcomes

    return trade_outcomes(spark, _replay(spark, folder))


def stream_trade_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Signals of the live feed, scored inside the stream by the models trained on the stored bars."""
    from barflow.streaming.feed import replay_feed, trade_signals

    models = _portfolio(spark, folder)[1]
    return trade_signals(spark, replay_feed(spark, T.bar_feed(spark, folder), models=models))


def feed_bar_upsert(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.streaming.feed import feed_bar_upsert as up

    return up(T.bar_history(spark, folder), T.bar_feed(spark, folder))


def feed_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    from barflow.streaming.feed import feed_delivery_report as rep

    return rep(T.bar_feed(spark, folder))
