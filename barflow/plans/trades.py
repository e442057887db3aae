"""Bars to labelled order-block trade events, for many series at once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import cut_lineage
from barflow.operators.bars import drop_incomplete_bars, index_bars, series_lengths
from barflow.operators.indicators import (
    indicator_bars,
    with_ema,
    with_next_tested,
    with_structure,
)
from barflow.operators.zones import (
    DEFAULT_MULTIPLES,
    FEATURE_COLUMNS,
    HORIZON,
    barrier_labels,
    order_blocks,
    touched_setups,
    trade_features,
    zone_first_touch,
)


def bar_frame(indexed: DataFrame, key: str = "series_id") -> DataFrame:
    """Indicators, EMAs, swing structure and next tested bar for indexed bars.

    Each stage joins small per-block carry tables derived from its own input,
    so the frame is stored after the window pass and at the end; every later
    consumer (zones, touches, labels, features) reads the stored frame.
    """
    frame = cut_lineage(with_ema(cut_lineage(indicator_bars(indexed, key)), key=key))
    frame = with_structure(frame, key)
    return cut_lineage(with_next_tested(frame, key))


@dataclass
class TradeScan:
    """The intermediate tables of one detection pass."""

    frame: DataFrame
    lengths: DataFrame
    zones: DataFrame
    touches: DataFrame
    setups: DataFrame
    key: str = "series_id"

    def features(self) -> DataFrame:
        return trade_features(self.setups, self.key)

    def labels(self, multiples=DEFAULT_MULTIPLES) -> DataFrame:
        return barrier_labels(self.setups, self.frame, self.lengths, multiples, key=self.key)

    def trades(self, multiples=DEFAULT_MULTIPLES, horizon: int = HORIZON) -> DataFrame:
        """When each trade opens and closes, and how it ends: at its hit bar, or at the last bar searched."""
        setups = self.setups.join(self.lengths, self.key).select(
            self.key, "side", "break_idx", "ob_age", F.col("touch.ts").alias("opened_at"),
            F.least(F.col("touch_idx") + (horizon - 1), F.col("n") - 1).alias("_last"),
        )
        ended = self.labels(multiples).join(setups, [self.key, "side", "break_idx"])
        ended = ended.withColumn("idx", F.coalesce("hit_idx", "_last")).drop("_last", "hit_idx")
        times = self.frame.select(self.key, "idx", F.col("ts").alias("closed_at"))
        return ended.join(times, [self.key, "idx"]).drop("idx")

    def events(self, multiples=DEFAULT_MULTIPLES) -> DataFrame:
        """Features joined to the label of every multiple, one row per (zone, m)."""
        return self.features().join(self.labels(multiples), [self.key, "side", "break_idx"]).select(
            self.key, "side", "break_idx", "m", "ts", *FEATURE_COLUMNS, "outcome", "resolved"
        )


def scan_indexed(indexed: DataFrame, key: str = "series_id") -> TradeScan:
    frame = bar_frame(indexed, key)
    lengths = series_lengths(frame, key)
    zones = order_blocks(frame, key)
    touches = zone_first_touch(zones, frame, lengths, key=key)
    return TradeScan(frame, lengths, zones, touches, touched_setups(touches), key)


def scan_bars(bars: DataFrame, key: str = "series_id") -> TradeScan:
    """Detection over stored bars: incomplete rows dropped, then indexed by time."""
    return scan_indexed(index_bars(drop_incomplete_bars(bars), key), key)


def label_summary(labels: DataFrame, key: str = "series_id") -> DataFrame:
    return labels.groupBy(key, "m").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("outcome").cast("bigint").alias("wins"),
        F.count_if(~F.col("resolved")).alias("unresolved"),
    ).withColumn("win_rate_pct", F.lit(100.0) * F.col("wins") / F.col("trades"))
