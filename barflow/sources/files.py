"""Bar tables as CSV folders and fingerprints as JSON lines, both read back with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BAR_SCHEMA = "series_id string, ts timestamp, open double, high double, low double, close double, volume double"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

FINGERPRINT_SCHEMA = (
    "series_id string, pair string, timeframe string, n_candles bigint, n_returns bigint, mean_return double, "
    "std_return double, skewness double, kurtosis double, min_return double, max_return double, "
    "acf_returns array<double>, acf_abs_returns array<double>, garch_omega double, garch_alpha double, "
    "garch_beta double, garch_persistence double, garch_error string, hill_tail_index double, "
    "mean_volume double, mean_range_pct double, mean_body_pct double, start_date string, end_date string, "
    "error string"
)


def write_bars(bars: DataFrame, path: str) -> None:
    """CSV with a header, one folder per series; empty fields are nulls."""
    (
        bars.select("series_id", "ts", "open", "high", "low", "close", "volume")
        .write.mode("overwrite").partitionBy("series_id")
        .option("header", True).option("timestampFormat", TS_FORMAT).csv(path)
    )


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(BAR_SCHEMA).option("header", True).option("timestampFormat", TS_FORMAT)
        .option("mode", "FAILFAST").csv(path)
        .select("series_id", "ts", "open", "high", "low", "close", "volume")
    )


def write_fingerprints(fingerprints: DataFrame, path: str) -> None:
    """JSON lines with null fields written out, not omitted."""
    fingerprints.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_fingerprints(spark: SparkSession, path: str, schema: str = FINGERPRINT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
