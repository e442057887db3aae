"""barflow: market price-bar analytics on Spark.

Loads and cleans exchange kline archives, computes indicators and statistical
fingerprints, augments history with seeded surrogate series, detects
order-block zones, labels the resulting trades with a triple barrier, and
trains boosted-tree classifiers on them. Every step is a DataFrame -> DataFrame
function over many series at once, keyed by ``series_id``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
