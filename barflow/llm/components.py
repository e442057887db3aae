"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from barflow.llm.tables import lookup
from barflow.session import cut_lineage


def _hang_on_lowest(links: DataFrame, onto_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the lowest of them and the node: the larger ones, or the smaller and itself."""
    if onto_larger:
        sides = cut_lineage(links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high"))))
    else:
        sides = links
    sides = sides.select(F.col("high").alias("node"), F.col("low").alias("near"))
    lowest = cut_lineage(
        sides.groupBy("node").agg(F.least("node", F.min("near")).alias("lowest"), F.count("*").alias("n_rows"))
    )
    moved = lookup(sides, lowest, "node").filter("near > node" if onto_larger else "near > lowest")
    moved = moved.select(F.col("near").alias("high"), F.col("lowest").alias("low"))
    if not onto_larger:
        moved = moved.unionByName(lowest.select(F.col("node").alias("high"), F.col("lowest").alias("low")))
    return cut_lineage(moved.distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node that is not the smallest of its component.

    ``links`` has two columns of one sortable type; its rows may repeat, point either way, or link a node to itself.
    Links are hung on ever lower nodes, alternately for larger and smaller neighbours, until each component is a star
    around its smallest node. No step gathers a node's neighbours in one place.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = cut_lineage(links.filter("high > low").distinct())
    before, now = None, links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    while now != before:
        links = _hang_on_lowest(_hang_on_lowest(links, onto_larger=True), onto_larger=False)
        before, now = now, links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
