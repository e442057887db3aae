"""Sharding documents to near-equal bytes by Karmarkar-Karp differencing.

Documents with equal texts go to one shard, whatever their number. Spark adds up the bytes of each text; small texts are
gathered by hash into bundles, so that differencing sees a bounded number of items however large the corpus is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window, functions as F

from barflow.llm.tables import lookup
from barflow.session import cut_lineage

BUNDLES_PER_SHARD = 500

# Rows that one task numbers at a time.
ROWS_PER_CELL = 20_000


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by Karmarkar-Karp differencing.

    Every item starts as a partial partition with all of its size in one part. The two partial partitions with the
    largest spread are combined again and again, the largest part of one with the smallest of the other, until one
    partition is left. Ties keep the order of the items.
    """
    # Parts run from large to small: (size, content), where content is an item, a pair of contents or None.
    empty = [(0, None)] * (shards - 1)
    heap = [(-size, order, [(size, order), *empty]) for order, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        parts = [
            (a + b, x if y is None else y if x is None else (x, y)) for (a, x), (b, y) in zip(first, reversed(second))
        ]
        parts.sort(key=lambda part: -part[0])
        heapq.heappush(heap, (parts[-1][0] - parts[0][0], order, parts))
        order += 1
    chosen = [0] * len(sizes)
    for shard, (_, content) in enumerate(heap[0][2] if heap else []):
        waiting = [content]
        while waiting:
            content = waiting.pop()
            if isinstance(content, tuple):
                waiting += content
            elif content is not None:
                chosen[content] = shard
    return chosen


def assign_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and its gapless ``slot`` in the shard.

    A document's size is the UTF-8 bytes of its text and 8 more; null counts as empty. Rows that repeat a doc_id are
    documents of their own. With fewer texts than shards, some shards stay empty. ``documents`` needs ``doc_id`` and
    ``text``; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    texts = cut_lineage(rows.groupBy("text_hash").agg(F.sum("size").alias("size"), F.count("*").alias("n_rows")))

    # An item is a text of at least an even bundle's size, or a bundle of smaller ones: at most twice as many as bundles.
    bundles = shards * BUNDLES_PER_SHARD
    total = texts.agg(F.sum("size")).first()[0] or 0
    is_large = F.col("size") * bundles > total
    number = F.when(is_large, F.col("text_hash")).otherwise(F.pmod("text_hash", F.lit(bundles)))
    texts = texts.withColumn("item", F.struct(is_large.alias("large"), number.alias("number")))
    items = texts.groupBy("item").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "item").collect()
    chosen = difference([item["size"] for item in items], shards)
    by_item = documents.sparkSession.createDataFrame(
        [(item["item"], shard) for item, shard in zip(items, chosen)], texts.select("item", F.lit(0).alias("shard")).schema
    )
    placed = texts.join(F.broadcast(by_item), "item").select("text_hash", "n_rows", "shard")
    return number_rows(lookup(rows, cut_lineage(placed), "text_hash").drop("text_hash"), shards)


def number_rows(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``slot``: each shard's rows from 0, without gaps. Rows are numbered in cells of about ``ROWS_PER_CELL``."""
    rows = cut_lineage(rows)
    cells = rows.count() // (shards * ROWS_PER_CELL) + 1
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)))
    ahead = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "cell").count().withColumn("start", F.coalesce(F.sum("count").over(ahead), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")) - 1
    return rows.withColumn("within", within).join(starts.drop("count"), ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot")
    )
