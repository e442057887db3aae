"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Two fingerprints within the radius agree on all bits of at least one mask, whichever bits differ, so no pair is missed.
Fingerprints that share a bucket are compared there, and each bucket passes on a chain of its links, not all pairs.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from barflow.llm.components import connected_components
from barflow.llm.tables import lookup
from barflow.session import cut_lineage

BITS = 64
SEED = 42

# Fingerprints that are compared with each other in one bucket. Larger buckets are split by more of their bits.
BUCKET_LIMIT = 2_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64 bits that are set in over half of the hashes of the text's word shingles; 0 without words.

    Only A-Z are lower-cased, and words end at ASCII white space. A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts, last = [0, *(end + 1 for end in ends[:-1])], ends[min(shingle_words, len(words)) - 1 :]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(last), 1 << 14):
        spans = zip(starts[at : at + (1 << 14)], last[at : at + (1 << 14)])
        hashes = np.array([xxh64_intdigest(joined[start:end], SEED) for start, end in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(last), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Each text's fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return compute(text)


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def covering_masks(fixed: int, radius: int) -> list[int]:
    """Masks that keep the bits ``fixed`` and about half of the others, such that any ``radius`` bits miss one of them.

    Every free bit gets a nonzero vector of radius + 1 binary digits, and there is a mask for each such vector, of the
    bits whose vectors have an odd product with it. The vectors of ``radius`` bits leave at least one dimension free,
    so some mask has none of those bits.
    """
    vectors = (1 << (radius + 1)) - 1
    free = [bit for bit in range(BITS) if not fixed >> bit & 1]
    return [
        fixed | sum(1 << bit for place, bit in enumerate(free) if ((place % vectors + 1) & vector).bit_count() % 2)
        for vector in range(1, vectors + 1)
    ]


def lowest_linked(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a bucket, the first one that it reaches over links within the radius."""
    bits = values.view(np.uint64)  # of signed numbers, NumPy counts the bits of the absolute value
    reached, waiting = values.copy(), np.ones(len(values), bool)
    for first in range(len(values)):
        frontier = [first] if waiting[first] else []
        waiting[first] = False
        while frontier:
            rest = np.flatnonzero(waiting)
            near = rest[np.bitwise_count(bits[rest] ^ bits[frontier.pop()]) <= radius]
            waiting[near] = False
            reached[near] = values[first]
            frontier.extend(near.tolist())
    return reached


def near_links(distinct: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``radius`` bits, directly or over others.

    ``distinct`` has each ``fingerprint`` once. A bucket over the limit is covered again on its free bits, which at
    least halves them each time, so no bucket grows with the table.
    """
    @F.arrow_udf("array<bigint>")
    def link(buckets: pa.Array) -> pa.Array:
        return pa.array([lowest_linked(b.values.to_numpy(), radius).tolist() for b in buckets], pa.list_(pa.int64()))

    links, masks, large = [], [0], distinct.select("fingerprint", F.lit(0).cast("long").alias("fixed"))
    while True:
        covering = {mask: covering_masks(mask, radius) for mask in masks}
        masks = sorted({child for children in covering.values() for child in children})
        by_parent = F.create_map(
            *(F.lit(part) for mask, children in covering.items() for part in (signed(mask), [signed(c) for c in children]))
        )
        rows = large.select("fingerprint", F.explode(by_parent[F.col("fixed")]).alias("mask")).select(
            "fingerprint", "mask", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket")
        )
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
        shared = lookup(rows, cut_lineage(sizes.withColumn("size", F.col("n_rows"))), "bucket")
        shared = cut_lineage(shared)
        buckets = shared.filter(F.col("size") <= bucket_limit).groupBy("bucket").agg(F.collect_list("fingerprint").alias("a"))
        found = buckets.select(F.explode(F.arrays_zip("a", link("a").alias("b"))).alias("link")).select("link.a", "link.b")
        links.append(cut_lineage(found.filter("a != b").distinct()))
        large = shared.filter(F.col("size") > bucket_limit).select("fingerprint", F.col("mask").alias("fixed"))
        if not large.head(1):
            break
    first, *others = links
    for more in others:
        first = first.unionByName(more)
    return first


def group_near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (signed) and ``component_id``, the smallest doc_id reachable.

    Documents are linked if their fingerprints differ in at most ``radius`` bits. Null and empty texts have the
    fingerprint 0 and are linked like any other. Rows that repeat a doc_id are all returned. ``documents`` needs
    ``doc_id`` and ``text``; other columns are ignored.
    """
    rows = cut_lineage(documents.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_rows")))
    joined = connected_components(near_links(distinct, radius))
    named = cut_lineage(
        distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select(
            "fingerprint", "first", "n_rows", F.coalesce("component", "fingerprint").alias("component")
        )
    )
    components = named.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("n_rows"))
    table = lookup(named.withColumnRenamed("n_rows", "copies"), cut_lineage(components), "component")
    table = cut_lineage(table.select("fingerprint", "component_id", F.col("copies").alias("n_rows")))
    return lookup(rows, table, "fingerprint").select("doc_id", "fingerprint", "component_id")
