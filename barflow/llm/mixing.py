"""Mixing sources to target weights with hash-threshold histograms.

Every source gets a target number of words. A document's hash decides its place in its source, and a threshold on that
hash picks documents until the target is met. The threshold is found with sums per hash bucket: the bucket in which the
target falls is split again until one document is left in it. No rows are sorted, and a rerun picks the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from barflow.llm.tables import lookup, pack, unpack
from barflow.session import cut_lineage

HASH_BITS = 60
BUCKET_BITS = 10  # each pass splits a bucket into 1,024

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def place(doc_id: Column) -> Column:
    """A document's place in its source: a hash from 0 to 2**60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target size of each source: ``share`` of all words, dealt by weight, but ``most`` times its own size at most.

    Weights repeat over the sources in code-point order, null last. What a full source leaves goes to the others by
    weight. With sources in the order in which they fill up, the words per unit of weight that are left for those from
    here on rise to the right level and then fall, so that level is the maximum. One row per source.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    by_name = Window.orderBy((F.col("source_key") == "").cast("int"), "source_key")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(F.col("full_at"), "source_key")
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source_key", "n_rows", "source_size", "target")
    )


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, how often every document is taken (``rounds``), and up to which hash once more (``threshold``).

    The document on the threshold is taken if that brings the sum nearer to the target.
    """
    rounds = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(1))
    plan = cut_lineage(
        targets.withColumn("rounds", rounds)
        .withColumn("budget", F.col("target") - F.col("rounds") * F.col("source_size"))
        .withColumn("bucket", F.lit(0).cast("long"))
    )
    kept = [c for c in plan.columns if c not in ("budget", "bucket")]
    for bits in range(BUCKET_BITS, HASH_BITS + 1, BUCKET_BITS):
        inside = lookup(sizes, plan.select("source_key", "n_rows", F.col("bucket").alias("outer")), "source_key").filter(
            F.shiftright("place", HASH_BITS - bits + BUCKET_BITS) == F.col("outer")
        )
        sums = inside.groupBy("source_key", F.shiftright("place", HASH_BITS - bits).alias("inner")).agg(
            F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last")
        )
        is_past = F.col("so_far") > F.col("budget")
        so_far = F.sum("words").over(Window.partitionBy("source_key").orderBy("inner"))
        crossed = (
            plan.select(*kept, "budget")
            .join(sums.withColumn("so_far", so_far), "source_key", "left")
            .groupBy(*kept, "budget")
            .agg(F.min_by(F.struct("inner", "words", "so_far", "first", "last"), F.when(is_past, F.col("inner"))).alias("at"))
        )
        plan = cut_lineage(
            crossed.select(
                *kept,
                (F.col("budget") - F.coalesce(F.col("at.so_far") - F.col("at.words"), F.lit(0))).alias("budget"),
                F.coalesce("at.inner", F.lit(0)).alias("bucket"),
                F.col("at.words").alias("words"),
                F.col("at.first").alias("first"),
                F.coalesce(F.col("at.last") > F.col("at.first"), F.lit(False)).alias("open"),
            )
        )
        if not plan.filter("open").head(1):
            break
    nearer = F.col("budget") * 2 > F.col("words")
    return plan.select(*kept, F.coalesce(F.col("first") + nearer.cast("int"), F.lit(0)).alias("threshold"))


def mix(
    documents: DataFrame,
    size: Column | None = None,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """How often the mix takes each document: its columns and ``mix_size``, ``source_size``, ``target`` and ``copies``.

    ``documents`` needs ``doc_id``, ``text`` and ``source`` and is read twice. ``size`` defaults to the word count.
    Rows of one doc_id are taken or left together, and so are those without one. A null source is a source of its own.
    A source without any words keeps each row once. An empty table gives an empty result.
    """
    keyed = pack(
        documents,
        source_key=source_key(documents["source"]),
        place=place(documents["doc_id"]),
        mix_size=word_count(documents["text"]) if size is None else size,
    )
    sizes = cut_lineage(keyed.select("source_key", "place", F.col("mix_size").alias("size")))
    plan = hash_thresholds(sizes, source_targets(sizes, weights, share, most))
    copies = F.col("rounds") + (F.col("place") < F.col("threshold")).cast("int")
    results = {name: F.col(name) for name in ("mix_size", "source_size", "target")}
    return unpack(lookup(keyed, plan, "source_key"), **results, copies=copies)
