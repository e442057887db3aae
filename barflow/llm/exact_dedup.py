"""Exact deduplication of documents that stays balanced however many copies a text has.

Copies are combined in three stages: within each task before anything is shuffled, then per salted group, then over the
salts. Every stage groups by the whole normalised text beside its digest, so equal digests alone never merge documents.
Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from barflow.session import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A text with more than one in so many rows is salted, and so is one with more copies than a row should list. So there
# are fewer salted digests than the first number and a share of the rows that the second sets.
SALTED_DIGESTS = 1_000
MOST_MEMBERS = 100_000


def without_white_space(text: Column) -> Column:
    """The text without any ASCII white space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def group_copies(documents: DataFrame, salts: int = 64, most_members: int = MOST_MEMBERS, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal if they are the same without white space; null counts as empty. Of equal texts, the document with
    the most characters stays, and of those the smallest doc_id. Rows that repeat a doc_id are all returned, each with
    the same answer. ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A weaker ``digest`` gives
    the same groups, more slowly. Copies are listed in rows of about ``most_members`` ids, so common texts get as many
    salts as that takes, and ``salts`` at least.
    """
    rows = documents.select(
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
        without_white_space(F.col("text")).alias("content"),
    ).withColumn("digest", digest(F.col("content")))

    counts = rows.groupBy("digest").agg(F.count("*").alias("n_rows"))
    counts = cut_lineage(counts.filter("n_rows > 1"))
    total = documents.count()
    is_common = (F.col("n_rows") * SALTED_DIGESTS > total) | (F.col("n_rows") > most_members)
    needed = F.greatest(F.lit(salts), F.ceil(F.col("n_rows") / most_members))
    common = F.broadcast(counts.filter(is_common).select("digest", needed.alias("salts")))

    best = F.min(F.struct((-F.col("n_chars")).alias("shortness"), "doc_id")).alias("best")
    salt = F.pmod(F.xxhash64("doc_id"), F.col("salts"))  # null if the text isn't common
    salted = cut_lineage(
        rows.join(common, "digest", "left")
        .withColumn("salt", salt)
        .groupBy("digest", "content", "salt")
        .agg(best, F.count("*").alias("n_rows"), F.collect_list("doc_id").alias("members"))
        .withColumn("content", F.when(F.col("salt").isNotNull(), F.col("content")))
    )

    parts = salted.filter("salt is not null")
    whole = parts.groupBy("digest", "content").agg(F.min("best").alias("best"), F.sum("n_rows").alias("n_rows"))
    combined = parts.select("digest", "content", "members").join(whole, ["digest", "content"])
    groups = salted.filter("salt is null").select("digest", "best", "n_rows", "members").unionByName(
        combined.select("digest", "best", "n_rows", "members")
    )
    return groups.select(
        F.explode("members").alias("doc_id"),
        F.col("best.doc_id").alias("keep_id"),
        F.col("n_rows").alias("group_size"),
        "digest",
    ).withColumn("kept", F.col("doc_id") == F.col("keep_id"))


# The same answer as an independent DuckDB statement over the stored documents; a test compares the two.
EXACT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS content
  FROM documents
), grouped AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY content) AS group_size
  FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256 FROM grouped
"""
