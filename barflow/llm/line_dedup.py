"""Removing lines that many documents share, with an index that documents can join and leave.

The index keeps exact tables of which document holds which long line and of the lines that are repeated often enough.
Cuckoo filters, one for each shard of lines, hold the repeated ones in a fixed amount of memory. They are broadcast, so
that most lines are found to be unique where they are; only the few that may be repeated are looked up in the table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import IntegerType
from xxhash import xxh3_128_digest

from barflow.llm.cuckoo import CuckooFilter
from barflow.llm.tables import lookup, pack, unpack
from barflow.session import cut_lineage

ASCII_SPACE = " \t\n\x0b\x0c\r"

# The filters together take SHARDS * 256 KB, whatever the number of lines, and hold about 7 million repeated lines.
SHARDS = 64
BUCKET_BITS = 15
SHARD_KEYS = int(0.9 * 4 * 2**BUCKET_BITS)


def line_key(line: str, min_chars: int) -> bytes | None:
    """A 128-bit key of the line without white space at its ends and with A-Z in lower case; None for a short line."""
    line = line.strip(ASCII_SPACE)
    return xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


def first_bits(keys: pa.Array) -> np.ndarray:
    """The first 64 bits of each 128-bit key."""
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8")[::2]


@F.arrow_udf(IntegerType())
def shard_of(keys: pa.Array) -> pa.Array:
    """A line's shard, from bits that its filter doesn't use."""
    return pa.array((first_bits(keys) >> np.uint64(32)) % np.uint64(SHARDS), pa.int32())


def line_references(documents: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id`` and ``key`` of each long line of each document, once however often the document repeats it."""

    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        split = ((text.as_py() or "").split("\n") for text in texts)
        return pa.array([list({line_key(line, min_chars) for line in lines} - {None}) for lines in split], pa.list_(pa.binary()))

    return documents.filter("doc_id is not null").select("doc_id", F.explode(keys("text")).alias("key"))


def reference_counts(references: DataFrame) -> DataFrame:
    """Exact count of the documents that hold each line (``n_rows``), and the largest doc_id of them (``last``)."""
    return references.groupBy("key").agg(F.count("*").alias("n_rows"), F.max("doc_id").alias("last"))


def change_filters(filters: DataFrame | None, added: DataFrame, removed: DataFrame | None) -> DataFrame:
    """Sharded filters (``shard``, ``data``) after lines were added to and removed from the repeated ones.

    A shard that gets more lines than it has room for is marked as full before any of them are gathered.
    """
    changes = added.select("key", F.lit(True).alias("add"))
    if removed is not None:
        changes = changes.unionByName(removed.select("key", F.lit(False).alias("add")))
    changes = cut_lineage(changes.withColumn("shard", shard_of("key")))
    too_many = F.broadcast(changes.groupBy("shard").count().filter(F.col("count") > SHARD_KEYS).select("shard"))
    if filters is None:
        filters = added.sparkSession.range(SHARDS).select(F.col("id").cast("int").alias("shard"), F.lit(None).cast("binary").alias("data"))

    def update(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        data = old["data"].iloc[0]
        filter_ = CuckooFilter(BUCKET_BITS, None if data is None else bytes(data))
        for is_added, change in ((False, filter_.delete), (True, filter_.insert)):
            chosen = new.loc[new["add"] == is_added, "key"]
            if len(chosen) and not filter_.full:
                change(first_bits(pa.array(chosen, pa.binary())))
        return pd.DataFrame({"shard": old["shard"], "data": [filter_.to_bytes()]})

    fitting = filters.join(too_many, "shard", "left_anti")
    updated = (
        fitting.groupBy("shard")
        .cogroup(changes.join(too_many, "shard", "left_anti").groupBy("shard"))
        .applyInPandas(update, "shard int, data binary")
    )
    return cut_lineage(updated.unionByName(too_many.select("shard", F.lit(b"").alias("data"))))


def may_be_repeated(filters: DataFrame, key: Column) -> Column:
    """Whether a line may be among the repeated ones, by the filter of its shard."""
    stored = filters.sparkSession.sparkContext.broadcast({row["shard"]: bytes(row["data"]) for row in filters.collect()})

    @F.arrow_udf("boolean")
    def test(keys: pa.Array) -> pa.Array:
        hashes = first_bits(keys)
        shards, found = (hashes >> np.uint64(32)) % np.uint64(SHARDS), np.zeros(len(hashes), bool)
        for shard in np.unique(shards):
            chosen = shards == shard
            found[chosen] = CuckooFilter(BUCKET_BITS, stored.value[int(shard)]).contains(hashes[chosen])
        return pa.array(found)

    return test(key)


@dataclass(frozen=True)
class LineIndex:
    """Which long lines the indexed documents hold, and which of them at least ``min_docs`` documents share.

    Documents can be added and removed at any time; after both, the index answers as if they had never been there.
    """

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int

    @classmethod
    def build(cls, documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> LineIndex:
        references = cut_lineage(line_references(documents, min_chars))
        repeated = cut_lineage(reference_counts(references).filter(F.col("n_rows") >= min_docs))
        return cls(references, repeated, change_filters(None, repeated, None), min_chars, min_docs)

    def insert(self, documents: DataFrame) -> LineIndex:
        """The index with further documents."""
        new = cut_lineage(line_references(documents, self.min_chars))
        return self._changed(cut_lineage(self.references.unionByName(new)), new.select("key").distinct())

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents whose ``doc_id`` is given."""
        gone = self.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        kept = self.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti")
        return self._changed(cut_lineage(kept), gone.select("key").distinct())

    def _changed(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        """Count again the lines of the documents that came or went, and pass on to the filters what that changes."""
        touched = cut_lineage(touched)
        counted = reference_counts(references.join(touched, "key", "left_semi")).filter(F.col("n_rows") >= self.min_docs)
        repeated = cut_lineage(self.repeated.join(touched, "key", "left_anti").unionByName(counted))
        added = repeated.join(self.repeated, "key", "left_anti")
        removed = self.repeated.join(repeated, "key", "left_anti")
        return replace(self, references=references, repeated=repeated, filters=change_filters(self.filters, added, removed))

    def lines_to_drop(self) -> DataFrame:
        """``doc_id`` and the ``keys`` of its repeated lines, except of lines that no later document holds."""
        candidates = self.references.filter(may_be_repeated(self.filters, F.col("key")))
        found = lookup(candidates, self.repeated, "key").filter("doc_id < last")
        return found.groupBy("doc_id").agg(F.collect_set("key").alias("dropped_keys"))


def drop_repeated_lines(documents: DataFrame, index: LineIndex | None = None, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``documents`` with ``kept`` text and the numbers ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters that at least ``min_docs`` documents hold is dropped wherever it stands,
    except in the document with the largest doc_id. A null or empty text is one empty line. Rows that repeat a doc_id
    count as documents of their own and lose the same lines; rows without doc_id aren't counted and lose none.
    """
    index = index or LineIndex.build(documents, min_chars, min_docs)
    min_chars = index.min_chars
    result = "struct<kept: string, n_lines: bigint, n_dropped: bigint>"
    fields = pa.struct([("kept", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    @F.arrow_udf(result)
    def drop(texts: pa.Array, dropped_keys: pa.Array) -> pa.Array:
        rows = []
        for text, keys in zip(texts, dropped_keys):
            text, keys = text.as_py() or "", set(keys.as_py() or ())
            lines = text.split("\n")
            kept = [line for line in lines if line_key(line, min_chars) not in keys] if keys else lines
            rows.append({"kept": "\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(rows, fields)

    rows = pack(documents, doc_id=documents["doc_id"], text=documents["text"])
    joined = rows.join(index.lines_to_drop(), "doc_id", "left").withColumn("lines", drop("text", "dropped_keys"))
    return unpack(joined, **{name: F.col("lines").getField(name) for name in ("kept", "n_lines", "n_dropped")})
