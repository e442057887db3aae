"""Merkle manifest of a dataset: one digest for all rows, and for each row the few digests that prove it belongs.

The rows of each source are the leaves of a tree, in order of doc_id; the roots of the sources are the leaves of one more
tree. Each run of three neighbours becomes their digest, level by level. Trees are stored as aligned subtrees of up to
``BLOCK_HEIGHT`` levels: every 81 leaves make a block, the roots of the blocks are the leaves of the next blocks, and so
on. Inside a block, digests lie in van Emde Boas order: the tree is cut at half its height, the upper part comes first,
then each lower part, all laid out the same way. A path from leaf to root then stays within few neighbouring bytes,
whatever the size of a cache line or page, and places are computed, not looked up.
"""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from barflow.llm.tables import lookup, pack, unpack
from barflow.session import cut_lineage

FANOUT = 3
BLOCK_HEIGHT = 4
DIGEST_BYTES = 32
# Powers of the fan-out that a count of rows can exceed.
POWERS = [FANOUT**k for k in range(40)]


def digest_of(*values: Column) -> Column:
    """SHA-256 of values as hex text. Each goes in as its length in bytes, a colon and itself; null goes in as a dash."""
    texts = [value.cast("string") for value in values]
    marked = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def nodes_in(levels: int) -> int:
    """Nodes of a full subtree with so many levels of nodes."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


@functools.cache
def address(depth: int, index: int, levels: int) -> int:
    """Where the ``index``-th node at ``depth`` lies in a full subtree of ``levels`` levels in van Emde Boas order."""
    if levels == 1:
        return 0
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    part, inner = divmod(index, FANOUT ** (depth - upper))
    return nodes_in(upper) + part * nodes_in(levels - upper) + address(depth - upper, inner, levels - upper)


def build_subtree(leaves: list[bytes], height: int) -> bytes:
    """The digests of a subtree with up to 3^height leaves. The root comes first; space after the last node isn't kept."""
    nodes, used, row = bytearray(DIGEST_BYTES * nodes_in(height + 1)), 0, leaves
    for depth in range(height, -1, -1):
        for index, digest in enumerate(row):
            start = DIGEST_BYTES * address(depth, index, height + 1)
            nodes[start : start + DIGEST_BYTES] = digest
            used = max(used, start + DIGEST_BYTES)
        runs = [row[i : i + FANOUT] for i in range(0, len(row), FANOUT)]
        row = [hashlib.sha256(b"".join(run).hex().encode()).digest() for run in runs]
    return bytes(nodes[:used])


def siblings(nodes: bytes, leaf: int, n_leaves: int, height: int) -> list[tuple[str, str]]:
    """For each level from a leaf to the root of its subtree: the digests to its left in its run, and those to its right."""
    path, index, count = [], leaf, n_leaves
    for depth in range(height, 0, -1):
        first = index - index % FANOUT
        places = [DIGEST_BYTES * address(depth, i, height + 1) for i in range(first, min(first + FANOUT, count))]
        run = [nodes[at : at + DIGEST_BYTES].hex() for at in places]
        path.append(("".join(run[: index - first]), "".join(run[index - first + 1 :])))
        index, count = index // FANOUT, -(-count // FANOUT)
    return path


@F.arrow_udf(BinaryType())
def _subtree(leaves: pa.Array, heights: pa.Array) -> pa.Array:
    built = (build_subtree([bytes.fromhex(d) for d in digests.as_py()], h.as_py()) for digests, h in zip(leaves, heights))
    return pa.array(built, pa.binary())


_RUN = pa.struct([("left", pa.string()), ("right", pa.string())])
_PATH = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))


@F.arrow_udf(ArrayType(_PATH))
def _siblings(nodes: pa.Array, counts: pa.Array, heights: pa.Array) -> pa.Array:
    found = []
    for block, count, height in zip(nodes, counts.to_pylist(), heights.to_pylist()):
        digests = block.as_py()
        found.append([[{"left": a, "right": b} for a, b in siblings(digests, i, count, height)] for i in range(count)])
    return pa.array(found, pa.list_(pa.list_(_RUN)))


def _numbered(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with their 0-based ``position`` in ``order``. No task holds more than its share, however keys are spread."""
    rows = cut_lineage(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)  # Spark numbers each partition's rows from its number times 2^33
    counts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = F.broadcast(counts.select("part", (before - F.shiftleft("part", 33)).alias("shift")))
    return rows.join(shifts, part == shifts["part"]).withColumn("position", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _tree_height(leaves: Column) -> Column:
    """Levels above the leaves of a tree: the least power of the fan-out that isn't below their number."""
    return F.size(F.filter(F.array(*map(F.lit, POWERS)), lambda power: power < leaves))


def _root(nodes: str = "nodes") -> Column:
    return F.lower(F.hex(F.substring(nodes, 1, DIGEST_BYTES)))


def _write_trees(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Store trees as tables of blocks, one table for every ``BLOCK_HEIGHT`` levels, and return them from the leaves up.

    ``leaves`` has ``tree``, ``position``, ``height`` (of the tree), ``digest`` and ``row``, which is kept with the leaf.
    """
    spark, tables, above = leaves.sparkSession, [], leaves
    while not tables or not above.isEmpty():
        per_block = FANOUT**BLOCK_HEIGHT
        blocks = above.groupBy("tree", F.expr(f"position div {per_block}").alias("block")).agg(
            F.max("height").alias("height"),
            F.sort_array(F.collect_list(F.struct("position", "digest", "row"))).alias("leaves"),
        )
        path = f"{folder}/level-{len(tables)}"
        nodes = _subtree("leaves.digest", F.least("height", F.lit(BLOCK_HEIGHT)))
        blocks.withColumn("nodes", nodes).withColumn("leaves", F.expr("transform(leaves, leaf -> leaf.row)")).write.parquet(path)
        tables.append(spark.read.parquet(path))
        higher = tables[-1].filter(F.col("height") > BLOCK_HEIGHT)
        above = higher.select(
            "tree",
            F.col("block").alias("position"),
            (F.col("height") - BLOCK_HEIGHT).alias("height"),
            _root().alias("digest"),
            F.struct("block").alias("row"),
        )
    return tables


def _read_paths(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """``row``, ``path``, ``root`` of its tree and ``top`` for every leaf.

    ``above`` has one row per ``tree``: the ``path`` from its root on, and the ``top`` that this leads to.
    """
    paths = None
    for blocks in reversed(tables):
        placed = blocks.filter(F.col("height") <= BLOCK_HEIGHT).join(above, "tree").withColumn("root", _root())
        if paths is not None:
            upper = paths.select("tree", "row.block", "path", "top", "root")
            placed = placed.unionByName(blocks.filter(F.col("height") > BLOCK_HEIGHT).join(upper, ["tree", "block"]))
        own = _siblings("nodes", F.size("leaves"), F.least("height", F.lit(BLOCK_HEIGHT)))
        each = F.explode(F.arrays_zip(F.col("leaves").alias("row"), own.alias("own"))).alias("leaf")
        paths = placed.select("tree", "path", "top", "root", each).select(
            "tree", "leaf.row", F.concat("leaf.own", "path").alias("path"), "root", "top"
        )
    return paths


def write_manifest(rows: DataFrame, folder: str) -> DataFrame:
    """Store the trees over ``rows`` under a new ``folder`` and return each row with its proof.

    ``rows`` has ``doc_id``, ``source`` and ``leaf``, the digest of whatever the manifest is to vouch for (see
    ``digest_of``); its other columns are stored beside the leaves, so leave texts out. Results are ``subroot`` (the root
    of the source), ``root`` (of all) and ``path``: for each level the digests ``left`` and ``right`` of the node in its
    run. They replace columns of these names. Leaves with equal doc_id stand in order of their digest. A null source
    comes first and a null doc_id before others; a source with one row has that leaf as its root. No rows give no rows.
    """
    source = F.when(rows["source"].isNull(), "").otherwise(F.concat(F.lit("="), rows["source"]))
    leaves = _numbered(cut_lineage(pack(rows, source=source, doc_id=rows["doc_id"], digest=rows["leaf"])), "source", "doc_id", "digest")
    leaves = leaves.drop("doc_id")
    sources = leaves.groupBy("source").agg(F.count("*").alias("n_rows"), F.min("position").alias("first"))
    sources = cut_lineage(_numbered(sources, "source").withColumnRenamed("position", "tree").withColumn("height", _tree_height(F.col("n_rows"))))
    placed = lookup(leaves, sources, "source").withColumn("position", F.col("position") - F.col("first"))
    documents = _write_trees(placed.select("tree", "position", "height", "digest", "row"), f"{folder}/documents")

    subroots = None
    for blocks in documents:
        tops = blocks.filter(F.col("height") <= BLOCK_HEIGHT).select("tree", _root().alias("digest"))
        subroots = tops if subroots is None else subroots.unionByName(tops)
    joined = subroots.select(
        F.lit(0).alias("tree"),
        F.col("tree").alias("position"),
        _tree_height(F.lit(sources.count())).alias("height"),
        "digest",
        F.struct("tree").alias("row"),
    )
    nothing_above = rows.sparkSession.range(1).select(
        F.lit(0).alias("tree"), F.array().cast(_PATH).alias("path"), F.lit("").alias("top")
    )
    above = _read_paths(_write_trees(joined, f"{folder}/sources"), nothing_above).select("row.tree", "path", F.col("root").alias("top"))
    return unpack(_read_paths(documents, above), subroot=F.col("root"), root=F.col("top"), path=F.col("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path. It is the stored one only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)
