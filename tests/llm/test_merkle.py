import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barflow.llm.merkle import address, build_subtree, digest_of, fold, nodes_in, proof_digest, siblings, write_manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reduce_runs(nodes):
    """All levels of a tree, from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([sha(*row[i : i + 3]) for i in range(0, len(row), 3)])
    return levels


def siblings_of(levels, index):
    found = []
    for row in levels[:-1]:
        first = index - index % 3
        found += [d for i, d in enumerate(row[first : first + 3], first) if i != index]
        index //= 3
    return found


def plain_manifest(rows):
    """Subroot, root and digest of the siblings per row of (doc_id, source, leaf)."""
    by_source = defaultdict(list)
    for doc_id, source, leaf in rows:
        by_source[source].append((doc_id, leaf))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: reduce_runs([leaf for _, leaf in sorted(by_source[s])]) for s in order}
    top = reduce_runs([trees[s][-1][0] for s in order])
    expected = {}
    for at, source in enumerate(order):
        for i, (doc_id, leaf) in enumerate(sorted(by_source[source])):
            path = siblings_of(trees[source], i) + siblings_of(top, at)
            expected[doc_id, leaf] = (trees[source][-1][0], top[-1][0], sha(*path))
    return expected


def test_addresses_fill_a_subtree_and_keep_parts_together():
    for levels in range(1, 7):
        places = [address(depth, i, levels) for depth in range(levels) for i in range(3**depth)]
        assert sorted(places) == list(range(nodes_in(levels))) and places[0] == 0
    # Four levels are cut in the middle: the root and its children, then nine subtrees of four nodes each.
    for part in range(9):
        inside = [address(2, part, 4), *(address(3, 3 * part + i, 4) for i in range(3))]
        assert inside == list(range(4 + 4 * part, 8 + 4 * part))


@pytest.mark.parametrize("n_leaves", [1, 2, 3, 4, 10, 27, 28, 80, 81])
def test_siblings_lead_to_the_root_of_a_subtree(n_leaves):
    leaves = [hashlib.sha256(bytes([i])).digest() for i in range(n_leaves)]
    levels = reduce_runs([leaf.hex() for leaf in leaves])
    height = len(levels) - 1
    nodes = build_subtree(leaves, height)
    assert nodes[:32].hex() == levels[-1][0]
    for i in range(n_leaves):
        node = leaves[i].hex()
        for left, right in siblings(nodes, i, n_leaves, height):
            node = sha(left, node, right)
        assert node == levels[-1][0]


def test_proofs_equal_those_of_plain_trees(spark, tmp_path):
    # Made-up rows: one source of 7,000 (over two levels of blocks), sources of one row, a null source, repeated ids.
    sizes = {"hot": 7_000, None: 82, "é": 81, "z": 3, "": 2} | {f"s{i}": 1 + i % 4 for i in range(90)}
    rows, doc_id = [], -50
    for source, n in sizes.items():
        for _ in range(n):
            doc_id += 3
            rows.append((doc_id, source, sha(str(doc_id))))
    rows.append((doc_id, source, sha("the same id again")))
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumns({"root": F.lit(1), "position": F.lit(2)}).repartition(7)
    proved = write_manifest(table, str(tmp_path / "manifest"))
    found = proved.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof"), fold(F.col("leaf"), F.col("path")).alias("folded"), "position")
    found = found.collect()
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof) for r in found} == plain_manifest(rows) and len(found) == len(rows)
    assert all(r.folded == r.root and r.position == 2 for r in found)


def test_changed_leaves_do_not_lead_to_the_root(documents, odd_documents, tmp_path):
    fields = [documents[c] for c in documents.columns]
    rows = documents.select("doc_id", "source", digest_of(*fields).alias("leaf"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("other"))
    proved = write_manifest(rows, str(tmp_path / "manifest"))
    checks = proved.select("doc_id", "leaf", (fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("own"), (fold(F.col("other"), F.col("path")) == F.col("root")).alias("changed")).collect()
    assert len(checks) == len(odd_documents) and all(r.own and not r.changed for r in checks)
    write = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    by_id = {row[0]: sha(*map(write, row)) for row in odd_documents}
    assert {r.doc_id: r.leaf for r in checks} == by_id


@pytest.mark.parametrize("n_rows", [0, 1])
def test_no_rows_and_one_row(spark, tmp_path, n_rows):
    leaf = sha("made up")
    table = spark.createDataFrame([(None, None, leaf)][:n_rows], "doc_id long, source string, leaf string")
    found = write_manifest(table, str(tmp_path / "manifest")).collect()
    assert [(r.doc_id, r.subroot, r.root, r.path) for r in found] == [(None, leaf, leaf, [])][:n_rows]
