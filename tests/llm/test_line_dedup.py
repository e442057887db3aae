import random
import re
from collections import defaultdict

import numpy as np

from barflow.llm.cuckoo import CuckooFilter
from barflow.llm.line_dedup import LineIndex, drop_repeated_lines


def plain_result(rows, min_chars=40, min_docs=5):
    key = lambda line: re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    dropped = {k for k, found in holders.items() if len(k) >= min_chars and len(found) >= min_docs}
    result = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in dropped or max(holders[key(line)]) == doc_id]
        result[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return result


def answers(rows):
    return {r.doc_id: (r.kept, r.n_lines, r.n_dropped) for r in rows.collect()}


def test_same_lines_go_as_by_counting_them(documents, odd_documents):
    found = answers(drop_repeated_lines(documents))
    assert found == plain_result(odd_documents)
    assert sum(dropped for *_, dropped in found.values()) > 20


def test_documents_can_leave_and_come_back(documents, odd_documents):
    whole = LineIndex.build(documents)
    gone = documents.filter("doc_id % 2 = 0 or doc_id > 550")
    rest = documents.join(gone, "doc_id", "left_anti")
    smaller = whole.delete(gone)
    ids = {r.doc_id for r in rest.collect()}
    assert answers(drop_repeated_lines(rest, smaller)) == plain_result([r for r in odd_documents if r[0] in ids])
    assert answers(drop_repeated_lines(documents, smaller.insert(gone))) == plain_result(odd_documents)
    emptied = whole.delete(documents)
    assert emptied.repeated.count() == 0 and not any(any(r["data"]) for r in emptied.filters.collect())


def test_empty_table_missing_ids_and_clashing_names(spark, no_documents):
    assert drop_repeated_lines(no_documents).count() == 0
    line = "w" * 45
    rows = spark.createDataFrame([(i if i < 6 else None, line, 1, b"k") for i in range(8)], "doc_id int, text string, kept int, key binary")
    found = drop_repeated_lines(rows).collect()
    assert sorted((r.doc_id is None, r.kept) for r in found) == [(False, "")] * 5 + [(False, line)] + [(True, line)] * 2


def test_cuckoo_filter_finds_all_and_forgets_deleted_keys():
    hashes = np.unique(np.array([random.Random(4).getrandbits(64) for _ in range(1)] + list(np.random.default_rng(4).integers(0, 2**63, 3_000)), np.uint64))
    kept, other = hashes[:2_000], hashes[2_000:]
    found = CuckooFilter(bucket_bits=10)
    found.insert(hashes)
    assert found.contains(hashes).all() and not found.full
    found.delete(other)
    assert found.contains(kept).all() and found.contains(other).mean() < 0.01
    again = CuckooFilter(10, found.to_bytes())
    assert (again.tags == found.tags).all()


def test_full_cuckoo_filter_answers_yes():
    small = CuckooFilter(bucket_bits=2)
    small.insert(np.arange(1, 100, dtype=np.uint64) << np.uint64(40))
    assert small.full and small.contains(np.array([7], np.uint64)).all() and CuckooFilter(2, small.to_bytes()).full
