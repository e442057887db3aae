import re
from collections import defaultdict

import pytest

from barflow.llm.mixing import mix


def plain_targets(sizes, share=1.5, most=2.0):
    """Deal out by weight, again and again, until no source is over its limit."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weights = {source: (5, 2, 1)[place % 3] for place, source in enumerate(order)}
    targets, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def test_sources_meet_their_targets_within_a_document(documents, odd_documents):
    rows = mix(documents).collect()
    assert len(rows) == len(odd_documents)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for row in rows:
        assert row.mix_size == len(re.findall(r"[^\x20\x09-\x0D]+", row.text or "")) and 0 <= row.copies <= 2
        sizes[row.source] += row.mix_size
        taken[row.source] += row.mix_size * row.copies
        largest[row.source] = max(largest[row.source], row.mix_size)
    targets = plain_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1 for s in sizes)


def test_reruns_agree(documents):
    first, second = ({r.doc_id: r.copies for r in mix(rows).collect()} for rows in (documents, documents.repartition(2)))
    assert first == second


def test_empty_tables_wordless_sources_and_clashing_names(spark, no_documents):
    assert mix(no_documents).count() == 0
    rows = spark.createDataFrame([(1, "", "a", 9), (None, "x y", None, 9), (None, "z", None, 9)], "doc_id int, text string, source string, target int")
    found = mix(rows).collect()
    assert len(found) == 3 and [r.copies for r in found if r.source == "a"] == [1]
    assert len({r.copies for r in found if r.source is None}) == 1 and "place" not in found[0]
