import itertools
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from barflow.llm import simhash
from barflow.llm.components import connected_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def components(fingerprints, radius=3):
    """Smallest id that each id reaches over links between all pairs."""
    lowest = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(fingerprints, 2):
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius and lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    return lowest


def test_any_three_bits_miss_a_mask():
    for fixed in (0, simhash.covering_masks(0, 3)[4]):
        masks = simhash.covering_masks(fixed, 3)
        free = [bit for bit in range(64) if not fixed >> bit & 1]
        assert all(any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks) for a, b, c in itertools.combinations(free, 3))


def test_groups_equal_those_from_all_pairs(documents, odd_documents):
    rows = simhash.group_near_duplicates(documents).collect()
    texts = {doc_id: text for doc_id, text, *_ in odd_documents}
    found = {r.doc_id: r.fingerprint % (1 << 64) for r in rows}
    assert len(rows) == len(texts)
    assert found == {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    assert {r.doc_id: r.component_id for r in rows} == components(found)


def test_large_buckets_are_split_without_losing_links(spark):
    """Two crowds of close fingerprints, in buckets of sixteen at most."""
    noise = random.Random(1)
    values = [noise.getrandbits(64) for _ in range(2)]
    for _ in range(100):
        values.append(noise.choice(values) ^ sum({1 << noise.randrange(64) for _ in range(noise.randint(1, 5))}))
    values = sorted(set(values))
    table = spark.createDataFrame([(simhash.signed(v),) for v in values], "fingerprint long")
    links = simhash.near_links(table, 3, bucket_limit=16)
    joined = {r.node: r.component for r in connected_components(links).collect()}
    groups = {v: joined.get(simhash.signed(v), simhash.signed(v)) for v in values}
    expected = components({v: v for v in values})
    assert all((groups[a] == groups[b]) == (expected[a] == expected[b]) for a, b in itertools.combinations(values, 2))


def test_lowest_linked_counts_the_sign_bit():
    values = np.array([0, -(2**63), 2**62 + 15], np.int64)
    assert simhash.lowest_linked(values, 3).tolist() == [0, 0, 2**62 + 15]


def test_empty_table_repeated_ids_and_extra_columns(spark, no_documents):
    assert simhash.group_near_duplicates(no_documents).count() == 0
    twice = spark.createDataFrame([(5, None, "x"), (5, "", "y"), (3, "b c", "z")], "doc_id long, text string, fingerprint string")
    assert sorted((r.doc_id, r.component_id) for r in simhash.group_near_duplicates(twice).select("doc_id", F.col("component_id")).collect())[1:] == [(5, 5), (5, 5)]
