import random
import zlib
from collections import defaultdict

from barflow.llm.sharding import assign_shards, difference


def spread(sizes, chosen, shards):
    totals = [0] * shards
    for size, shard in zip(sizes, chosen):
        totals[shard] += size
    return max(totals) - min(totals)


def test_differencing_balances_better_than_dealing_out_the_largest_first():
    noise = random.Random(2)
    for shards in (2, 3, 24):
        sizes = [noise.randint(1, 10_000) for _ in range(40 * shards)]
        greedy, totals = [], [0] * shards
        for size in sorted(sizes, reverse=True):
            greedy.append(totals.index(min(totals)))
            totals[greedy[-1]] += size
        assert spread(sizes, difference(sizes, shards), shards) <= spread(sorted(sizes, reverse=True), greedy, shards)
    assert spread([8, 7, 6, 5, 4], difference([8, 7, 6, 5, 4], 2), 2) == 2  # the known result of the method
    assert difference([], 3) == [] and len(difference([5], 3)) == 1


def test_copies_stay_together_and_slots_have_no_gaps(documents, odd_documents):
    rows = assign_shards(documents, shards=4).collect()
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in odd_documents}
    assert len(rows) == len(texts)
    shard_of, slots = defaultdict(set), defaultdict(list)
    for row in rows:
        assert (row["size"], row.text_crc32) == (len(texts[row.doc_id]) + 8, zlib.crc32(texts[row.doc_id]))
        shard_of[texts[row.doc_id]].add(row.shard)
        slots[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shard_of.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_empty_table_repeated_ids_and_clashing_names(spark, no_documents):
    assert assign_shards(no_documents).count() == 0
    rows = spark.createDataFrame([(1, "a", 3), (1, "b", 3), (None, None, 3)], "doc_id int, text string, shard int")
    assert sorted(r["size"] for r in assign_shards(rows, shards=2).collect()) == [8, 9, 9]
