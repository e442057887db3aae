import hashlib
import os
import re
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from barflow.llm.exact_dedup import EXACT_COPIES_SQL, group_copies
from barflow.llm.queries import deduplicate_documents


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", "", text or "")].append((-len(text or ""), doc_id))
    return {
        doc_id: (min(members)[1], len(members), hashlib.sha256(content.encode()).hexdigest())
        for content, members in groups.items()
        for _, doc_id in members
    }


def test_same_groups_as_by_comparing_texts(documents, odd_documents):
    rows = group_copies(documents).collect()
    assert len(rows) == len(odd_documents)
    assert {r.doc_id: (r.keep_id, r.group_size, r.digest) for r in rows} == expected(odd_documents)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_equal_digests_do_not_merge_different_texts(documents, odd_documents):
    """With one character as the digest, most groups collide and are salted."""
    rows = group_copies(documents, salts=3, digest=lambda text: F.substring(F.sha2(text, 256), 1, 1)).collect()
    found = {r.doc_id: (r.keep_id, r.group_size) for r in rows}
    assert found == {doc_id: answer[:2] for doc_id, answer in expected(odd_documents).items()}


def test_many_copies_are_listed_in_several_rows(spark):
    """Made-up documents: half of them hold one text. With few salts and short lists the answer is the same."""
    table = spark.range(4_000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'the same', concat('own ', id)) AS text")
    rows = group_copies(table, salts=1, most_members=100).groupBy("group_size", "keep_id").count().filter("group_size > 1").collect()
    assert [tuple(r) for r in rows] == [(2_000, 0, 2_000)]


def test_repeated_ids_empty_tables_and_extra_columns(spark, no_documents):
    twice = spark.createDataFrame([(1, "a", 5), (1, "a", 6), (2, "b", 7)], "doc_id long, text string, digest int")
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in group_copies(twice).collect()) == [
        (1, 1, 2, True), (1, 1, 2, True), (2, 2, 1, True)
    ]
    assert group_copies(no_documents).count() == 0


def test_stored_documents_match_the_statement(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    with duckdb.connect() as database:
        database.sql(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        expected_rows = database.sql(EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, deduplicate_documents(spark, folder).collect())) == sorted(expected_rows)
