import hashlib
import os
import random
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm.bpe import BpeFunctions, MergeQueueBpe, packed
from barflow.llm.queries import definition_file, encode_documents_by_definition


@pytest.fixture(scope="module")
def definition():
    with open(definition_file(), encoding="utf-8") as text:
        return text.read()


@pytest.fixture(scope="module")
def codec(definition):
    return MergeQueueBpe(definition)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def ids_of(encoded):
    return list(struct.unpack(f"<{len(encoded) // 4}I", encoded))


# Made-up texts: white space of all kinds, long runs, spelled-out special tokens, characters newer than some libraries.
TEXTS = [
    "", " ", "\n\n  \t x", "it's  naïve — 12 345 東京 👩‍👩‍👧", "\x00\x1f　 a", "ab" * 60_000, "é" * 50, " " * 999,
    "<|endoftext|>", "a <|endoftext|><|endoftext|>  b", "<|endoftext", "\U000323b0x\U000323b1 1", "new \U00016ea0!\U00016ea1",
]


def test_ids_equal_those_of_the_library(codec, library):
    noise = random.Random(5)
    first = [32, 39, 65, 10, 233, 0x4E00, 0x1F600, 49, 0x323B0]
    texts = TEXTS + ["".join(chr(noise.choice(first) + noise.randrange(3)) for _ in range(80)) for _ in range(300)]
    for text in texts:
        encoded = codec.encode(text)
        assert ids_of(encoded) == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(encoded) == text


def test_any_ids_decode_like_the_library(codec, library):
    noise = random.Random(6)
    for _ in range(500):
        ids = [noise.randrange(50_257) for _ in range(noise.randrange(9))]
        assert codec.decode(packed(ids)) == library.decode(ids, skip_special_tokens=False)


def test_forgotten_pieces_are_encoded_again(definition, library, monkeypatch):
    monkeypatch.setattr("barflow.llm.bpe.REMEMBERED_PIECES", 3)
    small = MergeQueueBpe(definition)
    for text in ["one two three four five", "two two one", "six seven one"]:
        assert ids_of(small.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_columns_handle_null_empty_and_clashing_names(spark, definition):
    bpe = BpeFunctions(spark, definition)
    rows = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "hé", None)], "ids int, text string, decoded string")
    out = rows.withColumn("encoded", bpe.encode(F.col("text"))).withColumn("back", bpe.decode(F.col("encoded")))
    assert sorted((r.ids, r.back, len(r.encoded) > 0) for r in out.collect()) == [(1, "", False), (2, "", False), (2, "hé", True)]
    assert out.limit(0).count() == 0


def test_documents_have_the_digests_of_the_library(spark, data_dir, library):
    folder = os.path.join(data_dir, "odd")
    rows = encode_documents_by_definition(spark, folder)
    assert dict(rows.dtypes) == {"doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        expected.append((row.doc_id, len(ids), sha(packed(ids)), sha((row.text or "").encode())))
    assert sorted(map(tuple, rows.collect())) == sorted(expected)
