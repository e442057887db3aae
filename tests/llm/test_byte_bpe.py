import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from barflow.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, ByteBpeFunctions, tokenizer_definition
from barflow.llm.queries import encode_documents, rank_file


@pytest.fixture(scope="module")
def rank_encoder():
    with open(rank_file(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(tokenizer_definition(rank_file()))


TEXTS = ["", " ", "\n\n  \t x", "it's  naïve — 12 345 東京 👩‍👩‍👧", "<|endoftext|>", "\x00\x1f 　a", "ab" * 30_000, "é" * 50]


def test_ids_equal_those_of_the_rank_encoder(codec, rank_encoder):
    noise = random.Random(5)
    texts = TEXTS + ["".join(chr(noise.choice([32, 39, 65, 10, 233, 0x4E00, 0x1F600, 49]) + noise.randrange(3)) for _ in range(80)) for _ in range(200)]
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == rank_encoder.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_pieces_of_a_large_vocabulary_stay_remembered(rank_encoder):
    codec = ByteBpe(tokenizer_definition(rank_file()))
    numbers = " ".join(map(str, range(100_000)))
    (ids,) = codec.encode([numbers])
    assert np.frombuffer(ids, "<u4").tolist() == rank_encoder.encode_ordinary(numbers)
    codec.encode(["x"])
    assert " 99999" in codec.pieces


def test_offsets_cover_each_token_with_its_characters(codec):
    text = "naïve 👩‍👧 x"
    (ids,) = codec.encode([text])
    spans = codec.offsets(ids)
    assert spans[0, 0] == 0 and spans[-1, 1] == len(text)
    for token_id, (start, end) in zip(np.frombuffer(ids, "<u4"), spans):
        assert codec.tokens[token_id] in text[start:end].encode()
    assert codec.offsets(b"").shape == (0, 2)


def test_columns_handle_null_empty_and_clashing_names(spark):
    bpe = ByteBpeFunctions(spark, rank_file())
    rows = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "hé", None)], "ids int, text string, decoded string")
    out = rows.withColumn("packed", bpe.encode(F.col("text"))).withColumn("bytes", bpe.decode(F.col("packed"))).withColumn("spans", bpe.offsets(F.col("packed")))
    assert sorted((r.ids, bytes(r.bytes).decode(), len(r.spans) > 0) for r in out.collect()) == [(1, "", False), (2, "", False), (2, "hé", True)]
    assert out.limit(0).count() == 0


def test_documents_come_back_unchanged(spark, data_dir, rank_encoder):
    folder = os.path.join(data_dir, "odd")
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("expected"), "text")
    rows = encode_documents(spark, folder).join(texts, "doc_id").collect()
    assert len(rows) == texts.count()
    assert all(r.decoded_sha256 == r.expected and r.n_tokens == len(rank_encoder.encode_ordinary(r.text or "")) for r in rows)
