"""Byte-level BPE encoding and decoding of whole texts with the tokenizers library."""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession, functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

# The split pattern published with the rank files; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded pieces that a Python worker remembers before it starts again.
REMEMBERED_PIECES = 250_000


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def tokenizer_definition(rank_file: str) -> str:
    """The tokenizers definition (JSON) of a file of base64 tokens and their ranks.

    A token may come from any pair of tokens that spells it, so every such pair becomes a merge, in order of rank.
    """
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    merges = sorted(
        (rank, ranks[token[:i]], ranks[token[i:]], token[:i], token[i:])
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    )
    characters = byte_characters()
    spell = lambda token: "".join(characters[b] for b in token)
    model = models.BPE(
        vocab={spell(token): rank for token, rank in ranks.items()},
        merges=[(spell(left), spell(right)) for *_, left, right in merges],
        ignore_merges=True,
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer.to_str()


class ByteBpe:
    """Encodes texts to token ids and back. Ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self.definition = definition
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.pieces: dict[str, bytes] = {}
        to_byte = {character: b for b, character in byte_characters().items()}
        vocabulary = json.loads(definition)["model"]["vocab"]
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for spelling, token_id in vocabulary.items():
            self.tokens[token_id] = bytes(to_byte[c] for c in spelling)
        self.lengths = np.array([len(t) for t in self.tokens])

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        return Tokenizer.from_str(self.definition)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text. Every distinct piece is encoded once and remembered."""
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        split = [self.pattern.findall(text) for text in texts]
        new = list(set().union(*split).difference(self.pieces))
        for at in range(0, len(new), 5_000):  # an encoding takes far more memory than its ids
            part = new[at : at + 5_000]
            encoded = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids, counts = np.array(encoded.ids, "<u4").tobytes(), np.bincount(encoded.word_ids, minlength=len(part))
            ends = [0, *(4 * np.cumsum(counts)).tolist()]
            self.pieces.update((piece, ids[ends[i] : ends[i + 1]]) for i, piece in enumerate(part))
        return [b"".join(map(self.pieces.__getitem__, found)) for found in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for. A character split over tokens comes back whole."""
        return b"".join([self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])

    def offsets(self, ids: bytes) -> np.ndarray:
        """Start and end character of each token, as rows. Tokens that share a character both cover it."""
        ends = np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])
        if not len(ends):
            return np.empty((0, 2), np.int64)
        starts_character = (np.frombuffer(self.decode(ids), np.uint8) & 0xC0) != 0x80
        character = np.cumsum(starts_character)  # counted from one, for each byte
        return np.column_stack([character[np.r_[0, ends[:-1]]] - 1, character[ends - 1]])


# The codec of this Python worker, by the digest of its definition: built once, then kept from task to task.
_CODECS: dict[str, ByteBpe] = {}


def _codec(digest: str, definition: Broadcast) -> ByteBpe:
    if digest not in _CODECS:
        _CODECS[digest] = ByteBpe(definition.value)
    return _CODECS[digest]


def _slices(values: pa.Array, limit: int = 1 << 20) -> Iterator[list]:
    """Values as Python lists of about ``limit`` bytes each, so that a worker's memory does not follow batch size."""
    chunk, held = [], 0
    for value in values:
        chunk.append(value.as_py())
        held += len(chunk[-1] or "")
        if held >= limit:
            yield chunk
            chunk, held = [], 0
    yield chunk


class ByteBpeFunctions:
    """Column functions over one vocabulary: ``encode``, ``decode``, ``offsets`` and ``round_trip``.

    Null or empty text encodes to no ids, decodes to no bytes and has no offsets. Texts are never cut.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        text = tokenizer_definition(rank_file)
        digest, definition = hashlib.sha256(text.encode()).hexdigest(), spark.sparkContext.broadcast(text)

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(digest, definition)
            return pa.array([ids for part in _slices(texts) for ids in codec.encode([t or "" for t in part])], pa.binary())

        @F.arrow_udf("binary")
        def decode(packed: pa.Array) -> pa.Array:
            codec = _codec(digest, definition)
            return pa.array([codec.decode(ids.as_py() or b"") for ids in packed], pa.binary())

        @F.arrow_udf("array<struct<start: bigint, end: bigint>>")
        def offsets(packed: pa.Array) -> pa.Array:
            codec = _codec(digest, definition)
            spans = [codec.offsets(ids.as_py() or b"") for ids in packed]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return pa.array([[{"start": s, "end": e} for s, e in found.tolist()] for found in spans], kind)

        @F.arrow_udf("struct<ids: binary, decoded: binary>")
        def round_trip(texts: pa.Array) -> pa.Array:
            codec = _codec(digest, definition)
            ids = [packed for part in _slices(texts) for packed in codec.encode([t or "" for t in part])]
            decoded = pa.array(map(codec.decode, ids), pa.binary())
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

        self._encode, self._decode, self._offsets, self._round_trip = encode, decode, offsets, round_trip

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)

    def offsets(self, ids: Column) -> Column:
        return self._offsets(ids)

    def round_trip(self, text: Column) -> Column:
        """The text's ``ids`` beside the bytes that they are ``decoded`` to, in one pass."""
        return self._round_trip(text)
