"""Byte-pair encoding and decoding of whole texts, merge by merge, as a tokenizer definition (JSON) prescribes.

Each piece of a text is a doubly linked list of symbols. A priority queue holds the rank of every pair of neighbours that
can merge; the lowest rank goes first, the leftmost of equal ones. A merge changes the pairs around it, so entries that no
longer fit their symbols are skipped. The work for a piece grows with n log n, also for one of a million characters.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import struct
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession, functions as F
from tokenizers import pre_tokenizers

from barflow.llm.byte_bpe import SPLIT_PATTERN, byte_characters

# Encoded pieces that a Python worker remembers before it starts again.
REMEMBERED_PIECES = 250_000
# A queue entry is a rank and a position in one number; no text has more symbols than this many bits can count.
POSITION_BITS = 40


# Marks a symbol that has merged into the one before it.
GONE = -1


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Pieces(dict):
    """The ids of pieces, each encoded when it is first asked for.

    None stands for a piece with a character that libraries class differently, because it is newer than some of them.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes | None:
        unsure = not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in piece)
        ids = self[piece] = None if unsure else self.encode(piece)
        return ids


class MergeQueueBpe:
    """Encodes texts to packed ids and back by one definition: byte-level BPE, with added tokens found in the text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary = parts["model"]["vocab"]
        added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.added = added
        self.find_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.find_pieces = regex.compile(SPLIT_PATTERN).findall
        self.spellings = [""] * (max([*vocabulary.values(), *added.values()]) + 1)
        characters = byte_characters()
        for spelling, token_id in vocabulary.items():
            self.spellings[token_id] = spelling
        for content, token_id in added.items():
            self.spellings[token_id] = "".join(characters[b] for b in content.encode())
        self.symbol = [vocabulary[characters[b]] for b in range(256)]
        self.to_byte = np.zeros(1 + max(map(ord, characters.values())), np.uint8)
        for b, character in characters.items():
            self.to_byte[ord(character)] = b
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in parts["model"]["merges"]]
        # The rank of a pair of symbols by its first, then its second. The last dictionary is that of GONE: it merges with nothing.
        self.rank: list[dict[int, int]] = [{} for _ in range(len(self.spellings) + 1)]
        for rank, (left, right) in enumerate(pairs):
            self.rank[vocabulary[left]][vocabulary[right]] = rank
        self.merged = [vocabulary[left + right] for left, right in pairs]
        self.pieces = Pieces(self.merge)

    def merge(self, piece: str) -> bytes:
        """The packed ids of one piece."""
        symbol, ranks, merged = self.symbol, self.rank, self.merged
        ids = [symbol[b] for b in piece.encode()]
        queue, mates = [], ranks[GONE]
        for at, right in enumerate(ids, -1):
            if right in mates:
                queue.append(mates[right] << POSITION_BITS | at)
            mates = ranks[right]
        heapq.heapify(queue)
        end = len(ids)
        following, before = list(range(1, end + 1)), list(range(-1, end - 1))
        pop, push, position = heapq.heappop, heapq.heappush, (1 << POSITION_BITS) - 1
        while queue:
            entry = pop(queue)
            at, rank = entry & position, entry >> POSITION_BITS
            right = following[at]
            if right == end or ranks[ids[at]].get(ids[right]) != rank:
                continue  # one of the two symbols has merged with another since
            new = ids[at] = merged[rank]
            ids[right] = GONE
            after = following[at] = following[right]
            if after != end:
                before[after] = at
                if ids[after] in ranks[new]:
                    push(queue, ranks[new][ids[after]] << POSITION_BITS | at)
            left = before[at]
            if left >= 0 and new in ranks[ids[left]]:
                push(queue, ranks[ids[left]][new] << POSITION_BITS | left)
        return packed([i for i in ids if i != GONE])

    @functools.cached_property
    def library_split(self) -> pre_tokenizers.ByteLevel:
        return pre_tokenizers.ByteLevel(add_prefix_space=False)

    def _encode_plain(self, text: str) -> bytes:
        """The packed ids of a text without added tokens.

        Characters of the newest Unicode versions are letters to one library and unassigned to another. Texts that hold
        any are split by the tokenizers library, so that the pieces are its own.
        """
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        ids = list(map(self.pieces.__getitem__, self.find_pieces(text)))
        if None in ids:
            ids = [self.merge(text[begin:end]) for _, (begin, end) in self.library_split.pre_tokenize_str(text)]
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """The packed ids of a text. The spelling of an added token, wherever it stands, becomes that token."""
        if not any(token in text for token in self.added):
            return self._encode_plain(text)
        parts = self.find_added.split(text)
        return b"".join(packed([self.added[part]]) if part in self.added else self._encode_plain(part) for part in parts)

    def decode(self, ids: bytes) -> str:
        """The text that packed ids stand for: their vocabulary strings in a row, read as bytes.

        Bytes that make no character become U+FFFD.
        """
        spelled = "".join(map(self.spellings.__getitem__, memoryview(ids).cast("I")))
        return self.to_byte[np.frombuffer(spelled.encode("utf-16-le"), "<u2")].tobytes().decode("utf-8", errors="replace")


# The codec of this Python worker, by the digest of its definition: built once, then kept from task to task.
_CODECS: dict[str, MergeQueueBpe] = {}


def _codec(digest: str, definition: Broadcast) -> MergeQueueBpe:
    if digest not in _CODECS:
        _CODECS[digest] = MergeQueueBpe(definition.value)
    return _CODECS[digest]


class BpeFunctions:
    """Column functions over one definition: ``encode``, ``decode`` and ``round_trip``. Ids are packed, four bytes each.

    Null or empty text encodes to no ids, and no ids decode to an empty text. Texts are never cut.
    """

    def __init__(self, spark: SparkSession, definition: str):
        digest, shared = hashlib.sha256(definition.encode()).hexdigest(), spark.sparkContext.broadcast(definition)

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(digest, shared)
            return pa.array([codec.encode(text.as_py() or "") for text in texts], pa.binary())

        @F.arrow_udf("string")
        def decode(encoded: pa.Array) -> pa.Array:
            codec = _codec(digest, shared)
            return pa.array([codec.decode(ids.as_py() or b"") for ids in encoded], pa.string())

        @F.arrow_udf("struct<ids: binary, decoded: string>")
        def round_trip(texts: pa.Array) -> pa.Array:
            codec, ids, decoded = _codec(digest, shared), [], []
            for text in texts:
                found = codec.encode(text.as_py() or "")
                ids.append(found)
                decoded.append(codec.decode(found))
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """The text's ``ids`` beside the text that they are ``decoded`` to, in one pass."""
        return self._round_trip(text)
