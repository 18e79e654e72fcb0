"""Byte-level BPE: texts to token ids and back, by a file of ranked byte strings.

A text is split into pre-tokens (words with the space before them, numbers,
marks, white space).  Most of them are tokens themselves, and a minimal perfect
hash over the vocabulary finds those, whole arrays at a time.  The others are
merged from single bytes: a heap holds the pairs of neighbours by rank, and the
bytes are linked, so that each merge costs only its own place.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern that belongs to the vocabulary files.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_WINDOW = 1 << 18
_CACHED_WORDS, _LONGEST_CACHED = 400_000, 64
_SPREAD, _STIR = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def pre_tokens(text: str, window: int = _WINDOW) -> Iterator[list[str]]:
    """The matches of PATTERN in turn, in lists of bounded length.

    A long text is matched window by window.  The last two matches of a window
    may depend on what follows ("'v" of "'ve" are two), so the next one starts with them.
    """
    at, size = 0, window
    while at + size < len(text):
        found = PATTERN.findall(text, at, at + size)
        if len(found) > 2:
            at += size - len(found.pop()) - len(found.pop())
            size = window
            yield found
        else:
            size *= 2
    yield PATTERN.findall(text, at)


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 to len(keys) - 1 without gaps; see `slots`.

    Keys are dealt into as many buckets as there are keys.  A bucket stores the
    seed that sends its keys to free slots; one with a single key stores the
    slot itself, as a negative number.
    """

    def __init__(self, keys: list[int]):
        n = self.size = len(keys)
        buckets: dict[int, list[int]] = {}
        for key in keys:
            buckets.setdefault(key % n, []).append(key)
        self.seeds, free = np.zeros(n, np.int64), [True] * n
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                break
            seed = 0
            while len(places := {self._place(key, seed) for key in members}) < len(members) or not all(free[p] for p in places):
                seed += 1
            self.seeds[bucket] = seed
            for p in places:
                free[p] = False
        left = (p for p in range(n) if free[p])
        for bucket, members in buckets.items():
            if len(members) == 1:
                self.seeds[bucket] = -1 - next(left)

    def _place(self, key: int, seed: int) -> int:
        return ((key ^ seed * _SPREAD & 0xFFFFFFFFFFFFFFFF) * _STIR % 2**64 >> 32) % self.size

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key outside the set gets the slot of some other."""
        seeds = self.seeds[keys % np.uint64(self.size)]
        placed = (keys ^ seeds.astype(np.uint64) * np.uint64(_SPREAD)) * np.uint64(_STIR) >> np.uint64(32)
        return np.where(seeds < 0, -1 - seeds, (placed % np.uint64(self.size)).astype(np.int64))


def merged_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids that remain when the pair of lowest rank, the leftmost of equals, is merged until none is left."""
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # 0 in `after`: merged into the one before
    pairs = [(rank, at, at + 2) for at in range(n - 1) if (rank := ranks.get(piece[at : at + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = after[start]
        if not middle or middle == n or after[middle] != end:
            continue  # one of the two has been merged with another
        after[start], after[middle] = end, 0
        if end < n:
            before[end] = start
            if (rank := ranks.get(piece[start : after[end]])) is not None:
                heapq.heappush(pairs, (rank, start, after[end]))
        if start and (rank := ranks.get(piece[before[start] : end])) is not None:
            heapq.heappush(pairs, (rank, before[start], end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class MergedPieces(dict):
    """Ids of pre-tokens outside the vocabulary, as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = merged_bytes(piece.encode(), self.ranks)
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < _CACHED_WORDS and len(piece) <= _LONGEST_CACHED:
            self[piece] = found  # frequent words come early
        return found


class Vocabulary:
    """Encodes and decodes by a file with one token (base64) and its rank, which is its id, on each line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        keys = {xxhash.xxh3_64_intdigest(token): token for token in self.ranks}
        if len(keys) < len(self.ranks):
            raise ValueError("two tokens have the same 64-bit hash")
        self.hash = PerfectHash(list(keys))
        slots = self.hash.slots(np.fromiter(keys, np.uint64, len(keys)))
        self.texts, self.ids = np.empty(len(keys), object), np.empty(len(keys), "<u4")
        self.ids[slots] = [self.ranks[token] for token in keys.values()]
        for slot, token in zip(slots.tolist(), keys.values()):
            self.texts[slot] = token.decode(errors="replace")  # broken characters never occur in a text
        self.merged = MergedPieces(self.ranks)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, little-endian unsigned 32-bit."""
        parts = []
        for pieces in pre_tokens(text):
            n = len(pieces)
            slots = self.hash.slots(np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, n))
            ids, known = self.ids[slots], np.empty(n, object)
            known[:] = pieces
            missing = self.texts[slots] != known
            if missing.any():
                merged = list(map(self.merged.__getitem__, known[missing]))
                lengths = np.ones(n, np.int64)
                lengths[missing] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
                ids, missing = np.repeat(ids, lengths), np.repeat(missing, lengths)
                ids[missing] = np.frombuffer(b"".join(merged), "<u4")
            parts.append(ids)
        return np.concatenate(parts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per worker process, which its later tasks go on using."""
    return Vocabulary(path)


def encoded_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids): the token ids of every text as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  The file at `ranks_path` must
    be readable on the executors.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(ranks_path)
        for batch in batches:
            ids = [known.encode(text.as_py() or "").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                                             ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decoded_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The same rows with `decoded`, the UTF-8 bytes that `ids` stand for, in place of `ids`."""
    columns = [c for c in encoded.columns if c not in ("ids", "decoded")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(ranks_path)
        for batch in batches:
            texts = pa.array([None if ids is None else known.decode(ids) for ids in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), texts], [*columns, "decoded"])

    schema = T.StructType([encoded.schema[c] for c in columns]).add("decoded", T.BinaryType())
    return encoded.select(*columns, "ids").mapInArrow(decode, schema)
