"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized where they are read; only longer ones are cut, into
pieces of the sequence length.  Pieces then meet in large random groups, and
each group is packed online by best fit with a fixed number of open sequences:

* free space indexes a bitset, so the tightest sequence that still fits is one
  shift and one lowest-set-bit away;
* when the limit of open sequences is reached, the fullest one closes first.

Documents that were written in a mix of sources keep its order: they are packed
inside large consecutive ranges of the mix, and sequences are numbered by range.

Only piece lengths travel to the packer.  `assemble_sequences` joins token ids
back to the placements where the sequences themselves are wanted.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_CACHED_WORDS = 200_000
RANGE_BYTES = 1 << 25


class _TokenIds(dict):
    """Ids (little-endian uint32 bytes) of each space-separated word.

    The tokenizer never joins characters across white space, nor letters with
    punctuation, so a text's ids are those of its words in turn, and closing
    marks stand apart from the letters before them.  Latin words go straight
    to the vocabulary's merges; all others pass through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip("!#$%&*,.:;?")
        # Lower case may end in a combining mark, which does join the mark after it.
        if letters != word and letters[-1:].lower()[-1:].isalpha():
            found = self[letters] + self[word[len(letters) :]]
            if len(self) < _CACHED_WORDS // 2:
                self[word] = found
            return found
        if word.isalpha() and max(word) < "\u02b0" and (lower := word.lower()).isalpha():
            if not word.isascii():
                lower = self.as_bytes.pre_tokenize_str(lower)[0][0]
            ids = [token.id for token in self.merges.tokenize(lower)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = np.array(ids, "<u4").tobytes()
        if len(self) < _CACHED_WORDS:
            self[word] = found
        return found


@lru_cache(maxsize=1)
def _token_ids(path: str) -> _TokenIds:
    """One table per worker process, which its later tasks go on using."""
    return _TokenIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Pieces of each text's token ids: doc_id, piece, start, length, ids_crc32 (and ids, little-endian uint32).

    Every document ends with id 0.  A null text counts as empty, so it yields
    one piece that holds id 0 alone.  The file at `tokenizer_path` must be
    readable on the executors; its tokenizer must lower-case, split at white
    space and between letters and marks, and merge bytes (word_bpe_49k.json does).
    A column mix_range of the documents passes to their pieces.
    """
    ranged = "mix_range" in docs.columns

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _token_ids(tokenizer_path)
        for batch in batches:
            rows: list[tuple] = []
            ranges = batch.column(2).to_pylist() if ranged else [None] * batch.num_rows
            for doc_id, text, mix_range in zip(batch.column(0).to_pylist(), batch.column(1), ranges):
                words = (text.as_py() or "").replace("\n", " ").split(" ")
                ids = b"".join(map(known.__getitem__, words)) + bytes(4)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *([part] if with_ids else []), *([mix_range] if ranged else [])))
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids + ", mix_range long" * ranged
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids + [pa.int64()] * ranged
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids + ["mix_range"] * ranged
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *["mix_range"] * ranged).mapInArrow(pieces, schema)


class BestFit:
    """Online best fit over at most `limit` open sequences of `capacity` tokens."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence number, offset) for a piece of 1 to `capacity` tokens."""
        fitting = self.bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
            space, number = self.capacity, self.made
            self.made += 1
        if left := space - length:
            self.by_space[left].append(number)
            self.bits |= 1 << left
            self.open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        number = self.by_space[space].pop()
        self.open -= 1
        if not self.by_space[space]:
            self.bits ^= 1 << space
        return number


def pack_pieces(pieces: DataFrame, capacity: int = 2048, open_sequences: int = 1 << 20) -> DataFrame:
    """The pieces with sequence_id and offset, their place in a packed sequence.

    Sequences hold at most `capacity` tokens and have no gaps.  Other columns
    pass through, but for columns named sequence_id or offset, which are
    replaced.  Lengths must lie between 1 and `capacity`.  Pieces with a column
    mix_range are packed range by range, and sequence_id rises with the range.
    """
    pieces = pieces.drop("sequence_id", "offset")
    at, ranged = pieces.columns.index("length"), "mix_range" in pieces.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        group, packer = TaskContext.get().partitionId(), BestFit(capacity, open_sequences)
        for batch in batches:
            places = []
            for n, mix_range in zip(batch.column(at).to_pylist(), batch.column("mix_range").to_pylist() if ranged else repeat(group)):
                if mix_range != group:
                    group, packer = mix_range, BestFit(capacity, open_sequences)
                number, offset = packer.place(n)
                places.append(((group << 40) + number, offset))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([p[0] for p in places], pa.int64()), pa.array([p[1] for p in places], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    schema = T.StructType(list(pieces.schema)).add("sequence_id", T.LongType()).add("offset", T.LongType())
    # Longest first inside a group: the short pieces that come last fill what the long ones left.
    if ranged:
        grouped = pieces.repartition("mix_range").sortWithinPartitions("mix_range", F.desc("length"))
    else:
        grouped = pieces.repartition(F.xxhash64("doc_id", "piece")).sortWithinPartitions(F.desc("length"))
    return grouped.mapInArrow(pack, schema)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids) from placed pieces with their ids; ids are little-endian uint32."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every document's pieces and their places in packed sequences; see `token_pieces` and `pack_pieces`.

    The tokenizer defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(docs, path, capacity), capacity)


def with_mix_ranges(docs: DataFrame) -> DataFrame:
    """The documents with mix_range, the number of the consecutive range of about RANGE_BYTES in which they were written.

    `docs` must be read from files that Spark wrote in sorted order, as the
    numbers in their names tell the place of each file.
    """
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    placed = docs.select("*", number.alias("_file"))
    files = docs.select(number.alias("_number"), F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_size").alias("size")).distinct()
    before = Window.orderBy("_number").rowsBetween(Window.unboundedPreceding, -1)
    ranges = files.groupBy("_number").agg(F.sum("size").alias("size")).select(
        "_number", F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / RANGE_BYTES).alias("mix_range"))
    return placed.join(F.broadcast(ranges), F.col("_file") == F.col("_number")).select(*docs.columns, "mix_range")
