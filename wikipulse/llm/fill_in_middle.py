"""Fill-in-middle texts: a document's middle moves behind its suffix, so that a model learns to fill gaps.

Documents are cut between tokens, which are words with the white space before
them.  To count and find tokens, each text is divided into chunks where a
rolling hash of its bytes says so.  Passages that documents share then give
equal chunks, whose summaries are computed once and kept under the chunk's
content: its code points, its word ends, and whether a word crosses its
borders.  Adding up summaries gives a text's number of tokens and the chunk in
which a cut lies, and only that chunk is searched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
CHANGED_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80
_SPACE = b" \t\n\x0b\x0c\r"
_WORD = re.compile(rb"[^ \t-\r]+")
_MARK = re.compile(b"<[PSM]>")
_CHUNK_BITS = 9  # chunks have 512 bytes on average
_CACHED_CHUNKS, _LONGEST_CACHED = 100_000, 4096
# A fixed number for each byte, multiples of the golden ratio's fraction.
_BYTE_VALUES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the content-defined chunks of a UTF-8 text end; the last one ends with the text.

    A chunk ends where the hash of the 32 bytes up to there begins with
    _CHUNK_BITS zeros, and never inside a character.
    """
    raw = np.frombuffer(data, np.uint8)
    rolling = _BYTE_VALUES[raw]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    marked = rolling >> np.uint32(32 - _CHUNK_BITS) == 0
    # In a run of one byte the hash stays the same; only its first mark counts.
    marked[1:] &= ~marked[:-1]
    marked[:-1] &= raw[1:] & 0xC0 != 0x80
    ends = (np.flatnonzero(marked) + 1).tolist()
    return ends if ends and ends[-1] == len(data) else [*ends, len(data)]


class ChunkSummaries(dict):
    """By content of a chunk: code points, word ends followed by white space, and whether a word touches its start and end."""

    def __missing__(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        closes = chunk[-1] not in _SPACE
        found = len(chunk.decode()), len(chunk.split()) - closes, chunk[0] not in _SPACE, closes
        if len(chunk) <= _LONGEST_CACHED:
            if len(self) >= _CACHED_CHUNKS:
                self.clear()
            self[chunk] = found
        return found


class TokenPlaces:
    """The number of tokens of a UTF-8 text, and where each one ends."""

    def __init__(self, data: bytes, summaries: ChunkSummaries):
        self.data, self.chunks = data, []  # (start, code points before, word ends before, whether a word ends at the start)
        start = chars = ends = 0
        word_open = False
        for end in chunk_ends(data) if data else []:
            length, inside, opens, closes = summaries[data[start:end]]
            at_start = word_open and not opens
            self.chunks.append((start, chars, ends, at_start))
            start, chars, ends, word_open = end, chars + length, ends + at_start + inside, closes
        self.n_chars = chars
        self.n = ends + bool(data)  # the last token ends with the text, in a word or in white space

    def end_of(self, number: int) -> tuple[int, int]:
        """Bytes and code points up to the end of token `number`, counted from 1; 0 gives the start of the text."""
        if number == 0:
            return 0, 0
        if number == self.n:
            return len(self.data), self.n_chars
        low, high = 0, len(self.chunks)
        while high - low > 1:  # the last chunk before which fewer than `number` words have ended
            middle = (low + high) // 2
            low, high = (middle, high) if self.chunks[middle][2] < number else (low, middle)
        start, chars, ends, at_start = self.chunks[low]
        wanted = number - ends - at_start
        if wanted == 0:
            return start, chars
        end = next(islice(_WORD.finditer(self.data, start), wanted - 1, None)).end()
        return end, chars + len(self.data[start:end].decode())


def _transformed(doc_id: int | None, data: bytes, summaries: ChunkSummaries) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text."""
    places = TokenPlaces(data, summaries)
    digest = hashlib.sha256(f"{SEED}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, change, order = (int.from_bytes(digest[at : at + 4]) for at in (0, 4, 8, 12))
    if not data or change % 100 >= CHANGED_PERCENT or _MARK.search(data):
        return places.n, "plain", None, None, data
    (a, a_chars), (b, b_chars) = map(places.end_of, sorted((first % (places.n + 1), second % (places.n + 1))))
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return places.n, form, a_chars, b_chars - a_chars, b"".join(p.encode() if isinstance(p, str) else p for p in parts)


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every document.

    n counts the tokens of the text.  Half of the documents change, chosen by
    doc_id like the two cuts: form is spm (suffix, prefix, middle) for four
    fifths of them and psm (prefix, suffix, middle) for the others.  A text that
    is empty, null (which counts as empty) or holds a mark stays plain, and its
    prefix_chars and middle_chars are null.  Rows without a doc_id are cut alike.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = ChunkSummaries()
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in batches:
            rows = [(doc_id, *_transformed(doc_id, text.as_py() or b"", summaries)) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, kinds)], names)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    changed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(transform, schema)
    return changed.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The original text of an output of `fill_in_middle`."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
