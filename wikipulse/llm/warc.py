"""Web archives (WARC 1.1) in Zstandard form with one frame for each record.

An archive starts with a skippable frame that carries the dictionary its
records are compressed with.  The reader loads it, decodes frame by frame with
bounded memory, and checks each record's version line, required headers,
lengths and payload digest.

Archives are written by tasks straight into a folder that all machines share.
Each file gets a fresh name, and a table of the finished files decides which
ones count, so a task that runs twice leaves no second copy in the results.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.sources import storage

_MAGIC = 0x184D2A5D
_CHUNK = 1 << 16
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
_REQUIRED = ("warc-record-id", "warc-type", "warc-date", "content-length")
LEAST_REVISIT = 100
ARCHIVE_BYTES = 256 << 20
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


class ArchiveError(ValueError):
    """An archive that breaks the format."""


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path)


def dictionary_frame(dictionary: bytes) -> bytes:
    """The skippable frame that opens an archive."""
    return struct.pack("<II", _MAGIC, len(dictionary)) + dictionary


def record(kind: str, page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record.  A revisit keeps the response's HTTP header, whose Content-Length tells the payload's size, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    headers = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
               ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if kind == "revisit":
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    headers.append(("Content-Length", str(len(block))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def _frames(source) -> Iterator[bytes]:
    """Each record frame's content, after loading the dictionary from the leading skippable frame if there is one."""
    data = source.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == _MAGIC:
        length = struct.unpack("<I", data[4:])[0]
        found = source.read(length)
        if len(found) != length:
            raise ArchiveError("the dictionary frame is cut off")
        if found.startswith(_ZSTD_MAGIC):
            found = zstandard.ZstdDecompressor().decompressobj().decompress(found)
        dictionary, data = zstandard.ZstdCompressionDict(found), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while True:
        data = data or source.read(_CHUNK)
        if not data:
            return
        frame, parts = decompressor.decompressobj(), []
        while True:
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError as error:
                raise ArchiveError(f"a frame can't be decoded: {error}") from None
            if frame.eof:
                data = frame.unused_data
                break
            data = source.read(_CHUNK)
            if not data:
                raise ArchiveError("the last frame is cut off")
        yield b"".join(parts)


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (lower-case names) and block of a frame that must hold exactly one record."""
    head, mark, rest = content.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not mark or lines[0] not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("a record doesn't start with a version line and headers")
    headers = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ArchiveError(f"not a header: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    if missing := [name for name in _REQUIRED if name not in headers]:
        raise ArchiveError(f"headers are missing: {', '.join(missing)}")
    if not headers["content-length"].isdecimal():
        raise ArchiveError("Content-Length is not a number")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"Content-Length is {length}, but the frame holds {len(rest) - 4} bytes")
    return headers, rest[:length]


def _row(headers: dict[str, str], block: bytes) -> tuple:
    number = lambda name: int(d) if (d := headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    http, mark, payload = block.partition(b"\r\n\r\n")
    lengths = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    if not mark or not lengths:
        raise ArchiveError("a block has no HTTP header with a Content-Length")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    if headers["warc-type"] == "response" and (len(payload) != int(lengths[0]) or hashlib.sha256(payload).hexdigest() != digest):
        raise ArchiveError(f"the payload of {headers['warc-record-id']} doesn't match its length and digest")
    return number("warc-record-id"), int(lengths[0]), digest, headers["warc-type"], number("warc-refers-to"), headers.get("warc-target-uri")


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of all archives in column `path`, in the columns of RECORDS (and payload, null for revisits).

    A damaged archive fails the job with an ArchiveError.
    """
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()] + [pa.binary()] * with_payload
    names = [c.split(" ")[0] for c in RECORDS.split(", ")] + ["payload"] * with_payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, at = _open(path)
            with system.open_input_stream(at, compression=None) as source:
                rows, held = [], 0
                for content in _frames(source):
                    headers, block = parse_record(content)
                    row = _row(headers, block)
                    if with_payload:
                        row += (block.partition(b"\r\n\r\n")[2] if row[3] == "response" else None,)
                        held += len(block)
                    rows.append(row)
                    if len(rows) >= 5000 or held >= 1 << 25:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return archives.select("path").repartition("path").mapInArrow(read, RECORDS + ", payload binary" * with_payload)


def train_dictionary(pages: DataFrame, samples: int = 500, sample_chars: int = 8192, size: int = 1 << 16) -> bytes:
    """A compression dictionary from the start of at most `samples` pages; empty if they hold too little."""
    texts = [r[0].encode() for r in pages.where("length(html) >= 64").select(F.left("html", F.lit(sample_chars))).limit(samples).collect()]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, texts)) // 8), texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _records(pages: DataFrame) -> DataFrame:
    """Pages with digest, record type and, for revisits, the page that holds the same payload."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    first = rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy(F.col("digest").alias("same")).agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return rows.join(first, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", F.when(~revisit, F.col("payload")).alias("payload"), F.octet_length("payload").alias("size"), "digest",
        F.when(revisit, F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page into archives under `folder`; returns the finished files (path, records, bytes).

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest page_id is a response and the others revisit it.  Null html is an
    empty payload, a null page_id gives a record without a number, and repeated
    rows give repeated records.
    """
    dictionary = train_dictionary(pages)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        trained = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=3, **trained)
        done, sink = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if sink is None:
                    name, count, size = f"part-{uuid.uuid4().hex}.warc.zst", 0, 0
                    sink = system.open_output_stream(f"{root}/{name}", compression=None)
                    if dictionary:
                        sink.write(dictionary_frame(dictionary))
                kind = "response" if row["refers_to"] is None else "revisit"
                payload = row["payload"] if row["payload"] is not None else bytes(row["size"])
                frame = compressor.compress(record(kind, row["page_id"], row["url"], payload, row["digest"], row["refers_to"], date))
                sink.write(frame)
                count, size = count + 1, size + len(frame)
                if size >= ARCHIVE_BYTES:
                    sink.close()
                    done.append((f"{folder}/{name}", count, size))
                    sink = None
        if sink is not None:
            sink.close()
            done.append((f"{folder}/{name}", count, size))
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
                                         ["path", "records", "bytes"])

    _records(pages).mapInArrow(write, "path string, records long, bytes long").write.parquet(f"{folder}/finished")
    return pages.sparkSession.read.parquet(f"{folder}/finished")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new shared folder and read every record back, in the columns of RECORDS."""
    return read_archives(write_archives(pages, storage.new_folder(pages.sparkSession, "archives")))
