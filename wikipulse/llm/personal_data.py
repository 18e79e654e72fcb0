"""Personal data in texts: fixed forms, and identifiers found by the contexts they stand in.

Email and IP addresses, card and phone numbers have fixed forms.  Together with
secrets that their own name gives away, they are the seeds of a bootstrapped
extraction: the words before a seed make a pattern, patterns and the strings
they introduce form a graph, and scores pass between both sides for a few
rounds.  Patterns that mostly introduce known identifiers then reveal the
unknown ones that follow them: the table of patterns, of any size, is joined
with the strings that could be identifiers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.sources import storage

KINDS = ("email", "ip", "card", "phone")
LEARNED = "identifier"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs that start where no digit precedes match the same text as plain ones, in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SECRET = re.compile(r"(?i)\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_+/=-]{6,}+)")
# A word after such a name is a secret if it mixes letters with digits, is a long number, or joins three words or more.
_SECRET_VALUE = re.compile(r"(?=[^0-9]*+[0-9])(?:(?=[^A-Za-z]*+[A-Za-z])|.{12})|[A-Za-z]++(?:[_+/=-][A-Za-z]++){2}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+")
_SHORTEST = 6
_CONTEXT = 48


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all fixed forms, by kind and start, in code points."""
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdecimal() for c in m[0]) <= 15]
    return spans


def _pattern(text: str, start: int) -> str:
    """The last two words before a position and the marks that touch it, digits as 0."""
    before = " ".join(text[max(0, start - _CONTEXT) : start].lower().split(" ")[-3:])
    return re.sub(r"[0-9]+", "0", re.sub(r"\s+", " ", before))


def _known(text: str) -> list[tuple[str, int, int]]:
    secrets = [("secret", *m.span(1)) for m in _SECRET.finditer(text) if _SECRET_VALUE.match(m[1])] if "=" in text or ":" in text else []
    return base_spans(text) + secrets


def _candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    spots, k = sorted((s, e) for _, s, e in taken), 0
    for m in _CANDIDATE.finditer(text):
        while k < len(spots) and spots[k][1] <= m.start():
            k += 1
        if m.end() - m.start() >= _SHORTEST and (k == len(spots) or spots[k][0] >= m.end()):
            yield m.span()


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            if text:
                known = _known(text)
                spans = [(s, e, True) for _, s, e in known] + [(s, e, False) for s, e in _candidates(text, known)]
                rows += [(_pattern(text, s), xxhash.xxh3_64_intdigest(text[s:e].encode("utf-8", "replace")) - 2**63, seed) for s, e, seed in spans]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.bool_()))], ["pattern", "instance", "seed"])


def learn_patterns(docs: DataFrame, rounds: int = 3, least: int = 5, confidence: float = 0.8) -> DataFrame:
    """Contexts (pattern) that introduce identifiers, found from the seeds in all texts.

    In each round a pattern scores the mean of its distinct instances, and an
    instance that is no seed the mean of its patterns.  Patterns need `least`
    distinct instances, a letter and a score of `confidence`.  Those that stand
    before seeds only are left out, as they have nothing to reveal in these texts.
    """
    spark, folder = docs.sparkSession, storage.new_folder(docs.sparkSession, "identifier-patterns")
    edges = docs.select(F.col("text").cast("string")).mapInArrow(_edges, "pattern string, instance long, seed boolean")
    edges.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"), F.max(~F.col("seed")).alias("open")).write.parquet(f"{folder}/graph")
    graph = spark.read.parquet(f"{folder}/graph")
    scored = graph.withColumn("score", F.col("seed").cast("double"))
    for step in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.count(F.lit(1)).alias("n"), F.max("open").alias("open"))
        patterns.write.parquet(f"{folder}/patterns-{step}")
        patterns = spark.read.parquet(f"{folder}/patterns-{step}")
        if step + 1 < rounds:
            instances = graph.join(patterns.where(F.col("n") >= least).select("pattern", "trust"), "pattern").groupBy("instance").agg(F.avg("trust").alias("trust"))
            scored = graph.join(instances, "instance", "left").withColumn(
                "score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0))))
    return patterns.where(F.col("open") & F.col("pattern").rlike(r"\p{L}") & (F.col("n") >= least) & (F.col("trust") >= confidence)).select("pattern")


def _open_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, key, text in zip(*(c.to_pylist() for c in batch.columns)):
            if text and _DIGIT.search(text):
                rows += [(doc, key, _pattern(text, s), s, e) for s, e in _candidates(text, _known(text))]
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32()))],
                                         ["_of", "_key", "pattern", "start", "end"])


def _with_learned(docs: DataFrame, patterns: DataFrame | None) -> DataFrame:
    """The documents with _learned, the starts and ends of what follows a learned pattern, as one flat array or null."""
    patterns = learn_patterns(docs) if patterns is None else patterns.select("pattern").distinct()
    # Equal rows have equal spans, so an id and a hash of the text tell enough.
    of, key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.xxhash64(F.col("text").cast("string"))
    spans = docs.select(of.alias("_of"), key.alias("_key"), F.col("text").cast("string")).mapInArrow(_open_spans, "_of long, _key long, pattern string, start int, end int")
    learned = spans.join(patterns, "pattern").groupBy("_of", "_key").agg(
        F.flatten(F.transform(F.array_sort(F.collect_set(F.struct("start", "end"))), lambda s: F.array(s["start"], s["end"]))).alias("_learned"))
    return docs.join(learned, (of == F.col("_of")) & (key == F.col("_key")), "left").select(*[docs[c] for c in docs.columns], "_learned")


def spans_of(text: str, learned: list[int] | None = None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Fixed forms, and the further identifiers: named secrets and the learned spans, given as starts and ends in turn."""
    known = _known(text)
    base = [span for span in known if span[0] in KINDS]
    free = [(s, e) for _, s, e in known[len(base) :] if not any(a < e and s < b for _, a, b in base)]
    learned = [] if learned is None else [int(x) for x in learned]
    return base, [(LEARNED, s, e) for s, e in sorted(free + list(zip(learned[::2], learned[1::2])))]


def _written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_personal_data(docs: DataFrame, patterns: DataFrame | None = None) -> DataFrame:
    """doc_id, counts of the fixed forms, base_sha256 and spans of every document.

    `patterns` (pattern) are learned from the same documents unless given.  A null text is
    empty and has no spans.  Repeated rows are reported one by one.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, written = {k: [] for k in KINDS}, [], []
            for text, learned in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                base, more = spans_of(text or "", learned)
                for kind in KINDS:
                    counts[kind].append(sum(s[0] == kind for s in base))
                digests.append(hashlib.sha256(_written(base).encode()).hexdigest())
                written.append(_written(base + more))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in counts.values()], pa.array(digests, pa.string()), pa.array(written, pa.string())],
                                             ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _with_learned(texts, patterns).mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame, patterns: DataFrame | None = None) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; n_chars follows the new text where it exists."""
    @F.pandas_udf("string")
    def masked(texts, spans):
        def mask(text, learned):
            if not text:
                return text
            base, more = spans_of(text, learned)
            parts, at = [], 0
            for start, end, kind in sorted((s, e, k) for k, s, e in base + more):
                if end > at:
                    parts += [text[at:start], f"[{kind.upper()}]"] if start >= at else []
                    at = end
            return "".join(parts) + text[at:] if parts else text

        return pd.Series([mask(*x) for x in zip(texts, spans)], dtype="object")

    out = _with_learned(docs, patterns).withColumn("text", masked(F.col("text").cast("string"), F.col("_learned")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
