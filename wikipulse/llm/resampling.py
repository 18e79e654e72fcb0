"""Choosing the documents that resemble a target: importance resampling over hashed word features.

Words and short runs of words are hashed into buckets.  The logarithm of how
much more often the target texts use a bucket than the documents do is its gain;
the gains are one array, and a document's weight is the sum over its features.
Seeded Gumbel noise on the weights turns "take the highest" into a random draw
in proportion to them.

A quantile sketch of the scores gives a bracket in which the last drawn score
should lie.  Exact counts on both sides prove it or lead to a wider bracket, and
only the documents inside it are sorted to find the cut.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.sources import storage

BUCKETS = 10_000
SEED = 2024
LEAST_WORDS = 20
_ACCURACY = 10_000
_CACHED_WORDS = 200_000
# Digits, a-z and all bytes of other characters stay; A-Z turns into a-z, and the rest separates words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class FeatureBuckets(dict):
    """The bucket of each feature (UTF-8 bytes), kept while the table is small."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.buckets
        if len(self) < _CACHED_WORDS:
            self[feature] = bucket
        return bucket


def features(text: bytes | None, known: FeatureBuckets, longest: int) -> tuple[int, np.ndarray]:
    """Number of words of a text (null: none), and the buckets of its runs of 1 to `longest` words, repeats included."""
    words = (text or b"").translate(_WORD_BYTES).split()
    runs = words if longest == 1 else [b" ".join(words[at : at + n]) for n in range(1, longest + 1) for at in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(known.__getitem__, runs), np.int64, len(runs))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one number a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = FeatureBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(features(text.as_py(), known, longest)[1], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string").cast("binary")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row.bucket] = row.n
    return totals


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """1,000 times the logarithm of each bucket's share in the target over that in the source, both smoothed by one."""
    t, s, n = target.sum(), source.sum(), len(source)
    return np.array([math.floor(1000 * math.log(float(a + 1) * float(s + n) / (float(b + 1) * float(t + n)))) for a, b in zip(target.tolist(), source.tolist())], np.int64)


def scored_documents(docs: DataFrame, bucket_gains: np.ndarray, longest: int = 1) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document; score adds Gumbel noise that doc_id decides.

    A null or blank text has no features and weight 0.
    """
    buckets = len(bucket_gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FeatureBuckets(buckets)
        for batch in batches:
            found = [features(text.as_py(), known, longest) for text in batch.column(1)]
            columns = [[n for n, _ in found], [len(f) for _, f in found], [int(bucket_gains[f].sum()) for _, f in found]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]], ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(uniform))))


def with_rank(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Adds `rank`, 1 for the first row in `order`; ranges of rows are numbered apart and start where those before them end."""
    dealt = storage.checkpointed(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(F.col("_range").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.withColumn("rank", within).join(F.broadcast(starts), F.col("_range") == F.col("_of")).withColumn(
        "rank", F.col("rank") + F.col("_start")).drop("_range", "_of", "_start")


def last_drawn(scored: DataFrame, percent: int) -> tuple[int, int, int | None] | None:
    """(number drawn, score and doc_id of the last one) when `percent` of the rows are drawn by score; None for none.

    Higher scores come first, then smaller ids, then rows without an id.
    """
    share, score = percent / 100, F.col("score")
    margins = [2.0 / _ACCURACY * 16**k for k in range(4)]
    points = [p for m in margins for p in (max(0.0, 1 - share - m), min(1.0, 1 - share + m))]
    n, sketched, least, most = scored.agg(F.count(F.lit(1)), F.percentile_approx(score, points, _ACCURACY), F.min(score), F.max(score)).first()
    drawn = n * percent // 100
    if not drawn:
        return None
    brackets = [*zip(sketched[::2], sketched[1::2]), (least, most)]
    outside = scored.agg(*[f for low, high in brackets for f in (F.count_if(score > high), F.count_if(score >= low))]).first()
    low, high, above = next((*b, above) for b, above, reached in zip(brackets, outside[::2], outside[1::2]) if above < drawn <= reached)
    inside = with_rank(scored.where(score.between(low, high)).select("score", "doc_id"), [F.desc("score"), F.asc_nulls_last("doc_id")])
    last = inside.where(F.col("rank") == drawn - above).first()
    return drawn, last.score, last.doc_id


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, buckets: int = BUCKETS, longest: int = 1, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; rank is null for those that are not drawn.

    `target` holds the texts to resemble.  Of the documents with at least
    `least_words` words, `percent` are drawn (rounded down), ranked from 1 by
    score, ties by doc_id with missing ids last.  Rows that repeat an id are
    documents of their own, in any order among themselves.
    """
    bucket_gains = gains(bucket_counts(target, buckets, longest), bucket_counts(docs, buckets, longest))
    scored = storage.checkpointed(scored_documents(docs, bucket_gains, longest))
    columns, none = ["doc_id", "n_features", "weight", "score"], F.lit(None).cast("long").alias("rank")
    fit = F.col("n_words") >= least_words
    cut = last_drawn(scored.where(fit), percent)
    if cut is None:
        return scored.select(*columns, none)
    drawn, score, doc_id = cut
    first_ids = F.lit(True) if doc_id is None else F.coalesce(F.col("doc_id") <= doc_id, F.lit(False))
    taken = fit & ((F.col("score") > score) | ((F.col("score") == score) & first_ids))
    ranked = with_rank(scored.where(taken).select(*columns), [F.desc("score"), F.asc_nulls_last("doc_id")])
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank").cast("long"))).unionByName(scored.where(~taken).select(*columns, none))
