"""Text quality by the perplexity of a word n-gram model trained on trusted text.

The model is an interpolated, modified Kneser-Ney trigram model of words for
each language.  It is never held in one place: n-grams are counted, discounted
and joined with their contexts and shorter n-grams as tables, and documents are
scored by joining their own distinct n-grams with the model.

What a word costs after the two before it is a sum of what is known about the
n-grams that end there: each seen n-gram changes the estimate of the shorter
ones, and each seen context leaves a share of its probability to them.  So the
model is one table of weights, unseen n-grams weigh nothing, and the logarithm
of a document's probability is the sum over its n-grams.

A word that repeats the one before it is written as a mark that training never
shows, which makes stuttering text as surprising as symbol soup.  A document is
accepted when its perplexity stays below a margin over a high quantile of
trusted documents in its language that the model was not trained on.

Insults hide in ordinary prose, which word order does not tell.  So words that the
labelled toxic documents use far more often than the others count as evidence,
and a document with enough of it is not accepted either.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.sources import storage

WORDS = ["w1", "w2", "w3"]
ORDER = len(WORDS)
# No word of a text equals these marks: two hold a space, and the third is taken out of texts.
_START, _END, _REPEAT = "start ", "end ", "\x01"
_HELD_WORDS = 1 << 19
_HELD_GRAMS = 1 << 19
# A shard has the weights of about so many bigrams, with those of the trigrams behind them, and meets the n-grams of so many bytes
# of text in all: one task holds both of them at once.
_SHARD_GRAMS, _SHARD_BYTES = 1 << 18, 1 << 24
# What is larger than the texts is worked out in so many parts, one after another; fewer for tables of few rows.
_PARTS, _PART_BIGRAMS, _PART_TEXTS = 8, 1 << 16, 1 << 10
_WORD = re.compile(r"\w+")
_TOKEN = re.compile(r"\w+|[^\w\s]+")
# One trusted document in so many sets the limits instead of training the model.
HELD_OUT = 5
# A toxic word is in so large a share of the toxic documents, which bounds their number, and this much likelier there (logarithm).
TOXIC_SHARE, TOXIC_ODDS = 0.02, 2.3
# So much evidence makes a document toxic; two or three words of a clear kind.
TOXIC_EVIDENCE = 5.5


def tokens(text: str, repeats: bool = True) -> list[str]:
    """The text's words and runs of signs between marks.

    A word that repeats the one before it, signs included, becomes a mark, or is left out with `repeats` False.
    """
    words = text.replace(_REPEAT, " ").split()
    if repeats:
        words = [w if w != last else _REPEAT for w, last in zip(words, [None, *words])]
    else:
        words = [w for w, last in zip(words, [None, *words]) if w != last]
    return [_START, _START, *_TOKEN.findall(" ".join(words).lower()), _END]


def _hashed(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object))


def _gram(*parts: np.ndarray) -> np.ndarray:
    """One 64-bit number for a language and the words of an n-gram, all given as hashes."""
    key = np.zeros(1, np.uint64)
    for part in parts:
        key = (key ^ part) * np.uint64(0x9E3779B97F4A7C15)
        key = key ^ (key >> np.uint64(29))
    return key


_COUNTS = "lang string, w1 long, w2 long, w3 long, word string, toxic boolean, n long"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams of trusted texts, and in how many toxic and other labelled texts each word is ('' is in all)."""
    seen = {True: Counter(), False: Counter()}
    schema = pa.schema([("lang", pa.string()), *[(w, pa.int64()) for w in WORDS], ("word", pa.string()), ("toxic", pa.bool_()), ("n", pa.int64())])

    def rows(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

    def seen_words() -> Iterator[pa.RecordBatch]:
        for toxic, counts in seen.items():
            yield rows(len(counts), word=list(counts), toxic=[toxic] * len(counts), n=list(counts.values()))
            counts.clear()

    for batch in batches:
        langs, words = [], []
        for lang, text, trusted, toxic in zip(*[batch.column(c).to_pylist() for c in ("lang", "text", "trusted", "toxic")]):
            if trusted and lang is not None:
                found = tokens(text, repeats=False)
                words += found
                langs += [lang] * (len(found) - 2) + [None] * 2  # no trigram begins with the last two
            if toxic is not None:
                seen[toxic].update({"", *_WORD.findall(text.lower())})
        if words:
            h = _hashed(words).view(np.int64)
            grams = rows(len(h) - 2, lang=langs[:-2], w1=h[:-2], w2=h[1:-1], w3=h[2:], n=np.ones(len(h) - 2, np.int64))
            yield grams.filter(grams.column("lang").is_valid())
        if sum(map(len, seen.values())) > _HELD_WORDS:
            yield from seen_words()
    yield from seen_words()


def _discounted(counts: DataFrame, lower: DataFrame | None, order: int) -> DataFrame:
    """(lang, words, p, below, gamma, leads): probabilities of seen n-grams, of their last word by shorter ones, and what contexts leave to these.

    One n-gram of each context leads.
    """
    words = WORDS[-order:]
    tallies = storage.checkpointed(counts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("types"), *[F.sum((F.col("n") == k).cast("double")).alias(f"n{k}") for k in (1, 2, 3, 4)]))
    share = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    usual = (F.col("n1") > 0) & (F.col("n2") > 0) & (F.col("n3") > 0) & (F.col("n4") > 0)
    discount = [F.when(usual, F.greatest(F.lit(0.05), F.least(F.lit(k - 0.05), k - (k + 1) * share * F.col(f"n{k + 1}") / F.col(f"n{k}")))).otherwise(0.5 * k ** 0.5)
                for k in (1, 2, 3)]
    # One row for each language.
    counts = counts.join(F.broadcast(tallies.select("lang", "types", *[d.alias(f"d{k}") for k, d in enumerate(discount, 1)])), "lang").select(
        "lang", "types", *words, "n", F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3")).alias("d"))
    contexts = counts.groupBy("lang", *words[:-1]).agg(F.sum("n").alias("total"), F.sum("d").alias("freed"), F.max(words[-1]).alias("leader"))
    seen = counts.join(contexts, ["lang", *words[:-1]]).select(
        "lang", "types", *words, ((F.col("n") - F.col("d")) / F.col("total")).alias("own"), (F.col("freed") / F.col("total")).alias("gamma"),
        (F.col(words[-1]) == F.col("leader")).alias("leads"))
    if lower is None:  # all words are alike, and unseen ones count as one more
        seen = seen.withColumn("below", 1 / (F.col("types") + 1))
    else:
        seen = seen.join(lower.select("lang", *words[1:], F.col("p").alias("below")), ["lang", *words[1:]])
    return seen.select("lang", *words, (F.col("own") + F.col("gamma") * F.col("below")).alias("p"), "below", "gamma", "leads")


def toxic_words(counts: DataFrame) -> dict[str, float]:
    """Evidence of each toxic word: the logarithm of how much likelier it is in toxic texts.

    Every toxic word is in TOXIC_SHARE of the toxic texts or more, so there are
    at most 1 / TOXIC_SHARE times as many as a toxic text has words on average.
    """
    per_word = counts.where("word IS NOT NULL").groupBy("word").agg(
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(~F.col("toxic"), F.col("n")).otherwise(0)).alias("c"))
    texts = per_word.where("word = ''").first()
    if texts is None or not texts.t:
        return {}
    often = per_word.where((F.col("word") != "") & (F.col("t") >= max(3, TOXIC_SHARE * texts.t)))
    found = {r.word: math.log((r.t + 0.5) / (texts.t + 1) * (texts.c + 1) / (r.c + 0.5)) for r in often.toLocalIterator()}
    return {word: odds for word, odds in found.items() if odds >= TOXIC_ODDS}


def train(trusted: DataFrame) -> dict[int, DataFrame]:
    """The probabilities of all n-grams of the trusted texts (lang, text), by order; see `_discounted`."""
    labelled = trusted.select("lang", "text", F.lit(True).alias("trusted"), F.lit(None).cast("boolean").alias("toxic"))
    return train_labelled(labelled, storage.new_folder(trusted.sparkSession, "language-model"))[0]


def train_labelled(labelled: DataFrame, folder: str) -> tuple[dict[int, DataFrame], dict[str, float]]:
    """N-gram tables of the trusted texts, which read what is stored in the folder, and toxic words, from labelled texts (lang, text, trusted, toxic).

    Rows without text are left out, and rows without a language have no model.
    """
    spark = labelled.sparkSession
    labelled.where("length(text) > 0").select("lang", "text", "trusted", "toxic").mapInArrow(_counted, _COUNTS).groupBy(
        "lang", *WORDS, "word", "toxic").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    parts = spark.read.parquet(f"{folder}/counts")
    counts = {ORDER: parts.where("w1 IS NOT NULL").select("lang", *WORDS, "n")}
    for order in range(ORDER - 1, 0, -1):  # shorter n-grams count the distinct words they follow
        counts[order + 1].groupBy("lang", *WORDS[-order:]).agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/counts-{order}")
        counts[order] = spark.read.parquet(f"{folder}/counts-{order}")
    model: dict[int, DataFrame] = {}
    for order in range(1, ORDER):
        _discounted(counts[order], model.get(order - 1), order).write.parquet(f"{folder}/order-{order}")
        model[order] = spark.read.parquet(f"{folder}/order-{order}")
    # The longest n-grams are most of the model, and their counts say the same in less space.
    return model | {ORDER: _discounted(counts[ORDER], model[ORDER - 1], ORDER)}, toxic_words(parts)


def _by_shard(grams: np.ndarray, shards: int) -> list[slice]:
    """Where each shard's n-grams lie in a sorted array; a shard is a range of numbers."""
    edges = np.searchsorted(grams, np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)).tolist()
    return [slice(*ends) for ends in zip([0, *edges], [*edges, len(grams)])]


class Weights(NamedTuple):
    """What each n-gram adds to the logarithm of a text's probability, in a table of (shard, grams, weights) that is bucketed by shard.

    `grams` and `weights` are arrays; several weights of one n-gram add up.
    `unseen` is what any word adds in each language.
    """

    table: str
    shards: int
    unseen: dict[str, float]


def store_weights(model: dict[int, DataFrame], docs: DataFrame, table: str, folder: str) -> Weights:
    """Writes the weights of a model to a new table in the folder, in shards that are small enough for the documents to be weighed."""
    spark = model[1].sparkSession
    bigrams = model[ORDER - 1].count()
    text_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = max(2 * spark.sparkContext.defaultParallelism, bigrams // _SHARD_GRAMS, text_bytes // _SHARD_BYTES)
    unseen = {r["lang"]: r["w"] for r in model[1].where("leads").select("lang", F.log(F.col("gamma") * F.col("below")).alias("w")).collect()}  # one number for each language

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _joined(batches, _HELD_GRAMS):
            lang, *words, weight, left = [chunk.column(k) for k in range(chunk.num_columns)]
            lang, words = _hashed(lang.to_pylist()), [w.to_numpy().view(np.uint64) for w in words]
            leads = left.is_valid().to_numpy()
            grams = np.concatenate([_gram(lang, *words), _gram(lang, *words[:-1])[leads]])
            values = np.concatenate([weight.to_numpy(), left.to_numpy()[leads]])
            order = np.argsort(grams)
            grams, values = grams[order], values[order]
            parts = _by_shard(grams, shards)
            yield pa.RecordBatch.from_arrays([pa.array(range(shards), pa.int32()), *[pa.array([a[p].tobytes() for p in parts], pa.binary()) for a in (grams, values)]],
                                             ["shard", "grams", "weights"])

    for order, ngrams in model.items():
        words = WORDS[-order:]
        # Contexts and shorter n-grams share the word before the last, so the longest n-grams are weighed part by part.
        parts = min(_PARTS, 1 + bigrams // _PART_BIGRAMS) if order == ORDER else 1
        for part in range(parts):
            rows = ngrams if parts == 1 else ngrams.where(F.pmod(F.col(words[-2]), F.lit(parts)) == part)
            rows.select("lang", *words, F.log(F.col("p") / (F.col("gamma") * F.col("below"))).alias("weight"),
                        F.when(F.col("leads") & F.lit(order > 1), F.log("gamma")).alias("left")).mapInArrow(
                packed, "shard int, grams binary, weights binary").repartition(shards, "shard").write.bucketBy(shards, "shard").option(
                "path", folder).mode("append").saveAsTable(table)
    return Weights(table, shards, unseen)


def _joined(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches put together to tables of about so many rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _text_id():
    return F.xxhash64("lang", "text")


def _asked(shards: int, langs: list[str]):
    """A function from texts to the n-grams that they ask each shard for.

    Its rows hold arrays: distinct n-grams, how often each occurs, and the
    number of the text of each occurrence; then each text's id, its model's
    number in `langs` and, in the first shard, its length.
    """
    hashes, numbers = _hashed(langs), {lang: k for k, lang in enumerate(langs)}

    def block(texts: list[tuple[int, int]], sizes: list[int], words: list[str]) -> pa.RecordBatch:
        h, of = _hashed(words), np.repeat(np.arange(len(texts), dtype=np.uint16), sizes)
        ids, models = (np.array(c, np.int64) for c in zip(*texts))
        lang, found = hashes[models][of], []
        for order in range(1, ORDER + 1):
            # No n-gram reaches into the next text, and a text's first mark is never alone.
            skip = max(order - 1, 1)
            whole = of[skip:] == of[:-skip]
            grams = _gram(lang[skip:], *[h[skip - k : len(h) - k] for k in range(order - 1, -1, -1)])
            found.append((grams[whole], of[skip:][whole]))
        grams, of = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(grams)
        grams, of = grams[order], of[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        grams, ends = grams[first], np.append(first, len(of))
        times, lengths = np.diff(ends).astype(np.uint32), np.array(sizes, np.int64) - 2
        rows = [(k, grams[p].tobytes(), times[p].tobytes(), of[ends[p.start] : ends[p.stop]].tobytes(), ids.tobytes(), models.tobytes(), (lengths * (k == 0)).tobytes())
                for k, p in enumerate(_by_shard(grams, shards))]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k else pa.int32()) for k, c in enumerate(zip(*rows))], _ASKED_COLUMNS)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, sizes, words = [], [], []
        for batch in batches:
            for text_id, lang, text in zip(*[batch.column(c) for c in ("text_id", "lang", "text")]):
                found, lang = tokens(text.as_py()), lang.as_py()
                for model in [numbers[lang]] if lang in numbers else range(len(langs)):
                    texts.append((text_id.as_py(), model))
                    sizes.append(len(found))
                    words += found
                    if len(words) >= _HELD_WORDS or len(texts) == 1 << 16:
                        yield block(texts, sizes, words)
                        texts, sizes, words = [], [], []
        if texts:
            yield block(texts, sizes, words)

    return asked


_ASKED_COLUMNS = ["shard", "grams", "times", "occurs", "text_ids", "models", "lengths"]
_ASKED = "shard int, " + ", ".join(f"{c} binary" for c in _ASKED_COLUMNS[1:])


def _answered(asked: pa.Table, model: pa.Table) -> pa.Table:
    """What one shard's n-grams add to each text: (text_id, model, part, words)."""
    array = lambda rows, kind: np.frombuffer(b"".join(r.as_buffer() for r in rows), kind)
    grams, weights = array(model["grams"], np.uint64), array(model["weights"], np.float64)
    order = np.argsort(grams)
    grams, weights = grams[order], weights[order]
    found = []
    for _, own, times, occurs, ids, models, lengths in zip(*[asked[c] for c in _ASKED_COLUMNS]):
        own, ids = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(ids.as_py(), np.int64)
        # The weights of one n-gram lie side by side: one as such, and one as a context.
        added, at = np.zeros(len(own)), np.searchsorted(grams, own)
        while len(grams) and (same := grams[np.minimum(at, len(grams) - 1)] == own)[at < len(grams)].any():
            same &= at < len(grams)
            added[same] += weights[at[same]]
            at = at + 1
        parts = np.bincount(np.frombuffer(occurs.as_py(), np.uint16), np.repeat(added, np.frombuffer(times.as_py(), np.uint32)), len(ids)).astype(np.float64)
        found.append((ids, np.frombuffer(models.as_py(), np.int64), parts, np.frombuffer(lengths.as_py(), np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, k) for k in (np.int64, np.int64, np.float64, np.int64)]
    return pa.table(columns, ["text_id", "model", "part", "words"])


def perplexities(docs: DataFrame, model: dict[int, DataFrame]) -> DataFrame:
    """(text_id, perplexity) for each distinct (lang, text) of the documents, unless the text is null or empty.

    Without a model for the language, it is the best perplexity that any model gives.
    """
    with storage.passing_table(docs.sparkSession, "weights") as (table, folder):
        return weighed(docs, store_weights(model, docs, table, folder))


def weighed(docs: DataFrame, weights: Weights) -> DataFrame:
    """`perplexities` by stored weights.

    The n-grams of all texts are many times as large as the texts, so they meet
    the weights one part of the texts after another.
    """
    spark, folder = docs.sparkSession, storage.new_folder(docs.sparkSession, "perplexities")
    langs = sorted(weights.unseen)
    texts = docs.where("length(text) > 0").select(_text_id().alias("text_id"), "lang", "text")
    unseen = F.element_at(F.array(*[F.lit(weights.unseen[lang]) for lang in langs]).cast("array<double>"), (F.col("model") + 1).cast("int"))
    parts = min(_PARTS, 1 + docs.count() // _PART_TEXTS) if langs else 0
    for part in range(parts):
        asked = texts.where(F.pmod("text_id", F.lit(parts)) == part).mapInArrow(_asked(weights.shards, langs), _ASKED)
        sums = asked.repartition(weights.shards, "shard").groupBy("shard").cogroup(spark.table(weights.table).groupBy("shard")).applyInArrow(
            _answered, "text_id long, model long, part double, words long")
        # Equal texts are summed together, which leaves their mean as it is.
        sums.groupBy("text_id", "model").agg((F.sum("part") / F.sum("words") + unseen).alias("mean")).groupBy("text_id").agg(
            F.exp(-F.max("mean")).alias("perplexity")).write.mode("append").parquet(folder)
    return spark.read.schema("text_id long, perplexity double").parquet(folder) if langs else spark.createDataFrame([], "text_id long, perplexity double")


def _flagged(docs: DataFrame, toxic: dict[str, float]) -> DataFrame:
    """The documents with toxicity, the evidence of all their toxic words, and what `Judge.judged` needs to know of their texts."""
    shared = docs.sparkSession.sparkContext.broadcast(toxic)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        toxic = shared.value
        return pd.Series([sum(toxic[w] for w in toxic.keys() & _WORD.findall(text.lower())) if toxic and text else 0.0 for text in texts], dtype="float64")

    return docs.drop("perplexity", "toxicity").withColumns({
        "toxicity": evidence(F.col("text").cast("string")), "_has_text": F.coalesce(F.length("text") > 0, F.lit(False)), "_text_id": _text_id()})


class Judge:
    """What labelled documents teach: the perplexity of all texts, toxic words, and the highest perplexity that each language accepts.

    Documents that `labels` gives quality 1 and does not call toxic are trusted.
    One in HELD_OUT of them does not train the models, as a model knows its own
    texts too well.  The limit of a language is `margin` times the given
    quantile of their perplexities, rounded to hundredths, or of all trusted
    documents in a language where none is held out.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, quantile: float = 0.99, margin: float = 1.3):
        flag = (F.col("toxic") == 1) if "toxic" in labels.columns else F.lit(None).cast("boolean")
        known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("_id")).agg(
            F.max(flag).alias("toxic"), F.min(F.col("quality") == 1).alias("_good")).withColumn(
            "trusted", F.coalesce("_good", F.lit(False)) & ~F.coalesce("toxic", F.lit(False))).withColumn(
            "held_out", F.pmod(F.xxhash64("_id"), F.lit(HELD_OUT)) == 0)
        # Labels grow with the documents, so neither side of this join is ever small enough for all executors.
        texts = docs.select("doc_id", "lang", "text").join(known.hint("merge"), F.col("doc_id") == F.col("_id"))
        spark = docs.sparkSession
        with storage.brief_shuffles(spark), storage.passing_table(spark, "weights") as (table, folder):
            with storage.passing_folder(spark, "language-model") as counts:
                model, self.toxic = train_labelled(texts.withColumn("trusted", F.col("trusted") & ~F.col("held_out")), counts)
                weights = store_weights(model, docs, table, folder)
            self.perplexities = weighed(docs, weights)
        # The scores are narrow, so no text moves a second time.
        self.scores = storage.checkpointed(self.scored(docs.select("doc_id", "lang", "text"), "text"))
        trusted = self.scores.where("lang IS NOT NULL AND perplexity IS NOT NULL").join(known.where("trusted"), F.col("doc_id") == F.col("_id"))
        rounded = F.round("perplexity", 2)
        self.limits = {r["lang"]: r["q"] * margin for r in trusted.groupBy("lang").agg(F.coalesce(
            F.percentile(F.when(F.col("held_out"), rounded), quantile), F.percentile(rounded, quantile)).alias("q")).collect()}  # one number for each language

    def scored(self, docs: DataFrame, *unwanted: str) -> DataFrame:
        """The documents, without unwanted columns, with perplexity and toxicity."""
        return _flagged(docs, self.toxic).drop(*unwanted).join(
            self.perplexities.withColumnRenamed("text_id", "_text_id"), "_text_id", "left").drop("_text_id")

    def judged(self, scored: DataFrame) -> DataFrame:
        """Adds threshold and accepted to documents with perplexity and toxicity."""
        clean = F.col("toxicity") < TOXIC_EVIDENCE
        if not self.limits:
            return scored.withColumn("threshold", F.lit(None).cast("double")).withColumn("accepted", clean & F.col("_has_text")).drop("_has_text")
        limit = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(q)) for lang, q in self.limits.items()], F.lit(max(self.limits.values())))
        return scored.withColumn("threshold", limit).withColumn(
            "accepted", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)) & clean).drop("_has_text")


def judged(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents with perplexity, toxicity, threshold and accepted; see `Judge`.

    A language without trusted documents has the highest threshold of all.
    Documents without text are not accepted; without any trusted text every
    document with text is, unless it is toxic.  Columns of these names are replaced.
    """
    judge = Judge(docs, labels, **options)
    return judge.judged(judge.scored(docs))


def quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """doc_id, lang, perplexity, toxicity, threshold and accepted for every document; see `judged`."""
    judge = Judge(docs, labels, **options)
    return judge.judged(judge.scores).select("doc_id", "lang", "perplexity", "toxicity", "threshold", "accepted")
