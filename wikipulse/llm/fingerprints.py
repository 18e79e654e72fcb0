"""Document fingerprints: bottom-k sketches of word shingle hashes, in Spark expressions only.

A sketch holds the k smallest distinct hashes of a text's five-word shingles.
The k smallest of two sketches are the sketch of both texts together, so
sketches of parts merge into that of the whole, and two of them estimate the
texts' resemblance, containment and number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 256
WIDTH = 5
_SPACE = " \t\n\r\f\x0b"
_ROWS_PER_BLOCK, _MOST_BLOCKS = 512, 1 << 16


def with_sketch(df: DataFrame, text: str, name: str, size: int = SIZE) -> DataFrame:
    """Adds `name`, the text's sketch: an ascending array of hashes.

    Case is ignored.  A text of fewer than five words has its whole word
    sequence as its only shingle; a null or blank text has an empty sketch.
    """
    words = F.btrim(F.lower(F.col(text)), F.lit(_SPACE))
    hashed = F.transform(F.split(words, r"[ \t\n\r\f\x0B]+"), lambda w: F.xxhash64(w))
    df = df.withColumn("_words", F.when(F.length(words) > 0, hashed))
    shingles = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_words") - WIDTH + 1, F.lit(1))),
                           lambda at: F.xxhash64(F.slice("_words", at, F.lit(WIDTH))))
    lowest = F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)
    return df.withColumn(name, F.coalesce(F.when(F.col("_words").isNotNull(), lowest), F.array().cast("array<bigint>"))).drop("_words")


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_sketches(df: DataFrame, key: str, sketch: str, size: int = SIZE) -> DataFrame:
    """(key, hash): the sketch of all parts with one key, a row for each hash; keys may have any number of parts."""
    hashes = df.select(key, F.explode(sketch).alias("hash")).distinct()
    return hashes.withColumn("_n", F.row_number().over(Window.partitionBy(key).orderBy("hash"))).where(F.col("_n") <= size).drop("_n")


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both texts; 1 for two empty sketches."""
    both = merged(a, b, size)
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below `size`."""
    share = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for an empty first sketch."""
    union = distinct_shingles(merged(a, b, size), size)
    shared = resemblance(a, b, size) * union
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def _block(doc_id: Column, cuts: list[int]) -> Column:
    """How many of the ascending cuts lie below doc_id: first among every 256th, then among the 256 after the last of those."""
    if not cuts:
        return F.lit(0)
    numbers = lambda values: F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    below = lambda values: F.size(F.filter(values, lambda cut: cut < doc_id))
    steps = below(numbers(cuts[255::256])) if len(cuts) > 255 else F.lit(0)
    return steps * 256 + below(F.slice(numbers(cuts), steps * 256 + 1, F.lit(256)))


def _in_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks of neighbouring ids; each block also holds a copy of the document that follows it.

    Descending doc_id is the order, rows without one come last, and the first
    document follows the last.  Blocks end at quantiles of the ids, so they hold
    about as many documents each, however the ids are spread.
    """
    blocks = max(1, min(docs.count() // _ROWS_PER_BLOCK, _MOST_BLOCKS))
    shares = [k / blocks for k in range(1, blocks)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 4 * blocks)).first()[0] if shares else None
    placed = docs.withColumn("place", F.coalesce("doc_id", F.lit(-(2**63)))).withColumn("block", _block(F.col("doc_id"), sorted({*(cuts or [])})))
    # At most 65,537 rows of two numbers, so one task can order them and every task may hold them.
    heads = placed.groupBy("block").agg(F.max("place").alias("last"))
    every = Window.partitionBy(F.lit(1))
    follow = heads.select(F.col("block").alias("to"), F.coalesce(F.lag("last").over(every.orderBy("block")), F.max("last").over(every)).alias("head"))
    follow = follow.groupBy("head").agg(F.collect_list("to").alias("to"))
    copies = F.transform(F.coalesce("to", F.array().cast("array<bigint>")), lambda b: F.struct(b.alias("block"), F.lit(True).alias("copy")))
    own = F.array(F.struct(F.col("block").alias("block"), F.lit(False).alias("copy")))
    return placed.join(F.broadcast(follow), F.col("place") == F.col("head"), "left").select(
        "doc_id", "text", "place", F.explode(F.concat(own, copies)).alias("in")).select("doc_id", "text", "place", "in.block", "in.copy")


def edited_fingerprints(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    In the edited text, the last half of the code points gives way to the first
    as many of the next document by descending doc_id.  Returns doc_id, n_chars,
    edited_sha256, fingerprint and edited_fingerprint (hashes in hexadecimal),
    near_edited, near_next and n_shingles (estimated).  A null text is empty;
    rows that share a doc_id follow each other by their texts' hashes.
    """
    order = Window.partitionBy("block").orderBy("copy", F.desc("place"), F.col("doc_id").isNull(), "tie")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _in_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))).withColumn("tie", F.xxhash64("text"))
    rows = rows.withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit(""))).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, int(n_chars - n_chars DIV 2))"), F.substring(F.col("next_text"), F.lit(1), half))
    rows = rows.withColumn("edited", edited)
    rows = with_sketch(with_sketch(rows, "text", "sketch", size), "edited", "edited_sketch", size).withColumn(
        "edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).drop("text", "next_text", "edited")
    rows = rows.withColumn("next_sketch", F.lead("sketch").over(order)).where(~F.col("copy"))
    written = lambda c: F.array_join(F.transform(c, lambda h: F.hex(h)), " ")
    return rows.select("doc_id", "n_chars", "edited_sha256", written("sketch").alias("fingerprint"), written("edited_sketch").alias("edited_fingerprint"),
                       resemblance(F.col("sketch"), F.col("edited_sketch"), size).alias("near_edited"),
                       resemblance(F.col("sketch"), F.col("next_sketch"), size).alias("near_next"),
                       distinct_shingles(F.col("sketch"), size).alias("n_shingles"))
