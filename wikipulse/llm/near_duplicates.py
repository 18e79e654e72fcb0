"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. Each text becomes its set of five-word shingles and a sketch of 255
   registers.  A register is the smallest of the set's hashes under its own
   permutation, compressed to a leading-zero count and ten mantissa bits.
2. Texts with equal sets form one class, which the smallest id stands for.
3. The registers are cut into 51 bands of five.  Texts that agree in a band
   are neighbours in the sorted band table; the chains of neighbours make
   families.  Two sets with a similarity of 0.75 miss each other in every band
   with probability 1e-6, and no pair within a band is written out.
4. Inside a family, sketches are compared first (the estimate is corrected for
   registers that agree by chance), then the full sets.  Only pairs that are
   not yet connected are confirmed, and only links that connect are returned,
   so a family of copies yields as many rows as it has members.

A family larger than one block is dealt over many tasks: its blocks share a
few pivot documents, which connect true copies in one pass.  A second pass
compares what is still apart, across all blocks, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.llm.shingles import WordHashes, shingle_set
from wikipulse.operators.graph import connected_components
from wikipulse.sources import storage

BANDS, ROWS = 51, 5
MANTISSA_BITS = 10
BLOCK = 2048
PIVOTS = 16
COPY_PARTS = 256
_REGISTERS = BANDS * ROWS
_FACTORS = np.random.default_rng(7).integers(0, 2**31, _REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: Chance that two registers of different minima agree: half of the minima share a leading-zero count, a quarter the next ...
_CHANCE = 1 / (3 * 2**MANTISSA_BITS)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers (uint16) of a non-empty set: exponent and leading mantissa bits of each minimum."""
    low = np.full(_REGISTERS, 0xFFFFFFFF, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(folded), 2048):
        low = np.minimum(low, (_FACTORS[:, None] * folded[None, at : at + 2048]).min(axis=1))
    bits = low.astype(np.float32).view(np.uint32) >> np.uint32(23 - MANTISSA_BITS)
    return (bits - np.uint32(126 << MANTISSA_BITS) * (low > 0)).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, without those equal by chance."""
    return ((a == b).mean(axis=-1) - _CHANCE) / (1 - _CHANCE)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sizes, keys, bands = [], [], []
        for text in batch.column(1):
            found = shingle_set(text.as_py(), hashes)
            sizes.append(len(found))
            keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            if len(found):
                registers = sketch(found).reshape(BANDS, ROWS)
                bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), k) - 2**63 for k, r in enumerate(registers)])
            else:
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingle_set(t.as_py(), hashes).tobytes() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of each run of equal `block` values in sorted input."""
    rows, at = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if row["block"] != at and rows:
                yield rows
                rows = []
            at = row["block"]
            rows.append(row)
    if rows:
        yield rows


def _links_within(percent: int):
    """Function that finds, block by block, links that connect what was apart."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
            order = np.argsort([len(s) for s in sets], kind="stable")
            sets, rows = [sets[i] for i in order], [rows[i] for i in order]
            size = np.array([len(s) for s in sets])
            registers = np.stack([sketch(s) for s in sets])
            labels = np.unique([r["component"] for r in rows], return_inverse=True)[1]
            apart = np.array([r["apart"] for r in rows])
            spread = np.sqrt(percent / 100 * (1 - percent / 100) / _REGISTERS)
            found = []
            for i in range(len(rows) - 1):
                end = np.searchsorted(size, size[i] * 100 // percent, side="right")
                near = np.flatnonzero((labels[i + 1 : end] != labels[i]) & (apart[i] | apart[i + 1 : end])) + i + 1
                if len(near):
                    likeness = estimated_similarity(registers[near], registers[i])
                    keep = likeness >= percent / 100 - 5 * spread
                    near = near[keep][np.argsort(-likeness[keep], kind="stable")]
                for j in near:
                    if labels[i] == labels[j]:
                        continue
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (size[i] + size[j] - both):
                        labels[labels == labels[j]] = labels[i]
                        found.append((rows[i]["doc_id"], rows[j]["doc_id"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return links


def _confirmed(members: DataFrame, percent: int) -> DataFrame:
    """Links among the members (block, doc_id, component, apart, shingles) of each block."""
    dealt = members.select("block", "doc_id", "component", "apart", "shingles").repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(_links_within(percent), "a long, b long")


def _first_pass(families: DataFrame) -> DataFrame:
    """Each family in blocks; every block also holds the family's pivots."""
    blocks = F.expr(f"CASE WHEN place <= {PIVOTS} THEN sequence(0L, blocks - 1) ELSE array(pmod(xxhash64(doc_id), blocks)) END")
    return families.withColumn("part", F.explode(blocks)).select(
        F.xxhash64("family", "part").alias("block"), "doc_id", F.col("doc_id").alias("component"),
        F.lit(True).alias("apart"), "shingles")


def _second_pass(families: DataFrame, components: DataFrame) -> DataFrame:
    """For families of several blocks: what lies outside the family's largest component, against all members."""
    wide = families.where("blocks > 1").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    counts = wide.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                           (F.sum("n") - F.max("n")).alias("outside"))
    rows = wide.join(largest.where("outside > 0"), "family").withColumn("apart", F.col("component") != F.col("main")).withColumn(
        "strays", F.ceil(F.col("outside") / BLOCK))
    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.when(F.col("apart"), F.col("strays")).otherwise(F.col("blocks")))
    pairs = F.expr("""CASE WHEN apart THEN concat(
        transform(sequence(0L, blocks - 1), b -> struct('m' AS kind, b AS x, own AS y)),
        transform(sequence(0L, strays - 1), s -> struct('s' AS kind, least(s, own) AS x, greatest(s, own) AS y)))
        ELSE transform(sequence(0L, strays - 1), s -> struct('m' AS kind, own AS x, s AS y)) END""")
    return rows.withColumn("own", own).withColumn("pair", F.explode(pairs)).select(
        F.xxhash64("family", "pair.kind", "pair.x", "pair.y").alias("block"), "doc_id", "component", "apart", "shingles")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when 100 * |A and B| >= percent * |A or B| over their
    sets of five-word shingles.  `component_id` is the smallest doc_id that
    links reach and `kept` marks that document.  A null or blank text has no
    shingles and is linked with nothing.  Rows that repeat a doc_id count as
    one document with several texts; a row without doc_id is kept and has no
    component.  Other columns of `docs` are ignored.
    """
    spark = docs.sparkSession
    folder = storage.new_folder(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_key binary, bands array<long>").write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")

    named = signatures.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    # A class may hold any number of copies, so they meet in parts first, and then only the parts' smallest ids.
    dealt = named.select("doc_id", "set_key", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).alias("part"))
    heads = dealt.groupBy("set_key", "part").agg(F.min("doc_id").alias("head"))
    classes = heads.groupBy("set_key").agg(F.min("head").alias("first"))
    same = dealt.join(heads, ["set_key", "part"]).where("doc_id != head").select("head", "doc_id").union(
        heads.join(classes, "set_key").where("head != first").select("first", "head"))
    firsts = named.join(classes.select(F.col("first").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    chain = banded.select("doc_id", F.lag("doc_id").over(Window.partitionBy("band").orderBy("doc_id")).alias("before"))
    family = connected_components(chain.where("before != doc_id").distinct())

    sizes = family.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("component").orderBy(F.xxhash64("node"), "node"))
    large = family.join(sizes.where(F.col("n") > BLOCK), "component").withColumn("place", place).where(
        F.col("place") <= PIVOTS).select("node", "place")
    members = family.join(sizes, "component").join(large, "node", "left").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), F.ceil(F.col("n") / BLOCK).alias("blocks"),
        F.coalesce("place", F.lit(PIVOTS + 1)).alias("place"))
    sets = texts.join(members.select("doc_id"), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary")
    members.join(sets, "doc_id").write.parquet(f"{folder}/families")
    families = spark.read.parquet(f"{folder}/families")

    _confirmed(_first_pass(families), percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    if not families.where("blocks > 1").isEmpty():
        _confirmed(_second_pass(families, connected_components(links)), percent).write.parquet(f"{folder}/late-links")
        links = links.union(spark.read.parquet(f"{folder}/late-links"))
    components = connected_components(links.union(same))
    return signatures.select("doc_id", "n_shingles").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))
