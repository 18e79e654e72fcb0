"""The text-preparation jobs over whole tables, with their production parameters.

Each takes (spark, tables_dir), where tables_dir holds <table>.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.llm import (
    byte_pairs, fill_in_middle, fingerprints, html_text, language_model, mixing, near_duplicates, packing, personal_data, resampling, sharding, vectors, warc,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2,048 tokens."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with estimated likeness."""
    return fingerprints.edited_fingerprints(_table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back, equal payloads as revisits."""
    return warc.archived_pages(_table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under the trusted text of its language, and whether it is accepted."""
    return language_model.quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, and the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers and learned identifiers in every document."""
    return personal_data.find_personal_data(_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes that keep documents with like metadata together."""
    code = lambda c: F.crc32(F.col(c).cast("binary"))
    dimensions = {"id": F.col("doc_id"), "length": F.log1p(F.octet_length("text")), "language": code("lang"), "source": code("source")}
    shards = sharding.balanced_shards(_table(spark, tables_dir, "documents"), dimensions, shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors within a cosine of 0.9 of each other, as links per vector and linked groups."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without what its site repeats around it."""
    return html_text.main_texts(_table(spark, tables_dir, "pages"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which documents of all sources interleave to tempered weights, in blocks of 256 KiB."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mixed_order(docs, mixing.tempered_weights(docs), block_bytes=1 << 18)


def fill_documents_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fill-in-middle form, with digests of the output and of the text rebuilt from it."""
    changed = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return changed.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                          digest(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents that most resembles the benchmark texts, by weighted random draw."""
    return resampling.resampled(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as byte-level BPE ids and back, with digests of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encoded_documents(_table(spark, tables_dir, "documents"), ranks).withColumn("ids_sha256", F.sha2("ids", 256))
    return byte_pairs.decoded_documents(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
