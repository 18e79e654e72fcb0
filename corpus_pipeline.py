"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, tables_dir).  Its result is written
as Parquet and read again as the next stage's documents, so a run can resume
behind any finished stage and no stage computes another one anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.llm import language_model, mixing, near_duplicates, packing, personal_data
from wikipulse.sources import storage


def accept_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose perplexity the trusted text of their language makes likely."""
    judged = language_model.judged(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judged.where("accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each repeated one."""
    dropped = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with personal data masked."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in the order that interleaves their sources to tempered weights."""
    return mixing.mixed_documents(docs, mixing.tempered_weights(docs), block_bytes=1 << 18)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, which follow the mix when read by sequence_id."""
    return packing.packed_documents(packing.with_mix_ranges(docs)).drop("mix_range")


STAGES = [
    ("quality", accept_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result stays in a new folder of the shared working folder."""
    folder = storage.new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
