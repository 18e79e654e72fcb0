"""Page creations of both feeds paired while frames arrive.

Each micro-batch joins its new creations with those still open, which are the
ones received at most `wait` before the latest frame.  Pairs are written as they
are found.  A creation without any pair is written once its wait is over, and
then forgotten, so the open ones never cover more than `wait` while frames
arrive in order.  Every batch writes folders of its own from those of the batch
before, so a restart or a replay changes nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions.instants import MICROS_PER_SECOND
from wikipulse.sources import storage
from wikipulse.sources.feeds import PAGE_CREATE, RECENT_CHANGE, classify_frames
from wikipulse.streaming.changes import check_params, run_to_completion

CREATION = ["event_seq", "feed", "host", "user_name", "event_time", "page_title", "received"]


def creations(frames: DataFrame) -> DataFrame:
    """Valid creations of both feeds, with underscores in titles and `received` in microseconds."""
    created = (F.col("feed") == PAGE_CREATE) | ((F.col("feed") == RECENT_CHANGE) & (F.col("change_type") == "new"))
    return classify_frames(frames).where(F.col("reason").isNull() & created).withColumn(
        "page_title", F.translate("page_title", " ", "_")).withColumn("received", F.unix_micros("received_at")).select(*CREATION)


def _pairs(known: DataFrame, wait: int) -> DataFrame:
    """Pairs of which at least one creation is new."""
    keys = ["host", "user_name", "event_time", "page_title"]
    side = lambda feed, name: known.where(F.col("feed") == feed).select(
        *keys, F.col("event_seq").alias(f"{name}_seq"), F.col("received").alias(f"{name}_at"), F.col("new").alias(f"{name}_new"))
    delay = F.col("pc_at") - F.col("rc_at")
    return side(PAGE_CREATE, "pc").join(side(RECENT_CHANGE, "rc"), keys).where((F.abs(delay) <= wait) & (F.col("pc_new") | F.col("rc_new"))).select(
        "pc_seq", "rc_seq", "host", "page_title", "event_time", (delay / F.lit(float(MICROS_PER_SECOND))).alias("delay_s"))


def pair_batch(spark: SparkSession, folder: str, frames: DataFrame, number: int, wait: int) -> None:
    """Pair the frames of micro-batch `number` with each other and with the creations that the batch before left open."""
    new = creations(frames).select(*CREATION, F.lit(False).alias("paired"), F.lit(True).alias("new"))
    latest = frames.agg(F.max(F.unix_micros("received_at"))).first()[0]
    if number:
        clock = spark.read.parquet(f"{folder}/clock/batch_id={number - 1}").first()[0]
        latest = max((t for t in (latest, clock) if t is not None), default=None)
        new = new.unionByName(spark.read.parquet(f"{folder}/open/batch_id={number - 1}").withColumn("new", F.lit(False)))
    known = storage.checkpointed(new)
    pairs = storage.checkpointed(_pairs(known, wait))
    matched = pairs.select(F.explode(F.array("pc_seq", "rc_seq")).alias("event_seq")).distinct().withColumn("_now", F.lit(True))
    known = known.join(matched, "event_seq", "left").withColumn("paired", F.col("paired") | F.col("_now").isNotNull())
    over = F.col("received") + wait < F.lit(latest)
    seq = lambda feed: F.when(F.col("feed") == feed, F.col("event_seq"))
    alone = known.where(over & ~F.col("paired")).select(
        seq(PAGE_CREATE).alias("pc_seq"), seq(RECENT_CHANGE).alias("rc_seq"), "host", "page_title", "event_time", F.lit(None).cast("double").alias("delay_s"))
    pairs.unionByName(alone).write.mode("overwrite").parquet(f"{folder}/pairs/batch_id={number}")
    known.where(~over).select(*CREATION, "paired").write.mode("overwrite").parquet(f"{folder}/open/batch_id={number}")
    spark.range(1).select(F.lit(latest).cast("long").alias("latest")).write.mode("overwrite").parquet(f"{folder}/clock/batch_id={number}")


def run_creation_pairs(spark: SparkSession, frames: DataFrame, folder: str, wait: timedelta = timedelta(hours=1), trigger: dict | None = None, until_done: bool = True):
    """Pair the creations of a stream of frames under folder; resumes where it stopped, with the same wait only."""
    micros = int(wait / timedelta(microseconds=1))
    check_params(spark, folder, {"wait": micros})
    query = frames.writeStream.foreachBatch(lambda batch, number: pair_batch(spark, folder, batch, number, micros)).option(
        "checkpointLocation", f"{folder}/_checkpoints").trigger(**(trigger or {"availableNow": True})).start()
    if until_done:
        run_to_completion(query)
    return query


def read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(pc_seq, rc_seq, host, page_title, event_time, delay_s): all pairs, and creations that stayed alone with the other number null."""
    return spark.read.parquet(f"{folder}/pairs").drop("batch_id")
