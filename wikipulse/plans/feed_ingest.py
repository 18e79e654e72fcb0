"""Batch job: landed feed frames to typed events, a quarantine and a published log.

1. Classify every message frame once (one parse of `data`) and stage the
   result in the shared working folder.
2. Write rejected frames whole, with their reason, to the quarantine folder.
3. Attach languages to valid frames, write the events table, and append the
   events as gzip-compressed wire JSON to the event-log folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.sources import storage
from wikipulse.sources.feeds import classify_frames, quarantined_frames, valid_feed_events
from wikipulse.sources.sinks import encode_wire_events, publish_payloads


def run_feed_ingest(spark: SparkSession, frames: DataFrame, languages: DataFrame, out_root: str,
                    staging_folder: str | None = None) -> dict[str, DataFrame]:
    """Run the job; return the events, the quarantine and the log folder's contents."""
    staging_folder = staging_folder or storage.new_folder(spark, "staged-frames")
    # Valid frames need only their typed fields; frame text is kept for rejects alone.
    classified = classify_frames(frames)
    rejected = classified["reason"].isNotNull()
    classified.withColumn("data", F.when(rejected, classified["data"])).withColumn(
        "id", F.when(rejected, classified["id"])).write.mode("errorifexists").parquet(staging_folder)
    staged = spark.read.parquet(staging_folder)
    quarantined_frames(staged).write.mode("append").parquet(f"{out_root}/quarantine")
    run = staging_folder.rstrip("/").rsplit("/", 1)[1]
    valid_feed_events(staged, languages).write.mode("errorifexists").parquet(f"{out_root}/events/{run}")
    published = spark.read.parquet(f"{out_root}/events/{run}")
    publish_payloads(encode_wire_events(published), f"{out_root}/log")
    return {
        "events": published,
        "quarantine": spark.read.parquet(f"{out_root}/quarantine"),
        "log": spark.read.text(f"{out_root}/log"),
    }
