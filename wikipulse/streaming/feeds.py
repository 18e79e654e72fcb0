"""Streaming feed ingest: frames arriving continuously become events, rejects and a log.

Frame handling has no state: each frame is classified on its own.  Every
micro-batch writes its events, its quarantined frames and its published log
lines into folders named by the batch id, replacing them if the batch is
replayed after a failure.  With the checkpointed read position this gives
each accepted frame exactly one event row and one published log line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikipulse.sources.feeds import classify_frames, quarantined_frames, valid_feed_events
from wikipulse.sources.sinks import encode_wire_events
from wikipulse.streaming.changes import run_to_completion


def run_feed_ingest_stream(spark: SparkSession, frames_stream: DataFrame, languages: DataFrame, folder: str,
                           trigger: dict | None = None, wait: bool = True):
    """Start (and by default finish) the ingest stream; outputs go under folder."""
    folder = folder.rstrip("/")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        staged = classify_frames(batch).persist()
        try:
            quarantined_frames(staged).write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
            events = valid_feed_events(staged, languages)
            events.write.mode("overwrite").parquet(f"{folder}/events/batch_id={batch_id}")
            written = spark.read.parquet(f"{folder}/events/batch_id={batch_id}")
            encode_wire_events(written).select("payload").write.mode("overwrite").option(
                "compression", "gzip").text(f"{folder}/log/batch_id={batch_id}")
        finally:
            staged.unpersist()

    q = frames_stream.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", f"{folder}/_checkpoints").trigger(**(trigger or {"availableNow": True})).start()
    if wait:
        run_to_completion(q)
    return q


def read_stream_events(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/events").drop("batch_id")
