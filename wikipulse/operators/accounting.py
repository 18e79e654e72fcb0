"""Accounting for every landed record and frame: accepted, dropped, duplicate or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.sources.event_log import classify_records
from wikipulse.sources.feeds import classify_frames


def reject_summary(records: DataFrame, frames: DataFrame, languages: DataFrame) -> DataFrame:
    """(source, outcome, records) with records > 0; per source the records sum to its landed rows."""
    # One row per record with its number of landed copies; then one row per outcome.
    per_record = classify_records(records).groupBy("log_offset", "reason").agg(
        F.count(F.lit(1)).alias("_copies"))
    per_outcome = per_record.groupBy(F.coalesce("reason", F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("_copies") - 1).alias("_extra"))
    log_outcomes = per_outcome.select(F.lit("event_log").alias("source"), "outcome", "records")
    dups = per_outcome.agg(F.sum("_extra").alias("records")).select(
        F.lit("event_log").alias("source"), F.lit("duplicate").alias("outcome"), "records")
    kept = (F.col("event") == "message") & (F.length("data") > 1)
    dropped = frames.where(~F.coalesce(kept, F.lit(False))).groupBy("feed").agg(
        F.count(F.lit(1)).alias("records")).select(F.col("feed").alias("source"), F.lit("dropped").alias("outcome"),
                                                   "records")
    frame_outcomes = classify_frames(frames).groupBy(
        F.col("feed").alias("source"), F.coalesce("reason", F.lit("accepted")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("records"))
    return log_outcomes.unionByName(dups).unionByName(dropped).unionByName(frame_outcomes).where(
        F.col("records") > 0)
