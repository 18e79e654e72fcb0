"""A clean change history from the event log: one row per real change."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions.instants import utc_date
from wikipulse.schemas import EVENT_COLUMNS
from wikipulse.sources.event_log import classify_records
from wikipulse.streaming.dedup import kept_records

HISTORY_COLUMNS = [c for c in EVENT_COLUMNS if c != "revert_details"]


def _plain(name: Column) -> Column:
    """A language name without outer spaces, A-Z in lower case."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def repaired(events: DataFrame, languages: DataFrame) -> DataFrame:
    """Events with spaces for underscores in titles, and language names as the table writes them."""
    names = languages.groupBy(_plain(F.col("name")).alias("_plain")).agg(F.min_by("name", "priority").alias("_name"))
    return events.join(names, _plain(F.col("lang")) == F.col("_plain"), "left").withColumn(
        "lang", F.coalesce("_name", "lang")).withColumn("page_title", F.translate("page_title", "_", " ")).drop("_plain", "_name")


def merged_changes(events: DataFrame) -> DataFrame:
    """One row per change: creations that agree in time, user, language and title are the same change."""
    creation = (F.col("change_type") == "new") | ((F.col("change_type") == "") & F.col("is_revert").isNotNull())
    typed = events.withColumn("change_type", F.when(creation, "new").otherwise(F.col("change_type")))
    keys = ["event_time", "user_name", "lang", "page_title"]
    # An event that cannot be matched is the only one with its own number.
    alone = (F.col("change_type") != "new") | F.col("lang").isNull() | F.col("page_title").isNull()
    return typed.withColumn("_own", F.when(alone, F.col("event_seq"))).groupBy(*keys, "_own").agg(
        F.min("event_seq").alias("event_seq"), F.min_by("change_type", "event_seq").alias("change_type"),
        F.min_by("is_bot", "event_seq").alias("is_bot"), F.max("is_revert").alias("is_revert")).select(*HISTORY_COLUMNS)


def build_event_history(spark: SparkSession, records: DataFrame, languages: DataFrame, folder: str) -> DataFrame:
    """Write folder/history (by UTC day) and folder/quarantine (rejected records with a reason); return the history.

    Retries within ten minutes are dropped first.  Each record is parsed once,
    into folder/decoded.
    """
    classify_records(kept_records(records)).withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload"))).write.parquet(
        f"{folder}/decoded")
    decoded = spark.read.parquet(f"{folder}/decoded")
    decoded.where("reason IS NOT NULL").select("log_offset", "log_partition", "log_time", "reason", "payload").write.parquet(f"{folder}/quarantine")
    history = merged_changes(repaired(decoded.where("reason IS NULL").select(*HISTORY_COLUMNS), languages))
    history.withColumn("day", utc_date(F.col("event_time"))).write.partitionBy("day").parquet(f"{folder}/history")
    return spark.read.parquet(f"{folder}/history").select(*HISTORY_COLUMNS)
