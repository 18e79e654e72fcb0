"""An archive of activity per UTC day, restated only for the days that late events change.

    <folder>/events/run=<n>/day=<date>/     what run n added, one narrow row for each new event
    <folder>/activity/run=<n>/day=<date>/   counts of the days that run n touched

A day's counts are those of its latest run, so a run replaces whole days
without deleting anything.  Runs over one archive follow each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions.instants import utc_date
from wikipulse.operators.dimensions import with_dimension_keys
from wikipulse.sources import storage
from wikipulse.sources.event_log import decode_events

ACTIVITY_COLUMNS = ["day", "dimension", "dim_key", "created_first", "created_final", "modified_first", "modified_final", "settled_at"]
_EVENTS = "event_seq long, change_type string, lang string, is_bot boolean, log_time timestamp, on_time boolean, run int, day date"
_ACTIVITY = ("dimension string, dim_key string, created_first long, created_final long, modified_first long, modified_final long, "
             "settled_at timestamp, run int, day date")


def day_activity(events: DataFrame) -> DataFrame:
    """Creations and modifications per day and group: all of them (final), and those logged before the day ended (first)."""
    created, on_time = F.col("change_type") == "new", F.coalesce("on_time", F.lit(False))
    return with_dimension_keys(events).groupBy("day", "dimension", "dim_key").agg(
        F.count_if(created & on_time).alias("created_first"), F.count_if(created).alias("created_final"),
        F.count_if(~created & on_time).alias("modified_first"), F.count_if(~created).alias("modified_final"),
        F.max("log_time").alias("settled_at")).select(*ACTIVITY_COLUMNS)


def archive_slice(spark: SparkSession, records: DataFrame, folder: str) -> None:
    """Add log records, in any order and any slices; a record that is already there changes nothing.

    A run that broke off is mended by running its slice again.
    """
    runs = [storage.list_names(spark, f"{folder}/{part}") for part in ("events", "activity")]
    run = 1 + max([int(name[4:]) for names in runs for name in names if name.startswith("run=")], default=0)
    day = utc_date(F.col("event_time"))
    midnight = (F.unix_date(day).cast("long") + 1) * 86_400_000_000
    events = decode_events(records, F.col("change_type").isin("new", "edit"), keep_log_columns=True,
                           columns=["event_time", "change_type", "lang", "is_bot"]).select(
        "event_seq", "change_type", "lang", "is_bot", "log_time", (F.unix_micros("log_time") < midnight).alias("on_time"), day.alias("day"))
    staged = f"{storage.new_folder(spark, 'archive-slice')}/events"
    events.write.parquet(staged)
    events = spark.read.parquet(staged)
    days = events.select("day").distinct()
    if runs[0]:
        known = spark.read.schema(_EVENTS).parquet(f"{folder}/events").join(days, "day", "left_semi").select("day", "event_seq")
        events = events.join(known, ["day", "event_seq"], "left_anti")
    events.dropDuplicates(["event_seq"]).write.partitionBy("day").parquet(f"{folder}/events/run={run}")
    touched = spark.read.schema(_EVENTS).parquet(f"{folder}/events").join(days, "day", "left_semi")
    day_activity(touched).write.partitionBy("day").parquet(f"{folder}/activity/run={run}")


def read_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The current counts of every day."""
    stored = spark.read.schema(_ACTIVITY).parquet(f"{folder}/activity")
    latest = stored.groupBy("day").agg(F.max("run").alias("run"))
    return stored.join(latest, ["day", "run"], "left_semi").select(*ACTIVITY_COLUMNS)
