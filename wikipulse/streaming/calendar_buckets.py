"""Counts per minute, hour and day, kept from the stream, so that long ranges read few buckets.

Every event counts in the minute, the hour and the day that end at or after it,
so a late event corrects all three.  A trailing range is covered by whole days,
then hours, then minutes at its edges: a month takes at most 194 buckets a key
instead of 43,200 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions.instants import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, ceil_to, epoch_micros
from wikipulse.operators.dimensions import with_dimension_keys
from wikipulse.operators.ranges import RANGES, TRAILING_LENGTH
from wikipulse.operators.statistics import GROUP
from wikipulse.streaming.changes import read_latest, run_to_completion
from wikipulse.streaming.statistics import decode_to_folder, start_updates, stream_decoded_events

LEVELS = {"day": MICROS_PER_DAY, "hour": MICROS_PER_HOUR, "minute": MICROS_PER_MINUTE}
KEYS = ["level", "bucket_end", "dimension", "dim_key"]


def bucket_updates(events: DataFrame) -> DataFrame:
    """Events, creations and modifications per level, bucket and group."""
    ends = F.array(*[F.struct(F.lit(level).alias("level"), ceil_to(F.col("event_time"), size).alias("bucket_end")) for level, size in LEVELS.items()])
    return with_dimension_keys(events.select("lang", "is_bot", "change_type", F.inline(ends))).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("change_type") == "new").alias("pages_created"), F.count_if(F.col("change_type") == "edit").alias("pages_modified"))


def run_calendar_buckets(spark: SparkSession, records: DataFrame, folder: str, trigger: dict | None = None, wait: bool = True):
    """Keep the buckets under folder current from a stream of log records; resumes where it stopped."""
    queries = [decode_to_folder(records, folder, trigger, wait)]
    queries.append(start_updates(bucket_updates(stream_decoded_events(spark, folder)), f"{folder}/buckets", f"{folder}/_checkpoints/buckets", trigger))
    if wait:
        run_to_completion(queries[-1])
    return queries


def read_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return read_latest(spark, f"{folder}/buckets", KEYS)


def covering(after: int, until: int, levels: tuple[str, ...] = tuple(LEVELS)) -> list[tuple[str, int, int]]:
    """(level, after, until) parts, in microseconds, that make up the whole minutes of (after, until] from the longest buckets."""
    if after >= until:
        return []
    size = LEVELS[levels[0]]
    first, last = -(-after // size) * size, until // size * size
    if first >= last:
        return covering(after, until, levels[1:])
    return [*covering(after, first, levels[1:]), (levels[0], first, last), *covering(last, until, levels[1:])]


def range_counts(buckets: DataFrame, anchors: list) -> DataFrame:
    """Counts of all trailing ranges at any whole-minute anchors, with the number of buckets that each one took.

    (as_of, time_range, dimension, dim_key, pages_created, pages_modified, buckets)
    """
    micros = sorted({epoch_micros(a) for a in anchors})
    if not micros or any(a % MICROS_PER_MINUTE for a in micros):
        raise ValueError("buckets answer at least one anchor, each a whole minute")
    end, parts = F.unix_micros("bucket_end"), []
    for anchor in micros:
        for r in RANGES:
            for level, after, until in covering(anchor - int(TRAILING_LENGTH[r].total_seconds()) * MICROS_PER_SECOND, anchor):
                asked = F.struct(F.timestamp_micros(F.lit(anchor)).alias("as_of"), F.lit(r).alias("time_range"))
                parts.append(F.when((F.col("level") == level) & (end > after) & (end <= until), asked))
    held = buckets.select("dimension", "dim_key", "pages_created", "pages_modified", F.inline(F.array_compact(F.array(*parts))))
    return held.groupBy("as_of", *GROUP).agg(
        F.sum("pages_created").alias("pages_created"), F.sum("pages_modified").alias("pages_modified"), F.count(F.lit(1)).alias("buckets")).where(
        "pages_created > 0 OR pages_modified > 0")
