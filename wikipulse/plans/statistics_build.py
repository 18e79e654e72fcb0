"""Batch job: event log to stored statistics for one anchor and mode.

1. Decode every landed record once (one JSON parse per row), drop copies by
   log_offset, and write the result as a staged table in the shared working
   folder.  Rejects keep their payload; valid rows keep only typed columns.
   The staged table cuts the lineage: the three aggregations below and the
   quarantine all read it instead of re-parsing JSON, and a lost executor
   never sends work back to the raw log.
2. Compute counts, user tallies and page tallies (statistics_cube).
3. Publish them with the rejects as one snapshot version, partitioned by
   time_range and dimension, with as_of and mode in the commit marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.operators.ranges import check_mode, widest_range
from wikipulse.operators.statistics import COUNT_COLUMNS, count_table, page_tally_table, user_tally_table
from wikipulse.schemas import EVENT_COLUMNS
from wikipulse.sources import storage
from wikipulse.sources.event_log import classify_records, drop_copies
from wikipulse.sources.snapshots import SnapshotStore


def stage_log(spark: SparkSession, records: DataFrame, folder: str, keep_events=None) -> DataFrame:
    """Decode and deduplicate the log once into a staged table; return it read back.

    keep_events: an optional predicate on event columns; valid events outside it
    are not staged (rejects always are).  Copies are identical, so filtering
    before dropping them is exact.
    """
    classified = classify_records(records)
    if keep_events is not None:
        classified = classified.where(F.col("reason").isNotNull() | keep_events)
    staged = classified.select(
        "log_offset", "log_partition", "log_time", "reason", *EVENT_COLUMNS[1:],
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
    )
    staged = drop_copies(staged)
    staged.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def staged_events(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNull()).select(
        F.col("log_offset").alias("event_seq"), *EVENT_COLUMNS[1:], "log_partition", "log_time"
    )


def staged_rejects(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNotNull()).select("log_offset", "log_partition", "reason", "payload")


def build_statistics(spark: SparkSession, records: DataFrame, store_root: str, as_of,
                     mode: str = "trailing", extra: dict | None = None) -> dict[str, DataFrame]:
    """Run the job and return the committed tables read back: counts, users, pages, rejects; `extra` is kept with the commit."""
    check_mode(mode)
    window = widest_range(F.col("event_time"), as_of, mode)
    store = SnapshotStore(spark, store_root)
    with storage.passing_folder(spark, "staged-log") as folder:
        staged = stage_log(spark, records, folder, keep_events=window)
        events = staged_events(staged).where(window)
        store.publish(as_of, mode, {
            "counts": count_table(events, as_of, mode),
            "users": user_tally_table(events, as_of, mode, with_last_seq=True),
            "pages": page_tally_table(events, as_of, mode),
            "rejects": staged_rejects(staged),
        }, extra)
    return store.read_tables(as_of, mode, ("counts", "users", "pages", "rejects"))


def stored_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return tables["counts"].select(*COUNT_COLUMNS)


def publish_statistics(spark: SparkSession, events: DataFrame, store_root: str, as_of,
                       mode: str = "trailing") -> dict[str, DataFrame]:
    """Compute and store the three statistics tables from typed events; return them read back."""
    check_mode(mode)
    events = events.where(widest_range(F.col("event_time"), as_of, mode))
    store = SnapshotStore(spark, store_root)
    store.publish(as_of, mode, {
        "counts": count_table(events, as_of, mode),
        "users": user_tally_table(events, as_of, mode, with_last_seq=True),
        "pages": page_tally_table(events, as_of, mode),
    })
    return store.read_tables(as_of, mode, ("counts", "users", "pages"))
