"""Folding a new slice of the event log into stored statistics snapshots.

A snapshot version records, per log partition, the highest offset merged so
far (offsets are merged in order per partition, as a consumer commits them).
Merging a slice keeps only its records above those offsets, computes the
slice's counts and tallies, and adds them to the stored ones by a union and
one grouping per table: counts and tallies add up, and a user's bot flag
comes from the larger last_seq of either side.  The result is committed as a
new version, so readers see the old or the new snapshot whole, and merging
the same slice again finds nothing new and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.operators.ranges import widest_range
from wikipulse.operators.statistics import count_table, page_tally_table, user_tally_table
from wikipulse.plans.statistics_build import stage_log, staged_events
from wikipulse.sources import storage
from wikipulse.sources.snapshots import SnapshotStore


def _max_offsets(records: DataFrame) -> dict[str, int]:
    # One number for each partition of the topic, which travels in the commit marker.
    rows = records.groupBy("log_partition").agg(F.max("log_offset").alias("m")).collect()
    return {str(r["log_partition"]): int(r["m"]) for r in rows}


def _tables(spark: SparkSession, records: DataFrame, as_of, mode: str, folder: str) -> dict[str, DataFrame]:
    """The statistics of records, which are decoded once, into folder."""
    window = widest_range(F.col("event_time"), as_of, mode)
    events = staged_events(stage_log(spark, records, folder, keep_events=window)).where(window)
    return {
        "counts": count_table(events, as_of, mode),
        "users": user_tally_table(events, as_of, mode, with_last_seq=True),
        "pages": page_tally_table(events, as_of, mode),
    }


def publish_base(spark: SparkSession, store: SnapshotStore, records: DataFrame, as_of, mode: str = "trailing") -> str:
    """Store statistics of records as a snapshot that remembers their offsets."""
    with storage.passing_folder(spark, "staged-log") as folder:
        path = store.write_version(as_of, mode, _tables(spark, records, as_of, mode, folder))
    store.commit(as_of, mode, path, {"merged_offsets": _max_offsets(records)})
    return path


def _unmerged(records: DataFrame, merged: dict[str, int]) -> DataFrame:
    if not merged:
        return records
    bound = F.create_map(*[x for k, v in merged.items() for x in (F.lit(int(k)), F.lit(v))])
    return records.where(F.col("log_offset") > F.coalesce(F.element_at(bound, F.col("log_partition")), F.lit(-1)))


def merge_slice(spark: SparkSession, store: SnapshotStore, records: DataFrame, as_of,
                mode: str = "trailing") -> dict[str, DataFrame]:
    """Merge a slice of the log into the latest snapshot; return the merged tables read back."""
    found = store.latest(as_of, mode)
    if found is None:
        raise FileNotFoundError("no snapshot to merge into")
    path, meta = found
    merged = meta.get("merged_offsets", {})
    fresh = _unmerged(records, merged)
    offsets = _max_offsets(fresh)
    if offsets:
        with storage.passing_folder(spark, "staged-log") as folder:
            old = store.read_tables(as_of, mode, ("counts", "users", "pages"))
            delta = _tables(spark, fresh, as_of, mode, folder)
            g = ["time_range", "dimension", "dim_key"]
            counts = old["counts"].unionByName(delta["counts"]).groupBy(*g).agg(
                F.sum("pages_created").alias("pages_created"), F.sum("pages_modified").alias("pages_modified"))
            users = old["users"].unionByName(delta["users"]).groupBy(*g, "user_name").agg(
                F.sum("num_commits").alias("num_commits"), F.max_by("is_bot", "last_seq").alias("is_bot"),
                F.max("last_seq").alias("last_seq")).select(*g, "user_name", "is_bot", "num_commits", "last_seq")
            pages = old["pages"].unionByName(delta["pages"]).groupBy(*g, "page_title").agg(
                F.sum("num_modifications").alias("num_modifications"))
            new_path = store.write_version(as_of, mode, {"counts": counts, "users": users, "pages": pages})
        combined = dict(merged)
        for k, v in offsets.items():
            combined[k] = max(v, combined.get(k, v))
        store.commit(as_of, mode, new_path, {"merged_offsets": combined}, base=meta["commit"])
    return store.read_tables(as_of, mode, ("counts", "users", "pages"))
