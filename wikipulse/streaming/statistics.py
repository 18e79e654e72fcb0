"""Streaming statistics from the event log: running counts, tallies, buckets and windows.

Every job reads the log as a file stream, decodes each record once, drops
copies by log_offset (streaming dropDuplicates; like the source, nothing
expires, so the offset state grows with the log and lies on disk, in RocksDB), and keeps its totals in Spark's state store.  After each
micro-batch the changed totals are written as a change batch (see changes),
so a stop, restart from the checkpoint or replay leaves the final snapshot
equal to the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions.instants import MICROS_PER_MINUTE, ceil_to, epoch_micros
from wikipulse.operators.dimensions import with_dimension_keys
from wikipulse.operators.ranges import RANGES, TRAILING_LENGTH, check_mode, range_flags, widest_range
from wikipulse.operators.ranking import page_order, top_k, top_pages, top_users, user_order
from wikipulse.operators.statistics import GROUP
from wikipulse.schemas import EVENT_COLUMNS
from wikipulse.sources import storage
from wikipulse.sources.event_log import classify_records, drop_copies
from wikipulse.streaming.changes import change_writer, check_params, read_latest, run_to_completion, state_on_disk


def stream_events(records: DataFrame, keep_log_columns: bool = False) -> DataFrame:
    """Valid events of a record stream, one per log_offset across all micro-batches."""
    extra = ["log_partition", "log_time"] if keep_log_columns else []
    valid = classify_records(records).where(F.col("reason").isNull()).select(*EVENT_COLUMNS, *extra)
    return drop_copies(valid)


def stream_rejects(records: DataFrame) -> DataFrame:
    rejects = classify_records(records).where(F.col("reason").isNotNull()).select(
        "log_offset", "log_partition", "reason", "payload")
    return drop_copies(rejects)


def start_updates(df: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None):
    """Start an aggregation whose changed totals go to folder after every micro-batch; its state lies on disk."""
    writer = df.writeStream.outputMode("update").foreachBatch(change_writer(folder)).option("checkpointLocation", checkpoint)
    with state_on_disk(df.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def _unpivot(wide: DataFrame, keys: list[str], fields: dict[str, str]) -> DataFrame:
    per_range = [
        F.struct(F.lit(r).alias("time_range"), *[F.col(f"{src}_{r}").alias(dst) for dst, src in fields.items()])
        for r in RANGES
    ]
    return wide.select(*keys, F.inline(F.array(*per_range)))


def _flagged(events: DataFrame, as_of, mode: str, columns: list[str]) -> DataFrame:
    flags = range_flags(F.col("event_time"), as_of, mode)
    return with_dimension_keys(events.where(widest_range(F.col("event_time"), as_of, mode)).select(
        *columns, "lang", "is_bot", *[flags[r].alias(f"_in_{r}") for r in RANGES]))


def running_count_updates(events: DataFrame, as_of, mode: str) -> DataFrame:
    """Streaming counts per range and group; each micro-batch emits only the totals that it changed."""
    keyed = _flagged(events.where(F.col("change_type").isin("new", "edit")), as_of, mode, ["change_type"])
    ranges = F.array_compact(F.array(*[F.when(F.col(f"_in_{r}"), F.lit(r)) for r in RANGES]))
    return keyed.withColumn("time_range", F.explode(ranges)).groupBy("dimension", "dim_key", "time_range").agg(
        F.count_if(F.col("change_type") == "new").alias("pages_created"),
        F.count_if(F.col("change_type") == "edit").alias("pages_modified"))


def running_tally_updates(events: DataFrame, as_of, mode: str, entity: str) -> DataFrame:
    """Streaming full tallies of users or pages per range and group, with the latest flag."""
    keyed = _flagged(events, as_of, mode, [entity, "event_seq"])
    aggs = []
    for r in RANGES:
        inr = F.col(f"_in_{r}")
        seq = F.when(inr, F.col("event_seq"))
        aggs.append(F.count_if(inr).alias(f"n_{r}"))
        aggs.append(F.max_by("is_bot", seq).alias(f"b_{r}"))
        aggs.append(F.max(seq).alias(f"s_{r}"))
    wide = keyed.groupBy("dimension", "dim_key", entity).agg(*aggs)
    long = _unpivot(wide, ["dimension", "dim_key", entity], {"n": "n", "b": "b", "s": "s"})
    return long.select("dimension", "dim_key", entity, "time_range", F.col("n").alias("score"),
                       F.col("b").alias("is_bot"), F.col("s").alias("last_seq"))


DECODED_SCHEMA = (
    "log_offset long, log_partition int, log_time timestamp, reason string, event_time timestamp, "
    "change_type string, lang string, user_name string, is_bot boolean, page_title string, "
    "is_revert boolean, revert_details string, payload string"
)


def decoded_records(records: DataFrame) -> DataFrame:
    """Each record of a stream decoded once, copies dropped by offset; rejects keep their payload."""
    classified = classify_records(records).select(
        "log_offset", "log_partition", "log_time", "reason", *EVENT_COLUMNS[1:],
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"))
    return classified.dropDuplicates(["log_offset"])


def decode_to_folder(records: DataFrame, folder: str, trigger: dict | None = None, wait: bool = True):
    """Append each record of a stream, decoded once and without copies, to folder/decoded."""
    with state_on_disk(spark := records.sparkSession):
        storage.make_folder(spark, f"{folder}/decoded")
        q = decoded_records(records).writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", f"{folder}/_checkpoints/decoded").trigger(
            **(trigger or {"availableNow": True})).start(f"{folder}/decoded")
    if wait:
        run_to_completion(q)
    return q


def read_decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """The valid events of a decoded folder, as typed events."""
    decoded = spark.read.schema(DECODED_SCHEMA).parquet(f"{folder}/decoded")
    return decoded.where(F.col("reason").isNull()).select(F.col("log_offset").alias("event_seq"), *EVENT_COLUMNS[1:])


def stream_decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """The valid events of a decoded folder as a stream, so several totals share one parse and one offset state."""
    storage.make_folder(spark, f"{folder}/decoded")
    decoded = spark.readStream.schema(DECODED_SCHEMA).parquet(f"{folder}/decoded")
    return decoded.where(F.col("reason").isNull()).select(F.col("log_offset").alias("event_seq"), *EVENT_COLUMNS[1:])


class StatisticsStream:
    """The 48 results kept current from a record stream, under one output folder.

    Two layers.  The first query parses every record once, drops copies by
    offset and appends the decoded rows to decoded/ (a file sink, exactly once);
    rejected rows stay there with their reason and payload, as the quarantine.
    The second layer streams decoded/ into three aggregations whose changed
    totals go to counts/, users/ and pages/ (change logs).  _checkpoints/ holds
    every query's progress and state.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of, mode: str = "trailing"):
        check_mode(mode)
        self.spark, self.folder, self.as_of, self.mode = spark, folder.rstrip("/"), as_of, mode

    def _check(self):
        from wikipulse.functions.instants import to_utc_datetime

        check_params(self.spark, self.folder, {"as_of": to_utc_datetime(self.as_of).isoformat(), "mode": self.mode})

    def _decode_query(self, records: DataFrame, trigger: dict | None):
        return decode_to_folder(records, self.folder, trigger, wait=False)

    def _aggregate_queries(self, trigger: dict | None, parts):
        events = stream_decoded_events(self.spark, self.folder)
        cp = f"{self.folder}/_checkpoints"
        queries = []
        if "counts" in parts:
            queries.append(start_updates(running_count_updates(events, self.as_of, self.mode),
                                  f"{self.folder}/counts", f"{cp}/counts", trigger))
        if "users" in parts:
            queries.append(start_updates(running_tally_updates(events, self.as_of, self.mode, "user_name"),
                                  f"{self.folder}/users", f"{cp}/users", trigger))
        if "pages" in parts:
            queries.append(start_updates(running_tally_updates(events, self.as_of, self.mode, "page_title"),
                                  f"{self.folder}/pages", f"{cp}/pages", trigger))
        return queries

    def start(self, records: DataFrame, trigger: dict, parts=("counts", "users", "pages")):
        """Start all queries for continuous running (for example trigger={"processingTime": "1 minute"})."""
        self._check()
        return [self._decode_query(records, trigger)] + self._aggregate_queries(trigger, parts)

    def run(self, records: DataFrame, parts=("counts", "users", "pages")) -> None:
        """Process everything available through both layers, then stop."""
        self._check()
        run_to_completion(self._decode_query(records, None))
        for q in self._aggregate_queries(None, parts):
            run_to_completion(q)

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(DECODED_SCHEMA).parquet(f"{self.folder}/decoded").where(
            F.col("reason").isNotNull()).select("log_offset", "log_partition", "reason", "payload")

    def counts(self) -> DataFrame:
        snap = read_latest(self.spark, f"{self.folder}/counts", ["time_range", "dimension", "dim_key"])
        return snap.where((F.col("pages_created") > 0) | (F.col("pages_modified") > 0)).select(
            *GROUP, "pages_created", "pages_modified")

    def user_tallies(self) -> DataFrame:
        snap = read_latest(self.spark, f"{self.folder}/users", ["time_range", "dimension", "dim_key", "user_name"])
        return snap.where(F.col("score") > 0).select(*GROUP, "user_name", "is_bot",
                                                     F.col("score").alias("num_commits"))

    def page_tallies(self) -> DataFrame:
        snap = read_latest(self.spark, f"{self.folder}/pages", ["time_range", "dimension", "dim_key", "page_title"])
        return snap.where(F.col("score") > 0).select(*GROUP, "page_title", F.col("score").alias("num_modifications"))

    def leaderboard(self, entity: str = "users", k: int = 5) -> DataFrame:
        """Rank the merged snapshot (never one micro-batch): (G, rank, entity, is_bot, score)."""
        if entity == "users":
            return top_users(self.user_tallies(), k).select(
                *GROUP, "rank", F.col("user_name").alias("entity"), "is_bot", F.col("num_commits").alias("score"))
        if entity == "pages":
            return top_pages(self.page_tallies(), k).select(
                *GROUP, "rank", F.col("page_title").alias("entity"), F.lit(None).cast("boolean").alias("is_bot"),
                F.col("num_modifications").alias("score"))
        raise ValueError("entity must be 'users' or 'pages'")


def live_bucket_updates(events: DataFrame) -> DataFrame:
    """Counts per group and minute (bucket_end = event_time rounded up to a whole minute)."""
    keyed = with_dimension_keys(events.withColumn("bucket_end", ceil_to(F.col("event_time"), MICROS_PER_MINUTE)))
    return keyed.groupBy(*BUCKET_KEYS).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("change_type") == "new").alias("pages_created"),
        F.count_if(F.col("change_type") == "edit").alias("pages_modified"),
        F.max("event_seq").alias("max_event_seq"))


BUCKET_KEYS = ["bucket_end", "dimension", "dim_key"]
# The full tallies per minute: whose events they count, and the name of the count.
TALLIES = {"users": ("user_name", "num_commits"), "pages": ("page_title", "num_modifications")}


def _start_tallies(events: DataFrame, folder: str, checkpoint: str, entity: str, score: str, trigger: dict | None):
    """Start a query that writes the tallies of each micro-batch as one slice.

    Tallies of slices add up, so no state is kept between micro-batches, and a
    replayed micro-batch replaces its own slice.  They are kept by language and
    bot flag, from which every group follows on read.
    """
    def write(batch: DataFrame, number: int) -> None:
        batch.groupBy("bucket_end", "lang", "is_bot", entity).agg(F.count(F.lit(1)).alias(score), F.max("event_seq").alias("last_seq")).write.mode(
            "overwrite").parquet(f"{folder}/slice={number}")

    minutes = events.select(ceil_to(F.col("event_time"), MICROS_PER_MINUTE).alias("bucket_end"), "lang", "is_bot", entity, "event_seq")
    return minutes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def run_live_buckets(spark: SparkSession, records: DataFrame, folder: str, trigger: dict | None = None,
                     wait: bool = True, parts=("counts", "users", "pages")):
    """Keep per-minute buckets of counts and tallies current; answer any trailing range on read.

    Records are decoded once into folder/decoded, from which all buckets stream.
    """
    queries = [decode_to_folder(records, folder, trigger, wait)]
    events = stream_decoded_events(spark, folder)
    for name in parts:
        own, checkpoint = f"{folder}/{name}", f"{folder}/_checkpoints/{name}"
        if name == "counts":
            queries.append(start_updates(live_bucket_updates(events), own, checkpoint, trigger))
        else:
            queries.append(_start_tallies(events, own, checkpoint, *TALLIES[name], trigger))
        if wait:
            run_to_completion(queries[-1])
    return queries


def read_live_buckets(spark: SparkSession, folder: str, table: str = "counts") -> DataFrame:
    """The counts of every group and minute, or the tallies of users or pages by minute, language and bot flag, which add up."""
    if table == "counts":
        return read_latest(spark, f"{folder}/{table}", BUCKET_KEYS)
    return spark.read.parquet(f"{folder}/{table}").drop("slice")


def trailing_from_buckets(buckets: DataFrame, as_of, length) -> DataFrame:
    """Trailing counts for a whole-minute anchor: sum buckets with as_of - length < bucket_end <= as_of."""
    from wikipulse.functions.instants import instant_literal

    sel = buckets.where((F.col("bucket_end") > instant_literal(as_of, -length))
                        & (F.col("bucket_end") <= instant_literal(as_of)))
    return sel.groupBy("dimension", "dim_key").agg(
        F.sum("pages_created").alias("pages_created"), F.sum("pages_modified").alias("pages_modified"),
        F.sum("events").alias("events"))


def hourly_window_updates(events: DataFrame) -> DataFrame:
    """Per language and event-time hour [start, start + 1h): events, creations and edits."""
    return events.where(F.col("lang").isNotNull()).groupBy(F.window("event_time", "1 hour"), "lang").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("change_type") == "new").alias("pages_created"),
        F.count_if(F.col("change_type") == "edit").alias("pages_modified"),
    ).select(F.col("window.start").alias("window_start"), "lang", "events", "pages_created", "pages_modified")


def sliding_window_updates(events: DataFrame) -> DataFrame:
    """Per bot flag, one-hour windows starting every ten minutes: events, creations and edits."""
    return events.groupBy(F.window("event_time", "60 minutes", "10 minutes"), "is_bot").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("change_type") == "new").alias("pages_created"),
        F.count_if(F.col("change_type") == "edit").alias("pages_modified"),
    ).select(F.col("window.start").alias("window_start"), "is_bot", "events", "pages_created", "pages_modified")


def run_window_counts(records: DataFrame, folder: str, kind: str = "hourly", trigger: dict | None = None,
                      wait: bool = True):
    """Keep hourly (per language) or sliding (per bot flag) window counts current from the stream."""
    events = stream_events(records)
    df = hourly_window_updates(events) if kind == "hourly" else sliding_window_updates(events)
    q = start_updates(df, folder, f"{folder}/_checkpoints", trigger)
    if wait:
        run_to_completion(q)
    return q


def watermarked_hourly_counts(records: DataFrame, folder: str, lateness: str = "2 hours",
                              trigger: dict | None = None, wait: bool = True):
    """Final hourly creation and edit counts per language, appended once each hour's window closes.

    The watermark trails the largest event time seen by `lateness`; events older
    than the watermark are dropped and window state is expired once the
    watermark passes the window end, so state stays bounded.
    """
    valid = classify_records(records).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    # With the event time in the key (copies are identical), dedup state expires with the watermark.
    events = valid.withWatermark("event_time", lateness).dropDuplicates(["event_seq", "event_time"])
    counts = events.where(F.col("lang").isNotNull()).groupBy(F.window("event_time", "1 hour"), "lang").agg(
        F.count_if(F.col("change_type") == "new").alias("pages_created"),
        F.count_if(F.col("change_type") == "edit").alias("pages_modified"),
    ).select(F.col("window.start").alias("window_start"), "lang", "pages_created", "pages_modified")
    trig = trigger or {"availableNow": True}
    q = counts.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", f"{folder}/_checkpoints").trigger(**trig).start(f"{folder}/out")
    if wait:
        run_to_completion(q)
    return q


def trailing_counts_from_buckets(buckets: DataFrame, as_of) -> DataFrame:
    """The counts table (all four trailing ranges) for a whole-minute anchor, from per-minute buckets.

    A bucket covers (bucket_end - 1 minute, bucket_end], so for a whole-minute
    anchor the buckets with as_of - L < bucket_end <= as_of hold exactly the
    events of the range.
    """
    if epoch_micros(as_of) % MICROS_PER_MINUTE:
        raise ValueError("buckets answer whole-minute anchors only")
    flags = range_flags(F.col("bucket_end"), as_of, "trailing")
    sel = buckets.where(widest_range(F.col("bucket_end"), as_of, "trailing"))
    aggs = []
    for r in RANGES:
        aggs.append(F.sum(F.when(flags[r], F.col("pages_created")).otherwise(0)).alias(f"c_{r}"))
        aggs.append(F.sum(F.when(flags[r], F.col("pages_modified")).otherwise(0)).alias(f"m_{r}"))
    wide = sel.groupBy("dimension", "dim_key").agg(*aggs)
    long = _unpivot(wide, ["dimension", "dim_key"], {"pages_created": "c", "pages_modified": "m"})
    return long.where((F.col("pages_created") > 0) | (F.col("pages_modified") > 0)).select(
        *GROUP, F.col("pages_created").cast("long").alias("pages_created"),
        F.col("pages_modified").cast("long").alias("pages_modified"))


def _bucket_board(buckets: DataFrame, anchors: list[int], entity: str, score: str, flagged: bool, order: list, k: int) -> DataFrame:
    """The top k of one kind of entity for every anchor (epoch microseconds), range and group."""
    length = {r: int(TRAILING_LENGTH[r].total_seconds()) * 1_000_000 for r in RANGES}
    end = F.unix_micros("bucket_end")
    answered = buckets.withColumn("anchor", F.explode(F.array(*[F.lit(a) for a in anchors]))).where(
        (end <= F.col("anchor")) & (end > F.col("anchor") - length["month"]))
    inside = {r: end > F.col("anchor") - length[r] for r in RANGES}
    # Minutes are summed before the groups fan out.
    summed = with_dimension_keys(answered.groupBy("anchor", "lang", "is_bot", entity).agg(
        *[F.sum(F.when(inside[r], F.col(score)).otherwise(0)).alias(f"n_{r}") for r in RANGES],
        *[F.max(F.when(inside[r], F.col("last_seq"))).alias(f"s_{r}") for r in RANGES]))
    wide = summed.groupBy("anchor", "dimension", "dim_key", entity).agg(
        *[F.sum(f"n_{r}").alias(f"n_{r}") for r in RANGES],
        *[(F.max_by("is_bot", f"s_{r}") if flagged else F.lit(None).cast("boolean")).alias(f"b_{r}") for r in RANGES])
    tallies = _unpivot(wide, ["anchor", "dimension", "dim_key", entity], {score: "n", "is_bot": "b"}).where(F.col(score) > 0)
    return top_k(tallies, order, k, ["anchor", *GROUP]).select(
        F.timestamp_micros("anchor").alias("as_of"), F.lit("users" if flagged else "pages").alias("board"), *GROUP, "rank",
        F.col(entity).alias("entity"), "is_bot", F.col(score).cast("long").alias("score"))


def leaderboards_from_buckets(users: DataFrame, pages: DataFrame, anchors: list, k: int = 5) -> DataFrame:
    """Leaderboards for any whole-minute anchors, from per-minute tallies (see `read_live_buckets`) and in one pass over them.

    (as_of, board, time_range, dimension, dim_key, rank, entity, is_bot, score);
    `board` is users or pages.  An anchor given twice counts once.
    """
    micros = sorted({epoch_micros(a) for a in anchors})
    if not micros or any(a % MICROS_PER_MINUTE for a in micros):
        raise ValueError("leaderboards need at least one anchor, each a whole minute")
    return _bucket_board(users, micros, "user_name", "num_commits", True, user_order(), k).unionByName(
        _bucket_board(pages, micros, "page_title", "num_modifications", False, page_order(), k))
