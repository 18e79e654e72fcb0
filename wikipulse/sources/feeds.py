"""Landed server-sent-event frames of the two change feeds, turned into events.

A frame is (event_seq, feed, event, id, data, received_at).  Only frames of
kind 'message' with more than one character of data carry an event; other
frames are dropped silently.  Message frames are then validated in a fixed
order, and a failing frame is quarantined with the first failing check.
Valid frames become typed events; the language comes from the host of
meta.uri.  Both feeds share one parse of `data`, done once per frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions import variants as V
from wikipulse.functions.instants import parse_iso_instant
from wikipulse.schemas import EVENT_COLUMNS, FEED_EVENT_COLUMNS
from wikipulse.sources import storage
from wikipulse.sources.languages import uri_host, with_language_by_label

RECENT_CHANGE = "recentchange"
PAGE_CREATE = "page-create"
FRAME_REJECT_REASONS = ["bad_id", "bad_data", "missing_uri", "missing_date", "bad_date", "missing_key", "null_bot"]
FRAME_COLUMNS = ["event_seq", "feed", "event", "id", "data", "received_at"]


def message_frames(frames: DataFrame) -> DataFrame:
    """Frames of kind exactly 'message' whose data is longer than one character."""
    return frames.where((F.col("event") == "message") & (F.length("data") > 1))


def classify_frames(frames: DataFrame) -> DataFrame:
    """Message frames with host, typed event fields and a reason (null when valid)."""
    parsed = message_frames(frames).withColumn("_d", V.parse_object(F.col("data")))
    d = F.col("_d")
    rc = F.col("feed") == RECENT_CHANGE
    event_time = parse_iso_instant(V.text(d, "$.meta.dt"))
    missing_rc = (V.is_absent(d, "$.type") | V.is_absent(d, "$.title") | V.is_absent(d, "$.user")
                  | V.is_absent(d, "$.bot"))
    missing_pc = (V.is_absent(d, "$.page_title") | V.is_absent(d, "$.performer")
                  | V.is_absent(d, "$.performer.user_text") | V.is_absent(d, "$.performer.user_is_bot"))
    is_bot = F.when(rc, V.boolean(d, "$.bot")).otherwise(V.boolean(d, "$.performer.user_is_bot"))
    reason = (
        F.when(V.parse_json(F.col("id")).isNull(), "bad_id")
        .when(d.isNull(), "bad_data")
        .when(V.is_absent(d, "$.meta.uri"), "missing_uri")
        .when(V.is_absent(d, "$.meta.dt"), "missing_date")
        .when(event_time.isNull(), "bad_date")
        .when(F.when(rc, missing_rc).otherwise(missing_pc), "missing_key")
        .when(is_bot.isNull(), "null_bot")
    )
    revert_details = F.when(V.is_absent(d, "$.rev_revert_details"), F.lit("")).otherwise(
        V.text_or_json(d, F.col("data"), "$.rev_revert_details"))
    decoded = F.struct(
        reason.alias("reason"),
        (d.isNotNull() & ~V.is_absent(d, "$.meta.uri")).alias("has_uri"),
        uri_host(V.text(d, "$.meta.uri")).alias("host"),
        event_time.alias("event_time"),
        F.when(rc, F.coalesce(V.text(d, "$.type"), F.lit(""))).otherwise(F.lit("")).alias("change_type"),
        F.coalesce(F.when(rc, V.text(d, "$.user")).otherwise(V.text(d, "$.performer.user_text")),
                   F.lit("")).alias("user_name"),
        is_bot.alias("is_bot"),
        F.when(rc, V.text(d, "$.title")).otherwise(V.text(d, "$.page_title")).alias("page_title"),
        F.when(rc, F.lit(None).cast("boolean")).otherwise(
            F.when(V.is_absent(d, "$.rev_is_revert"), F.lit(False)).otherwise(V.boolean(d, "$.rev_is_revert"))
        ).alias("is_revert"),
        F.when(rc, F.lit(None).cast("string")).otherwise(revert_details).alias("revert_details"),
    )
    return parsed.select(*FRAME_COLUMNS, F.inline(F.array(decoded)))


def frame_rejects(frames: DataFrame) -> DataFrame:
    """(event_seq, feed, reason) for message frames that cannot become events."""
    return classify_frames(frames).where(F.col("reason").isNotNull()).select("event_seq", "feed", "reason")


def quarantined_frames(classified: DataFrame) -> DataFrame:
    """Rejected frames kept whole beside their reason."""
    return classified.where(F.col("reason").isNotNull()).select(*FRAME_COLUMNS, "reason")


def valid_feed_events(classified: DataFrame, languages: DataFrame, keep_host: bool = False) -> DataFrame:
    """Typed events of valid frames, with the language by exact host label."""
    valid = classified.where(F.col("reason").isNull())
    events = with_language_by_label(valid, languages)
    return events.select(*FEED_EVENT_COLUMNS, *(["host"] if keep_host else []))


def feed_ingest_events(frames: DataFrame, languages: DataFrame) -> DataFrame:
    """Every valid frame of both feeds as a typed event with its feed; repeats kept."""
    return valid_feed_events(classify_frames(frames), languages)


def normalize_recent_changes(frames: DataFrame, languages: DataFrame) -> DataFrame:
    return feed_ingest_events(frames.where(F.col("feed") == RECENT_CHANGE), languages).select(*EVENT_COLUMNS)


def normalize_page_creates(frames: DataFrame, languages: DataFrame) -> DataFrame:
    return feed_ingest_events(frames.where(F.col("feed") == PAGE_CREATE), languages).select(*EVENT_COLUMNS)


def union_feeds(recent_changes: DataFrame, page_creates: DataFrame) -> DataFrame:
    """Both normalized feeds as one event set, each row tagged with its feed; nothing merged."""
    rc = recent_changes.withColumn("feed", F.lit(RECENT_CHANGE))
    pc = page_creates.withColumn("feed", F.lit(PAGE_CREATE))
    return rc.unionByName(pc).select(*FEED_EVENT_COLUMNS)


def cap_per_feed(events: DataFrame, n: int = 1000, bucket_size: int = 1 << 20) -> DataFrame:
    """The first n events of each feed by event_seq, exactly, without ranking a whole feed in one task.

    event_seq is unique, so a bucket of bucket_size consecutive sequence numbers
    holds at most that many events.  Events per (feed, bucket) are counted, a
    running sum over that small table gives each bucket's starting position,
    and only buckets starting below n are kept (at most n per feed).  Rows are
    then ranked inside their bucket, so every window holds at most one bucket.
    The events are read twice: whole for the counts, and then only up to the end
    of the last bucket kept, a bound that reaches the scan.
    """
    from pyspark.sql import Window

    if n < 0:
        raise ValueError("n must not be negative")
    keyed = events.withColumn("_b", F.floor(F.col("event_seq") / F.lit(bucket_size)).cast("long"))
    per_bucket = keyed.groupBy("feed", "_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("feed").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = storage.checkpointed(per_bucket.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).where(
        F.col("_before") < n).select("feed", "_b", "_before"))
    last = starts.agg(F.max("_b")).first()[0]
    end = 0 if last is None else (last + 1) * bucket_size
    chosen = keyed.where(F.col("event_seq") < end).join(starts, ["feed", "_b"])
    in_bucket = Window.partitionBy("feed", "_b").orderBy("event_seq")
    return chosen.withColumn("_r", F.row_number().over(in_bucket)).where(
        F.col("_r") + F.col("_before") <= n).select(*events.columns)


def cross_feed_pairs(events_with_host: DataFrame) -> DataFrame:
    """Page-create events paired with the matching 'new' recent changes.

    Match: same host, user_name and event_time, and the page-create title equals
    the recent-change title with spaces as underscores.  An equi-join on those
    four keys; null titles never match.
    """
    # Both sides come from one set of events: checkpoint it so frames are parsed once.
    events_with_host = events_with_host.checkpoint()
    pc = events_with_host.where(F.col("feed") == PAGE_CREATE).select(
        F.col("event_seq").alias("pc_seq"), "host", "user_name", "event_time", "page_title")
    rc = events_with_host.where((F.col("feed") == RECENT_CHANGE) & (F.col("change_type") == "new")).select(
        F.col("event_seq").alias("rc_seq"), F.col("host").alias("rc_host"), F.col("user_name").alias("rc_user"),
        F.col("event_time").alias("rc_time"), F.translate(F.col("page_title"), " ", "_").alias("rc_title"))
    cond = ((F.col("host") == F.col("rc_host")) & (F.col("user_name") == F.col("rc_user"))
            & (F.col("event_time") == F.col("rc_time")) & (F.col("page_title") == F.col("rc_title")))
    return pc, rc, cond


def cross_feed_duplicates(events_with_host: DataFrame) -> DataFrame:
    pc, rc, cond = cross_feed_pairs(events_with_host)
    return pc.join(rc, cond, "inner").select("pc_seq", "rc_seq", "host", "page_title", "event_time")


def creations_missing_from_recent_changes(events_with_host: DataFrame) -> DataFrame:
    pc, rc, cond = cross_feed_pairs(events_with_host)
    return pc.join(rc, cond, "left_anti").select(
        F.col("pc_seq").alias("event_seq"), "host", "page_title", "user_name", "event_time")


# DuckDB statement of the same frame handling, over views feed_frames and languages.
FRAMES_SQL = r"""
kept AS (SELECT * FROM feed_frames WHERE event = 'message' AND length(data) > 1),
fparsed AS (
  SELECT *,
    CASE WHEN json_valid(data) AND json_type(data::JSON) = 'OBJECT' THEN data::JSON END AS d,
    (id IS NOT NULL AND json_valid(id)) AS id_ok
  FROM kept
),
ffields AS (
  SELECT *,
    CASE WHEN regexp_full_match(json_extract_string(d, '$.meta.dt'),
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN try_cast(json_extract_string(d, '$.meta.dt') AS TIMESTAMPTZ) END AS ts,
    CASE WHEN feed = 'recentchange' THEN TRY_CAST(json_extract_string(d, '$.bot') AS BOOLEAN)
         ELSE TRY_CAST(json_extract_string(d, '$.performer.user_is_bot') AS BOOLEAN) END AS bot
  FROM fparsed
),
fclassified AS (
  SELECT event_seq, feed, event, id, data, received_at,
    CASE WHEN NOT id_ok THEN 'bad_id'
         WHEN d IS NULL THEN 'bad_data'
         WHEN json_type(d, '$.meta.uri') IS NULL THEN 'missing_uri'
         WHEN json_type(d, '$.meta.dt') IS NULL THEN 'missing_date'
         WHEN ts IS NULL THEN 'bad_date'
         WHEN (feed = 'recentchange' AND (json_type(d, '$.type') IS NULL OR json_type(d, '$.title') IS NULL
                 OR json_type(d, '$.user') IS NULL OR json_type(d, '$.bot') IS NULL))
           OR (feed <> 'recentchange' AND (json_type(d, '$.page_title') IS NULL
                 OR json_type(d, '$.performer') IS NULL OR json_type(d, '$.performer.user_text') IS NULL
                 OR json_type(d, '$.performer.user_is_bot') IS NULL)) THEN 'missing_key'
         WHEN bot IS NULL THEN 'null_bot' END AS reason,
    (d IS NOT NULL AND json_type(d, '$.meta.uri') IS NOT NULL) AS has_uri,
    lower(coalesce(regexp_extract(json_extract_string(d, '$.meta.uri'), '://([^/:?]*)', 1), '')) AS host,
    timezone('UTC', ts) AS event_time,
    CASE WHEN feed = 'recentchange' THEN coalesce(json_extract_string(d, '$.type'), '') ELSE '' END AS change_type,
    coalesce(CASE WHEN feed = 'recentchange' THEN json_extract_string(d, '$.user')
                  ELSE json_extract_string(d, '$.performer.user_text') END, '') AS user_name,
    bot AS is_bot,
    CASE WHEN feed = 'recentchange' THEN json_extract_string(d, '$.title')
         ELSE json_extract_string(d, '$.page_title') END AS page_title,
    CASE WHEN feed = 'recentchange' THEN NULL
         WHEN json_type(d, '$.rev_is_revert') IS NULL THEN false
         ELSE TRY_CAST(json_extract_string(d, '$.rev_is_revert') AS BOOLEAN) END AS is_revert,
    CASE WHEN feed = 'recentchange' THEN NULL
         WHEN json_type(d, '$.rev_revert_details') IS NULL THEN ''
         WHEN json_type(d, '$.rev_revert_details') = 'NULL' THEN NULL
         WHEN json_type(d, '$.rev_revert_details') = 'VARCHAR' THEN json_extract_string(d, '$.rev_revert_details')
         ELSE json_extract(d, '$.rev_revert_details')::VARCHAR END AS revert_details
  FROM ffields
),
fevents AS (
  SELECT c.event_seq, c.feed, c.event_time, c.change_type, coalesce(l.name, 'English') AS lang,
         c.user_name, c.is_bot, c.page_title, c.is_revert, c.revert_details, c.host
  FROM fclassified c LEFT JOIN languages l ON l.code = split_part(c.host, '.', 1)
  WHERE c.reason IS NULL
)
"""
