"""Schemas of the landed tables and of the typed change event."""

from pyspark.sql import types as T

EVENT_LOG = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

FEED_FRAMES = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("path", T.StringType()),
])

LANGUAGES = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

# The typed change event, in column order.
EVENT_COLUMNS = [
    "event_seq", "event_time", "change_type", "lang", "user_name",
    "is_bot", "page_title", "is_revert", "revert_details",
]

EVENT = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("is_revert", T.BooleanType()),
    T.StructField("revert_details", T.StringType()),
])

# Feed events carry the feed name after the sequence number.
FEED_EVENT_COLUMNS = ["event_seq", "feed"] + EVENT_COLUMNS[1:]
