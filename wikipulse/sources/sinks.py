"""Writing events and tallies as JSON documents, and appending them to a log folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions import variants as V
from wikipulse.functions.instants import iso_utc_text


def _json_object_or_text(text_col):
    """JSON object text as the object itself; any other text as a JSON string."""
    return F.when(text_col.isNull(), F.lit(None).cast("variant")).when(
        V.parse_object(text_col).isNotNull(), V.parse_object(text_col)
    ).otherwise(text_col.cast("variant"))


def encode_wire_events(events: DataFrame) -> DataFrame:
    """(event_seq, payload): each event as wire JSON with UpperCamelCase keys; nulls left out."""
    spark = events.sparkSession
    doc = F.struct(
        F.col("page_title").alias("PageTitle"),
        F.col("is_bot").alias("IsBot"),
        F.col("user_name").alias("UserName"),
        iso_utc_text(F.col("event_time"), spark).alias("Date"),
        F.col("lang").alias("Lang"),
        F.col("change_type").alias("Type"),
        F.col("is_revert").alias("IsRevert"),
        _json_object_or_text(F.col("revert_details")).alias("RevertDetails"),
    )
    return events.select("event_seq", F.to_json(doc).alias("payload"))


def encode_tallies(users: DataFrame, pages: DataFrame) -> DataFrame:
    """User and page tallies as the statistics stores hold them, one JSON document per row."""
    group = ["time_range", "dimension", "dim_key"]
    u = users.select(
        F.lit("user").alias("kind"), *group, F.col("user_name").alias("entity"),
        F.to_json(F.struct(F.col("user_name").alias("UserName"), F.col("is_bot").alias("IsBot"),
                           F.col("num_commits").alias("NumCommits"))).alias("payload"))
    p = pages.select(
        F.lit("page").alias("kind"), *group, F.col("page_title").alias("entity"),
        F.to_json(F.struct(F.col("page_title").alias("Title"),
                           F.col("num_modifications").alias("NumModifications"))).alias("payload"))
    return u.unionByName(p)


def publish_payloads(payloads: DataFrame, folder: str) -> None:
    """Append payloads to a log folder as gzip-compressed lines, without keys.

    Appending never rewrites earlier files; like the log it feeds, the folder
    is at-least-once, so appending the same input twice holds it twice.
    """
    payloads.select("payload").write.mode("append").option("compression", "gzip").text(folder)


def read_published(spark, folder: str) -> DataFrame:
    return spark.read.text(folder).select(F.col("value").alias("payload"))


def publish_payloads_kafka(payloads: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None):
    """Append payloads to a Kafka topic, unkeyed and gzip-compressed (batch or stream).

    Needs the Spark Kafka connector on the classpath.  For a stream a
    checkpoint folder is required and the started query is returned.
    """
    out = payloads.select(F.col("payload").alias("value"))
    if out.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).option("kafka.compression.type", "gzip")
                .option("checkpointLocation", checkpoint).start())
    (out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).option("kafka.compression.type", "gzip").save())
    return None
