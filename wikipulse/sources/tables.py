"""Reading the landed tables by path, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wikipulse import schemas


def read_table(spark: SparkSession, path: str, schema: StructType, streaming: bool = False,
               fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan a table with a declared schema; as a file stream when streaming is set.

    A stream needs a folder or a glob; each new file is picked up once.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # JSON objects may repeat a key
    if streaming:
        reader = spark.readStream.schema(schema).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(path)
    return spark.read.schema(schema).format(fmt).load(path)


def read_event_log(spark: SparkSession, path: str, streaming: bool = False, **kw) -> DataFrame:
    return read_table(spark, path, schemas.EVENT_LOG, streaming, **kw)


def read_feed_frames(spark: SparkSession, path: str, streaming: bool = False, **kw) -> DataFrame:
    return read_table(spark, path, schemas.FEED_FRAMES, streaming, **kw)


def read_api_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.API_REQUESTS)


def read_languages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LANGUAGES)


def read_event_log_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True,
                         starting_offsets: str = "latest") -> DataFrame:
    """The change-event topic read from Kafka, as landed-log records.

    Kafka's (offset, partition, timestamp, value) become (log_offset,
    log_partition, log_time, payload); with no saved position the read starts
    at the latest offset.  Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return records_from_kafka(raw)


def records_from_kafka(raw: DataFrame) -> DataFrame:
    from pyspark.sql import functions as F

    return raw.select(
        F.col("offset").alias("log_offset"), F.col("partition").alias("log_partition"),
        F.col("timestamp").alias("log_time"), F.col("value").cast("string").alias("payload"))
