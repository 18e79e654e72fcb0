"""Dropping redelivered records from the log stream.

Rows with the same log_offset are one record.  Records with equal payload text
are taken in (log_time, log_offset) order, and a record is kept unless a kept
record with that payload has a log_time within the ten minutes before (or at)
its own.  Records without a payload or a time are all kept, once per offset.

`run_redelivery` judges records as they arrive.  What it keeps of each payload
is stored by UTC day.  A new record reopens its payload's day from its own time
on, and the next day only if the last record kept before midnight changes.  So a
run reads its own records and what the same days hold of the same payloads, and
the result is the same for any arrival order, batching, restart or replay.

`kept_records` applies the rule to a whole table at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.sources import storage
from wikipulse.streaming.changes import run_to_completion

HORIZON_MICROS = 10 * 60 * 1_000_000
_DAY_MICROS = 24 * 60 * 60 * 1_000_000
_BLOCK = "digest binary, day long, kept array<struct<t:long,log_offset:long>>, was long, batch_id int, step int"


def _digest(payload: Column) -> Column:
    """160 bits of the payload's SHA-256, as bytes: most of what is sorted and joined is digests, so their size counts."""
    return F.unhex(F.substring(F.sha2(payload, 256), 1, 40))


def _keep_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that the rule keeps of rows sorted by payload, day and time; `last` is the time kept before a day's first row."""
    current = last = None
    for batch in batches:
        kept = []
        for digest, day, t, carried in zip(*[batch.column(c).to_pylist() for c in ("digest", "day", "t", "last")]):
            if (digest, day) != current:
                current, last = (digest, day), carried
            kept.append(last is None or t - last > HORIZON_MICROS)
            last = t if kept[-1] else last
        yield batch.filter(pa.array(kept, pa.bool_()))


def _stored_days(spark: SparkSession, folder: str, number: int | None = None, step: int = 0) -> DataFrame:
    """(digest, day, kept): the newest state of each payload's day, as it was before a step of a micro-batch if one is given."""
    if not storage.exists(spark, f"{folder}/kept"):
        return spark.createDataFrame([], "digest binary, day long, kept array<struct<t:long,log_offset:long>>")
    states = spark.read.schema(_BLOCK).parquet(f"{folder}/kept")
    if number is not None:
        states = states.where((F.col("batch_id") < number) | ((F.col("batch_id") == number) & (F.col("step") < step)))
    return states.groupBy("digest", "day").agg(F.max_by("kept", F.struct("batch_id", "step")).alias("kept"))


def _judge_days(spark: SparkSession, folder: str, reopened: DataFrame, days: list[int], number: int, step: int) -> DataFrame:
    """Judge the reopened days (digest, day, since) anew from `since` on; returns the following days that this reopens."""
    landed = spark.read.parquet(f"{folder}/landed").where(F.col("batch_id") <= number)
    stored = _stored_days(spark, folder, number, step).where(F.col("day").isin(sorted({d - back for d in days for back in (0, 1)})))
    before = stored.select("digest", (F.col("day") + 1).alias("day"), F.element_at("kept", -1)["t"].alias("eve"))
    none = F.expr("CAST(array() AS array<struct<t:bigint,log_offset:bigint>>)")
    known = storage.checkpointed(reopened.join(stored, ["digest", "day"], "left").join(before, ["digest", "day"], "left").select(
        "digest", "day", "since", "eve", F.try_element_at("kept", F.lit(-1))["t"].alias("was"),
        F.coalesce(F.filter("kept", lambda k: k["t"] < F.col("since")), none).alias("held")))
    carried = known.select("digest", "day", "since", F.coalesce(F.try_element_at("held", F.lit(-1))["t"], "eve").alias("last"))
    rows = landed.where(F.col("day").isin(days)).select("digest", "day", "t", "log_offset").join(carried, ["digest", "day"]).where(
        F.col("t") >= F.col("since")).select("digest", "day", "t", "log_offset", "last")
    kept = rows.repartition("digest", "day").sortWithinPartitions("digest", "day", "t", "log_offset").mapInArrow(_keep_apart, rows.schema)
    fresh = kept.groupBy("digest", "day").agg(F.array_sort(F.collect_list(F.struct("t", "log_offset"))).alias("fresh"))  # at most 144 a day
    target = f"{folder}/kept/batch_id={number}/step={step}"
    known.join(fresh, ["digest", "day"], "left").select("digest", "day", F.concat("held", F.coalesce("fresh", none)).alias("kept"), "was").write.mode(
        "overwrite").parquet(target)
    now, midnight = F.try_element_at("kept", F.lit(-1))["t"], (F.col("day") + 1) * _DAY_MICROS
    moved = spark.read.parquet(target).where(~now.eqNullSafe(F.col("was")) & (F.greatest(now, "was") >= midnight - HORIZON_MICROS)).select(
        "digest", (F.col("day") + 1).alias("day"), midnight.alias("since"))
    return moved.join(landed.where(F.col("day").isin([d + 1 for d in days])).select("digest", "day"), ["digest", "day"], "left_semi")


def judge_batch(spark: SparkSession, folder: str, records: DataFrame, number: int) -> None:
    """Land the records of micro-batch `number` and judge the days of the payloads that they bring.

    Days that follow each other are judged at once.  Only a payload repeated
    across midnight takes another step, one for each such midnight in a row.
    """
    t = F.unix_micros("log_time")
    records.select("log_offset", "log_partition", "log_time", "payload", t.alias("t"), F.floor(t / _DAY_MICROS).alias("day"),
                   F.when(t.isNotNull(), _digest(F.col("payload"))).alias("digest")).write.mode("overwrite").parquet(f"{folder}/landed/batch_id={number}")
    new = spark.read.parquet(f"{folder}/landed/batch_id={number}")
    reopened, step = new.where("digest IS NOT NULL").groupBy("digest", "day").agg(F.min("t").alias("since")), 0
    while days := [r.day for r in reopened.select("day").distinct().collect()]:  # one number for each calendar day
        reopened, step = storage.checkpointed(_judge_days(spark, folder, reopened, days, number, step)), step + 1


def run_redelivery(records: DataFrame, folder: str, trigger: dict | None = None, wait: bool = True):
    """Judge a stream of log records under folder; a later run resumes where this one stopped.  Returns the query."""
    query = records.writeStream.foreachBatch(lambda batch, number: judge_batch(batch.sparkSession, folder, batch, number)).option(
        "checkpointLocation", f"{folder}/_checkpoints").trigger(**(trigger or {"availableNow": True})).start()
    if wait:
        run_to_completion(query)
    return query


def read_kept(spark: SparkSession, folder: str) -> DataFrame:
    """(log_offset, log_partition, log_time, payload): the records kept of all that has been judged."""
    kept = _stored_days(spark, folder).select(F.explode("kept.log_offset").alias("log_offset"), F.lit(True).alias("is_kept"))
    landed = spark.read.parquet(f"{folder}/landed")
    # The join and the removal of copies both go by offset, so payloads move once.
    return landed.join(kept, "log_offset", "left").where("digest IS NULL OR is_kept").dropDuplicates(["log_offset"]).select(
        "log_offset", "log_partition", "log_time", "payload")


def kept_records(landed: DataFrame) -> DataFrame:
    """The records that the rule keeps of a whole table, one row per log_offset.

    Only offsets, times and payload digests are sorted, and each task holds one
    time of one payload; payloads join the result at the end.
    """
    t = F.unix_micros("log_time")
    narrow = landed.where("payload IS NOT NULL AND log_time IS NOT NULL").select(
        _digest(F.col("payload")).alias("digest"), F.lit(0).cast("long").alias("day"), t.alias("t"), "log_offset", F.lit(None).cast("long").alias("last"))
    kept = narrow.repartition("digest").sortWithinPartitions("digest", "t", "log_offset").mapInArrow(_keep_apart, narrow.schema).select("log_offset")
    return landed.where("payload IS NULL OR log_time IS NULL").unionByName(landed.join(kept, "log_offset", "left_semi")).dropDuplicates(
        ["log_offset"]).select("log_offset", "log_partition", "log_time", "payload")
