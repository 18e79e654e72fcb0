"""What a live statistics service would have answered at the moment of each request.

An event counts for a time range from the moment it is known until it is older
than the range.  Each event so becomes a step up and a step down in the count
of its key, and a request reads the count at its own moment.  Between two
requests it does not matter when a step comes, so steps wait for the next second
in which something is asked and are summed there; only the steps of such a
second are looked at one by one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.operators.ranges import TRAILING_LENGTH
from wikipulse.sources.requests import parse_requests

METRIC_TYPES = {"countPagesCreated": "new", "countPagesModified": "edit"}
_SECOND, _MINUTE, _HOUR = 1_000_000, 60_000_000, 3_600_000_000
_COUNT = ["time", "filter", "metric"]
_KEY = [*_COUNT, "dim_key"]


def _asked_seconds(asked: DataFrame) -> DataFrame:
    """(time, metric, hour, minutes, seconds): the minutes of each hour in which something is asked, as bits, and by minute the seconds, as bits.

    However many requests there are, an hour of the calendar has one row for each
    time and metric.
    """
    part = lambda whole, unit: F.floor(F.pmod(F.col("at"), F.lit(whole)) / unit).cast("int")
    bit = lambda place: F.call_function("shiftleft", F.lit(1).cast("long"), place)
    minutes = asked.select("time", "metric", F.floor(F.col("at") / _HOUR).alias("hour"), part(_HOUR, _MINUTE).alias("minute"), bit(part(_MINUTE, _SECOND)).alias("bit")).groupBy(
        "time", "metric", "hour", "minute").agg(F.bit_or("bit").alias("bits"))
    return minutes.groupBy("time", "metric", "hour").agg(
        F.bit_or(bit(F.col("minute"))).alias("minutes"), F.map_from_entries(F.collect_list(F.struct("minute", "bits"))).alias("seconds"))


def _at_next_request(steps: DataFrame, asked: DataFrame) -> DataFrame:
    """The steps, with `at` moved on to the start of the next second, minute or hour in which something may be asked, unless its own second is one."""
    moved = steps.withColumn("hour", F.floor(F.col("at") / _HOUR)).join(F.broadcast(_asked_seconds(asked)), ["time", "metric", "hour"], "left")
    # Bits from the step's own second on, and from the minute after it on; the lowest one tells how far the next request is.
    place = {"_minute": F.floor(F.pmod(F.col("at"), F.lit(_HOUR)) / _MINUTE).cast("int"), "_second": F.floor(F.pmod(F.col("at"), F.lit(_MINUTE)) / _SECOND).cast("int")}
    moved = moved.withColumns(place).withColumns({
        "_seconds": F.expr("shiftrightunsigned(coalesce(seconds[_minute], 0L), _second)"), "_minutes": F.expr("shiftrightunsigned(coalesce(minutes, 0L), _minute + 1)")})
    lowest = lambda bits: F.expr(f"bit_count(({bits} & -{bits}) - 1)").cast("long")
    start = lambda unit: F.col("at") - F.pmod(F.col("at"), F.lit(unit))
    at = (F.when(F.col("_seconds").bitwiseAND(F.lit(1)) == 1, F.col("at"))
          .when(F.col("_seconds") != 0, start(_SECOND) + lowest("_seconds") * F.lit(_SECOND))
          .when(F.col("_minutes") != 0, start(_MINUTE) + (lowest("_minutes") + 1) * F.lit(_MINUTE))
          .otherwise(start(_HOUR) + _HOUR))
    return moved.withColumn("at", at).select(*steps.columns)


def count_steps(events: DataFrame, asked: DataFrame) -> DataFrame:
    """(time, filter, metric, dim_key, at, n): by how much each key's count has changed at which microsecond.

    Right at the moments that are asked for (time, filter, metric, at), and summed between them.
    """
    metric = F.coalesce(*[F.when(F.col("change_type") == kind, name) for name, kind in METRIC_TYPES.items()])
    ranges = F.array(*[F.struct(F.lit(name).alias("time"), F.lit(length // timedelta(microseconds=1)).alias("length"))
                       for name, length in TRAILING_LENGTH.items()])
    known = events.where(F.col("log_time").isNotNull()).select(
        metric.alias("metric"), "lang", F.col("is_bot").cast("string").alias("bot"), F.unix_micros("event_time").alias("since"),
        F.unix_micros(F.greatest("event_time", "log_time")).alias("first")).where("metric IS NOT NULL")
    lasting = known.select("*", F.inline(ranges)).where("first < since + length")
    steps = lasting.select("time", "metric", "lang", "bot", F.inline(F.expr("array(struct(first AS at, 1L AS n), struct(since + length AS at, -1L AS n))")))
    summed = _at_next_request(steps, asked).groupBy("time", "metric", "lang", "bot", "at").agg(F.sum("n").alias("n"))
    return summed.select("time", "metric", "at", "n", F.inline(F.expr(
        "array(struct('per-language' AS filter, lang AS dim_key), struct('per-userType' AS filter, bot AS dim_key))"))).groupBy(*_KEY, "at").agg(F.sum("n").alias("n"))


def request_time_shares(requests: DataFrame, events: DataFrame, folder: str) -> DataFrame:
    """(request_id, dim_key, count, pct) for every valid request of a count.

    `events` need event_time, log_time, change_type, lang and is_bot.  Shares are
    of all counted events, those without a language included, though these get
    no row.  Requests that nothing counts for have no rows.  The steps are kept
    in `folder`, so the log is decoded once.
    """
    asked = parse_requests(requests).where(F.col("reason").isNull() & F.col("metric").isin(*METRIC_TYPES)).select(
        "request_id", *_COUNT, F.unix_micros("requested_at").alias("at"))
    count_steps(events, asked).write.parquet(f"{folder}/steps")
    steps = events.sparkSession.read.parquet(f"{folder}/steps")
    moments = steps.select(*_KEY).distinct().join(asked.select(*_COUNT, "at").distinct(), _COUNT)
    rows = steps.withColumn("asked", F.lit(False)).unionByName(
        moments.withColumns({"n": F.lit(0).cast("long"), "asked": F.lit(True)})).withColumn("hour", F.floor(F.col("at") / _HOUR))

    earlier = Window.partitionBy(*_KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*_KEY, "hour").agg(F.sum("n").alias("n"), F.max("asked").alias("asked")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("asked").select(*[F.col(c).alias(f"_{c}") for c in (*_KEY, "hour")], "before")
    so_far = Window.partitionBy(*_KEY, "hour").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("within", F.sum("n").over(so_far)).where("asked")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*_KEY, "hour")]
    counts = within.join(hours, same).withColumn("count", F.col("before") + F.col("within")).where(F.col("count") > 0)
    shares = counts.withColumn("pct", F.col("count") * 100.0 / F.sum("count").over(Window.partitionBy(*_COUNT, "at")))
    return asked.join(shares.where(F.col("dim_key").isNotNull()).select(*_KEY, "at", "count", "pct"), [*_COUNT, "at"]).select(
        "request_id", "dim_key", "count", "pct")
