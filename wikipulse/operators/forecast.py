"""Expected hourly activity per language for one day, beside what then happened."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.instants import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, instant_literal


def hourly_activity_forecast(events: DataFrame, cut, days: int = 21) -> DataFrame:
    """(hour_start, lang, forecast, actual) for the 24 hours from `cut`, a UTC midnight.

    events: valid events with their log_time.  The forecast of an hour is the
    mean count of the same hour over the last `days` days that the log covers,
    from events appended before the cut.  Languages seen before the cut have
    all 24 hours.
    """
    if epoch_micros(cut) % MICROS_PER_DAY or days < 1:
        raise ValueError("the cut must be a UTC midnight and days at least 1")
    at = instant_literal(cut)
    known = F.col("log_time") < at
    past = known & (F.col("event_time") < at) & (F.col("event_time") >= instant_literal(cut, -timedelta(days=days)))
    coming = (F.col("event_time") >= at) & (F.col("event_time") < instant_literal(cut, timedelta(days=1)))
    hour = F.expr(f"pmod(unix_micros(event_time), {MICROS_PER_DAY}) DIV {MICROS_PER_HOUR}").cast("int")
    hours = events.where(F.col("lang").isNotNull()).groupBy("lang", hour.alias("hour")).agg(
        F.count_if(past).alias("past"), F.count_if(coming).alias("actual"),
        F.min(F.when(known, F.col("log_time"))).alias("since"))
    languages = hours.groupBy("lang").agg(
        F.min("since").alias("since"), F.map_from_entries(F.collect_list(F.struct("hour", F.struct("past", "actual")))).alias("counts"))
    seen = languages.where(F.col("since").isNotNull())
    # A log younger than the window is averaged over the days it has; the first record of any language dates it.
    first = seen.agg(F.min("since").alias("first"))
    covered = F.least(F.lit(days), F.greatest(F.lit(1), F.ceil((F.lit(epoch_micros(cut)) - F.unix_micros("first")) / MICROS_PER_DAY)))
    span = first.select(covered.alias("covered"), F.lit(1).alias("one"))
    rows = seen.withColumn("one", F.lit(1)).join(span, "one").select("lang", "covered", "counts", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    found = F.try_element_at("counts", F.col("hour"))
    return rows.select(
        F.timestamp_micros(F.lit(epoch_micros(cut)) + F.col("hour") * F.lit(MICROS_PER_HOUR)).alias("hour_start"), "lang",
        (F.coalesce(found["past"], F.lit(0)) / F.col("covered")).alias("forecast"), F.coalesce(found["actual"], F.lit(0)).alias("actual"))
