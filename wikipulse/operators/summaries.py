"""Small stored summaries of activity that answer questions about any span without reading the log again.

Each summary is a sketch in a binary column, one row for each day or hour.
Slices of the log may be summarized apart: `merged_days` and `merged_hours`
combine rows that describe the same day or hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.instants import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, floor_to, utc_date

# Theta sketches of 2^15 entries: a standard error near 0.55% of the union.  A day with fewer editors is exact.
EDITOR_LG_ENTRIES = 15
# KLL sketches of this size err by about 0.15% in rank.
LAG_SKETCH_SIZE = 2000


def editor_days(events: DataFrame) -> DataFrame:
    """(day, editors): for each UTC day, a theta sketch of the people who edited; bots and events without a user don't count."""
    human = events.where(~F.col("is_bot") & (F.col("user_name") != ""))
    return human.groupBy(utc_date(F.col("event_time")).alias("day")).agg(F.theta_sketch_agg("user_name", EDITOR_LG_ENTRIES).alias("editors"))


def merged_days(days: DataFrame) -> DataFrame:
    return days.groupBy("day").agg(F.theta_union_agg("editors", EDITOR_LG_ENTRIES).alias("editors"))


def editor_overlap(days: DataFrame) -> DataFrame:
    """For every two days: estimated editors of both, and of only one of them."""
    a = days.select(F.col("day").alias("day_a"), F.col("editors").alias("_a"))
    b = days.select(F.col("day").alias("day_b"), F.col("editors").alias("_b"))
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return a.join(b, F.col("day_a") < F.col("day_b")).select(
        "day_a", "day_b", count(F.theta_intersection("_a", "_b")).alias("est_both"),
        count(F.theta_difference("_a", "_b")).alias("est_only_a"), count(F.theta_difference("_b", "_a")).alias("est_only_b"))


def lag_hours(events: DataFrame) -> DataFrame:
    """(hour, events, lags): for each UTC hour of arrival, its events and a KLL sketch of their lags in microseconds."""
    lag = F.unix_micros("log_time") - F.unix_micros("event_time")
    return events.groupBy(floor_to(F.col("log_time"), MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.kll_sketch_agg_bigint(lag, LAG_SKETCH_SIZE).alias("lags"))


def merged_hours(hours: DataFrame) -> DataFrame:
    return hours.groupBy("hour").agg(F.sum("events").alias("events"), F.kll_merge_agg_bigint("lags", LAG_SKETCH_SIZE).alias("lags"))


def every_day_and_all(hours: DataFrame) -> DataFrame:
    """(span_start, span_end) of each UTC day that holds events, and of all these days together."""
    start = floor_to(F.col("hour"), MICROS_PER_DAY)
    next_day = lambda day: F.timestamp_micros(F.unix_micros(day) + MICROS_PER_DAY)
    days = hours.select(start.alias("span_start")).distinct().withColumn("span_end", next_day("span_start"))
    return days.unionByName(days.agg(F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")).where("span_start IS NOT NULL")).distinct()


def lag_quantiles(hours: DataFrame, spans: DataFrame) -> DataFrame:
    """Events of each span of whole hours (span_start, span_end), and after how many seconds 50, 90 and 99% of them had arrived."""
    spans = spans.select("span_start", "span_end").distinct()
    if spans.where((F.pmod(F.unix_micros("span_start"), F.lit(MICROS_PER_HOUR)) != 0) | (F.pmod(F.unix_micros("span_end"), F.lit(MICROS_PER_HOUR)) != 0)).head(1):
        raise ValueError("spans must start and end at whole hours")
    held = hours.join(spans, (F.col("hour") >= F.col("span_start")) & (F.col("hour") < F.col("span_end")))
    merged = held.groupBy("span_start", "span_end").agg(F.sum("events").alias("events"), F.kll_merge_agg_bigint("lags", LAG_SKETCH_SIZE).alias("_lags"))
    seconds = lambda q: F.kll_sketch_get_quantile_bigint("_lags", F.lit(q)) / F.lit(float(MICROS_PER_SECOND))
    return merged.select("span_start", "span_end", "events", seconds(0.5).alias("p50_s"), seconds(0.9).alias("p90_s"), seconds(0.99).alias("p99_s"))
