"""Which share of each week's new editors comes back in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.functions.instants import utc_date


def editor_retention(events: DataFrame) -> DataFrame:
    """(cohort_week, week_no, editors, active, share) of human editors with a name.

    Weeks start on Monday, UTC.  Events shrink to one row per user and week
    before anything else, so copies of a record do not matter and no busy
    user's history is gathered.
    """
    day = utc_date(F.col("event_time"))
    weeks = events.where(~F.col("is_bot") & (F.col("user_name") != "")).select(
        "user_name", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_name")))
    active = cohorts.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    # Everyone of a cohort is active in its first week.
    editors = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("editors", editors).select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"), "editors", "active",
        (F.col("active") / F.col("editors")).alias("share"))
