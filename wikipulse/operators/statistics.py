"""The 48 activity results as three tables: counts, user tallies, page tallies.

3 dimensions x 4 time ranges x 4 metrics become columns, not separate stores:

* counts: (time_range, dimension, dim_key, pages_created, pages_modified)
* user tallies: (time_range, dimension, dim_key, user_name, is_bot, num_commits)
* page tallies: (time_range, dimension, dim_key, page_title, num_modifications)

Plan shape.  Events are fanned out over their (at most three) groups only; the
four ranges are not exploded.  Since the ranges nest, one aggregation per
group key carries a conditional aggregate per range, and the four results are
unpivoted afterwards.  Every aggregate here (count_if, max over a struct) is
combined map-side before the shuffle, so a hot key such as the 'all' group or
a very busy user sends one partial row per task, not its events.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.operators.dimensions import sql_dimension_keys, with_dimension_keys
from wikipulse.operators.ranges import RANGES, check_mode, range_flags, sql_range_tags, widest_range

GROUP = ["time_range", "dimension", "dim_key"]
COUNT_COLUMNS = GROUP + ["pages_created", "pages_modified"]
USER_COLUMNS = GROUP + ["user_name", "is_bot", "num_commits"]
PAGE_COLUMNS = GROUP + ["page_title", "num_modifications"]


def _flagged(events: DataFrame, as_of, mode: str, columns: list[str]) -> DataFrame:
    check_mode(mode)
    flags = range_flags(F.col("event_time"), as_of, mode)
    return with_dimension_keys(
        events.where(widest_range(F.col("event_time"), as_of, mode)).select(
            *columns, "lang", "is_bot", *[flags[r].alias(f"_in_{r}") for r in RANGES]
        )
    )


def _unpivot_ranges(wide: DataFrame, keys: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn per-range columns (name_<range>) into one row per range."""
    per_range = [
        F.struct(F.lit(r).alias("time_range"), *[F.col(f"{src}_{r}").alias(dst) for dst, src in fields.items()])
        for r in RANGES
    ]
    return wide.select(*keys, F.inline(F.array(*per_range)))


def count_table(events: DataFrame, as_of: str | datetime, mode: str = "trailing") -> DataFrame:
    """Pages created ('new') and modified ('edit') per range and group.

    A group appears when it holds at least one such event; counts are of
    events, not distinct pages.
    """
    counted = events.where(F.col("change_type").isin("new", "edit"))
    keyed = _flagged(counted, as_of, mode, ["change_type"])
    aggs = []
    for r in RANGES:
        inr = F.col(f"_in_{r}")
        aggs.append(F.count_if(inr & (F.col("change_type") == "new")).alias(f"c_{r}"))
        aggs.append(F.count_if(inr & (F.col("change_type") == "edit")).alias(f"m_{r}"))
    wide = keyed.groupBy("dimension", "dim_key").agg(*aggs)
    long = _unpivot_ranges(wide, ["dimension", "dim_key"], {"pages_created": "c", "pages_modified": "m"})
    return long.where((F.col("pages_created") > 0) | (F.col("pages_modified") > 0)).select(*COUNT_COLUMNS)


def user_activity(events: DataFrame) -> DataFrame:
    """One scored row per event for the user leaderboards: (event_seq, event_time, lang, user_name, is_bot, score = 1)."""
    return events.select("event_seq", "event_time", "lang", "user_name", "is_bot", F.lit(1).cast("long").alias("score"))


def page_activity(events: DataFrame) -> DataFrame:
    """One scored row per event for the page leaderboards: (event_seq, event_time, lang, is_bot, page_title, score = 1)."""
    return events.select("event_seq", "event_time", "lang", "is_bot", "page_title",
                         F.lit(1).cast("long").alias("score"))


def user_tally_table(events: DataFrame, as_of: str | datetime, mode: str = "trailing",
                     with_last_seq: bool = False) -> DataFrame:
    """Events per user and group, with the bot flag of the user's highest event_seq.

    with_last_seq keeps that event_seq as last_seq, which merging two
    snapshots needs to pick the later flag.
    """
    keyed = _flagged(user_activity(events), as_of, mode, ["user_name", "event_seq", "score"])
    aggs = []
    for r in RANGES:
        inr = F.col(f"_in_{r}")
        seq = F.when(inr, F.col("event_seq"))
        aggs.append(F.sum(F.when(inr, F.col("score")).otherwise(F.lit(0))).alias(f"n_{r}"))
        # max_by and max keep fixed-width buffers, so the grouping stays a hash aggregate.
        aggs.append(F.max_by("is_bot", seq).alias(f"b_{r}"))
        aggs.append(F.max(seq).alias(f"s_{r}"))
    wide = keyed.groupBy("dimension", "dim_key", "user_name").agg(*aggs)
    long = _unpivot_ranges(wide, ["dimension", "dim_key", "user_name"],
                           {"num_commits": "n", "is_bot": "b", "last_seq": "s"})
    out = long.where(F.col("num_commits") > 0).select(*GROUP, "user_name", "is_bot", "num_commits", "last_seq")
    return out if with_last_seq else out.drop("last_seq")


def page_tally_table(events: DataFrame, as_of: str | datetime, mode: str = "trailing") -> DataFrame:
    """Events per page title and group; a null title is one page; equal titles merge."""
    keyed = _flagged(page_activity(events), as_of, mode, ["page_title", "score"])
    aggs = [F.sum(F.when(F.col(f"_in_{r}"), F.col("score")).otherwise(F.lit(0))).alias(f"n_{r}") for r in RANGES]
    wide = keyed.groupBy("dimension", "dim_key", "page_title").agg(*aggs)
    long = _unpivot_ranges(wide, ["dimension", "dim_key", "page_title"], {"num_modifications": "n"})
    return long.where(F.col("num_modifications") > 0).select(*PAGE_COLUMNS)


def statistics_cube(events: DataFrame, as_of: str | datetime, mode: str = "trailing"):
    """All 48 results: (counts, user tallies, page tallies)."""
    return (
        count_table(events, as_of, mode),
        user_tally_table(events, as_of, mode),
        page_tally_table(events, as_of, mode),
    )


def pages_created_counts(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("pages_created") > 0).select(*GROUP, "pages_created")


def pages_modified_counts(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("pages_modified") > 0).select(*GROUP, "pages_modified")


def range_event_counts(events: DataFrame, as_of: str | datetime, mode: str = "trailing") -> DataFrame:
    """Events, creations and modifications per range; every range has a row."""
    flags = range_flags(F.col("event_time"), as_of, mode)
    aggs = []
    for r in RANGES:
        aggs += [
            F.count_if(flags[r]).alias(f"e_{r}"),
            F.count_if(flags[r] & (F.col("change_type") == "new")).alias(f"c_{r}"),
            F.count_if(flags[r] & (F.col("change_type") == "edit")).alias(f"m_{r}"),
        ]
    wide = events.where(widest_range(F.col("event_time"), as_of, mode)).agg(*aggs)
    return _unpivot_ranges(wide, [], {"events": "e", "created": "c", "modified": "m"}).select(
        "time_range", "events", "created", "modified"
    )


# ---- DuckDB statements of the same results (used by the tests) ----

SQL_COUNTS_SELECT = """
SELECT time_range, dimension, dim_key,
       count(*) FILTER (WHERE change_type = 'new')::BIGINT AS pages_created,
       count(*) FILTER (WHERE change_type = 'edit')::BIGINT AS pages_modified
FROM grouped WHERE change_type IN ('new', 'edit')
GROUP BY time_range, dimension, dim_key
"""

SQL_USER_TALLIES_SELECT = """
SELECT time_range, dimension, dim_key, user_name,
       arg_max(is_bot, event_seq) AS is_bot, count(*)::BIGINT AS num_commits
FROM grouped GROUP BY time_range, dimension, dim_key, user_name
"""

SQL_PAGE_TALLIES_SELECT = """
SELECT time_range, dimension, dim_key, page_title, count(*)::BIGINT AS num_modifications
FROM grouped GROUP BY time_range, dimension, dim_key, page_title
"""


def sql_statistics_ctes(as_of, mode: str) -> str:
    """CTEs after the decoded-events CTEs: ranged, grouped, counts, user_tallies, page_tallies."""
    return (
        f", ranged AS ({sql_range_tags(as_of, mode)}),\n"
        f"grouped AS ({sql_dimension_keys('ranged')}),\n"
        f"counts AS ({SQL_COUNTS_SELECT}),\n"
        f"user_tallies AS ({SQL_USER_TALLIES_SELECT}),\n"
        f"page_tallies AS ({SQL_PAGE_TALLIES_SELECT})\n"
    )
