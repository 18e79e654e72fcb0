"""Time ranges relative to an anchor instant.

Two modes:

* trailing (default): an event is in a range when as_of - L < event_time <= as_of,
  with L = 1, 24, 168 or 720 hours for hour, day, week and month.
* literal: the original service's date test as written, event_time < as_of + R
  with R = 2 hours, 2 days, 8 days or 31 days; every older event passes.

In both modes the ranges nest (hour within day within week within month), so
the month predicate is the widest filter and can be applied before anything
else.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.instants import instant_literal, to_utc_datetime

RANGES = ("hour", "day", "week", "month")
MODES = ("trailing", "literal")

# Trailing range lengths.
TRAILING_LENGTH = {
    "hour": timedelta(hours=1),
    "day": timedelta(hours=24),
    "week": timedelta(hours=168),
    "month": timedelta(hours=720),
}
# How far past the anchor the literal test reaches.
LITERAL_REACH = {
    "hour": timedelta(hours=2),
    "day": timedelta(days=2),
    "week": timedelta(days=8),
    "month": timedelta(days=31),
}


def check_range(name: str) -> str:
    if name not in RANGES:
        raise ValueError(f"unknown time range {name!r}; expected one of {RANGES}")
    return name


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"unknown range mode {mode!r}; expected one of {MODES}")
    return mode


def in_range(time_col: Column, name: str, as_of: str | datetime, mode: str = "trailing") -> Column:
    """Whether an event time falls in the named range for the anchor."""
    check_range(name)
    check_mode(mode)
    if mode == "trailing":
        return (time_col > instant_literal(as_of, -TRAILING_LENGTH[name])) & (
            time_col <= instant_literal(as_of)
        )
    return time_col < instant_literal(as_of, LITERAL_REACH[name])


def widest_range(time_col: Column, as_of: str | datetime, mode: str = "trailing") -> Column:
    """The month predicate, which every other range implies."""
    return in_range(time_col, "month", as_of, mode)


def range_flags(time_col: Column, as_of: str | datetime, mode: str = "trailing") -> dict[str, Column]:
    return {r: in_range(time_col, r, as_of, mode) for r in RANGES}


def range_filter(events: DataFrame, name: str, as_of: str | datetime, mode: str = "trailing") -> DataFrame:
    """The events in one named range."""
    return events.where(in_range(F.col("event_time"), name, as_of, mode))


def range_tags(events: DataFrame, as_of: str | datetime, mode: str = "trailing") -> DataFrame:
    """One row (event_seq, time_range) for every range an event falls in."""
    flags = range_flags(F.col("event_time"), as_of, mode)
    tags = F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in RANGES]))
    return (
        events.where(widest_range(F.col("event_time"), as_of, mode))
        .select("event_seq", F.explode(tags).alias("time_range"))
    )


# DuckDB predicates over naive UTC event_time, used by the SQL statements below.
def sql_in_range(name: str, as_of: str | datetime, mode: str, col: str = "event_time") -> str:
    a = to_utc_datetime(as_of).replace(tzinfo=None).isoformat(sep=" ")
    if mode == "trailing":
        hours = int(TRAILING_LENGTH[name] / timedelta(hours=1))
        return f"({col} > TIMESTAMP '{a}' - INTERVAL {hours} HOUR AND {col} <= TIMESTAMP '{a}')"
    hours = int(LITERAL_REACH[name] / timedelta(hours=1))
    return f"({col} < TIMESTAMP '{a}' + INTERVAL {hours} HOUR)"


def sql_range_tags(as_of, mode, source: str = "events") -> str:
    """A DuckDB CTE body tagging rows of `source` with every range they fall in."""
    return " UNION ALL ".join(
        f"SELECT *, '{r}' AS time_range FROM {source} WHERE {sql_in_range(r, as_of, mode)}" for r in RANGES
    )
