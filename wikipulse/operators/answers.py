"""Answers the statistics service gives: single keys, scans, shares and leaderboards.

All of them read the small statistics tables, never the events.  A stored
snapshot is partitioned by time_range and dimension, so the equality filters
here prune to one partition folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.operators.dimensions import check_dimension
from wikipulse.operators.ranges import check_range
from wikipulse.operators.ranking import top_pages, top_users

COUNT_METRICS = {"countPagesCreated": "pages_created", "countPagesModified": "pages_modified"}
BOARD_METRICS = ("mostActiveUsers", "mostActivePages")


def check_count_metric(metric: str) -> str:
    if metric not in COUNT_METRICS:
        raise ValueError(f"unknown count metric {metric!r}; expected one of {tuple(COUNT_METRICS)}")
    return COUNT_METRICS[metric]


def count_scan(counts: DataFrame, time: str, dimension: str, metric: str) -> DataFrame:
    """Every key of one count result whose count is above zero."""
    check_range(time)
    check_dimension(dimension)
    m = check_count_metric(metric)
    return counts.where(
        (F.col("time_range") == time) & (F.col("dimension") == dimension) & (F.col(m) > 0)
    ).select("time_range", "dimension", "dim_key", F.col(m).alias("count"))


def count_lookup(counts: DataFrame, time: str, dimension: str, metric: str, key: str) -> DataFrame:
    """One key of one count result; no rows when its count is zero or it is unknown."""
    return count_scan(counts, time, dimension, metric).where(F.col("dim_key") == F.lit(key))


def share_table(counts: DataFrame, metric_column: str) -> DataFrame:
    """pct = count * 100 / the 'all' count, for every range and non-'all' key.

    The total is taken by a window over each range's rows of the counts table,
    which holds one row per range and group key (a few hundred at most), so the
    counts are computed once and never joined with themselves.
    """
    per_range = Window.partitionBy("time_range")
    total = F.max(F.when(F.col("dimension") == "all", F.col(metric_column))).over(per_range)
    keyed = counts.withColumn("_total", total).where(
        (F.col("dimension") != "all") & (F.col(metric_column) > 0))
    return keyed.where(F.col("_total") > 0).select(
        "time_range", "dimension", "dim_key",
        (F.col(metric_column).cast("double") * F.lit(100.0) / F.col("_total").cast("double")).alias("pct"),
    )


def count_shares(counts: DataFrame, time: str, dimension: str, metric: str) -> DataFrame:
    """The percentage route: (time_range, dim_key, pct) for one range, dimension and metric."""
    check_range(time)
    check_dimension(dimension)
    m = check_count_metric(metric)
    relevant = counts.where(F.col("time_range") == time)
    return share_table(relevant, m).where(F.col("dimension") == dimension).select("time_range", "dim_key", "pct")


def _group_filter(df: DataFrame, time: str, dimension: str, key: str) -> DataFrame:
    check_range(time)
    check_dimension(dimension)
    return df.where(
        (F.col("time_range") == time) & (F.col("dimension") == dimension) & (F.col("dim_key") == F.lit(key))
    )


def top_users_for(user_tallies: DataFrame, time: str, dimension: str, key: str, k: int = 5) -> DataFrame:
    """The user leaderboard of one group, in rank order."""
    board = top_users(_group_filter(user_tallies, time, dimension, key), k)
    return board.select("time_range", "dim_key", "rank", "user_name", "is_bot", "num_commits")


def top_pages_for(page_tallies: DataFrame, time: str, dimension: str, key: str, k: int = 5) -> DataFrame:
    """The page leaderboard of one group, in rank order."""
    board = top_pages(_group_filter(page_tallies, time, dimension, key), k)
    return board.select("time_range", "dim_key", "rank", "page_title", "num_modifications")


# DuckDB statement of shares over a relation `counts`.
SQL_SHARES = """
SELECT c.time_range, c.dim_key,
       c.{m}::DOUBLE * 100.0 / t.{m}::DOUBLE AS pct
FROM counts c JOIN counts t
  ON t.time_range = c.time_range AND t.dimension = 'all'
WHERE c.time_range = '{time}' AND c.dimension = '{dimension}' AND c.{m} > 0 AND t.{m} > 0
"""
