"""Leaderboards: the k most active users or pages of every group.

row_number over (time_range, dimension, dim_key) with a `<= k` filter is
planned with a WindowGroupLimit on both sides of the shuffle, so each task
forwards at most k rows per group and the one huge group ('all') is never
sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.operators.statistics import GROUP



def user_order() -> list:
    return [F.desc("num_commits"), F.asc("user_name")]


def page_order() -> list:
    return [F.desc("num_modifications"), F.asc_nulls_last("page_title")]


def top_k(tallies: DataFrame, order: list, k: int = 5, partition: list[str] = GROUP) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*partition).orderBy(*order)
    return tallies.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_users(user_tallies: DataFrame, k: int = 5) -> DataFrame:
    """Top k users per group by num_commits, ties by user_name ascending."""
    return top_k(user_tallies, user_order(), k).select(
        *GROUP, "rank", "user_name", "is_bot", "num_commits"
    )


def top_pages(page_tallies: DataFrame, k: int = 5) -> DataFrame:
    """Top k pages per group by num_modifications, ties by title, null title last."""
    return top_k(page_tallies, page_order(), k).select(*GROUP, "rank", "page_title", "num_modifications")


SQL_TOP_USERS = """
SELECT time_range, dimension, dim_key, rank::INTEGER AS rank, user_name, is_bot, num_commits FROM (
  SELECT *, row_number() OVER (PARTITION BY time_range, dimension, dim_key
                               ORDER BY num_commits DESC, user_name ASC) AS rank
  FROM user_tallies) WHERE rank <= {k}
"""

SQL_TOP_PAGES = """
SELECT time_range, dimension, dim_key, rank::INTEGER AS rank, page_title, num_modifications FROM (
  SELECT *, row_number() OVER (PARTITION BY time_range, dimension, dim_key
                               ORDER BY num_modifications DESC, page_title ASC NULLS LAST) AS rank
  FROM page_tallies) WHERE rank <= {k}
"""
