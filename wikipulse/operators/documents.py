"""JSON documents as the statistics service sends them: share maps and leaderboards.

Each document gathers the rows of one answer, and an answer is small by
construction: a share map holds one entry per language or user type, a
leaderboard at most k entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.operators.answers import COUNT_METRICS, share_table


def share_documents(counts: DataFrame) -> DataFrame:
    """One JSON object {dim_key: pct} per (time_range, dimension, metric) with shares."""
    parts = [share_table(counts, column).withColumn("metric", F.lit(metric))
             for metric, column in COUNT_METRICS.items()]
    shares = parts[0].unionByName(parts[1])
    return shares.groupBy("time_range", "dimension", "metric").agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("dim_key", "pct"))))).alias("document"))


def leaderboard_documents(top_users: DataFrame, top_pages: DataFrame) -> DataFrame:
    """One JSON array per group and metric, in rank order."""
    group = ["time_range", "dimension", "dim_key"]
    users = top_users.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.struct(F.col("user_name").alias("UserName"), F.col("is_bot").alias("IsBot"),
                         F.col("num_commits").alias("NumCommits")).alias("doc")))).alias("_rows")
    ).withColumn("metric", F.lit("mostActiveUsers"))
    pages = top_pages.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.struct(F.col("page_title").alias("Title"),
                         F.col("num_modifications").alias("NumModifications")).alias("doc")))).alias("_rows")
    ).withColumn("metric", F.lit("mostActivePages"))
    both = users.select(*group, "metric", F.to_json(F.transform("_rows", lambda r: r["doc"])).alias("document"))
    return both.unionByName(
        pages.select(*group, "metric", F.to_json(F.transform("_rows", lambda r: r["doc"])).alias("document")))
