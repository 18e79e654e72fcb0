"""Communities of pages connected by shared human editors (connected components).

The graph is bipartite: an edge joins a user and a page the user edited.  Two
pages are in one component when a chain of shared editors links them; the
page-page graph is never built (a busy editor would make it quadratic).
Users and pages become numbered nodes (64-bit hashes of their names), and star
contraction finds the components in few rounds even along long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.operators.graph import connected_components


def editor_page_edges(events: DataFrame) -> DataFrame:
    """Distinct (user_name, page_title) pairs from human edits with a named user and a title."""
    return events.where(~F.col("is_bot") & (F.col("user_name") != "") & F.col("page_title").isNotNull()).select(
        "user_name", "page_title").distinct()


def connected_pages(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(page_title, component, size): component is the smallest title in the page's component."""
    page = F.xxhash64(F.lit("page"), F.col("page_title"))
    nodes = connected_components(edges.select(F.xxhash64(F.lit("user"), F.col("user_name")), page))
    pages = edges.select("page_title", page.alias("node")).distinct().join(nodes, "node")
    groups = pages.groupBy("component").agg(F.min("page_title").alias("first"), F.count(F.lit(1)).alias("size"))
    return pages.join(groups, "component").select("page_title", F.col("first").alias("component"), "size")
