"""The request log of the statistics routes: cleaning, validation, usage and answers.

Routes:  /api.wikiStats/{time}/{filter}/{countPagesCreated|countPagesModified}
         /api.wikiStats/{time}/{filter}/{key}/{mostActiveUsers|mostActivePages}

A path is cleaned by dropping the query string, one trailing slash and empty
segments; matching is case-sensitive; a key is URL-decoded with '+' as space.
Requests are identified by request_id; rows with the same id are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.operators.answers import BOARD_METRICS, COUNT_METRICS
from wikipulse.operators.dimensions import DIMENSIONS
from wikipulse.operators.ranges import RANGES

PREFIX = "api.wikiStats"
FILTERS = [d for d in DIMENSIONS if d != "all"]
REQUEST_REJECT_REASONS = ["null_path", "bad_prefix", "bad_shape", "bad_time", "bad_filter", "bad_metric"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with the cleaned path, route parts, decoded key and a reject reason."""
    reqs = requests.distinct()
    no_query = F.regexp_replace(F.col("path"), r"\?.*$", "")
    no_slash = F.regexp_replace(no_query, r"/$", "")
    segs = F.filter(F.split(no_slash, "/"), lambda s: s != "")
    parsed = reqs.withColumn("_s", segs)
    s = F.col("_s")
    n = F.size(s)
    time, filt = F.get(s, 1), F.get(s, 2)
    metric = F.when(n == 4, F.get(s, 3)).when(n == 5, F.get(s, 4))
    key = F.when(n == 5, F.try_url_decode(F.get(s, 3)))
    count_route = (n == 4) & metric.isin(*COUNT_METRICS)
    board_route = (n == 5) & metric.isin(*BOARD_METRICS)
    reason = (
        F.when(F.col("path").isNull(), "null_path")
        .when(F.coalesce(F.get(s, 0), F.lit("")) != PREFIX, "bad_prefix")
        .when(~n.isin(4, 5), "bad_shape")
        .when(~time.isin(*RANGES), "bad_time")
        .when(~filt.isin(*FILTERS), "bad_filter")
        .when(~(count_route | board_route), "bad_metric")
    )
    return parsed.select(
        "request_id", "requested_at", "client",
        F.when(F.col("path").isNotNull(), F.concat(F.lit("/"), F.array_join(s, "/"))).alias("path"),
        reason.alias("reason"), time.alias("time"), filt.alias("filter"), metric.alias("metric"), key.alias("key"),
    )


def request_rejects(requests: DataFrame) -> DataFrame:
    return parse_requests(requests).where(F.col("reason").isNotNull()).select("request_id", "path", "reason")


def route_usage(requests: DataFrame) -> DataFrame:
    """Per valid route: distinct requests, clients and keys, first and last arrival."""
    ok = parse_requests(requests).where(F.col("reason").isNull())
    return ok.groupBy("time", "filter", "metric").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("client").alias("clients"),
        F.count_distinct("key").alias("keys"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def answer_requests(requests: DataFrame, counts: DataFrame, top_users: DataFrame, top_pages: DataFrame) -> DataFrame:
    """Status and answer per distinct request: 400 for bad paths, 200 with shares or a board, 404 for no board."""
    from wikipulse.operators.answers import share_table

    reqs = parse_requests(requests)
    shares = None
    for metric, column in COUNT_METRICS.items():
        part = share_table(counts, column).groupBy("time_range", "dimension").agg(
            F.map_from_entries(F.collect_list(F.struct("dim_key", "pct"))).alias("shares")
        ).withColumn("metric", F.lit(metric))
        shares = part if shares is None else shares.unionByName(part)
    board_row = F.struct(F.col("rank"), F.col("name"), F.col("score"), F.col("is_bot"))
    users = top_users.select("time_range", "dimension", "dim_key", "rank", F.col("user_name").alias("name"),
                             F.col("num_commits").alias("score"), "is_bot").withColumn("metric",
                                                                                       F.lit("mostActiveUsers"))
    pages = top_pages.select("time_range", "dimension", "dim_key", "rank", F.col("page_title").alias("name"),
                             F.col("num_modifications").alias("score"),
                             F.lit(None).cast("boolean").alias("is_bot")).withColumn("metric",
                                                                                      F.lit("mostActivePages"))
    boards = users.unionByName(pages).groupBy("time_range", "dimension", "dim_key", "metric").agg(
        F.array_sort(F.collect_list(board_row)).alias("board"))
    shares = shares.withColumnsRenamed({"time_range": "time", "dimension": "filter"})
    boards = boards.withColumnsRenamed({"time_range": "time", "dimension": "filter", "dim_key": "key"})
    joined = reqs.join(shares, ["time", "filter", "metric"], "left").join(
        boards, ["time", "filter", "metric", "key"], "left")
    is_count = F.col("metric").isin(*COUNT_METRICS)
    status = (F.when(F.col("reason").isNotNull(), 400).when(is_count, 200)
              .when(F.col("board").isNotNull(), 200).otherwise(404))
    empty = F.create_map().cast("map<string,double>")
    return joined.select(
        "request_id", status.cast("int").alias("status"),
        F.when(F.col("reason").isNull() & is_count, F.coalesce(F.col("shares"), empty)).alias("shares"),
        F.when(F.col("reason").isNull() & ~is_count, F.col("board")).alias("board"),
    )
