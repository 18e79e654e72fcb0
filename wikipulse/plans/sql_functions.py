"""The stored statistics as SQL functions with parameters.

After `register_statistics`, a session answers any question of the service in SQL:

    SELECT * FROM activity_count('week', 'per-language', 'countPagesCreated', 'English')
    SELECT * FROM activity_shares('day', 'per-language', 'countPagesModified')
    SELECT * FROM activity_leaderboard('month', 'per-userType', 'mostActiveUsers', 'true', 5)

Arguments may be columns, so a lateral join answers a whole table of questions.
With constants only the folders of that range and grouping are read.  Unknown
ranges, groupings, metrics and keys give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikipulse.operators.answers import COUNT_METRICS

_LONG_COUNTS = """
SELECT time_range, dimension, dim_key, stack(2, {0}) AS (metric, n) FROM activity_counts
""".format(", ".join(f"'{metric}', {column}" for metric, column in COUNT_METRICS.items()))

_LONG_TALLIES = """
SELECT time_range, dimension, dim_key, 'mostActiveUsers' AS metric, user_name AS name, num_commits AS score, is_bot,
       row_number() OVER (PARTITION BY time_range, dimension, dim_key ORDER BY num_commits DESC, user_name) AS place
FROM activity_users
UNION ALL
SELECT time_range, dimension, dim_key, 'mostActivePages', page_title, num_modifications, CAST(NULL AS BOOLEAN),
       row_number() OVER (PARTITION BY time_range, dimension, dim_key ORDER BY num_modifications DESC, page_title NULLS LAST)
FROM activity_pages
"""

FUNCTIONS = [
    """activity_count(asked_range STRING, asked_dimension STRING, asked_metric STRING, asked_key STRING)
    RETURNS TABLE(count BIGINT) RETURN
    SELECT n FROM activity_long_counts
    WHERE time_range = asked_range AND dimension = asked_dimension AND metric = asked_metric AND dim_key = asked_key AND n > 0""",
    """activity_shares(asked_range STRING, asked_dimension STRING, asked_metric STRING)
    RETURNS TABLE(dim_key STRING, pct DOUBLE) RETURN
    SELECT c.dim_key, CAST(c.n AS DOUBLE) * 100.0D / CAST(t.n AS DOUBLE) FROM activity_long_counts c
    JOIN activity_long_counts t ON t.time_range = c.time_range AND t.metric = c.metric AND t.dimension = 'all'
    WHERE c.time_range = asked_range AND c.dimension = asked_dimension AND c.metric = asked_metric AND c.n > 0""",
    """activity_leaderboard(asked_range STRING, asked_dimension STRING, asked_metric STRING, asked_key STRING, k INT)
    RETURNS TABLE(rank INT, name STRING, score BIGINT, is_bot BOOLEAN) RETURN
    SELECT place, name, score, is_bot FROM activity_long_tallies
    WHERE time_range = asked_range AND dimension = asked_dimension AND metric = asked_metric AND dim_key = asked_key AND place <= k""",
]


def register_statistics(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Make the counts, users and pages of a statistics snapshot answerable in this session's SQL."""
    for name in ("counts", "users", "pages"):
        tables[name].createOrReplaceTempView(f"activity_{name}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW activity_long_counts AS {_LONG_COUNTS}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW activity_long_tallies AS {_LONG_TALLIES}")
    for function in FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}")


def answered_routes(spark: SparkSession, routes: DataFrame) -> DataFrame:
    """Answers to a table of questions (time, filter, metric, key): a row for each share (rank null) or place on a board.

    (time, filter, metric, key, rank, name, value): name is the group of a share
    and value its percentage, or the user or page and its events.
    """
    routes.createOrReplaceTempView("activity_routes")
    return spark.sql("""
        SELECT r.time, r.filter, r.metric, r.key, CAST(NULL AS INT) AS rank, s.dim_key AS name, s.pct AS value
        FROM activity_routes r, LATERAL activity_shares(r.time, r.filter, r.metric) s
        UNION ALL
        SELECT r.time, r.filter, r.metric, r.key, b.rank, b.name, CAST(b.score AS DOUBLE)
        FROM activity_routes r, LATERAL activity_leaderboard(r.time, r.filter, r.metric, r.key, 5) b""")
