"""The three groupings every statistic is kept under.

* all: one group, key ''
* per-language: key = lang exactly as sent; events without a language are left out
* per-userType: key 'true' or 'false' from is_bot
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("all", "per-language", "per-userType")


def check_dimension(name: str) -> str:
    if name not in DIMENSIONS:
        raise ValueError(f"unknown dimension {name!r}; expected one of {DIMENSIONS}")
    return name


def with_dimension_keys(events: DataFrame) -> DataFrame:
    """Each event once per group it belongs to, with dimension and dim_key columns.

    The groups are emitted by a generator inside the same stage, so the
    fan-out (at most three rows per event) never crosses a shuffle before
    the aggregation that consumes it.
    """
    groups = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("").alias("dim_key")),
        F.struct(F.lit("per-language").alias("dimension"), F.col("lang").alias("dim_key")),
        F.struct(F.lit("per-userType").alias("dimension"), F.col("is_bot").cast("string").alias("dim_key")),
    )
    return events.select("*", F.inline(groups)).where(F.col("dim_key").isNotNull())


def dimension_keys(events: DataFrame) -> DataFrame:
    """(event_seq, dimension, dim_key) for every group of every event."""
    return with_dimension_keys(events.select("event_seq", "lang", "is_bot")).select(
        "event_seq", "dimension", "dim_key"
    )


# DuckDB CTE body with the same fan-out over a relation `source` with lang and is_bot.
def sql_dimension_keys(source: str) -> str:
    return (
        f"SELECT *, 'all' AS dimension, '' AS dim_key FROM {source} "
        f"UNION ALL SELECT *, 'per-language', lang FROM {source} WHERE lang IS NOT NULL "
        f"UNION ALL SELECT *, 'per-userType', CASE WHEN is_bot THEN 'true' ELSE 'false' END FROM {source}"
    )
