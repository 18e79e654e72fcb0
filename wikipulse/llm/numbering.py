"""Gapless row numbers inside groups of any size, without a task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 256


def running_totals(df: DataFrame, group: str, amount: Column, name: str, order: list[Column], parts: int = PARTS) -> DataFrame:
    """Adds `name`: the sum of `amount` over the rows before this one in its group.

    A group is dealt into `parts` parts by a hash of `order`; each part is
    summed in its own task and starts where the parts before it end.  Rows
    count in the order of parts, then of `order`, whose values must tell the
    rows of a group apart for a repeatable result.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts))).withColumn("_amount", amount.cast("long"))
    sums = df.groupBy(group, "_part").agg(F.sum("_amount").alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col(group).alias("_group"), F.col("_part").alias("_at"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    joined = summed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at")))
    return joined.withColumn(name, F.col("_start") + F.col("_within")).drop("_part", "_amount", "_group", "_at", "_start", "_within")
