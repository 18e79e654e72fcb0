"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are cut into blocks of equal bytes.  A source with
weight w owes its k-th block between the release time k/w and the deadline
(k+1)/w; in each slot the released block with the earliest deadline goes next.
At every slot, each source is then less than one block away from its share.
Weights are whole parts of a cycle, so one cycle's schedule, computed in a
single expression, repeats for all blocks, and the order of a hundred billion
documents follows from joins with a table of one cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.llm.numbering import running_totals

CYCLE = 1000


def tempered_weights(docs: DataFrame, temperature: float = 0.7, source: str = "source") -> DataFrame:
    """(source, weight): each source's bytes to the power `temperature`, which lifts small sources.

    Sources without any text get a weight of one byte.
    """
    size = F.sum(F.octet_length(F.coalesce("text", F.lit(""))).cast("double"))
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.greatest(size, F.lit(1.0)), F.lit(temperature)).alias("weight"))


def cycle_parts(weights: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """(source, parts): weights as whole parts, which add up to the cycle's length.

    Parts are rounded by largest remainder, and every source has at least one.
    With more sources than parts, the cycle grows to ten parts a source.
    Sources with a null or non-positive weight count as the smallest.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(1e-12))
    every = Window.partitionBy(F.lit(1))
    shared = weights.groupBy("source").agg(F.max("weight").alias("weight")).withColumn("weight", weight)
    shared = shared.withColumn("cycle", F.greatest(F.lit(cycle), 10 * F.count(F.lit(1)).over(every)))
    # One part is set aside for each source; the rest follow the weights.
    free = F.col("cycle") - F.count(F.lit(1)).over(every)
    shared = shared.withColumn("exact", F.col("weight") / F.sum("weight").over(every) * free).withColumn("whole", F.floor("exact"))
    left = free - F.sum("whole").over(every)
    rank = F.row_number().over(every.orderBy(F.desc(F.col("exact") - F.col("whole")), "source"))
    return shared.withColumn("left", left).withColumn("rank", rank).select(
        "source", (1 + F.col("whole") + (F.col("rank") <= F.col("left")).cast("long")).alias("parts"))


def cycle_schedule(parts: DataFrame) -> DataFrame:
    """(source, parts, turn, slot, cycle): the slot of each source's turns in one cycle, earliest deadline first."""
    return parts.agg(F.array_sort(F.collect_list(F.struct("source", "parts"))).alias("sources"), F.sum("parts").alias("cycle")).selectExpr(
        "sources", "cycle", """
        aggregate(sequence(0L, cycle - 1),
          named_struct('given', transform(sources, s -> 0L), 'order', cast(array() AS array<int>)),
          (state, slot) -> transform(array(
              array_min(transform(sequence(0, size(sources) - 1), i -> struct(
                  IF(state.given[i] < sources[i].parts AND state.given[i] * cycle DIV sources[i].parts <= slot,
                     ((state.given[i] + 1) * cycle + sources[i].parts - 1) DIV sources[i].parts, 2 * cycle + 1) AS deadline,
                  i AS i))).i), next -> named_struct(
              'given', transform(state.given, (n, i) -> IF(i = next, n + 1, n)),
              'order', concat(state.order, array(next))))[0]).order AS turns""").selectExpr(
        "sources", "cycle", "posexplode(turns) AS (slot, i)").selectExpr(
        "sources[i].source AS source", "sources[i].parts AS parts",
        "row_number() OVER (PARTITION BY i ORDER BY slot) - 1 AS turn", "slot", "cycle")


def mixed_order(docs: DataFrame, weights: DataFrame, block_bytes: int = 1 << 20, source: str = "source",
                cycle: int = CYCLE) -> DataFrame:
    """doc_id, text_crc32, source, slot, place and in_mix of every document.

    Reading by (slot, place) gives the mix.  No document is dropped or
    repeated: `in_mix` is true up to the slot in which the first source runs
    out; after it, the others go on in their relative shares.  A null source is
    a source of its own, and an empty or null text counts one byte.  `weights`
    (source, weight) must name every source.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.crc32(text.cast("binary")).alias("text_crc32"), F.col(source).alias("source"),
                       F.greatest(F.octet_length(text), F.lit(1)).cast("long").alias("size"))
    rows = running_totals(rows, "source", F.col("size"), "before", [F.col("doc_id"), F.col("text_crc32")])
    rows = rows.withColumn("block", F.floor(F.col("before") / block_bytes))

    # The schedule has one row for each part of the cycle, so blocks, not documents, are matched with it.
    schedule = cycle_schedule(cycle_parts(weights, cycle)).withColumnRenamed("source", "named")
    parts = schedule.groupBy("named").agg(F.first("parts").alias("per_cycle"))
    turns = rows.select("source", "block").distinct().join(parts, F.col("source").eqNullSafe(F.col("named"))).select(
        "source", "block", F.expr("block % per_cycle").alias("own_turn"))
    slots = turns.join(schedule, F.col("source").eqNullSafe(F.col("named")) & (F.col("own_turn") == F.col("turn"))).select(
        F.col("source").alias("of"), F.col("block").alias("at"), F.expr("block DIV parts * cycle + slot").alias("slot"))
    ends = slots.groupBy(F.col("of").alias("ends")).agg(F.max("slot").alias("end")).select(
        "ends", F.min("end").over(Window.partitionBy(F.lit(1))).alias("end"))
    slots = slots.join(ends, F.col("of").eqNullSafe(F.col("ends")))
    return rows.join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).select(
        "doc_id", "text_crc32", "source", "slot", (F.col("before") - F.col("block") * block_bytes).alias("place"),
        (F.col("slot") <= F.col("end")).alias("in_mix"))


def mixed_documents(docs: DataFrame, weights: DataFrame, block_bytes: int = 1 << 20) -> DataFrame:
    """The documents themselves, sorted into the mix; see `mixed_order`."""
    order = mixed_order(docs, weights, block_bytes).groupBy(F.col("doc_id").alias("_id"), F.col("text_crc32").alias("_crc")).agg(
        F.min(F.struct("slot", "place")).alias("_at"))
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return docs.join(order, F.col("doc_id").eqNullSafe(F.col("_id")) & (crc == F.col("_crc"))).orderBy("_at").select(*docs.columns)
