"""Shards of near equal bytes by a k-d tree over document metadata.

The table is split again and again: each node takes the metadata dimension in
which its documents spread widest and cuts it at the weighted median, found
over all rows by histograms that narrow down on it.  Documents that are alike
(same size, language, source or position) so stay together, and every leaf
holds the same number of bytes.  Only metadata is read and moved, and what the
driver sees is a fixed number of histogram bins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikipulse.llm.numbering import running_totals
from wikipulse.sources import storage

_BITS = 12
_KEY_BITS = 60
_TIE_BITS = 30


def _scaled(meta: DataFrame, dimensions: list[str]) -> DataFrame:
    """Each dimension as a 60-bit key: 30 bits of its place between minimum and maximum, 30 bits that break ties."""
    ends = meta.agg(*[F.min(d).cast("double").alias(f"lo_{d}") for d in dimensions],
                    *[F.max(d).cast("double").alias(f"hi_{d}") for d in dimensions]).first()
    tie = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1 << _TIE_BITS))

    def key(d: str) -> Column:
        low, high = ends[f"lo_{d}"] or 0.0, ends[f"hi_{d}"] or 0.0
        place = (F.coalesce(F.col(d).cast("double"), F.lit(low)) - low) / ((high - low) or 1.0)
        return F.floor(place * ((1 << _TIE_BITS) - 1)) * (1 << _TIE_BITS) + tie

    return meta.select("*", *[key(d).alias(f"key_{d}") for d in dimensions])


def _cuts(nodes: DataFrame, goals: dict[int, tuple[str, float]], tolerance: float) -> dict[int, int]:
    """Per node, the key of its dimension below which the wanted share of its bytes lies."""
    key = F.coalesce(*[F.when(F.col("node") == n, F.col(f"key_{d}")) for n, (d, _) in goals.items()])
    state = {n: (0, 0.0, None) for n in goals}  # lowest key of the open range, bytes below it, bytes of the node
    cuts: dict[int, int] = {}
    for shift in range(_KEY_BITS - _BITS, -1, -_BITS):
        span = F.coalesce(*[F.when(F.col("node") == n, F.lit(low)) for n, (low, _, _) in state.items()])
        inside = nodes.where(F.col("node").isin(list(state))).withColumn("bin", F.floor((key - span) / (1 << shift))).where(
            (F.col("bin") >= 0) & (F.col("bin") < (1 << _BITS)))
        bins: dict[int, list[tuple[int, int]]] = {n: [] for n in state}
        for row in inside.groupBy("node", "bin").agg(F.sum("size").alias("size")).collect():
            bins[row["node"]].append((row["bin"], row["size"]))
        for n, found in bins.items():
            low, below, total = state.pop(n)
            total = total or sum(size for _, size in found)
            for at, size in sorted(found):
                if below + size >= goals[n][1] * total:
                    break
                below += size
            if size <= tolerance * total or shift == 0:
                nearer = below + size / 2 < goals[n][1] * total
                cuts[n] = low + ((at + nearer) << shift)
            else:
                state[n] = (low + (at << shift), below, total)
        if not state:
            break
    return cuts


def balanced_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int | None = None,
                    target_bytes: int = 1 << 30, tolerance: float = 2e-4) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    `size` is the text's UTF-8 bytes plus one, `slot` the gapless number of a
    document in its shard.  `dimensions` names numeric metadata columns; a null
    counts as the least value.  Without `shards`, nodes are split until leaves
    reach `target_bytes`.  Repeated rows are kept and told apart by nothing but
    their slot; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = storage.new_folder(spark, "shards")
    text = F.coalesce(F.col("text"), F.lit(""))
    meta = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), *[c.alias(f"by_{d}") for d, c in dimensions.items()])
    meta.write.parquet(f"{folder}/metadata")
    names = [f"by_{d}" for d in dimensions]
    rows = _scaled(spark.read.parquet(f"{folder}/metadata"), names).withColumn("node", F.lit(0))
    total = rows.agg(F.sum("size")).first()[0] or 0
    leaves = {0: shards or max(1, math.ceil(total / target_bytes))}
    first = {0: 0}  # the first shard below each node
    while total and any(n > 1 for n in leaves.values()):
        spread = rows.groupBy("node").agg(*[(F.max(f"key_{d}") - F.min(f"key_{d}")).alias(d) for d in names]).collect()
        goals = {r["node"]: (max(names, key=lambda d: r[d]), (leaves[r["node"]] // 2) / leaves[r["node"]])
                 for r in spread if leaves[r["node"]] > 1}
        if not goals:
            break
        node, grown, starts = F.col("node") * 2, {}, {}
        cuts = _cuts(rows, goals, tolerance)
        for n, k in leaves.items():
            left = k // 2 if n in cuts else k
            grown[2 * n], starts[2 * n] = left, first[n]
            if n in cuts:
                grown[2 * n + 1], starts[2 * n + 1] = k - left, first[n] + left
        above = F.coalesce(*[F.when(F.col("node") == n, (F.col(f"key_{goals[n][0]}") >= cut).cast("int")) for n, cut in cuts.items()], F.lit(0))
        rows, leaves, first = rows.withColumn("node", node + above), grown, starts
    shard = F.coalesce(*[F.when(F.col("node") == n, F.lit(s)) for n, s in first.items()])
    placed = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"))
    return running_totals(placed, "shard", F.lit(1), "slot", [F.col("doc_id"), F.col("text_crc32")])
