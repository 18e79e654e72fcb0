"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps: every node hangs its neighbours
on the smallest node it knows, so long chains fold up in a number of rounds
that grows with the logarithm of their length, not with the length.  Each
round is written to the shared working folder and read back, which cuts the
lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.sources import storage


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of one partition as (node, smallest node reachable inside the partition)."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    pairs = [(x, r) for x in list(parent) if (r := root(x)) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], ["u", "v"])


def _staged(edges: DataFrame, folder: str, step: str) -> DataFrame:
    path = f"{folder}/{step}"
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: hang each node's larger (or smaller) neighbours on its smallest neighbour."""
    if larger:
        near = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = edges
    lowest = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = near.join(lowest, "u")
    if larger:
        out = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            lowest.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that an edge joins to another one.

    `edges` has two long columns; either order, repeats, loops and nulls are
    allowed (loops and nulls are ignored).  `component` is the smallest node
    that can be reached.  An empty table gives an empty result.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b))
    folder = storage.new_folder(edges.sparkSession, "components")
    edges = _staged(edges.mapInArrow(_forest, "u long, v long"), folder, "forest")
    state, step = None, 0
    while True:
        edges = _staged(_hang(edges, larger=True), folder, f"large-{step}")
        edges = _staged(_hang(edges, larger=False), folder, f"small-{step}")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state, step = now, step + 1
