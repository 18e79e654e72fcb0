"""Exact near-duplicate vectors by cosine, found by traversing cover trees in pairs.

Vectors are grouped into blocks around pivots.  Each block becomes a cover
tree: nested levels of centres whose radii halve from level to level.  Blocks,
and then nodes of two trees, are compared only when their centres lie closer
than both covering radii and the threshold allow, so what is skipped cannot
hold a link.  Pairs are counted inside the task that finds them; what leaves it
is one row for each linked vector.

In high dimensions, vectors that are far from each other all lie near a right
angle.  Little can then be skipped among the blocks, and their number squared
counts matrix products; the levels still leave nothing but those to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.operators.graph import connected_components
from wikipulse.sources import storage

BLOCK = 4096
MOST_BLOCKS = 1 << 14
MOST_PIVOTS = 256
# Two nodes of a larger radius can't be skipped: unit vectors are never further apart than both radii and the threshold allow.
_RADII = (0.5, 0.25, 0.125)
_MOST_PAIRS = 1 << 20
_SLACK = 1e-9


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def cover_levels(x: np.ndarray) -> np.ndarray:
    """For each radius, the index of every unit vector's centre; each level refines the one above."""
    levels, above = [], np.zeros(len(x), np.int64)
    for radius in _RADII:
        centre = np.arange(len(x))
        order = np.argsort(above, kind="stable")
        for cell in np.split(order, np.flatnonzero(np.diff(above[order])) + 1):
            while len(cell) > 1:
                near = x[cell] @ x[cell[0]] >= 1 - radius**2 / 2
                near[0] = True
                centre[cell[near]] = cell[0]
                cell = cell[~near]
        levels.append(centre)
        above = centre
    return np.stack(levels)


class _Tree:
    def __init__(self, row: dict):
        self.x = _unit(np.frombuffer(row["vectors"], np.float32).reshape(row["n"], -1).astype(np.float64))
        self.levels = np.frombuffer(row["levels"], np.int64).reshape(len(_RADII), -1)
        self.nodes, self.radius, self.children = [], [], []
        for depth, centre in enumerate(self.levels):
            reach = np.zeros(len(self.x))
            np.maximum.at(reach, centre, np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", self.x, self.x[centre]))))
            self.nodes.append(np.unique(centre))
            self.radius.append(reach)
            members = np.arange(len(self.x)) if depth + 1 == len(self.levels) else np.unique(self.levels[depth + 1])
            order = members[np.argsort(centre[members], kind="stable")]
            size = np.bincount(centre[members], minlength=len(self.x))
            self.children.append((order, size.cumsum() - size, size))


def _below(a: _Tree, b: _Tree, i: np.ndarray, j: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray] | None:
    """All pairs of a child of i and a child of j for each pair of nodes, or None if there are too many for arrays."""
    (order_a, first_a, size_a), (order_b, first_b, size_b) = a.children[depth], b.children[depth]
    n = size_a[i] * size_b[j]
    if n.sum() > _MOST_PAIRS:
        return None
    pair = np.repeat(np.arange(len(i)), n)
    at = np.arange(len(pair)) - np.repeat(n.cumsum() - n, n)
    wide = size_b[j][pair]
    return order_a[first_a[i][pair] + at // wide], order_b[first_b[j][pair] + at % wide]


def _linked_pairs(a: _Tree, b: _Tree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays of all linked pairs (a row of a, a row of b), level by level; products outright where the levels skip little."""
    reach = np.sqrt(2 - 2 * cosine) + _SLACK
    for at in range(0, len(a.nodes[0]), 512):
        top = a.nodes[0][at : at + 512]
        allowed = a.radius[0][top][:, None] + b.radius[0][b.nodes[0]] + reach
        i, j = np.nonzero(a.x[top] @ b.x[b.nodes[0]].T >= 1 - allowed**2 / 2 - _SLACK)
        found = top[i], b.nodes[0][j]
        for depth in range(len(_RADII)):
            if (found := _below(a, b, *found, depth)) is None:
                break
            i, j = found
            near = np.einsum("ij,ij->i", a.x[i], b.x[j])
            last = depth + 1 == len(_RADII)
            close = near >= cosine if last else near >= 1 - (a.radius[depth + 1][i] + b.radius[depth + 1][j] + reach) ** 2 / 2 - _SLACK
            found = i[close], j[close]
        if found is not None:
            yield found
            continue
        rows = np.flatnonzero(np.isin(a.levels[0], top))
        for some in np.split(rows, range(256, len(rows), 256)):
            i, j = np.nonzero(a.x[some] @ b.x.T >= cosine)
            yield some[i], j


def _links(a: _Tree, b: _Tree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links per vector and a root per vector (a's rows, then b's) over the links between two blocks."""
    same, n = a is b, len(a.x)
    size = n + len(b.x) * (not same)
    counts, roots = np.zeros(size, np.int64), np.arange(size)
    for left, right in _linked_pairs(a, b, cosine):
        if same:
            left, right = left[left != right], right[left != right]
            counts += np.bincount(left, minlength=size)
        else:
            right = right + n
            counts += np.bincount(left, minlength=size) + np.bincount(right, minlength=size)
        while len(left):  # both ends, and the roots they had, take the smaller root until all agree
            x, y = roots[left], roots[right]
            apart = x != y
            left, right, x, y = left[apart], right[apart], x[apart], y[apart]
            np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
            while (higher := roots[roots] != roots).any():
                roots[higher] = roots[roots[higher]]
    return counts, roots


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    rows: list[dict] = []
    for row in (r for batch in batches for r in batch.to_pylist()):
        if rows and row[key] != rows[0][key]:
            yield rows
            rows = []
        rows.append(row)
    if rows:
        yield rows


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _runs(batches, "block"):
        vectors = np.array([r["embedding"] for r in rows], np.float32)
        x = _unit(vectors.astype(np.float64))
        centre = x.mean(0)
        yield pa.RecordBatch.from_pylist([{
            "block": rows[0]["block"], "n": len(rows), "keys": np.array([(r["vec_id"], r["tie"]) for r in rows], np.int64).tobytes(),
            "vectors": vectors.tobytes(), "levels": cover_levels(x).tobytes(), "centre": centre.tobytes(),
            "radius": float(np.linalg.norm(x - centre, axis=1).max())}])


def _meetings(blocks: np.ndarray, centres: np.ndarray, radii: np.ndarray, reach: float) -> Callable:
    """Function that copies each block to the meetings with every block that may hold links to it."""

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            gap = np.linalg.norm(centres - np.frombuffer(row["centre"]), axis=1) - radii - row["radius"]
            for other in blocks[gap <= reach + _SLACK].tolist():
                meeting = f"{min(row['block'], other)}-{max(row['block'], other)}"
                yield pa.RecordBatch.from_pylist([{"meeting": meeting, **{k: row[k] for k in ("block", "n", "keys", "vectors", "levels")}}])

    return copies


def _linked(cosine: float) -> Callable:
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "meeting"):
            trees = [_Tree(r) for r in rows]
            counts, roots = _links(trees[0], trees[-1], cosine)
            keys = np.concatenate([np.frombuffer(r["keys"], np.int64).reshape(-1, 2) for r in rows])
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[some, 0], keys[some, 1], counts[some], keys[roots[some], 0])],
                                             ["vec_id", "tie", "n", "root"])

    return linked


def _links_of_length(usable: DataFrame, n: int, cosine: float) -> DataFrame:
    """(vec_id, tie, n, root) of the linked ones among n vectors of one length."""
    spark, folder = usable.sparkSession, storage.new_folder(usable.sparkSession, "vectors")
    size = max(BLOCK, -(-n // MOST_BLOCKS))
    found = usable.orderBy("tie").limit(min(MOST_PIVOTS, -(-n // size))).select("embedding").collect()
    pivots = _unit(np.array([r[0] for r in found], np.float64))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _unit(np.stack(batch.column("embedding").to_numpy(zero_copy_only=False)).astype(np.float64))
                yield batch.append_column("cell", pa.array((x @ pivots.T).argmax(1)))

    celled = usable.mapInArrow(cells, "vec_id long, embedding array<float>, tie long, cell long")
    celled.write.parquet(f"{folder}/cells")
    celled = spark.read.parquet(f"{folder}/cells")
    parts = {r["cell"]: -(-r["count"] // size) for r in celled.groupBy("cell").count().collect()}  # one number for each pivot
    part = F.coalesce(*[F.when(F.col("cell") == c, F.pmod(F.xxhash64("tie", "vec_id"), F.lit(n))) for c, n in parts.items() if n > 1], F.lit(0))
    blocks = celled.withColumn("block", F.col("cell") * MOST_BLOCKS + part).repartition("block").sortWithinPartitions("block").mapInArrow(
        _trees, "block long, n long, keys binary, vectors binary, levels binary, centre binary, radius double")
    blocks.write.parquet(f"{folder}/trees")
    blocks = spark.read.parquet(f"{folder}/trees")
    outline = blocks.select("block", "centre", "radius").collect()  # at most MOST_BLOCKS and MOST_PIVOTS rows
    meet = _meetings(np.array([r["block"] for r in outline]), np.array([np.frombuffer(r["centre"]) for r in outline]),
                     np.array([r["radius"] for r in outline]), float(np.sqrt(2 - 2 * cosine)))
    met = blocks.repartition("block").mapInArrow(meet, "meeting string, block long, n long, keys binary, vectors binary, levels binary")
    met.repartition("meeting").sortWithinPartitions("meeting", "block").mapInArrow(
        _linked(cosine), "vec_id long, tie long, n long, root long").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def near_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row.

    Two vectors are linked when they have the same length and their cosine is at
    least `cosine`.  Vectors that are null, empty, all zero, or hold null or
    non-finite components are linked with nothing.  Rows that repeat a vec_id and
    its vector count once; `component_id` is the smallest vec_id that links reach.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"),
                             F.xxhash64("embedding").alias("tie"))
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).dropDuplicates(["vec_id", "tie"])
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().collect()  # a row for each length, mostly one in all
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = reduce(DataFrame.union, [_links_of_length(usable.where(F.size("embedding") == r["length"]), r["count"], cosine) for r in lengths])
    components = connected_components(links.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    counts = links.groupBy("vec_id", "tie").agg(F.sum("n").alias("n_links"))
    return rows.join(counts, ["vec_id", "tie"], "left").join(components, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))
