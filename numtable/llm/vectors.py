"""Near-duplicate embeddings: exact threshold pairs by a dual traversal of a cover tree.

The tree is nested: each level's centres stay in the next, whose radius is half
as large.  It is fitted on a bounded sample, but every vector hangs below its
nearest leaf and every node's covering radius is measured over all vectors, so
the bounds hold for all.  The traversal drops pairs of nodes that lie farther
apart than their radii and the threshold together.  The vectors of the leaf
pairs that remain are compared in blocks, as matrix products.  Each task reads
the blocks that it compares from the stored table, so the space needed on disk
grows with the vectors, not with the pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.llm.common import read_table, store
from numtable.llm.components import components

#: Vectors in the sample that the tree is fitted on, leaves at most, and vectors in a block.
SAMPLE, LEAVES, BLOCK = 4_096, 512, 4_096
#: Spark's setting for the rows that a Python worker gets at once.
AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


class CoverTree:
    """Nested centres with halving radii over a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.levels: list[np.ndarray] = []  # per level: positions in ``centres``
        self.parents: list[np.ndarray] = []  # per level: place of each node's parent in the level above
        chosen, radius = [0], 2.0
        while True:
            above = list(chosen)
            far = np.sqrt(np.maximum(2 - 2 * sample @ sample[chosen].T, 0)).min(axis=1)
            while len(chosen) < leaves and far.max(initial=0) > radius:  # the farthest point becomes the next centre
                chosen.append(int(far.argmax()))
                far = np.minimum(far, np.sqrt(np.maximum(2 - 2 * sample @ sample[chosen[-1]], 0)))
            self.levels.append(np.arange(len(chosen)))
            self.parents.append((sample[chosen] @ sample[above].T).argmax(axis=1))
            if len(chosen) >= leaves or radius < 0.05:
                break
            radius /= 2
        self.centres = sample[chosen]

    def leaf_pairs(self, leaf_radius: np.ndarray, reach: float) -> list[tuple[int, int]]:
        """Pairs of leaves that may hold vectors within ``reach``; ``leaf_radius`` is -1 for empty leaves."""
        radii = [leaf_radius]
        for level in range(len(self.levels) - 1, 0, -1):
            up = np.full(len(self.levels[level - 1]), -1.0)
            apart = self._distance(np.arange(len(self.levels[level])), self.parents[level])
            np.maximum.at(up, self.parents[level], np.where(radii[0] >= 0, apart + radii[0], -1))
            radii.insert(0, up)
        a, b = np.array([0]), np.array([0])
        for level, radius in enumerate(radii):
            if level:
                children = [np.flatnonzero(self.parents[level] == p) for p in range(len(radii[level - 1]))]
                pairs = [np.stack(np.meshgrid(children[x], children[y]), -1).reshape(-1, 2) for x, y in zip(a, b, strict=True)]
                a, b = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0).T if pairs else (a, b)
            near = (radius[a] >= 0) & (radius[b] >= 0) & (self._distance(a, b) <= radius[a] + radius[b] + reach + 1e-6)
            a, b = a[near], b[near]
        return list(zip(a.tolist(), b.tolist(), strict=True))

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", self.centres[a], self.centres[b]), 0))


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors, scaled to length one in double precision."""
    for batch in batches:
        ids, out = [], []
        for i, v in zip(batch.column("id").to_pylist(), batch.column("v").to_pylist(), strict=True):
            x = np.array(v if v is not None and None not in v else [], np.float64)
            top = np.abs(x).max(initial=0)
            if top > 0 and np.isfinite(top):
                x = x / top
                ids.append(i)
                out.append((x / np.sqrt(x @ x)).tobytes())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(out, pa.binary())], ["id", "v"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` names the smallest member of each one's group; the same after also linking each ``a`` with its ``b``."""
    root = root.copy()
    a, b = root[a], root[b]
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))  # only roots move, so whole groups move with them
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
    return root


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks: per linked vector, the number of vectors it links with and one vector of its component."""
    for batch in batches:
        for row in batch.to_pylist():
            same = row["a"] == row["b"]
            ids = [np.frombuffer(row[x], np.int64) for x in ("ids_a", "ids_b")]
            copies = [np.frombuffer(row[x], np.int64) for x in ("copies_a", "copies_b")]
            x, y = (np.frombuffer(row[k], np.float64).reshape(len(i), -1) for k, i in zip(("v_a", "v_b"), ids, strict=True))
            short = y.astype(np.float32).T
            n = [np.zeros(len(i), np.int64) for i in ids]
            root = np.arange(len(ids[0]) + (0 if same else len(ids[1])))
            shift = 0 if same else len(ids[0])
            for start in range(0, len(x), 512):
                dots = x[start:start + 512].astype(np.float32) @ short
                i, j = np.divmod(np.flatnonzero(dots.ravel() >= np.float32(least - 1e-4)), len(y))
                i += start
                keep = i < j if same else np.ones(len(i), bool)
                i, j = i[keep], j[keep]
                for k in range(0, len(i), 100_000):
                    p, q = i[k:k + 100_000], j[k:k + 100_000]
                    good = np.einsum("ij,ij->i", x[p], y[q]) >= least - 1e-12
                    p, q = p[good], q[good]
                    np.add.at(n[0], p, copies[1][q])
                    np.add.at(n[0] if same else n[1], q, copies[0][p])
                    root = _merge(root, p, q + shift)
            both = ids[0] if same else np.concatenate(ids)
            total = n[0] if same else np.concatenate(n)
            hit = total > 0
            yield pa.record_batch([pa.array(both[hit]), pa.array(total[hit]), pa.array(both[root[hit]])], ["id", "n", "other"])


def _blocks(vectors: DataFrame, tree: CoverTree, leaves: int) -> DataFrame:
    """Rows of at most about BLOCK vectors below one leaf, with their largest distance from its centre."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                dots = _matrix(batch.column("v")) @ tree.centres.T
                far = np.sqrt(np.maximum(2 - 2 * dots.max(axis=1), 0))
                yield pa.record_batch([*batch.columns, pa.array(dots.argmax(axis=1)), pa.array(far)], [*batch.schema.names, "leaf", "far"])

    spark = vectors.sparkSession
    placed = store(spark, vectors.mapInArrow(place, "id long, copies long, v binary, leaf long, far double"), "placed-vectors")
    parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))  # a crowded leaf is cut into several blocks
    keyed = placed.join(F.broadcast(parts), "leaf").withColumn("block", F.col("leaf") * (1 << 32) + F.pmod(F.xxhash64("id"), "parts"))

    def pack(table: pa.Table) -> pa.Table:
        return pa.table({"block": table["block"][:1], "leaf": table["leaf"][:1], "far": [max(table["far"].to_pylist())],
                         "ids": [table["id"].to_numpy().tobytes()], "copies": [table["copies"].to_numpy().tobytes()], "v": [b"".join(table["v"].to_pylist())]})

    return store(spark, keyed.groupBy("block").applyInArrow(pack, "block long, leaf long, far double, ids binary, copies binary, v binary"), "vector-blocks")


def _block_pairs(blocks: DataFrame, leaf_pairs: list[tuple[int, int]]) -> DataFrame:
    """Each pair of blocks below one of ``leaf_pairs`` once, side by side.

    Tasks read both sides where they are stored; nothing is shuffled or copied for a pair.
    """
    near: dict[int, list[int]] = {}
    for a, b in leaf_pairs:
        near.setdefault(a, []).append(b)
    reached = blocks.sparkSession.createDataFrame(list(near.items()), "leaf long, near array<long>")  # at most one row a leaf

    def side(table: DataFrame, name: str, *more: str) -> DataFrame:
        return table.select(F.col("block").alias(name), *more, *[F.col(c).alias(f"{c}_{name}") for c in ("ids", "copies", "v")])

    left, right = side(blocks.join(F.broadcast(reached), "leaf"), "a", "near"), side(blocks, "b", "leaf")
    met = left.hint("shuffle_replicate_nl").join(right, (F.col("a") <= F.col("b")) & F.array_contains("near", F.col("leaf")))
    return met.drop("near", "leaf")


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """``(id, n_links, component_id)`` per row: vectors linked directly by cosine >= ``least``, and the smallest id reachable.

    Vectors that are NULL, empty, zero or hold NULL or non-finite values link
    with nothing, and vectors of different lengths never link.  Equal vectors are
    compared once and count as links of each other.  Rows with a NULL key have no
    links, and neither they nor repeats of a key name another component.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    unit = store(spark, rows.where("id is not null").mapInArrow(_unit, "id long, v binary"), "unit-vectors")
    distinct = unit.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "v")
    distinct = store(spark, distinct, "distinct-vectors")
    found = spark.createDataFrame([], "id long, n long, other long")
    for size, count in distinct.groupBy(F.length("v")).count().collect():
        own = distinct.where(F.length("v") == size)
        sample = own.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()
        tree = CoverTree(_matrix(sample.column("v")), max(1, min(LEAVES, round(count / BLOCK))))
        blocks = _blocks(own, tree, count)
        radius = np.full(len(tree.centres), -1.0)
        for leaf, far in blocks.groupBy("leaf").agg(F.max("far")).collect():
            radius[leaf] = far
        pairs = _block_pairs(blocks, tree.leaf_pairs(radius, float(np.sqrt(max(2 - 2 * least, 0)))))
        found = found.unionByName(pairs.mapInArrow(lambda batches: _compare(batches, least), "id long, n long, other long"))
    before = spark.conf.get(AT_ONCE)
    spark.conf.set(AT_ONCE, "1")  # a row holds two whole blocks
    try:
        found = store(spark, found, "vector-links")
    finally:
        spark.conf.set(AT_ONCE, before)
    named = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    groups = (distinct.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(named, "id", "left")
              .select(F.sha2("v", 256).alias("digest"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    linked = unit.select("id", F.sha2("v", 256).alias("digest")).join(groups, "digest").where("n_links > 0").select("id", "n_links", "component_id").groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return rows.select("id").join(linked, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Per vector of ``embeddings``: links at cosine 0.9, its component, and whether it stands for that component."""
    found = near_vectors(read_table(spark, base, "embeddings").select("vec_id", "embedding"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
