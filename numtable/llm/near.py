"""Near duplicates: an exact Jaccard join of word n-gram sets.

Two sets whose Jaccard similarity reaches the threshold share one of their
first few members under any common order (the prefix filter), so documents
meet in tiles of one shared member.  Inside a tile documents are ordered by
set size and compared only within the size band that the threshold allows.
Bitmaps hashed from the sets bound the overlap from above; only pairs within
the bound are intersected exactly.

The first round checks one partner for each document of a tile, the one with
the most similar bitmap.  That joins nearly all copies, with few pairs even in
very large groups.  The second round checks every pair that sizes and bitmaps
allow between documents of different components, so no such link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from numtable.llm.common import body, read_table, slices, store
from numtable.llm.components import components
from numtable.llm.words import run_hashes, word_hashes

#: 64-bit words of the shortest bitmap, how often longer sets may double it, and documents in a tile before it is cut into blocks.
BITMAP, DOUBLED, TILE = 16, 4, 2_000


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; of a shorter text, one hash of all its words."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(n, len(words)))) if len(words) else words


def bitmap(members: np.ndarray) -> np.ndarray:
    """Each member flips one bit, so bits that differ are at most the members that differ.

    A set has at least half a bit a member, as long as the bitmap may double.
    """
    bits = BITMAP * 64 << min((len(members) // (BITMAP * 128)).bit_length(), DOUBLED)
    counts = np.bincount((members >> np.uint64(7)).astype(np.int64) % bits, minlength=bits)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)


def _folded(maps: list[bytes], words: int) -> np.ndarray:
    """Bitmaps as rows of one length; longer ones are folded, which keeps what they promise."""
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(m, np.uint64).reshape(-1, words), axis=0) for m in maps])


def _node(members: np.ndarray) -> int:
    """A name for a set: a 64-bit hash of its members."""
    return xxhash.xxh3_64_intdigest(members.tobytes()) - (1 << 63)


def _prefix(members: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The members of which similar sets share one: the first by hash, common ones last."""
    size = len(members)
    if len(common) and size:
        often = np.isin(members, common, assume_unique=True)
        members = np.concatenate([members[~often], members[often]])
    return members[: size - -(-percent * size // 100) + 1] if size else members


def _common(docs: DataFrame, n: int, percent: int) -> np.ndarray:
    """Members found in more than about 1 of 500 documents; at most 500 prefixes' worth.

    They only move to the end of the order, so a rough count will do.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            found = [_prefix(shingles(x.as_py(), n), percent, np.empty(0)) for x in batch.column("text")]
            members, counts = np.unique(np.concatenate(found), return_counts=True)
            often = counts >= max(3, batch.num_rows // 1000)
            yield pa.record_batch([pa.array(np.append(members[often].view(np.int64), 0)), pa.array(np.append(counts[often], 0)),
                                   pa.array(np.append(np.zeros(often.sum(), np.int64), batch.num_rows))], ["member", "n", "docs"])

    counts = store(docs.sparkSession, docs.select("text").mapInArrow(count, "member long, n long, docs long"), "common-shingles")
    total = counts.agg(F.sum("docs")).first()[0] or 0
    often = counts.groupBy("member").agg(F.sum("n").alias("n")).where(F.col("n") > max(20, total // 500)).select("member").toArrow()
    return np.sort(often.column("member").to_numpy().view(np.uint64))


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with the same key, from partitions that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if held and held[-1].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _candidates(sizes: np.ndarray, maps: list[bytes], percent: int, own: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each document in order of size: the later ones of other components that its size band and bitmap allow, and how many bits differ."""
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    widths = np.array([len(m) // 8 for m in maps])  # ascending, as the sizes are
    for width in np.unique(widths):
        start, stop = np.searchsorted(widths, [width, width + 1])
        level = _folded(maps[start: ends[stop - 1]], width)
        for i in range(start, stop):
            later = i + 1 + np.flatnonzero(own[i + 1: ends[i]] != own[i])
            apart = np.bitwise_count(level[later - start] ^ level[i - start]).sum(axis=1, dtype=np.int64)
            both = sizes[later] + sizes[i]
            # overlap <= (both - apart) / 2, and a link needs 100 * overlap >= percent * (both - overlap)
            close = (100 + percent) * (both - apart) >= 2 * percent * both
            if close.any():
                yield i, later[close], apart[close]


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _pair_tiles(percent: int, nearest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of different components that sizes and bitmaps allow: for each document all of them, or the one with the most similar bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _groups(batches, "tile"):
            tile = tile.sort_by([("n", "ascending"), ("node", "ascending")])
            nodes, own = tile.column("node").to_numpy(), tile.column("component").to_numpy()
            best = np.full((2, len(nodes)), 1 << 20)  # distance and place of the closest partner
            for i, later, apart in _candidates(tile.column("n").to_numpy(), tile.column("bits").to_pylist(), percent, own):
                if not nearest:
                    yield pa.record_batch([pa.array(np.full(len(later), nodes[i])), pa.array(nodes[later])], ["a", "b"])
                    continue
                closer = apart < best[0][later]
                best[:, later[closer]] = apart[closer], np.full(closer.sum(), i)
                if apart.min() < best[0][i]:
                    best[:, i] = apart.min(), later[apart.argmin()]
            found = np.flatnonzero(best[0] < 1 << 20)
            if len(found):
                yield pa.record_batch([pa.array(nodes[found]), pa.array(nodes[best[1][found]])], ["a", "b"])
    return run


def _tiles(postings: DataFrame) -> DataFrame:
    """Rows ``(tile, node)`` for members shared by documents of different components.

    Members with the same documents make one tile.  A tile of more than TILE
    documents is cut into blocks, and every pair of blocks meets once.
    """
    same = postings.groupBy("member").agg(F.count("*").alias("docs"), F.sum(F.shiftright(F.xxhash64("node"), 8)).alias("who"),
                                          F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rows = postings.join(same, "member").select(F.xxhash64("docs", "who").alias("tile"), "docs", "node").distinct()
    blocks = F.ceil(F.col("docs") / TILE).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pair = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64("tile", F.least(other, block), F.greatest(other, block)))
    return rows.select(F.explode(F.when(F.col("docs") <= TILE, F.array("tile")).otherwise(pair)).alias("tile"), "node")


def _verified(pairs: DataFrame, rows: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough."""
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [shingles(x, words) for x in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array(list(map(_node, found)), pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], ["node", "members"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                    for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    spark = docs.sparkSession
    pairs = store(spark, pairs, "near-pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = store(spark, rows.join(nodes, "node").groupBy("node").agg(F.min("id").alias("id")).select("id").distinct(), "near-ids")
    # Up to a million ids (8 MB) go to the texts; more meet them in a shuffle.
    texts = docs.join(F.broadcast(ids) if ids.count() <= 1_000_000 else ids, "id").select("text")
    whole = store(spark, texts.mapInArrow(members, "node long, members binary").dropDuplicates(["node"]), "shingle-members")
    both = pairs.join(whole.select(F.col("node").alias("a"), F.col("members").alias("x")), "a").join(
        whole.select(F.col("node").alias("b"), F.col("members").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row: its set size and the smallest id it is linked with, directly or not.

    Two documents link when 100 * |intersection| >= percent * |union| of their
    sets of ``words``-word shingles.  Texts with fewer words have one shingle,
    their whole sequence.  NULL and empty texts have none and link with nothing.
    Repeated rows are returned as often as they occur.  A row with a NULL key
    links only with equal sets and never names a component; alone, its is NULL.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), body(text).alias("text"))
    common = spark.sparkContext.broadcast(_common(docs, words, percent))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingles(x, words) for x in batch.column("text").to_pylist()]
            first = [_prefix(s, percent, common.value) for s in sets]
            ends = np.cumsum([0, *map(len, first)], dtype=np.int32)
            yield pa.record_batch([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(list(map(_node, sets)), pa.int64()),
                pa.ListArray.from_arrays(ends, np.concatenate(first).view(np.int64)), pa.array([bitmap(s).tobytes() for s in sets], pa.binary())],
                ["id", "n", "node", "prefix", "bits"])

    # Documents with equal sets are one node from here on.
    rows = store(spark, docs.mapInArrow(describe, "id long, n long, node long, prefix array<long>, bits binary"), "shingle-sets")
    filled = rows.where("n > 0 and id is not null")
    listed = filled.select("node", F.explode("prefix").alias("member")).repartition("member").dropDuplicates(["member", "node"])
    postings = store(spark, listed.withColumn("docs", F.count("*").over(Window.partitionBy("member"))).where("docs > 1").drop("docs"), "shingle-postings")
    nodes = filled.select("node", "n", "bits").dropDuplicates(["node"])
    links, own = None, postings.select("*", F.col("node").alias("component"))
    for nearest in (True, False):
        tiled = _tiles(own).join(nodes, "node")
        if links is None:
            tiled = tiled.withColumn("component", F.col("node"))
        else:
            tiled = tiled.join(named, "node", "left").withColumn("component", F.coalesce("component", "node"))
        tiled = tiled.repartition("tile").sortWithinPartitions("tile")
        pairs = tiled.mapInArrow(_pair_tiles(percent, nearest), "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = _verified(pairs, filled.select("node", "id"), docs, words, percent)
        links = store(spark, found if links is None else links.unionByName(found), "near-links")
        named = store(spark, components(links).withColumnRenamed("id", "node"), "near-components")
        own = postings.join(named, "node", "left").select("node", "member", F.coalesce("component", "node").alias("component"))
    grouped = rows.select("id", "n", "node").join(named, "node", "left").select("id", "n", F.coalesce("component", "node").alias("component"))
    least = grouped.where("n > 0").groupBy("component").agg(F.min("id").alias("least"))
    return grouped.join(least, "component", "left").select("id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents whose component has a smaller key; rows with a NULL key stay."""
    found = near_duplicates(docs, key, text, words, percent).where("component_id < id").select(F.col("id").alias("_near_copy")).distinct()
    return docs.join(found, F.col(key).cast("long") == F.col("_near_copy"), "left_anti")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per document of ``documents``: distinct 4-word shingles and the smallest document linked at 85 percent."""
    found = near_duplicates(read_table(spark, base, "documents").select("doc_id", "text"), words=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
