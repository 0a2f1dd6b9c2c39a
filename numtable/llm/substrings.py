"""Remove every byte covered by a long string that occurs more than once.

Each window of LENGTH bytes holds a gram of half that length with the smallest
hash, its anchor, and equal windows have equal anchors.  So only anchors are
compared.  Anchors whose whole surroundings repeat are settled by counting.
The others meet under their gram; there the strings to the right and, read
backwards, to the left are put in suffix order by deep-shallow sorting, and the
common prefixes of that order tell which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.llm.common import body, read_table, slices, store
from numtable.llm.words import mix

#: Bytes that quicksort looks at before blind tries take over.
SHALLOW = 16

_random = np.random.default_rng(7)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base, np.uint64)]).cumprod(dtype=np.uint64)[:n]


def _slide(values: np.ndarray, width: int, lowest: bool) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values."""
    pick, fill = (np.minimum, np.iinfo(np.uint64).max) if lowest else (np.maximum, 0)
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, fill, np.uint64)).reshape(-1, width)
    ahead = pick.accumulate(padded, axis=1).ravel()
    back = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n], ahead[width - 1: width - 1 + n])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams of length/2 that are smallest in some window of ``length`` bytes."""
    gram = length // 2
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[np.frombuffer(text, np.uint8)] * _powers(_BASE, len(text)), dtype=np.uint64)])
    hashes = mix((sums[gram:] - sums[:-gram]) * _powers(_INVERSE, len(text) - gram + 1))
    width = length - gram + 1
    least = _slide(hashes, width, lowest=True)
    reach = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(_slide(reach, width, lowest=False) == hashes)
    return at, hashes[at]


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings of one length."""
    return len(a) - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


def _blind_trie(rows: list[bytes], group: list[int]) -> list[tuple[int, int]]:
    """The group in order, each with its common prefix with the one before.

    Inner nodes are [depth, {byte: child}] and leaves lists of equal strings.
    A search looks only at the bytes where the trie branches, then compares once.
    """
    root: list = [group[0]]
    for i in group[1:]:
        row, node = rows[i], root
        while isinstance(node[-1], dict):
            node = node[1].get(row[node[0]]) or next(iter(node[1].values()))
        depth = _shared(row, rows[node[0]])
        if depth == len(row):
            node.append(i)
            continue
        above, node = None, root
        while isinstance(node[-1], dict) and node[0] < depth:
            above, node = node, node[1][row[node[0]]]
        if isinstance(node[-1], dict) and node[0] == depth:
            node[1][row[depth]] = [i]
            continue
        leaf = node
        while isinstance(leaf[-1], dict):
            leaf = next(iter(leaf[1].values()))
        branch = [depth, {rows[leaf[0]][depth]: node, row[depth]: [i]}]
        if above is None:
            root = branch
        else:
            above[1][row[above[0]]] = branch
    out, stack = [], [(root, 0)]
    while stack:
        node, depth = stack.pop()
        if isinstance(node[-1], dict):
            first, *others = [node[1][b] for b in sorted(node[1])]
            stack.extend((child, node[0]) for child in reversed(others))
            stack.append((first, depth))
        else:
            out.append((node[0], depth))
            out.extend((i, len(rows[i])) for i in node[1:])
    return out


def deep_shallow_order(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of strings of one length, and each one's common prefix with the one before it.

    Multikey quicksort splits by one byte at a time down to SHALLOW bytes; what
    still ties there has long common prefixes and goes into a blind trie.
    """
    out: list[tuple[int, int]] = []
    stack = [(list(range(len(rows))), 0, 0)]  # members, depth, common prefix with what comes before
    while stack:
        group, depth, before = stack.pop()
        if len(group) == 1:
            out.append((group[0], before))
        elif depth >= SHALLOW or depth == len(rows[group[0]]):
            (first, _), *others = _blind_trie(rows, group)
            out.extend([(first, before), *others])
        else:
            pivot = rows[group[len(group) // 2]][depth]
            parts = [([i for i in group if rows[i][depth] < pivot], depth), ([i for i in group if rows[i][depth] == pivot], depth + 1),
                     ([i for i in group if rows[i][depth] > pivot], depth)]
            parts = [p for p in parts if p[0]]
            stack.extend((p, d, depth) for p, d in reversed(parts[1:]))
            stack.append((*parts[0], before))
    order, common = np.array(out, np.int64).reshape(-1, 2).T
    return order, common


def _reaches(table: pa.Table, half: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor: how far repeated windows reach to its left and to the right of its gram; -1 if none repeats."""
    grams = [g.to_bytes(8, signed=True) for g in table.column("gram").to_pylist()]
    steps = []
    for side in ("before", "after"):
        texts = table.column(side).to_pylist()
        order, common = deep_shallow_order([g + t.ljust(half, b"\0") for g, t in zip(grams, texts, strict=True)])
        steps.append((order, common - 8, np.array([len(t) for t in texts])))
    left, right = np.full(len(grams), -1), np.full(len(grams), -1)
    names = []
    for order, common, _ in steps:
        def classes(depth: int, order: np.ndarray = order, common: np.ndarray = common) -> np.ndarray:
            out = np.empty(len(order), np.int64)
            out[order] = np.cumsum(common < depth)
            return out
        names.append(classes)
    for reach in range(half + 1):  # a window with ``reach`` bytes before the gram has half - reach after it
        fits = np.flatnonzero((steps[0][2] >= reach) & (steps[1][2] >= half - reach))
        _, place, n = np.unique(names[0](reach)[fits] * (len(grams) + 1) + names[1](half - reach)[fits], return_inverse=True, return_counts=True)
        hit = fits[n[place] > 1]
        left[hit] = reach
        right[hit] = np.maximum(right[hit], half - reach)
    return left, right


def drop_repeated_substrings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """``(id, n_bytes, spans, kept)`` per row: the maximal removed runs ``(start, end)`` and the bytes that stay.

    Every byte covered by a string of ``length`` bytes (an even number) that also
    starts elsewhere, in the same or another text, goes; overlaps count.  NULL and
    empty texts stay empty.  Rows repeated as a whole lose everything that is
    long enough, as other copies do.  A NULL key does not matter.
    """
    spark, half = docs.sparkSession, length // 2
    docs = docs.select(F.col(key).alias("id"), F.xxhash64(key, body(text)).alias("doc"), body(text).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for doc, x in zip(batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                at, grams = anchors(x, length)
                if len(at):
                    around = [xxhash.xxh3_64_intdigest(x[max(p - half, 0):p + length] + b"%d" % min(p, half)) - (1 << 63) for p in at.tolist()]
                    yield pa.record_batch([pa.array(np.full(len(at), doc)), pa.array(at), pa.array(grams.view(np.int64)), pa.array(around, pa.int64()),
                                           pa.array(np.minimum(at, half) + np.minimum(len(x) - at - half, half) >= half)], ["doc", "at", "gram", "around", "full"])

    found = store(spark, docs.mapInArrow(find, "doc long, at long, gram long, around long, full boolean"), "anchors")
    common = found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    found = store(spark, found.join(common, "gram"), "repeated-anchors")
    kinds = found.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("one"), F.first("full").alias("full"))
    kinds = store(spark, kinds, "anchor-surroundings")
    repeated = found.join(kinds.where("n > 1 and full").select("gram", "around"), ["gram", "around"]).select(
        "doc", (F.greatest(F.col("at") - half, F.lit(0))).alias("start"), (F.col("at") + length).alias("end"))
    # Of equal surroundings one takes part, so copies never fill a group.
    open_grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    asked = kinds.join(open_grams, "gram").select("one.doc", F.struct("one.at", "gram").alias("a")).groupBy("doc").agg(F.collect_list("a").alias("asked"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for doc, x, own in zip(batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("asked").to_pylist(), strict=True):
                at = [a["at"] for a in own]
                yield pa.record_batch([pa.array([doc] * len(at), pa.int64()), pa.array(at, pa.int64()), pa.array([a["gram"] for a in own], pa.int64()),
                                       pa.array([x[max(p - half, 0):p][::-1] for p in at], pa.binary()), pa.array([x[p + half:p + length] for p in at], pa.binary())],
                                      ["doc", "at", "gram", "before", "after"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            table = pa.Table.from_batches(rows)
            left, right = _reaches(table, half)
            at, hit = table.column("at").to_numpy(), left >= 0
            yield pa.record_batch([pa.array(table.column("doc").to_numpy()[hit]), pa.array((at - left)[hit]), pa.array((at + half + right)[hit])], ["doc", "start", "end"])

    texts = docs.join(asked, "doc").dropDuplicates(["doc"]).select("doc", "text", "asked")
    parts = max(8, kinds.count() // 20_000)
    near = texts.mapInArrow(surroundings, "doc long, at long, gram long, before binary, after binary").repartition(parts, "gram")
    spans = repeated.unionByName(near.mapInArrow(compare, "doc long, start long, end long"))
    spans = store(spark, spans, "repeated-spans")  # frees the surroundings before whole texts are shuffled
    spans = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))  # a few for every ``length`` bytes of a text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, "text"):
            texts, gone, kept = batch.column("text").cast(pa.binary()).to_pylist(), [], []
            for x, own in zip(texts, batch.column("spans").to_pylist(), strict=True):
                runs: list[dict[str, int]] = []
                for s in sorted(own or [], key=lambda s: s["start"]):
                    if runs and s["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], min(s["end"], len(x)))
                    else:
                        runs.append({"start": s["start"], "end": min(s["end"], len(x))})
                ends = [0, *[r["end"] for r in runs]]
                kept.append(b"".join([x[a:b] for a, b in zip(ends, [*[r["start"] for r in runs], len(x)], strict=True)]))
                gone.append(runs)
            yield pa.record_batch([batch.column("id"), pa.array([len(x) for x in texts], pa.int64()), pa.array(gone, kind), pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    rows = docs.join(spans, "doc", "left").select("id", "text", "spans")
    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, spans array<struct<start: bigint, end: bigint>>, kept binary")


def without_repeated_substrings(spark: SparkSession, base: str) -> DataFrame:
    """Per document of ``documents``: bytes, bytes removed for 400-byte repeats, removed runs and the digest of the rest."""
    found = drop_repeated_substrings(read_table(spark, base, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
