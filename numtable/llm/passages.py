"""Remove repeated passages: runs of consecutive sentences that occur more than once in the collection.

Long sentences are also cut after words chosen by their hash, so that copies of
a passage are cut alike wherever they start.  Every run of several consecutive
pieces is hashed and counted over all documents; where the pieces are short, a
run takes in more of them until it is long enough to be a passage.  Pieces
covered by a repeated run go, except in the run's first occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.llm.common import body, read_table, slices, store

#: Fewest consecutive pieces and fewest words in a run, one in how many words ends a piece, and most words in a piece.
RUN, RUN_WORDS, CUT, PIECE_WORDS = 3, 12, 7, 24

#: Characters that end a sentence at the end of a word.
STOPS = frozenset(".!?。！？")

#: Chinese and Japanese have no spaces: each of their characters counts as a word.
_spaceless = re.compile(r"[\u3002\u3040-\u30ff\u3400-\u9fff\uff01\uff1f]")
_word = re.compile(rf"{_spaceless.pattern}|[^\s{_spaceless.pattern[1:]}+")


def _cut(text: str) -> tuple[list[str], list[int]]:
    """The words of the text, and how many of them stand before each piece and after the last."""
    split = _word.findall if _spaceless.search(text) else str.split
    words: list[str] = []
    ends = [0]
    for line in text.split("\n"):
        for word in split(line):
            words.append(word)
            if word[-1] in STOPS or crc32(word.encode()) % CUT == 0 or len(words) - ends[-1] == PIECE_WORDS:
                ends.append(len(words))
        if ends[-1] < len(words):
            ends.append(len(words))
    return words, ends


def pieces(text: str) -> list[str]:
    """The text in order, cut after sentences and within long ones; joined they are the text, unless it has no words."""
    starts = [m.start() for m in _word.finditer(text)]
    _, ends = _cut(text)
    at = [0, *(starts[k] for k in ends[1:-1]), len(text)]
    return [text[i:j] for i, j in zip(at, at[1:], strict=False)] if starts else []


def _runs(text: str) -> Iterator[tuple[int, int, int]]:
    """First piece, number of pieces and hash of every run; white space does not matter.

    Runs are the shortest ones from each piece on and the shortest ones up to
    each piece, so that together they cover all of a repeated passage.
    """
    words, ends = _cut(text)
    n = len(ends) - 1
    spans = set()
    stop = 0
    for start in range(n):  # forwards
        stop = max(stop, start + RUN)
        while stop <= n and ends[stop] - ends[start] < RUN_WORDS:
            stop += 1
        if stop > n:
            break
        spans.add((start, stop))
    start = n
    for stop in range(n, 0, -1):  # backwards
        start = min(start, stop - RUN)
        while start >= 0 and ends[stop] - ends[start] < RUN_WORDS:
            start -= 1
        if start < 0:
            break
        spans.add((start, stop))
    for start, stop in spans:
        yield start, stop - start, xxhash.xxh3_64_intdigest(" ".join(words[ends[start]:ends[stop]])) - (1 << 63)


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_pieces, removed, text)`` per row: positions of the pieces removed, and the text that stays.

    The first occurrence of a run, by key and position, stays where it stands
    unless another run takes it.  NULL and empty texts stay empty,
    and texts shorter than a run stay whole.  Rows that repeat a key count as one
    document: they lose the same pieces.  Rows with a NULL key are left as they
    are and take nothing from others.  Other columns do not matter.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), body(text).alias("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, at, sizes, hashes = [], [], [], []
            for i, x in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for position, size, digest in _runs(x):
                    ids.append(i)
                    at.append(position)
                    sizes.append(size)
                    hashes.append(digest)
            yield pa.record_batch([pa.array(hashes, pa.int64()), pa.array(ids, pa.int64()), pa.array(at, pa.int32()), pa.array(sizes, pa.int32())],
                                  ["run", "id", "at", "size"])

    found = store(spark, docs.where("id is not null").mapInArrow(runs, "run long, id long, at int, size int"), "sentence-runs")
    first = found.groupBy("run").agg(F.count("*").alias("n"), F.min("id").alias("first_id")).where("n > 1").select("run", "first_id")
    repeated = store(spark, found.join(first, "run"), "repeated-runs")
    # Within the first document only the first of its occurrences stays.
    opening = repeated.where("id = first_id").groupBy("run").agg(F.min("at").alias("first_at"))
    later = repeated.where("id <> first_id").select("id", "at", "size").unionByName(
        repeated.where("id = first_id").join(opening, "run").where("at > first_at").select("id", "at", "size"))
    gone = later.groupBy("id").agg(F.collect_set(F.struct("at", "size")).alias("runs"))  # at most two for each piece of the document

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, removed, texts = [], [], []
            for x, gone in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                drop = {i for r in gone or () for i in range(r["at"], r["at"] + r["size"])}
                parts = pieces(x) if drop else []
                counts.append(len(parts) or len(_cut(x)[1]) - 1)
                removed.append(sorted(drop))
                texts.append("".join([p for i, p in enumerate(parts) if i not in drop]) if drop else x)
            yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int32()), pa.array(removed, pa.list_(pa.int32())), pa.array(texts, pa.string())],
                                  ["id", "n_pieces", "removed", "text"])

    return docs.join(gone, "id", "left").select("id", "text", "runs").mapInArrow(cut, "id long, n_pieces int, removed array<int>, text string")


def without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Per document of ``documents``: its text without passages that an earlier document or place already has."""
    found = drop_repeated_passages(read_table(spark, base, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "n_pieces", F.size("removed").alias("n_removed"), "removed", "text")
