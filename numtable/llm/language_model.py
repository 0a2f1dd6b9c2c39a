"""Score texts with a word bigram model smoothed by deleted interpolation.

Maximum-likelihood estimates of a word, given the word before and alone, are
mixed with the uniform distribution.  The weight of the bigram depends on how
frequent the word before is.  Weights are learned by expectation-maximisation
on counts held out from the estimates.

Documents are packed into blocks.  A block never needs the whole model.  It
sends the sorted hashes of its words and pairs, with their counts, to as many
parts as the corpus asks for; a part adds up the counts of all blocks and
returns the totals in the order in which it got the hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.llm.common import body, read_table, slices, store
from numtable.llm.words import mix, word_hashes

#: Bytes of text in a block and for each part; one in HELD_OUT learning documents is held out to learn the weights.
BLOCK, PART, HELD_OUT = 8 << 20, 8 << 20, 10
#: Steps a factor of two in which frequencies of words, and ratios of estimates, are gathered.
WORD_STEPS, RATIO_STEPS = 64, 8
_END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))  # no word holds white space
_ONE = np.uint64(1)
_ALL = pa.struct([("tokens", pa.int64()), ("distinct", pa.int64()), ("held_tokens", pa.int64()),
                  ("seen", pa.list_(pa.struct([("step", pa.int64()), ("n", pa.int64())])))])


class _Block:
    """The tokens of a block of texts, each text closed by an end token."""

    def __init__(self, data: bytes):
        self.rows = pa.ipc.open_stream(data).read_next_batch()
        texts = [np.append(word_hashes(x), _END) for x in self.rows.column("text").to_pylist()]
        self.ends = np.cumsum([len(t) for t in texts])
        tokens = np.concatenate(texts)
        # A text starts after the end of another.  Words have even keys and pairs odd ones.
        pairs = mix(mix(np.roll(tokens, 1)) + tokens)
        self.keys, inverse = np.unique(np.concatenate([tokens & ~_ONE, pairs | _ONE]), return_inverse=True)
        self.words, self.pairs = inverse[:len(tokens)], inverse[len(tokens):]

    def counts(self, weight: np.ndarray) -> np.ndarray:
        """How often each key occurs in the texts that ``weight`` marks with 1."""
        each = np.repeat(weight, np.diff(self.ends, prepend=0))
        n = np.bincount(self.words, each, len(self.keys)) + np.bincount(self.pairs, each, len(self.keys))
        return n.astype(np.int64)


def _pack(counts: np.ndarray) -> bytes:
    """Counts in one byte each, those from 255 on apart: most n-grams are rare."""
    large = counts[counts >= 255]
    return len(large).to_bytes(8, "little") + large.astype("<i8").tobytes() + np.minimum(counts, 255).astype(np.uint8).tobytes()


def _unpack(packed: Iterable[bytes]) -> np.ndarray:
    """All counts of several packs in a row."""
    out = []
    for data in packed:
        start = 8 + 8 * int.from_bytes(data[:8], "little")
        counts = np.frombuffer(data, np.uint8, offset=start).astype(np.int64)
        counts[counts == 255] = np.frombuffer(data[8:start], "<i8")
        out.append(counts)
    return np.concatenate(out)


def _in_order(totals: pa.Table, name: str) -> np.ndarray:
    """Totals of a block's keys, put together from its parts."""
    return _unpack(totals.sort_by("part").column(name).to_pylist())


def _em(seen: np.ndarray, first: np.ndarray, second: np.ndarray) -> float:
    """The weight of ``first`` in its mixture with ``second`` that makes the events ``seen`` likeliest."""
    weight = 0.5
    for _ in range(200):
        part = weight * first
        new = float((seen * part / np.maximum(part + (1 - weight) * second, 1e-300)).sum() / max(seen.sum(), 1))
        if abs(new - weight) < 1e-7:
            break
        weight = new
    return min(max(weight, 1e-6), 1 - 1e-6)


def score_texts(docs: DataFrame, learn: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` per row, as log10 probabilities of the whole text.

    The model learns from the rows where the SQL condition ``learn`` holds.
    Words are lower-cased (A-Z) and end at ASCII white space; every text ends with
    one more token, so NULL and empty texts have one.  ``base_score`` is the
    add-one unigram score.  Repeated rows each count; a NULL key learns if
    ``learn`` says so.
    """
    spark = docs.sparkSession
    held = F.pmod(F.xxhash64(key), F.lit(HELD_OUT)) == 0
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.expr(learn), F.lit(True)).alias("learn"), body(text).alias("text"), held.alias("held"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            aside = pc.and_(batch.column("learn"), batch.column("held"))
            for odd, mask in ((0, pc.invert(aside)), (1, aside)):  # held-out texts have blocks of their own, with odd names
                for part in slices(iter([batch.filter(mask)]), "text", BLOCK):
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                        writer.write_batch(part)
                    yield pa.record_batch([pa.array([name + odd]), pa.array([part.nbytes]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "bytes", "data"])
                    name += 2

    blocks = store(spark, docs.mapInArrow(pack, "block long, bytes long, data binary"), "text-blocks")
    shift = 64 - max((blocks.agg(F.sum("bytes")).first()[0] or 0) // PART, 1).bit_length()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                block = _Block(data.as_py())
                n = block.counts(block.rows.column("learn").to_numpy(zero_copy_only=False).astype(np.float64))
                part = (block.keys >> np.uint64(shift)).astype(np.int64)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                cuts = list(zip(starts, [*starts[1:], len(part)], strict=True))
                yield pa.record_batch([pa.array(part[starts]), pa.repeat(name, len(starts)), pa.array([block.keys[a:b].tobytes() for a, b in cuts]),
                                       pa.array([_pack(n[a:b]) for a, b in cuts])], ["part", "block", "keys", "n"])

    def add_up(rows: pa.Table) -> pa.Table:
        packed = rows.column("keys").to_pylist()
        ends = np.cumsum([len(k) // 8 for k in packed])
        names, inverse = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True)
        given = _unpack(rows.column("n").to_pylist())
        aside = rows.column("block").to_numpy() % 2 == 1
        apart = np.repeat(aside, np.diff(ends, prepend=0))
        n, held = (np.bincount(inverse, w, len(names)).astype(np.int64) for w in (given, given * apart))
        word = names % np.uint64(2) == 0
        # Held-out words by their frequency elsewhere, once for the whole part.
        rest = (n - held)[word & (held > 0)]
        steps, at = np.unique(np.where(rest > 0, np.round(WORD_STEPS * np.log2(np.maximum(rest, 1))), -1), return_inverse=True)
        seen = np.bincount(at, held[word & (held > 0)], len(steps))
        own = {"tokens": int(n[word].sum()), "distinct": int((n[word] > 0).sum()), "held_tokens": int(held[word].sum()),
               "seen": [{"step": int(s), "n": int(k)} for s, k in zip(steps, seen, strict=True)]}
        nothing = {"tokens": 0, "distinct": 0, "held_tokens": 0, "seen": []}
        each = list(zip([0, *ends[:-1]], ends, strict=True))
        return pa.table({"block": rows.column("block"), "part": rows.column("part"), "n": pa.array([_pack(n[inverse[a:b]]) for a, b in each]),
                         "held": pa.array([_pack(held[inverse[a:b]]) if odd else None for (a, b), odd in zip(each, aside, strict=True)], pa.binary()),
                         "all": pa.array([own] + [nothing] * (len(each) - 1), _ALL)})

    sent = blocks.select("block", "data").mapInArrow(send, "part long, block long, keys binary, n binary")
    totals = store(spark, sent.groupBy("part").applyInArrow(
        add_up, "block long, part long, n binary, held binary, "
                "all struct<tokens: long, distinct: long, held_tokens: long, seen: array<struct<step: long, n: long>>>"), "gram-totals")
    total, distinct, held_total = (v or 0 for v in totals.agg(F.sum("all.tokens"), F.sum("all.distinct"), F.sum("all.held_tokens")).first())
    kept = max(total - held_total, 1)

    # Held-out words: c(w)/N against 1/(V+1).
    seen = totals.select(F.inline("all.seen")).groupBy("step").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    rest = np.where(seen["step"] >= 0, 2.0 ** (seen["step"] / WORD_STEPS), 0)
    word_weight = _em(seen["n"].to_numpy(), rest / kept, np.full(len(seen), 1 / (distinct + 1)))

    # Held-out pairs by frequency of the word before, gathered by the ratio of both estimates.
    def estimates(lookup: pa.Table, data: pa.Table) -> pa.Table:
        block = _Block(data.column("data")[0].as_py())
        rest = _in_order(lookup, "n") - _in_order(lookup, "held")
        word, pair = rest[block.words], rest[block.pairs]
        before = np.roll(word, 1)
        alone = word_weight * word / kept + (1 - word_weight) / (distinct + 1)
        ratio = np.where(pair > 0, np.round(RATIO_STEPS * np.log2(np.maximum(pair / np.maximum(before, 1) / alone, 1e-12))), -999)
        cells, n = np.unique(np.stack([np.log2(np.maximum(before, 1)), ratio])[:, before > 0].astype(np.int64), axis=1, return_counts=True)
        return pa.table({"bucket": cells[0], "ratio": cells[1], "seen": n})

    def with_totals(odd: bool) -> tuple:
        """Every block, or only those held out, beside its totals."""
        mine = F.lit(True) if not odd else F.col("block") % 2 == 1
        return totals.where(mine).select("block", "part", "n", "held").groupBy("block").cogroup(
            blocks.where(mine).select(F.col("block").alias("of"), "data").groupBy("of"))

    ratios = with_totals(True).applyInArrow(estimates, "bucket long, ratio long, seen long").groupBy("bucket", "ratio").agg(F.sum("seen").alias("seen")).toArrow().to_pandas()
    learnt = {int(bucket): _em(rows["seen"].to_numpy(), np.where(rows["ratio"] > -999, 2.0 ** (rows["ratio"] / RATIO_STEPS), 0), np.ones(len(rows)))
              for bucket, rows in ratios.groupby("bucket")}
    # Frequencies that no held-out pair has take their weight from those next to them.
    weights = np.interp(np.arange(64), list(learnt), list(learnt.values())) if learnt else np.zeros(64)

    def score(lookup: pa.Table, data: pa.Table) -> pa.Table:
        block = _Block(data.column("data")[0].as_py())
        n = _in_order(lookup, "n")
        word, pair = n[block.words], n[block.pairs]
        before = np.roll(word, 1)
        base = np.log10((word + 1) / (total + distinct + 1))
        chance = word_weight * word / max(total, 1) + (1 - word_weight) / (distinct + 1)
        weight = np.where(before > 0, weights[np.log2(np.maximum(before, 1)).astype(np.int64)], 0)
        whole = np.log10(weight * pair / np.maximum(before, 1) + (1 - weight) * chance)
        starts = np.concatenate([[0], block.ends[:-1]])
        return pa.table({"id": block.rows.column("id"), "learn": block.rows.column("learn"), "n_tokens": block.ends - starts,
                         "n_known": np.add.reduceat((word > 0).astype(np.int64), starts), "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(whole, starts)})

    scored = with_totals(False).applyInArrow(score, "id long, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Per document of ``documents``: log10 probability under the model and under add-one unigrams, learnt from six sevenths of the keys."""
    learn = "crc32(cast(doc_id as string)) % 7 <> 2"
    found = score_texts(read_table(spark, base, "documents").select("doc_id", "text"), learn)
    return found.select(F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
