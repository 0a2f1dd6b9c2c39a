"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

Spark splits the documents over tasks.  Each task keeps one in-process DuckDB
connection with the merge table.  A text is cut by the split pattern; every
piece not seen before becomes rows (word, position, token), and one recursive
query contracts each word's leftmost pair of lowest rank until no pair is
left.  Pieces already encoded come from a bounded cache.  Decoding joins the
token rows with the vocabulary and concatenates them in order.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.llm.common import body, read_table, slices

#: Split pattern of the published 50k byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words of at most this many bytes are contracted together; longer ones go one by one.
LONG_WORD = 512
#: Encoded pieces kept per Python worker; the ones unused for longest go first.
CACHED_PIECES = 400_000
#: Bytes of text or ids coded at once, and memory of a worker's DuckDB connection.
BATCH, MEMORY = 2 << 20, "256MB"
#: Tokens after which a decoding query ends with the current text, since DuckDB sorts all tokens of a query in memory.
DECODED = 100_000

# One contraction per word and step: the leftmost pair of lowest rank.  A row's key k is
# word * 2^20 + byte position, nk the key of the next token; rows of finished words come out not live.
CONTRACT_SQL = """
with recursive step(k, tok, nk, live) as (
    select k, tok, nk, true from base
    union all
    (with s as (select k, tok, nk from step where live),
     p as (select a.k, a.nk, b.nk as nnk, a.tok, b.tok as ntok from s a join s b on a.nk = b.k),
     c as (select p.k, p.nk, p.nnk, m.tok as m from p join merges m on p.tok = m.l and p.ntok = m.r),
     h as (select k >> 20 as w, min((m::bigint << 20) | (k & 1048575)) as x from c group by 1),
     g as (select h.w, (h.x >> 20)::int as m, c.k, c.nk, c.nnk from h join c on c.k = (h.w << 20) | (h.x & 1048575))
     select s.k, case when s.k = g.k then g.m else s.tok end, case when s.k = g.k then g.nnk else s.nk end, g.w is not null
     from s left join g on s.k >> 20 = g.w where g.nk is null or s.k <> g.nk)
)
select k >> 20 as word, tok from step where not live order by k
"""

# One very long word: the keyed table holds each position once, and a step contracts every occurrence
# of the lowest-ranked token from the left, if that token starts no pair of lower rank, else the first.
CONTRACT_LONG_SQL = """
with recursive step(k, tok, nk) using key (k) as (
    select k, tok, nk from base
    union
    (with p as (select a.k, a.tok, a.nk, b.tok as ntok, b.nk as nnk
                from recurring.step a join recurring.step b on a.nk = b.k
                where a.tok >= 0 and exists (from step)),
     c as (select p.k, p.nk, p.nnk, m.tok as m, m.alone from p join merges m on p.tok = m.l and p.ntok = m.r),
     o as (select *, coalesce(lag(nk) over (order by k) <> k, true) as fresh from c where m = (select min(m) from c)),
     r as (select *, sum(fresh::int) over (order by k) as run, row_number() over (order by k) as n from o),
     t as (select *, row_number() over (partition by run order by k) as i from r),
     h as (select * from t where (alone and i % 2 = 1) or (not alone and n = 1)),
     j as (select h.k, h.m, h.nk, h.nnk from h)
     select k, m, nnk from j union all select nk, -1, -1 from j)
)
select tok from step where tok >= 0 order by k
"""

# The connection has one thread, so the aggregate meets the pieces in the order of the inner query.
DECODE_SQL = """
select doc, string_agg(piece, '') as text
from (select doc, piece from ids join vocabulary using (tok) order by pos) group by doc
"""


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by rank, and every pair of tokens whose joint bytes are a token."""

    tokens: list[bytes]
    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file with lines of a base64 token and its rank, ranks 0..n-1."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        return cls(sorted(ranks, key=ranks.get), left, right, merged)


class Coder:
    """Encoder and decoder of one task, with its DuckDB connection and cache."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        v = vocabulary
        self.ranks = {t: i for i, t in enumerate(v.tokens)}
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.split = regex.compile(pattern).findall
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY})
        lowest = np.full(len(v.tokens), np.iinfo(np.int32).max, np.int32)  # of the pairs that a token is part of
        np.minimum.at(lowest, v.left, v.merged)
        np.minimum.at(lowest, v.right, v.merged)
        self._table("m", l=v.left, r=v.right, tok=v.merged, alone=lowest[v.merged] > v.merged)
        self.con.execute("create table merges as select * from m")
        # Bytes travel as the characters U+0000 to U+00FF, since a token may end inside a character.
        self._table("v", tok=np.arange(len(v.tokens), dtype=np.int32), piece=pa.array([t.decode("latin-1") for t in v.tokens]))
        self.con.execute("create table vocabulary as select * from v")

    def _table(self, name: str, **columns) -> None:
        self.con.register(name, pa.table(columns))

    def _contract(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as little-endian 32-bit integers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        long = len(words) == 1 and sizes[0] > LONG_WORD
        within = np.arange(sizes.sum()) - np.repeat(starts, sizes)
        k = within if long else (np.repeat(np.arange(len(words)), sizes) << 20) | within
        nk = np.append(k[1:], -1)
        nk[starts + sizes - 1] = -1
        self._table("base", k=k, tok=self.bytes[np.frombuffer(b"".join(words), np.uint8)], nk=nk)
        rows = self.con.sql(CONTRACT_LONG_SQL if long else CONTRACT_SQL).fetchnumpy()
        ids = np.asarray(rows["tok"]).astype("<u4")
        if long:
            return [ids.tobytes()]
        ends = np.searchsorted(np.asarray(rows["word"]), np.arange(len(words)), side="right") * 4
        data, start, out = ids.tobytes(), 0, []
        for end in ends.tolist():
            out.append(data[start:end])
            start = end
        return out

    def _learn(self, pieces: set[str]) -> None:
        """Add the ids of new pieces of text to the cache."""
        short, long = [], []
        for piece in pieces:
            data = piece.encode()
            if (rank := self.ranks.get(data)) is not None:
                self.pieces[piece] = rank.to_bytes(4, "little")
            else:
                (long if len(data) > LONG_WORD else short).append((piece, data))
        for i in range(0, len(short), 20_000):
            names, words = zip(*short[i:i + 20_000], strict=True)
            self.pieces.update(zip(names, self._contract(list(words)), strict=True))
        for piece, word in long:
            self.pieces[piece] = self._contract([word])[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        cut = list(map(self.split, texts))
        if len(self.pieces) > CACHED_PIECES // 2:
            self.pieces, self.older = {}, self.pieces
        new = set(chain.from_iterable(cut)).difference(self.pieces)
        again = new.intersection(self.older)
        self.pieces.update((p, self.older[p]) for p in again)
        self._learn(new - again)
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each row of token ids stands for."""
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)
        cuts = [0, *(np.flatnonzero(np.diff(ends // DECODED)) + 1).tolist(), len(ids)]
        return list(chain.from_iterable(self._decode(ids[a:b]) for a, b in pairwise(cuts)))

    def _decode(self, ids: list[bytes]) -> list[bytes]:
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        tokens = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        self._table("ids", doc=np.repeat(np.arange(len(ids), dtype=np.int32), sizes), pos=np.arange(len(tokens), dtype=np.int32), tok=tokens)
        out = [b""] * len(ids)
        for doc, text in self.con.sql(DECODE_SQL).fetchall():
            out[doc] = text.encode("latin-1")
        return out


_coders: dict[str, Coder] = {}


def _coder(key: str, vocabulary: Broadcast, pattern: str) -> Coder:
    """The coder of this Python worker, kept from task to task."""
    if key not in _coders:
        _coders.clear()
        _coders[key] = Coder(vocabulary.value, pattern)
    return _coders[key]


def _apply(rows: DataFrame, vocabulary: Vocabulary, pattern: str, work: Callable, column: str, schema: str) -> DataFrame:
    # The broadcast holds the vocabulary alone, about 3 MB for 50,000 tokens.
    shared, key = rows.sparkSession.sparkContext.broadcast(vocabulary), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(key, shared, pattern)
        for batch in slices(batches, column, BATCH):
            yield work(coder, batch)

    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row ``(row, ids)`` for each document.

    ``row`` holds all columns of the document, whatever their names and NULLs.
    ``ids`` are the token ids of the whole text as little-endian unsigned
    32-bit integers; a NULL or empty text has none.  Every row is coded on its
    own, so repeated rows stay repeated.
    """
    rows = docs.select(F.struct("*").alias("row"), body(text).alias("text"))

    def work(coder: Coder, batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("row"), pa.array(coder.encode(batch.column("text").to_pylist()), pa.binary())], ["row", "ids"])

    return _apply(rows, vocabulary, pattern, work, "text", f"row {rows.schema['row'].dataType.simpleString()}, ids binary")


def decode(coded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``coded`` with the column ``decoded``: the bytes that its ``ids`` stand for."""
    rows = coded.select("row", "ids")

    def work(coder: Coder, batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("row"), batch.column("ids"), pa.array(coder.decode(batch.column("ids").to_pylist()), pa.binary())],
                               ["row", "ids", "decoded"])

    return _apply(rows, vocabulary, SPLIT_PATTERN, work, "ids", f"row {rows.schema['row'].dataType.simpleString()}, ids binary, decoded binary")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encode`` followed by ``decode`` in one pass over the rows: ``(row, ids, decoded)``."""
    rows = docs.select(F.struct("*").alias("row"), body(text).alias("text"))

    def work(coder: Coder, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = coder.encode(batch.column("text").to_pylist())
        return pa.record_batch([batch.column("row"), pa.array(ids, pa.binary()), pa.array(coder.decode(ids), pa.binary())], ["row", "ids", "decoded"])

    return _apply(rows, vocabulary, pattern, work, "text", f"row {rows.schema['row'].dataType.simpleString()}, ids binary, decoded binary")


def token_digests(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """Per document of ``documents``: token count and digests of its ids and of the text decoded from them.

    ``ranks`` is the path of the rank file, by default ``byte_bpe_50k.tiktoken`` in $TOKENIZER_DIR.
    """
    vocabulary = Vocabulary.read(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs.select("doc_id", "text"), vocabulary)
    return coded.select("row.doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
