"""Fingerprints of texts from the words that tell documents apart (I-Match with several random lexicons).

Very frequent words say little and very rare ones are often slips, so only
words whose inverse document frequency lies within a band count.  That lexicon
is split at random into subsets.  For each subset, the distinct words that a
text shares with it are sorted and hashed: one hash a subset.  A small change
alters the hashes of a few subsets and leaves the others, so the share of equal
hashes tells how alike two texts are.

A subset should hold about one word of a text.  Long texts therefore use
lexicons thinned by powers of two, and keep the hashes for two sizes, so that
texts of somewhat different length can be compared.

Everything is done by DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numtable.llm.common import body

#: Band of ln(documents / documents with the word): words in 5 % to 0.03 % of all documents.
BAND = (3.0, 8.0)
#: Random subsets of each lexicon, most words of a text that they share on average, and fewest words in the band that speak for a text.
SUBSETS, WORDS, LEAST = 64, 128, 8
#: Marks in the lexicon, by hash; and what separates words.
MARKS, _BETWEEN = 1 << 20, r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class Lexicon:
    """The words within the band, as bits at the places that their hashes name."""

    bits: list[int]

    def holds(self, word: Column) -> Column:
        place = word.bitwiseAND(F.lit(MARKS - 1))
        # One constant of a fixed size, whatever the number of documents.
        bits = F.split(F.lit(",".join(map(str, self.bits))), ",").cast("array<bigint>")
        return F.getbit(F.get(bits, F.shiftright(place, 6).cast("int")), place.bitwiseAND(F.lit(63)).cast("int")) == 1


def _words(text: Column) -> Column:
    """Hashes of the distinct lower-case words, sorted."""
    words = F.filter(F.array_distinct(F.split(F.lower(text), _BETWEEN)), lambda w: w != "")
    return F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))


def fit(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> Lexicon:
    """The lexicon of the words of ``docs`` whose inverse document frequency lies within ``band``.

    Document frequencies are exact.  Words share 2^20 marks, so a few words
    outside the band pass as well, the same ones for every text.  The band is
    relative to the number of documents: with w distinct words in a document on
    average, at most ``w * exp(band[1])`` words are marked, however many documents there are.
    """
    n = docs.count()
    rows = docs.select(F.explode(_words(body(text))).alias("word")).groupBy("word").count()
    kept = rows.where(F.col("count").between(n * math.exp(-band[1]), n * math.exp(-band[0]))).select(F.col("word").bitwiseAND(F.lit(MARKS - 1)).alias("at"))
    found = kept.groupBy(F.shiftright("at", 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).collect()
    bits = [0] * (MARKS >> 6)
    for r in found:
        bits[r["slot"]] = r["bits"]
    return Lexicon(bits)


def _subset(word: Column) -> Column:
    return F.shiftright(word, 58) + SUBSETS // 2


def _hashes(words: Column) -> Column:
    """For each subset that has some of the words: its number and 16 bits of their hash, in one integer."""
    return F.transform(F.array_distinct(F.transform(words, _subset)), lambda s: (
        s * 65536 + F.xxhash64(F.filter(words, lambda w: _subset(w) == s)).bitwiseAND(F.lit(65535))).cast("int"))


def with_fingerprint(docs: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a column ``struct<scale, hashes, thinner>``; ``hashes`` come from the lexicon thinned to 1 in 2^scale.

    Equal texts have equal fingerprints.  Texts with fewer than 8 words in the
    band use all their words.  NULL counts as the empty text; it and texts without
    any word have no hashes.
    """
    def thin(words: Column, scale: Column) -> Column:
        return F.filter(words, lambda w: F.shiftright(w, 20).bitwiseAND(F.pow(F.lit(2), scale).cast("long") - 1) == 0)

    own = docs.select(F.struct("*").alias("row"), _words(body(text)).alias("words"))
    own = own.withColumn("scale", F.greatest(F.ceil(F.log2(F.size("words") / WORDS)), F.lit(0)).cast("int"))
    own = own.withColumn("words", thin(F.col("words"), F.col("scale")))
    own = own.withColumn("banded", F.filter("words", lexicon.holds))
    own = own.withColumn("words", F.when(F.size("banded") >= LEAST, F.col("banded")).otherwise(F.col("words")))
    found = F.struct("scale", _hashes(F.col("words")).alias("hashes"), _hashes(thin(F.col("words"), F.col("scale") + 1)).alias("thinner"))
    return own.select("row", found.alias("found")).select("row.*", F.col("found").alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that hold words of either text, 0 to 1.

    Texts that both have no words are alike; texts whose numbers of distinct words
    differ by more than about a factor of two to four are not.
    """
    gap = a["scale"] - b["scale"]
    x = F.when(gap == -1, a["thinner"]).otherwise(a["hashes"])
    y = F.when(gap == 1, b["thinner"]).otherwise(b["hashes"])
    subsets = F.size(F.array_union(F.transform(x, lambda h: F.shiftright(h, 16)), F.transform(y, lambda h: F.shiftright(h, 16))))
    return (F.when(F.abs(gap) > 1, 0.0).when(subsets == 0, F.when(a == b, 1.0).otherwise(0.0))
            .otherwise(F.size(F.array_intersect(x, y)) / subsets))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as a string: equal strings are equal fingerprints."""
    return F.concat_ws("-", fingerprint["scale"].cast("string"), *[F.array_join(F.transform(fingerprint[f], F.hex), ".") for f in ("hashes", "thinner")])
