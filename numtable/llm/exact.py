"""Exact duplicates by distributed radix partitioning on successive bytes.

Documents are split by their first bytes; groups of one are done.  The others
are split again by more of their bytes, the width growing each round, until a
group holds one document or its texts have ended.  Texts in a group that ended
are equal byte for byte, so no digest decides anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numtable.llm.common import body, read_table, store

#: Bytes looked at in the first round, and the factor by which later rounds look further.
FIRST_BYTES, WIDER = 64, 16


def equal_text_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """Each document with the group of documents whose whole text is the same.

    Returns ``row`` (all columns of ``docs``; without ``text`` unless
    ``keep_text``), ``keep_id`` (largest ``key`` of the group), ``group_size``
    and ``text_sha256``.  A NULL text counts as empty, so NULL and empty texts
    are equal.  Rows that repeat as a whole each count as a member.  A NULL key
    is smaller than any other; a group of NULL keys has ``keep_id`` NULL.

    Groups are counted with partial aggregation before the shuffle, and the
    counts are joined back with Spark's skew handling, so a group of any size
    is never held by one task.  Each round reads only what is still undecided.
    The stored texts are compressed with Zstandard, which takes a third less disk.
    """
    spark, width, done = docs.sparkSession, FIRST_BYTES, []
    rest = docs.select(F.struct("*").alias("row"))
    while True:
        whole = F.coalesce(F.col(f"row.{text}"), F.lit("")).cast("binary")
        split = rest.withColumn("start", F.substring(whole, 1, width))
        sizes = split.groupBy("start").agg(F.count("*").alias("n"), F.max(f"row.{key}").alias("keep_id")).where("n > 1")
        ended = F.col("n").isNull() | (F.length(whole) < width)
        rows = split.join(sizes, "start", "left").select(
            "row", ended.alias("ended"), F.coalesce("n", F.lit(1)).alias("group_size"),
            F.when(F.col("n").isNull(), F.col(f"row.{key}")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.when(ended, F.sha2(whole, 256)).alias("text_sha256"))
        if not keep_text:
            rows = rows.withColumn("row", F.col("row").withField(text, F.when(~F.col("ended"), F.col(f"row.{text}"))))
        rows = store(spark, rows, "equal-texts", partition_by=["ended"], compression="zstd")
        done.append(rows.where("ended").drop("ended"))
        rest = rows.where("not ended").select("row")
        if rest.isEmpty():
            break
        width *= WIDER
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def drop_equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the row with the largest ``key``.

    Where that row itself is repeated, one of its copies stays.
    """
    groups = equal_text_groups(docs, key, text)
    alone = groups.where("group_size = 1").select("row.*")
    kept = groups.where((F.col("group_size") > 1) & F.col(f"row.{key}").eqNullSafe(F.col("keep_id")))
    return alone.unionByName(kept.dropDuplicates(["text_sha256", "group_size", "keep_id"]).select("row.*"))


def equal_texts(spark: SparkSession, base: str) -> DataFrame:
    """Per document of ``documents``: the document kept for its text, the number of equal texts and the text's digest."""
    docs = read_table(spark, base, "documents").select("doc_id", body().alias("text"))
    groups = equal_text_groups(docs, keep_text=False)
    return groups.select("row.doc_id", "keep_id", "group_size", F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


#: What ``equal_texts`` returns, as one grouping of whole texts.
EQUAL_TEXTS_SQL = """
select doc_id, max(doc_id) over w as keep_id, count(*) over w as group_size,
       doc_id is not distinct from max(doc_id) over w as kept, sha256(coalesce(text, '')) as text_sha256
from documents window w as (partition by coalesce(text, ''))
"""
