"""Every operator on documents with extra columns named like its own, NULLs and repeated rows; all rows are made up for the test."""

from __future__ import annotations

import os

import pytest

from numtable.llm import bpe, exact, language_model, licences, mixing, near, passages, periods, substrings, toxicity

NAMES = ["key", "label", "id", "row", "text_sha256", "tie", "size", "word", "n", "place"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["one two three four five six seven", None, "", "eight " * 2000, "one two three four five six seven", "nine. ten! eleven?"]
    rows = [(i, t, ["a", None][i % 2], *["x"] * len(NAMES)) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no key", None, *[None] * len(NAMES))], "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in NAMES))


def test_every_row_comes_back(spark, docs):
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    labels = spark.createDataFrame([(0, 1), (4, 0), (3, 0), (None, 1)], "doc_id long, toxic int")
    index = toxicity.fit(docs, labels)
    for found in (language_model.score_texts(docs, "true"), mixing.mix(docs), near.near_duplicates(docs), passages.drop_repeated_passages(docs),
                  substrings.drop_repeated_substrings(docs), exact.equal_text_groups(docs), periods.periodic_runs(docs), bpe.encode(docs, vocabulary),
                  licences.find_licences(docs, licences.fit(docs)), docs.select(toxicity.toxicity(index))):
        assert found.count() == 8
    for kept in (exact.drop_equal_texts(docs), near.drop_near_duplicates(docs), toxicity.drop_toxic(docs, index), mixing.in_training_order(docs)):
        assert kept.columns == docs.columns


def test_equal_partitions_of_one_row_keep_their_rows(spark):
    frame = spark.createDataFrame([(7, "the same text")] * 4, "doc_id long, text string").repartition(4)
    assert frame.rdd.getNumPartitions() == 4
    found = language_model.score_texts(frame, "true").collect()
    assert [(r["n_tokens"], r["train_tokens"]) for r in found] == [(4, 16)] * 4
