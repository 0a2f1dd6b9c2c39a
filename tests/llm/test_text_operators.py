"""Text operators against plain Python on small rows that are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from numtable.llm import bpe, exact, language_model, licences, mixing, near, passages, substrings, toxicity, vectors, words
from numtable.llm.common import store
from numtable.llm.components import components

SCHEMA = "doc_id long, text string, source string, row string, n int, id string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with copies, near copies, odd texts, a NULL key, a repeated row and columns named like the operators' own."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 90))) + "." for _ in range(40)]
    near_copy = texts[0].split()
    near_copy[3] = "changed"
    texts += [texts[0], texts[0], texts[1], " ".join(near_copy), None, "", " \n\t ", "x", "word " * 3000, "z" * 5000, "a b c"]
    out = [(i, t, [None, "s1", "s2", "s3"][i % 4], "row", 1, "id") for i, t in enumerate(texts)]
    return [*out, out[2], (None, "a text without a key", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_equal_texts(docs, rows):
    got = {(r["row"]["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in exact.equal_text_groups(docs).collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    assert got == {(i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                   for t, ids in groups.items() for i in ids}
    kept = exact.drop_equal_texts(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact.drop_equal_texts(docs.limit(0)).count() == 0


def test_bpe_agrees_with_tiktoken_and_round_trips(docs, rows, vocabulary):
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary.tokens)}, special_tokens={})
    found = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(found) == len(rows)
    for r in found:
        text = r["row"]["text"] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == own.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
    coder = bpe.Coder(vocabulary)
    for text in ["a   b\n\n  c \n d", "日本語" * 400, "=-" * 700 + " 'S I'll", "\x00\x85  x", "aaab" * 300]:
        assert np.frombuffer(coder.encode([text])[0], "<u4").tolist() == own.encode_ordinary(text)


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    least = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = near.near_duplicates(docs, words=4, percent=85).collect()
    assert Counter((r["id"], r["n_shingles"], r["component_id"]) for r in got) == Counter((r[0], len(sets[r[0]]), least[r[0]]) for r in rows)
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (10, 11), (7, 7), (9, 5)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(3, 3), (4, 3), (5, 3), (9, 3), (10, 10), (11, 10)}


def test_mix_meets_targets(docs, rows):
    plan = mixing.mix(docs).collect()
    assert len(plan) == len(rows)
    total = sum(r["size"] for r in plan)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in plan}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6
        assert abs(sum(r["size"] * r["copies"] for r in plan if r["source"] == source) - target) <= 0.1 * target
    assert all(r["copies"] <= 2 and len(r["positions"]) == r["copies"] and all(0 <= p <= 1 for p in r["positions"]) for r in plan)
    assert {r["id"]: r["copies"] for r in mixing.mix(docs).collect()} == {r["id"]: r["copies"] for r in plan}
    ordered = mixing.in_training_order(docs)
    assert ordered.columns == docs.columns
    assert mixing.in_training_order(docs.limit(0)).count() == 0


def test_repeated_substrings_equal_brute_force(spark):
    rng, length = random.Random(3), 14
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(150)] + ["", None, "a" * 50, "a" * 50]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: r for r in substrings.drop_repeated_substrings(frame, length=length).collect()}
    for i, t in enumerate(data):
        gone = {k for p in range(len(t) - length + 1) if seen[t[p:p + length]] > 1 for k in range(p, p + length)}
        assert bytes(found[i]["kept"]) == bytes(b for k, b in enumerate(t) if k not in gone)
        assert len(found[i]["spans"]) == sum(k - 1 not in gone for k in gone)
    assert substrings.drop_repeated_substrings(frame.limit(0)).count() == 0


def test_deep_shallow_order():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=8)) + b"c" * 30 + bytes(rng.choices(b"ab", k=6)) for _ in range(300)]
    order, common = substrings.deep_shallow_order(texts)
    ranked = [texts[i] for i in order]
    assert ranked == sorted(texts)
    assert common[1:].tolist() == [len(os.path.commonprefix([a, b])) for a, b in zip(ranked, ranked[1:], strict=False)]


def test_repeated_passages_keep_the_first(spark):
    passage = "One two three four five six. Seven eight nine ten eleven twelve. Red blue green black white grey. "
    texts = [passage, "A start of its own here. " + passage, "Nothing of this is anywhere else at all. So it stays. Really it does stay here now.", None, ""]
    found = {r["id"]: r["text"] for r in passages.drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: passage, 1: "A start of its own here. ", 2: texts[2], 3: "", 4: ""}
    assert "".join(passages.pieces(texts[1])) == texts[1]


def test_repeated_passages_of_short_sentences_and_shifted_copies(spark):
    """Made-up texts: a copied dialogue, a copy inside an unpunctuated stretch, and Japanese without spaces."""
    rng = random.Random(3)

    def word() -> str:
        return "".join(rng.choices("abcdefghij", k=6))

    talk = " ".join(f"{word()} {word()}." for _ in range(12)) + " "
    stretch = " ".join(word() for _ in range(120)) + " "
    kana = "".join(chr(rng.randrange(0x3041, 0x3090)) for _ in range(150))
    own = [" ".join(word() for _ in range(30)) + " " for _ in range(3)]
    texts = [talk, "Hello. " + talk, own[0] + stretch, own[1] + stretch + own[2], kana, "ねこ" + kana, " \n", "x" * 100_000]
    frame = spark.createDataFrame([*enumerate(texts), (1, texts[1]), (None, talk)], "doc_id long, text string")
    rows = passages.drop_repeated_passages(frame).collect()
    found = {r["id"]: r["text"] for r in rows}
    assert len(rows) == len(texts) + 2 and found[None] == talk
    assert {i: found[i] for i in (0, 2, 4, 6, 7)} == {i: texts[i] for i in (0, 2, 4, 6, 7)}
    assert found[1] == "Hello. "
    # A piece that reaches over the copy's edge stays.
    assert own[1] in found[3] and own[2] in found[3] and len(found[3].split()) < 60 + 2 * passages.PIECE_WORDS
    assert found[5].startswith("ねこ") and len(found[5]) < 2 + 2 * passages.PIECE_WORDS
    assert passages.drop_repeated_passages(frame.limit(0)).count() == 0


def test_language_model_counts(docs, rows):
    found = language_model.score_texts(docs, "doc_id % 7 <> 2").collect()
    tokens = {r[0]: [*(r[1] or "").lower().split(), None] for r in rows}
    seen = Counter(w for r in rows if r[0] is None or r[0] % 7 != 2 for w in tokens[r[0]])
    n, v = sum(seen.values()), len(seen)
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r["id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(seen[w] > 0 for w in own), n)
        assert r["base_score"] == pytest.approx(sum(np.log10((seen[w] + 1) / (n + v + 1)) for w in own))
    assert language_model.score_texts(docs.limit(0), "true").count() == 0


def test_language_model_knows_pairs_of_rare_words(spark):
    """Made-up texts: each of 300 word pairs occurs 5 times among 70,000 tokens, always in the same order."""
    around = "a b c d e f g h i j k " * 2
    texts = [(i, f"{around}x{i % 300} y{i % 300} {around}") for i in range(1500)]
    texts += [(10_000 + i, f"x{i} y{i}") for i in range(300)] + [(20_000 + i, f"y{i} x{i}") for i in range(300)]
    found = {r["id"]: r["score"] for r in language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id < 10000").collect()}
    assert all(found[10_000 + i] > found[20_000 + i] + 1 for i in range(300))


def test_language_model_beats_unigrams_on_held_out_texts(spark, mid_dir):
    found = [r for r in language_model.text_probabilities(spark, mid_dir).collect() if r["held_out"]]
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 8))
    x[10:14] = x[3] + rng.normal(size=(4, 8)) * 0.05
    x[20] = x[21] = x[3]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8), (63, [1.0, None] * 4), (64, [1.0]), (65, [])]
    found = {r["id"]: r for r in vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [found[i]["n_links"] for i in range(66)] == [*(linked.sum(axis=1) - 1).tolist(), 0, 0, 0, 0, 0, 0]
    assert {found[i]["component_id"] for i in (3, 10, 11, 12, 13, 20, 21)} == {3}


def test_pairs_of_blocks_are_read_where_they_lie(spark):
    """30 blocks that all meet each other: every pair comes once, and no block is shuffled."""
    rows = [(block, block % 3, b"i", b"c", b"v") for block in range(30)]
    blocks = store(spark, spark.createDataFrame(rows, "block long, leaf long, ids binary, copies binary, v binary"), "test-blocks")
    pairs = vectors._block_pairs(blocks, [(a, b) for a in range(3) for b in range(3)])
    assert sorted((r["a"], r["b"]) for r in pairs.collect()) == [(a, b) for a in range(30) for b in range(a, 30)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "hashpartitioning" not in plan


def test_near_vectors_in_several_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(100, 6)), 4, axis=0) + rng.normal(size=(400, 6)) * 0.3
    found = {r["id"]: r for r in vectors.near_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert [found[i]["n_links"] for i in range(400)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_chains_across_a_block_stay_whole():
    """150 chains of 12 vectors, each linked with the next only, whose members lie anywhere in the block."""
    turn, order = 0.4 * np.arange(12), np.random.default_rng(3).permutation(1800).reshape(150, 12)
    x = np.zeros((1800, 300))
    for chain, ids in enumerate(order):
        x[ids, 2 * chain], x[ids, 2 * chain + 1] = np.cos(turn), np.sin(turn)
    ids, copies = np.arange(1800).tobytes(), np.ones(1800, np.int64).tobytes()
    block = {"a": 0, "b": 0} | {f"{k}_{side}": v for side in "ab" for k, v in (("ids", ids), ("copies", copies), ("v", x.tobytes()))}
    found = next(vectors._compare(iter([pa.RecordBatch.from_pylist([block])]), 0.9)).to_pydict()
    assert found["id"] == list(range(1800))
    for ids in order.tolist():
        assert [found["n"][i] for i in ids] == [1, *[2] * 10, 1]
        assert {found["other"][i] for i in ids} == {min(ids)}


def test_pipeline_stores_texts_compactly(spark, small_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:2])
    assert all(name.endswith(".zstd.parquet") for name in corpus_pipeline.run(spark, small_dir).inputFiles())


def test_mix_and_equal_texts_take_little_disk(docs):
    """Texts are stored compactly, and the sort reads them from there instead of beside the shuffle files of a join."""
    assert all(name.endswith(".zstd.parquet") for name in exact.equal_text_groups(docs).inputFiles())
    ordered = mixing.in_training_order(docs)
    files = ordered.inputFiles()
    assert files and all("/mix-texts-" in name and name.endswith(".zstd.parquet") for name in files)
    copies = {r["id"]: r["copies"] for r in mixing.mix(docs).collect() if r["copies"]}
    assert set(copies) == {r["doc_id"] for r in ordered.select("doc_id").collect()}


def test_toxicity_on_held_out_labels(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    truth = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    found = [r for r in toxicity.toxicity_scores(spark, mid_dir).collect() if r["held_out"] and r["doc_id"] in truth]
    hits = [truth[r["doc_id"]] for r in found if r["predicted"]]
    assert sum(hits) >= 0.5 * sum(truth[r["doc_id"]] for r in found) and sum(hits) >= 0.8 * len(hits)
    empty = toxicity.fit(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.drop_toxic(docs, empty).count() == docs.count()


def test_block_max_search_is_exact():
    rng = random.Random(4)
    terms = [f"t{i}" for i in range(30)]
    rows = [(i, i % 2, Counter(rng.choices(terms, k=6))) for i in range(500)]
    index = toxicity.ExampleIndex(terms, np.linspace(1, 4, 30), rows, 0.5)
    dense = np.zeros((500, 30))
    for i, (_, _, counts) in enumerate(rows):
        at, weight = index.vector(counts)
        dense[i, at] = weight
    for i in range(0, 500, 25):
        _, scores = index.nearest(*index.vector(rows[i][2]))
        assert scores == pytest.approx(np.sort(dense @ dense[i])[::-1][:len(scores)])


def test_licences(spark):
    texts = ["Some words.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.\nmore", "We have a licence to sing in this hall.", None, "", "the work is under the version"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: [x["family"] for x in r["licences"]] for r in licences.find_licences(frame, licences.fit(frame)).collect()}
    assert found == {0: ["MIT"], 1: ["Apache-2.0"], 2: [], 3: [], 4: [], 5: []}


def test_licences_over_several_lines_and_several_in_one(spark):
    """Made-up files with well-known headers wrapped as usual, two licences in one line, and related variants."""
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    gpl = "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3"
    mpl = "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy"
    both = "Licensed under the Apache License, Version 2.0 or under the MIT License, at your choice."
    apart = "Redistribution and use in source and binary forms\n\nwith or without modification, are permitted"
    texts = {0: (f"A title\n{bsd}", {("BSD", 1)}), 1: (gpl, {("GPL", 0)}), 2: (mpl, {("MPL-2.0", 0)}), 3: (both, {("Apache-2.0", 0), ("MIT", 0)}),
             4: ("Licensed under CC BY-NC 4.0.", {("CC-BY-NC", 0)}), 5: ("Licensed under CC BY 4.0.", {("CC-BY", 0)}), 6: (apart, set()),
             7: ("Licensed under the GNU Lesser General Public License, version 3.", {("LGPL", 0)}), 8: ("the public use of source and forms " * 20_000, set()),
             9: ("Released under the MIT License.\n" * 2 + "text\n", {("MIT", 0), ("MIT", 1)})}
    plain = [(100 + i, f"The weather on day {i} was fine and the {w} sang.\nMore of it.") for i, w in enumerate(["birds", "children", "choir"] * 20)]
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in [*((i, t) for i, (t, _) in texts.items()), *plain, (0, texts[0][0]), (None, None)]],
                                  "doc_id long, text string, id string, licences string")
    rows = licences.find_licences(frame, licences.fit(frame)).collect()
    assert len(rows) == len(texts) + len(plain) + 2
    for r in rows:
        assert {(x["family"], x["paragraph"]) for x in r["licences"]} == texts.get(r["id"], ("", set()))[1], r
    assert licences.find_licences(frame.limit(0), licences.fit(frame.limit(0))).count() == 0


def test_pipeline_hands_wide_rows_to_python_in_small_batches(spark, docs, small_dir):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["n"])

    try:
        corpus_pipeline.drop_similar(spark, docs, small_dir)
        wide = spark.range(0, 6000, 1, 1).selectExpr("repeat('x', 2000) as text")
        found = [r["n"] for r in wide.mapInArrow(sizes, "n long").collect()]
    finally:
        spark.conf.unset(corpus_pipeline.BATCH_BYTES)
    assert sum(found) >= 12_000_000 and max(found) < 5_000_000


def test_decoding_queries_hold_few_tokens(vocabulary, monkeypatch):
    coder, seen = bpe.Coder(vocabulary), []
    monkeypatch.setattr(bpe, "DECODED", 10)
    whole = coder._decode
    monkeypatch.setattr(coder, "_decode", lambda ids: seen.append(sum(map(len, ids)) // 4) or whole(ids))
    texts = ["", "a b c d", "e f g h i j k", "", "l m n", "o p q r s t u v w x y z", "", "é"]
    assert coder.decode(coder.encode(texts)) == [t.encode() for t in texts]
    assert coder.decode([]) == [] and coder.decode([b"", b""]) == [b"", b""]
    assert len(seen) > 3 and max(seen) < 10 + 12


def test_workers_remember_a_bounded_number_of_words():
    for i in range(20):
        words.word_hashes(" ".join(f"w{n}" for n in range(i * 10_000, (i + 1) * 10_000)))
    assert len(words._hashes) <= 60_000
