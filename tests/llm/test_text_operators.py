"""Corpus jobs over small made-up documents, against plain Python versions of what they promise."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from touchline.llm import class_model, fingerprints, merge_dropout, mixing, quality, sharding, simhash, token_files
from touchline.llm.components import connected_components
from touchline.llm.offsets import Ascending

SCHEMA = "doc_id long, text string, source string, shard string, mix_copy string"
GOOD = "The river ran past the old mill. Nobody had worked there since the war, yet its wheel turned each spring. "
# Made up for the tests: odd texts, repeats, a missing id and columns that clash with the jobs' own names.
ROWS = [
    (1, None, "a", "x", "y"), (2, "", "a", None, None), (3, " \n\t", None, None, None), (4, "One", "a", None, None),
    (5, GOOD * 4, "b", None, None), (6, GOOD * 4, "b", None, None), (6, GOOD * 4, "b", None, None),
    (7, "Éa É\x00 «x» ▁ ok.\r\nab c  d", "b", None, None), (None, "no id here", "c", None, None),
    (8, "spam $$$ " * 60, "c", None, None), (9, " ".join(f"w{i % 977}" for i in range(70_000)), "c", None, None),
    (10, " ".join(f"Word{i} goes{i} on then{i}." for i in range(30)), "a", None, None),
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdicts(spark, docs, none):
    rows = quality.judge_quality(spark, docs).collect()
    assert sorted(tuple(r)[1:6] for r in rows) == sorted(counts(text) for _, text, *_ in ROWS)
    kept = {r.doc_id for r in rows if r.kept}
    assert 10 in kept and not kept & {1, 2, 3, 4, 8}
    assert quality.judge_quality(spark, none).count() == 0
    assert set(quality.keep_good(spark, docs).columns) == set(docs.columns)


def test_votes_follow_the_rules_that_agree(spark):
    # Made-up votes: two rules agree on one document in ten, the third is noise.
    votes = spark.range(2000).select(*[F.when(F.col("id") % 10 == 0, -1).otherwise(1).alias(r) for r in "ab"],
                                     F.when(F.col("id") % 2 == 0, -1).otherwise(1).alias("c"))
    good = quality.vote_model(spark, votes, ["a", "b", "c"])
    judged = {tuple(r)[:3]: r["p"] for r in votes.withColumn("p", good).distinct().collect()}
    assert all((p >= 0.5) == (key[0] == 1) for key, p in judged.items())


def test_near_duplicates_match_all_pairs(spark, docs, none):
    rng = np.random.default_rng(2)
    centres = [int(x) for x in rng.integers(0, 1 << 63, 12)]
    values = list({c ^ sum(1 << int(b) for b in rng.integers(0, 64, k)) for c in centres for k in (0, 1, 1, 2, 3, 4)})
    groups = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= 2:
                groups = [min(groups[i], groups[j]) if g in (groups[i], groups[j]) else g for g in groups]
    nodes = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)], "fingerprint long, node long")
    roots = {r.node: r.root for r in connected_components(spark, simhash.fingerprint_links(spark, nodes, 2)).collect()}
    assert [roots.get(i, i) for i in range(len(values))] == groups
    assert [simhash.tree_groups(values, 2)[i] for i in range(len(values))] == groups
    rows = simhash.near_duplicates(spark, docs).collect()
    assert len(rows) == len(ROWS)
    of = {r.doc_id: r for r in rows}
    assert of[6].component_id == 5 and of[3].component_id == 1 and of[1].fingerprint == "0" * 16
    assert simhash.near_duplicates(spark, none).count() == 0
    assert 6 not in {r.doc_id for r in simhash.drop_near_duplicates(spark, docs).collect()}


def test_large_shards_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 4)
    nodes = spark.createDataFrame([(v, v) for v in range(1, 200)], "fingerprint long, node long")
    assert {r.root for r in connected_components(spark, simhash.fingerprint_links(spark, nodes, 1)).collect()} == {1}


def test_shards_are_even_gapless_and_keep_copies_together(spark, none):
    # Made-up texts: a third of the rows are one text, others come in fives or alone.
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.concat(F.lit("five "), F.floor(F.col("id") / 15))).otherwise(F.concat(F.lit("one "), "id")).alias("text"))
    placed = sharding.even_shards(spark, rows.withColumnRenamed("id", "doc_id"), 8).toPandas()
    sizes = placed.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard").slot)
    small = placed[placed["size"] != 4].groupby("text_crc32").shard.nunique()
    assert (small > 1).sum() <= 5
    assert sharding.even_shards(spark, none).count() == 0


def test_mix_reaches_target_shares(spark, docs, none):
    made = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"),
                                      F.lit("text").alias("text"))
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(spark, made, weights).toPandas()
    assert abs((mixed.source == "a").mean() - 0.75) < 0.02 and abs(len(mixed) - 20_000) < 600
    copies = mixed[mixed.source == "a"].groupby("doc_id").size().reindex(range(0, 20_000, 4), fill_value=0)
    assert abs(copies.var() - copies.mean()) < 0.3  # as in a Poisson distribution
    again = mixing.mix_sources(spark, made.repartition(7), weights).toPandas()
    assert sorted(again.mix_order) == sorted(mixed.mix_order)
    assert set(docs.columns) < {*mixing.mix_sources(spark, docs).columns, "mix_order"}
    assert mixing.mix_sources(spark, none).count() == 0


def test_merge_dropout_decodes_and_varies(docs, none):
    import sentencepiece

    path = merge_dropout.model_path()
    model, plain = sentencepiece.SentencePieceProcessor(model_file=path), merge_dropout.Encoder(path, 0.0, 1)
    for text in ("  a  b\n\tc ", GOOD, "\n", "日本 ok\n\nx", "e" * 300):
        assert plain.encode(text, "1").tolist() == model.encode(text)
    rows = merge_dropout.encode_documents(docs, path).collect()
    assert len(rows) == len(ROWS) and all(r.lossless for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows}[1] == 0
    assert len({tuple(merge_dropout.encoder_of(path, 0.3, 1).encode(GOOD, str(i))) for i in range(9)}) > 1
    assert merge_dropout.encode_documents(none, path).count() == 0


def test_every_occurrence_of_a_word_is_cut_for_itself(spark):
    path = merge_dropout.model_path()
    encoder, rng = merge_dropout.Encoder(path, 0.1, 1), np.random.default_rng(3)
    whole, = merge_dropout.Encoder(path, 0.0, 1).encode("there", "1").tolist()
    share = encoder.encode("there " * 20_000, "1").tolist().count(whole) / 20_000
    drawn = [merge_dropout.merge("there", encoder.pieces, iter([*np.flatnonzero(rng.random(50) < 0.1), math.inf]))[1] for _ in range(20_000)]
    assert abs(share - drawn.count(np.int32(whole).tobytes()) / 20_000) < 0.015
    texts = {encoder.encode("there", str(i)).tobytes() for i in range(3000)}
    assert len(texts) > 4 and encoder.pieces.decode(encoder.encode("e" * 5000, "1")) == "e" * 5000
    copies = spark.createDataFrame([(1, GOOD, 1), (1, GOOD, 2), (1, GOOD, 2)], "doc_id long, text string, copy int")
    first, second, again = (r.ids for r in merge_dropout.encode_documents(copies, path, repeat="copy").collect())
    assert first != second == again


def test_remembered_cuts_are_those_made_anew():
    path = merge_dropout.model_path()
    encoder = merge_dropout.Encoder(path, 0.1, 1)
    words = merge_dropout.split_words(GOOD)
    for name in map(str, range(60)):
        key = np.uint64(xxhash.xxh64_intdigest(name, 1))
        anew = [merge_dropout.merge(word, encoder.pieces, encoder._drops(key, i))[1] for i, word in enumerate(words)]
        assert encoder.encode(GOOD, name).tobytes() == b"".join(anew)
    assert encoder.once


def test_each_way_to_cut_a_word_is_worked_out_once(monkeypatch):
    encoder, cut = merge_dropout.Encoder(merge_dropout.model_path(), 0.2, 1), []
    plainly = encoder._cut_words
    monkeypatch.setattr(encoder, "_cut_words", lambda words, *more: cut.extend(words) or plainly(words, *more))
    texts = [GOOD] * 100
    for low in range(0, 20_000, 100):
        if low == 10_000:
            cut.clear()
        encoder.encode_all(texts, [str(low + i) for i in range(100)])
    assert len(cut) < 0.01 * 10_000 * len(merge_dropout.split_words(GOOD))


def test_letters_without_a_piece_become_bytes():
    # Made-up words with letters that the vocabulary lacks.
    path = merge_dropout.model_path()
    encoder = merge_dropout.Encoder(path, 0.3, 1)
    words = ["a\U0001f9ffbc", "\u0b95", "th\x01e", "plain", "\u07ff\u0800", "\nx\u1234", "the\U0001f9ff" * 20]
    for name in map(str, range(50)):
        key = np.uint64(xxhash.xxh64_intdigest(name, 1))
        anew = [merge_dropout.merge(word, encoder.pieces, encoder._drops(key, i))[1] for i, word in enumerate(words)]
        found = encoder.encode(" ".join(words).replace(" \n", "\n"), name)
        assert found.tobytes() == b"".join(anew) and encoder.pieces.decode(found) == " ".join(words).replace(" \n", "\n")


def test_ascending_numbers_round_trip():
    rng = np.random.default_rng(1)
    for numbers in ([], [5], [-3, -3, 0, 10**15], [0] * 2000, np.sort(rng.integers(0, 10**7, 3000)), [-2**63, 2**63 - 1]):
        coded = Ascending.from_bytes(Ascending.of(np.array(numbers, np.int64)).to_bytes())
        assert coded.all().tolist() == [coded[i] for i in range(len(coded))] == list(numbers)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    files = token_files.write_token_files(spark, docs, path)
    start = 0
    rows = sorted(token_files.read_boundaries(files, 4).collect(), key=lambda r: r.start)
    for row, (doc_id, text, *_) in zip(rows, sorted(ROWS, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_boundaries(token_files.write_token_files(spark, none, path), 4).count() == 0


def test_class_model_counts_and_beats_single_words(spark, docs, none):
    # Made-up language: words of two kinds take turns.
    made = spark.range(600).select(F.col("id").alias("doc_id"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.concat(
        F.when(i % 2 == 0, "Noun").otherwise("verb"), F.pmod(F.xxhash64("id", i), F.lit(50)))), " ").alias("text"))
    rows = class_model.score_corpus(spark, made).collect()
    texts = {r.doc_id: r.text.lower().split() + ["\n"] for r in made.collect()}
    trained = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 10 for w in t)
    total = sum(trained.values())
    for r in rows:
        base = sum(math.log10((trained[w] + 0.1) / (total + 0.1 * (len(trained) + 1))) for w in texts[r.doc_id])
        assert r.base_score == pytest.approx(base) and (r.n_tokens, r.train_tokens) == (41, total)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 5 * len(unseen)
    assert all(math.isfinite(r.score) for r in class_model.score_corpus(spark, docs).collect())
    assert class_model.score_corpus(spark, none).count() == 0


def test_every_frequent_word_gets_its_own_class(spark, monkeypatch):
    # Made-up language: nouns follow "the", verbs follow "to", and their endings don't tell which is which.
    made = spark.range(1000).select(F.col("id").alias("doc_id"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.concat(
        F.when(i % 2 == 0, "the ").otherwise("to "), 2 * F.pmod(F.xxhash64("id", i), F.lit(200)) + i % 2, F.lit("abc"))), " ").alias("text"))
    monkeypatch.setattr(class_model, "CORE_WORDS", 10)
    monkeypatch.setattr(class_model, "KNOWN_WORDS", 200)  # the classes of the other half are joined
    rows = [r for r in class_model.score_corpus(spark, made).collect() if r.held_out]
    assert sum(r.score - r.base_score for r in rows) > 0.2 * sum(r.n_tokens for r in rows)


def test_rare_words_are_counted_with_their_group(spark, monkeypatch):
    # Made-up language: 300 words occur often, thousands of others once.
    made = spark.range(1000).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.when(
        i % 4 == 0, F.concat(F.lit("x"), F.col("id") * 100 + i)).otherwise(F.concat(F.lit("w"), F.pmod(F.xxhash64("id", i), F.lit(300))))),
        " ").alias("text"))
    monkeypatch.setattr(class_model, "KNOWN_WORDS", 100)
    known, _, others = class_model.known_words(class_model.word_counts(made).cache())
    assert others.count() == 10_200
    around = class_model.neighbours(made, known)
    assert 200 <= around.where(F.col("type") >= class_model.OWN).count() < 210
    n = sum(class_model.unpacked(rows.column(2), np.int64)[0].sum() for rows in around.toArrow().cast(pa.schema(
        [("type", pa.int64()), ("near", pa.binary()), ("n", pa.binary())])).to_batches())
    assert n == 2 * 41_000


def test_workers_take_few_neighbours_at_once(monkeypatch):
    monkeypatch.setattr(class_model, "HELD_PAIRS", 100)
    types = np.repeat(np.arange(50), 30)
    rows = class_model.by_type(types, np.tile(np.arange(30), 50), np.ones(1500, np.int64))
    parts = list(class_model.in_parts(rows))
    assert max(len(class_model.pairs_of(part)[0]) for part in parts) <= 130
    assert np.concatenate([class_model.pairs_of(part)[0] for part in parts]).tolist() == types.tolist()


@pytest.mark.parametrize("marks", [b"", bytes([255]) * (class_model.OWN_MARKS // 8)])
def test_workers_hold_known_words_only(marks):
    codes = class_model.Codes(class_model.Known(b"a b c", 3, marks))
    words = [b"%d" % i for i in range(1000)]
    assert [codes[w] for w in words] == [class_model.own_type(w) if marks else 3 + class_model.spelling_group(w) for w in words]
    assert list(codes) == [b"a", b"b", b"c"]


def test_words_around_each_type_are_its_pairs():
    rng = np.random.default_rng(1)
    types, seen = rng.integers(0, 9, 500) * (class_model.OWN // 8), rng.integers(0, 20, 500)
    pairs = class_model.by_type(np.concatenate([types[:-1], types[1:]]), np.concatenate([2 * seen[1:], 2 * seen[:-1] + 1]),
                                np.ones(998, np.int64))
    assert class_model.around_each(types, seen).equals(pairs)


def test_fingerprints_add_up_and_measure_likeness(spark, docs):
    mark = lambda text: fingerprints.to_string(fingerprints.text_vector(text))
    assert mark("a b\nc d e\n\nf") == mark("f\nc d e\n\na b") != mark("a b\nc d e\nf")
    assert fingerprints.changed(mark("a b\nc"), added="d e", removed="c") == mark("d e\na b")
    assert mark(None) == mark("")
    rows = docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    assert {r.doc_id: r.f for r in rows}[5] == {r.doc_id: r.f for r in rows}[6]
    words = [f"w{i}" for i in range(900)]
    half = " ".join(words[:450] + [f"v{i}" for i in range(450)])
    near, = fingerprints.alike(*(fingerprints.text_vector(t)[None] for t in (" ".join(words), half)))
    assert 0.35 < near < 0.65
    long = "alpha beta gamma " * 70_000
    near, = fingerprints.alike(*(fingerprints.text_vector(t)[None] for t in (long, long[:len(long) * 9 // 10])))
    assert near > 0.9


def test_moves_of_many_words_are_those_of_one_after_the_other(monkeypatch):
    rng = np.random.default_rng(1)
    size, classes = 200, 12
    bigrams = rng.poisson(rng.gamma(0.1, 4, (size, size))).astype(float)
    of = np.arange(size) % (classes - 1)
    member = np.eye(classes)[of]
    after, before, twice = bigrams @ member, bigrams.T @ member, bigrams.diagonal()
    table = member.T @ after
    single = [class_model.best_class(table.copy(), after[i].copy(), before[i].copy(), twice[i], of[i], 1.0) for i in range(size)]
    assert np.mean(class_model.better_classes(table, after, before, twice, of, 1.0) == single) > 0.8
    monkeypatch.setattr(class_model, "TRIED_CLASSES", classes - 2)  # all but the old one and the end mark's
    assert class_model.better_classes(table, after, before, twice, of, 1.0).tolist() == single
