"""MinHash groups, spelling variants and the filter audit against brute-force versions.

All texts here are made up for the tests, odd ones on purpose.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
import xxhash

from touchline.llm import filter_audit, minhash

SPACES = re.compile(r"[\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, node string, hash string, root string"


def made_up_documents() -> list[tuple]:
    rng = random.Random(5)
    letters = [f"w{i}" for i in range(3000)]
    base = [" ".join(rng.choices(letters, k=120)) for _ in range(6)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (6, "É\x00é x y z"), (None, "no id here at all"),
            (7, " ".join(letters * 30)), (8, " ".join(letters * 30) + " end")]
    for i in range(220):
        words = base[i % 6].split()
        for _ in range(rng.choice([0, 1, 2, 3, 5, 9])):
            words[rng.randrange(len(words))] = rng.choice(letters)
        rows.append((1000 - i, " ".join(words)))
    rows += [rows[30], rows[30], (None, rows[31][1])]
    return [(i, text, f"s{n % 3}" if n % 7 else None, "x", "y", None) for n, (i, text) in enumerate(rows)]


def shingles(text: str | None, width: int) -> set:
    words = [w for w in SPACES.split(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def groups(rows: list[tuple], width: int) -> dict[int, int]:
    """The smallest id that each id is linked to, from comparing all pairs."""
    sets = [(i, shingles(text, width)) for i, text, *_ in rows if i is not None]
    root = {i: i for i, _ in sets}

    def first(i):
        while root[i] != i:
            i = root[i]
        return i

    for (a, one), (b, other) in combinations([s for s in sets if s[1]], 2):
        if min(len(one), len(other)) * 100 >= 80 * max(len(one), len(other)) and 100 * len(one & other) >= 80 * len(one | other):
            x, y = sorted((first(a), first(b)))
            root[y] = x
    return {i: first(i) for i in root}


def test_minhash_groups(spark, monkeypatch):
    rows = made_up_documents()
    want = groups(rows, 4)
    assert len(set(want.values())) < len(want) / 2
    for block in (minhash.BLOCK_SHINGLES, 1500):  # small blocks cut clusters into many parts
        monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
        got = minhash.near_duplicates(spark, spark.createDataFrame(rows, DOCS).repartition(5), shingle_words=4).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
        assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in got)
    assert {r.n_shingles for r in got if r.doc_id == 7} == {len(shingles(rows[7][1], 4))}
    assert sorted(r.component_id for r in got if r.doc_id is None and r.component_id) == [want[rows[31][0]]]
    assert minhash.near_duplicates(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_minhash_groups_of_delivered_documents(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(spark, docs, shingle_words=4).collect()}
    assert got == groups([tuple(r) for r in docs.select("doc_id", "text").collect()], 4)


def test_links_skip_only_what_one_group_knows():
    sets = [np.unique([xxhash.xxh64_intdigest(f"{g} {i}") for i in range(40)]).astype(np.uint64) for g in range(3) for _ in range(7)]
    links = minhash.linked_sets(sets, 80)
    assert len(links) == 18 and all(a // 7 == b // 7 for a, b in links)


def test_filter_audit(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_PER_TASK", 3)
    rng = random.Random(9)
    texts = [None, "", "A b", "one $", " ".join(f"v{i}" for i in range(300)), "Same same " * 150, " ".join(f"v{i}" for i in range(299)) + " €| Ü"]
    rows = [(i if i % 19 else None, rng.choice(texts), rng.choice(["a", "b", None, ""]), "x", "y", None) for i in range(1, 160)]
    rows += [rows[5], rows[6]]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(1, 120)]
    quality = {i: q == 1 for i, q, _ in labels}
    toxic = {i: t == 1 for i, _, t in labels}
    first: dict[str, int] = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, text, source, *_ in rows:
        text = text or ""
        words = [w for w in SPACES.split(text) if w]
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": i is not None and first[text] < i}
        fails.append((source or "", {f for f, bad in failed.items() if bad}, quality.get(i, False), toxic.get(i, False)))
    want, removed_by = {}, Counter()
    for part in {f[0] for f in fails}:
        for order in map("".join, permutations("ABCDE")):
            for step, f in enumerate(order, 1):
                before, row = set(order[:step - 1]), Counter()
                for source, failed, good, bad in fails:
                    if source == part:
                        gone, hit = bool(failed & before), f in failed
                        row += Counter(kept=not gone and not hit, removed=hit and not gone, redundant=hit and gone, unique=failed == {f},
                                       good=hit and not gone and good, toxic=hit and not gone and bad)
                want[part, order, step] = [row[k] for k in ("kept", "removed", "redundant", "unique", "good", "toxic")]
                removed_by[part, f] += row["removed"]
    got = filter_audit.audit_filters(spark, spark.createDataFrame(rows, DOCS), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
            for r in got} == {k: [*v, removed_by[k[0], k[1][k[2] - 1]]] for k, v in want.items()}
    assert len(got) == len(want)
    empty = spark.createDataFrame([], DOCS)
    assert filter_audit.audit_filters(spark, empty, empty.selectExpr("doc_id", "1 AS quality", "1 AS toxic")).count() == 0
