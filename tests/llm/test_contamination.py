"""Test phrases in texts, against a search by definition."""

from __future__ import annotations

import random
import re

import numpy as np

from signalyard.llm import contamination
from signalyard.llm.contamination import find_contamination, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def direct(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    phrases: dict[tuple, set[str]] = {}
    for item, text in items:
        own = words(text)
        for i in range(max(len(own) - 10, 0) + 1 if own else 0):
            phrases.setdefault(tuple(own[i:i + 10]), set()).add(str(item))
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(own) - size + 1):
                if (ids := phrases.get(tuple(own[i:i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= ids
        out.append((doc_id, len(own), sorted(hit), sorted(found - {"None"})))
    return sorted(out, key=str)


def check(spark, docs: list[tuple], items: list[tuple], **options) -> list[tuple]:
    table = spark.createDataFrame([(*d, 1, "x") for d in docs],
                                  "doc_id long, text string, item_id int, spans string").repartition(2)
    tests = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    got = []
    for r in find_contamination(table, tests, **options).collect():
        assert all(a["end"] < b["start"] for a, b in zip(r["spans"], r["spans"][1:]))
        got.append((r["doc_id"], r["n_words"],
                    [i for s in r["spans"] for i in range(s["start"], s["end"])], r["items"]))
    want = direct(docs, items)
    assert sorted(got, key=str) == want
    return want


def made_up(seed: int, kinds: int) -> tuple[list[tuple], list[tuple]]:
    """Texts of few different words, so that long phrases repeat."""
    rng = random.Random(seed)
    pick = lambda n, k=kinds: [rng.choice(["A", "é", "Bc", "7", "x", "ß", "q"][:k]) for _ in range(n)]
    items = [(i, " ".join(pick(rng.choice([0, 4, 9, 10, 14, 30])))) for i in range(12)]
    docs = []
    for i in range(60):
        own = pick(rng.randrange(60), 7)
        if i % 3 == 0:
            at = rng.randrange(len(own) + 1)
            own[at:at] = rng.choice(items)[1].lower().split()
        docs.append((i, rng.choice([" ", "\n", "--"]).join(own)))
    return docs, items


def test_phrases_of_any_length(spark):
    for seed, kinds in ((1, 2), (2, 4), (3, 7)):
        docs, items = made_up(seed, kinds)
        want = check(spark, docs, items)
        assert any(w[2] for w in want)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = [(1, None), (2, ""), (3, "?!"), (4, passage.upper()), (4, passage.upper()), (5, passage),
            (6, "z" * 200_000 + " " + passage), (None, passage), (7, " ".join(["ab"] * 5000)),
            (8, passage[:40]), (9, passage[40:])]
    items = [(1, passage), (2, passage), (2, "ab ab"), (3, None), (4, ""), (5, "..."), (None, "w3 w4")]
    check(spark, docs, items)
    check(spark, docs, [])
    check(spark, docs, [(1, None)])
    check(spark, [], items)


def test_blocks_of_test_texts_give_the_same(spark):
    docs, items = made_up(4, 3)
    check(spark, docs, items, block=150)


def test_stretches_longer_than_a_shard(monkeypatch):
    monkeypatch.setattr(contamination, "SHARD", 40)
    docs, items = made_up(5, 2)
    phrases = contamination.phrases_of([str(i) for i, _ in items], [t for _, t in items])
    texts = [t for _, t in docs] + [" ".join(t for _, t in docs)]
    got = contamination.search_texts(texts, [[] for _ in texts], [[] for _ in texts], phrases)
    want = direct(list(enumerate(texts)), items)
    assert sorted(((i, n, [x for s in spans for x in range(s["start"], s["end"])], own)
                   for i, (n, spans, own) in enumerate(got)), key=str) == want


def test_order_of_suffixes():
    rng = np.random.default_rng(6)
    for size, kinds in ((1, 2), (50, 2), (400, 3), (2000, 9)):
        text = np.append(rng.integers(0, kinds, size), 0)
        text[size // 2:] = text[:len(text) - size // 2] if size > 1 else text[size // 2:]
        text[-1] = 0
        # Zeros are unlike each other.
        own = [(0, i) if x == 0 else (1, x) for i, x in enumerate(text.tolist())]
        assert suffix_order(text).tolist() == sorted(range(len(own)), key=lambda i: own[i:])
