"""Exact, near and vector duplicates against direct comparison."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np

from signalyard.llm import near_copies, vectors
from signalyard.llm.arrays import dealt_by, word_symbols
from signalyard.llm.components import smallest_reachable
from signalyard.llm.exact import build_directory, exact_duplicates
from signalyard.llm.near_copies import edits, near_duplicates
from signalyard.llm.vectors import near_vectors

SCHEMA = "doc_id long, text string, group_id int, key string"


def reach(links: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    """The smallest id that each id reaches."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_directory_splits_overfull_buckets_only():
    sizes = {0: 90, 1: 5, 2: 5, 3: 5, 8: 40, 12: 30}
    slots = build_directory(sizes, capacity=50, max_depth=4)
    load: dict[int, int] = {}
    for prefix, size in sizes.items():
        bucket = slots[prefix * len(slots) // 16]
        load[bucket] = load.get(bucket, 0) + size
    assert sorted(load.values()) == [5, 10, 30, 40, 90] or max(
        v for v in load.values() if v != 90) <= 50
    assert len(slots) == 16
    assert build_directory(sizes, capacity=1000, max_depth=4) == [0]


def test_exact_duplicates(spark):
    texts = ["a", "b", "a", None, "", "A", "a ", "é" * 5000, "é" * 5000] + ["hot"] * 300
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    want = {i: (max(own), len(own), i == max(own), hashlib.sha256(t.encode()).hexdigest())
            for t, own in groups.items() for i in own}
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: tuple(r[1:]) for r in got} == want and len(got) == len(rows)
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(1000, 1060)] + [(5, i) for i in range(100, 400)]
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)] + [(7, 7)]
    ids = sorted({x for link in links for x in link})
    want = {i: low for i, low in reach(links, ids).items() if i != low}
    got = smallest_reachable(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r["id"]: r["component"] for r in got} == want and len(got) == len(want)


def word_edits(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def changed(rng: random.Random, words: list, share: float) -> list:
    out = []
    for w in words:
        out += [w] if rng.random() >= share else rng.choice([[], [rng.random()], [w, rng.random()]])
    return out


def test_edits_equal_the_full_table():
    rng = random.Random(11)
    for _ in range(200):
        a = [rng.randrange(4) for _ in range(rng.randint(1, 25))]
        b = [rng.randrange(4) for _ in range(rng.randint(1, 25))]
        want, most = word_edits(a, b), rng.randint(0, 12)
        assert edits(np.array(a, np.uint32), np.array(b, np.uint32), most) == (
            want if want <= most else None)


def test_near_duplicates(spark):
    """Made-up texts: groups of edited copies, unlike texts around a shared
    line, short, empty and missing ones."""
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts: list[list | None] = []
    for size in (2, 3, 40):
        base = fresh(120)
        texts += [changed(rng, base, 0.03) for _ in range(size)]
    line = fresh(40)
    texts += [fresh(20) + line + fresh(20) for _ in range(30)]
    texts += [["one"], ["one"], ["two", "words"], [], None, None, ["two", "other"]]
    rows = [(i, None if t is None else " ".join(map(str, t)), 1, "x") for i, t in enumerate(texts)]
    links = [(i, j) for i, a in enumerate(texts) for j, b in enumerate(texts[:i])
             if a and b and word_edits(a, b) <= 0.2 * max(len(a), len(b))]
    want = reach(links, list(range(len(texts))))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["group_id"] for r in got} == want and len(got) == len(rows)
    sizes = list(want.values())
    assert all(r["group_size"] == sizes.count(r["group_id"]) for r in got)
    empty = near_duplicates(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["doc_id", "group_id", "group_size", "kept"] and empty.count() == 0


def test_copies_that_only_resemble_their_original_form_one_group(spark):
    """Made-up texts: each copy has a block of its own at another place, so it is
    near the original but not near any other copy. The original comes last."""
    rng = random.Random(17)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    base = fresh(400)
    texts = [base[:at] + fresh(90) + base[at:] for at in range(10, 400, 13)] + [base]
    assert word_edits(texts[3], base) == 90 and word_edits(texts[3], texts[4]) > 98
    rows = [(i, " ".join(t), 1, "x") for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["group_id"] for r in got} == {0} and len(got) == len(rows)


def test_recall_where_a_fifth_of_the_words_differ(spark):
    """Made-up pairs of texts with scattered edits, just inside the limit."""
    rng = random.Random(23)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = []
    for _ in range(150):
        base = fresh(300)
        copy = list(base)
        for at in rng.sample(range(300), 58):
            copy[at] = f"n{rng.randrange(10**6)}"
        texts += [base, copy]
    rows = [(i, " ".join(t), 1, "x") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i] == i for i in range(0, 300, 2)) and sum(got[i + 1] == i for i in range(0, 300, 2)) >= 135


def test_pairs_in_a_crowd_around_a_passage(spark, monkeypatch):
    """Made-up pairs of texts. All texts hold one passage, and outside it a pair has no
    phrase in common, so a pair shares its sketches with many unlike texts."""
    rng = random.Random(29)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = fresh(75)
    texts = []
    for _ in range(60):
        base = fresh(100)
        copy = [w if at % 4 else f"n{rng.randrange(10**6)}" for at, w in enumerate(base)]
        texts += [base[:50] + passage + base[50:], copy[:50] + passage + copy[50:]]
    sketches = [set(near_copies.order_sketches(word_symbols(" ".join(t))).tolist()) for t in texts]
    meet = [i for i in range(0, 120, 2) if sketches[i] & sketches[i + 1]]
    assert len(meet) > 50
    rows = [(i, " ".join(t), 1, "x") for i, t in enumerate(texts)]
    for block in (2000, 7):
        monkeypatch.setattr(near_copies, "BLOCK", block)
        got = {r["doc_id"]: r["group_id"] for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert all(got[i] == got[i + 1] == i for i in meet)


def test_texts_meet_once_at_a_passage_and_near_ones_always(spark):
    """Made-up texts: a crowd that one passage nearly fills, and texts of few different
    words with edited copies up to the limit."""
    rng = random.Random(37)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = fresh(70)
    crowd = [fresh(15) + passage + fresh(15) for _ in range(50)]
    mixture = [[f"w{rng.randrange(30)}" for _ in range(rng.randint(1, 40))] for _ in range(40)]
    mixture += [changed(rng, t, share) for t in mixture for share in (0.05, 0.15)]

    def meet(texts: list) -> tuple[list, list]:
        codes = [word_symbols(" ".join(map(str, t))).astype(np.uint32).tobytes() for t in texts if t]
        rows = spark.createDataFrame(list(zip(range(len(codes)), range(len(codes)), codes)),
                                     "x long, part long, codes binary")
        return codes, near_copies.meetings(near_copies.outlines(rows)).collect()

    codes, met = meet(crowd)
    assert len(met) == len(codes) == 50 and {r["size"] for r in met} == {50}
    codes, met = meet(mixture)
    at: dict[int, set] = {}
    for r in met:
        at.setdefault(r["x"], set()).add(r["key"])
    near = [(i, j) for i in range(len(codes)) for j in range(i)
            if codes[i] != codes[j] and near_copies.are_near(codes[i], codes[j])]
    assert len(near) > 40 and all(at[i] & at[j] for i, j in near)


def test_unlike_texts_around_a_passage_are_not_aligned(spark):
    """Made-up texts: two thirds of each are one passage, the other words are its own. Only
    the last text is an edited copy."""
    rng = random.Random(41)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = fresh(500)
    texts = [fresh(125) + passage + fresh(125) for _ in range(40)]
    texts.append(changed(rng, texts[7], 0.05))
    codes = [word_symbols(" ".join(map(str, t))).astype(np.uint32).tobytes() for t in texts]
    rows = spark.createDataFrame(list(zip(range(41), range(41), codes)), "x long, part long, codes binary")
    assert [tuple(r) for r in near_copies.with_common_words(rows).collect()] == [(7, [40])]


def test_bags_leave_no_near_pair_out():
    """Made-up texts of few different words, some nearly equal."""
    rng = random.Random(31)
    texts = [[rng.randrange(30) for _ in range(rng.randint(8, 40))] for _ in range(12)]
    texts += [changed(rng, t, 0.1) for t in texts * 3]
    codes = [np.array([hash(w) % 10**6 for w in t], np.uint32) for t in texts]
    bags = np.array([np.bincount(c % 16, minlength=16) for c in codes]).astype(np.uint8)
    part = np.array([i % 9 for i in range(len(texts))])
    a, b = near_copies.alike(part, np.array([len(c) for c in codes]), bags)
    found = {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    near = {frozenset((i, j)) for i in range(len(texts)) for j in range(i) if part[i] != part[j]
            and near_copies.are_near(codes[i].tobytes(), codes[j].tobytes())}
    assert near and near <= found and all(part[i] != part[j] for i, j in map(tuple, found))


def test_repeated_rows_come_back_as_often(spark):
    rows = [(1, "a b c", 1, "x"), (1, "a b c", 1, "x"), (2, "a b c", 1, "x"), (3, None, 1, "x"), (3, None, 1, "x")]
    got = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [(1, 1, 2, True), (1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True), (3, 3, 1, True)]


def direct_links(rows: list[tuple]) -> dict[int, set[int]]:
    usable = {i: (label, np.array(v, np.float64)) for i, v, label in rows
              if v and None not in v and label is not None
              and np.isfinite(v).all() and np.any(v)}
    out: dict[int, set[int]] = {i: set() for i, *_ in rows}
    ids = list(usable)
    for label in {v[0] for v in usable.values()}:
        own = [i for i in ids if usable[i][0] == label]
        for size in {len(usable[i][1]) for i in own}:
            same = [i for i in own if len(usable[i][1]) == size]
            unit = np.array([usable[i][1] / np.linalg.norm(usable[i][1]) for i in same])
            for a, b in zip(*np.nonzero(unit @ unit.T >= 0.93)):
                if a != b:
                    out[same[a]].add(same[b])
    return out


def check_vectors(got: list, rows: list[tuple], recall: float) -> None:
    want = direct_links(rows)
    total = sum(map(len, want.values()))
    assert {r["vec_id"] for r in got} == set(want) and len(got) == len(rows)
    assert all(r["n_links"] <= len(want[r["vec_id"]]) for r in got)
    assert sum(r["n_links"] for r in got) >= recall * total
    low = reach([(a, b) for a, own in want.items() for b in own], list(want))
    assert sum(r["component_id"] == low[r["vec_id"]] for r in got) >= recall * len(got)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_near_vectors(spark, data_root):
    for name, recall in (("sf0.01", 0.99), ("odd", 0.99), ("sf0.1", 0.99)):
        table = spark.read.parquet(os.path.join(data_root, name, "embeddings.parquet"))
        if name == "odd":
            table = table.dropDuplicates(["vec_id"]).cache()
        rows = [(r["vec_id"], r["embedding"], r["label"]) for r in table.collect()]
        check_vectors(near_vectors(table).collect(), rows, recall)


def test_planted_neighbours_count_on_both_sides(spark):
    """Made-up pairs of vectors just inside the least cosine, and a repeated row."""
    rng = np.random.default_rng(12)
    own = rng.normal(size=(2500, 24))
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    aside = rng.normal(size=own.shape)
    aside -= (aside * own).sum(1, keepdims=True) * own
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    other = 0.932 * own + np.sqrt(1 - 0.932 ** 2) * aside
    rows = [(2 * i + side, v.tolist(), 1) for i, pair in enumerate(zip(own, other)) for side, v in enumerate(pair)]
    got = near_vectors(spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<double>, label int"))
    found = sorted(map(tuple, got.collect()))
    assert len(found) == len(rows) + 1 and found[0] == found[1]
    links = {r[0]: r[1] for r in found}
    assert all(links[i] == links[i + 1] for i in range(0, 5000, 2)) and sum(links.values()) >= 0.95 * 5000
    check_vectors([r for r in got.dropDuplicates(["vec_id"]).collect()], rows, 0.95)


def test_nearest_cells_equal_the_sorted_grid():
    """Made-up distances, some of them equal."""
    rng = np.random.default_rng(21)
    first, second = rng.random((40, 7)), rng.integers(0, 3, (40, 7)) / 4
    first[:, 2] = first[:, 5]
    sums = (first[:, :, None] + second[:, None, :]).reshape(40, 49)
    for visits in (1, 6, 30, 49):
        got = vectors.nearest_cells(first, second, visits)
        assert got.shape == (40, visits) and all(len(set(row)) == visits for row in got.tolist())
        assert (np.take_along_axis(sums, got, 1) == np.sort(sums, 1)[:, :visits]).all()


def test_vectors_are_sent_once_to_a_region(spark, monkeypatch):
    """Made-up vectors: scattered ones, a crowd of near copies and equal ones. All fit in
    one region, and smaller regions and blocks find the same links."""
    rng = np.random.default_rng(15)
    points = rng.normal(size=(1500, 16))
    points[:300] = points[0] + rng.normal(size=(300, 16)) * 0.25
    points[300:320] = points[7]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    sent = []

    def dealt(df, *keys):
        sent.append(df.count())
        return dealt_by(df, *keys)

    monkeypatch.setattr(vectors, "dealt_by", dealt)
    whole = sorted(map(tuple, near_vectors(table).collect()))
    assert sent == [len(np.unique(points, axis=0))]
    check_vectors(near_vectors(table).collect(), rows, 0.99)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 150)
    monkeypatch.setattr(vectors, "BLOCK_BYTES", 1)
    monkeypatch.setattr(vectors, "MOST_PAIRS", 1000)
    assert sorted(map(tuple, near_vectors(table).collect())) == whole
    assert sent[-1] > sent[0]


def test_equal_vectors_with_zeros_of_either_sign(spark):
    rows = [(1, [0.0, 1.0, 0.0], "a"), (2, [-0.0, 1.0, 0.0], "a"), (3, [0.0, 1.0, -0.0], "b"), (3, [0.0, 1.0, -0.0], "b"),
            (4, [-0.0, 2.0, 0.0], "a"), (5, [1.0, -0.0, 0.0], "a")]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (3, 0, 3, True),
                                       (4, 2, 1, False), (5, 0, 5, True)]


def test_vectors_that_cannot_be_compared(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.1], 1), (3, [1.0, 0.0], None), (4, None, 1), (5, [], 1),
            (6, [0.0, 0.0], 1), (7, [nan, 1.0], 1), (8, [inf, 1.0], 1), (9, [None, 1.0], 1),
            (10, [1.0, 0.0], 1), (11, [1.0, 0.0, 0.0], 1), (12, [1.0, 0.0], 2), (13, [1e-30, 0.0], 1)]
    schema = "vec_id long, embedding array<double>, label int"
    got = {r["vec_id"]: tuple(r[1:]) for r in
           near_vectors(spark.createDataFrame(rows, schema)).collect()}
    assert {k: v for k, v in got.items() if v[0]} == {
        i: (3, 1, i == 1) for i in (1, 2, 10, 13)}
    assert near_vectors(spark.createDataFrame([], schema)).collect() == []
