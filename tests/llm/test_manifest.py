"""The manifest against trees built by hand."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from signalyard.llm.manifest import FIELDS, PATHS, build_manifest, folded, proof, prove, verify_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, received string, rank string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: dict) -> str:
    return digest("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}"
                          for c in FIELDS))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the nodes, and for each node the digests on both sides of its
    way, from the bottom up."""
    sides: list[list[tuple[str, str]]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for way, i in zip(sides, at):
            way.append(("".join(runs[i // 8][:i % 8]), "".join(runs[i // 8][i % 8 + 1:])))
        nodes, at = [digest("".join(run)) for run in runs], [i // 8 for i in at]
    return nodes[0], sides


def direct(rows: list[dict]) -> dict[int, tuple]:
    """Every row's result; rows of one doc_id in the order of their digests."""
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [sorted((r for r in rows if r["lang"] == lang), key=lambda r: (r["doc_id"], leaf(r)))
             for lang in langs]
    grown = [climb([leaf(r) for r in tree]) for tree in trees]
    root, above = climb([subroot for subroot, _ in grown])
    out: dict = {}
    for tree, (subroot, sides), way in zip(trees, grown, above):
        for row, own in zip(tree, sides):
            now = leaf({**row, "text": row["received"]})
            for left, right in own + way:
                now = digest(left + now + right)
            out.setdefault(row["doc_id"], []).append(
                (leaf(row), subroot, root, "".join(a + b for a, b in own + way), now, now == root))
    return out


def made_rows(langs: list[str | None], sizes: list[int]) -> list[dict]:
    """Made-up documents, some of them changed on the way."""
    rng = random.Random(9)
    ids = iter(rng.sample(range(-10**6, 10**6), sum(sizes)))
    rows = [dict(doc_id=next(ids), text=rng.choice([None, "", "Ab", "é:1-", "x" * 2000]), lang=lang,
                 source=rng.choice([None, "", "s:1"]), n_chars=rng.choice([None, 7]), rank="x")
            for lang, size in zip(langs, sizes) for _ in range(size)]
    for row in rows:
        row["received"] = rng.choice([row["text"], row["text"] and row["text"].lower()])
    return rows


def check(spark, rows: list[dict]) -> None:
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    docs = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], SCHEMA).repartition(3)
    got: dict = {}
    for r in verify_texts(docs).collect():
        got.setdefault(r["doc_id"], []).append(tuple(r)[1:])
    want = direct(rows) if rows else {}
    assert {i: sorted(v) for i, v in got.items()} == {i: sorted(v) for i, v in want.items()}


def test_trees_of_unlike_heights(spark):
    rows = made_rows(["en", None, "", "é", "de"], [600, 1, 8, 9, 65])
    check(spark, rows)
    assert {v[-1] for own in direct(rows).values() for v in own} == {True, False}


def test_more_trees_than_one_node_holds(spark):
    check(spark, made_rows([f"l{i}" for i in range(11)], [3] * 11))


def test_single_repeated_and_missing_rows(spark):
    check(spark, made_rows(["en"], [1]))
    check(spark, [])
    rows = made_rows(["en", "de"], [5, 20])
    rows += [dict(r) for r in rows[:3]] * 20    # whole nodes repeat
    check(spark, rows)


def test_proofs_of_some_leaves(spark):
    rows = spark.range(1000).select(F.lit("t").alias("tree"), "id",
                                    F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    manifest = build_manifest(rows, "id")
    start = spark.createDataFrame([("t", [])], PATHS)
    asked = manifest.leaves.where("id in (0, 511, 999)")
    got = {r["id"]: r for r in prove(manifest, start, asked).select(
        "id", "digest", proof(F.col("path")).alias("proof"),
        folded(F.col("digest"), F.col("path")).alias("root")).collect()}
    root, sides = climb([digest(str(i)) for i in range(1000)])
    assert set(got) == {0, 511, 999}
    for i, r in got.items():
        assert (r["digest"], r["root"]) == (digest(str(i)), root)
        assert r["proof"] == "".join(a + b for a, b in sides[i])
