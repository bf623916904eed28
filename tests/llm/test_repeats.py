"""Repeated strings and passages against direct comparison of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from signalyard.llm.arrays import byte_symbols, word_symbols
from signalyard.llm.phrases import cut_words, remove_repeated_passages, resolve_by_automata
from signalyard.llm.stretches import CROWD, Windows, covered_mask, repeated_windows
from signalyard.llm.suffixes import (cut_bytes, remove_repeated_strings, resolve_by_suffix_order,
                                     suffix_order)

SCHEMA = "doc_id long, text string, spans int, a string"


def left_over(sequences: dict, length: int) -> dict:
    """Per document the symbols outside repeated windows, and the removed runs."""
    count = Counter(tuple(s[i:i + length]) for s in sequences.values()
                    for i in range(len(s) - length + 1))
    out = {}
    for key, s in sequences.items():
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if count[tuple(s[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[key] = [x for x, g in zip(s, gone) if not g], sum(gone), runs
    return out


def made_up_corpus(seed: int) -> list[tuple]:
    """Made-up texts: random words, shared passages in changed surroundings,
    copies, periodic text, odd white space, empty and missing texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé€") for _ in range(rng.randint(1, 6)))
    shared = [[word() for _ in range(rng.randint(5, 40))] for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [word() for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            at = rng.randint(0, len(parts))
            parts[at:at] = passage[rng.randint(0, 4):len(passage) - rng.randint(0, 4)]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(parts), 1, "x"))
    rows += [(100 + i, rows[3][1], 1, "x") for i in range(30)]
    rows += [(200, "ab " * 50, 1, None), (201, "ab " * 31 + "c", 1, None), (202, None, None, None),
             (203, "", 1, "x"), (204, " \n ", 1, "x"), (205, "a b c", 1, "x")]
    return rows


def test_suffix_order_equals_sorting():
    rng = random.Random(7)
    for _ in range(500):
        text = [rng.randint(-1, rng.choice([0, 1, 4])) for _ in range(rng.randint(0, 40))]
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("length", [24, 40])
def test_repeated_strings_are_cut(spark, length):
    rows = made_up_corpus(length)
    got = {r["doc_id"]: (list(r["kept"]), r["n_removed"], r["n_spans"]) for r in
           remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), length).collect()}
    assert got == left_over({r[0]: list((r[1] or "").encode()) for r in rows}, length)


@pytest.mark.parametrize("length", [6, 13])
def test_repeated_passages_are_cut(spark, length):
    rows = made_up_corpus(length)
    got = {r["doc_id"]: (r["kept"], r["n_removed"]) for r in
           remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length).collect()}
    words = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    assert got == {k: (" ".join(kept), n) for k, (kept, n, _) in left_over(words, length).items()}


def test_text_that_repeats_only_within_itself_is_cut(spark):
    # Made-up texts; no two of them share a word.
    rows = [(1, "la " * 60, 1, "x"), (2, "one two three four " * 20 + "end", 1, "x"),
            (3, " ".join(f"w{i}" for i in range(90)), 1, "x"),
            (4, "start " + "tick tock " * 18 + "stop", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: (list(r["kept"]), r["n_removed"], r["n_spans"])
           for r in remove_repeated_strings(docs, 60).collect()}
    assert got == left_over({r[0]: list(r[1].encode()) for r in rows}, 60)
    assert got[1][1] == 180 and got[3][1] == 0
    got = {r["doc_id"]: (r["kept"].split(), r["n_removed"])
           for r in remove_repeated_passages(docs, 12).collect()}
    want = left_over({r[0]: r[1].split() for r in rows}, 12)
    assert got == {k: (kept, n) for k, (kept, n, _) in want.items()}
    assert got[1][1] == 60 and got[3][1] == 0


@pytest.mark.parametrize("crowd", [0, 3])
def test_crowded_anchors_give_the_same_spans(spark, crowd):
    docs = spark.createDataFrame(made_up_corpus(5), SCHEMA)
    for length, symbols, cut, resolve, copies in (
            (24, byte_symbols, cut_bytes, resolve_by_suffix_order, False),
            (6, word_symbols, cut_words, resolve_by_automata, True)):
        windows = Windows(length, length // 2, length // 2, symbols, cut)

        def covered(limit):
            spans = repeated_windows(docs, windows, resolve, copies, crowd=limit).collect()
            return {r["doc_id"]: covered_mask(r["spans"], 2000).tolist() for r in spans}
        assert covered(crowd) == covered(CROWD)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_strings(empty).collect() == []
    assert remove_repeated_passages(empty).collect() == []
