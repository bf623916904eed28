"""Language identification with a string kernel.

Two texts are alike as far as the same short strings occur in both: the
blended-spectrum presence kernel counts shared byte strings of one to three
bytes, scaled by the texts' own counts. Kernel ridge regression, one language
against the rest, is fitted in the Nyström space of some landmark texts. The
kernel is linear in the presence flags, so the fitted model folds into one
weight per string and language, and texts are scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrays import mixed, per_batch, raw_bytes

BITS = 14           # strings are hashed to 2**BITS flags
PIECE = 2048        # bytes per scored piece of a text
PER_LANGUAGE = 500  # texts per language to learn from, at most on average
LANDMARKS = 48      # landmark pieces per language
RIDGE = 1e-2


def fold(doc_id: Column | str = "doc_id") -> Column:
    """A fixed quarter of the rows, number 2 of 0 to 3, is held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4


def flags(raw: np.ndarray) -> Iterator[np.ndarray]:
    """Per piece of the text, which strings occur in it."""
    lower = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint64)
    pairs = lower[:-1] << np.uint64(8) | lower[1:] | np.uint64(1 << 32)
    triples = pairs[:-1] << np.uint64(8) | lower[2:] | np.uint64(1 << 48)
    codes = [(mixed(c) >> np.uint64(64 - BITS)).astype(np.intp) for c in (lower, pairs, triples)]
    for at in range(0, len(raw), PIECE):
        present = np.zeros(1 << BITS, np.float32)
        for c in codes:
            present[c[at:at + PIECE]] = 1
        yield present


def scaled(present: np.ndarray) -> np.ndarray:
    return present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


def fit(texts: list[str], langs: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages in code-point order and the weights (flags x languages)."""
    names = sorted(set(langs))
    rows = [(np.flatnonzero(piece).astype(np.uint16), names.index(lang))
            for text, lang in zip(texts, langs) for piece in flags(raw_bytes(text))]
    own = np.array([r[1] for r in rows])
    rng = np.random.default_rng(3)
    marks = np.concatenate([rng.permutation(np.flatnonzero(own == k))[:LANDMARKS]
                            for k in range(len(names))])
    landmarks = np.zeros((1 << BITS, len(marks)), np.float32)
    for column, mark in enumerate(marks):
        landmarks[rows[mark][0], column] = 1 / np.sqrt(len(rows[mark][0]))
    values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    kernel = np.array([landmarks[present].sum(0) / np.sqrt(len(present)) for present, _ in rows])
    space = kernel @ root
    goal = np.where(own[:, None] == np.arange(len(names)), 1.0, -1.0)
    share = (1 / np.bincount(own, minlength=len(names)))[own][:, None]  # languages weigh alike
    ridge = RIDGE * np.eye(space.shape[1])
    solved = np.linalg.solve((space * share).T @ space + ridge, (space * share).T @ goal)
    return names, (landmarks @ (root @ solved)).astype(np.float32)


def labelled_sample(docs: DataFrame) -> tuple[list[str], list[str]]:
    """At most about PER_LANGUAGE learnable texts of each language, picked by
    the hash of their id, and their languages."""
    known = docs.where((fold() != 2) & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    picked = known.join(F.broadcast(counts), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("n") < PER_LANGUAGE * (1 << 20))
    rows = picked.select("doc_id", "text", "lang").orderBy("doc_id").collect()
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def identify_languages(docs: DataFrame) -> DataFrame:
    """The language of every whole text.

    ``docs`` needs doc_id (unique, not null), text and lang; other columns are
    ignored. Learns from text and lang of the rows that are not held out and
    predicts from the text alone. Returns doc_id, held_out, lang_pred and score
    (0 to 1). A text that is NULL or has no letter is ``und`` with score 0, and
    so are all texts if there is no language to learn."""
    texts, langs = labelled_sample(docs)
    names, weights = fit(texts, langs) if texts else ([], np.zeros((1 << BITS, 0), np.float32))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            if not names or not any(c.isalpha() for c in text):
                found.append(("und", 0.0))
                continue
            pieces = scaled(np.array(list(flags(raw_bytes(text)))))
            size = np.full(len(pieces), PIECE)
            size[-1] = len(text.encode()) - PIECE * (len(pieces) - 1)
            total = size @ (pieces @ weights) / size.sum()
            best = int(total.argmax())
            found.append((names[best], float(np.clip((total[best] + 1) / 2, 0, 1))))
        langs, scores = list(zip(*found)) or ([], [])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(langs, pa.string()),
             pa.array(scores, pa.float64())], names=["doc_id", "held_out", "lang_pred", "score"])

    return per_batch(docs.select("doc_id", (fold() == 2).alias("held_out"), "text"), work,
                     "doc_id long, held_out boolean, lang_pred string, score double")
