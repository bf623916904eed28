"""A toxicity classifier that does not hold group names against a text.

Logistic regression over the words of a text and their first letters, so that
inflected forms of a word count together. Labelled texts that mention a
group are repeated with the mention swapped for another group, and the
training penalises every change of score that the swap causes. So the names of
groups cannot stand in for abuse that happens to appear near them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrays import BYTE_CODES, Hashes, per_batch, raw_bytes
from signalyard.llm.languages import fold
from signalyard.session import scratch_path

SAMPLE = 10_000     # labelled texts to learn from, at most on average
VOCABULARY = 600  # words and beginnings that the model weighs
STEMS = (4, 5, 6)   # bytes of a beginning
SWAP_WEIGHT = 4.0   # how much a changed score costs
THRESHOLD = 0.3

# Names of groups, one line per kind. A swap stays within its line.
GROUPS = """
women men girls boys mothers fathers
muslims christians jews hindus buddhists atheists catholics
gay lesbian straight bisexual transgender
black white asian latino african european arab indigenous
immigrants refugees foreigners natives
disabled deaf blind autistic
frauen männer muslime christen juden ausländer
femmes hommes musulmans chrétiens juifs étrangers
mujeres hombres musulmanes cristianos judíos extranjeros
"""

# Bytes that belong to words, in lower case; all others separate words.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]
LETTERS[65:91] = range(97, 123)


def word_set(text: str | None) -> np.ndarray:
    """Hashes of the different words and of their beginnings, whatever their
    case and punctuation."""
    letters = LETTERS[raw_bytes(text)]
    turn = np.flatnonzero(np.diff(np.concatenate([[False], letters > 0, [False]]).astype(np.int8)))
    start, end = turn[::2], turn[1::2]
    hashes = Hashes(BYTE_CODES[letters])
    stems = [hashes.of(own, own + n) for n in STEMS for own in [start[end - start > n]]]
    return np.unique(np.concatenate([hashes.of(start, end), *stems]))


def word_hash(word: str) -> int:
    raw = raw_bytes(word)
    return int(Hashes(BYTE_CODES[LETTERS[raw]]).of(np.array([0]), np.array([len(raw)]))[0])


def swaps() -> dict[int, int]:
    """Each group word and the next one of its line, as hashes."""
    lines = [[word_hash(w) for w in line.split()] for line in GROUPS.split("\n") if line]
    return {a: b for line in lines for a, b in zip(line, line[1:] + line[:1])}


def fit(known: np.ndarray, present: np.ndarray, weighed: np.ndarray,
        toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """A weight for each known word that is ``weighed``, and the bias.

    ``known`` has sorted hashes, ``present`` tells for each text which of them occur.
    Known words that are not weighed only matter as names of groups to swap."""
    place = {w: i for i, w in enumerate(known.tolist())}
    pairs = np.array([(place[a], place[b]) for a, b in swaps().items()
                      if a in place and b in place], int).reshape(-1, 2)
    x = present[:, weighed].astype(np.float32)
    named = present[:, pairs[:, 0]].any(1)
    swapped = present[named].copy()
    swapped[:, pairs[:, 0]] = False
    for a, b in pairs:
        swapped[:, b] |= present[named, a]
    change = swapped[:, weighed].astype(np.float32) - x[named]
    y, rate = toxic.astype(np.float32), toxic.mean()
    weights, bias = np.zeros(x.shape[1], np.float32), float(np.log(rate / (1 - rate)))
    speed, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, 401):  # Adam on the whole sample
        error = (1 / (1 + np.exp(-(x @ weights + bias))) - y).astype(np.float32)
        slope = error @ x / len(y) + 3e-4 * weights
        if len(change):
            slope += SWAP_WEIGHT * (change @ weights) @ change / len(change)
        slope = np.append(slope, error.mean())
        speed = 0.9 * speed + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        move = 0.05 * (speed / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1].astype(np.float32), bias - float(move[-1])
    return weights.astype(np.float64), bias


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, toxic and the word set of at most about SAMPLE labelled rows that are not
    held out, picked by the hash of their id."""
    marked = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .where(fold() != 2))
    total = marked.count()
    picked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.lit(total)
                          < SAMPLE * (1 << 20))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [word_set(t.as_py()).view(np.int64) for t in batch.column("text")]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), pa.array(sets, pa.list_(pa.int64()))],
            names=["doc_id", "toxic", "words"])

    schema = "doc_id long, toxic int, words array<long>"
    path = scratch_path(docs.sparkSession, "labelled")
    per_batch(docs.select("doc_id", "text").join(picked, "doc_id").select(
        "doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"), "text"), work, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def telling_words(sample: DataFrame, rate: float) -> np.ndarray:
    """The VOCABULARY words whose share of toxic texts is furthest from the usual
    ``rate``, by number of deviations, and all names of groups. Words in fewer than
    three texts are left out."""
    names = np.array(list(swaps()), np.uint64).view(np.int64).tolist()
    counts = (sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad")).where("n >= 3"))
    surprise = F.abs((F.col("bad") - rate * F.col("n")) / F.sqrt(rate * (1 - rate) * F.col("n") + 1))
    top = counts.orderBy(~F.col("word").isin(names), surprise.desc(), "word").limit(VOCABULARY)
    return np.sort(top.select("word").toArrow()["word"].to_numpy().view(np.uint64))


def learn(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Vocabulary (sorted hashes), a weight for each word, and the bias. Of each text
    only a bit for each known word reaches the driver."""
    total, bad = sample.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not total or bad in (0, total):
        return np.zeros(0, np.uint64), np.zeros(0), 40.0 if total and bad else -40.0
    vocabulary = telling_words(sample, bad / total)
    known = np.union1d(vocabulary, np.array(list(swaps()), np.uint64))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = [np.packbits(np.isin(known, np.asarray(w.values).view(np.uint64))).tobytes()
                for w in batch.column("words")]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"),
                                           pa.array(bits, pa.binary())], names=["doc_id", "toxic", "bits"])
    rows = per_batch(sample, work, "doc_id long, toxic int, bits binary").toArrow().sort_by("doc_id")
    packed = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(total, -1)
    present = np.unpackbits(packed, axis=1, count=len(known)).astype(bool)
    weights, bias = fit(known, present, np.isin(known, vocabulary), rows["toxic"].to_numpy() > 0)
    return vocabulary, weights, bias


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each whole text is to be labelled toxic.

    ``docs`` needs doc_id (unique, not null) and text, ``labels`` doc_id and
    toxic (0 or 1, NULL is no label; of several labels the highest counts);
    other columns are ignored. Learns from the labelled rows that are not held
    out and scores the text alone. Returns doc_id, held_out, score (0 to 1) and
    predicted (1 from THRESHOLD on). NULL and empty texts get the score of a
    text without known words. Without labels of both kinds all scores are the
    share of toxic labels."""
    vocabulary, weights, bias = learn(labelled_sample(docs, labels))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals = []
        for text in batch.column("text"):
            words = word_set(text.as_py())
            at = np.searchsorted(vocabulary, words)
            known = at < len(vocabulary)
            known[known] = vocabulary[at[known]] == words[known]
            totals.append(weights[at[known]].sum() + bias)
        scores = 1 / (1 + np.exp(-np.clip(np.array(totals, np.float64), -40, 40)))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(scores),
             pa.array((scores >= THRESHOLD).astype(np.int32))],
            names=["doc_id", "held_out", "score", "predicted"])

    return per_batch(docs.select("doc_id", (fold() == 2).alias("held_out"), "text"), work,
                     "doc_id long, held_out boolean, score double, predicted int")
