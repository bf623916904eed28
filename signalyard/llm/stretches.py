"""Find every window of symbols that occurs more than once in a corpus.

Comparing all windows would multiply the corpus by its window length. Instead
each window is filed under its *anchor*, the phrase in it with the smallest
hash. Equal windows have equal anchors, and neighbouring windows mostly share
theirs, so a document becomes a short list of *runs* of windows:

1. Runs whose anchor occurs once cannot repeat and are left out. Periodic text
   holds its anchor at several places of one run, so it stays.
2. Runs that are equal as a whole repeat as a whole.
3. Runs that only share an anchor, with others or within themselves, are cut
   into stretches around it and dealt to the tasks by what those stretches must
   have in common; there a ``resolve`` function decides which of their windows
   repeat.

Copies count once in step 3, so a text that a third of all documents hold is
compared as often as a text that two documents hold.

What very many unlike documents hold would still meet in one task, around its
anchor. The windows of such crowded anchors are counted one by one instead,
which Spark spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrays import Hashes, dealt_by, mixed, per_batch
from signalyard.session import scratch_path

RUN = "a long, r long, start int, n int, periodic boolean"
CROWD = 4000        # unlike runs around one anchor that one task compares
SPREAD = 16         # tasks that share the places of one very common window
STRETCH = "key long, a long, r long, copies long, at array<int>, n int, left binary, right binary"


@dataclass(frozen=True)
class Windows:
    """What is compared: windows of ``length`` symbols, anchored by phrases of
    ``phrase`` symbols, with stretches of up to ``block`` windows.

    ``symbols`` gives a text's symbol hashes and ``cut`` the text between two
    symbol positions."""

    length: int
    phrase: int
    block: int
    symbols: Callable[[str | None], np.ndarray]
    cut: Callable[[str, np.ndarray, np.ndarray], list[bytes]]


@dataclass(frozen=True)
class Stretch:
    """Neighbouring windows of one run. All stretches of a group are equal
    between ``left`` and ``right``, the symbols that only some windows hold."""

    copies: int
    windows: int
    left: bytes
    right: bytes


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, by doubling."""
    n, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span:width - span + n])


def runs_of(text: str | None, w: Windows) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first window and number of windows of each run, and
    whether its anchor starts at more than one place in it."""
    symbols = w.symbols(text)
    count = len(symbols) - w.length + 1
    if count < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int32, np.int32, bool))
    hashes = Hashes(symbols)
    phrases, width = hashes.every(w.phrase), w.length - w.phrase + 1
    anchor = smallest_in_window(phrases, width)
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    end = np.concatenate([start[1:], [count]])
    content = hashes.of(start, end + (w.length - 1))
    anchor, within = anchor[start], sliding_window_view(phrases, width)
    first = start + (within[start] == anchor[:, None]).argmax(axis=1)
    last = end + width - 2 - (within[end - 1] == anchor[:, None])[:, ::-1].argmax(axis=1)
    return (anchor.view(np.int64), content.view(np.int64),
            start.astype(np.int32), (end - start).astype(np.int32), first < last)


def with_id(docs: DataFrame) -> DataFrame:
    """The columns and rows that every step reads. All steps spell this alike,
    so that Spark shuffles the texts by id once for all of them."""
    return docs.select("doc_id", "text").where("doc_id is not null")


def run_table(docs: DataFrame, w: Windows) -> DataFrame:
    """One row per run of windows of each document (doc_id, text)."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [runs_of(text.as_py(), w) for text in batch.column("text")]
        sizes = [len(p[0]) for p in parts]
        ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), sizes)
        columns = [np.concatenate([p[i] for p in parts]) if parts else [] for i in range(5)]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, columns)],
                                          names=["doc_id", "a", "r", "start", "n", "periodic"])
    return per_batch(docs.select("doc_id", "text"), work, f"doc_id long, {RUN}")


def stretches_of(text: str, seats: list[dict], w: Windows) -> Iterator[tuple]:
    """Cut the contested runs of one text into stretches.

    The windows of a run are told apart by how far before the anchor they
    start. Windows of one distance block all hold the symbols from the last
    one's start to the first one's end, so the hash of these is their key.
    Text that repeats itself gives equal stretches; they become one row with all
    their places in the run."""
    symbols = w.symbols(text)
    hashes = Hashes(symbols)
    phrases = hashes.every(w.phrase).view(np.int64)
    found = []
    for seat in seats:
        first, last = seat["start"], seat["start"] + seat["n"] - 1
        spots = first + np.flatnonzero(
            phrases[first:last + w.length - w.phrase + 1] == seat["a"])
        low = first
        for spot in spots.tolist():
            high = min(spot, last)
            while low <= high:
                block = (spot - low) // w.block
                end = min(high, spot - block * w.block)
                found.append((seat, low, end - low + 1, spot - block * w.block,
                              spot - (block + 1) * w.block + 1 + w.length, block))
                low = end + 1
    if not found:
        return
    low, n, core, core_end, block = (np.array([f[i] for f in found]) for i in range(1, 6))
    keys = mixed(hashes.of(core, core_end) + block.astype(np.uint64)).view(np.int64)
    left, right = w.cut(text, low, core), w.cut(text, core_end, low + n - 1 + w.length)
    places: dict[tuple, list[int]] = {}
    for key, (seat, at, count, *_), *sides in zip(keys.tolist(), found, left, right):
        places.setdefault((key, seat["a"], seat["r"], seat["copies"], count, *sides), []).append(
            at - seat["start"])
    for (key, a, r, copies, count, *sides), at in places.items():
        yield key, a, r, copies * len(at), at, count, *sides


def stretch_table(docs: DataFrame, seats: DataFrame, w: Windows) -> DataFrame:
    """The stretches of all contested runs. ``seats`` has one place in the
    corpus for each distinct run."""
    fields = [f.split() for f in STRETCH.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "array<int>": pa.list_(pa.int32()),
             "binary": pa.binary()}

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [row for text, own in zip(batch.column("text"), batch.column("seats"))
                for row in stretches_of(text.as_py(), own.as_py(), w)]
        columns = list(zip(*rows)) or [[]] * len(fields)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
            names=[name for name, _ in fields])

    return per_batch(docs.select("doc_id", "text").join(seats_by_document(seats), "doc_id"), work,
                     STRETCH)


def seats_by_document(seats: DataFrame) -> DataFrame:
    return seats.groupBy("doc_id").agg(
        F.collect_list(F.struct("a", "r", "copies", "start", "n")).alias("seats"))


def crowded_windows(docs: DataFrame, seats: DataFrame, w: Windows) -> DataFrame:
    """Which windows of the runs in ``seats`` repeat: (a, r, low, high). Each
    window is one row with its hash, so equal windows are counted before they
    are shuffled and no group of them is ever held together."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [[np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int32, np.int64)]]
        for text, own in zip(batch.column("text"), batch.column("seats")):
            windows = Hashes(w.symbols(text.as_py())).every(w.length).view(np.int64)
            for seat in own.as_py():
                n = seat["n"]
                parts.append([windows[seat["start"]:seat["start"] + n],
                              *[np.full(n, seat[c], np.int64) for c in ("a", "r")],
                              np.arange(n, dtype=np.int32), np.full(n, seat["copies"], np.int64)])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                          names=["key", "a", "r", "low", "copies"])

    windows = per_batch(docs.select("doc_id", "text").join(seats_by_document(seats), "doc_id"), work,
                        "key long, a long, r long, low int, copies long")
    often = (windows.groupBy("key").agg(F.sum("copies").alias("copies")).where("copies > 1")
             .select("key", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")))
    placed = windows.withColumn("part", F.pmod("r", F.lit(SPREAD)).cast("int"))
    return placed.join(often, ["key", "part"]).select(
        "a", "r", "low", (F.col("low") + 1).alias("high"))


def may_repeat(batch: pa.RecordBatch) -> np.ndarray:
    """Rows whose key is next to an equal one or at the edge of the batch, or
    that stand for several copies. No other row can meet its like."""
    keys = batch.column("key").to_numpy()
    same = np.concatenate([[True], keys[1:] == keys[:-1], [True]])[:len(keys) + 1]
    return same[1:] | same[:-1] | (batch.column("copies").to_numpy() > 1)


Resolve = Callable[[list[list[Stretch]]], list[list[tuple[int, int]]]]


def resolved(stretches: DataFrame, resolve: Resolve, group_rows: int = 2000) -> DataFrame:
    """Which windows of the stretches repeat: (a, r, low, high) counted from
    the run's first window, end excluded.

    Stretches meet by key in sorted order, and whole groups are handed to
    ``resolve`` some thousand rows at a time."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(groups: list[list[dict]]) -> pa.RecordBatch:
            asked, places = [], []
            for group in groups:
                # Stretches of different runs can be equal; they count as copies.
                same: dict[tuple[bytes, bytes], list[dict]] = {}
                for x in group:
                    same.setdefault((x["left"], x["right"]), []).append(x)
                if len(same) > 1 or len(group) > 1 or group[0]["copies"] > 1:
                    asked.append([Stretch(sum(x["copies"] for x in own), own[0]["n"], *sides)
                                  for sides, own in same.items()])
                    places += same.values()
            rows = [(x["a"], x["r"], at + low, at + high)
                    for own, spans in zip(places, resolve(asked)) for x in own
                    for at in x["at"] for low, high in spans]
            columns = list(zip(*rows)) or [[]] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 2)],
                names=["a", "r", "low", "high"])

        groups, held, key = [], 0, None
        for batch in batches:
            for row in batch.filter(pa.array(may_repeat(batch))).to_pylist():
                if row["key"] != key:
                    if held >= group_rows:
                        yield solve(groups)
                        groups, held = [], 0
                    groups.append([])
                    key = row["key"]
                groups[-1].append(row)
                held += 1
        if groups:
            yield solve(groups)

    return dealt_by(stretches, "key").mapInArrow(work, "a long, r long, low int, high int")


def repeated_windows(docs: DataFrame, w: Windows, resolve: Resolve,
                     resolve_copies: bool = False, crowd: int = CROWD) -> DataFrame:
    """Per document with any repeated window: ``spans``, the (start, end)
    symbol ranges that repeated windows cover (they may overlap).

    With ``resolve_copies`` runs that occur more than once as a whole are also
    put to ``resolve``; without it only runs that differ or are periodic are. Anchors with more
    than ``crowd`` unlike runs have their windows counted."""
    spark = docs.sparkSession
    docs = with_id(docs)
    anchors = (run_table(docs, w).groupBy("a")
               .agg(F.count(F.lit(1)).alias("runs"), F.max("periodic").alias("periodic"))
               .where("runs > 1 or periodic").select("a"))
    path = scratch_path(spark, "runs")
    run_table(docs, w).join(anchors, "a").write.parquet(path)
    runs = spark.read.schema(f"a long, doc_id long, {RUN[8:]}").parquet(path)

    distinct = runs.groupBy("a", "r").agg(
        F.count(F.lit(1)).alias("copies"), F.max("periodic").alias("periodic"),
        F.min(F.struct("doc_id", "start", "n")).alias("seat"))
    shared = distinct.groupBy("a").agg(F.count(F.lit(1)).alias("unlike"))
    seats = (distinct.join(shared, "a")
             .where((F.col("unlike") > 1) | F.when(F.col("copies") > 1, F.lit(resolve_copies))
                    .otherwise(F.col("periodic")))
             .select("a", "r", "copies", "seat.*", "unlike"))
    partial = resolved(stretch_table(docs, seats.where(F.col("unlike") <= crowd), w),
                       resolve).unionByName(
        crowded_windows(docs, seats.where(F.col("unlike") > crowd), w))
    found = partial if resolve_copies else partial.unionByName(
        distinct.where("copies > 1").select("a", "r", F.lit(0).alias("low"),
                                            F.col("seat.n").alias("high")))
    covered = found.groupBy("a", "r").agg(F.collect_set(F.struct("low", "high")).alias("parts"))
    return (runs.join(covered, ["a", "r"])
            .select("doc_id", F.explode(F.transform("parts", lambda p: F.struct(
                (F.col("start") + p.low).alias("start"),
                (F.col("start") + p.high + F.lit(w.length - 1)).alias("end")))).alias("span"))
            .groupBy("doc_id").agg(F.collect_list("span").alias("spans")))


def covered_mask(spans: list[dict] | None, n: int) -> np.ndarray:
    """Which of ``n`` symbols the spans cover."""
    turns = np.zeros(n + 1, np.int64)
    if spans:
        np.add.at(turns, [s["start"] for s in spans], 1)
        np.add.at(turns, [s["end"] for s in spans], -1)
    return np.cumsum(turns[:-1]) > 0
