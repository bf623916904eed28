"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in half, and each half has its own codebook. A pair of
codewords is a cell, so two small codebooks make a fine grid. From every
vector the cells are visited in order of distance, as many as it takes to meet
the wanted share of its near neighbours, and the vectors found there are
compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrays import dealt_by, per_batch
from signalyard.llm.components import smallest_reachable
from signalyard.session import scratch_path

SAMPLE = 8192       # vectors that codebooks are fitted on, at most
CELL_ROWS = 64      # vectors of one label that a cell should hold on average
MOST_WORDS = 256    # codewords per half, at most
PLACED_ROWS = 512   # vectors whose cells are looked up at once
BLOCK_ROWS = 4096   # vectors that a task holds to compare with, or as many
BLOCK_BYTES = 8 << 20   # as fit in these bytes, if that is more
MOST_PAIRS = 1 << 19    # pairs that are compared at once


def codebook(points: np.ndarray, words: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of the points, seeded."""
    centres = points[np.random.default_rng(5).choice(len(points), words, replace=False)].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(1)
        for w in np.unique(nearest):
            centres[w] = points[nearest == w].mean(0)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    return ((points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1))


def nearest_cells(first: np.ndarray, second: np.ndarray, visits: int) -> np.ndarray:
    """Per row the ``visits`` cells with the smallest sums of distances, nearest first,
    from the distances of the halves to their codebooks.

    The pair of the i-th and j-th nearest codewords has i * j - 1 pairs before it, so
    only pairs with i * j <= visits are looked at."""
    words = first.shape[1]
    i, j = np.nonzero(np.outer(np.arange(1, words + 1), np.arange(1, words + 1)) <= visits)
    a, b = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
    sums = np.take_along_axis(first, a, 1)[:, i] + np.take_along_axis(second, b, 1)[:, j]
    nearest = sums.argsort(1, kind="stable")[:, :visits]
    return np.take_along_axis(a, i[nearest], 1) * words + np.take_along_axis(b, j[nearest], 1)


def visits_for_recall(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float,
                      recall: float) -> int:
    """Cells to visit so that the wanted share of neighbours is met. Measured
    on the hardest neighbours: random ones at exactly the least similarity."""
    rng = np.random.default_rng(9)
    own = points[:512]
    aside = rng.normal(size=own.shape)
    aside -= (aside * own).sum(1, keepdims=True) * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    other = cosine * own + np.sqrt(1 - cosine ** 2) * aside
    half = own.shape[1] // 2
    tables = [(distances(own[:, s], book), distances(other[:, s], book).argmin(1))
              for s, book in zip((slice(half), slice(half, None)), books)]
    (d1, c1), (d2, c2) = tables
    sums = d1[:, :, None] + d2[:, None, :]
    target = sums[np.arange(len(own)), c1, c2]
    ranks = (sums <= target[:, None, None]).sum((1, 2))
    return int(np.quantile(ranks, recall, method="higher"))


def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """Cut batches where the block or the kind of row (``visits``) changes."""
    for batch in batches:
        block = batch.column("block").to_numpy(zero_copy_only=False)
        visits = batch.column("visits").to_numpy()
        turns = np.flatnonzero((block[1:] != block[:-1]) | (visits[1:] != visits[:-1])) + 1
        for start, end in pairwise([0, *turns.tolist(), len(block)]):
            if start < end:
                yield block[start], int(visits[start]), batch.slice(start, end - start)


def unpacked(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Ids, copies, unit vectors and visited cells (the home first) of rows of one block."""
    n = len(rows)
    return (rows.column("id").to_numpy(), rows.column("copies").to_numpy(),
            np.frombuffer(b"".join(rows.column("unit").to_pylist())).reshape(n, -1),
            rows.column("cells").flatten().to_numpy().reshape(n, -1))


class Block:
    """Vectors held together, sorted by home cell, and what links with them."""

    def __init__(self, parts: list[tuple[np.ndarray, ...]], cosine: float):
        self.ids, self.copies, self.units, self.cells = map(np.concatenate, zip(*parts))
        self.cosine = cosine
        self.homes, starts = np.unique(self.cells[:, 0], return_index=True)
        self.bounds = list(pairwise([*starts.tolist(), len(self.ids)]))
        self.links = np.zeros(len(self.ids), np.int64)
        self.peers = np.arange(len(self.ids))  # by vector, one that stands for its connected part

    def near_pairs(self, units: np.ndarray, cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a visitor and a held vector that are near, from the cells visited."""
        order = np.argsort(cells, axis=None, kind="stable")
        visited = cells.ravel()[order]
        first, last = (np.searchsorted(visited, self.homes, side) for side in ("left", "right"))
        for (start, end), low, high in zip(self.bounds, first, last):
            step = max(1, MOST_PAIRS // (end - start))
            for at in range(low, high, step):
                visitors = order[at:min(at + step, high)] // cells.shape[1]
                x, y = np.nonzero(units[visitors] @ self.units[start:end].T >= self.cosine)
                if len(x):
                    yield visitors[x], y + start

    def join(self, x: np.ndarray, y: np.ndarray) -> None:
        """Make one connected part of those of x and y, pair by pair."""
        x, y = self.peers[x], self.peers[y]
        while (x != y).any():
            np.minimum.at(self.peers, np.maximum(x, y), np.minimum(x, y))
            while (self.peers[self.peers] != self.peers).any():
                self.peers = self.peers[self.peers]
            x, y = self.peers[x], self.peers[y]

    def count_missed(self, y: np.ndarray, home: np.ndarray, copies: np.ndarray) -> None:
        """Count links for held vectors that do not visit the home of their visitor:
        nothing else would find the link from their side."""
        for visited in self.cells.T:
            if not len(y):
                return
            missing = visited[y] != home
            y, home, copies = y[missing], home[missing], copies[missing]
        np.add.at(self.links, y, copies)

    def compare_held(self) -> None:
        for x, y in self.near_pairs(self.units, self.cells):
            x, y = x[x != y], y[x != y]
            np.add.at(self.links, x, self.copies[y])
            self.count_missed(y, self.cells[x, 0], self.copies[x])
            self.join(x, y)

    def compare(self, ids: np.ndarray, copies: np.ndarray, units: np.ndarray,
                cells: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links of visitors from other blocks, each with one held vector it links with."""
        links, peer = np.zeros(len(ids), np.int64), np.full(len(ids), -1)
        for x, y in self.near_pairs(units, cells):
            np.add.at(links, x, self.copies[y])
            self.count_missed(y, cells[x, 0], copies[x])
            fresh = peer[x] < 0
            peer[x[fresh]] = y[fresh]
            self.join(peer[x], y)
        hit = np.flatnonzero(links)
        yield from packed(ids[hit], self.ids[peer[hit]], links[hit])

    def held_links(self) -> Iterator[pa.RecordBatch]:
        told = np.flatnonzero((self.links > 0) | (self.peers != np.arange(len(self.ids))))
        yield from packed(self.ids[told], self.ids[self.peers[told]], self.links[told])


def packed(x: np.ndarray, y: np.ndarray, links: np.ndarray) -> Iterator[pa.RecordBatch]:
    if len(x):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (x, y, links)], names=["x", "y", "links"])


def linked_in_block(batches: Iterable[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each block with each other and with its visitors,
    as far as one visits the cell of the other.

    Rows come by block, its own vectors first and by home cell. Returns per vector
    (``x``) how many it links with, and one member of the block (``y``) that stands for
    the whole connected part."""
    for _, rows in groupby(stretches(batches), key=itemgetter(0)):
        block = None
        for visits, parts in groupby(rows, key=itemgetter(1)):
            if not visits:
                block = Block([unpacked(part) for *_, part in parts], cosine)
                block.compare_held()
            elif block:
                for *_, part in parts:
                    yield from block.compare(*unpacked(part))
        if block:
            yield from block.held_links()


def sent_to_regions(placed: DataFrame, cells: int, size: int, most: int) -> DataFrame:
    """``placed`` by the blocks in which vectors are held (``visits`` 0) or visit.

    Cells next to each other form a region, which is compared in one task, so a vector
    is sent once to each region it visits and not once to each cell. There are as many
    regions as the ``most`` vectors of one label need at their ``size``. A region that
    is still too full is dealt out in blocks, and its visitors ask all blocks."""
    full = max(BLOCK_ROWS, BLOCK_BYTES // (8 * size))
    span = math.ceil(cells / (1 if most <= full else math.ceil(2 * most / full)))

    def region(cell: Column) -> Column:
        return F.floor(cell / span).cast("int")

    placed = placed.withColumn("home", F.element_at("cells", 1))
    path = scratch_path(placed.sparkSession, "blocks")
    held = F.least(F.count(F.lit(1)) / BLOCK_ROWS, F.sum(F.octet_length("unit")) / BLOCK_BYTES)
    placed.groupBy("kind", region(F.col("home")).alias("region")).agg(
        F.ceil(held).cast("int").alias("blocks")).write.parquet(path)
    blocks = placed.sparkSession.read.schema("kind string, region int, blocks int").parquet(path)
    own = (F.col("region") == region(F.col("home"))) & (F.col("part") == F.pmod(F.xxhash64("id"), "blocks"))
    return (placed.withColumn("region", F.explode(F.array_distinct(F.transform("cells", region))))
            .join(blocks, ["kind", "region"])
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.concat_ws("/", "kind", "region", "part").alias("block"),
                    F.when(own, 0).otherwise(1).alias("visits"), "home", "id", "copies", "unit", "cells"))


def near_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.995) -> DataFrame:
    """Per row of ``vectors`` its links and its group of near-duplicates.

    ``vectors`` needs vec_id (not null), embedding (array of numbers) and label;
    other columns are ignored. Rows with the same vec_id are one vector and come back
    as often. Vectors link when their labels are
    equal and not NULL and their cosine in double precision is at least
    ``cosine``. Vectors that are NULL, empty, all zero or hold a NULL or
    non-finite component link with nothing. Returns vec_id, n_links,
    component_id (the smallest vec_id that links reach) and kept.

    Equal vectors are compared as one. Codebooks are fitted on at most SAMPLE
    vectors; all vectors are indexed and all ask. A region of cells with very many
    vectors is dealt out in blocks, and its visitors ask all blocks."""
    spark = vectors.sparkSession
    wide = F.transform("embedding", lambda x: x.cast("double"))
    usable = vectors.where("label is not null").select("vec_id", "label", wide.alias("v")).where(
        F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))
    path = scratch_path(spark, "vectors")
    usable.groupBy("label", "v").agg(F.min("vec_id").alias("id"),
                                     F.count_distinct("vec_id").alias("copies")).write.parquet(path)
    distinct = spark.read.parquet(path)

    def to_unit(v: np.ndarray) -> np.ndarray:
        v = v / np.abs(v).max(-1, keepdims=True)
        return v / np.sqrt((v * v).sum(-1, keepdims=True))

    shapes = distinct.groupBy(F.size("v").alias("size"), "label").agg(F.count(F.lit(1)).alias("n"))
    main = shapes.groupBy("size").agg(F.sum("n").alias("n"), F.max("n").alias("most")) \
        .orderBy(F.desc("n"), "size").first()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if main is None:
        return alone
    sample = np.array([to_unit(np.array(r["v"])) for r in distinct.where(F.size("v") == main["size"])
                       .orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").collect()])
    half = main["size"] // 2
    words = int(np.clip(np.sqrt(main["most"] / CELL_ROWS), 1, min(MOST_WORDS, len(sample))))
    books = codebook(sample[:, :half], words), codebook(sample[:, half:], words)
    visits = visits_for_recall(sample, books, cosine, recall)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        v, labels = batch.column("v"), batch.column("label").to_pylist()
        sizes = v.value_lengths().to_numpy()
        units, cells = [b""] * len(batch), [np.zeros(1, np.int32)] * len(batch)
        for size in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == size)
            for rows in (same[at:at + PLACED_ROWS] for at in range(0, len(same), PLACED_ROWS)):
                unit = to_unit(v.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size))
                for row, own in zip(rows, unit):
                    units[row] = own.tobytes()
                if size == main["size"]:  # vectors of a rare length share one cell per length
                    sides = distances(unit[:, :half], books[0]), distances(unit[:, half:], books[1])
                    for row, own in zip(rows, nearest_cells(*sides, visits).astype(np.int32)):
                        cells[row] = own
        columns = ([f"{size}/{label}" for size, label in zip(sizes, labels)],
                   batch.column("id"), batch.column("copies"), units, cells)
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                          names=["kind", "id", "copies", "unit", "cells"])

    path = scratch_path(spark, "placed")
    schema = "kind string, id long, copies long, unit binary, cells array<int>"
    per_batch(distinct, place, schema).write.parquet(path)
    sent = sent_to_regions(spark.read.schema(schema).parquet(path), words ** 2, main["size"], main["most"])
    path = scratch_path(spark, "vector-links")
    dealt_by(sent, "block", "visits", "home").mapInArrow(
        lambda rows: linked_in_block(rows, cosine), "x long, y long, links long").write.parquet(path)
    found = spark.read.schema("x long, y long, links long").parquet(path)

    groups = smallest_reachable(found.select("x", "y"))
    links = found.groupBy("x").agg(F.sum("links").alias("links"))
    known = (distinct.join(links.withColumnRenamed("x", "id"), "id", "left")
             .join(groups, "id", "left")
             .select("label", "v", F.coalesce("component", "id").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    # Sorting by a hash first spares the sort most comparisons of whole vectors.
    keyed = [df.withColumn("hash", F.xxhash64("label", "v")) for df in (usable, known)]
    linked = keyed[0].join(keyed[1], ["hash", "label", "v"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
