"""Near-duplicate texts by Order MinHash and banded alignment.

Each of several hash functions picks the few phrases of a text with the smallest
hashes. A sketch is two of them in text order. Phrases carry an occurrence number,
so repeats count. Two texts are likely to share a sketch if one turns into the other
by few edits, which a set of phrases alone does not tell. Texts that share a sketch
are aligned word by word to confirm: first with leaders that they have in common, then
with every text that has enough words in common with them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.arrays import Hashes, mixed, per_batch, word_symbols
from signalyard.llm.components import smallest_reachable
from signalyard.session import scratch_path

PHRASE = 5          # words
HASHES = 20         # hash functions
MINIMA = 3          # phrases that each picks; any two of them make a sketch
SIMILARITY = 0.8
BINS = 4096         # word counts that outline a text
COARSE = 256        # sums of them that are compared first
BLOCK = 2000        # texts around one word whose bags are compared in one go
SEEDS = mixed(np.arange(101, 101 + HASHES, dtype=np.uint64))[:, None]


def numbered(values: np.ndarray) -> np.ndarray:
    """The values, not none, mixed with how often each came before, so that repeats differ."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    place = np.arange(len(ranked))
    occurrence = np.empty(len(ranked), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return mixed(values + mixed(occurrence + np.uint64(1)))


def order_sketches(words: np.ndarray) -> np.ndarray:
    """The text's order-aware sketches, one 64-bit value each. Texts of fewer
    words than a phrase form a single phrase."""
    labelled = numbered(Hashes(words).every(min(PHRASE, len(words))))
    values = mixed(labelled ^ SEEDS)
    take = min(MINIMA, len(labelled))
    least = (np.argpartition(values, take - 1, axis=1)[:, :take] if take < len(labelled)
             else np.tile(np.arange(take), (HASHES, 1)))
    least.sort(axis=1)
    picked = labelled[least]
    if take == 1:
        return mixed(SEEDS[:1, 0] ^ picked[0])
    pairs = [mixed(mixed(SEEDS[:, 0] + picked[:, i]) * np.uint64(3) + picked[:, j])
             for i, j in combinations(range(take), 2)]
    return np.concatenate(pairs)


def edits(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Word edits that turn ``a`` into ``b``, or None if over ``most``.

    Only the band of diagonals within ``most`` of the start is aligned: after
    each edit, how far along every diagonal the texts can agree."""
    if abs(len(a) - len(b)) > most:
        return None
    shared = np.minimum(len(a), len(b))
    differ = np.flatnonzero(a[:shared] != b[:shared])
    if not len(differ):
        return int(abs(len(a) - len(b)))
    # Unlike ends, so that no comparison runs over them.
    a = np.append(a[differ[0]:].astype(np.int64), -1)
    b = np.append(b[differ[0]:].astype(np.int64), -2)

    def slide(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How far both texts agree from each pair of places on."""
        for i in np.flatnonzero(a[x] == b[y]).tolist():
            size = min(len(a) - x[i], len(b) - y[i])
            x[i] += (a[x[i]:x[i] + size] != b[y[i]:y[i] + size]).argmax()
        return x

    never = -(1 << 40)
    rows, columns = len(a) - 1, len(b) - 1
    goal = columns - rows
    reach = np.array([0])
    for count in range(1, most + 1):
        edge = [never, never]
        before = np.concatenate([edge, reach, edge])
        diagonal = np.arange(-count, count + 1)
        # A changed word, a word only in ``a``, a word only in ``b``.
        x = np.maximum(np.maximum(before[1:-1], before[2:]) + 1, before[:-2])
        x = np.minimum(np.minimum(x, rows), columns - diagonal)
        inside = (x >= 0) & (x + diagonal >= 0)
        reach = np.full(len(x), never)
        reach[inside] = slide(x[inside], x[inside] + diagonal[inside])
        if abs(goal) <= count and reach[goal + count] >= rows:
            return count
    return None


def bag_difference(a: np.ndarray, b: np.ndarray) -> int:
    """Words that one text has more often than the other: never more than the
    edits between them."""
    values, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    extra = (np.bincount(where[:len(a)], minlength=len(values))
             - np.bincount(where[len(a):], minlength=len(values)))
    return int(max(extra[extra > 0].sum(), -extra[extra < 0].sum()))


def most_edits(words: int | np.ndarray) -> np.ndarray:
    """Edits that near texts may differ by if the longer one has so many words."""
    return np.floor((1 - SIMILARITY) * np.asarray(words) + 1e-9).astype(np.int64)


def are_near(a: bytes, b: bytes) -> bool:
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    most = int(most_edits(max(len(x), len(y))))
    return bag_difference(x, y) <= most and edits(x, y, most) is not None


def sketch_table(docs: DataFrame) -> DataFrame:
    """doc_id, a fingerprint of the word sequence and the sketches. Texts
    without words have no row."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            words = word_symbols(text.as_py())
            if len(words):
                ends = np.array([0]), np.array([len(words)])
                body = [Hashes(w).of(*ends).tobytes() for w in (words, mixed(words))]
                rows.append((doc_id.as_py(), b"".join(body), order_sketches(words).view(np.int64)))
        ids, bodies, sketches = list(zip(*rows)) or ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(bodies, pa.binary()),
             pa.array(list(sketches), pa.list_(pa.int64()))], names=["doc_id", "body", "sketches"])
    return per_batch(docs.select("doc_id", "text"), work,
                     "doc_id long, body binary, sketches array<long>")


def word_codes(docs: DataFrame) -> DataFrame:
    """Each text as 32-bit word hashes, which alignments compare."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = [word_symbols(t.as_py()).astype(np.uint32).tobytes() for t in batch.column("text")]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes, pa.binary())],
                                          names=["doc_id", "codes"])
    return per_batch(docs.select("doc_id", "text"), work, "doc_id long, codes binary")


def confirmed(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """``pairs`` (x, y) with ``near``: whether alignment confirms them. Many pairs may
    have the same y, so they are dealt out by x for the alignment, also where a
    broadcast would leave it to the few tasks that read the codes."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        near = [are_near(a.as_py(), b.as_py()) for a, b in zip(batch.column("a"), batch.column("b"))]
        return pa.RecordBatch.from_arrays([batch.column("x"), batch.column("y"),
                                           pa.array(near, pa.bool_())], names=["x", "y", "near"])
    both = (pairs.join(codes.select(F.col("doc_id").alias("y"), F.col("codes").alias("b")), "y")
            .join(codes.select(F.col("doc_id").alias("x"), F.col("codes").alias("a")).hint("merge"), "x"))
    return per_batch(both.select("x", "y", "a", "b"), work, "x long, y long, near boolean")


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written and read back."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def undecided(rows: DataFrame, least: int) -> DataFrame:
    """The rows whose key at least so many texts share, not all of one part."""
    mixed_keys = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("part").alias("low"),
                                          F.max("part").alias("high"))
                  .where((F.col("low") < F.col("high")) & (F.col("size") >= least)).select("key", "size"))
    return rows.drop("size").join(mixed_keys, "key")


def bag(codes: np.ndarray) -> np.ndarray:
    """How many of the words fall into each bin. Beyond 255 they don't count."""
    bins = (mixed(codes.astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
    return np.minimum(np.bincount(bins, minlength=BINS), 255).astype(np.uint8)


def outlines(texts: DataFrame) -> DataFrame:
    """Per text (x, part, codes) its number of words ``n``, all its ``steps`` (two words in a
    row) with their occurrence numbers and the bag."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = [np.frombuffer(c.as_py(), np.uint32).astype(np.uint64) for c in batch.column("codes")]
        steps = [numbered(Hashes(c).every(min(2, len(c)))).view(np.int64) for c in codes]
        return pa.RecordBatch.from_arrays(
            [batch.column("x"), batch.column("part"), pa.array([len(c) for c in codes], pa.int64()),
             pa.array(steps, pa.list_(pa.int64())), pa.array([bag(c).tobytes() for c in codes], pa.binary())],
            names=["x", "part", "n", "steps", "bag"])
    return per_batch(texts.select("x", "part", "codes"), work,
                     "x long, part long, n long, steps array<long>, bag binary")


def meetings(texts: DataFrame) -> DataFrame:
    """The rare steps (key) at which texts (x, part, n, steps) meet texts from other parts,
    with the number of texts there (size). All near texts from different parts meet.

    An edit breaks two steps at most, so near texts have all but two fifths of their steps
    in common. With all steps in one order they share one among the first two fifths and two
    more of each text's. The rarest steps come first: a common passage counts only in texts
    that it nearly fills. Texts that all came from the same step before have met there
    already, so they meet once at a passage, however long it is."""
    steps = texts.select("x", "part", "n", F.size("steps").alias("all"), F.explode("steps").alias("key"))
    shared = steps.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    text = Window.partitionBy("x")
    order = text.orderBy("texts", "key")
    first = 2 * F.floor(F.col("n") * (1 - SIMILARITY) + 1e-9) + 2
    rare = written(steps.join(shared, "key")
                   .select("x", "part", "key", F.lag("key").over(order).alias("before"),
                           (F.col("all") - F.count(F.lit(1)).over(text) + F.row_number().over(order)).alias("place"),
                           first.alias("first"))
                   .where("place <= first").select("x", "part", "key", "before"), "rare")
    met_before = ((F.count("before") == F.count(F.lit(1))) & (F.min("before") == F.max("before")))
    keys = (rare.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("part").alias("low"),
                                    F.max("part").alias("high"), F.coalesce(met_before, F.lit(False)).alias("again"))
            .where("low < high and not again").select("key", "size"))
    return rare.select("x", "key").join(keys, "key")


def alike(part: np.ndarray, n: np.ndarray, bags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs from different parts whose bags leave it open that they are near."""
    _, own, count = np.unique(part, return_inverse=True, return_counts=True)
    order = np.lexsort((own, count[own]))       # the largest part last: it needs no turn
    own, n, bags = own[order], n[order], bags[order]
    sums, most = bags.sum(1, dtype=np.int64), most_edits(n)
    coarse = bags.reshape(len(bags), -1, min(COARSE, bags.shape[1])).sum(1, dtype=np.uint16)

    def close(i: int, others: slice | np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Places among the others of those whose counts differ little enough from text ``i``'s."""
        either = np.maximum(counts[i], counts[others]).sum(1, dtype=np.int64)
        return np.flatnonzero(either - np.minimum(sums[i], sums[others]) <= np.maximum(most[i], most[others]))

    ends = np.append(np.flatnonzero(own[1:] != own[:-1]) + 1, len(own))
    a, b = [], []
    for start, end in zip(np.append(0, ends[:-2]), ends[:-1]):
        for i in range(start, end):
            hits = end + close(i, slice(end, None), coarse)
            hits = hits[close(i, hits, bags)]
            a.append(np.full(len(hits), i))
            b.append(hits)
    return order[np.concatenate(a)], order[np.concatenate(b)]


def with_common_words(texts: DataFrame) -> DataFrame:
    """For the texts (x, part, codes) all ``others`` from different parts, with greater x, that
    may be near. No near pair is missing: texts that meet at a rare step are compared by
    their bags, in blocks if they are many."""
    texts = written(outlines(texts), "outlines")
    met = meetings(texts)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("x"), blocks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    groups = (met.select("x", "key", F.explode(cells).alias("cell"))
              .join(texts.select("x", "part", "n", "bag"), "x")
              .groupBy("key", "cell").agg(F.collect_list(F.struct("x", "part", "n", "bag")).alias("texts")))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        xs, others = [], []
        for group in batch.column("texts"):
            x, part, n = (group.values.field(c).to_numpy() for c in ("x", "part", "n"))
            if (part == part[0]).all():
                continue
            bags = np.frombuffer(b"".join(group.values.field("bag").to_pylist()), np.uint8)
            a, b = alike(part, n, bags.reshape(-1, BINS))
            if len(a):
                low, high = np.minimum(x[a], x[b]), np.maximum(x[a], x[b])
                order = np.argsort(low)
                own, begin = np.unique(low[order], return_index=True)
                xs += own.tolist()
                others += np.split(high[order], begin[1:])
        return pa.RecordBatch.from_arrays([pa.array(xs, pa.int64()), pa.array(others, pa.list_(pa.int64()))],
                                          names=["x", "others"])
    return per_batch(groups.select("texts"), work, "x long, others array<long>").groupBy("x").agg(
        F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the group of near-duplicates that it belongs to.

    Texts link when at most a fifth of their words must change to make them
    equal (similarity 0.8 of the longer one); groups are what links connect.
    Texts with the same words are copies and are compared as one. ``docs``
    needs doc_id (not null) and text; other columns are ignored. Rows with the same
    doc_id are one document and come back as often. Texts that are NULL or without
    words stay alone. Returns doc_id, group_id (the
    group's smallest doc_id), group_size and kept (doc_id = group_id).

    All texts that share a sketch are compared with the one among them that
    shares its sketches with most texts: the original rather than one of its
    edited copies, which need not resemble each other. Those not connected with it
    are led by the next one in that order, as long as this links many. Where texts
    that share a sketch are still not all connected, every pair of them that has enough words
    in common is compared. So all near texts that share a sketch end in one group.

    Of texts that differ by the full fifth, over nine in ten pairs share a sketch
    (measured on 300 words with scattered edits); closer pairs practically always do."""
    sketched = written(sketch_table(docs), "sketches")
    copies = sketched.groupBy("body").agg(F.min("doc_id").alias("x"))
    singles = sketched.join(copies.select(F.col("x").alias("doc_id")), "doc_id", "left_semi")
    open_ = undecided(singles.select(F.col("doc_id").alias("x"), F.col("doc_id").alias("part"),
                                     F.explode(F.array_distinct("sketches")).alias("key")), 2)
    open_ = written(open_.select("x", "part", "key", F.lit(False).alias("led"),
                                 (-F.sum("size").over(Window.partitionBy("x"))).alias("rank")), "candidates")
    codes = written(word_codes(docs.join(open_.select(F.col("x").alias("doc_id")).distinct(), "doc_id",
                                         "left_semi")), "codes")

    links = None
    while True:
        leaders = (open_.where("not led").groupBy("key")
                   .agg(F.min(F.struct("rank", F.col("x").alias("y"), F.col("part").alias("joined"))).alias("leader"))
                   .select("key", "leader.y", "leader.joined"))
        met = open_.join(leaders, "key").where("part <> joined").select("x", "y").distinct()
        answers = written(confirmed(met, codes), "aligned")
        found = answers.where("near").select("x", "y")
        links = found if links is None else links.unionByName(found)
        asked, near = answers.agg(F.count(F.lit(1)), F.count_if("near")).first()
        if near * 20 <= asked:
            break
        parts = written(smallest_reachable(links), "parts")
        links = parts.select(F.col("id").alias("x"), F.col("component").alias("y"))
        now = open_.drop("part").join(parts.withColumnRenamed("id", "x"), "x", "left").select(
            "x", F.coalesce("component", "x").alias("part"), "key", "led", "rank")
        joined = leaders.join(parts.withColumnRenamed("id", "y"), "y", "left").select(
            "key", F.coalesce("component", "y").alias("joined"))
        led = F.col("led") | F.coalesce(F.col("part") == F.col("joined"), F.lit(False))
        open_ = written(undecided(now, 3).join(joined, "key", "left")
                        .select("x", "part", "key", led.alias("led"), "rank"), "candidates")
    # Where only two texts share a sketch, they have been compared.
    left = (undecided(open_, 3).select("x", "part").distinct().join(codes.withColumnRenamed("doc_id", "x"), "x")
            .groupBy("x", "part").agg(F.min("codes").alias("codes")))
    pairs = written(with_common_words(left).select("x", F.explode("others").alias("y")), "pairs")
    groups = smallest_reachable(links.unionByName(confirmed(pairs, codes).where("near").select("x", "y")))
    members = (sketched.select("doc_id", "body").join(copies, "body")
               .join(groups.withColumnRenamed("id", "x"), "x", "left")
               .groupBy("doc_id").agg(F.min(F.coalesce("component", "x")).alias("group_id")))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    grouped = members.join(sizes, "group_id")
    return (docs.select("doc_id").join(grouped, "doc_id", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"))
            .withColumn("kept", F.col("doc_id") == F.col("group_id")))
