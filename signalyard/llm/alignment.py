"""Alignment of the tokens that two vocabularies make of the same texts.

Where tokens of both vocabularies end at the same byte, the text is cut into
groups. What is known about a byte range of a text is a fragment: an open prefix
that belongs to a group of the range before, closed groups, and an open suffix.
Fragments of neighbouring ranges join to a fragment, in any grouping, so very
long texts are tokenised range by range in many tasks and joined as a tree.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrays import per_batch
from signalyard.session import scratch_path

RANGE = 1 << 18     # bytes of a text in one fragment
REACH = 1 << 12     # bytes around the end of a range to look for a word's end
FAN = 8             # fragments joined at a time
TEXTS = 200         # texts tokenised at a time
TOGETHER = 64       # words in one call of a library; its agenda slows down as it grows
KEPT_WORDS = 120_000

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A single space between two other characters: no token of either vocabulary
# has it anywhere but at its start, so both tokenise what follows on its own.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
WORD_START_BYTE = re.compile(rb"(?<=[!-~]) (?=[!-~])")


class Fragment(NamedTuple):
    """Groups of one byte range. Without a common end (``cut``) all tokens are
    in the suffix. ``closed`` has ``a1,a2|b1;`` for each group, ``links`` the two
    tokens that end it as one 64-bit number."""
    cut: bool
    head_a: list[int]
    head_b: list[int]
    closed: str
    links: bytes
    tail_a: list[int]
    tail_b: list[int]


START = Fragment(True, [], [], "", b"", [], [])


def link_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.int64) << 32) | b.astype(np.int64)


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    open_a, open_b = left.tail_a + right.head_a, left.tail_b + right.head_b
    if not right.cut:
        return left._replace(tail_a=left.tail_a + right.tail_a, tail_b=left.tail_b + right.tail_b)
    if not left.cut:
        return right._replace(head_a=open_a, head_b=open_b)
    closed, links = "", b""
    if open_a:
        closed = f"{','.join(map(str, open_a))}|{','.join(map(str, open_b))};"
        links = link_of(np.array(open_a[-1:]), np.array(open_b[-1:])).tobytes()
    return Fragment(True, left.head_a, left.head_b, left.closed + closed + right.closed,
                    left.links + links + right.links, right.tail_a, right.tail_b)


def shown_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies:
    printable ones for themselves, the others in order from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def words_of(text: str) -> list[str]:
    """A text in words that both vocabularies tokenise on their own, each with the
    space before it."""
    first, *others = WORD_START.split(text)
    return [first] + [" " + w for w in others]


class TokenPair:
    """Both vocabularies, and the alignment of words met before."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        entries, shown = json.loads(byte_file), shown_bytes()
        special = {t["content"] for t in entries["added_tokens"]}
        ranks = {bytes(map(shown.__getitem__, t)): i
                 for t, i in entries["model"]["vocab"].items() if t not in special}
        self.byte_level = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks,
                                            special_tokens={})
        self.pieces = lib = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(lib.id_to_piece(i)[3:5], 16)]) if lib.is_byte(i)
                        else lib.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(lib.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in own])
                                      for own in (self.bytes_a, self.bytes_b))
        # Each id as written inside and at the end of its side of a group.
        self.names_a, self.names_b = (
            np.array([f"{i}{mark}" for i in range(len(own)) for mark in marks], object)
            for own, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;")))
        self.words: dict[str, tuple[str, bytes, int]] = {}

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and end offsets of both vocabularies' tokens of consecutive words; None
        where they don't spell the words."""
        texts = ["".join(words[i:i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
        a = list(chain.from_iterable(map(self.byte_level.encode_ordinary, texts)))
        b = list(chain.from_iterable(self.pieces.encode([t[1:] for t in texts], num_threads=1)))
        raw = "".join(texts).encode()
        if (b"".join(map(self.bytes_a.__getitem__, a)) != raw
                or b"".join(map(self.bytes_b.__getitem__, b)) != raw):
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        return a, np.cumsum(self.sizes_a[a]), b, np.cumsum(self.sizes_b[b])

    def written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray,
                last_b: np.ndarray) -> np.ndarray:
        """The written ids of whole groups in order, given which tokens end one."""
        bounds_a, bounds_b = (np.append(0, np.flatnonzero(x) + 1) for x in (last_a, last_b))
        out = np.empty(len(a) + len(b), object)
        out[np.arange(len(a)) + bounds_b[np.cumsum(last_a) - last_a]] = self.names_a[2 * a + last_a]
        out[np.arange(len(b)) + bounds_a[np.cumsum(last_b) - last_b + 1]] = self.names_b[2 * b + last_b]
        return out

    def fragment(self, text: str, start: int, end: int) -> Fragment | None:
        """What the tokens that end after byte ``start`` and up to ``end`` tell."""
        found = self.tokens(words_of(text))
        if found is None:
            return None
        a, ends_a, b, ends_b = found
        (a, ends_a), (b, ends_b) = ((ids[own], ends[own]) for ids, ends in ((a, ends_a), (b, ends_b))
                                    for own in [(ends > start) & (ends <= end)])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        if not len(common):
            return Fragment(False, [], [], "", b"", a.tolist(), b.tolist())
        (head_a, mid_a, tail_a), (head_b, mid_b, tail_b) = (
            np.split(np.arange(len(ends)), np.searchsorted(ends, common[[0, -1]]) + 1)
            for ends in (ends_a, ends_b))
        last_a, last_b = np.isin(ends_a[mid_a], common), np.isin(ends_b[mid_b], common)
        return Fragment(True, a[head_a].tolist(), b[head_b].tolist(),
                        "".join(self.written(a[mid_a], b[mid_b], last_a, last_b)),
                        link_of(a[mid_a][last_a], b[mid_b][last_b]).tobytes(),
                        a[tail_a].tolist(), b[tail_b].tolist())

    def learn(self, words: list[str]) -> None:
        """Keep the groups, links and token counts of new words. Words that the
        tokens don't spell are kept as None."""
        found = self.tokens(words)
        if found is None:
            if len(words) == 1:
                self.words[words[0]] = None
            else:
                self.learn(words[:len(words) // 2])
                self.learn(words[len(words) // 2:])
            return
        a, ends_a, b, ends_b = found
        ends = np.cumsum([len(w.encode()) for w in words])
        marks = np.zeros(ends[-1] + 1, np.int8)
        marks[ends_a] = 1
        marks[ends_b] += 1
        last_a, last_b = marks[ends_a] == 2, marks[ends_b] == 2
        written = self.written(a, b, last_a, last_b)
        links = link_of(a[last_a], b[last_b]).tobytes()
        upto_a, upto_b = (np.searchsorted(e, ends, "right") for e in (ends_a, ends_b))
        groups = 8 * np.cumsum(last_a)[upto_a - 1]
        counts = (np.diff(upto_a, prepend=0) << 32) + np.diff(upto_b, prepend=0)
        text_at, link_at = 0, 0
        for word, text_end, link_end, count in zip(words, (upto_a + upto_b).tolist(),
                                                   groups.tolist(), counts.tolist()):
            self.words[word] = "".join(written[text_at:text_end]), links[link_at:link_end], count
            text_at, link_at = text_end, link_end

    def align(self, texts: list[str]) -> Iterator[tuple[str, bytes, int, int] | None]:
        """Groups, links and the two token counts of each text; None where its
        tokens don't spell it."""
        split = [words_of(" " + text) if text else [] for text in texts]
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        fresh = set().union(*split).difference(self.words)
        if fresh:
            self.learn(list(fresh))
        for words in split:
            known = list(map(self.words.__getitem__, words))
            if not known or None in known:
                yield None
                continue
            closed, links, counts = zip(*known)
            total = sum(counts)
            yield "".join(closed), b"".join(links), total >> 32, total & 0xFFFFFFFF


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """A text in ranges of about ``size`` bytes. Each comes with the whole words at
    both ends, and with where the range starts and ends in that. A range that would
    end in a very long word takes it whole."""
    raw = (" " + text).encode()
    start = context = 0
    while start < len(raw):
        end = min(start + size, len(raw))
        after = WORD_START_BYTE.search(raw, end)
        stop = after.start() if after else len(raw)
        before = [m.start() for m in WORD_START_BYTE.finditer(raw, max(end - REACH, start + 1), end)]
        if stop - end > REACH or not before:
            end = stop
        yield raw[context:stop].decode(), start - context, end - context
        start, context = end, end if end == stop else before[-1]


ROW = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("part", pa.int64()), ("parts", pa.int64()),
    ("copies", pa.int64()), ("spelt", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("cut", pa.bool_()), ("head_a", pa.list_(pa.int64())), ("head_b", pa.list_(pa.int64())),
    ("closed", pa.string()), ("links", pa.binary()), ("tail_a", pa.list_(pa.int64())),
    ("tail_b", pa.list_(pa.int64()))])
ROW_SQL = ("doc_id long, text_key long, part long, parts long, copies long, spelt boolean, n_a long, "
           "n_b long, cut boolean, head_a array<long>, head_b array<long>, closed string, "
           "links binary, tail_a array<long>, tail_b array<long>")


def rows_of(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * len(ROW), ROW)], schema=ROW)


def joined_parts(group: pa.Table) -> pa.Table:
    """Neighbouring fragments of one text as one. Repeated rows have each part
    several times."""
    rows = sorted((tuple(r.values()) for r in group.to_pylist()), key=lambda r: r[2])
    parts = {r[2]: r for r in rows}
    doc_id, key, first, number, copies, *_ = rows[0]
    joined = None
    for r in parts.values():
        joined = Fragment(*r[8:]) if joined is None else join(joined, Fragment(*r[8:]))
    return pa.Table.from_batches([rows_of([(
        doc_id, key, first // FAN, -(-number // FAN), copies * len(rows) // len(parts),
        all(r[5] for r in parts.values()), sum(r[6] for r in parts.values()),
        sum(r[7] for r in parts.values()), *joined)])])


def aligned_texts(docs: DataFrame, byte_file: bytes, piece_file: bytes, size: int) -> DataFrame:
    """Written rows of doc_id, spelt, n_a, n_b, closed and links, one per document."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(byte_file, piece_file)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                own = batch.slice(at, TEXTS)
                found = pair.align(own.column("text").to_pylist())
                yield rows_of([
                    (doc_id, 0, 0, 1, 1, f is not None, *(f[2:] if f else (0, 0)), True, [], [],
                     *(f[:2] if f else ("", b"")), [], [])
                    for doc_id, f in zip(own.column("doc_id").to_pylist(), found)])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "part", "parts", "text", "start", "end"]
        for batch in batches:
            for doc_id, key, text in zip(*(batch.column(c) for c in ("doc_id", "text_key", "text"))):
                ranges = list(byte_ranges(text.as_py(), size))
                for part, own in enumerate(ranges):
                    row = doc_id.as_py(), key.as_py(), part, len(ranges), *own
                    yield pa.RecordBatch.from_pylist([dict(zip(names, row))])

    def ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(byte_file, piece_file)
        for batch in batches:
            for r in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                found = pair.fragment(r["text"], r["start"], r["end"])
                own = found or START
                if r["part"] == 0:  # a text starts with a group
                    own = join(START, own)
                # Each link ends a group; the tokens are counted as they are written.
                n_a, n_b = (len(head) + len(tail) for head, tail in
                            ((own.head_a, own.tail_a), (own.head_b, own.tail_b)))
                for group in own.closed.split(";")[:-1]:
                    left, right = group.split("|")
                    n_a, n_b = n_a + left.count(",") + 1, n_b + right.count(",") + 1
                yield rows_of([(r["doc_id"], r["text_key"], r["part"], r["parts"], 1,
                                found is not None, n_a, n_b, *own)])

    long = F.octet_length("text") > size
    cuts = docs.where(long).withColumn("text_key", F.xxhash64("text")).mapInArrow(
        cut, "doc_id long, text_key long, part long, parts long, text string, start long, end long")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fragments = docs.where(~long).mapInArrow(whole, ROW_SQL).unionByName(
        cuts.repartition(tasks, "doc_id", "part").mapInArrow(ranges, ROW_SQL))
    done = None
    while True:
        path = scratch_path(spark, "aligned")
        # Small row groups, because a task holds one of them.
        fragments.write.options(**{"compression": "zstd", "parquet.block.size": 16 << 20}).parquet(path)
        fragments = spark.read.schema(ROW_SQL).parquet(path)
        ready = fragments.where("parts = 1")
        done = ready if done is None else done.unionByName(ready)
        fragments = fragments.where("parts > 1")
        if fragments.isEmpty():
            break
        fragments = (fragments.groupBy("doc_id", "text_key", F.expr(f"part div {FAN}"))
                     .applyInArrow(joined_parts, ROW_SQL))

    spelt = lambda column, nothing: F.when(F.col("spelt"), F.col(column)).otherwise(F.lit(nothing)).alias(column)
    return done.select(
        "doc_id", spelt("n_a", 0), spelt("n_b", 0), spelt("closed", "").alias("groups"),
        spelt("links", b""), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("doc_id", "n_a", "n_b", F.regexp_replace("groups", ";$", "").alias("groups"), "links")


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All different links in order, how often each occurs, and whether no link of
    the same second token occurs more often.

    Of two tokens that end together the shorter one ends the longer one. So there
    are at most as many different links as the two vocabularies have bytes,
    whatever the number of texts, and they fit on one machine."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        links = np.frombuffer(b"".join(batch.column("links").to_pylist()), np.int64)
        found, counts = np.unique(links, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["link", "n"])
    rows = (per_batch(aligned.select("links"), work, "link long, n long")
            .groupBy("link").agg(F.sum("n").alias("n")).toArrow())
    links, counts = (rows.column(c).to_numpy() for c in ("link", "n"))
    order = np.argsort(links)
    links, counts = links[order], counts[order]
    second = links & 0xFFFFFFFF
    most = np.zeros(int(second.max()) + 1 if len(second) else 0, np.int64)
    np.maximum.at(most, second, counts)
    return links, counts, counts == most[second]


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str,
                     size: int = RANGE) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a SentencePiece one (B).

    ``docs`` needs doc_id (not null) and text; other columns are ignored and
    repeated rows come back as often. Both vocabularies encode the text with a
    space before it and without special tokens. Returns per row doc_id, n_a and n_b
    (tokens), ``groups`` (``a1,a2|b1;a3|b2,b3``: ids between common ends, in
    order), n_groups, n_links (tokens of A and B that end together), n_best (links
    that are their B token's most frequent one in all texts, ties included) and
    count_sum (how often the links occur in all texts, summed). Texts that are
    NULL, empty or not spelt by their tokens have none: zeros and an empty string.
    ``size`` is the bytes of text that one task tokenises at a time."""
    aligned = aligned_texts(docs, Path(byte_file).read_bytes(), Path(piece_file).read_bytes(), size)
    links, counts, best = link_counts(aligned)

    @F.arrow_udf("n_best long, count_sum long")
    def rated(column: pa.Array) -> pa.Array:
        own = column.to_pylist()
        place = np.searchsorted(links, np.frombuffer(b"".join(own), np.int64))
        ends = np.append(0, np.cumsum([len(x) // 8 for x in own], dtype=np.int64))
        sums = [np.diff(np.append(0, np.cumsum(x[place]))[ends]) for x in (best.astype(np.int64), counts)]
        return pa.StructArray.from_arrays([pa.array(x) for x in sums], names=["n_best", "count_sum"])

    n_links = (F.octet_length("links") / 8).cast("long")
    return aligned.withColumn("rated", rated("links")).select(
        "doc_id", "n_a", "n_b", "groups", n_links.alias("n_groups"), n_links.alias("n_links"), "rated.*")
