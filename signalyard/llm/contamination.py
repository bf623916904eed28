"""Finds test phrases in training texts through an FM-index of each shard.

A shard is what one task reads at a time. Its index is the last column of the
shard's sorted suffixes, kept as a wavelet matrix, with some of the suffixes'
positions. Phrases are searched from their last word backwards, all at once; every
word narrows the range of suffixes that start with what was read. From the rows of a
range the index is followed back to the next known position, which tells where the
phrase occurs. Overlapping occurrences are merged to the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrays import BYTE_CODES, Hashes
from signalyard.session import scratch_path

WINDOW = 10         # words of a phrase
BLOCK = 16 << 20    # bytes of test texts searched at a time
SHARD = 1 << 20     # words in an index
TEXTS = 1000        # texts split into words at a time
EVERY = 8           # distance of known positions
SPANS = "array<struct<start: long, end: long>>"

# Bytes that belong to words, in lower case; all others separate words.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [
    *range(48, 58), *range(97, 123), *range(128, 256)]
LETTERS[65:91] = range(97, 123)


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of all texts, and the number of words before each text.
    Hashes are taken of a few megabytes at a time."""
    raws = [(t or "").encode() for t in texts]
    letters = LETTERS[np.frombuffer(b"\n".join(raws) + b"\n", np.uint8)]
    turn = np.flatnonzero(np.diff(letters > 0, prepend=False))
    start, end = turn[::2], turn[1::2]
    hashes, at = [np.zeros(0, np.uint64)], 0
    while at < len(start):
        upto = max(at + 1, int(np.searchsorted(end, start[at] + (4 << 20))))
        first = start[at]
        piece = Hashes(BYTE_CODES[letters[first:end[upto - 1]]])
        hashes.append(piece.of(start[at:upto] - first, end[at:upto] - first))
        at = upto
    sizes = np.array([len(r) + 1 for r in raws], np.int64)
    return np.concatenate(hashes), np.searchsorted(start, np.append(0, np.cumsum(sizes)))


class Phrases(NamedTuple):
    """The different phrases of a block of test texts. Words are numbered from 1 in
    the order of ``vocabulary``, their hashes. Phrase i has ``sizes[i]`` words from
    ``starts[i]`` on and occurs in the items ``owners[bounds[i]:bounds[i + 1]]``."""
    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray
    items: list[str | None]


def phrases_of(items: list[str | None], texts: list[str | None]) -> Phrases:
    """Every WINDOW consecutive words of an item; a shorter item is one phrase."""
    hashes, first = words_of(texts)
    vocabulary, words = np.unique(hashes, return_inverse=True)
    length = np.diff(first)
    count = np.where(length > 0, np.maximum(length - WINDOW, 0) + 1, 0)
    owners = np.repeat(np.arange(len(items)), count)
    starts = np.arange(len(owners)) + np.repeat(first[:-1] - np.cumsum(count) + count, count)
    sizes = np.minimum(length, WINDOW)[owners]
    _, one, which = np.unique(Hashes(hashes).of(starts, starts + sizes), return_index=True,
                              return_inverse=True)
    order = np.argsort(which, kind="stable")
    bounds = np.append(0, np.cumsum(np.bincount(which, minlength=len(one))))
    return Phrases(vocabulary, words + 1, starts[one], sizes[one], owners[order], bounds, items)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``text`` start, in order. Zeros differ from each other and
    come first, by position; the text ends with one.

    Suffixes that agree so far are ordered by what follows, twice as far each time."""
    bits = np.uint64(len(text).bit_length())
    mask = np.uint64((1 << int(bits)) - 1)
    place = np.arange(len(text), dtype=np.uint64)
    zeros = np.cumsum(text == 0).astype(np.uint64)
    rank = np.where(text == 0, zeros - np.uint64(1), text.astype(np.uint64) + zeros[-1])
    wide = np.uint64(max(int(rank.max()), len(text)).bit_length())
    order, group, open_, step = place.copy(), np.zeros(len(text), np.uint64), place, 0
    while len(open_):
        following = rank[open_ + np.uint64(step)] if step else rank
        keys = np.sort((((group[open_] << wide) | following) << bits) | open_)
        at, index = keys & mask, np.arange(len(keys), dtype=np.uint64)
        own = keys >> (wide + bits)
        new = np.append(True, own[1:] != own[:-1])
        differs = np.append(True, keys[1:] >> bits != keys[:-1] >> bits)
        row = own + index - np.maximum.accumulate(np.where(new, index, 0))
        order[row] = at
        group[at] = np.maximum.accumulate(np.where(differs, row, 0))
        alone = differs & np.append(differs[1:], True)
        open_ = np.sort(at[~alone])
        rank, step = group.copy(), 2 * step or 1
    return order.astype(np.int64)


class Bits:
    """A row of bits that tells how many ones come before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 + -len(bits) % 64, bool))
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.cumsum(np.append(0, np.bitwise_count(self.words[:-1])), dtype=np.int64)

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


class Index:
    """The FM-index of numbered words, with zeros between stretches and at both ends."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        last = text[order - 1]
        self.size = len(text)
        known = (order % EVERY == 0) | (last == 0)
        self.known, self.positions = Bits(known), order[known].astype(np.int32)
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((Bits(ones), len(ones) - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        every = np.arange(int(text.max()) + 1)
        smaller = np.cumsum(np.bincount(text)) - np.bincount(text)
        self.shift = smaller - self.descend(every, np.zeros(len(every), np.int64))

    def descend(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        for i, (bits, zeros) in enumerate(self.levels):
            ones = bits.ones(row)
            one = word >> (len(self.levels) - 1 - i) & 1
            row = np.where(one, zeros + ones, row - ones)
        return row

    def back(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The first row from which on suffixes start with ``word`` and then what
        ``row`` starts with."""
        return self.descend(word, row) + self.shift[word]

    def word_before(self, row: np.ndarray) -> np.ndarray:
        word = np.zeros(len(row), np.int64)
        for bits, zeros in self.levels:
            one, ones = bits.get(row), bits.ones(row)
            word = 2 * word + one
            row = np.where(one, zeros + ones, row - ones)
        return word

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the phrases: its phrase and its position."""
        which = np.flatnonzero(phrases.sizes > 0)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        found = []
        for read in range(WINDOW + 1):
            whole = phrases.sizes[which] == read
            found.append((which[whole], low[whole], high[whole]))
            which, low, high = which[~whole], low[~whole], high[~whole]
            if not len(which):
                break
            word = phrases.words[phrases.starts[which] + phrases.sizes[which] - 1 - read]
            here = word < len(self.shift)
            which, word = which[here], word[here]
            low, high = self.back(word, low[here]), self.back(word, high[here])
            some = low < high
            which, low, high = which[some], low[some], high[some]
        which, low, high = (np.concatenate(c) for c in zip(*found))
        times = high - low
        rows = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        return np.repeat(which, times), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        places = np.zeros(len(rows), np.int64)
        left, steps = np.arange(len(rows)), 0
        while len(left):
            known = self.known.get(rows) == 1
            places[left[known]] = self.positions[self.known.ones(rows[known])] + steps
            left, rows, steps = left[~known], rows[~known], steps + 1
            rows = self.back(self.word_before(rows), rows)
        return places


def occurrences(words: np.ndarray, first: np.ndarray,
                phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases and where they start, for the words of several texts; text i starts at
    ``first[i]``.

    The indexes leave out words that no phrase has, and stretches between them that
    are shorter than every phrase."""
    if not len(phrases.sizes):
        return
    number = np.searchsorted(phrases.vocabulary, words)
    number[number == len(phrases.vocabulary)] = 0
    number = np.where(phrases.vocabulary[number] == words, number + 1, 0)
    new = np.zeros(len(words) + 1, bool)
    new[first] = True
    known = np.concatenate([[False], number > 0, [False]])
    start = np.flatnonzero(known[1:-1] & (new[:-1] | ~known[:-2]))
    end = np.flatnonzero(known[1:-1] & (new[1:] | ~known[2:])) + 1
    fits = end - start >= phrases.sizes.min()
    stretches = [(s, min(s + SHARD, e)) for a, e in zip(start[fits].tolist(), end[fits].tolist())
                 for s in range(a, max(a + 1, e - WINDOW + 1), SHARD - WINDOW + 1)]
    while stretches:
        sizes = np.cumsum([e - s + 1 for s, e in stretches[:SHARD]])
        take = max(1, int(np.searchsorted(sizes, SHARD)))
        own, stretches = stretches[:take], stretches[take:]
        # A zero before each stretch, and one at the end.
        origin = np.concatenate([np.arange(s - 1, e) for s, e in own] + [[-1]])
        text = number[origin]
        text[np.append(0, sizes[:take])] = 0
        which, place = Index(text).search(phrases)
        yield which, origin[place]


def search_texts(texts: list[str | None], spans: list[list[dict]], items: list[list[str]],
                 phrases: Phrases) -> list[tuple[int, list[dict], list[str]]]:
    """Number of words, spans and items of each text, with those found before."""
    split = [words_of(texts[i:i + TEXTS]) for i in range(0, len(texts), TEXTS)]
    sizes = np.concatenate([np.diff(first) for _, first in split])
    first = np.append(0, np.cumsum(sizes))
    words = np.concatenate([w for w, _ in split])
    del split
    change = np.zeros(len(words) + 1, np.int64)
    found: dict[int, set[int]] = {}
    for which, place in occurrences(words, first, phrases):
        change += np.bincount(place, minlength=len(change))
        change -= np.bincount(place + phrases.sizes[which], minlength=len(change))
        text = np.searchsorted(first, place, "right") - 1
        for pair in np.unique(text * len(phrases.sizes) + which).tolist():
            own, phrase = divmod(pair, len(phrases.sizes))
            found.setdefault(own, set()).add(phrase)
    for i, before in enumerate(spans):
        for span in before:
            change[first[i] + span["start"]] += 1
            change[first[i] + span["end"]] -= 1
    hit = np.cumsum(change)[:-1] > 0
    new = np.zeros(len(words) + 1, bool)
    new[first] = True
    start = np.flatnonzero(hit & (new[:-1] | ~np.append(False, hit[:-1])))
    end = np.flatnonzero(hit & (new[1:] | ~np.append(hit[1:], False))) + 1
    merged: list[list[dict]] = [[] for _ in texts]
    for text, s, e in zip((np.searchsorted(first, start, "right") - 1).tolist(), start.tolist(),
                          end.tolist()):
        merged[text].append({"start": s - int(first[text]), "end": e - int(first[text])})
    out = []
    for i, size in enumerate(sizes.tolist()):
        own = set(items[i])
        for phrase in found.get(i, ()):
            own.update(phrases.items[j] for j in
                       phrases.owners[phrases.bounds[phrase]:phrases.bounds[phrase + 1]].tolist())
        out.append((size, merged[i], sorted(own - {None})))
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, block: int = BLOCK) -> DataFrame:
    """Where documents repeat test phrases.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Words are runs of letters, digits and non-ASCII characters, whatever the
    case of A to Z. Every 10 consecutive words of an item are a phrase; an item of fewer
    words is one phrase, one without words none. Returns per row of ``docs``, repeated
    ones included, doc_id, ``n_words``, ``spans`` (stretches of words inside any
    occurrence, as half-open ranges of word numbers from 0) and ``items`` (ids of the
    items whose phrases occur, as sorted strings; an item without an id has none). A
    missing text has no words.

    Test texts are searched in blocks of at most ``block`` bytes (or one longer text),
    so a task holds one block and one shard, however many there are of either."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 2 * total // block + 1
    number = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    docs = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                       F.from_json(F.lit("[]"), SPANS).alias("spans"),
                       F.from_json(F.lit("[]"), "array<string>").alias("items"))
    for turn in range(blocks):
        rows = items.where(number == turn).toArrow()
        phrases = phrases_of(*(rows.column(c).to_pylist() for c in ("item", "text")))

        def work(batches: Iterable[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            for batch in batches:
                if batch.num_rows:
                    sizes, spans, items = zip(*search_texts(*(
                        batch.column(c).to_pylist() for c in ("text", "spans", "items")), phrases))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id"), batch.column("text"), pa.array(sizes, pa.int64()),
                         pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))],
                        names=batch.schema.names)
        kept = docs.schema
        docs = docs.mapInArrow(work, kept)
        if turn < blocks - 1:
            path = scratch_path(spark, "searched")
            docs.write.parquet(path)
            docs = spark.read.schema(kept).parquet(path)
    return docs.drop("text")
