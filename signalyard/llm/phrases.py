"""Remove passages of words that occur more than once, located by automata.

Recurring passages are confirmed first, then compiled into Aho-Corasick
automata of a bounded size, and the corpus is streamed through them to find
every occurrence. Stretches of text that several documents hold are streamed
once, and what is found in them holds for all of these documents.
"""

from __future__ import annotations

from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalyard.llm.arrays import per_batch, raw_bytes, word_bounds, word_symbols
from signalyard.llm.stretches import Stretch, Windows, covered_mask, repeated_windows, with_id
from signalyard.llm.suffixes import true_spans

SHARD_CHARS = 1_000_000


def stretch_words(number: int, s: Stretch) -> list[str]:
    """The words of a stretch. What its group shares stands as one word, which
    holds a tab and so differs from any word of a text."""
    return [*s.left.decode().split(" ")[1:], f"\t{number}", *s.right.decode().split(" ")[1:]]


def confirmed_passages(group: list[Stretch], words: list[list[str]]) -> set[str]:
    """Longest runs of windows that occur more than once in the group.

    Passages start and end with a space, so they match whole words only."""
    def windows(s: Stretch, own: list[str]) -> list[str]:
        size = len(own) - s.windows + 1
        return [" ".join(own[i:i + size]) for i in range(s.windows)]

    counts: Counter[str] = Counter()
    for s, own in zip(group, words):
        for window in windows(s, own):
            counts[window] += s.copies
    passages = set()
    for s, own in zip(group, words):
        often = np.array([counts[window] > 1 for window in windows(s, own)])
        size = len(own) - s.windows + 1
        for low, high in true_spans(often):
            passages.add(f" {' '.join(own[low:high - 1 + size])} ")
    return passages


def resolve_by_automata(groups: list[list[Stretch]]) -> list[list[tuple[int, int]]]:
    """Confirm the passages of each group, compile them in shards and stream
    the groups' stretches through the shard that has their passages."""
    answers: list[list[tuple[int, int]]] = []
    shard: list[tuple[list[Stretch], list[list[str]]]] = []
    automaton, size = ahocorasick.Automaton(), 0

    def stream() -> None:
        if len(automaton):
            automaton.make_automaton()
        for group, words in shard:
            for s, own in zip(group, words):
                hits = np.zeros(s.windows, bool)
                if len(automaton):
                    text = f" {' '.join(own)} "
                    gaps = {at: i for i, at in enumerate(
                        np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
                        .tolist())}
                    width = len(own) - s.windows + 1
                    for last, length in automaton.iter(text):
                        end = gaps[last]
                        hits[end - length:end - width + 1] = True
                answers.append(true_spans(hits))

    for number, group in enumerate(groups):
        words = [stretch_words(number, s) for s in group]
        shard.append((group, words))
        for passage in confirmed_passages(group, words):
            automaton.add_word(passage, passage.count(" ") - 1)
            size += len(passage)
        if size >= SHARD_CHARS:
            stream()
            shard, size = [], 0
            automaton = ahocorasick.Automaton()
    stream()
    return answers


def cut_words(text: str, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    """Words from ``start`` to ``end``, each after one space."""
    raw = text.encode()
    first, last = (b.tolist() for b in word_bounds(raw_bytes(text)))
    return [b"".join(b" " + raw[first[i]:last[i]] for i in range(a, b))
            for a, b in zip(start.tolist(), end.tolist())]


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Cut every word that lies in a sequence of ``length`` words which also
    starts somewhere else in the corpus, the same document included.

    ``docs`` needs doc_id (unique, not null) and text; other columns are
    ignored. Words are separated by white space (space, tab to carriage
    return) and compared unchanged. Returns doc_id, ``kept`` (the remaining
    words joined by one space), n_words and n_removed. A NULL text has no
    words. Sequences are judged on the input, so all copies go."""
    windows = Windows(length, max(1, length // 2), max(1, length // 2), word_symbols, cut_words)
    spans = repeated_windows(docs, windows, resolve_by_automata, resolve_copies=True)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, own in zip(batch.column("text"), batch.column("spans")):
            raw = (text.as_py() or "").encode()
            start, end = word_bounds(np.frombuffer(raw, np.uint8))
            keep = ~covered_mask(own.as_py(), len(start))
            kept = b" ".join([raw[a:b] for a, b in zip(start[keep].tolist(), end[keep].tolist())])
            rows.append((kept.decode(), len(start), int((~keep).sum())))
        kept, *counts = list(zip(*rows)) or [[]] * 3
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.string()),
             *[pa.array(c, pa.int64()) for c in counts]],
            names=["doc_id", "kept", "n_words", "n_removed"])

    return per_batch(with_id(docs).join(spans, "doc_id", "left"), work,
                     "doc_id long, kept string, n_words long, n_removed long")
