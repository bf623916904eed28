"""Remove byte strings that occur more than once, found by suffix order.

Suffixes are sorted in linear time by grouping: suffixes that begin with the
same Lyndon word form a group, groups are completed from the greatest to the
smallest, and the order inside the groups follows from suffixes that are
already placed. No names are given to substrings and nothing recurses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalyard.llm.arrays import byte_symbols, per_batch
from signalyard.llm.stretches import Stretch, Windows, covered_mask, repeated_windows, with_id

CORE, END = 256, -1


def suffix_order(text: list[int]) -> list[int]:
    """The start positions of all suffixes in ascending order.

    First phase: take the greatest open group. For each of its suffixes the
    nearest open suffix to the left is the previous smaller one; its Lyndon
    word grows by the group's word, so it moves to a new group just above its
    old one, once for each time it is met. Second phase: each placed suffix
    places the suffixes whose next smaller suffix it is."""
    n = len(text)
    values = sorted(set(text))
    numbers = {v: g for g, v in enumerate(values)}
    group = [numbers[v] for v in text]
    members: list[list[int]] = [[] for _ in values]
    for i, g in enumerate(group):
        members[g].append(i)
    below = list(range(-1, len(values) - 1))
    above = [*range(1, len(values)), -1]
    left = list(range(-1, n - 1))
    closed = bytearray(n + 1)
    smaller = [-1] * n
    complete = []
    g = len(values) - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        if own:
            complete.append(own)
            for i in own:
                closed[i] = 1
            met: dict[int, int] = {}
            for i in own:
                j = left[i]
                while closed[j]:
                    j = left[j]
                left[i] = smaller[i] = j
                if j >= 0:
                    met[j] = met.get(j, 0) + 1
            grown = list(met)
            while grown:
                fresh: dict[int, int] = {}
                for j in grown:
                    old = group[j]
                    new = fresh.get(old)
                    if new is None:
                        new = fresh[old] = len(members)
                        members.append([])
                        up = above[old]
                        above.append(up)
                        below.append(old)
                        above[old] = new
                        if up >= 0:
                            below[up] = new
                    group[j] = new
                    members[new].append(j)
                grown = [j for j in grown if met[j] > 1]
                for j in grown:
                    met[j] -= 1
        g = below[g]

    free, at = [0] * len(members), 0
    for own in reversed(complete):
        free[group[own[0]]] = at
        at += len(own)
    order, placed = [-1] * n, bytearray(n + 1)
    for at in range(-1, n):
        i = (order[at] if at >= 0 else n) - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            placed[i] = 1
            i = smaller[i]
    return order


def repeated_in_group(group: list[Stretch]) -> list[list[tuple[int, int]]]:
    """Windows of each stretch that another stretch (or a copy) also holds.

    The symbols that all stretches share stand as one symbol between their
    left and right parts. Equal windows are neighbours in suffix order."""
    text: list[int] = []
    place: list[tuple[int, int]] = []
    for number, s in enumerate(group):
        text += [*s.left, CORE, *s.right, END]
        place += [(number, i) for i in range(len(s.left) + 1)]
        place += [(-1, 0)] * (len(s.right) + 1)
    hits = [np.full(s.windows, s.copies > 1) for s in group]
    before = None
    for spot in suffix_order(text):
        number, at = place[spot]
        s = group[number]
        if number < 0 or at >= s.windows:
            continue
        # A window that starts ``at`` symbols in ends as many symbols after
        # the end of the stretch's first window.
        reach = len(s.right) - (s.windows - 1 - at)
        window = s.left[at:], s.right[:reach]
        if before is not None and before[0] == window:
            hits[number][at] = hits[before[1]][before[2]] = True
        before = window, number, at
    return [true_spans(h) for h in hits]


def true_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    """The (start, end) ranges where the mask is true."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return list(zip(edge[::2].tolist(), edge[1::2].tolist()))


def resolve_by_suffix_order(groups: list[list[Stretch]]) -> list[list[tuple[int, int]]]:
    return [spans for group in groups for spans in repeated_in_group(group)]


def cut_bytes(text: str, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    raw = text.encode()
    return [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also
    starts somewhere else in the corpus, the same document included.

    ``docs`` needs doc_id (unique, not null) and text; other columns are
    ignored. Returns doc_id, ``kept`` (the remaining bytes; a cut may fall
    inside a character), n_bytes, n_removed and n_spans (maximal removed
    runs). A NULL text counts as empty; texts under ``length`` bytes are kept
    whole. Strings are judged on the input, so all copies go."""
    windows = Windows(length, max(1, length * 16 // 25), 16, byte_symbols, cut_bytes)
    spans = repeated_windows(docs, windows, resolve_by_suffix_order)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, own in zip(batch.column("text"), batch.column("spans")):
            raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            gone = covered_mask(own.as_py(), len(raw))
            runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) > 0 and gone[0])
            rows.append((raw[~gone].tobytes(), len(raw), int(gone.sum()), int(runs)))
        kept, *counts = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()),
             *[pa.array(c, pa.int64()) for c in counts]],
            names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return per_batch(with_id(docs).join(spans, "doc_id", "left"), work,
                     "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
