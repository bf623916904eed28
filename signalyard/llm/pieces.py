"""SentencePiece encoding and decoding for merge-type vocabularies.

A word starts as single characters. Its agenda holds the adjacent pairs that
form a piece; the pair with the best score merges, the leftmost first among
equals, and brings its new neighbours to the agenda, until no pair is left.
Words do not affect each other, so the agendas of all new words of a batch are
worked off together, one merge of each word at a time. Known words are kept,
and every new one is checked against the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
KEPT_WORDS = 600_000
TEXTS = 500         # texts encoded at a time; their ids take several times their bytes


class PieceEncoder:
    """Encodes texts with the vocabulary of one model file's bytes."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = lib.get_piece_size()
        ids = {lib.id_to_piece(i): i for i in range(self.size) if not (
            lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("the vocabulary has pieces of more than one word")
        if lib.unk_id() in self.bytes:
            raise ValueError("the vocabulary has no pieces for single bytes")
        # Every way to make a piece of two pieces, sorted by the pair's number.
        pairs = sorted((ids[p[:k]] * self.size + ids[p[k:]], i, -lib.get_score(i))
                       for p, i in ids.items() for k in range(1, len(p))
                       if p[:k] in ids and p[k:] in ids)
        last = (self.size ** 2, -1, np.inf)
        self.pairs, self.merged, self.scores = (np.array(c) for c in zip(*pairs, last))
        # The piece of each character; -1 for those that are spelt in bytes.
        self.characters = np.full(0x110000, -1, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.words: dict[str, bytes] = {}

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """First pieces of all words, and the word that each belongs to."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        found = self.characters[points]
        strange = np.flatnonzero(found < 0)
        spelt = [[self.bytes[b] for b in chr(points[i]).encode()] for i in strange.tolist()]
        times = np.ones(len(found), np.int64)
        times[strange] = [len(s) for s in spelt]
        found, owner = np.repeat(found, times), np.repeat(owner, times)
        found[found < 0] = list(chain.from_iterable(spelt))
        return found, owner

    def pair_places(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the pairs that start ``at`` stand in the table; its last entry
        if they form no piece or belong to two words."""
        after = np.minimum(at + 1, len(symbols) - 1)
        number = symbols[at] * self.size + symbols[after]
        place = np.searchsorted(self.pairs, number)
        fits = (self.pairs[place] == number) & (owner[at] == owner[after]) & (after > at)
        return np.where(fits, place, len(self.pairs) - 1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in order, and the number of ids of each."""
        symbols, owner = self.symbols(words)
        place = self.pair_places(symbols, owner, np.arange(len(symbols)))
        done = []
        while len(symbols):
            score = self.scores[place]
            start = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(start, len(symbols)))
            best = np.minimum.reduceat(score, start)
            going = np.repeat(best < np.inf, sizes)
            done.append((symbols[~going], owner[~going]))
            # The leftmost of the best pairs of each word.
            top = np.flatnonzero((score == np.repeat(best, sizes)) & going)
            top = top[np.concatenate([[True], owner[top[1:]] != owner[top[:-1]]])[:len(top)]]
            symbols[top] = self.merged[place[top]]
            going[top + 1] = False
            moved = np.cumsum(going) - 1
            symbols, owner, place, top = symbols[going], owner[going], place[going], moved[top]
            if len(top):
                changed = np.concatenate([top, np.maximum(top - 1, 0)])
                place[changed] = self.pair_places(symbols, owner, changed)
        ids, owner = (np.concatenate(c) for c in zip(*done)) if done else (symbols, owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(words))

    def learn(self, words: list[str]) -> None:
        """Encode new words, check them against the library and keep them."""
        ids, sizes = self.encode_words(words)
        # The library puts a space before a text, which a word already has.
        asked = self.library.encode([w.replace(SPACE, " ")[1:] for w in words], num_threads=1)
        asked = [[self.library.piece_to_id(SPACE)] if w == SPACE else own
                 for w, own in zip(words, asked)]
        theirs = np.fromiter(chain.from_iterable(asked), np.int64)
        if [len(a) for a in asked] != sizes.tolist() or (theirs != ids).any():
            raise ValueError("the agenda and the sentencepiece library encode words differently")
        packed, end = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        self.words.update(zip(words, (packed[a:b] for a, b in zip([0, *end], end))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids with begin and end, as little-endian 32-bit integers."""
        begin, end = (np.array([i], "<u4").tobytes()
                      for i in (self.library.bos_id(), self.library.eos_id()))
        split = [WORD.findall(self.library.normalize(text)) for text in texts]
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        fresh = set().union(*split).difference(self.words)
        if fresh:
            self.learn(list(fresh))
        return [begin + b"".join(map(self.words.__getitem__, words)) + end for words in split]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.library.decode([np.frombuffer(i, "<u4").tolist() for i in ids], num_threads=1)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every whole text, and the text that they decode to.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    ``ids`` (little-endian 32-bit integers, begin and end included) and
    ``decoded``. A NULL text counts as empty. The model file is read once and
    sent to the tasks, so they need no copy of it."""
    model = Path(model_file).read_bytes()

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                ids = encoder.encode([t.as_py() or "" for t in part.column("text")])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()),
                     pa.array(encoder.decode(ids), pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, ids binary, decoded string")
