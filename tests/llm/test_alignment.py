"""Alignment of two vocabularies against whole texts encoded by the libraries."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from signalyard.llm.alignment import START, TokenPair, align_tokenizers, byte_ranges, join, shown_bytes

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_FILE, PIECE_FILE = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made-up texts with every kind of odd content.
ODD = [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b\t\tc ", "one▁two", "x ▁ y", "<s> a</s> <0x41>",
       "<|endoftext|> b <|endoftext|>", "é" * 3000, "漢字かな交じり文。" * 40, "🙂 👩‍👩‍👧 a b 　 c",
       "\x00 \x01 a", "don't we'll I'M", "0123456789 " * 30, "ﬁn ½ Ⅷ", "a\r\nb c\x85 d", "same", "same"]


def direct(texts: list[str | None]) -> list[tuple]:
    """The alignment by its definition."""
    first = Tokenizer.from_file(BYTE_FILE)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    shown = shown_bytes()
    found = []
    for text in texts:
        a = [(i, len(bytes(shown[c] for c in first.id_to_token(i))))
             for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = []
        for i in second.encode(text) if text else []:
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i)
                      else piece.replace("▁", " ").encode()))
        if b"".join(x for _, x in b) != (" " + text if text else "").encode():
            a, b = [], []
        ends: dict[int, list] = {}
        for side, tokens in enumerate((a, [(i, len(x)) for i, x in b])):
            at = 0
            for i, size in tokens:
                at += size
                ends.setdefault(at, [[], []])[side].append(i)
        groups, links, open_ = [], [], ([], [])
        for at in sorted(ends):
            for side in (0, 1):
                open_[side].extend(ends[at][side])
            if all(ends[at]):
                groups.append("|".join(",".join(map(str, o)) for o in open_))
                links.append((ends[at][0][0], ends[at][1][0]))
                open_ = ([], [])
        found.append((len(a), len(b), groups, links))
    counts = Counter(link for f in found for link in f[3])
    most: dict[int, int] = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [(a, b, ";".join(groups), len(groups), len(links),
             sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
            for a, b, groups, links in found]


@pytest.fixture(scope="module")
def texts(spark, sf0001) -> list[str | None]:
    table = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    return ODD + [r["text"] for r in table.select("text").collect()]


@pytest.mark.parametrize("size", [300, 1 << 18])
def test_alignment_of_whole_and_divided_texts(spark, texts, size):
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int, links string").repartition(4)
    got = align_tokenizers(docs, BYTE_FILE, PIECE_FILE, size).collect()
    assert len(got) == len(rows)
    want = direct(texts)
    for r in got:
        assert tuple(r)[1:] == want[r["doc_id"]], repr(texts[r["doc_id"]])[:200]


def test_repeated_rows_and_empty_tables(spark):
    long = " ".join(f"word{i}" for i in range(400))
    docs = spark.createDataFrame([(1, long), (1, long), (2, "a b"), (2, "a b"), (2, "c")],
                                 "doc_id long, text string")
    got = [tuple(r) for r in align_tokenizers(docs, BYTE_FILE, PIECE_FILE, 500).collect()]
    want = [(i, *w) for i, w in zip([1, 1, 2, 2, 2], direct([long, long, "a b", "a b", "c"]))]
    assert sorted(got) == sorted(want)
    assert align_tokenizers(docs.where("doc_id = 3"), BYTE_FILE, PIECE_FILE).collect() == []


def test_fragments_join_in_any_grouping(texts):
    with open(BYTE_FILE, "rb") as a, open(PIECE_FILE, "rb") as b:
        pair = TokenPair(a.read(), b.read())
    rng = random.Random(2)
    text = next(t for t in texts[len(ODD):] if t and 1000 < len(t) < 5000 and "▁" not in t)
    size = len((" " + text).encode())
    whole = join(START, pair.fragment(" " + text, 0, size))
    for _ in range(20):
        ends = sorted({0, size, *(rng.randrange(size) for _ in range(30))})
        row = [pair.fragment(" " + text, s, e) for s, e in zip(ends, ends[1:])]
        while len(row) > 1:
            i = rng.randrange(len(row) - 1)
            row[i:i + 2] = [join(row[i], row[i + 1])]
        assert join(START, row[0]) == whole
    assert any(not pair.fragment(" " + text, s, s + 1).cut for s in range(20))


def test_ranges_cover_the_text_once():
    for text in ("ab cd " * 500, "x" * 9000 + " y z" * 300, "漢" * 700, "a"):
        raw, at = (" " + text).encode(), 0
        for context, start, end in byte_ranges(text, 100):
            own = context.encode()
            assert raw[at - start:at - start + len(own)] == own and start < end
            at += end - start
        assert at == len(raw)
