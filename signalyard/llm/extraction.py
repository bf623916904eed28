"""Main text of web pages by a conditional random field over their blocks.

A page is read as its sequence of text blocks, the leaves of the document
tree. A linear-chain conditional random field labels each block as article or
not, from the tags and names above it, its own text and the labels next to it.
The most likely labelling of the whole page is found by the Viterbi algorithm.
"""

from __future__ import annotations

import random
import re
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalyard.llm.arrays import per_batch
from signalyard.llm.labelled_pages import labelled_page

# Tags that do not end a block of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
             "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Tags whose content is never text of the page.
SILENT = set("script style noscript template title svg math iframe object select textarea "
             "button head".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# An open tag of the key ends when one of its tags opens.
ENDED_BY = {"p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
                     "header hr main nav ol p pre section table ul".split()),
            "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# All that a head can hold; anything else ends it, also without an end tag.
IN_HEAD = set("base link meta noscript script style template title".split())
# Parts of class names, ids and roles. "has-sidebar" tells of what is near, not of a sidebar.
NAMES = re.compile(r"(?:has|with|no|without)[-_][a-z]+|[a-z]+")
# Features of blocks in what a page itself marks as its main part.
MARKS = {"in article", "in main", "name main", "name article"}


class Blocks(HTMLParser):
    """Collects (text, features) of every text block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.silent = 0
        self.text: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, list[str]]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            above = frozenset().union(*(own for _, own in self.open))
            inner = next((tag for tag, _ in reversed(self.open) if tag not in INLINE), "body")
            words = text.count(" ") + 1
            self.blocks.append((text, [
                *above, f"leaf {inner}", f"words {min(6, words.bit_length())}",
                f"links {round(3 * self.linked / max(1, len(text)))}",
                "sign" if "©" in text else "no sign", "stop" if text[-1] in ".!?" else "no stop"]))
        self.text, self.linked = [], 0

    def leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_to(len(self.open) - 1)

    def close_to(self, depth: int) -> None:
        self.silent -= sum(tag in SILENT for tag, _ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag not in INLINE:
            self.end_block()
            for depth in range(len(self.open) - 1, -1, -1):
                above = self.open[depth][0]
                if tag in ENDED_BY.get(above, ()):
                    self.close_to(depth)
                    break
                if above not in INLINE:
                    break
        if tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        names = {f"name {n}" for key, value in attrs if key in ("class", "id", "role") and value
                 for n in NAMES.findall(value.lower())}
        # Every page has these two, written or not.
        if tag in ("html", "body"):
            return
        self.open.append((tag, frozenset(names if tag in INLINE else names | {f"in {tag}"})))
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.close_to(depth)
                break

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.leave_head()
        if not self.silent:
            self.text.append(data)
            if any(tag == "a" for tag, _ in self.open[-3:]):
                self.linked += len(data)


def blocks_of(html: str) -> list[tuple[str, list[str]]]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return with_surroundings(parser.blocks)


def with_surroundings(blocks: list[tuple[str, list[str]]]) -> list[tuple[str, list[str]]]:
    """Adds what a block's own tags and names don't tell: the lengths and links of the
    blocks beside it, and whether the page marks an article that the block is not in."""
    marked = [not MARKS.isdisjoint(features) for _, features in blocks]
    shapes = [[f for f in features if f.startswith(("words ", "links "))] for _, features in blocks]
    shapes = [["edge"], *shapes, ["edge"]]
    return [(text, [*features, *(f"before {f}" for f in shapes[i]), *(f"after {f}" for f in shapes[i + 2]),
                    "marked" if marked[i] else "beside the marked" if any(marked) else "none marked"])
            for i, (text, features) in enumerate(blocks)]


class BlockLabeller:
    """The trained field: a weight per feature, and one per pair of labels."""

    def __init__(self, weights: dict[str, float], pairs: np.ndarray):
        self.weights, self.pairs = weights, pairs

    def label(self, blocks: list[tuple[str, list[str]]]) -> list[bool]:
        """Viterbi: the labelling with the greatest total weight."""
        (stay_out, enter), (leave, stay_in) = self.pairs.tolist()
        out, article, back = 0.0, 0.0, []
        for number, (_, features) in enumerate(blocks):
            own = sum(self.weights.get(f, 0.0) for f in features)
            if number:
                from_in = article + leave > out + stay_out, article + stay_in > out + enter
                out, article = (max(article + leave, out + stay_out),
                                max(article + stay_in, out + enter))
                back.append(from_in)
            article += own
        labels = [article > out] if blocks else []
        for from_in in reversed(back):
            labels.append(from_in[labels[-1]])
        return labels[::-1]


@cache
def trained_labeller(pages: int = 600, rounds: int = 300, seed: int = 4) -> BlockLabeller:
    """Fit the field to labelled pages: the gradient is what the labels hold
    less what the model expects, by the forward-backward algorithm on all pages
    at once."""
    rng = random.Random(seed)
    examples = [labelled_page(rng) for _ in range(pages)]
    sequences = [([f for _, f in blocks_of(html)], labels) for html, labels in examples]
    names = sorted({f for own, _ in sequences for features in own for f in features})
    number = {f: i for i, f in enumerate(names)}
    longest = max(len(labels) for _, labels in sequences)
    x = np.zeros((pages, longest, len(names)), np.float32)
    y, real = np.zeros((pages, longest), int), np.zeros((pages, longest), bool)
    for p, (own, labels) in enumerate(sequences):
        if len(own) != len(labels):
            raise ValueError("a labelled page does not split into its blocks")
        for t, features in enumerate(own):
            x[p, t, [number[f] for f in features]] = 1
        y[p, :len(labels)], real[p, :len(labels)] = labels, True
    joined = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][joined], y[:, 1:][joined]), 1)
    weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
    for _ in range(rounds):
        own = np.stack([np.zeros((pages, longest)), x @ weights], 2)
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            step = np.logaddexp(*(ahead[:, t - 1, k, None] + pairs[k] for k in (0, 1)))
            ahead[:, t] = own[:, t] + np.where(real[:, t, None], step, 0)
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp(*(pairs[:, k] + (own + behind)[:, t + 1, k, None] for k in (0, 1)))
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp(*(ahead + behind).transpose(2, 0, 1))
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total)
        both = np.exp(np.minimum(0, ahead[:, :-1, :, None] + pairs
                                 + (own + behind)[:, 1:, None, :] - total[:, 1:, None, None]))
        slope = np.einsum("pt,ptf->f", np.where(real, y - chance, 0), x)
        weights += 4 * (slope / pages - 1e-3 * weights)
        pairs += 0.5 * ((seen - both[joined].sum(0)) / pages - 1e-3 * pairs)
    return BlockLabeller(dict(zip(names, weights.tolist())), pairs)


def main_text(html: str | None, labeller: BlockLabeller) -> str:
    blocks = blocks_of(html or "")
    return "\n".join(text for (text, _), keep in zip(blocks, labeller.label(blocks)) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, without what surrounds it.

    ``pages`` needs page_id, url and html; other columns are ignored. Returns
    page_id, url, text (blocks in page order, one per line, white space in a
    block turned into one space) and n_chars (its code points). A NULL or empty
    page, and a page without article, give an empty text."""
    labeller = trained_labeller()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html.as_py(), labeller) for html in batch.column("html")]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"])

    return per_batch(pages.select("page_id", "url", "html"), work,
                     "page_id long, url string, text string, n_chars long")
