"""Language, toxicity, pieces, page texts and source mixes."""

from __future__ import annotations

import html
import os
import random
import re
from itertools import product

import numpy as np
import pytest
import sentencepiece

from signalyard.llm.extraction import BlockLabeller, extract_main_text, main_text, trained_labeller
from signalyard.llm.labelled_pages import labelled_page
from signalyard.llm.languages import identify_languages
from signalyard.llm.mixing import fit_budget, mix_sources, share_out
from signalyard.llm.pieces import encode_and_decode
from signalyard.llm.toxicity import GROUPS, fit, score_toxicity, word_hash, word_set

DOCS = "doc_id long, text string, lang string, source string, held_out string, score int"
ODD = [(10**6, None, "en", None, "x", 1), (10**6 + 1, "", None, "src1", "x", 1),
       (10**6 + 2, " 12 !\n", "en", "src1", "x", 1), (10**6 + 3, "é" * 200_000, None, "", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark, sf001):
    """The documents with some odd rows, and extra columns named like results."""
    table = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    table = table.selectExpr("doc_id", "text", "lang", "source", "'x' held_out", "1 score")
    return table.unionByName(spark.createDataFrame(ODD, DOCS)).cache()


def by_id(df) -> dict:
    rows = df.collect()
    out = {r[0]: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_languages_of_held_out_documents(spark, docs):
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()}
    got = by_id(identify_languages(docs))
    held_out = [r for i, r in got.items() if r["held_out"] and i < 10**6]
    assert set(got) == set(truth) and len(held_out) > 150
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert [got[10**6 + i]["lang_pred"] == "und" for i in range(4)] == [True, True, True, False]
    unknown = identify_languages(docs.limit(3).withColumn("lang", docs["lang"].substr(9, 1))
                                 .replace("", None, ["lang"]))
    assert {r["lang_pred"] for r in unknown.collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    truth = {r["doc_id"]: r["toxic"] for r in labels.collect()}
    got = by_id(score_toxicity(table, labels))
    held_out = [(truth[i], r["predicted"]) for i, r in got.items() if r["held_out"] and i in truth]
    toxic = sum(t for t, _ in held_out)
    assert sum(t and p for t, p in held_out) >= 0.9 * toxic > 50
    assert sum(p and not t for t, p in held_out) <= 0.02 * len(held_out)
    assert all((r["score"] >= 0.3) == r["predicted"] for r in got.values())


def test_toxicity_without_usable_labels(spark, docs):
    none = spark.createDataFrame([(1, None), (3, 0)], "doc_id long, toxic int")
    got = by_id(score_toxicity(docs, none))
    assert len(got) == docs.count() and {r["predicted"] for r in got.values()} == {0}


def test_group_names_do_not_count_as_toxic():
    """Made-up sentences in which abuse mostly comes with one group's name."""
    rng = random.Random(2)
    plain = [f"w{c}" for c in "abcdefghijklmnop"]
    texts, toxic = [], []
    for i in range(600):
        bad = i % 4 == 0
        group = "muslims" if rng.random() < (0.9 if bad else 0.1) else "christians"
        texts.append(" ".join([*rng.sample(plain, 6), group, *(["vermin"] if bad and i % 3 else [])]))
        toxic.append(bad)
    assert "muslims christians" in GROUPS
    sets = [word_set(t) for t in texts]
    known = np.unique(np.concatenate(sets))
    present = np.array([np.isin(known, s) for s in sets])
    weights, _ = fit(known, present, np.ones(len(known), bool), np.array(toxic))
    weight = dict(zip(known.tolist(), weights.tolist()))
    names = [weight[word_hash(w)] for w in ("muslims", "christians")]
    assert abs(names[0] - names[1]) < 0.2 * weight[word_hash("vermin")]


def test_pieces_equal_the_library(spark, docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = ["  two  spaces ", "▁ mark", "tab\tline\n\n", "日本語 \U0001f600 <s>", "\x00  ", " ", "a" * 999]
    more = spark.createDataFrame([(2 * 10**6 + i, t) for i, t in enumerate(odd)],
                                 "doc_id long, text string")
    table = docs.where("doc_id % 3 = 0 or doc_id >= 1000000").select("doc_id", "text").unionByName(more)
    texts = {r["doc_id"]: r["text"] or "" for r in table.collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = by_id(encode_and_decode(table, model))
    assert set(got) == set(texts)
    for i, text in texts.items():
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids, text[:50]
        assert got[i]["decoded"] == library.decode(ids)


def test_labelling_of_unseen_made_up_pages():
    rng, labeller = random.Random(99), trained_labeller()
    from signalyard.llm.extraction import blocks_of
    right = total = 0
    for _ in range(200):
        page, labels = labelled_page(rng)
        right += sum(a == b for a, b in zip(labeller.label(blocks_of(page)), labels))
        total += len(labels)
    assert right >= 0.98 * total


@pytest.mark.parametrize("start", ["<html><head><title>t</title></head><body>", "<head><title>t</title>", "<p>"])
@pytest.mark.parametrize("container", [
    "<article>", '<div class="page"><div class="row"><article class="post">', '<div class="has-sidebar"><article>',
    "<div>", '<div id="story">', ""])
def test_pages_of_any_layout_keep_all_paragraphs(container, start):
    """Made-up pages, with and without the ends of head and containers."""
    paragraphs = [f"Paragraph {i} tells what happened in the town on that day." for i in range(8)]
    page = (f'{start}<ul class="menu"><li><a href="/">Home</a><li><a href="/n">News</a></ul>{container}'
            + "".join(f"<p>{p}</p>" for p in paragraphs)
            + "".join(f"</{part.split()[0]}>" for part in reversed(container.strip("<>").split("><")) if part)
            + "<footer>&copy; The Town Paper</footer>")
    assert main_text(page, trained_labeller()).split("\n") == paragraphs


def test_labelling_has_the_greatest_weight_of_all():
    rng = np.random.default_rng(8)
    for size in [0, 1, 2, 5, 8] * 6:
        own, pairs = rng.normal(size=size), rng.normal(size=(2, 2))
        labeller = BlockLabeller({str(i): w for i, w in enumerate(own.tolist())}, pairs)
        best = max(product((0, 1), repeat=size), key=lambda labels: own @ np.array(labels, float)
                   + sum(pairs[a, b] for a, b in zip(labels, labels[1:])))
        assert labeller.label([("", [str(i)]) for i in range(size)]) == [bool(x) for x in best]


def test_page_texts(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    got = by_id(extract_main_text(pages))
    for r in pages.collect():
        article = re.search(r"<article>(.*?)</article>", r["html"], re.S)[1].replace("<br>", " ")
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split())
                  for b in re.split("</?(?:p|h1)>", article))
        assert got[r["page_id"]]["text"] == "\n".join(filter(None, blocks))
        assert got[r["page_id"]]["n_chars"] == len(got[r["page_id"]]["text"])
    odd = [(1, None, None, 3), (2, "u", "", 3), (3, "u", "<p>a &amp; b<p>c", 3), (4, "u", "<article", 3)]
    got = by_id(extract_main_text(spark.createDataFrame(
        odd, "page_id long, url string, html string, text int")))
    assert got[1]["text"] == got[2]["text"] == "" and len(got) == 4


def test_shares_stop_at_three_times_a_source():
    assert share_out([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    assert share_out([10, 1000, 0], [3, 1, 2]) == pytest.approx([30, 980, 0])
    assert share_out([], []) == []


def test_budget_is_met_as_closely_as_lengths_allow():
    rng = random.Random(1)
    for _ in range(60):
        counts = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(rng.randint(1, 6))}
        budget = rng.randint(0, sum(n * c for n, c in counts.items()) + 5)
        taken = fit_budget(counts, budget)
        assert all(0 <= taken[n] <= c for n, c in counts.items())
        sums = {0}
        for n, c in counts.items():
            sums = {s + k * n for s in sums for k in range(c + 1)}
        got = sum(n * c for n, c in taken.items())
        best = max(s for s in sums if s <= budget)
        assert best - (budget > 4 * max(counts)) <= got <= budget


def test_source_mix(spark, docs):
    got = by_id(mix_sources(docs))
    again = by_id(mix_sources(docs.repartition(5)))
    assert got == again and len(got) == docs.count()
    own: dict = {}
    for r in docs.collect():
        size = len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert got[r["doc_id"]]["size"] == size
        assert got[r["doc_id"]]["taken"] in (0, size, 2 * size, 3 * size)
        own.setdefault(r["source"], []).append(got[r["doc_id"]])
    for rows in own.values():
        assert {r["source_size"] for r in rows} == {sum(r["size"] for r in rows)}
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 1 + 1e-4 * rows[0]["target"]
    assert mix_sources(docs.limit(0)).collect() == []
