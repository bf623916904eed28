"""Labelled web pages to train the page extraction on.

The pages are made up: random words in the layouts that web pages commonly
have. Because each block is written together with its label, the labels are
right by construction. Texts inside and outside the article are drawn alike,
so that a model must learn from the structure, and blocks may be of any length.
"""

from __future__ import annotations

import random

ARTICLES = ("<article>", "<main>", '<main><article class="post">', '<div class="content">',
            '<div id="article-body">', '<section class="story text">', '<div class="entry-content">',
            '<div role="main">', '<div class="post-body">', '<div id="story">', "<section>", "<div>", "<div>",
            "<div><div>", "", "")
# Around the whole page or the article alone; their names tell nothing of a block.
WRAPPERS = ("", "", "", "<div>", '<div class="page"><div class="row">', '<div class="has-sidebar">',
            '<div id="wrapper">', '<div class="site container">', '<div class="layout with-menu"><div>',
            '<div class="column left">', '<section class="wrap">')
HEADS = ("<html><head><title>t</title></head><body>", "<html><head><title>t</title>", "<title>t</title>", "<body>")
OUTSIDE = ("<nav>", "<header>", "<footer>", "<aside>", "<form>", '<div class="ad">',
           '<div class="advert banner">', '<div class="sidebar">', '<div id="comments">',
           '<section class="comments">', '<div class="comment reply">', '<div class="cookie notice">',
           '<div class="newsletter signup">', '<div class="menu">', '<ul class="breadcrumb">',
           '<div class="related links">', '<div class="share social">', '<div class="popup">',
           '<div role="navigation">', '<div class="promo sponsored">', '<div id="footer">',
           '<div id="header">')
INSIDE = ("p", "p", "p", "p", "h1", "h2", "h3", "li", "blockquote", "pre", "td", "figcaption")


def sentence(rng: random.Random) -> str:
    words = ["".join(rng.choice("aeionrstlhd") for _ in range(rng.randint(1, 9)))
             for _ in range(rng.choice((1, 2, 4, 8, 15, 40)))]
    return " ".join(words).capitalize() + rng.choice((".", ".", "", "!", "|", "***"))


def closing(opening: str) -> str:
    return "".join(f"</{part.split()[0].strip('<>')}>" for part in reversed(opening.split("><")) if part)


def boilerplate(rng: random.Random, labels: list[bool]) -> str:
    opening = rng.choice(OUTSIDE)
    tag = rng.choice(("p", "li", "div", "h3", ""))
    blocks = []
    for _ in range(rng.randint(1, 6) if tag else 1):
        text = sentence(rng)
        if rng.random() < 0.5:
            text = f'<a href="/x">{text}</a>'
        elif rng.random() < 0.2:
            text = f"&copy; {text}"
        blocks.append(f"<{tag}>{text}</{tag}>" if tag else text)
        labels.append(False)
    return opening + "".join(blocks) + closing(opening)


def labelled_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A page and, for each of its text blocks in order, whether it is article."""
    labels: list[bool] = []
    outer, inner = rng.choice(WRAPPERS), rng.choice(WRAPPERS)
    page = [rng.choice(HEADS), outer]
    page += [boilerplate(rng, labels) for _ in range(rng.randint(0, 4))]
    opening = inner + rng.choice(ARTICLES)
    page.append(opening)
    for _ in range(rng.choice((1, 2, 5, 12, 25))):
        tag = rng.choice(INSIDE)
        page.append(f"<{tag}>{sentence(rng)}</{tag}>")
        labels.append(True)
        if rng.random() < 0.06:
            page.append(boilerplate(rng, labels))
    page.append(closing(opening))
    page += [boilerplate(rng, labels) for _ in range(rng.randint(0, 4))]
    return "".join(page) + closing(outer) + "</body></html>", labels
