"""Composed web pages with known main text, from which the block classifier learns common page layouts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Element, class and kind of content of what surrounds an article.
SURROUNDINGS = [
    ("nav", "", "links"), ("div", "menu", "links"), ("ul", "navbar", "links"), ("div", "breadcrumbs", "links"),
    ("header", "", "brief"), ("div", "site-header", "brief"), ("header", "masthead", "links"),
    ("footer", "", "brief"), ("div", "footer", "links"), ("footer", "", "prose"), ("div", "copyright", "brief"),
    ("aside", "", "prose"), ("div", "sidebar", "links"), ("aside", "widget", "brief"), ("div", "sidebar", "prose"),
    ("div", "ad", "prose"), ("div", "ad", "brief"), ("div", "ads-top", "brief"), ("section", "sponsored", "prose"),
    ("div", "cookie-notice", "prose"), ("div", "banner", "brief"), ("div", "alert", "prose"), ("dialog", "", "prose"),
    ("form", "", "brief"), ("form", "newsletter", "prose"), ("div", "search-form", "brief"),
    ("section", "comments", "prose"), ("div", "comment-list", "prose"), ("div", "comments", "prose"), ("ol", "replies", "prose"),
    ("div", "related", "links"), ("div", "share", "links"), ("div", "", "links"), ("ul", "", "links"),
]
ARTICLES = [("article", ""), ("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "article-body"),
            ("section", "entry"), ("div", "post"), ("div", "story-text"), ("div", "main")]


def _sentence(rng: random.Random) -> str:
    words = ("".join(rng.choices("aeiounrstldm", k=rng.randint(2, 9))) for _ in range(rng.randint(4, 16)))
    return " ".join(words).capitalize() + "."


def _prose(rng: random.Random, most: int) -> str:
    return " ".join(_sentence(rng) for _ in range(rng.randint(1, most)))


def _heading(rng: random.Random) -> str:
    text = _sentence(rng)
    return text if rng.random() < 0.3 else text[:rng.randint(3, len(text) - 1)]


def _paragraph(rng: random.Random) -> str:
    """Prose, at times with links, or a line or two without punctuation."""
    text = _prose(rng, 8)
    kind = rng.random()
    if kind < 0.2:
        return text.replace(".", "")[:rng.choice([3, 20, 100, 1000])]
    return text.replace(" ", ' <a href="/x">link</a> ', rng.randint(1, 4)) if kind < 0.4 else text


def _filling(rng: random.Random, kind: str) -> str:
    if kind == "links":
        items = [f'<a href="/x">{_sentence(rng)[:rng.randint(3, 20)]}</a>' for _ in range(rng.randint(2, 8))]
        return "".join(f"<li>{i}</li>" for i in items) if rng.random() < 0.6 else " ".join(items)
    text = _sentence(rng)[:rng.randint(5, 40)] if kind == "brief" else _prose(rng, 4)
    return text if rng.random() < 0.5 else "".join(f"<p>{text}</p>" for _ in range(rng.randint(1, 3)))


def _element(tag: str, name: str, inside: str, main: int) -> str:
    return f'<{tag} class="{name}" data-main="{main}">{inside}</{tag}>'


def compose(seed: int) -> str:
    """One page: an article of any length, with surroundings before, after and sometimes within it."""
    rng = random.Random(seed)
    around = lambda most: [_element(tag, name, _filling(rng, kind), 0)
                           for tag, name, kind in rng.choices(SURROUNDINGS, k=rng.randint(0, most))]
    blocks = [f"<p>{_paragraph(rng)}</p>" for _ in range(rng.choice([1, 1, 2, 4, 8, 15]))]
    if rng.random() < 0.2:
        blocks.insert(rng.randint(0, len(blocks)), "<ul>" + "".join(f"<li>{_sentence(rng)}</li>" for _ in range(4)) + "</ul>")
    if rng.random() < 0.8:
        blocks.insert(0, f"<h1>{_heading(rng)}</h1>")
    if rng.random() < 0.4:
        blocks.insert(rng.randint(1, len(blocks)), f"<h2>{_heading(rng)}</h2>")
    if rng.random() < 0.2:
        blocks.insert(rng.randint(0, len(blocks)), rng.choice(["{}", "<div>{}</div>", "<blockquote>{}</blockquote>",
                                                               "<figcaption>{}</figcaption>", "<table><tr><td>{}</table>"])
                      .format(_paragraph(rng)))
    if rng.random() < 0.3:
        blocks[rng.randint(0, len(blocks)):0] = around(2)
    tag, name = rng.choice(ARTICLES)
    body = "".join([*around(4), _element(tag, name, "".join(blocks), 1), *around(4)])
    if rng.random() < 0.4:
        body = f'<div class="{rng.choice(["wrapper", "page", "container", ""])}">{body}</div>'
    return f"<html><body>{body}</body></html>"


def annotated_pages(spark: SparkSession, pages: int) -> DataFrame:
    return spark.createDataFrame([(compose(seed),) for seed in range(pages)], "html string")
