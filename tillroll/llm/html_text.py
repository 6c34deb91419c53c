"""Main text of web pages: boosted trees judge the blocks of a page, and the best consistent choice of them is the text.

A page is parsed into a tree of block elements; each run of text inside one is a leaf.  Every node gets features: its tag and
the words in its attributes, how much text, links and punctuation lie below it, its depth and how it compares with its
siblings.  Gradient-boosted trees turn them into the chance that main text lies in the node.

Single judgements can contradict each other: a rejected sidebar may hold an accepted paragraph.  So a page is decoded as a
whole: rejecting a node rejects all below it, and of all choices that respect this the most likely one is taken.

The trees are fitted on annotated pages, at most ``TRAINING_PAGES`` of them: any pages with ``data-main="1"`` on the
elements that hold main text and ``"0"`` on those that do not; ``tillroll.llm.layouts`` composes such pages.

Defined results: a null or empty page has empty text.  Unclosed and stray tags are tolerated as browsers do.  Scripts, styles,
form fields and the head never count as text.  Equal pages have equal text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

TRAINING_PAGES = 400
TREES, DEPTH = 12, 4
PAGES_AT_ONCE = 500

UNSEEN = set("script style template noscript head title svg iframe object canvas textarea select button".split())
IN_HEAD = set("html head base basefont bgsound link meta title noscript noframes style script template".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
             "sup time tt u var".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
MAIN, EDGE = set("article main".split()), set("nav header footer aside form menu dialog".split())
# An opening tag ends open elements of these kinds, as their closing tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
# Words in class, id and role that speak for main text or for what surrounds it.
MAIN_WORDS = set("article content post entry story body main text prose".split())
EDGE_WORDS = set("ad ads advert advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
                 "header masthead footer sidebar aside widget related recommended share social comment comments reply replies "
                 "discussion disqus cookie consent notice alert popup modal overlay newsletter subscribe signup login search "
                 "form toolbar pagination tags copyright legal".split())


class Page(HTMLParser):
    """The blocks of a page as parallel lists; a parent stands before its children.  Node 0 is the page."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.words, self.mark = ["page"], [-1], [frozenset()], [None]
        self.text: list[str] = [""]
        self.links = [0]
        self.open: list[tuple[str, int]] = [("page", 0)]  # element and the block it belongs to
        self.count = Counter(["page"])
        self.waiting: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_run()

    def add(self, tag: str, words: frozenset[str], mark: str | None) -> int:
        self.parent.append(self.open[-1][1])
        for values, value in ((self.tag, tag), (self.words, words), (self.mark, mark), (self.text, ""), (self.links, 0)):
            values.append(value)
        return len(self.tag) - 1

    def end_run(self) -> None:
        text = " ".join("".join(self.waiting).split())
        if text:
            node = self.add("", frozenset(), None)
            self.text[node], self.links[node] = text, min(self.linked, len(text))
        self.waiting, self.linked = [], 0

    def close_to(self, tag: str) -> None:
        while True:
            closed, block = self.open[-1]
            if block != self.open[-2][1]:
                self.end_run()
            self.open.pop()
            self.count[closed] -= 1
            if closed == tag:
                return

    def end_head(self) -> None:
        """Closes an open head, as its closing tag may be left out, unless an element inside it is still open."""
        if self.count["head"] and self.count["head"] == sum(self.count[tag] for tag in UNSEEN):
            while self.count["head"]:
                self.close_to("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in VOID:
            self.waiting.append(" ")
            return
        if tag not in INLINE and self.count["p"] and tag not in UNSEEN:
            self.close_to("p")
        for other in ENDS.get(tag, ()):
            inside = next((name for name, _ in reversed(self.open) if name in ENDS.get(tag, ()) or name in
                           ("ul", "ol", "dl", "table", "page")), "page") if self.count[other] else ""
            if inside == other:
                self.close_to(other)
        block = self.open[-1][1]
        if tag not in INLINE and tag not in UNSEEN:
            self.end_run()
            given = dict(attrs)
            named = " ".join(given.get(name) or "" for name in ("class", "id", "role"))
            block = self.add(tag, frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())),
                             given.get("data-main"))
        self.open.append((tag, block))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag] and tag != "page":
            self.close_to(tag)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not any(self.count[tag] for tag in UNSEEN):
            self.waiting.append(data)
            if self.count["a"]:
                self.linked += len(data.strip())


def features(page: Page) -> np.ndarray:
    """A row for each node."""
    n = len(page.tag)
    size, links, runs = [len(t) for t in page.text], list(page.links), [int(bool(t)) for t in page.text]
    stops = [len(re.findall(r"[.!?](?= |$)", t)) for t in page.text]
    main = [int(t in MAIN) + len(w & MAIN_WORDS) for t, w in zip(page.tag, page.words)]
    edge = [int(t in EDGE) + len(w & EDGE_WORDS) for t, w in zip(page.tag, page.words)]
    below, largest, depth, under, siblings, place = [0] * n, [0] * n, [0] * n, [0] * n, [0] * n, [0] * n
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        size[up] += size[i]
        links[up] += links[i]
        runs[up] += runs[i]
        stops[up] += stops[i]
        below[up] += below[i] + (main[i] > edge[i])
        largest[up] = max(largest[up], size[i])
    for i in range(1, n):
        up = page.parent[i]
        depth[i], place[i] = depth[up] + 1, siblings[up]
        siblings[up] += 1
        under[i] = 1 if main[up] > edge[up] else -1 if edge[up] > main[up] else under[up]
    rows = []
    for i in range(n):
        up, chars = page.parent[i], size[i]
        rows.append((
            main[i], edge[i], under[i], min(below[i], 3), page.tag[i] in PROSE or page.tag[up] in PROSE and not page.tag[i],
            math.log1p(chars), links[i] / max(chars, 1), 100 * stops[i] / max(chars, 1), math.log1p(chars / max(runs[i], 1)),
            min(depth[i], 20), math.log1p(siblings[up]), place[i] / max(siblings[up] - 1, 1), chars / max(size[0], 1),
            chars / max(largest[up], 1)))
    return np.array(rows, np.float64)


class Trees:
    """Fitted trees as plain arrays, so that tasks can score nodes without leaving the page."""

    def __init__(self, model) -> None:
        self.weights, self.trees = list(model.treeWeights), []
        for tree in model.trees:
            nodes: list[list[float]] = []
            waiting = [(tree._call_java("rootNode"), -1, 0)]
            while waiting:
                node, above, side = waiting.pop()
                if above >= 0:
                    nodes[above][2 + side] = len(nodes)
                here = len(nodes)
                if node.getClass().getSimpleName() == "InternalNode":
                    nodes.append([node.split().featureIndex(), node.split().threshold(), 0, 0, 0])
                    waiting += [(node.leftChild(), here, 0), (node.rightChild(), here, 1)]
                else:
                    nodes.append([0, math.inf, here, here, node.prediction()])
            self.trees.append(np.array(nodes))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for weight, tree in zip(self.weights, self.trees):
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                left = rows[every, tree[at, 0].astype(np.int64)] <= tree[at, 1]
                at = np.where(left, tree[at, 2], tree[at, 3]).astype(np.int64)
            total += weight * tree[at, 4]
        return 2 * total


def chosen(parent: list[int], log_odds: list[float]) -> list[bool]:
    """The most likely set of nodes in which no kept node lies below a rejected one."""
    gain = list(log_odds)  # of keeping a node with the best choice below it, over rejecting all of it
    for i in range(len(parent) - 1, 0, -1):
        gain[parent[i]] += max(gain[i], 0.0)
    kept = [True] * len(parent)
    for i in range(1, len(parent)):
        kept[i] = kept[parent[i]] and gain[i] > 0
    return kept


def fit(annotated: DataFrame, html: str = "html", limit: int = TRAINING_PAGES) -> Trees:
    """Trees from annotated pages; a node's label says whether a marked run of text lies in it."""
    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for text in batch.column(0).to_pylist():
                page = Page(text or "")
                mark = list(page.mark)
                for i in range(1, len(mark)):
                    mark[i] = mark[i] or mark[page.parent[i]]
                label = [float(bool(t) and m == "1") for t, m in zip(page.text, mark)]
                for i in range(len(mark) - 1, 0, -1):
                    label[page.parent[i]] = max(label[page.parent[i]], label[i])
                rows += features(page).tolist()
                labels += label
            yield pa.RecordBatch.from_pydict({"values": pa.array(rows, pa.list_(pa.float64())), "label": pa.array(labels)})

    nodes = annotated.select(F.col(f"`{html}`").cast("string")).limit(limit).mapInArrow(
        labelled, "values array<double>, label double")
    table = nodes.select(array_to_vector("values").alias("features"), "label").coalesce(1).checkpoint()
    return Trees(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, maxBins=32).fit(table))


def main_texts(pages: DataFrame, trees: Trees, html: str = "html") -> DataFrame:
    """The pages, without their HTML, with ``text``: the kept blocks, one empty line apart."""
    others = [c for c in pages.columns if c not in (html, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for at in range(0, len(batch), PAGES_AT_ONCE):
                parsed = [Page(x or "") for x in batch.column(0).slice(at, PAGES_AT_ONCE).to_pylist()]
                odds, first = trees.log_odds(np.concatenate([features(p) for p in parsed])).tolist(), 0
                for page in parsed:
                    last = first + len(page.tag)
                    kept = chosen(page.parent, odds[first:last])
                    texts.append("\n\n".join(t for t, keep in zip(page.text, kept) if keep and t))
                    first = last
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], [*others, "text"])

    schema = ", ".join([*(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others), "text string"])
    return pages.select(F.col(f"`{html}`").cast("string").alias("_html"), *(f"`{c}`" for c in others)).mapInArrow(
        extract, schema)
