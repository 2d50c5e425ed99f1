"""Main text of web pages: boosted trees judge each element, a tree search keeps the choices consistent."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from html import escape
from html.parser import HTMLParser

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.llm.batches import map_lists

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page's writing.
HIDDEN = frozenset("head script style noscript template title textarea select option button svg iframe object".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
TAG_GROUPS = [frozenset(g.split()) for g in (
    "article main", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "ul ol li dl dt dd", "a", "nav header footer aside menu",
    "form input label fieldset", "div section", "table tr td th tbody", "figure figcaption img")]
#: Words in class, id and role attributes that authors give to writing, and to what surrounds it.
CONTENT_WORDS = frozenset("article body content entry main post story text page blog news".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb comment comments cookie consent disqus discussion footer form header login menu modal "
    "nav navigation newsletter notice popup promo promoted related reply replies search share sidebar signup social sponsor sponsored "
    "subscribe tags toolbar widget".split())


@dataclass
class Page:
    """Elements in document order (parents first) and the text runs between them."""

    tags: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    marks: list[str | None] = field(default_factory=list)
    runs: list[tuple[int, str]] = field(default_factory=list)


class _Reader(HTMLParser):
    """Builds a Page with a stack; unclosed and stray tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page, self.stack = Page(), [0]
        self._add("html", [], -1)

    def _add(self, tag, attrs, parent) -> int:
        page, given = self.page, dict(attrs)
        page.tags.append(tag)
        page.parents.append(parent)
        page.attributes.append(" ".join(given[k] for k in ("class", "id", "role") if given.get(k)))
        page.marks.append(given.get("data-main"))
        return len(page.tags) - 1

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and len(self.stack) == 1 and tag == "html":
            return
        if tag in CLOSES_PARAGRAPH or tag == "body":
            self._close("p", CLOSES_PARAGRAPH - {"p"})
        elif tag == "li":
            self._close("li", frozenset(("ul", "ol")))
        at = self._add(tag, attrs, self.stack[-1])
        if tag == "br" or tag not in INLINE:
            self.page.runs.append((at, "\n"))
        if tag not in VOID:
            self.stack.append(at)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def _close(self, tag, within=frozenset()):
        tags = self.page.tags
        for depth in range(len(self.stack) - 1, 0, -1):
            if tags[self.stack[depth]] == tag:
                del self.stack[depth:]
                return
            if tags[self.stack[depth]] in within:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.page.runs.append((self.stack[-1], "\n"))
        self._close(tag)

    def handle_data(self, data):
        self.page.runs.append((self.stack[-1], data))


def read_page(html: str | None) -> Page:
    reader = _Reader()
    reader.feed((html or "").replace("\x00", ""))
    reader.close()
    return reader.page


def node_features(page: Page) -> np.ndarray:
    """One row per element: subtree text, link and tag density, attribute words, depth and siblings."""
    n = len(page.tags)
    parents = np.array(page.parents)
    text, links, stops, tags = (np.zeros(n) for _ in range(4))
    depth, hidden, in_link, other = ([0] * n for _ in range(4))
    good, bad, position, last_child = ([0] * n for _ in range(4))
    words = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall
    for i, (tag, parent) in enumerate(zip(page.tags, page.parents)):
        named = {w.lower() for w in words(page.attributes[i])} if page.attributes[i] else ()
        good[i], bad[i] = (len(CONTENT_WORDS.intersection(named)), len(OTHER_WORDS.intersection(named))) if named else (0, 0)
        if parent >= 0:
            depth[i], position[i] = depth[parent] + 1, last_child[parent]
            last_child[parent] += 1
            other[i] = other[parent] or bad[parent] > 0
        hidden[i] = tag in HIDDEN or (parent >= 0 and hidden[parent])
        in_link[i] = tag == "a" or (parent >= 0 and in_link[parent])
    for i, run in page.runs:
        if not hidden[i] and run != "\n":
            size = len(run) - run.count(" ") if len(run) < 40 else len(run)
            text[i] += size
            links[i] += size * in_link[i]
            stops[i] += run.count(".") + run.count(",")
    tags += 1
    for i in range(n - 1, 0, -1):
        p = page.parents[i]
        text[p] += text[i]
        links[p] += links[i]
        stops[p] += stops[i]
        tags[p] += tags[i]
    up = np.maximum(parents, 0)
    groups = [[t in g for t in page.tags] for g in TAG_GROUPS]
    return np.column_stack([
        *groups, good, bad, other, hidden, depth, position, np.array(last_child)[up], np.log1p(text), text / max(text[0], 1),
        text / np.maximum(text[up], 1), links / np.maximum(text, 1), stops / np.maximum(text, 1), np.log1p(text / tags),
        np.array(good)[up], np.log1p(text[up] / tags[up]),
    ]).astype(np.float32)


@dataclass
class Trees:
    """Boosted regression trees as arrays: feature, threshold, children, leaf value."""

    trees: list[tuple[np.ndarray, ...]]

    @staticmethod
    def of(model) -> Trees:
        out = []
        for tree, weight in zip(model.trees, model.treeWeights):
            rows: list[list] = []

            def add(node, weight=weight, rows=rows) -> int:
                at = len(rows)
                rows.append([0, np.inf, at, at, weight * node.prediction()])
                if node.subtreeDepth():
                    split = node.split()
                    rows[at][:2] = split.featureIndex(), split.threshold()
                    rows[at][2] = add(node.leftChild())
                    rows[at][3] = add(node.rightChild())
                return at

            add(tree._java_obj.rootNode() if hasattr(tree, "_java_obj") else tree._call_java("rootNode"))
            out.append(tuple(np.array(c) for c in zip(*rows)))
        return Trees(out)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(x), int)
            for _ in range(8):
                at = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
            total += value[at]
        return 2 * total


def kept_elements(page: Page, odds: np.ndarray) -> list[bool]:
    """The most likely choice in which an element is kept only if its parent is."""
    n = len(page.tags)
    gain = [float("-inf") if t in HIDDEN else float(o) for t, o in zip(page.tags, odds)]
    for i in range(n - 1, 0, -1):
        if gain[i] > 0:
            gain[page.parents[i]] += gain[i]
    kept = [True] * n
    for i in range(1, n):
        kept[i] = kept[page.parents[i]] and gain[i] > 0
    return kept


def text_of(page: Page, kept: list[bool]) -> str:
    """Kept text: one line per block, single spaces within, no empty lines."""
    raw = "".join("\n" if run == "\n" else re.sub(r"\s", " ", run) for i, run in page.runs if run == "\n" or kept[i])
    return "\n".join(line for part in raw.split("\n") if (line := " ".join(part.split())))


def _varied(html: str, chance: random.Random) -> str | None:
    """A page whose article is marked as main text, with other wrappers and surroundings drawn at random.

    Surroundings get words of the page itself, so only structure tells them apart.
    """
    found = re.search(r"(?is)<(article|main)\b[^>]*>(.*?)(</\1\s*>|\Z)", html)
    if not found:
        return None
    words = re.sub(r"<[^>]*>|&\w+;", " ", found[2]).split() or ["text"]

    def some(low: int, high: int) -> str:
        start = chance.randrange(len(words))
        return escape(" ".join((words[start:] + words)[: chance.randint(low, high)]))

    def block(name: str) -> str:
        inner = [f"<p>{some(5, 60)}</p>", f"<ul><li><a href='#'>{some(1, 4)}</a></li><li><a href='#'>{some(1, 4)}</a></li></ul>",
                 f"<h3>{some(1, 4)}</h3><div>{some(5, 50)}</div>", some(3, 40)]
        tag = chance.choice(["div", "section", "aside"] if name != "form" else ["form"])
        attribute = chance.choice(["class", "id"])
        return f'<{tag} {attribute}="{name}" data-main="0">{"".join(chance.sample(inner, chance.randint(1, 3)))}</{tag}>'

    names = sorted(OTHER_WORDS)
    around = [block(chance.choice(names)) for _ in range(chance.randint(1, 5))]
    around += [f'<{t} data-main="0">{chance.choice(["", f"<h1>{some(1, 5)}</h1>"])}<p>{some(3, 30)}</p></{t}>' for t in chance.sample(["header", "footer", "aside", "nav", "form"], 2)]
    inside = "".join(block(chance.choice(["comments", "share", "related", "ad", "newsletter", "form"])) for _ in range(chance.randint(0, 2)))
    opening = chance.choice(["article", "main", "div", f'div class="{chance.choice(sorted(CONTENT_WORDS))}"', "article", "section"])
    main = f'<{opening} data-main="1">{found[2]}{inside}</{opening.split()[0]}>'
    cut = chance.randint(0, len(around))
    before, after = html[: found.start()], html[found.end() :]
    return f'{before}{"".join(around[:cut])}{main}{"".join(around[cut:])}{after}'


def _labels(page: Page) -> list[int]:
    """1 for elements of the marked main text and for its ancestors."""
    n, label = len(page.tags), [0] * len(page.tags)
    for i in range(n):
        mark = page.marks[i]
        label[i] = int(mark) if mark in ("0", "1") else label[page.parents[i]] if i else 0
    for i in range(n - 1, 0, -1):
        if page.marks[i] == "1" or (label[i] and not label[page.parents[i]]):
            label[page.parents[i]] = 1
    return label


def fit_main_text(pages: DataFrame, sample_pages: int = 400, trees: int = 20) -> Trees:
    """Fit boosted trees on about ``sample_pages`` pages that mark their text as <article> or <main>.

    Each is used as it is and once with other wrappers and surroundings. Without such
    pages every visible element counts as main text.
    """
    usable = pages.select("html").where(F.col("html").rlike("(?i)<(article|main)[ >]") & (F.length("html") < 100_000))
    share = min(1.0, sample_pages / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows, chance = [], random.Random(1)
    for html in sorted(r.html for r in chosen.toLocalIterator()):
        plain = re.sub(r"(?i)<(article|main)\b", r'<\1 data-main="1"', html, count=1)
        for version in (plain, _varied(html, chance), _varied(html, chance)):
            page = read_page(version)
            rows += [(float(y), x.tolist()) for x, y, t in zip(node_features(page), _labels(page), page.tags) if t not in HIDDEN]
    if not rows:
        return Trees([(np.array([0]), np.array([np.inf]), np.array([0]), np.array([0]), np.array([1.0]))])
    data = pages.sparkSession.createDataFrame(rows, "label double, x array<float>").coalesce(4)
    data = data.select("label", array_to_vector("x").alias("features")).cache()
    try:
        return Trees.of(GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=1).fit(data))
    finally:
        data.unpersist()


def extract_main_text(pages: DataFrame, model: Trees) -> DataFrame:
    """page_id, url and the main text of every page, from its whole HTML.

    Null, empty and text-free pages give an empty text. Repeated rows are each answered;
    other columns are ignored.
    """

    def setup():
        def extract(ids, urls, htmls):
            read = [read_page(h) for h in htmls]
            features = [node_features(p) for p in read]
            odds = np.split(model.log_odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
            return ids, urls, [text_of(p, kept_elements(p, o)) for p, o in zip(read, odds)]

        return extract

    id_type = pages.schema["page_id"].dataType.simpleString()
    return map_lists(pages.select("page_id", "url", "html"), setup, f"page_id {id_type}, url string, text string")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_main_text(pages, fit_main_text(pages)).withColumn("n_chars", F.length("text").cast("long"))
