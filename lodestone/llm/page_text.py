"""Main text of web pages by the best-scoring stretch of the page.

A page is a row of tokens: opening tags, closing tags and runs of words. Each
has a score learned from pages whose main content is marked up; words count
for, tags against. One pass finds the contiguous stretch with the largest sum,
and its text blocks are the page's text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A tag that nothing closes ends before the next one. So no place is read again for every tag before it.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*>?|<\?[^>]*>?|"
                    r"<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)(?:>|(?=<))|<(?=/?[a-zA-Z!?])[^<]*+\Z", re.S)
_LABEL = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is not text of the page. Only those of the second set can run to the end of the page.
_RAW = {"script", "style", "noscript", "template", "svg", "iframe", "title", "textarea", "select", "button",
        "object", "math", "canvas", "video", "audio"}
_TO_THE_END = {"script", "style"}
# A second opening tag of these shows that the first was never closed.
_NOT_NESTED = {"select", "button", "canvas", "video", "audio"}
_RAW_TAG = {name: re.compile(rf"<(/?){name}(?=[\s/>])[^<>]*+(?:>|(?=<))", re.I) for name in _RAW}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that don't end a block of text.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
           "font", "i", "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
           "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Opening tags that close open elements: the names closed, and those the search for them stops at.
_CELL = {"td", "th", "caption", "table"}
_CLOSES = {name: [({"p"}, _CELL)] for name in (
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dd", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu",
    "nav", "ol", "p", "pre", "section", "table", "ul")}
_CLOSES["li"] = [({"li"}, {"ul", "ol", "menu"} | _CELL), *_CLOSES["li"]]
_CLOSES["dt"] = _CLOSES["dd"] = [({"dt", "dd"}, {"dl"} | _CELL), *_CLOSES["dt"]]
_CLOSES["td"] = _CLOSES["th"] = [({"td", "th"}, {"tr", "table"})]
_CLOSES["tr"] = [({"tr"}, {"table"})]
_CLOSES["tbody"] = _CLOSES["tfoot"] = [({"thead", "tbody", "tfoot"}, {"table"})]
# Elements around the main text, and words in a class, id or role that name such parts.
_ASIDE = {"nav", "footer", "aside", "menu", "dialog"}
_ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer",
                "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
                "popup", "promo", "related", "replies", "respond", "share", "sharing", "sidebar", "social",
                "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Of these, the words that also name the layout of a page or of its text.
_LAYOUT_WORDS = {"sidebar", "widget"}
# Of these, the words that also name what a text is about, as in share-prices or notice-period.
_TOPIC_WORDS = {"banner", "consent", "menu", "notice", "promo", "related", "share", "sharing", "social", "sponsor"}
# Words that may follow them in the name of a side part, as in share-buttons or notice-box.
_PART_WORDS = {"area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "card", "container",
               "content", "form", "icons", "info", "inline", "inner", "item", "items", "left", "links", "list", "media",
               "message", "outer", "panel", "posts", "right", "row", "section", "slot", "stories", "strip", "text", "top",
               "unit", "wrap", "wrapper"}
# Labels such as has-sidebar and noAds tell about a part what it has, not what it is.
_HAS = re.compile(r"(?<![a-z])(?:has|no|non|with|without)[-_]\S*")
#: Scores used for tokens that the labelled pages don't show: words in and outside side parts, and tags.
DEFAULT_WEIGHTS = {"words": 1.0, "aside": -0.5, "side tag": -0.5, "tag": -0.5}
_MOST = 3.0
# Cells and rows structure a table's text; within the main text they don't count against it.
_TABLE_PARTS = {"table", "caption", "colgroup", "col", "thead", "tbody", "tfoot", "tr", "td", "th"}


def _labels(attributes: str) -> list[list[str]]:
    """The words of each class, id, role and property of a tag."""
    found = " ".join(a or b or c for a, b, c in _LABEL.findall(attributes)) if attributes else ""
    if not found:
        return []
    spaced = _HAS.sub(" ", re.sub(r"([a-z])([A-Z])", r"\1-\2", found).lower())
    return [re.findall(r"[a-z]+", label) for label in spaced.split()] + (
        [["articlebody"]] if "articlebody" in found.lower() else [])


def _names_part(label: list[str]) -> bool:
    """Whether a label names a side part by itself: its last word does, save for words such as box or list."""
    if any(w in _ASIDE_WORDS - _TOPIC_WORDS for w in label):
        return True
    return next((w in _ASIDE_WORDS for w in reversed(label) if w not in _PART_WORDS), False)


class _Element:
    """An element of a page: what its tag says about it, and what the rest of the page makes of it."""

    __slots__ = ("name", "up", "beside", "layout", "marked", "words", "linked", "unsure", "aside", "main", "within")

    def __init__(self, name: str, up: _Element | None, attributes: str):
        self.name, self.up = name, up
        found = _labels(attributes)
        labels = {w for label in found for w in label}
        side = labels & _ASIDE_WORDS if name not in ("body", "html", "article", "main") else set()
        self.beside = name in _ASIDE or name == "form" or bool(side)
        self.layout = name not in _ASIDE and side <= _LAYOUT_WORDS
        # Its labels may tell what the text is about; then its links decide, if it stands within the main text.
        self.unsure = bool(side) and name not in _ASIDE and name != "form" and not any(map(_names_part, found))
        # 3: main content anywhere, 2: unless in a side part, 1: so too, but perhaps a comment or an advert
        self.marked = (3 if name == "main" or "articlebody" in labels else
                       1 if name == "article" and labels & _ASIDE_WORDS else
                       2 if name == "article" or "main" in labels and not self.beside else 0)
        self.words = self.linked = 0
        self.aside = self.main = self.within = False


class _Token:
    """A tag or a run of text, with the part of the page it stands in."""

    __slots__ = ("kind", "text", "breaks", "count", "aside", "main", "within")

    def __init__(self, kind: str, text: str, breaks: bool, count: int, aside: bool, place: _Element):
        self.kind, self.text, self.breaks, self.count, self.aside = kind, text, breaks, count, aside
        self.main, self.within = place.main, place.within


def _after_raw(html: str, at: int, name: str, unclosed: set[str]) -> int:
    """Where the page goes on after a ``_RAW`` element; at its content if that has no end."""
    if name not in unclosed:
        for m in _RAW_TAG[name].finditer(html, at):
            if m[1]:
                return m.end()
            if name in _NOT_NESTED:
                return at
        unclosed.add(name)
    return len(html) if name in _TO_THE_END else at


class _Path:
    """The open elements, outermost first, with the number of each name."""

    def __init__(self, page: _Element):
        self.elements, self._open = [page], Counter()

    def open(self, element: _Element) -> None:
        self.elements.append(element)
        self._open[element.name] += 1

    def holds(self, name: str) -> bool:
        return self._open[name] > 0

    def close(self, names: set[str], stops: Iterable[str] = ()) -> None:
        """Close the innermost element with one of ``names``, and all in it, unless one of ``stops`` lies in between."""
        if not any(self._open[n] for n in names):
            return
        for depth in range(len(self.elements) - 1, 0, -1):
            if self.elements[depth].name in names:
                for e in self.elements[depth:]:
                    self._open[e.name] -= 1
                del self.elements[depth:]
                return
            if self.elements[depth].name in stops:
                return


def _wrappers(elements: list[_Element]) -> set[_Element]:
    """Elements that look like side parts but stand around the main content.

    They are those around the longest element marked as main content, if it has
    more words than all that is in no side part; without such marks, forms and
    parts with a layout's name that hold over half of the page's words.
    """
    total = {e: e.words for e in elements}
    for e in reversed(elements[1:]):
        total[e.up] += total[e]
    firm: set[_Element] = set()
    for e in elements[1:]:
        e.aside = e.up.aside or e.beside
        if e.up in firm or e.name in _ASIDE:
            firm.add(e)
    plain = sum(e.words for e in elements if not e.aside)
    content = max((e for e in elements if e.marked > 2 or e.marked > 1 and e not in firm), key=total.get, default=None)
    found: set[_Element] = set()
    if content is None:
        return {e for e in elements if e.beside and e.layout and 2 * total[e] > total[elements[0]]}
    if content.aside and (content.marked > 2 or total[content] > plain):
        while content is not None:
            found.add(content)
            content = content.up
    return found


def _texts(elements: list[_Element]) -> set[_Element]:
    """Elements whose labels leave open whether they are side parts, and that hold more plain words than links."""
    plain = {e: e.words - 2 * e.linked for e in elements}
    for e in reversed(elements[1:]):
        plain[e.up] += plain[e]
    return {e for e in elements if e.unsure and plain[e] > 0}


def _place(elements: list[_Element]) -> None:
    """Decide for all elements whether they are side parts, main content, or within the element of the main text."""
    around = _wrappers(elements) if any(e.beside for e in elements) else set()
    texts = _texts(elements) if any(e.unsure for e in elements) else set()
    for e in elements[1:]:
        # A page's own header is a side part; the header of an article holds its title.
        e.aside = e.marked < 3 and e not in around and (
            e.up.aside or e.beside and not (e.up.main and e in texts) or e.name == "header" and not e.up.main)
        e.main = e.within = e.up.main or e.marked > 0 and not e.aside
    if not any(e.main for e in elements):
        held = {e: 0 if e.aside else e.words for e in elements}
        for e in reversed(elements[1:]):
            held[e.up] += held[e]
        # The elements with over half of the words lie within each other, so the last is the innermost.
        inmost = [e for e in elements[1:] if 2 * held[e] > held[elements[0]] and e.name not in _INLINE | {"p", "li"}]
        if inmost and inmost[-1].name not in ("html", "body"):
            inmost[-1].within = True
            for e in elements[1:]:
                e.within = e.within or e.up.within
                if e.up.within and e.aside:
                    e.aside = e.up.aside or e.name == "header" or e.beside and e not in texts


def page_tokens(html: str) -> list[_Token]:
    """Tags and text runs of a page; comments, scripts and the like are left out."""
    elements = [_Element("", None, "")]
    path = _Path(elements[0])
    unclosed: set[str] = set()
    found: list[tuple[str, str, int, _Element]] = []  # name, text, count, element
    at = 0

    def add_text(text: str) -> None:
        text = unescape(text)
        count = len(text.split())
        path.elements[-1].words += count
        path.elements[-1].linked += count if path.holds("a") else 0
        found.append(("", text, count, path.elements[-1]))

    for m in _TOKEN.finditer(html):
        if m.start() < at:
            continue
        if m.start() > at:
            add_text(html[at:m.start()])
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if m[1]:
            found.append(("/" + name, "", 1, path.elements[-1]))
            path.close({name})
            continue
        if name in _RAW and not m[3].endswith("/"):
            at = _after_raw(html, at, name, unclosed)
            continue
        for ends, stops in _CLOSES.get(name, ()):
            path.close(ends, stops)
        elements.append(_Element(name, path.elements[-1], m[3]))
        found.append((name, "", 1, elements[-1]))
        if name not in _VOID and not m[3].endswith("/"):
            path.open(elements[-1])
    if at < len(html):
        add_text(html[at:])

    _place(elements)
    return [_Token("aside" if e.aside else "words", text, False, count, e.aside, e) if not name else
            _Token("side tag" if e.aside else name, "", name.lstrip("/") not in _INLINE, count, e.aside,
                   e if name[0] == "/" else e.up)
            for name, text, count, e in found]


def fit_weights(pages: DataFrame, max_pages: int = 2_000) -> dict[str, float]:
    """Score per kind of token, from pages that mark their main content (``article``, ``main``).

    A kind's score is the logarithm of how much likelier it is within the main
    content than outside, kept within 3 of zero, positive for words and
    negative for tags and side parts. At most ``max_pages`` pages are used, picked by a hash of
    ``page_id``; only one row per kind of token reaches the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[str, bool], int] = {}
            for html in batch["html"]:
                tokens = page_tokens(html)
                if any(t.main for t in tokens):
                    for t in tokens:
                        inside = t.main and not t.aside and t.kind not in ("/article", "/main")
                        found[t.kind, inside] = found.get((t.kind, inside), 0) + t.count
            yield pd.DataFrame([(k, i, n) for (k, i), n in found.items()], columns=["kind", "inside", "n"])

    picked = pages.where("html IS NOT NULL").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    rows = (pages.where("html IS NOT NULL").select("page_id", "html").join(F.broadcast(picked.distinct()), "page_id")
            .select("html").mapInPandas(count, "kind string, inside boolean, n long")
            .groupBy("kind", "inside").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "kind", "inside").limit(1_000).collect())
    counts = {(r["kind"], r["inside"]): r["n"] for r in rows}
    total = {side: 1 + sum(n for (_, i), n in counts.items() if i is side) for side in (True, False)}
    weights = dict(DEFAULT_WEIGHTS)
    for kind in {k for k, _ in counts}:
        odds = math.log((counts.get((kind, True), 0) + 1) / total[True]) - \
            math.log((counts.get((kind, False), 0) + 1) / total[False])
        least = -_MOST if kind not in ("aside", "side tag") else -0.5  # these never reach the text anyway
        weights[kind] = min(max(odds, 0.1), _MOST) if kind == "words" else max(min(odds, -0.1), least)
    return weights


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous part with the largest positive sum; the longest of equal ones."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or total == best > 0 and i + 1 - start > found[1] - found[0]:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str, weights: dict[str, float]) -> str:
    """Text blocks of the best stretch of a page, joined by blank lines; side parts within it are left out.

    Side parts and the cells of tables count nothing within the element of the main text, so they don't cut off
    what follows them.
    """
    tokens = page_tokens(html)
    start, end = best_stretch([0.0 if t.within and (t.aside or t.kind.lstrip("/") in _TABLE_PARTS) else
                               weights.get(t.kind, weights["tag"]) * t.count for t in tokens])
    blocks, parts = [], []
    for t in tokens[start:end]:
        if t.breaks:
            blocks.append("".join(parts))
            parts = []
        elif t.kind == "words":
            parts.append(t.text)
        elif t.kind == "br":
            parts.append(" ")
    blocks.append("".join(parts))
    return "\n\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def extract_page_text(pages: DataFrame, max_pages: int = 2_000) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    A null or empty page gives an empty text. Repeated rows are returned as often as they come.
    """
    weights = fit_weights(pages, max_pages)

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(lambda h: main_text(h or "", weights))

    return (pages.select("page_id", "url", text_of("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
