"""Extracts the main text of web pages by the ratios of their tag paths.

Every block of text lies at the end of a path of tags from the page's root. Blocks that share
a path have the same role: paragraphs of an article, entries of a menu. Per path the length of
the text outside links and its punctuation are averaged over the blocks; smoothing over
neighbours in the page lifts the short paragraphs between long ones, and the product of both
is the path's score. The element that holds most of the score is the article. Paths in it
whose score is too small are left out, unless the page itself marks them as article text.
Elements that name themselves as something else, such as nav, footer or class="comments",
take no part.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import bound_batches

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset("article body center div html main section table tbody td tr".split())
_BLOCKS = (
    frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form header hgroup "
        "hr legend li menu nav ol option p pre search summary tfoot th thead ul".split()
    )
    | _HEADINGS
    | _CONTAINERS
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNREAD = frozenset("audio button canvas datalist iframe noframes noscript object script select style svg template textarea title video".split())
_OTHER_ROLES = frozenset("nav header footer aside form menu dialog search".split())
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
_ARTICLE_ROLES = {"main", "article", "articlebody"}
#: Words of class, id and role attributes that name something other than the article.
_OTHER_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|adsense|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|masthead|header|footer|contentinfo|side-?bar|aside|"
    r"complementary|widgets?|related|recommend\w*|shar(?:e|ing)|social|comments?|commentlist|respond|replies|disqus\w*|cookies?|consent|gdpr|notices?|alert|"
    r"pop-?up|modal|dialog|overlay|newsletter|subscribe|subscription|sign-?up|log-?in|search|forms?|toolbar|pagination|pager|copyright)(?![a-z])"
)
#: Names that only say what else is on the page, as in "has-sidebar".
_LAYOUT = re.compile(r"\b(?:has|with|no|without)-[\w-]+")
_HUMPS = re.compile(r"(?<=[a-z])(?=[A-Z])")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")
_UNFINISHED_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")


@dataclass(slots=True)
class _Element:
    tag: str
    path: int
    parent: _Element | None
    other: bool = False
    article: bool = False
    score: float = 0.0
    blocks: int = 0
    within: bool = False


@dataclass(slots=True)
class _Block:
    element: _Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Page(HTMLParser):
    """Collects a page's blocks of text, each with the element it lies in."""

    def __init__(self, read_forms: bool):
        super().__init__(convert_charrefs=True)
        self.read_forms = read_forms
        self.here = _Element("", 0, None)
        self.elements = [self.here]
        self.paths: dict[tuple[int, str, str], int] = {}
        self.blocks: list[_Block] = []
        self.block: _Block | None = None
        self.unread, self.links, self.has_article = "", 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("article", "main"):
            self.unread = ""
        if self.unread or tag in _UNREAD:
            self.unread = self.unread or tag
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag in _BLOCKS:
            self.block = None
            if tag not in _VOID:
                self._open(tag, dict(attrs))

    def _open(self, tag: str, attrs: dict[str, str | None]) -> None:
        if self.here.tag == "p" or self.here.tag in _CLOSES.get(tag, ()):
            self.here = self.here.parent
        if self.here.tag in _CLOSES.get(tag, ()):
            self.here = self.here.parent
        above = self.here
        names = " ".join(filter(None, (attrs.get("class"), attrs.get("id"), attrs.get("role"))))
        names = _HUMPS.sub("-", names).lower().replace("_", "-")
        inside = above.article
        is_article = tag in ("article", "main") or not _ARTICLE_ROLES.isdisjoint(((attrs.get("role") or "").lower(), (attrs.get("itemprop") or "").lower()))
        marked = bool(names) and tag not in ("html", "body", "main") and bool(_OTHER_WORDS.search(_LAYOUT.sub("", names)))
        if inside and (tag == "header" or "header" in names):
            marked = False  # the article's own title
        elif tag == "form":
            marked = not self.read_forms
        elif tag in _OTHER_ROLES or "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", ""):
            marked = True
        # An article that follows an element left open isn't part of it.
        other = marked or (above.other and not (is_article and not self.has_article))
        is_article = is_article and not other
        self.has_article |= is_article
        path = self.paths.setdefault((above.path, tag, names), len(self.paths) + 1)
        self.here = _Element(tag, path, above, other, inside or is_article)
        self.elements.append(self.here)

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            self.unread = "" if tag == self.unread else self.unread
        elif tag == "a":
            self.links = 0
        elif tag in _BLOCKS:
            self.block, found = None, self.here
            while found is not None and found.tag != tag:
                found = found.parent
            if found is not None:
                self.here = found.parent

    def handle_data(self, data: str) -> None:
        if self.unread or self.here.other:
            return
        if self.block is None:
            self.block = _Block(self.here)
            self.blocks.append(self.block)
        self.block.parts.append(data)
        self.block.linked += self.links * len(data.strip())


def _smoothed(values: np.ndarray) -> np.ndarray:
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def _path_scores(blocks: list[_Block]) -> tuple[np.ndarray, np.ndarray]:
    """The score of each block's path, and whether the path is a menu: several short links."""
    path = np.unique([b.element.path for b in blocks], return_inverse=True)[1]
    length, linked = np.array([len(b.text) for b in blocks], float), np.array([b.linked for b in blocks], float)
    marks = np.array([len(_PUNCTUATION.findall(b.text)) for b in blocks], float)
    count = np.bincount(path)

    def ratio(values: np.ndarray) -> np.ndarray:
        return (np.bincount(path, values) / count)[path]

    text, punctuation = (ratio(_smoothed(ratio(v))) for v in (np.maximum(length - linked, 0), marks))
    menu = (count[path] >= 3) & (ratio(linked) >= 0.8 * ratio(length)) & (ratio(length) < 40)
    return text * (0.1 + punctuation), menu


def _find_article(elements: list[_Element]) -> None:
    """Marks what lies within the smallest container that holds most of the page's score."""
    for e in reversed(elements[1:]):
        e.parent.score += e.score
        e.parent.blocks += e.blocks
    most = 0.6 * elements[0].score
    top = [e for e in elements if e is elements[0] or (e.tag in _CONTAINERS and e.blocks > 1 and e.score >= most)][-1]
    for e in elements:
        e.within = e is top or (e.parent is not None and e.parent.within)


def main_text(html: str, read_forms: bool = False) -> str:
    """The article of a page: its blocks in page order with an empty line between them.

    Forms are read only if there is nothing else, as some pages are one large form.
    """
    page = _Page(read_forms)
    page.feed(_UNFINISHED_TAG.sub("", html))
    page.close()
    for block in page.blocks:
        block.text = " ".join("".join(block.parts).split())
    blocks = [b for b in page.blocks if b.text and (b.element.article or not page.has_article)]
    if not blocks:
        return "" if read_forms or "<form" not in html.lower() else main_text(html, True)
    scores, menu = _path_scores(blocks)
    kept = ~menu
    if not page.has_article:
        for b, score in zip(blocks, scores, strict=True):
            b.element.score += score
            b.element.blocks += 1
        _find_article(page.elements)
        within = np.array([b.element.within for b in blocks])
        kept &= within & (scores >= 0.05 * np.average(scores, weights=[len(b.text) for b in blocks]))
        # A heading belongs to the text that follows it.
        for i in range(len(blocks) - 2, -1, -1):
            kept[i] |= within[i] and kept[i + 1] and blocks[i].element.tag in _HEADINGS
    return "\n\n".join(b.text for b, k in zip(blocks, kept, strict=True) if k)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of every page in ``text_col``, which replaces a column of that name.

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by an empty line. A page without an article, or a null one, has an empty text.
    Every page is read whole and by itself, so repeated rows have equal texts.
    """
    bound_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn(text_col, extracted(F.coalesce(pages[html_col], F.lit(""))))
