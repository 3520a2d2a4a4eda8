"""Main text of web pages by the density of text among tags."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that end a line of the page; inline ones leave it whole.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html iframe legend li main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead title tr ul".split()
)
# Of these, the ones that hold other blocks; a page's text is chosen by them.
CONTAINERS = frozenset("article aside body details dialog div fieldset footer form header main menu nav section table td ul ol dl".split())
# Elements whose text is never read, and those that frame an article.
UNREAD = frozenset("button iframe noscript object script select style svg template textarea title".split())
FURNITURE = frozenset("aside dialog footer form head header menu nav".split())
# Class names, ids and roles of such parts, without hyphens and underscores.
FURNITURE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice overlay pagination popup promo promoted related "
    "disqusthread replies respond search share sharing sidebar skip social sponsor sponsored subscribe toolbar widget "
    "adbanner adcontainer adslot adunit adwrapper commentform commentlist commentsarea commentsection commentssection cookiebanner cookiebar cookieconsent cookienotice "
    "footernav headernav leftsidebar mainmenu mainnav mainnavigation navmenu newslettersignup pagefooter postcomments relatedarticles "
    "relatedcontent relatedlinks relatedposts relatedstories rightsidebar searchbox searchform sharebar sharebuttons sharelinks sitefooter siteheader "
    "sitemenu sitenav sitenavigation skiplink sociallinks socialmedia socialshare topbar topmenu topnav".split()
)

# Parts of hyphenated names that tell the same at the start or the end, such as
# ``ad-block`` and ``user-comments``; not after words like "with".
_STARTS = frozenset("ad ads adsense advert advertisement disqus promo sponsored".split())
_ENDS = frozenset("ad ads advert advertisement comments".split())
_ABOUT = frozenset("with without has no show hide".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _is_advert(name: str) -> bool:
    return name.replace("_", "-").split("-")[0] in _STARTS


def _is_furniture(name: str) -> bool:
    first, *others = name.replace("_", "-").split("-")
    return bool(others) and first not in _ABOUT and (first in _STARTS or others[-1] in _ENDS)


def furniture_names(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The names of furniture among an element's classes, ids and roles. Only whole
    ones count: ``with-sidebar`` is no sidebar."""
    names = [name for k, v in attrs if v and k in ("class", "id", "role") for name in v.lower().split()]
    return FURNITURE_NAMES.intersection(n.replace("-", "").replace("_", "") for n in names) | {n for n in names if _is_furniture(n)}


class PageLines(HTMLParser):
    """Collects a page's lines while its tags stream by: for each, its text, the
    tags in it and the element that it stands in. Elements are numbered as they
    begin, so a parent comes before its children; 0 is the page. ``headings`` are the
    numbers of the lines that are headings."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.tags, self.parents, self.hides = [""], [0], [False]
        self._open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        self._count = Counter()
        self._text: list[str] = []
        self._tags = 0
        self.headings: set[tuple[str, int, int]] = set()

    def _enter(self, tag: str, element: int, unread: bool, in_article: bool) -> None:
        self._open.append((tag, element, unread, in_article))
        self._count[tag] += 1

    def _leave(self, tag: str) -> None:
        """Closes the innermost open element of that name with all in it, if there is one."""
        while self._count[tag]:
            own = self._open.pop()[0]
            self._count[own] -= 1
            if own == tag:
                break

    def _end_line(self, heading: bool = False) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._tags, self._open[-1][1]))
            if heading:
                self.headings.add(self.lines[-1])
            self._tags = 0
        self._text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
            if self._open[-1][0] == "p":
                self._leave("p")
        self._tags += 1
        _, element, unread, in_article = self._open[-1]
        named = furniture_names(attrs) if attrs and tag not in ("html", "body", "main") else set()
        if tag in UNREAD:
            self._enter(tag, element, True, in_article)
        elif tag in CONTAINERS or tag in FURNITURE or tag not in _VOID and any(map(_is_advert, named)):
            # An article's own header holds its title.
            hides = bool(named - {"header"}) or tag in FURNITURE and tag != "header" if in_article else bool(named) or tag in FURNITURE
            self.tags.append(tag)
            self.parents.append(element)
            self.hides.append(hides)
            self._enter(tag, len(self.tags) - 1, unread, in_article or tag in ("article", "main"))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line(tag in ("h1", "h2"))
        self._tags += 1
        self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()

    def below(self, tops: list[bool]) -> list[bool]:
        """Which elements are or lie in one of ``tops``."""
        found = []
        for top, parent in zip(tops, self.parents):
            found.append(top or bool(found) and found[parent])
        return found

    def totals(self, values: list[tuple[int, int]]) -> list[int]:
        """For every element, the sum of ``(element, value)`` in it."""
        whole = [0] * len(self.tags)
        for element, value in values:
            whole[element] += value
        for element in range(len(whole) - 1, 0, -1):
            whole[self.parents[element]] += whole[element]
        return whole

    def _show(self, element: int) -> None:
        """Lets neither an element nor what it stands in count as furniture."""
        while element:
            self.hides[element] = False
            element = self.parents[element]

    def visible_lines(self) -> list[tuple[str, int, int]]:
        """The lines outside the furniture. What is or holds the main element or the
        page's article is none, whatever its name. An article in the furniture, such
        as a comment, is the page's if it is longer than all that is visible; so is a
        form, which then stands around the page."""
        for element, tag in enumerate(self.tags):
            if tag in ("body", "main"):
                self._show(element)
        hidden = self.below(self.hides)
        if not any(hidden):
            return self.lines
        whole = self.totals([(where, len(text)) for text, _, where in self.lines])
        shown = lambda: sum(len(text) for text, _, where in self.lines if not hidden[where])
        for kind in ("article", "form"):
            longest = max((i for i, tag in enumerate(self.tags) if tag == kind), key=whole.__getitem__, default=0)
            if hidden[longest] and whole[longest] > shown():
                self._show(longest)
                hidden = self.below(self.hides)
        return [line for line in self.lines if not hidden[line[2]]]

    def common(self, elements: set[int]) -> int:
        """The innermost element that holds all the given ones."""
        found, *others = elements
        for other in others:
            while found != other:
                found, other = min(found, other), self.parents[max(found, other)]
        return found

    def region(self, dense: list[tuple[str, int, int]], lines: list[tuple[str, int, int]]) -> list[bool]:
        """Which elements belong to the part of the page that its dense lines stand
        in: the article or else the main element with most of their text, or what
        holds them all. Several articles are taken with all between them."""
        total = sum(len(text) for text, _, _ in dense)
        for tag in ("article", "main"):
            outermost = []
            for element, (own, parent) in enumerate(zip(self.tags, self.parents)):
                outermost.append(element and outermost[parent] or (element if own == tag else 0))
            homes = [(outermost[where], len(text)) for text, _, where in dense if outermost[where]]
            if 2 * sum(size for _, size in homes) > total:
                top = self.common({home for home, _ in homes})
                return self.below([i == top for i in range(len(self.tags))])
        held = self.totals([(where, 1) for _, _, where in lines])
        top = self.common({where for _, _, where in dense})
        # What holds one line only wraps a paragraph.
        while top and held[top] < 2:
            top = self.parents[top]
        return self.below([i == top for i in range(len(self.tags))])


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing; the weights are made to sum to one at the edges too."""
    reach = min(int(3 * sigma + 0.5), max(0, len(values) - 1))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    whole = lambda x: np.convolve(x, weights)[reach : reach + len(values)]
    return whole(values) / whole(np.ones(len(values)))


def dense_cluster(density: np.ndarray, turns: int = 20) -> np.ndarray:
    """Which values lie above the threshold that halves the way between the means
    of the two sides it makes; all, where they hardly differ."""
    threshold = density.mean()
    for _ in range(turns):
        high = density > threshold
        if high.all() or not high.any():
            break
        moved = (density[high].mean() + density[~high].mean()) / 2
        if moved == threshold:
            break
        threshold = moved
    return density >= min(threshold, density.max())


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article's text, its blocks joined by one space.

    Every line gets the ratio of its text to its tags. The smoothed ratios are cut
    into a sparse and a dense cluster. The dense lines tell where on the page the
    article is, and that part is taken whole, with its headings, lists, tables and
    short paragraphs. Menus, forms, adverts, comments and the like are left out by
    their element or name.
    """
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    lines = page.visible_lines()
    if not lines:
        return ""
    density = smooth(np.array([len(text) / max(1, tags) for text, tags, _ in lines], float), sigma)
    inside = page.region([line for line, dense in zip(lines, dense_cluster(density)) if dense], lines)
    first = next(i for i, line in enumerate(lines) if inside[line[2]])
    # A heading just before the article is its title.
    title = [lines[first - 1][0]] if first and lines[first - 1] in page.headings else []
    return " ".join(title + [text for text, _, where in lines if inside[where]])


def extract_main_text(html: Column) -> Column:
    """The main text of each whole page; empty for null, empty and textless pages."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(html)
