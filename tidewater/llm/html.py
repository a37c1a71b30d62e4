"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block element is a line. The text lengths of a
few lines are summed in a sliding window; the article starts where the sums surge
and ends where they dive to nothing. Article elements only hint at these bounds.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from heapq import heappop, heappush
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, functions as F

#: Lines in a window, and the text it must hold for a surge outside an article element.
WINDOW, SURGE = 3, 86

#: How many times the window sums around it an element described by its asides must reach to be none.
TOWERS = 3

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title|head)\b(?:.*?</(?P=raw)\s*>|[^>]*>)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][\w:-]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*|[^>]*)>|<[!?/][^>]*>|<[a-z/!][^<>]*\Z""", re.S | re.I)

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind starts.
UNCLOSED = frozenset("li dt dd tr td th option".split())
ASIDE = frozenset("nav footer aside form menu dialog button header".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ASIDE_NAME = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|menu|modal|nav|navbar|navigation"""
    r"""|newsletter|notice|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])""", re.I)
#: Names such as has-sidebar or search-page say what an element has or is for, not that it is an aside.
_DESCRIBES = re.compile(r"^(?:has|hide|is|no|show|with|without)[-_]|[-_](?:layout|page|template)$", re.I)

#: How surely an element is an aside: its name describes it, names it, or its tag says so.
DESCRIBED, NAMED, TAGGED = 1, 2, 3


class Aside(NamedTuple):
    """An element that may be a menu, an advert, comments or the like."""

    parent: int
    sure: int


def _named_aside(attributes: str) -> int:
    """DESCRIBED or NAMED if a class, id or role of the element is like an aside's, else 0."""
    if not _ASIDE_NAME.search(attributes):
        return 0
    names = [name for found in _NAMES.findall(attributes) for name in "".join(found).split() if _ASIDE_NAME.search(name)]
    return max((DESCRIBED if _DESCRIBES.search(name) else NAMED for name in names), default=0)


def lines(page: str) -> tuple[list[tuple[str, int, int, int]], list[Aside]]:
    """(text, characters outside links, article, aside) of every block with text,
    in order, and the asides.

    ``article`` numbers the article elements from 1 and is 0 outside; ``aside`` is
    the innermost one's place in the list, whose first entry is the page itself.
    """
    found: list[tuple[str, int, int, int]] = []
    asides = [Aside(0, 0)]
    # Open elements with the aside around each, and how many there are of each name.
    opened: list[tuple[str, int]] = []
    count: Counter[str] = Counter()
    text: list[str] = []
    linked = depth = article = at = aside = 0
    link = False

    def flush():
        nonlocal linked
        if line := " ".join(unescape("".join(text)).split()):
            found.append((line, max(0, len(line) - linked), article if depth else 0, aside))
        text.clear()
        linked = 0

    def close() -> str:
        nonlocal aside, link
        name, around = opened.pop()
        # A link that was never closed ends with its menu.
        link, aside = link and around == aside, around
        count[name] -= 1
        return name

    for m in _MARKUP.finditer(page):
        text.append(page[at:m.start()])
        linked += (m.start() - at) * link
        at, name = m.end(), (m["name"] or "").lower()
        if not name or name in INLINE and name not in ("a", "br"):
            continue
        if name == "a":
            link = not m["close"]
            continue
        if name == "br":
            text.append(" ")
            continue
        flush()
        if name in ARTICLE:
            if m["close"]:
                depth = max(0, depth - 1)
            else:
                article, depth = article + (depth == 0), depth + 1
        if m["close"]:
            while count[name] and close() != name:
                pass
        elif name not in VOID and not m["rest"].endswith("/"):
            if opened and (opened[-1][0] == "p" or opened[-1][0] == name and name in UNCLOSED):
                close()
            opened.append((name, aside))
            count[name] += 1
            if name not in ARTICLE and name not in ("body", "html"):
                # A form may hold the whole page.
                sure = (NAMED if name == "form" else TAGGED) if name in ASIDE and not (name == "header" and depth) else _named_aside(m["rest"])
                if sure:
                    asides.append(Aside(aside, sure))
                    aside = len(asides) - 1
    text.append(page[at:])
    flush()
    return found, asides


def _peaks(blocks: list[tuple[str, int, int, int]], count: int) -> list[int]:
    """The highest window sum over the lines that stand directly in each aside."""
    last: list[deque[int]] = [deque(maxlen=WINDOW) for _ in range(count)]
    peaks = [0] * count
    for _, n, _, aside in blocks:
        last[aside].append(n)
        peaks[aside] = max(peaks[aside], sum(last[aside]))
    return peaks


def without_asides(page: str) -> list[tuple[str, int, int]]:
    """(text, characters outside links, article) of the lines outside asides.

    An element that is described by its asides, such as a wrapper that has a sidebar,
    is none if its text towers over the text around it or if it holds the page's only
    article element. One that is named or tagged as an aside stays one, however much
    text it has, as long as there is other text: only then may it be an odd wrapper, or
    a menu that was never closed before the article. Those with the most text come first.
    """
    blocks, asides = lines(page)
    own = _peaks(blocks, len(asides))
    peaks, articles = own.copy(), [False] * len(asides)
    for *_, article, aside in blocks:
        articles[aside] |= article > 0
    own_articles = articles.copy()
    inner: list[list[int]] = [[] for _ in asides]
    for i in range(len(asides) - 1, 0, -1):
        parent = asides[i].parent
        inner[parent].append(i)
        peaks[parent] = max(peaks[parent], peaks[i])
        articles[parent] |= articles[i]
    kept, peak, article, waiting = {0}, own[0], own_articles[0], []
    newest = 0
    while True:
        for i in inner[newest]:
            heappush(waiting, (asides[i].sure, not articles[i], -peaks[i], i))
        while waiting:
            sure, *_, newest = heappop(waiting)
            only_article = articles[newest] and not article
            if sure == TAGGED:
                none = only_article and peak < SURGE
            elif sure == NAMED:
                none = not peak and (only_article or not article and peaks[newest] > TOWERS * SURGE)
            else:
                # Any text in an article element counts as a surge.
                least = max(peak, SURGE if article else SURGE // TOWERS if peak else 0)
                none = peaks[newest] > TOWERS * least or only_article and TOWERS * peaks[newest] >= peak
            if none:
                break
        else:
            return [(t, n, a) for t, n, a, aside in blocks if aside in kept]
        kept.add(newest)
        peak, article = max(peak, own[newest]), article or own_articles[newest]


def passages(blocks: list[tuple[str, int, int]]) -> list[tuple[int, int, list[str]]]:
    """(article, characters outside links, texts) from every surge to its dive.

    Short lines right before a surge, such as a heading, belong to it. An article
    element bounds its passage: any text in it is a surge, and it dives at the end.
    No window reaches across such a bound.
    """
    found = []
    runs = [(article, list(run)) for article, run in groupby(blocks, key=lambda b: b[2])]
    sums = []
    for _, run in runs:
        sizes = [n for _, n, _ in run] + [0] * WINDOW
        sums.append([sum(sizes[i:i + WINDOW]) for i in range(len(run))])
    # A short page has no surge of the usual size; its highest sum is one then.
    surge = SURGE if any(article for article, _ in runs) else min(SURGE, max(map(max, sums), default=0))
    for (article, run), heights in zip(runs, sums):
        start = i = 0
        while i < len(run):
            end = i + 1
            if article or heights[i] >= surge and run[i][1]:
                end = len(run) if article else next((j for j in range(i, len(run)) if not heights[j]), len(run))
                found.append((article, sum(n for _, n, _ in run[start:end]), [t for t, *_ in run[start:end]]))
                start = end
            elif not run[i][1]:
                start = end
            i = end
    return found


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by one space; empty if none.

    If the longest passage is an article element, the text is that of all article
    elements. Otherwise these are teasers or the like, and the text is every passage,
    in such an element or not, with at least a fifth of the longest one's text.
    """
    found = passages(without_asides(page or ""))
    longest = max((n for _, n, _ in found), default=0)
    if any(article and n == longest for article, n, _ in found):
        kept = [texts for article, _, texts in found if article]
    else:
        kept = [texts for _, n, texts in found if 5 * n >= longest]
    return " ".join(t for texts in kept for t in texts)


def main_text_column(html: str) -> Column:
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    return extract(F.coalesce(F.col(html), F.lit("")))
