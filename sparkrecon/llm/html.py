"""The main text of web pages, by the ratio of text to tags along their lines."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that hold regions of a page.
REGIONS = frozenset("article aside body div footer form header main nav section table".split())
#: Elements whose text nobody reads.
SILENT = frozenset("canvas datalist head iframe noscript object script select style svg template textarea title".split())
#: Elements that surround an article, or interrupt it.
ASIDE = frozenset("aside button dialog footer menu nav".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Class, id or role names of what usually surrounds an article. Names such as ``with-sidebar`` describe something else.
AROUND = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|reader|user)[_-]?)?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus\w*|footer|header|masthead|menu|modal|nav\w*|newsletter|notice|"
    r"pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
HEADLINE = re.compile(r"(?:^|\s)(?:entry|post|article|story)[_-]?(?:head|title)", re.IGNORECASE)
HINTED = 0.2  # what a line counts inside a large element with such a name
SIGMA = 1.0


class _Open(NamedTuple):
    """What an open element, or the page, says about the text in it."""

    tag: str = ""
    read: bool = True
    aside: bool = False
    article: bool = False
    region: int = 0
    hint: int = 0


class _Lines(HTMLParser):
    """Lines of text as the parser meets them, each with its count of tags, its region and its hint."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open = [_Open()]
        self.opened = [Counter()]  # open elements by name, those since each open region last
        self.open_regions: Counter[str] = Counter()
        self.text: list[str] = []
        self.tags = 0
        self.regions = [(0, 0, True)]  # parent, first line, whether it is the whole page
        self.hints = [[0, 0]]  # parent and length of text, for elements that seem to surround an article

    def end_line(self) -> None:
        text, here = " ".join("".join(self.text).split()), self.open[-1]
        self.text = []
        if text and here.aside:
            self.hints[0][1] += len(text)
        elif text:
            self.lines.append((text, self.tags, here.region, here.hint))
            self.hints[here.hint][1] += len(text)
            self.tags = 0

    def push(self, element: _Open) -> None:
        self.open.append(element)
        if element.tag in REGIONS:
            self.open_regions[element.tag] += 1
            self.opened.append(Counter())
        else:
            self.opened[-1][element.tag] += 1

    def pop(self) -> str:
        tag = self.open.pop().tag
        if tag in REGIONS:
            self.open_regions[tag] -= 1
            self.opened.pop()
        else:
            self.opened[-1][tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS or tag in ASIDE:
            self.end_line()
            if tag in BLOCKS and self.open[-1].tag == "p":  # a block ends an open paragraph
                self.pop()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID or tag not in REGIONS and tag not in SILENT and tag not in ASIDE and not attrs:
            return
        here = self.open[-1]
        region, hint = here.region, here.hint
        if tag in REGIONS and not here.article:  # an article is one region with all that it holds
            self.regions.append((region, len(self.lines), tag == "body"))
            region = len(self.regions) - 1
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        named = tag not in ("html", "body", "article", "main") and AROUND.search(marks)
        if tag == "form" or named or tag == "header" and not here.article and not HEADLINE.search(marks):
            if tag not in BLOCKS:
                self.end_line()
            self.hints.append([hint, 0])
            hint = len(self.hints) - 1
        self.push(
            _Open(tag, here.read and tag not in SILENT, here.aside or tag in ASIDE, here.article or tag in ("article", "main"), region, hint)
        )

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        opened = self.open_regions if tag in REGIONS else self.opened[-1]
        if tag in BLOCKS or tag in ASIDE or opened[tag] and self.open[-1].hint != self.open[-2].hint:
            self.end_line()
        if opened[tag]:
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open[-1].read:
            self.text.append(data)

    def weights(self) -> list[float]:
        """For each hint what its lines count: nothing unless the element holds most of the page's text."""
        for parent, length in reversed(self.hints[1:]):  # parents come before what they hold
            self.hints[parent][1] += length
        out = [1.0]
        for parent, length in self.hints[1:]:
            out.append(min(out[parent], HINTED) if 2 * length > self.hints[0][1] else 0.0)
        return out


def _with_parts(content: set[int], lines: list[tuple], regions: list[tuple[int, int, bool]]) -> set[int]:
    """The content regions with those nested in them or lying between content of the same parent."""
    first, last = {}, {}
    for line, _, _, region, _ in lines:
        if region in content:
            for holder in (region, regions[region][0]):
                first.setdefault(holder, line)
                last[holder] = line
    found = set(content)
    for region, (parent, begin, _) in enumerate(regions):  # parents come before what they hold
        nested = parent in found and not regions[parent][2]
        if nested or parent in first and first[parent] < begin <= last[parent]:
            found.add(region)
    return found


def main_text(page: str | None) -> str:
    """The page's main text: its blocks in order, joined by line ends.

    Menus, footers and the like are left out, and so are forms, page headers and elements named as what surrounds
    an article, unless they hold most of the page's text: some pages stand in a form, or name the article's
    holder oddly. Lines of such a large element count less than others, which tells long comments from an article.

    The ratio of text to tags of the remaining lines is smoothed with a Gaussian and split into two clusters;
    every region with a line of the upper cluster is content, and all its lines stay, however short. So do the
    regions that it holds, and those between content of the same parent, such as a table between two sections.
    The time grows with the page's length, however deeply its elements are nested.
    """
    parser = _Lines()
    parser.feed(page or "")
    parser.close()
    parser.end_line()
    weight = parser.weights()
    lines = [(number, *line) for number, line in enumerate(parser.lines) if weight[line[3]]]
    if not lines:
        return ""
    ratio = np.array([len(text) / max(1, tags) for _, text, tags, _, _ in lines])
    reach = np.arange(-3, 4)
    bell = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.convolve(ratio, bell, "full")[3:-3] / np.convolve(np.ones(len(ratio)), bell, "full")[3:-3]
    smooth *= [weight[hint] for *_, hint in lines]
    cut = smooth.mean()
    for _ in range(20):  # two clusters of the smoothed ratios, parted half-way between their means
        upper = smooth >= cut
        if upper.all():
            break
        cut = (smooth[upper].mean() + smooth[~upper].mean()) / 2
    content = {line[3] for line, kept in zip(lines, smooth >= cut, strict=True) if kept}
    content = _with_parts(content, lines, parser.regions)
    return "\n".join(text for _, text, _, region, _ in lines if region in content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``, replacing a column of that name.

    pages: html and any other columns, which stay. A null or empty page, or one without text, gives an
    empty text; broken markup is read as far as it goes. Repeated rows each keep their row.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", extract(F.col("html").cast("string")))
