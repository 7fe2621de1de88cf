"""The main text of web pages.

The standard library's parser reads a page as a stream of events. Block elements cut its text into
lines. Each line has a ratio of text to tags; the ratios are smoothed over neighbouring lines with a
Gaussian, and split into a high and a low cluster. The innermost container that holds nearly all
text of the high cluster is the content region, or the article around it; without an article, the region
grows to the outermost container that adds more dense text and headings than other text. All its lines are kept,
short ones too, but for elements that are no part of an article: menus, headers, footers, sidebars,
notices, adverts, forms, scripts, styles and comments, known by tag, role, class or id. A form, role,
class or id does not count where the element holds the page's main element, all its articles or, without
articles, nearly all dense text: it is a wrapper then.

Defined results: a null or empty page, or one without such text, gives an empty text; unclosed and
stray tags are tolerated, and a tag that the page's end breaks off is dropped; character references are
decoded; white space within a line becomes one space, and lines are joined by one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlay.llm.batches import in_small_batches

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article body div main section table tbody td".split())
BLOCKS = CONTAINERS | frozenset("""address blockquote caption center dd details dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 hr html li ol p pre summary th thead tr ul""".split())
SKIPPED = frozenset("""aside button canvas datalist dialog footer form head header iframe math menu nav noscript object
    option script search select style svg template textarea title""".split())
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
#: Classes and ids that mark an element as no part of the article, alone or joined with each other and
#: with the words of ``NAME_PARTS``, as in site-footer.
SKIPPED_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer header menu nav navbar navigation newsletter notice pagination popup promo related
    replies share sharing sidebar social sponsor sponsored subscribe widget""".split())
NAME_PARTS = frozenset("""area bar block bottom box container content global inner left links list main page post primary
    right secondary section site top wrap wrapper""".split())
#: Elements that a sibling of the same kind closes.
CLOSED_BY_NEXT = frozenset("dd dt li option p td th tr".split())
NEVER_SKIPPED = frozenset("article body html main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Lines to each side that smooth a ratio, in standard deviations of one line, and the share of the
#: dense text that the content region holds.
SPREAD, REGION_SHARE = 2, 0.8
#: Characters a tag that a line has at least if it widens the region.
LEAST_RATIO = 10

_KERNEL = np.exp(-0.5 * np.arange(-2 * SPREAD, 2 * SPREAD + 1) ** 2 / SPREAD**2)
_names = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall
_tag_start = re.compile(r"<[a-zA-Z/!?]")


class LineReader(HTMLParser):
    """Collects the lines of a page, each with its text, tags and innermost container."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, whether its text is skipped, container
        self.parents, self.kinds = [-1], ["html"]
        self.doubtful: set[int] = set()  # containers that are no part of the article unless they wrap it
        self.lines: list[tuple[str, int, int]] = []
        self.headings: set[tuple[str, int]] = set()
        self.parts: list[str] = []
        self.tags = 0

    @property
    def state(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, 0)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.state[1]))
            if any(kind in HEADINGS for kind, _, _ in self.open[-3:]):
                self.headings.add((text, self.state[1]))
            self.tags = 0
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
            self.close_before(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        skipped, container = self.state
        if not skipped:
            skipped = self.is_skipped(tag, attrs)
            doubtful = not skipped and self.is_doubtful(tag, attrs)
            if doubtful and tag not in BLOCKS and tag != "form":  # too small a part of a page to wrap it
                skipped = True
            if (tag in CONTAINERS or doubtful) and not skipped:
                self.parents.append(container)
                self.kinds.append(tag)
                container = len(self.parents) - 1
                if doubtful:
                    self.doubtful.add(container)
        self.open.append((tag, skipped, container))

    def is_skipped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag == "header":  # an article's own header holds its title
            return all(kind != "article" for kind, _, _ in self.open)
        return tag in SKIPPED and tag != "form" or "hidden" in dict(attrs) and tag not in NEVER_SKIPPED | HEADINGS

    def is_doubtful(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag == "form":
            return True
        if tag in NEVER_SKIPPED or tag in HEADINGS:
            return False
        values = {name: value for name, value in attrs if value}
        if values.get("role", "").lower() in SKIPPED_ROLES:
            return True
        names = [{word.lower() for word in _names(name)} for key in ("class", "id") for name in values.get(key, "").split()]
        return (any(name & SKIPPED_NAMES and name <= SKIPPED_NAMES | NAME_PARTS for name in names)
                and all(kind not in ("code", "pre") for kind, _, _ in self.open))  # a listing's words are marked up

    def close_before(self, tag: str) -> None:
        """Close what the start of a block element ends without an end tag."""
        for at in range(len(self.open) - 1, -1, -1):
            kind = self.open[at][0]
            if kind == "p" or kind == tag and tag in CLOSED_BY_NEXT or {kind, tag} == {"dd", "dt"}:
                del self.open[at:]
                return
            if kind in BLOCKS or kind in SKIPPED:
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag not in BLOCKS and tag not in SKIPPED and self.open[at][0] in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.state[0]:
            self.parts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """HTML has no marked sections: ``<![`` starts a comment that ends at the next ``>``."""
        return self.parse_bogus_comment(i, report)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)


def dense_lines(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Whether each line's smoothed text-to-tag ratio is in the higher of two clusters."""
    ratios = np.array([len(text) / max(tags, 1) for text, tags, _ in lines])
    reach = len(_KERNEL) // 2
    weights = np.convolve(np.ones(len(lines)), _KERNEL)[reach:-reach]
    smooth = np.convolve(ratios, _KERNEL)[reach:-reach] / weights
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        above = smooth >= (low + high) / 2
        if above.all():
            break
        new = smooth[~above].mean(), smooth[above].mean()
        if new == (low, high):
            break
        low, high = new
    return above


def held(own: list[int], parents: list[int]) -> list[int]:
    """Sums of each container's own value and those of all containers in it."""
    sums = list(own)
    for container in range(len(parents) - 1, 0, -1):  # a container's number is above its parent's
        sums[parents[container]] += sums[container]
    return sums


def dense_text(lines: list[tuple[str, int, int]], dense: np.ndarray, parents: list[int]) -> list[int]:
    own = [0] * len(parents)
    for (text, _, container), counts in zip(lines, dense, strict=True):
        own[container] += len(text) * bool(counts)
    return held(own, parents)


def without_doubtful(reader: LineReader) -> list[tuple[str, int, int]]:
    """The lines outside doubtful containers, but for those that wrap the article."""
    lines, parents, kinds = reader.lines, reader.parents, reader.kinds
    if not lines or not reader.doubtful:
        return lines
    weight = dense_text(lines, dense_lines(lines), parents)
    mains, articles = (held([int(kind == wanted) for kind in kinds], parents) for wanted in ("main", "article"))
    dropped = [False] * len(parents)
    for at in range(1, len(parents)):
        wraps = (mains[at] or articles[at] == articles[0] and (articles[0] or weight[at] >= REGION_SHARE * weight[0]))
        dropped[at] = dropped[parents[at]] or at in reader.doubtful and not wraps
    kept, passed = [], 0
    for text, tags, container in lines:
        if dropped[container]:
            passed += tags
        else:
            kept.append((text, tags + passed, container))
            passed = 0
    return kept


def widened(region: int, lines: list[tuple[str, int, int]], dense: np.ndarray, reader: LineReader) -> int:
    """The outermost container around the region that adds more dense text and headings than other text."""
    parents = reader.parents
    good, other = [0] * len(parents), [0] * len(parents)
    for (text, tags, container), counts in zip(lines, dense, strict=True):
        heading = (text, container) in reader.headings
        # Smoothing makes a menu beside a long paragraph dense; its own ratio tells.
        (good if heading or counts and len(text) >= LEAST_RATIO * tags else other)[container] += len(text)
    good, other = held(good, parents), held(other, parents)
    widest, above = region, parents[region]
    while above >= 0:
        if good[above] - good[region] > other[above] - other[region]:
            widest = above
        above = parents[above]
    return widest


def main_text(html: str) -> str:
    """The text of a page's content region."""
    reader = LineReader()
    unfinished = _tag_start.search(html, html.rfind(">") + 1)
    reader.feed(html[:unfinished.start()] if unfinished else html)
    reader.close()
    reader.end_line()
    if not (lines := without_doubtful(reader)):
        return ""
    parents, kinds = reader.parents, reader.kinds
    dense = dense_lines(lines)
    weight = dense_text(lines, dense, parents)
    region = max(container for container, held_ in enumerate(weight) if held_ >= REGION_SHARE * weight[0])
    above, article = region, -1
    while above > 0:
        if kinds[above] == "article":
            article = above
        above = parents[above]
    region = article if article > 0 else widened(region, lines, dense, reader)
    inside = [False] * len(parents)
    for container in range(len(parents)):
        inside[container] = container == region or container > 0 and inside[parents[container]]
    return " ".join(text for text, _, container in lines if inside[container])


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add main_text to every page; a column of this name is replaced."""
    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py() or "") for page in batch], pa.string())

    return in_small_batches(pages).withColumn("main_text", extracted(F.col(html)))
