"""Extract the main text of web pages using line-block text density.

Stripping the markup turns a page into lines of text, with blank lines at layout boundaries. Text
lengths are summed over a sliding window of lines. A dense region is a run of lines where that sum
reaches a threshold, and it ends where the sum drops to zero. Dense regions locate the main content.
Gaps between the sections of a single article do not end the article.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, replace
from itertools import accumulate, groupby, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlace.llm.batches import map_texts
from ledgerlace.llm.rows import with_struct_fields

# HTML tags grouped by their role in a page.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup hr li menu ol p pre summary table th tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTENT_RANKS = {"main": 1, "article": 2}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
ITEM_TAGS = frozenset("a dd dt li td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg video".split()
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?![\w-]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Numbers this long are not valid code points, and Python rejects very long integer strings.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

_EXTRACTED_TYPE = pa.struct({"text": pa.string(), "n_chars": pa.int64()})


def extract_main_text(
    pages: DataFrame,
    window: int = 3,
    density_threshold: int = 80,
    min_share: float = 0.5,
) -> DataFrame:
    """Add ``text``, the article in each page's ``html``, and ``n_chars``, its length in code points.

    A region is dense if the character count over some ``window`` of its lines reaches
    ``density_threshold``, or the page's maximum if that is lower. The largest dense region locates
    the article: the enclosing ``<main>``, or else the container it shares with the headline. The
    article's sections are kept with their headings, regardless of length. A region elsewhere on the
    page is included if it has at least ``min_share`` of the largest region's text, so tied regions
    are all kept. Each block becomes one line, with character references decoded and whitespace
    collapsed.

    Null, empty and boilerplate-only pages produce empty text. Pages are processed independently and
    without a shuffle, in linear time even if the markup is malformed.
    """

    def extract(page: bytes) -> tuple[str, int]:
        lines, containers = _LineParser(window).read(page.decode())
        regions = _find_dense_regions(
            [line.weight for line in lines], window, density_threshold
        )
        text = "\n".join(_select_main_lines(lines, containers, regions, min_share))
        return text, len(text)

    return with_struct_fields(pages, map_texts("html", extract, _EXTRACTED_TYPE))


class _Line(NamedTuple):
    """A line of text with its weight (prose character count) and nearest enclosing tags."""

    text: str = ""
    weight: int = 0
    content_rank: int = 0
    block: str = ""
    container: str = ""


class _Container(NamedTuple):
    """A container element and the range of line indices it spans."""

    tag: str
    span: range


def _find_dense_regions(
    weights: list[int], window: int, density_threshold: int
) -> list[range]:
    """Return each dense region, from its first prose line to where the window sum drops to zero."""
    prefix_sums = list(accumulate([*weights, *[0] * window], initial=0))
    window_sums = [
        prefix_sums[i + window] - prefix_sums[i] for i in range(len(weights))
    ]
    threshold = min(density_threshold, max(window_sums, default=0))
    regions, start = [], 0
    for has_text, run in groupby(window_sums, bool):
        run_sums = list(run)
        if has_text and max(run_sums) >= threshold:
            first_line = next(i for i in range(start, len(weights)) if weights[i])
            regions.append(range(first_line, start + len(run_sums)))
        start += len(run_sums)
    return regions


def _select_main_lines(
    lines: list[_Line],
    containers: list[_Container],
    regions: list[range],
    min_share: float,
) -> list[str]:
    """Return the prose lines of the article and of any sufficiently large regions outside it."""
    if not regions:
        return []
    sizes = [sum(lines[i].weight for i in region) for region in regions]
    max_size = max(sizes)
    main_region = regions[sizes.index(max_size)]
    article_span = _find_article_span(lines, containers, regions, main_region)
    # An <article> already forms a single region, and one below the density threshold is a teaser.
    selected = (
        set()
        if lines[main_region.start].content_rank == CONTENT_RANKS["article"]
        else set(article_span)
    )
    for region, size in zip(regions, sizes):
        if (
            region[0] in article_span
            or region[-1] in article_span
            or size >= min_share * max_size
        ):
            selected.update(region)
    return [line.text for i, line in enumerate(lines) if line.weight and i in selected]


def _find_article_span(
    lines: list[_Line],
    containers: list[_Container],
    regions: list[range],
    main_region: range,
) -> range:
    """Return the line range of the article containing ``main_region``."""
    headings = [
        i for i, line in enumerate(lines) if line.weight and line.block in HEADING_TAGS
    ]
    top_heading_tag = min((lines[i].block for i in headings), default="")
    headlines = [i for i in headings if lines[i].block == top_heading_tag]
    parent = _find_content_parent(containers, main_region, headlines)
    # A container that ends just before the page's first <h2> holds only the headline and the lead.
    next_line = next(
        (i for i in range(parent.span.stop, len(lines)) if lines[i].weight), None
    )
    if parent.tag == "div" and [i for i in headings if lines[i].block == "h2"][:1] == [
        next_line
    ]:
        parent = _find_content_parent(containers, main_region, [*headlines, next_line])
    spans = [
        main_region,
        *(
            container.span
            for container in containers
            if container.tag in ("article", "section")
        ),
    ]
    if parent.tag == "body":
        # The body also holds site-wide containers, which come before and after the article content.
        spans += [
            region for region in regions if lines[region.start].container == "body"
        ]
        if headings:
            heading_containers = (
                container
                for container in containers
                if headings[-1] in container.span[:-1]
            )
            spans.append(
                range(headlines[0], next(heading_containers, parent).span.stop)
            )
        return range(
            min(span.start for span in spans), max(span.stop for span in spans)
        )
    if headings or any(lines[i].block == "div" for i in main_region):
        return parent.span
    # Without headings, treat bare <div> text after the last paragraph and section as comments.
    end_lines = [i for i in parent.span if lines[i].weight and lines[i].block != "div"]
    end_lines += [span[-1] for span in spans if span[-1] in parent.span]
    return range(parent.span.start, max(end_lines) + 1)


def _find_content_parent(
    containers: list[_Container], main_region: range, headlines: list[int]
) -> _Container:
    """Return the region's enclosing ``<main>``, or the innermost container with its siblings and ``headlines``."""
    first = min([main_region[0], *headlines])
    last = max([main_region[-1], *headlines])
    ancestors = [
        container
        for container in containers
        if first in container.span and last in container.span
    ]
    if main := next(
        (container for container in reversed(ancestors) if container.tag == "main"),
        None,
    ):
        return main
    section = next(
        (container for container in reversed(ancestors) if container.tag == "section"),
        None,
    )
    if headlines and not section:
        return ancestors[0]
    n_lines = len((section or ancestors[0]).span)
    return next(
        (container for container in ancestors if len(container.span) > n_lines),
        ancestors[-1],
    )


@dataclass(slots=True)
class _Element:
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    container: str = "body"
    first_line: int = 0
    furniture_marks: frozenset[str] = frozenset()
    content_rank: int = 0
    is_link: bool = False

    @property
    def in_article(self) -> bool:
        return self.content_rank == CONTENT_RANKS["article"]


class _LineParser:
    """Parse one page into lines, each weighted by its prose character count.

    Boilerplate and lines that are mostly links have zero weight. So do lines outside the page's
    ``<article>``, or else its ``<main>``, when that element contains text.
    """

    def __init__(self, gap: int):
        self._gap = gap
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = 0
        self._lines: list[_Line] = []
        self._boxes: list[_Container] = []
        self._blanks_before: Counter[int] = Counter()

    def read(self, page: str) -> tuple[list[_Line], list[_Container]]:
        """Return the lines of ``page`` (including blank ones) and its containers (children before parents)."""
        position = 0
        for markup in _MARKUP_PATTERN.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(page[position:])
        self._end_line()
        for element in [*reversed(self._open), _Element("body")]:
            self._add_box(element)

        best_rank = max((line.content_rank for line in self._lines), default=0)
        lines, new_indices = [], []
        for i, line in enumerate(self._lines):
            lines += [_Line()] * min(self._gap, self._blanks_before[i])
            new_indices.append(len(lines))
            lines.append(
                line if line.content_rank == best_rank else line._replace(weight=0)
            )
        return lines, [
            _Container(tag, range(new_indices[span[0]], new_indices[span[-1]] + 1))
            for tag, span in self._boxes
        ]

    def _add_box(self, element: _Element) -> None:
        if element.tag in CONTAINER_TAGS and element.first_line < len(self._lines):
            self._boxes.append(
                _Container(element.tag, range(element.first_line, len(self._lines)))
            )

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].furniture_marks:
            self._pending.append(
                html.unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            )
            if self._open[-1].is_link:
                self._link_chars += len(self._pending[-1].strip())

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            element = self._open[-1]
            is_prose = element.in_article or 2 * self._link_chars <= len(text)
            weight = len(text) if is_prose else 0
            self._lines.append(
                _Line(
                    text, weight, element.content_rank, element.block, element.container
                )
            )
        self._pending, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._end_line()
        elif tag in BLOCK_TAGS:
            self._end("p")
        if tag in ITEM_TAGS and self._open[-1].tag == tag:
            self._end(tag)
        if (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        if tag in ("article", "h1"):
            self._trust_form()
        element = replace(self._open[-1], tag=tag, first_line=len(self._lines))
        element.block = tag if tag in BLOCK_TAGS else element.block
        element.container = tag if tag in CONTAINER_TAGS else element.container
        element.is_link |= tag == "a"
        element.content_rank = max(element.content_rank, CONTENT_RANKS.get(tag, 0))
        if tag in ("html", "body", "main"):
            element.furniture_marks = frozenset()
        else:
            # An article's own header contains its headline, so it is not boilerplate.
            signals = _get_boilerplate_signals(tag, attributes)
            element.furniture_marks |= (
                signals - {"header"} if element.content_rank else signals
            )
        self._open.append(element)
        self._open_tags[tag] += 1

    def _trust_form(self) -> None:
        """Stop treating an open form as boilerplate, since some sites wrap the whole page in one."""
        if self._open[-1].furniture_marks == {"form"}:
            for element in takewhile(
                lambda element: element.furniture_marks, reversed(self._open)
            ):
                element.furniture_marks = frozenset()

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            closed_tag = element.tag
            self._open_tags[closed_tag] -= 1
            self._add_box(element)
            if closed_tag in CONTAINER_TAGS and not self._open[-1].in_article:
                self._set_off(element)

    def _set_off(self, container: _Element) -> None:
        """Pad a container with blank lines, using a full gap unless it only acts as a paragraph."""
        n_lines = len(self._lines) - container.first_line
        n_blanks = (
            self._gap if n_lines > 1 or n_lines and container.in_article else n_lines
        )
        self._blanks_before[container.first_line] += n_blanks
        self._blanks_before[len(self._lines)] += n_blanks


def _get_boilerplate_signals(tag: str, attributes: str) -> set[str]:
    """Return the tag and attribute signals, if any, that mark an element as boilerplate."""
    signals = {tag} & BOILERPLATE_TAGS
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            signals |= BOILERPLATE_NAMES.intersection(
                re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", value))
            )
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            signals.add("hidden")
    return signals
