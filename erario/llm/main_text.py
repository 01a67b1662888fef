"""Extract the main text of web pages using line-block text density.

With markup stripped, a page is a sequence of lines: long ones in the article, and empty ones in place of layout,
menus and other boilerplate. Line length summed over a sliding window rises sharply where a text segment begins
and drops to zero where it ends (based on Chen, "General web page text extraction based on the line-block
distribution function"). Line breaks are derived from tags, so minified and indented pages give the same result.
"""

import re
from collections import Counter
from collections.abc import Callable
from itertools import groupby, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from erario.llm.corpus import map_slices
from erario.llm.markup import Element, Page, line_text, parse_html

# Tags, roles and class or id tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Matches tokens in names such as "readerComments" or "top_ad1", but not in generated names such as "c3ad4f".
_NAME_PART_PATTERN = re.compile(
    r"(?<!\d)(?:[A-Z][a-z]++|(?<![A-Za-z])(?:[a-z]++|[A-Z]++))(?!\d\w)"
)
# Classes such as "has-sidebar" describe page state rather than the element itself.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with)-\S*")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\d ]*(?:comments?|replies|responses|leave a (?:comment|reply))[\W\d]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Tags used for page layout rather than text structure.
_LAYOUT_TAGS = ("div", "section", "td")
_ARTICLE_TAGS = ("article", "main")
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")

# Segment score multiplier, applied once if it contains the headline and again if it is inside <article> or <main>.
_ARTICLE_SIGNAL_FACTOR = 8


class _Line(NamedTuple):
    """A line of text. ``length`` excludes links; ``stands_apart`` is true if it is alone in its layout element."""

    text: str
    length: int
    box: Element | None = None
    is_headline: bool = False
    is_marked: bool = False
    stands_apart: bool = False
    opens_comments: bool = False


def extract_main_text(
    pages: DataFrame, *, window: int = 3, surge: int = 80
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``surge`` is the density threshold: a segment counts as prose if some ``window`` of its lines has that many
    non-link characters. On shorter pages, the threshold is lowered to the densest window. The extracted blocks
    are joined by single spaces in page order, with character references decoded and whitespace collapsed.

    Null or empty HTML and boilerplate-only pages produce empty text. Pages are never truncated. Ties between
    segments go to the earliest. Rows are processed independently, so duplicate rows and null ids or URLs
    are preserved. Other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = [
            extract_page_text(html or "", window, surge)
            for html in batch["html"].to_pylist()
        ]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": list(map(len, texts)),
        }

    column_types = {"page_id": "bigint", "url": "string", "html": "string"}
    pages = pages.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in column_types.items())
    )
    return map_slices(
        pages,
        "html",
        extract_batch,
        "page_id bigint, url string, text string, n_chars bigint",
    )


def extract_page_text(html: str, window: int, surge: int) -> str:
    """Return the text of a page's highest-scoring segment and its continuations in the same layout container."""
    page = parse_html(html)
    segments = _find_dense_segments(_lines(page, window), window)
    if not segments:
        return ""
    surge = min(surge, max(peak for peak, _ in segments))
    candidates = [
        segment
        for peak, segment in segments
        if peak >= surge or _count_article_signals(segment)
    ]
    best_segment = max(
        candidates,
        key=lambda candidate: _length(candidate)
        * _ARTICLE_SIGNAL_FACTOR ** _count_article_signals(candidate),
    )

    container = best_segment[0].box
    subtree = _select_subtrees(page, lambda element: element is container)
    content_indices = [
        idx
        for idx, (peak, segment) in enumerate(segments)
        if _is_similar_container(segment[0].box, container)
        or (peak >= surge and segment[0].box in subtree)
    ]
    lines = [
        line
        for _, segment in segments[content_indices[0] : content_indices[-1] + 1]
        for line in segment
    ]
    if content_indices[0] and not any(line.is_headline for line in lines):
        lines[:0] = [
            line for line in segments[content_indices[0] - 1][1] if line.is_headline
        ]
    return " ".join(line.text for line in _trim_boilerplate(lines))


def _trim_boilerplate(lines: list[_Line]) -> list[_Line]:
    """Truncate at the comments section. Trim standalone lines from both ends, unless most of the text is standalone."""
    lines = list(takewhile(lambda line: not line.opens_comments, lines))
    if 2 * _length([line for line in lines if line.stands_apart]) >= _length(lines):
        return lines
    body_indices = [
        idx
        for idx, line in enumerate(lines)
        if line.is_headline or not line.stands_apart
    ]
    return lines[body_indices[0] : body_indices[-1] + 1]


def _length(lines: list[_Line]) -> int:
    return sum(line.length for line in lines)


def _find_dense_segments(
    lines: list[_Line], window: int
) -> list[tuple[int, list[_Line]]]:
    """Return the peak window sum and the lines of each contiguous sequence of non-empty sliding windows."""
    window_sums = np.convolve(
        [0, *(line.length for line in lines), 0], np.ones(window, int)
    )
    edges = np.flatnonzero(np.diff(window_sums > 0)).reshape(-1, 2).tolist()
    segments = []
    for rising_edge, falling_edge in edges:
        start = rising_edge
        end = falling_edge - window + 1
        # Include adjacent link-only lines, such as a linked headline, if there are too few to form an empty window.
        for offset in range(1, window):
            if lines[start - offset].text and not lines[start - offset - 1].text:
                start -= offset
                break
        for offset in range(window - 1):
            if lines[end + offset].text and not lines[end + offset + 1].text:
                end += offset + 1
                break
        segments.append(
            (window_sums[rising_edge : falling_edge + 1].max(), lines[start:end])
        )
    return segments


def _lines(page: Page, window: int) -> list[_Line]:
    """Return the non-boilerplate lines, padded with ``window`` empty lines at each layout container boundary."""
    article_elements = _select_subtrees(
        page, lambda element: element.tag in _ARTICLE_TAGS
    )
    boilerplate = _find_boilerplate(page, article_elements)
    lines = [
        [run for run in runs if run.element not in boilerplate] for runs in page.lines
    ]
    lines = [(text, runs) for runs in lines if (text := line_text(runs))]
    line_counts = _sum_by_subtree(page, Counter(runs[0].element for _, runs in lines))

    # A single-line element counts as a paragraph rather than a container, and an entire article is one container.
    root, *elements = page.elements
    containers = {root: root}
    nearest_layout = {root: root}
    for element in elements:
        parent_container = containers[element.parent]
        is_layout = (
            element.tag in _ARTICLE_TAGS + _LAYOUT_TAGS
            and parent_container.tag != "article"
        )
        nearest_layout[element] = (
            element if is_layout else nearest_layout[element.parent]
        )
        containers[element] = (
            element
            if is_layout and (element.tag in _ARTICLE_TAGS or line_counts[element] > 1)
            else parent_container
        )
    links = _select_subtrees(
        page, lambda element: element.tag == "a" and "href" in element.attributes
    )
    headlines = _select_subtrees(page, lambda element: element.tag == "h1")

    padding = [_Line("", 0)] * window
    padded_lines = [*padding]
    for container, group in groupby(lines, lambda line: containers[line[1][0].element]):
        for text, runs in group:
            element = runs[0].element
            is_headline = element in headlines
            content_runs = [
                run for run in runs if is_headline or run.element not in links
            ]
            length = len(
                text
                if len(content_runs) == len(runs)
                else line_text(content_runs).strip(" |·•»›/,-")
            )
            is_standalone = (
                nearest_layout[element] is not container
                and nearest_layout[element].tag != "td"
            )
            is_comments_heading = element.tag in _SUBHEADINGS and bool(
                _COMMENTS_HEADING_PATTERN.fullmatch(text)
            )
            padded_lines.append(
                _Line(
                    text,
                    length,
                    container,
                    is_headline,
                    container in article_elements,
                    is_standalone,
                    is_comments_heading,
                )
            )
        padded_lines += padding
    return padded_lines


def _find_boilerplate(page: Page, article_elements: set[Element]) -> set[Element]:
    """Return the elements marked as boilerplate, and their descendants.

    Article headers are exempt, as are wrappers that contain the headline or article and over a third of the page text.
    """
    char_counts = Counter()
    for runs in page.lines:
        for run in runs:
            char_counts[run.element] += len(run.text.strip())
    char_counts = _sum_by_subtree(page, char_counts)
    root, *elements = page.elements
    article_counts = _sum_by_subtree(
        page, Counter(element for element in elements if element.tag == "article")
    )
    landmark_counts = _sum_by_subtree(
        page, Counter(element for element in elements if element.tag in ("h1", "main"))
    )

    def is_boilerplate(element: Element) -> bool:
        if not _get_semantic_hints(element) - (
            {"header"} if element in article_elements else set()
        ):
            return False
        contains_article = (
            landmark_counts[element]
            or article_counts[element] == article_counts[root] == 1
        )
        return not (contains_article and 3 * char_counts[element] > char_counts[root])

    return _select_subtrees(page, is_boilerplate)


def _select_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements that satisfy ``predicate``, and their descendants."""
    selected = set()
    for element in page.elements[1:]:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _get_semantic_hints(element: Element) -> set[str]:
    hints = {element.tag} & _BOILERPLATE_TAGS
    if attributes := element.attributes:
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        if element.tag not in ("h1", *_SUBHEADINGS):
            hints |= _BOILERPLATE_NAMES.intersection(
                map(
                    str.lower,
                    _NAME_PART_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names)),
                )
            )
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            hints.add("hidden")
    return hints


def _sum_by_subtree(page: Page, counts: Counter) -> Counter:
    """Add each element's count to all of its ancestors, updating ``counts`` in place."""
    for element in reversed(page.elements):
        if element.parent and element in counts:
            counts[element.parent] += counts[element]
    return counts


def _count_article_signals(segment: list[_Line]) -> int:
    return segment[0].is_marked + (
        len(segment) > 1 and any(line.is_headline for line in segment)
    )


def _is_similar_container(container: Element, other: Element) -> bool:
    """Return whether two containers are the same element, or siblings with the same tag and class.

    Siblings without a class match only if they are sections.
    """
    signature, other_signature = (
        (element.parent, element.tag, element.attributes.get("class"))
        for element in (container, other)
    )
    return container is other or (
        signature == other_signature
        and (container.tag == "section" or "class" in container.attributes)
    )
