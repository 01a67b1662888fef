"""Parse HTML into one line of text per block, tracking the enclosing elements. Malformed markup never raises."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Elements that start a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Void elements, plus elements whose end tag has no effect on the text that follows.
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements that are implicitly closed when a sibling with the same tag opens.
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""<(?P<code>script|style|title|textarea|noscript|template|iframe)(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>
            (?P<source>.*?)(?:</(?P=code)\s*>|\Z)
        | <(?P<slash>/?)(?P<tag>[a-z][\w:-]*+)(?P<attributes>(?:[\s/]{_ATTRIBUTE_LIST_PATTERN})?)(?:>|\Z)
        | <!--.*?(?:-->|\Z) | <[!?][^>]*+>?
        | (?P<text>[^<]++|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Numeric character references too long for any code point, which can exceed Python's int conversion limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A node in the HTML element tree. The root represents the page and has no parent."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None


class TextRun(NamedTuple):
    """Text between two tags, with its character references decoded."""

    text: str
    element: Element


@dataclass
class Page:
    """A parsed page: its ``elements`` in document order, and the text runs of each non-blank line."""

    title: str | None = None
    elements: list[Element] = field(default_factory=lambda: [Element("", {}, None)])
    lines: list[list[TextRun]] = field(default_factory=list)


def line_text(runs: list[TextRun]) -> str:
    """Return a line's text, trimmed and with whitespace collapsed to single spaces."""
    return " ".join("".join(run.text for run in runs).split())


def parse_html(html: str) -> Page:
    """Parse ``html``, dropping comments, scripts and styles with their content and ignoring unmatched end tags."""
    page = Page(lines=[[]])
    current, open_tags = page.elements[0], Counter()

    def close_tag(tag: str) -> None:
        nonlocal current
        remaining = open_tags[tag] - 1
        while open_tags[tag] > remaining >= 0:
            open_tags[current.tag] -= 1
            current = current.parent

    for (
        raw_text_tag,
        raw_text,
        closing_slash,
        tag,
        attributes,
        text,
    ) in _TOKEN_PATTERN.findall(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html)):
        tag = tag.lower()
        if text:
            page.lines[-1].append(TextRun(unescape(text), current))
        elif page.title is None and raw_text_tag.lower() == "title":
            page.title = " ".join(unescape(raw_text).split())
        elif closing_slash:
            close_tag(tag)
        elif tag:
            if tag in _BLOCK_TAGS and tag != "br":
                close_tag("p")
            if tag == current.tag and tag in _SIBLING_CLOSED_TAGS:
                close_tag(tag)
            page.elements.append(
                Element(
                    tag, _parse_attributes(attributes) if attributes else {}, current
                )
            )
            if tag not in _NON_NESTING_TAGS and not (
                attributes == "/" or attributes.endswith((" /", '"/', "'/"))
            ):
                current = page.elements[-1]
                open_tags[tag] += 1
        if tag in _BLOCK_TAGS and page.lines[-1]:
            page.lines.append([])
    page.lines = [runs for runs in page.lines if any(run.text.strip() for run in runs)]
    return page


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(values))
        for name, *values in _ATTRIBUTE_PATTERN.findall(source)
    }
