"""Parse an HTML page into containers and text blocks.

The parser handles only the subset of HTML needed for extraction, in a single non-recursive pass.
Unclosed and unmatched tags are tolerated, so malformed input never raises an error.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field


def _parse_tag_names(tag_names: str) -> frozenset[str]:
    return frozenset(tag_names.split())


# Block tags end a text block, void tags have no content, and sibling tags close an open sibling.
BLOCK_TAGS = _parse_tag_names(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre"
    " section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _parse_tag_names(
    "area base body br col embed head hr html img input link meta param source track wbr"
)
_SIBLING_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Inline formatting tags. They are often misnested and can be skipped without losing text.
_STYLE_TAGS = _parse_tag_names("b big em font i s small strike strong sub sup tt u")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
      (?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WHITE_SPACE = re.compile(r"[^\S ]\s*| \s+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. Its `container` is the nearest enclosing block element, possibly itself."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    container: Element = field(init=False)

    def __post_init__(self):
        is_container = self.parent is None or self.tag in BLOCK_TAGS
        self.container = self if is_container else self.parent.container


@dataclass
class Page:
    """A parsed page: elements in document order, root first, and blocks of (element, raw text)."""

    elements: list[Element]
    blocks: list[list[tuple[Element, str]]]


def unescape_html(raw: str) -> str:
    return html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw))


def plain_text(raw: str) -> str:
    """Decode character references, collapse whitespace to single spaces, and trim."""
    return _WHITE_SPACE.sub(" ", unescape_html(raw)).strip()


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def parse_html(source: str) -> Page:
    current = Element("body", {}, None)
    page, open_tags, position = Page([current], [[]]), Counter(), 0

    def close_tag(tag: str) -> None:
        nonlocal current
        while True:
            closed_tag, current = current.tag, current.parent
            open_tags[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS and page.blocks[-1]:
                page.blocks.append([])
            if closed_tag == tag:
                return

    for match in _MARKUP.finditer(source):
        if match.start() > position:
            page.blocks[-1].append((current, source[position : match.start()]))
        position = match.end()
        if not match["tag"]:
            continue
        tag, attributes = match["tag"].lower(), match["attributes"]
        if tag == "br":
            page.blocks[-1].append((current, " "))
        elif tag in BLOCK_TAGS and page.blocks[-1]:
            page.blocks.append([])
        if match["end"]:
            if open_tags[tag]:
                close_tag(tag)
        elif tag in _VOID_TAGS or tag in _STYLE_TAGS:
            continue
        elif attributes[-2:] not in ("/", '"/', "'/", " /"):
            implicitly_closed = (
                ("p", *_SIBLING_TAGS.get(tag, "").split()) if tag in BLOCK_TAGS else ()
            )
            while current.container.tag in implicitly_closed:
                close_tag(current.container.tag)
            current = Element(tag, _parse_attributes(attributes), current)
            page.elements.append(current)
            open_tags[tag] += 1
    page.blocks[-1].append((current, source[position:]))
    return page
