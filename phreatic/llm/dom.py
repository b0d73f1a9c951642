"""Parse HTML into a flat list of elements and text runs, tolerating the malformed markup that browsers accept."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tag categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "option": ("option",),
}
_TOKEN_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_ATTRIBUTE_PATTERNS = {
    "hidden": "",
    "aria-hidden": "true",
    "style": r"display\s*:\s*none|visibility\s*:\s*hidden",
}
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+\b")
_CAMEL_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element. Parents precede their children in ``Page.elements``.

    ``names`` holds the element's classes, id and role with numeric suffixes removed, plus ``hidden`` if it is hidden.
    """

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    in_link: bool = False


class Page(NamedTuple):
    """A parsed HTML page, with the root element at index 0.

    Each run is an ``(element index, text)`` pair. Block boundaries are marked by a space that belongs to the root.
    """

    elements: list[Element]
    runs: list[tuple[int, str]]


def parse(html: str | None) -> Page:
    """Parse HTML, dropping scripts, styles, the title and comments. Plain inline markup creates no element."""
    elements = [Element(0, "body")]
    runs = []
    stack = [0]
    open_tags = Counter()

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = elements[stack.pop()].tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    tokens = _TOKEN_PATTERN.split((html or "").removeprefix("\ufeff"))
    for text, _, closing_slash, tag, attributes in zip(
        *[iter([*tokens, None, None, None, None])] * 5
    ):
        if text:
            runs.append(
                (
                    stack[-1],
                    (
                        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
                        if "&" in text
                        else text
                    ),
                )
            )
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if tag not in INLINE_TAGS:
            runs.append((0, " "))
        if closing_slash:
            close_tag(tag)
            continue
        if (
            tag in VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            continue
        names = _extract_element_names(attributes) if attributes else ()
        if tag == "a":
            close_tag("a")
        elif tag not in INLINE_TAGS:
            close_tag("p")
            while elements[stack[-1]].tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_tag(elements[stack[-1]].tag)
        elif not names and not open_tags[tag]:
            continue
        is_link = tag == "a" and "href" in attributes.lower()
        elements.append(
            Element(stack[-1], tag, names, is_link or elements[stack[-1]].in_link)
        )
        stack.append(len(elements) - 1)
        open_tags[tag] += 1
    return Page(elements, runs)


def _extract_element_names(attributes: str) -> tuple[str, ...]:
    names = set()
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role"):
            names.update(
                _SERIAL_NUMBER.sub("", _CAMEL_HUMP.sub("-", value)).lower().split()
            )
        elif name in _HIDDEN_ATTRIBUTE_PATTERNS and re.search(
            _HIDDEN_ATTRIBUTE_PATTERNS[name], value
        ):
            names.add("hidden")
    return tuple(sorted(names))
