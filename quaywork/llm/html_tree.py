"""A lenient, non-recursive HTML parser that runs in linear time on any input."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

# Element categories, based on the HTML standard.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_ENDS_PARAGRAPH = frozenset(_HEADINGS).union(
    "address article aside blockquote center dd details div dl dt fieldset figure footer form "
    "header hr li main menu nav ol p pre section table ul".split()
)
# Raw text elements, whose content is neither parsed as markup nor rendered as part of the page.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe noscript noembed noframes".split()
}
# Start tag -> (open elements it implicitly closes, nested scope boundaries that prevent this).
_ENDS_SIBLING = {
    "a": (("a",), ("table",)),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element.

    ``number`` is its index in document order, and ``chars`` is the length of its own text,
    excluding descendants.
    """

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    number: int
    in_link: bool = False
    chars: int = 0


class Page:
    """A parsed HTML page.

    ``elements`` is in document order, starting with the body. ``runs`` pairs each text run with its
    element; a run without an element is a separator between blocks. Missing end tags are inferred
    as in browsers, and unmatched end tags are ignored.
    """

    def __init__(self, source: str):
        self.elements = [Element("body", {}, None, 0)]
        self.runs: list[tuple[Element | None, str]] = []
        self._stack = [self.elements[0]]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

        pos = 1 if source.startswith("\ufeff") else 0
        while match := _MARKUP.search(source, pos):
            self._add_text(source[pos : match.start()])
            pos = match.end()
            closing, name, raw_attrs = match.groups()
            if name is None or (tag := name.lower()) in _DOCUMENT_TAGS:
                continue
            if closing:
                self._close(_HEADINGS if tag in _HEADINGS else (tag,))
                self._separate(tag)
            elif tag not in _RAW_TEXT_END:
                self._open(tag, raw_attrs)
            elif not _is_self_closing(raw_attrs):
                pos = _RAW_TEXT_END[tag].search(source, pos).end()
        self._add_text(source[pos:])

    def _add_text(self, raw: str) -> None:
        if raw:
            text = (
                html.unescape(_LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._stack[-1].chars += len(text.strip())
            self.runs.append((self._stack[-1], text))

    def _open(self, tag: str, raw_attrs: str) -> None:
        if tag in _ENDS_PARAGRAPH:
            self._close(("p",))
        if tag in _ENDS_SIBLING:
            self._close(*_ENDS_SIBLING[tag])
        self._separate(tag)
        parent = self._stack[-1]
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        in_link = parent.in_link or (tag == "a" and "href" in attrs)
        element = Element(tag, attrs, parent, len(self.elements), in_link)
        self.elements.append(element)
        if tag not in _VOID and not _is_self_closing(raw_attrs):
            self._depths[tag].append(len(self._stack))
            self._stack.append(element)

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._stack) > depth:
                closed = self._stack.pop()
                self._depths[closed.tag].pop()
                self._separate(closed.tag)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [0, *[depths[-1] for tag in tags if (depths := self._depths.get(tag))]]
        )

    def _separate(self, tag: str) -> None:
        if tag not in INLINE:
            self.runs.append((None, " "))


def _is_self_closing(raw_attrs: str) -> bool:
    return raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/"))
