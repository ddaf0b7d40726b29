"""Parse real-world HTML into an element tree, inferring omitted start and end tags.

Malformed markup never raises an error, and run time is linear in the page size regardless of nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
_TABLE_SECTION_TAGS = frozenset("caption colgroup tbody tfoot thead".split())
_TABLE_PART_TAGS = CELL_TAGS | _TABLE_SECTION_TAGS | {"tr"}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS | _TABLE_PART_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p plaintext pre search section summary table xmp""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_SCOPE_TAGS = frozenset(
    "applet button caption marquee object table td template th".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN_TAGS = ("math", "svg")
_ESCAPABLE_RAW_TEXT_TAGS = ("textarea", "title")
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "plaintext",
    "script",
    "style",
    "xmp",
    *_ESCAPABLE_RAW_TEXT_TAGS,
)

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": (("li",), LIST_TAGS | _SCOPE_TAGS),
    "option": (("option",), ("select",)),
    "optgroup": (("optgroup",), ("select",)),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby",))),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS, ("table",))),
    **dict.fromkeys(_TABLE_SECTION_TAGS, (_TABLE_SECTION_TAGS, ("table",))),
}

# Once started, each alternative matches up to its terminator or the end of the page, so no input is rescanned.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*) (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*) >?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_LONG_NUMERIC_CHAR_REF = re.compile(r"&#([0-9]{9,})")
_INTEGER = re.compile(r"\s*([+-]?[0-9]{1,9})")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element: its tag, attributes, and child elements and text nodes in document order."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def integer(self, attribute: str, default: int) -> int:
        """Parse the leading integer of an attribute value, or return ``default`` if there is none."""
        match = _INTEGER.match(self.attributes.get(attribute, ""))
        return int(match[1]) if match else default


class Document(NamedTuple):
    """An element tree and the embedded style sheets that apply to screen media."""

    root: Element
    style_sheets: list[str]


def parse_html(page: str) -> Document:
    """Parse a page or fragment, resolving character references and dropping comments."""
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder = _TreeBuilder()
    style_sheets = []
    position = 0
    while markup := _MARKUP.search(page, position):
        builder.add_text(_unescape(page[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            builder.end(tag)
        elif tag:
            self_closing = markup["attributes"].endswith("/")
            builder.start(tag, _parse_attributes(markup["attributes"]), self_closing)
            if tag in _RAW_TEXT_END and builder.current.tag == tag:
                content = page[
                    position : _RAW_TEXT_END[tag].search(page, position).start()
                ]
                builder.add_text(
                    _unescape(content) if tag in _ESCAPABLE_RAW_TEXT_TAGS else content
                )
                position += len(content)
                if builder.in_screen_style():
                    style_sheets.append(content)
    builder.add_text(_unescape(page[position:]))
    return Document(builder.root, style_sheets)


def _unescape(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects very long integer strings. Truncating is safe: eight digits already exceed the Unicode range.
    return html.unescape(
        _LONG_NUMERIC_CHAR_REF.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    """Builds the tree with a stack of open elements. Depths are indexed by tag, so lookups never scan the stack."""

    def __init__(self) -> None:
        self.root = Element("html")
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._block_depths, self._scope_depths = [0], [0]

    @property
    def current(self) -> Element:
        return self._open[-1]

    def in_screen_style(self) -> bool:
        media = self.current.attributes.get("media", "").strip().lower()
        return (
            self.current.tag == "style"
            and media in ("", "all", "screen")
            and not self._depth(["template"])
        )

    def add_text(self, text: str) -> None:
        if text:
            self.current.children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        # <head> can be ignored: head content is hidden wherever it appears, and any other content would close it.
        if tag in ("html", "head") or (
            tag in _TABLE_PART_TAGS and not self._depth(["table"])
        ):
            return
        self._imply_tags(tag)
        element = Element(tag, attributes)
        self.current.children.append(element)
        if tag not in _VOID_TAGS and not (
            self_closing and (tag in _FOREIGN_TAGS or self._depth(_FOREIGN_TAGS))
        ):
            depth = len(self._open)
            self._open.append(element)
            self._depths[tag].append(depth)
            self._block_depths.append(
                depth if tag in BLOCK_TAGS else self._block_depths[-1]
            )
            self._scope_depths.append(
                depth if tag in _SCOPE_TAGS else self._scope_depths[-1]
            )

    def end(self, tag: str) -> None:
        if tag in ("table", "template", "select", *_FOREIGN_TAGS):
            min_depth = 0
        elif tag in _TABLE_PART_TAGS:
            min_depth = self._depth(["table"])
        elif (
            tag in BLOCK_TAGS
            or tag in _SCOPE_TAGS
            or (tag in _FORMATTING_TAGS and self._may_hide(tag))
        ):
            min_depth = self._scope_depths[-1]
        else:
            min_depth = self._block_depths[-1]
        if tag == "br":
            self.start(tag, {})
        elif (
            tag != "body"
            and not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else [tag], min_depth
            )
            and tag == "p"
        ):
            self.current.children.append(Element("p"))

    def _imply_tags(self, tag: str) -> None:
        """Close the elements that cannot contain ``tag``, and open any missing parents that it requires."""
        if tag in _TABLE_PART_TAGS:
            self._close(["caption", "colgroup"], self._depth(["table"]))
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            if self._depth(tags_to_close):
                self._close(tags_to_close, self._depth(boundary_tags))
        if tag in BLOCK_TAGS:
            self._close(["p"], self._scope_depths[-1])
        if tag == "a" or (tag in HEADING_TAGS and self.current.tag in HEADING_TAGS):
            self.end(tag)
        elif tag == "table":
            self._close(["table"], self._scope_depths[-1])
        elif tag == "tr" and self._depth(_TABLE_SECTION_TAGS) < self._depth(["table"]):
            self.start("tbody", {})
        elif tag in CELL_TAGS and self._depth(["tr"]) < self._depth(["table"]):
            self.start("tr", {})

    def _may_hide(self, tag: str) -> bool:
        """Return whether the innermost open ``tag`` might hide its content.

        Leaving a misnested formatting element open is harmless unless it hides the text that follows.
        """
        return (
            not self._open[self._depth([tag])]
            .attributes.keys()
            .isdisjoint(("hidden", "style"))
        )

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element among ``tags``, or 0 if none is open."""
        return max([self._depths[tag][-1] for tag in tags])

    def _close(self, tags: Iterable[str], min_depth: int) -> bool:
        """Close the innermost of ``tags`` and its descendants, unless it is shallower than ``min_depth``."""
        depth = self._depth(tags)
        if depth < max(min_depth, 1):
            return False
        for element in self._open[depth:]:
            self._depths[element.tag].pop()
        del self._open[depth:], self._block_depths[depth:], self._scope_depths[depth:]
        return True
