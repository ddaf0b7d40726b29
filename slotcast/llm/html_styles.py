"""Resolve the CSS that controls text visibility and line breaks, from inline styles and embedded style sheets.

Tag, class and id rules are applied in cascade order using lookups, so run time stays linear in the page size.
All other rules depend on an element's position, its state or the screen, and are handled conservatively to preserve
text: they never hide an element, and an element they might show is not hidden by any other style sheet rule.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from slotcast.llm.html_tree import Element

_SUPPORTED_PROPERTIES = ("display", "visibility", "white-space")
_HIDING_DECLARATIONS = frozenset(
    [("display", "none"), ("visibility", "hidden"), ("visibility", "collapse")]
)

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"(?:[^"\\\n]|\\.)*"?|'(?:[^'\\\n]|\\.)*'?""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*)([{}]|\Z)")
_SIMPLE_SELECTOR = re.compile(r"([A-Za-z][\w-]*)?([.#][\w-]+)?")
_COMBINATOR = re.compile(r"[\s>+~]")
_CLASS_OR_ID = re.compile(r"[.#][\w-]+")

# Specificity weights of tag, class and id selectors and of inline styles.
_TAG, _CLASS, _ID, _INLINE = 1, 2, 4, 8


class _Declaration(NamedTuple):
    """A CSS declaration. Tuple order is cascade order: the greatest declaration of a property takes precedence."""

    important: bool
    specificity: int
    position: tuple[int, int]
    name: str
    value: str


class PageStyles:
    """The layout rules of one page, parsed from its style sheets."""

    def __init__(self, sheets: Iterable[str]) -> None:
        self._by_selector: dict[str, dict[str, _Declaration]] = defaultdict(dict)
        # A page that hides its entire body relies on a script to show it again.
        self._maybe_shown = {"body"}
        for rule_index, (selectors, body, is_nested) in enumerate(
            rule for sheet in sheets for rule in _parse_rules(sheet)
        ):
            if declarations := _resolve_cascade(
                _parse_declarations(body, rule_index)
            ).values():
                for selector in selectors.split(","):
                    self._add(selector.strip(), declarations, is_nested)

    def of(self, element: Element) -> dict[str, str]:
        """Return the layout properties set directly on the element, excluding inherited values."""
        declarations = self._from_sheets(element) if self._by_selector else []
        if "style" in element.attributes:
            declarations.extend(_parse_declarations(element.attributes["style"]))
        return (
            {name: decl.value for name, decl in _resolve_cascade(declarations).items()}
            if declarations
            else {}
        )

    def _add(
        self, selector: str, declarations: Iterable[_Declaration], is_nested: bool
    ) -> None:
        if (
            selector
            and not is_nested
            and (match := _SIMPLE_SELECTOR.fullmatch(selector))
        ):
            tag, name = match.groups("")
            specificity = _TAG * bool(tag) + {"": 0, ".": _CLASS, "#": _ID}[name[:1]]
            existing = self._by_selector[tag.lower() + name]
            existing.update(
                _resolve_cascade(
                    [
                        *existing.values(),
                        *(
                            decl._replace(specificity=specificity)
                            for decl in declarations
                        ),
                    ]
                )
            )
        elif any(
            decl.name != "white-space"
            and (decl.name, decl.value) not in _HIDING_DECLARATIONS
            for decl in declarations
        ):
            subject = _COMBINATOR.split(selector)[-1].partition(":")[0]
            tag = _SIMPLE_SELECTOR.match(subject)[1] or "*"
            self._maybe_shown.update(_CLASS_OR_ID.findall(subject) or [tag.lower()])

    def _from_sheets(self, element: Element) -> list[_Declaration]:
        names = [f".{name}" for name in element.attributes.get("class", "").split()]
        if "id" in element.attributes:
            names.append(f"#{element.attributes['id']}")
        selectors = [element.tag, *names, *(element.tag + name for name in names)]
        declarations = [
            decl
            for selector in selectors
            for decl in self._by_selector.get(selector, {}).values()
        ]
        if self._maybe_shown.isdisjoint(["*", *selectors]):
            return declarations
        return [
            decl
            for decl in declarations
            if (decl.name, decl.value) not in _HIDING_DECLARATIONS
        ]


def _parse_rules(sheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each block's selectors, its declarations, and whether it is nested (e.g. in a media query)."""
    open_blocks: list[str] = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", sheet)):
        if brace == "{":
            open_blocks.append(text.rpartition(";")[2])
        elif open_blocks:
            yield open_blocks.pop(), text, bool(open_blocks)


def _parse_declarations(body: str, rule_index: int = 0) -> Iterator[_Declaration]:
    for index, declaration in enumerate(body.lower().split(";")):
        name, _, rest = declaration.partition(":")
        value, _, flag = rest.partition("!")
        if name.strip() in _SUPPORTED_PROPERTIES:
            yield _Declaration(
                flag.strip() == "important",
                _INLINE,
                (rule_index, index),
                name.strip(),
                value.strip(),
            )


def _resolve_cascade(declarations: Iterable[_Declaration]) -> dict[str, _Declaration]:
    return {decl.name: decl for decl in sorted(declarations)}
