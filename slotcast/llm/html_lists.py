"""HTML list item markers: bullets, and decimal, alphabetic or Roman numbering."""

from __future__ import annotations

from dataclasses import dataclass

from slotcast.llm.html_tree import Element

# Roman numerals, including subtractive pairs. The largest representable value is 3,999.
_ROMAN_NUMERALS = dict(
    M=1000, CM=900, D=500, CD=400, C=100, XC=90, L=50, XL=40, X=10, IX=9, V=5, IV=4, I=1
)


@dataclass
class ListNumbering:
    """Numbering state of a list: its next number (``None`` if unordered), step and ``type`` attribute."""

    number: int | None = None
    step: int = 1
    kind: str = "1"

    @classmethod
    def of(cls, element: Element) -> ListNumbering:
        """Return the initial numbering state for a list element."""
        if element.tag != "ol":
            return cls()
        kind = element.attributes.get("type", "1")
        if "reversed" not in element.attributes:
            return cls(element.integer("start", 1), 1, kind)
        n_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        return cls(element.integer("start", n_items), -1, kind)

    def marker(self, item: Element) -> str:
        """Return the item's marker and advance the counter. The item may override the number and type."""
        if self.number is None:
            return "- "
        item_number = item.integer("value", self.number)
        self.number = item_number + self.step
        return f"{_format_list_number(item_number, item.attributes.get('type', self.kind))}. "


def _format_list_number(number: int, kind: str) -> str:
    """Format ``number`` in the ``kind`` style, falling back to decimal if it is out of range or ``kind`` is unknown."""
    formatted = ""
    if kind in ("a", "A") and number > 0:
        while number:
            number, letter_index = divmod(number - 1, 26)
            formatted = chr(ord("A") + letter_index) + formatted
    elif kind in ("i", "I") and 0 < number < 4000:
        for numeral, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            formatted += numeral * count
    else:
        return str(number)
    return formatted.lower() if kind.islower() else formatted
