"""HTML element lookup built on the standard library's parser."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from html.parser import HTMLParser

from bellwether.runtime import register_module_by_value

register_module_by_value(__name__)

# Elements that the HTML standard defines as having no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass
class _Element:
    tag: str
    attributes: list[tuple[str, str | None]]
    first_text: int
    end_text: int | None = None
    own_texts: list[str] = field(default_factory=lambda: [""])


class ParsedPage(HTMLParser):
    """A parsed HTML page. An element is closed by its own end tag, an ancestor's end tag or the end of the page."""

    def __init__(self, html: str):
        super().__init__()
        self._texts: list[str] = []
        self._elements: list[_Element] = []
        self._open = [_Element("", [], 0)]
        self.feed(html)
        self.close()

    def text_of_first(
        self, tag: str, attribute: str, predicate: Callable[[str], bool]
    ) -> list[str]:
        """Return the full text of the first ``tag`` element whose attribute satisfies ``predicate``, if any."""
        for element in self._elements:
            values = (
                value or "" for name, value in element.attributes if name == attribute
            )
            if element.tag == tag and any(map(predicate, values)):
                return [self._text(element)]
        return []

    def label_and_value(self, label: str) -> list[str]:
        """Return ``label`` if it is a direct text child of a cell, followed by the next cell's full text, if any."""
        cells = [element for element in self._elements if element.tag == "td"]
        for index, cell in enumerate(cells):
            if label in cell.own_texts:
                return [label, *map(self._text, cells[index + 1 : index + 2])]
        return []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._open[-1].own_texts.append("")
        self._elements.append(_Element(tag, attrs, len(self._texts)))
        if tag not in VOID_ELEMENTS:
            self._open.append(self._elements[-1])

    def handle_endtag(self, tag: str) -> None:
        self._open[-1].own_texts.append("")
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                while len(self._open) > depth:
                    self._open.pop().end_text = len(self._texts)
                return

    def handle_comment(self, data: str) -> None:
        self._open[-1].own_texts.append("")

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag not in ("script", "style"):
            self._texts.append(data)
            self._open[-1].own_texts[-1] += data

    def _text(self, element: _Element) -> str:
        return "".join(self._texts[element.first_text : element.end_text])
