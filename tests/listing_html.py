"""Synthetic listing pages and a slow but simple reference parser built on `html.parser`."""

from __future__ import annotations

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


def make_row(symbol="AAA", name="Alpha", price="$1.50", **overrides: str) -> str:
    """Build an HTML table row. Pass `c0` to `c9` to override individual cells."""
    defaults = [
        "",
        "1",
        f'<p class="x coin-name">{name}</p><p class="coin-symbol">{symbol}</p>',
        f"<a><span>{price}</span></a>",
        *["<span><span></span>1.5<!-- -->%</span>"] * 3,
        "<p><span>$2K</span><span>$2,000</span></p>",
        "<p>$30</p><p>no</p>",
        "<p>1,000 AAA</p>",
    ]
    contents = [
        overrides.get(f"c{index}", content) for index, content in enumerate(defaults)
    ]
    return "<tr>" + "".join(f"<td>{content}</td>" for content in contents) + "</tr>"


def make_page(*rows: str, before: str = "") -> str:
    """Build an HTML page containing a listing table."""
    table = f'<table class="wide coin-table"><thead><tr></tr></thead><tbody>{"".join(rows)}</tbody>'
    return f"<!DOCTYPE html><html><body>{before}{table}</table></body></html>"


def parse_rows(html: str) -> list[list[str | None]] | None:
    """Extract the nine text fields of each listing row, with None for missing elements.

    Return None if the page has no listing table.
    """
    table = _find_element(_HtmlTreeParser.parse(html), "table", "coin-table")
    return (
        None if table is None else [_texts(tr) for tr in table.findall("tbody[1]/tr")]
    )


class _HtmlTreeParser(HTMLParser):
    @classmethod
    def parse(cls, html: str) -> Element:
        parser = cls()
        parser.builder = TreeBuilder()
        parser.builder.start("document", {})
        parser.feed(html)
        return parser.builder.end("document")

    def handle_starttag(self, tag, attrs):
        if tag not in _VOID_TAGS:
            self.builder.start(tag, dict(attrs))

    def handle_endtag(self, tag):
        if tag not in _VOID_TAGS:
            self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data)


def _find_element(
    parent: Element, tag: str, css_class: str | None = None, skip: int = 0
):
    matches = [
        e for e in parent.iter(tag) if css_class in (None, *e.get("class", "").split())
    ]
    return matches[skip] if len(matches) > skip else None


def _texts(tr: Element) -> list[str | None]:
    cells = tr.findall("td") + [Element("td")] * 10
    elements = [
        _find_element(cells[2], "p", "coin-symbol"),
        _find_element(cells[2], "p", "coin-name"),
        _find_element(cells[3], "a"),
        *[_find_element(cell, "span") for cell in cells[4:7]],
        _find_element(cells[7], "span", skip=1),
        _find_element(cells[8], "p"),
        _find_element(cells[9], "p"),
    ]
    return [
        None if element is None else "".join(element.itertext()) for element in elements
    ]
