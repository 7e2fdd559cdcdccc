"""Parse an HTML page into a flat list of text blocks with numeric features."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np

# Per-block features. Link density is the fraction of a block's characters that are inside links.
FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading_level",
    "in_furniture",
    "in_named_article",
    "outside_named_article",
    "in_densest_part",
    "in_similar_part",
    "part_holds_menus",
    "part_is_announced",
)

# Inline HTML elements, which do not start a new text block.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "noscript", "iframe")
# Elements whose content is parsed as markup but not rendered as text.
_NON_TEXT_TAGS = frozenset(
    "template svg select button object canvas audio video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that indicate boilerplate around the article.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
    foot footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond search share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Tags and keywords that indicate the article itself.
_ARTICLE_TAGS = frozenset("article main".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*+)?>|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class _Element:
    name: str
    parent: _Element | None = None
    is_unseen: bool = False
    attributes: str = ""
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    holds_article: bool = False
    holds_title: bool = False
    in_densest_part: bool = False
    in_similar_part: bool = False
    heading_level: int = 0


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


def text_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """Split a page's visible text at block-level tags. Return the texts and their `FEATURES`."""
    parser = _BlockParser()
    parser.read(page)
    blocks = parser.blocks
    features = np.zeros((len(blocks), len(FEATURES)), np.float32)
    if blocks:
        _inherit_roles(parser.elements)
        content_root = _mark_densest_part(parser.elements, blocks)
        elements = [block.element for block in blocks]
        has_article = any(
            element.in_article and not element.is_furniture for element in elements
        )
        link_elements = [block.element for block in blocks if block.link_density > 0.5]
        contains_menus = bool(link_elements) and all(
            element.in_densest_part for element in elements
        )
        features[:, :2] = [(block.words, block.link_density) for block in blocks]
        features[1:, 2:4], features[:-1, 4:6] = features[:-1, :2], features[1:, :2]
        features[:, 6:] = [
            (
                element.heading_level,
                element.is_furniture,
                element.in_article,
                has_article and not element.in_article,
                element.in_densest_part,
                element.in_similar_part,
                contains_menus,
                content_root.is_article or content_root.holds_title,
            )
            for element in elements
        ]
    return [block.text for block in blocks], features


class _BlockParser:
    """Single-pass HTML parser that tolerates missing and unmatched end tags, as browsers do."""

    def __init__(self):
        self.elements, self.blocks = [_Element("")], []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces, self._linked = [], 0
        # Parent element of the currently open link. An unclosed link ends when its parent closes.
        self._link_holder = None

    def read(self, page: str) -> None:
        pos = 0
        while tag := _MARKUP.search(page, pos):
            self._add_text(page[pos : tag.start()])
            pos, (closing_slash, name, attributes) = tag.end(), tag.groups()
            name = name and name.lower()
            if name in _RAW_TEXT_END and not closing_slash:
                pos = _RAW_TEXT_END[name].search(page, pos).end()
            elif name == "a":
                self._link_holder = (
                    self._current if "href" in attributes.lower() else None
                )
            elif name and name not in _INLINE_TAGS:
                if name not in _NON_TEXT_TAGS and not self._current.is_unseen:
                    self._end_block()
                if closing_slash:
                    self._close(name)
                elif name not in _VOID_TAGS and not (
                    name in _NON_TEXT_TAGS and attributes.endswith("/")
                ):
                    self._start(name, attributes)
        self._add_text(page[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._current.is_unseen:
            self._pieces.append(text := html.unescape(text))
            if self._link_holder:
                self._linked += len("".join(text.split()))

    def _end_block(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            text = " ".join(words)
            link_density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(_Block(text, len(words), link_density, self._current))
        self._pieces, self._linked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if self._current.name == "p" and name not in _NON_TEXT_TAGS:
            self._close("p")
        while self._current.name in _IMPLIED_END_TAGS.get(name, ()):
            self._close(self._current.name)
        parent = self._current
        element = _Element(
            name, parent, parent.is_unseen or name in _NON_TEXT_TAGS, attributes
        )
        is_heading = len(name) == 2 and name[0] == "h" and name[1] in "123456"
        element.heading_level = int(name[1]) if is_heading else parent.heading_level
        element.is_furniture, element.is_article = (
            name in _BOILERPLATE_TAGS,
            name in _ARTICLE_TAGS,
        )
        if attributes and name not in ("html", "body"):
            _read_attributes(element, attributes)
        self.elements.append(element)
        self._current = element
        self._open[name] += 1

    def _close(self, name: str) -> None:
        closed_tag = None
        while closed_tag != name and self._open[name]:
            if self._current is self._link_holder:
                self._link_holder = None
            closed_tag, self._current = self._current.name, self._current.parent
            self._open[closed_tag] -= 1


def _read_attributes(element: _Element, attributes: str) -> None:
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    identifiers = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    keywords = {word.lower() for word in _NAME_WORD.findall(identifiers)}
    element.is_furniture |= not keywords.isdisjoint(_BOILERPLATE_WORDS)
    element.is_article |= not keywords.isdisjoint(_ARTICLE_WORDS)
    element.is_unseen |= "hidden" in attrs or bool(
        _INVISIBLE.search(attrs.get("style", ""))
    )


def _inherit_roles(elements: list[_Element]) -> None:
    """Propagate article and boilerplate flags to descendants. Parents must precede their children.

    An element containing an article's `h1` or the page's `main` is never boilerplate, regardless of
    its name: layouts use classes like "with-sidebar", and some sites wrap the whole page in a form.
    """
    for element in elements[1:]:
        element.in_article = element.is_article or element.parent.in_article
    for element in reversed(elements[1:]):
        is_title = element.name == "h1" and element.in_article
        element.holds_article |= is_title or element.name == "main"
        element.parent.holds_article |= element.holds_article
    for element in elements[1:]:
        is_boilerplate = element.is_furniture and not element.holds_article
        element.is_furniture = is_boilerplate or element.parent.is_furniture


def _mark_densest_part(elements: list[_Element], blocks: list[_Block]) -> _Element:
    """Flag and return the main content container.

    Containers are ranked by the word count of their own paragraphs, excluding links and
    boilerplate. An `article` element containing the main heading takes priority. Otherwise, counts
    are boosted near that heading and inside elements flagged as articles, so a long comment cannot
    outrank a short article. If the top container is one section of an article, the whole article is
    flagged. Siblings with the same tag and attributes are flagged as similar, since the article may
    continue in them.
    """
    word_counts = Counter()
    block_counts = Counter(block.element for block in blocks)
    for block in blocks:
        if not (block_element := block.element).is_furniture:
            block_element.holds_title = block_element.heading_level == 1
            content_words = (
                0
                if block_element.heading_level
                else block.words * (1 - block.link_density)
            )
            for container in filter(None, (block_element.parent, block_element)):
                word_counts[container] += content_words
    for element in reversed(elements[1:]):
        element.parent.holds_title |= element.holds_title
        block_counts[element.parent] += block_counts[element]

    def is_titled_section(container: _Element | None) -> bool:
        return (
            container is not None
            and container.holds_title
            and block_counts[container] < len(blocks)
        )

    def score_container(container: _Element) -> tuple[bool, float]:
        title_boost = (
            8
            if is_titled_section(container)
            else 3 if is_titled_section(container.parent) else 1
        )
        article_boost = 20 if container.is_article else 4 if container.in_article else 1
        in_titled_article = any(
            is_titled_section(node) and node.name == "article"
            for node in (container, container.parent)
        )
        return (
            in_titled_article and word_counts[container] > 0,
            word_counts[container] * title_boost * article_boost,
        )

    ancestors = [max(word_counts, key=score_container, default=elements[0])]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    article_candidates = [container for container in ancestors if container.is_article]
    article_elements = [
        container for container in article_candidates if container.name == "article"
    ]
    content_root = [
        *article_elements,
        *filter(is_titled_section, article_candidates or ancestors[:2]),
        *article_candidates,
        *ancestors,
    ][0]
    content_root.in_densest_part, signature = True, (
        content_root.parent,
        content_root.name,
        content_root.attributes,
    )
    for element in elements[1:]:
        is_similar = (
            content_root.is_article
            and (element.parent, element.name, element.attributes) == signature
        )
        element.in_similar_part = is_similar or element.parent.in_similar_part
        element.in_densest_part |= element.parent.in_densest_part
    return content_root
