"""Column expressions for extracting elements and text from HTML.

Pages are the largest layer, so they are parsed in the JVM rather than sent to a Python parser.
Pass a page through `clean_html` first; the other functions expect its output. The patterns use
atomic repetition to avoid backtracking and stack overflows on long pages. Nesting is tracked with
a depth counter instead of a regex, so any depth is supported.
"""

from __future__ import annotations

import html
import html.entities
import json
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEXT = "(?>[^<]*)"
_TAG_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?>"[^"]*"|'[^']*'|[^\s>]*)"""
_ATTRIBUTES = rf"(?>[^>=]*)(?:=\s*+{_VALUE}(?>[^>=]*))*+"
_ATTRIBUTE_TOKEN = rf"(?:[^>=\s]++|=\s*+{_VALUE}|\s)"
_CLASS_ATTRIBUTE_PREFIX = r"\sclass\s*+=\s*+"

# The common case: a tag whose attribute values are double-quoted and contain no angle brackets.
_PLAIN_TAG = r"""[a-zA-Z/](?>[^<>"']*)(?:(?<==)"(?>[^<>"]*)"(?>[^<>"']*))*+>"""
_SCRIPT = rf"(?is:(script|style){_TAG_NAME_END}.*?(?:</\1\s*+>|\z))"
_COMMENT = r"(?s:!--.*?(?:-->|\z))|[!?][^>]*+>"
# Captures a tag's brackets, name and class.
_ANY_TAG = rf"(?i:(?=/?[a-z])(?<=(<))(/?[^\s/>]++)(?:({_CLASS_ATTRIBUTE_PREFIX}{_VALUE})|{_ATTRIBUTE_TOKEN})*+(>))"
_CLEANUP_PATTERN = rf"<(?:{_SCRIPT}|(?!{_PLAIN_TAG})(?:{_COMMENT}|{_ANY_TAG}))"

# All named entities, plus the numeric ones that HTML interprets as Windows-1252.
_ENTITIES = {f"&{name}": text for name, text in html.entities.html5.items()} | {
    f"&#{code};": html.unescape(f"&#{code};") for code in range(128, 160)
}
_NAMES_WITHOUT_SEMICOLON = sorted(
    (name for name in html.entities.html5 if not name.endswith(";")),
    key=len,
    reverse=True,
)
_TEXT_TOKEN = (
    r"[^&]++|&#[xX]\p{XDigit}++;?|&#\d++;?|&\p{Alnum}++;"
    rf"|&(?:{'|'.join(_NAMES_WITHOUT_SEMICOLON)})?"
)


def clean_html(page: Column) -> Column:
    """Remove content that could be mistaken for HTML elements.

    Strips comments, scripts and styles. Tags whose attributes may contain markup keep only `class`.
    """
    return F.regexp_replace(page, _CLEANUP_PATTERN, "$2$3$4$5")


def find_element(
    markup: Column, tag: str, css_class: str | None = None, skip: int = 0
) -> Column:
    """Return the first `tag` element after `skip` matches, or null. Optionally filter by class."""
    start_tag = _start_tag_pattern(tag, css_class)
    remainder = F.regexp_extract(
        markup, f"(?is){f'{start_tag}.*?' * skip}({start_tag}.*)", 1
    )

    def extract_element(fragments: Column) -> Column:
        def count_until_closed(acc: Column, fragment: Column) -> Column:
            depth = acc.depth + _depth_delta(fragment)
            open_state = F.struct(
                depth.alias("depth"), (acc.pieces + 1).alias("pieces")
            )
            closed_state = F.struct(
                F.lit(-1).alias("depth"), acc.pieces.alias("pieces")
            )
            return F.when(depth > 0, open_state).otherwise(closed_state)

        initial = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("pieces"))
        matched = F.slice(
            fragments, 1, F.aggregate(fragments, initial, count_until_closed).pieces
        )
        return F.when(fragments[0] != "", F.array_join(matched, ""))

    return _split_before(remainder, tag, extract_element)


def table_content(page: Column, css_class: str) -> Column:
    """Return the content of the first table with the given CSS class, or null if there is none.

    Tags in nested tables are renamed so their rows and cells are not read as the outer table's.
    """

    def extract_content(fragments: Column) -> Column:
        def join_segments(boundaries: Column) -> Column:
            def build_segment(end: Column, index: Column) -> Column:
                start = F.coalesce(F.get(boundaries, index - 1), F.lit(0))
                text = F.array_join(F.slice(fragments, start + 1, end - start), "")
                return F.when(index % 2 == 0, text).otherwise(
                    _rename_nested_table_tags(text)
                )

            return F.array_join(F.transform(boundaries, build_segment), "")

        return F.transform(F.array(_find_table_boundaries(fragments)), join_segments)[0]

    remainder = F.get(
        F.split(page, f"(?i){_start_tag_pattern('table', css_class)}", 2), 1
    )
    return _split_before(
        F.concat(F.lit("<table>"), remainder), "table", extract_content
    )


def body_rows(table: Column) -> Column:
    """Extract the contents of each `tr` in the first `tbody` of a `table_content` result."""
    opening = _until_tags_pattern("tbody") + _start_tag_pattern("tbody")
    return _extract_table_elements(
        table, "tr", closed_by="/?tbody|thead|tfoot", opening=opening
    )


def row_cells(row: Column) -> Column:
    """Extract the contents of each `td` in a row."""
    return _extract_table_elements(row, "td", closed_by="/tr")


def strip_tags(markup: Column) -> Column:
    """Remove HTML tags without trimming whitespace or decoding entities."""
    return F.regexp_replace(markup, f"</?[a-zA-Z]{_ATTRIBUTES}>", "")


def decode_entities(text: Column) -> Column:
    """Decode HTML entities such as `&amp;` and `&#x27;`."""
    entity_map = F.from_json(F.lit(json.dumps(_ENTITIES)), "map<string,string>")

    def decode(token: Column) -> Column:
        hex_digits = F.regexp_extract(token, r"\A&#[xX]0*(\p{XDigit}{1,6});?\z", 1)
        decimal_digits = F.regexp_extract(token, r"\A&#0*(\d{1,7});?\z", 1)
        code_point = F.coalesce(F.conv(hex_digits, 16, 10), decimal_digits).try_cast(
            "int"
        )
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        character = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        is_numeric = token.startswith("&#")
        lookup_key = F.when(is_numeric, F.format_string("&#%d;", code_point)).otherwise(
            token
        )
        return F.coalesce(
            F.when(token.startswith("&"), F.try_element_at(entity_map, lookup_key)),
            F.when(is_numeric, F.when(is_valid, character).otherwise("\ufffd")),
            token,
        )

    tokens = F.regexp_extract_all(text, F.lit(_TEXT_TOKEN), 0)
    return F.when(
        text.contains("&"), F.array_join(F.transform(tokens, decode), "")
    ).otherwise(text)


def _extract_table_elements(
    markup: Column, tag: str, closed_by: str, opening: str = ""
) -> Column:
    """Extract the contents of each `tag` element after `opening`, up to a tag in `closed_by`.

    End tags may be omitted, as HTML allows. A nested table stays part of its enclosing cell.
    """
    gap = _until_tags_pattern(f"{tag}|{closed_by}")
    content = _until_tags_pattern(f"/?{tag}|{closed_by}")
    pattern = rf"(?i)\G(?>(?!\A)|{opening}){gap}{_start_tag_pattern(tag)}({content})"
    return F.regexp_extract_all(markup, F.lit(pattern), 1)


def _start_tag_pattern(tag: str, css_class: str | None = None) -> str:
    class_lookahead = ""
    if css_class is not None:
        class_name = f"(?-i:{re.escape(css_class)})"
        class_value = rf"""(?:["'](?:[^"']*\s)?{class_name}[\s"']|{class_name}[\s>])"""
        class_lookahead = f"(?=(?:(?!{_CLASS_ATTRIBUTE_PREFIX}){_ATTRIBUTE_TOKEN})*+{_CLASS_ATTRIBUTE_PREFIX}{class_value})"
    return f"<{tag}{_TAG_NAME_END}{class_lookahead}{_ATTRIBUTES}>"


def _until_tags_pattern(tags: str) -> str:
    """Build a regex that matches everything before one of `tags`."""
    return f"{_TEXT}(?:<(?!(?=/?t)(?:{tags}){_TAG_NAME_END}){_TEXT})*+"


def _split_before(markup: Column, tag: str, func: Callable[[Column], Column]) -> Column:
    """Split the markup before each opening or closing `tag` and apply `func` to the array."""
    return F.transform(
        F.array(F.split(markup, f"(?i)(?=</?{tag}{_TAG_NAME_END})")), func
    )[0]


def _depth_delta(fragment: Column) -> Column:
    """Return the change in nesting depth caused by a fragment's leading tag."""
    return F.when(fragment.startswith("</"), -1).otherwise(1)


def _find_table_boundaries(fragments: Column) -> Column:
    """Return the fragment indices where nested tables start and end, and the outer table ends."""

    def update_state(acc: Column, fragment: Column) -> Column:
        depth = acc.depth + _depth_delta(fragment)
        is_boundary = (acc.depth == 1) | ((acc.depth == 2) & (depth == 1))
        boundaries = F.when(is_boundary, F.array_append(acc.turns, acc.at)).otherwise(
            acc.turns
        )
        updated = F.struct(
            depth.alias("depth"), (acc.at + 1).alias("at"), boundaries.alias("turns")
        )
        return F.when((acc.depth > 0) | (acc.at == 0), updated).otherwise(acc)

    def finalize(acc: Column) -> Column:
        return F.when(acc.depth > 0, F.array_append(acc.turns, acc.at)).otherwise(
            acc.turns
        )

    empty_boundaries = F.array().cast("array<int>").alias("turns")
    initial = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("at"), empty_boundaries)
    return F.aggregate(fragments, initial, update_state, finalize)


def _rename_nested_table_tags(markup: Column) -> Column:
    tag_prefix_pattern = f"(?i)<(/?)(?=t(?:head|body|foot|r|d){_TAG_NAME_END})"
    return F.regexp_replace(markup, tag_prefix_pattern, "<$1inner-")
