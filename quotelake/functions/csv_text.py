"""Strict CSV parsing: a field that does not match its type's format becomes null.

Spark's built-in casts are more permissive and accept values such as `4.5d`, `NaN` and `2025-1`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from quotelake import schemas

# Embedded quotes are doubled, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_INTEGER = r"[+-]?\d++"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    schemas.INT: _INTEGER,
    schemas.LONG: _INTEGER,
    schemas.DOUBLE: r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    schemas.DATE: _DATE,
    schemas.TIME: _DATE + r" \d\d:\d\d:\d\d",
}

# Marks escaped text. It starts with a Unicode noncharacter to avoid collisions with real names.
_ESCAPE_PREFIX = "\ufdd0percent-encoded:"


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is empty or invalid."""
    if data_type == schemas.TEXT:
        return F.when(text != "", text)
    return F.regexp_substr(text, F.lit(rf"\A{_TYPE_PATTERNS[data_type]}\z")).try_cast(
        data_type
    )


def parse_text_fields(line: Column, schema: StructType) -> Column:
    """Parse a line by position into a string struct. Missing fields are null; extras are dropped."""
    string_schema = schemas.columns(**dict.fromkeys(schema.names, schemas.TEXT))
    return F.from_csv(line, string_schema.simpleString(), CSV_DIALECT)


def cast_fields(fields: Column, schema: StructType) -> dict[str, Column]:
    """Cast the struct from `parse_text_fields` to the columns of `schema`, keyed by name."""
    return {
        field.name: parse_as(fields[field.name], field.dataType) for field in schema
    }


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty and trailing ones."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, '"[^"]*+"', "")
    ).otherwise(line)
    return F.size(F.split(unquoted, ","))


def escape_line_breaks(text: Column) -> Column:
    """Escape line breaks so that each record occupies one line and files stay splittable.

    Text is unchanged unless it contains a line break or already starts with the escape prefix.
    """
    must_escape = (
        text.contains("\n") | text.contains("\r") | text.startswith(_ESCAPE_PREFIX)
    )
    return F.when(
        must_escape, F.concat(F.lit(_ESCAPE_PREFIX), F.url_encode(text))
    ).otherwise(text)


def unescape_line_breaks(text: Column) -> Column:
    """Restore the exact text passed to `escape_line_breaks`."""
    decoded = F.try_url_decode(F.substr(text, F.lit(len(_ESCAPE_PREFIX) + 1)))
    return F.coalesce(F.when(text.startswith(_ESCAPE_PREFIX), decoded), text)
