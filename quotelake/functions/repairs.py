"""Normalize rejected listing text, where unambiguous, so that it passes cleaning.

No rule changes the value of text that was already valid. Other currencies, unknown suffixes,
and commas that might be decimal separators are left unchanged and are rejected again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitude suffixes mapped to their powers of ten.
MAGNITUDES = {"K": 3, "M": 6, "B": 9, "T": 12}

# A number in which any commas can only be thousands separators: not 3,10, 1.234,56 or 0,125.
_COMMA_GROUPED_INTEGER = r"[1-9]\d{0,2}(?:,\d{3})++"
_NUMBER = rf"(?:{_COMMA_GROUPED_INTEGER}|\d++)(?:\.\d++)?"

# Rules are (pattern, replacement) pairs, applied in order.
_COMMON_RULES = [
    (r"\A[\s\xa0]++|(?<![\s\xa0])[\s\xa0]++\z", ""),
    (r"(?i)\A[$]?(?:[-–—]+|n/a)%?\z", ""),
]
_DOLLAR_RULES = [
    (rf"\A[$][\d.,]++[{''.join(MAGNITUDES)}]([$]\d)", "$1"),
    *[
        (rf"\A[$]?({_NUMBER}){suffix}\z", rf"\$$1e{exponent}")
        for suffix, exponent in MAGNITUDES.items()
    ],
    (rf"\A({_NUMBER}(?:e\d++)?)\z", r"\$$1"),
]
_PERCENT_RULES = [(r"\A[<>]", "")]
_TIMESTAMP_RULES = [(r"\A(\d{4})-(\d\d)-(\d\d)[ T]", "$1:$2:$3-")]


def repair_dollars(text: Column) -> Column:
    """Normalize dollar amounts.

    `--` becomes empty, `$1.2K` becomes `$1.2e3`, `17.25` becomes `$17.25`, and `$2M$2,014`
    becomes `$2,014`.
    """
    return _apply_rules(text, _DOLLAR_RULES)


def repair_percent(text: Column) -> Column:
    """Strip a leading `<` or `>`, as in `<0.01%`, and remove thousands separators."""
    stripped = _apply_rules(text, _PERCENT_RULES)
    separator = F.when(stripped.rlike(rf"\A[+-]?{_NUMBER} *+%?\z"), ",").otherwise("")
    return F.replace(stripped, separator)


def repair_time(text: Column) -> Column:
    """Reformat an ISO timestamp as yyyy:MM:dd-HH:mm:ss."""
    return _apply_rules(text, _TIMESTAMP_RULES)


def _apply_rules(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    for pattern, replacement in [*_COMMON_RULES, *rules]:
        text = F.regexp_replace(text, pattern, replacement)
    return text
