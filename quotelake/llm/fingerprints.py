"""Incrementally updatable document fingerprints using built-in DataFrame functions.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the lane-wise sum of these
vectors modulo a power of two (Bellare and Micciancio, "A New Paradigm for Collision-free
Hashing", 1997). The fingerprint is therefore independent of paragraph order and can be updated
from the edited paragraphs alone.

Vector entries are small and zero-centred, so their sum is also a random projection of the multiset
of paragraphs, and the angle between two fingerprints estimates how much the texts overlap.
Fingerprints detect accidental differences; they are not secure against deliberate collisions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.runtime import with_columns_once

# One lane per byte of a SHA-512 digest, summed modulo 2 ** 32 and encoded as 8 hex digits.
LANES = 64
_LANE_DIGITS = 8
_MODULUS = 16**_LANE_DIGITS


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of `text_col` to `docs` as `output_col`.

    Null, empty and blank texts have no paragraphs and get an all-zero fingerprint. Long texts are
    never truncated. Rows are processed independently, so null ids, duplicate rows and empty input
    pass through. An existing `output_col` is overwritten; all other columns are preserved.
    """
    return with_columns_once(docs, {output_col: fingerprint(F.col(text_col))})


def split_paragraphs(text: Column) -> Column:
    """Split `text` into trimmed, non-blank lines."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\v\f\r")))
    return F.array_remove(trimmed, "")


def fingerprint(text: Column) -> Column:
    """Compute an order-independent hex fingerprint of the multiset of paragraphs in `text`."""
    return _encode(_lane_sums(text))


def insert_paragraphs(fingerprint_hex: Column, text: Column) -> Column:
    """Update a document's fingerprint to reflect inserting the paragraphs in `text`."""
    return _encode(
        F.zip_with(_decode(fingerprint_hex), _lane_sums(text), lambda x, y: x + y)
    )


def delete_paragraphs(fingerprint_hex: Column, text: Column) -> Column:
    """Update a document's fingerprint to reflect deleting the paragraphs in `text`."""
    return _encode(
        F.zip_with(_decode(fingerprint_hex), _lane_sums(text), lambda x, y: x - y)
    )


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of paragraph counts from two fingerprints, clamped to [0, 1].

    Equal fingerprints return exactly 1. Otherwise the standard error is at most 1/8.
    """
    zero = F.lit(0.0)

    def cosine(lanes: Column) -> Column:
        def dot(field_a: str, field_b: str) -> Column:
            return F.aggregate(
                lanes, zero, lambda acc, lane: acc + lane[field_a] * lane[field_b]
            )

        return F.try_divide(
            dot("one", "other"), F.sqrt(dot("one", "one") * dot("other", "other"))
        )

    def pair_lanes(x: Column, y: Column) -> Column:
        return F.struct(x.cast("double").alias("one"), y.cast("double").alias("other"))

    estimate = _evaluate_once(
        F.zip_with(_decode(left), _decode(right), pair_lanes), cosine
    )
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(estimate, zero), F.lit(1.0))
    )


def _lane_sums(text: Column) -> Column:
    """Sum the paragraph hash vectors, whose entries are odd integers from -255 to 255."""

    def add_digest(acc: Column, digest: Column) -> Column:
        def get_lane_value(lane: Column) -> Column:
            word = digest[F.shiftright(lane, 2)]
            return (
                F.call_function("shiftright", word, lane % 4 * 8).bitwiseAND(255) * 2
                - 255
            )

        return F.transform(acc, lambda total, lane: total + get_lane_value(lane))

    digests = F.transform(
        split_paragraphs(text), lambda paragraph: F.sha2(paragraph, 512)
    )
    digest_words = F.transform(
        digests, lambda digest: _parse_hex_words(digest, LANES // 4)
    )
    return F.aggregate(
        digest_words, F.array_repeat(F.lit(0).cast("long"), LANES), add_digest
    )


def _parse_hex_words(hex_string: Column, n_words: int) -> Column:
    """Parse a hex string into `n_words` unsigned 32-bit integers."""

    def parse_words(data: Column) -> Column:
        def parse_word(index: Column) -> Column:
            hex_word = F.substring(data, index * _LANE_DIGITS + 1, _LANE_DIGITS)
            return F.conv(hex_word.cast("string"), 16, 10).cast("long")

        return F.transform(F.sequence(F.lit(0), F.lit(n_words - 1)), parse_word)

    # Cast to binary for random access; `substring` has to scan a string from the start.
    return _evaluate_once(hex_string.cast("binary"), parse_words)


def _encode(lanes: Column) -> Column:
    hex_lanes = F.transform(lanes, lambda lane: F.hex(F.pmod(lane, F.lit(_MODULUS))))
    padded = F.transform(hex_lanes, lambda lane: F.lpad(lane, _LANE_DIGITS, "0"))
    return F.lower(F.array_join(padded, ""))


def _decode(fingerprint_hex: Column) -> Column:
    half = _MODULUS // 2
    return F.transform(
        _parse_hex_words(fingerprint_hex, LANES),
        lambda lane: (lane + half) % _MODULUS - half,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]
